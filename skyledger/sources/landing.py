"""Landing zone for raw source files, using the layout of the public daily climate archive."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyledger.schemas import TableSpec
from skyledger.session import clone_session, get_conf_bytes
from skyledger.sources import filesystem
from skyledger.sources.observation_csv import CsvFiles, file_year

CSV_FOLDER = "csv/by_year"
MANIFEST_SCHEMA = "file_id bigint, file_path string, modified_at timestamp"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_ID_EXPR = "xxhash64(_metadata.file_path) AS file_id"
_HEADER_READERS = 8
_MIN_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Landing:
    """The files under `root`: `ghcnd-<table>.txt` per dimension, and `csv/by_year/`.

    A CSV file's lineage is its path below `root` and its modification time. A file may also be
    landed in parts, as `file_id=<n>/.../<part>`, each part with the header. Its path and time then
    come from `manifest.parquet`, which must list it before it is read.

    Lines end in CR, LF or both, unless `line_end` says otherwise.
    """

    spark: SparkSession
    root: str
    line_end: str | None = None

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the landing zone root."""
        return f"{self.root.rstrip('/')}/{relative_path}"

    @property
    def csv_folder(self) -> str:
        return self.path(CSV_FOLDER)

    @property
    def manifest(self) -> str:
        return self.path("manifest.parquet")

    def dimension_file(self, spec: TableSpec) -> str:
        """Return the path of a dimension table's text file."""
        return self.path(_dimension_file_name(spec))

    def dimension_lines(self, spec: TableSpec) -> DataFrame:
        """Read a dimension's text file as one row per `line`, with lineage columns."""
        return self.spark.read.text(
            self.dimension_file(spec), lineSep=self.line_end
        ).selectExpr(
            "value AS line",
            _FILE_ID_EXPR,
            f"'{_dimension_file_name(spec)}' AS source_file_path",
            "_metadata.file_modification_time AS source_file_modification_time",
        )

    def csv_stream(self, **options: str | int) -> DataFrame:
        """Return a stream with one row per new CSV file. Each path is emitted only once."""
        reader = self.spark.readStream.schema(_LISTING_SCHEMA).options(**options)
        # Effectively disable the age limit: historical files may keep their original timestamps.
        return self._listing(reader.option("maxFileAge", "36500d"))

    def csv_files(self, years: tuple[int, int] | None = None) -> CsvFiles:
        """Return the current CSV files, optionally filtered by file name to a range of `years`.

        Files outside the range are never opened.
        """
        listing_df = self._listing(self.spark.read)
        if years:
            listing_df = listing_df.where(file_year(F.col("path")).between(*years))
        return self.open_csv(listing_df)

    def n_csv_files(self) -> int:
        """Count the CSV files and part files currently in the landing zone."""
        return len(self._listing(self.spark.read).inputFiles())

    def open_csv(
        self, listing_df: DataFrame, without: DataFrame | None = None
    ) -> CsvFiles:
        """Open the files in a `csv_stream` batch, excluding any `file_path` in `without`.

        Only the first few kB of each file are read to get its header. One row per file is collected
        to the driver, which is no larger than Spark's own file listing.
        """
        files_df = self._with_lineage(listing_df)
        if without is not None:
            files_df = files_df.join(without, "file_path", "left_anti")
        files_arrow = files_df.toArrow()
        paths = files_arrow["path"].to_pylist()
        read_header = partial(filesystem.first_line, self.spark, line_end=self.line_end)
        with ThreadPoolExecutor(_HEADER_READERS) as pool:
            headers = pa.array(list(pool.map(read_header, paths)), pa.string())
        file_metadata = files_arrow.select(
            ["file_id", "file_path", "modified_at", "ingested_at"]
        )
        return CsvFiles(
            self.spark.createDataFrame(
                file_metadata.append_column("header_line", headers)
            ),
            self._lines_after_headers(paths, sum(files_arrow["length"].to_pylist())),
        )

    def _listing(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """List the CSV files. In a stream, `ingested_at` is the batch timestamp, even on replay."""
        return reader.load(
            self.csv_folder, "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            "path",
            "length",
            _FILE_ID_EXPR,
            "modificationTime AS modified_at",
            "current_timestamp() AS ingested_at",
        )

    def _lines_after_headers(self, paths: list[str], total_bytes: int) -> DataFrame:
        """Read the files as lines, skipping their headers.

        Each task reads one block of one file, so a header is always the first row of its task.
        """
        session = clone_session(self.spark)
        target_bytes = max(
            total_bytes // self.spark.sparkContext.defaultParallelism + 1,
            _MIN_BLOCK_BYTES,
        )
        block_bytes = min(
            target_bytes, get_conf_bytes(session, "spark.sql.files.maxPartitionBytes")
        )
        session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
        session.conf.unset("spark.sql.files.maxPartitionNum")
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        # The low 33 bits of this ID are the row index within the partition.
        is_first_row = F.monotonically_increasing_id() % 2**33 == 0
        return (
            session.read.text(
                escaped_paths, lineSep=self.line_end, recursiveFileLookup=True
            )
            .where(~(is_first_row & (F.col("_metadata.file_block_start") == 0)))
            .selectExpr(_FILE_ID_EXPR, "value AS line")
        )

    def _with_lineage(self, files_df: DataFrame) -> DataFrame:
        relative_path = F.substring_index("path", f"/{CSV_FOLDER}/", -1)
        files_df = files_df.withColumn(
            "file_path", F.concat(F.lit(f"{CSV_FOLDER}/"), relative_path)
        )
        if not filesystem.exists(self.spark, self.manifest):
            return files_df

        manifest_df = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest)
        parent_file_id = F.regexp_extract(
            relative_path, r"^file_id=(-?[0-9]+)/", 1
        ).try_cast("bigint")
        entries_df = manifest_df.selectExpr("struct(*) AS listed")
        return files_df.join(
            entries_df, parent_file_id == F.col("listed.file_id"), "left"
        ).withColumns(
            {
                name: F.coalesce(f"listed.{name}", name)
                for name in ("file_path", "modified_at")
            }
        )


def _dimension_file_name(spec: TableSpec) -> str:
    return f"ghcnd-{spec.name}.txt"
