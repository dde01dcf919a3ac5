"""Packed deliveries: raw source files stored as Parquet tables with one row per line.

This format allows multiple versions of the same file path. Checks read the packed tables directly;
ingestion reads the files after they are unpacked into a landing zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import join_dimension
from skyledger.schemas import TABLES, WEATHER, TableSpec
from skyledger.session import run_concurrently
from skyledger.sources.landing import Landing
from skyledger.sources.observation_csv import CsvFiles
from skyledger.sources.tables import table_path

_LINE_TABLES = {
    "countries": "country_lines",
    "states": "state_lines",
    "stations": "station_lines",
}
_MIN_LINES_PER_PART = 50_000
_MAX_LINES_PER_PART = 3_000_000


@dataclass(frozen=True)
class PackedDelivery:
    """Reader for the packed delivery tables in `folder`."""

    spark: SparkSession
    folder: str

    def dimension_lines(self, spec: TableSpec) -> DataFrame:
        """Read a dimension's source text as one row per `line`."""
        return self._read(_LINE_TABLES[spec.name], "line string")

    def csv_files(self) -> CsvFiles:
        """Read all versions of every CSV file."""
        files_schema = "file_id bigint, file_path string, modified_at timestamp, header_line string"
        return CsvFiles(
            self._read("weather_files", files_schema),
            self._read("weather_lines", "file_id bigint, line string"),
        )

    def notes(self) -> DataFrame:
        """Read the catalog comments; `column_name` is null for table-level comments."""
        return self._read(
            "catalog_notes", "table_name string, column_name string, note string"
        )

    def unpack(self, root: str, tables: Iterable[TableSpec] = TABLES) -> Landing:
        """Write the source files of `tables` to a new landing zone, with their lines unmodified.

        Only the earliest version of each CSV path is written, to reproduce its initial delivery.
        """
        landing = Landing(self.spark, root, line_end="\n")
        run_concurrently(
            self.spark, *(partial(self._land, spec, landing) for spec in tables)
        )
        return landing

    def _land(self, spec: TableSpec, landing: Landing) -> None:
        if spec.name == WEATHER.name:
            _unpack_csv(self.csv_files().earliest(), landing)
        else:
            self.dimension_lines(spec).write.text(landing.dimension_file(spec))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.folder, name))


def _unpack_csv(csv: CsvFiles, landing: Landing) -> None:
    """Split each CSV into part files that repeat its header, so no task writes a whole year."""
    n_lines = F.coalesce("count", F.lit(1))
    parallelism = F.lit(landing.spark.sparkContext.defaultParallelism)
    target_parts = F.least(n_lines / _MIN_LINES_PER_PART, parallelism)
    n_parts = F.greatest(n_lines / _MAX_LINES_PER_PART, target_parts)
    manifest_df = csv.files.join(
        csv.lines.groupBy("file_id").count(), "file_id", "left"
    ).select(*csv.files.columns, F.ceil(n_parts).alias("n_parts"))
    manifest_df.write.parquet(landing.manifest)
    manifest_df = landing.spark.read.schema(manifest_df.schema).parquet(
        landing.manifest
    )

    headers_df = manifest_df.selectExpr(
        "file_id",
        "explode(sequence(0, n_parts - 1)) AS part",
        "true AS is_header",
        "coalesce(header_line, '') AS line",
    )
    body_df = join_dimension(
        csv.lines, manifest_df.select("file_id", "n_parts"), ["file_id"]
    ).selectExpr(
        "file_id",
        "pmod(hash(line, spark_partition_id()), n_parts) AS part",
        "false AS is_header",
        "line",
    )
    (
        headers_df.unionByName(body_df)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", F.desc("is_header"))
        .drop("is_header")
        .write.partitionBy("file_id", "part")
        .option("maxRecordsPerFile", 0)
        .text(landing.csv_folder)
    )
