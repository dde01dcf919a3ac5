"""Parsing of the yearly observation CSV files, which are unquoted and may vary in column order.

Spark's CSV reader maps columns by position and discards the raw text of lines with invalid values.
Files are therefore read as text, and each line is parsed according to its own file's header.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.frames import with_pushdown_barrier
from skyledger.functions.text import (
    parse_compact_date,
    format_failed_checks,
    parse_integer,
)
from skyledger.operators.joins import join_dimension

# Maps CSV header names to fact table columns.
HEADER_TO_COLUMN = {
    "ID": "station_id",
    "DATE": "date",
    "ELEMENT": "element",
    "DATA_VALUE": "data_value",
    "M_FLAG": "m_flag",
    "Q_FLAG": "q_flag",
    "S_FLAG": "s_flag",
    "OBS_TIME": "obs_time",
}
BAD_DATE = "bad date"
BAD_VALUE = "bad value"


@dataclass(frozen=True)
class CsvFiles:
    """Versions of CSV files and their lines.

    `files` has one row per version: `file_id`, `file_path`, `modified_at` and `header_line`.
    `lines` has `file_id` and `line` for every non-header line. A line is parsed only if its file
    version is in `files`.
    """

    files: DataFrame
    lines: DataFrame

    def with_files(self, files_df: DataFrame) -> CsvFiles:
        """Return a copy with the same lines and a filtered or enriched set of file versions."""
        return replace(self, files=files_df)

    def earliest(self) -> CsvFiles:
        """Keep the earliest version of each path, matching a load that reads each path once."""
        return self._first_by(F.asc("modified_at"), F.asc("file_id"))

    def newest(self) -> CsvFiles:
        """Keep the latest version of each path."""
        return self._first_by(F.desc("modified_at"), F.desc("file_id"))

    def filled_lines(self) -> DataFrame:
        """Return `lines`, excluding those that are empty or contain only spaces."""
        return self.lines.where("trim(line) <> ''")

    def parsed(self) -> DataFrame:
        """Parse each non-blank line into the fact table columns, plus any columns added to `files`.

        Missing and empty fields become null, extra fields are ignored, and text is not trimmed.
        `reason` reports a date or value that fails to parse, and is null otherwise. `ingested_at`
        defaults to the current timestamp unless `files` provides it.
        """
        files_df = self.files.withColumnsRenamed(
            {
                "file_path": "source_file_path",
                "modified_at": "source_file_modification_time",
            }
        )
        if "ingested_at" not in files_df.columns:
            files_df = files_df.withColumn("ingested_at", F.current_timestamp())
        metadata_columns = files_df.drop("header_line").columns
        positions_df = files_df.selectExpr(
            *metadata_columns,
            *(
                f"int(array_position(split(header_line, ','), '{header}') - 1) AS {name}_at"
                for header, name in HEADER_TO_COLUMN.items()
            ),
        )
        lines_df = join_dimension(self.filled_lines(), positions_df, ["file_id"])

        raw_df = lines_df.withColumn("cells", F.split("line", ",")).selectExpr(
            *(
                f"nullif(get(cells, {name}_at), '') AS {name}"
                for name in HEADER_TO_COLUMN.values()
            ),
            *metadata_columns,
            "line",
        )
        typed_df = raw_df.withColumns(
            {
                "date": parse_compact_date(F.col("date")),
                "data_value": parse_integer(F.col("data_value")),
                "date_given": raw_df["date"].isNotNull(),
                "value_given": raw_df["data_value"].isNotNull(),
            }
        )
        reason = format_failed_checks(
            {
                BAD_DATE: F.expr("date_given AND date IS NULL"),
                BAD_VALUE: F.expr("value_given AND data_value IS NULL"),
            }
        )
        return with_pushdown_barrier(typed_df, "reason", reason).drop(
            "date_given", "value_given"
        )

    def _first_by(self, *order_by: Column) -> CsvFiles:
        rank = F.row_number().over(Window.partitionBy("file_path").orderBy(*order_by))
        return self.with_files(
            self.files.withColumn("rank", rank).where("rank = 1").drop("rank")
        )


def has_required_columns(header_line: Column) -> Column:
    """Check that a header contains every required column, in any order. False for a null header."""
    missing_columns = F.array_except(
        F.lit(list(HEADER_TO_COLUMN)), F.split(header_line, ",")
    )
    return F.array_size(missing_columns).eqNullSafe(0)


def file_year(path: Column) -> Column:
    """Extract the year from a file named `<four digits>.csv`. Null for any other name."""
    return F.regexp_extract(path, r"(?:\A|/)([0-9]{4})\.csv\z", 1).try_cast("int")
