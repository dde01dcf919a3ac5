"""Load selected years by file name, so that a republished year overwrites its partition."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from skyledger.schemas import WEATHER, TableSpec, column
from skyledger.sources.observation_csv import CsvFiles, file_year
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.quarantine import split_valid_and_rejected
from skyledger.workspace import checkpoint_eagerly

WEATHER_BY_YEAR = TableSpec(
    "weather_by_year",
    "Daily readings as the newest version of each yearly file has them.",
    (
        *WEATHER.fields,
        column("file_year", IntegerType(), "Year in the name of the source file."),
    ),
    partition_by="file_year",
)


def load_year_range(
    csv_files: CsvFiles, warehouse: Warehouse, first_year: int, last_year: int
) -> None:
    """Load the latest version of each `<year>.csv` in the range, leaving other years unchanged."""
    files_df = checkpoint_eagerly(
        csv_files.newest()
        .files.withColumn("file_year", file_year(F.col("file_path")))
        .where(F.col("file_year").between(first_year, last_year))
    )
    lines = split_valid_and_rejected(
        warehouse,
        csv_files.with_files(files_df).parsed(),
        f"years-{first_year}-{last_year}",
    )
    # Include years whose files have no valid lines, so that their existing rows are removed too.
    years = files_df.agg(F.collect_set("file_year")).first()[0]
    sorted_df = lines.good.sortWithinPartitions("file_year", *WEATHER.cluster_by)
    warehouse.replace_partitions(WEATHER_BY_YEAR, years, sorted_df)
