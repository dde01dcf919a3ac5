"""Write deduplicated and quality-filtered copies of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from skyledger.operators.observations import get_latest_versions
from skyledger.operators.screening import CLEAN, with_verdict
from skyledger.schemas import WEATHER, TableSpec, column
from skyledger.warehouse.catalog import Warehouse

WEATHER_LATEST = TableSpec(
    "weather_latest",
    "The most recently loaded reading of each station, date and element.",
    (
        *WEATHER.fields,
        column("n_versions", LongType(), "Rows that the key has in the fact table."),
    ),
)
WEATHER_CLEAN = TableSpec(
    "weather_clean", "The readings that pass every check.", WEATHER.fields
)
WEATHER_QUARANTINE = TableSpec(
    "weather_quarantine",
    "The readings that were kept out of weather_clean.",
    (
        *WEATHER.fields,
        column("verdict", StringType(), "The first check that the reading fails."),
    ),
)


def write_deduplicated(weather_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the latest full row for each station, date and element, and return the table."""
    warehouse.replace(WEATHER_LATEST, get_latest_versions(weather_df))
    return warehouse.read(WEATHER_LATEST)


def write_clean_and_quarantine(
    weather_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the clean and quarantine tables; return row counts by year, element and verdict."""
    checked_df = with_verdict(weather_df)
    is_clean = F.col("verdict") == CLEAN
    warehouse.replace(WEATHER_QUARANTINE, checked_df.where(~is_clean))
    warehouse.replace(WEATHER_CLEAN, checked_df.where(is_clean))
    return (
        warehouse.read(WEATHER_CLEAN)
        .withColumn("verdict", F.lit(CLEAN))
        .unionByName(warehouse.read(WEATHER_QUARANTINE))
        .groupBy(F.year("date").alias("year"), "element", "verdict")
        .agg(F.count("*").alias("n_rows"))
    )
