"""Checks for schema constraints that Parquet doesn't enforce: keys, grain and allowed values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from skyledger.functions import codes
from skyledger.operators.observations import has_complete_key
from skyledger.operators.partitioning import split_skewed_stations
from skyledger.schemas import GRAIN, ForeignKey, TableSpec


def null_profile(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count nulls and empty strings per column in one scan, and check NOT NULL constraints."""

    def build_profile_expr(field: StructField) -> str:
        name = field.name
        n_empty = (
            f"count_if({name} = '')" if isinstance(field.dataType, StringType) else "0L"
        )
        return (
            f"struct('{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count({name}) AS n_null, {n_empty} AS n_empty, "
            f"{not field.nullable} AS required)"
        )

    return (
        df.selectExpr(
            f"array({', '.join(map(build_profile_expr, spec.fields))}) AS profiles"
        )
        .select(F.lit(spec.name).alias("table_name"), F.inline("profiles"))
        .withColumn("passed", F.expr("NOT required OR n_null = 0"))
    )


def primary_key_check(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row reporting whether a dimension's key is non-null, non-empty and unique."""
    is_blank = F.coalesce("key", F.lit("")) == ""
    return (
        df.groupBy(F.col(spec.primary_key).alias("key"))
        .count()
        .agg(
            F.lit(spec.name).alias("table_name"),
            F.zeroifnull(F.sum("count")).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(is_blank, F.col("count")))).alias(
                "n_keyless_rows"
            ),
            F.count_if(~is_blank & (F.col("count") > 1)).alias("n_duplicate_keys"),
        )
        .withColumn("passed", F.expr("n_keyless_rows = 0 AND n_duplicate_keys = 0"))
    )


def find_grain_duplicates(weather: DataFrame) -> DataFrame:
    """Find duplicate (station, date, element) keys and summarize how their rows differ."""
    return (
        _filter_duplicate_candidates(
            weather.select(*GRAIN, "data_value", "source_file_path")
        )
        .groupBy(*GRAIN)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("data_value").alias("n_values"),
            F.count_distinct("source_file_path").alias("n_files"),
            F.min("data_value").alias("min_value"),
            F.max("data_value").alias("max_value"),
        )
        .where("n_rows > 1")
    )


def find_corrected_readings(weather: DataFrame) -> DataFrame:
    """Find every change in a key's value between successive loads that contain the key.

    Each load is reduced to its maximum value per key, so a window holds at most one row per load.
    """
    load_window = Window.partitionBy(*GRAIN).orderBy("ingested_at")
    return (
        _filter_duplicate_candidates(
            weather.select(*GRAIN, "data_value", "ingested_at")
        )
        .groupBy(*GRAIN, "ingested_at")
        .agg(F.max("data_value").alias("new_value"))
        .withColumns(
            {
                "old_value": F.lag("new_value").over(load_window),
                "old_ingested_at": F.lag("ingested_at").over(load_window),
            }
        )
        .where("old_ingested_at IS NOT NULL AND old_value IS DISTINCT FROM new_value")
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Find foreign key values with no match in `parent`, ignoring nulls and empty strings."""
    key = foreign_key.parent.primary_key
    return (
        child.where(F.col(key) != "")
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .join(parent, key, "left_anti")
        .select(
            F.lit(foreign_key.name).alias("fk"),
            F.col(key).alias("orphan_value"),
            "n_rows",
        )
    )


def find_domain_violations(
    df: DataFrame, table_name: str, allowed_codes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find values outside each column's `allowed_codes`, ignoring nulls and empty strings."""
    violation_cols = [
        F.when(~F.col(name).isin("", *valid_codes), F.col(name)).alias(name)
        for name, valid_codes in allowed_codes.items()
    ]
    return (
        df.select(F.lit(table_name).alias("table_name"), *violation_cols)
        .unpivot("table_name", list(allowed_codes), "column_name", "code")
        .where(F.col("code").isNotNull())
        .groupBy("table_name", "column_name", "code")
        .agg(F.count("*").alias("n_rows"))
    )


def check_station_ids(
    weather: DataFrame, stations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find listed or observed station IDs with a bad length, network code or country prefix."""
    station_id = F.col("station_id")
    obs_counts = (
        weather.where(station_id.isNotNull())
        .groupBy(station_id)
        .agg(F.count("*").alias("n_obs"))
    )
    listed_stations = stations.select(
        "station_id", "country_code", F.lit(True).alias("is_listed")
    )
    prefixes = countries.select(F.col("country_code").alias("prefix"))
    country_mismatch = F.col("is_listed") & ~F.col("country_code").eqNullSafe(
        F.col("prefix")
    )
    return (
        listed_stations.join(obs_counts, "station_id", "full")
        .fillna({"is_listed": False, "n_obs": 0})
        .join(prefixes, codes.country_prefix(station_id) == F.col("prefix"), "left")
        .select(
            "station_id",
            (F.length(station_id) != codes.STATION_ID_LENGTH).alias("bad_length"),
            (~codes.network_code(station_id).isin(*codes.NETWORKS)).alias(
                "bad_network"
            ),
            (F.col("prefix").isNull() | country_mismatch).alias("bad_prefix"),
            "is_listed",
            "n_obs",
        )
        .where("bad_length OR bad_network OR bad_prefix")
    )


def _filter_duplicate_candidates(weather: DataFrame) -> DataFrame:
    """Drop unique keys (the majority) with a cheap count before the more expensive steps.

    Skewed stations are too large for a window, so their rows are kept whether duplicated or not.
    """
    non_skewed, skewed = split_skewed_stations(weather.where(has_complete_key()))
    with_counts = non_skewed.withColumn(
        "n_rows", F.count("*").over(Window.partitionBy(*GRAIN))
    )
    return with_counts.where("n_rows > 1").drop("n_rows").unionByName(skewed)
