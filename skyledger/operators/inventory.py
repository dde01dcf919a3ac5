"""Profile the fact table: coverage, elements, flags, observation times and source files.

Distinct station counts use a two-stage aggregation, first by station and then across stations. Both
stages partially aggregate before the shuffle, so no single task receives all rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import codes
from skyledger.functions.aggregates import exact_sum
from skyledger.functions.text import minute_of_day

_MICROS_PER_SECOND = 1_000_000


def dataset_extent(
    weather: DataFrame, stations: DataFrame, countries: DataFrame, states: DataFrame
) -> DataFrame:
    """Return one row with table sizes, reporting station and country counts, and the date range."""
    country_lookup = countries.select(
        "country_code", F.col("country_code").alias("country")
    )
    station_lookup = stations.join(country_lookup, "country_code", "left").select(
        "station_id", "country", F.lit(True).alias("is_listed")
    )
    coverage = (
        weather.groupBy("station_id")
        .agg(*_count_and_date_range_aggs())
        .join(station_lookup, "station_id", "left")
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_observations"),
            F.count("is_listed").alias("n_reporting_stations"),
            F.count_distinct("country").alias("n_reporting_countries"),
            *_overall_date_range_aggs(),
        )
    )
    dimensions = {"n_countries": countries, "n_states": states, "n_stations": stations}
    row_counts = (
        df.agg(F.count("*")).scalar().alias(name) for name, df in dimensions.items()
    )
    return coverage.select(*row_counts, *coverage.columns)


def element_inventory(weather: DataFrame) -> DataFrame:
    """Return each element's description, counts, date range and range of unflagged values."""
    valid_value = F.when(F.col("q_flag").isNull(), F.col("data_value"))
    description = codes.decode(F.col("element"), codes.ELEMENTS)
    return (
        weather.where(F.col("element").isNotNull())
        .groupBy("element", "station_id")
        .agg(
            *_count_and_date_range_aggs(),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
        )
        .groupBy("element", description.alias("description"))
        .agg(
            F.sum("n_rows").alias("n_obs"),
            F.count("station_id").alias("n_stations"),
            *_overall_date_range_aggs(),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def measurement_flag_counts(weather: DataFrame) -> DataFrame:
    """Return the row count and share of each decoded measurement flag per element."""
    meaning = codes.decode_flag(F.col("m_flag"), codes.MEASUREMENT_FLAGS, unset="none")
    return (
        weather.groupBy("element", "m_flag")
        .agg(F.count("*").alias("n_rows"))
        .select(
            "element",
            "m_flag",
            meaning.alias("meaning"),
            "n_rows",
            _share_within_group("element"),
        )
    )


def quality_flags_by_year(weather: DataFrame) -> DataFrame:
    """Return the yearly share of readings that passed, and that failed each quality check."""
    meaning = codes.decode_flag(F.col("q_flag"), codes.QUALITY_FLAGS, unset="passed")
    return (
        weather.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), "q_flag")
        .agg(F.count("*").alias("n_rows"))
        .select(
            "year",
            "q_flag",
            meaning.alias("meaning"),
            "n_rows",
            _share_within_group("year"),
        )
    )


def sources_by_country(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the row count, station count and row share of each data source per country."""
    source = codes.decode_flag(F.col("s_flag"), codes.SOURCE_FLAGS, unset="blank")
    return (
        weather.groupBy("station_id", "s_flag")
        .agg(F.count("*").alias("n_rows"))
        .join(stations, "station_id")
        .groupBy("country_code", source.alias("source"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
        )
        .select("*", _share_within_group("country_code"))
    )


def obs_time_minutes(weather: DataFrame) -> DataFrame:
    """Count rows and stations per observation time, adding the minute of day for valid times."""
    return (
        weather.groupBy("obs_time")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
        )
        .withColumn("minute_of_day", minute_of_day(F.col("obs_time")))
        .select("obs_time", "minute_of_day", "n_rows", "n_stations")
    )


def ingest_lineage(weather: DataFrame) -> DataFrame:
    """Return counts, date range, last load time and maximum ingestion delay per source file."""
    delay = F.unix_micros("ingested_at") - F.unix_micros(
        "source_file_modification_time"
    )
    max_delay_seconds = (
        F.max("delay_micros").cast("decimal(19, 0)") / _MICROS_PER_SECOND
    )
    return (
        weather.groupBy("source_file_path", "station_id")
        .agg(
            *_count_and_date_range_aggs(),
            F.max("ingested_at").alias("ingested_at"),
            F.max(delay).alias("delay_micros"),
        )
        .groupBy("source_file_path")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("station_id").alias("n_stations"),
            *_overall_date_range_aggs(),
            F.max("ingested_at").alias("last_ingested_at"),
            F.floor(max_delay_seconds).cast("bigint").alias("max_delay_seconds"),
        )
    )


def control_totals(weather: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count, value sum and date range per `keys` for load reconciliation."""
    n_rows, *date_range = _count_and_date_range_aggs()
    return weather.groupBy(*keys).agg(
        n_rows, exact_sum("data_value").alias("value_sum"), *date_range
    )


def _count_and_date_range_aggs() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]


def _overall_date_range_aggs() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _share_within_group(group_col: str) -> Column:
    """Return each flag's share of its group's `n_rows`. The window holds only one row per flag."""
    return (
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(group_col))
    ).alias("share")
