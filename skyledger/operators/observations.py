"""Row-level fact transforms: cleaning, enrichment, pivoting, ID generation and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.frames import union_all
from skyledger.functions.codes import CORE_ELEMENTS
from skyledger.functions.text import stable_id
from skyledger.functions.units import to_metric_units, get_unit
from skyledger.operators.daily import (
    explode_day_mask,
    observed_months,
    filter_usable_readings,
)
from skyledger.operators.joins import join_dimension
from skyledger.operators.partitioning import split_skewed_stations
from skyledger.schemas import GRAIN


def has_complete_key() -> Column:
    """Return a predicate that is true when station, date and element are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in GRAIN))


def valid_observations(weather: DataFrame) -> DataFrame:
    """Return complete, unflagged readings, adding values in degrees Celsius or millimetres."""
    element = F.col("element")
    return (
        filter_usable_readings(weather)
        .where(element.isNotNull())
        .select(
            *GRAIN,
            "data_value",
            to_metric_units(F.col("data_value"), element).alias("measure"),
            get_unit(element).alias("unit"),
        )
    )


def enrich_observations(
    weather: DataFrame, stations: DataFrame, countries: DataFrame, states: DataFrame
) -> DataFrame:
    """Add station name and location to observations, dropping unmatched stations and countries."""
    location_cols = (
        "station_name",
        "latitude",
        "longitude",
        "elevation",
        "country",
        "state",
    )
    locations = (
        stations.join(countries, "country_code")
        .join(states, "state_code", "left")
        .select("station_id", *location_cols)
    )
    return join_dimension(
        weather.select(*GRAIN, "data_value", "q_flag"), locations, ["station_id"]
    )


def pivot_elements(weather: DataFrame, *elements: str) -> DataFrame:
    """Pivot `elements` to columns per station and date, using min for TMIN and max for the rest."""

    def agg_element(element: str) -> Column:
        agg_func = F.min if element == "TMIN" else F.max
        return agg_func(F.when(F.col("element") == element, F.col("data_value"))).alias(
            element
        )

    return (
        filter_usable_readings(weather, *elements)
        .groupBy("station_id", "date")
        .agg(*map(agg_element, elements))
    )


def daily_wide(weather: DataFrame) -> DataFrame:
    """Return the five core elements per station and date in metric units, or null if missing."""
    return pivot_elements(weather, *CORE_ELEMENTS).select(
        "station_id",
        "date",
        (F.col("TMAX") / 10).alias("tmax_c"),
        (F.col("TMIN") / 10).alias("tmin_c"),
        (F.col("PRCP") / 10).alias("prcp_mm"),
        F.col("SNOW").alias("snow_mm"),
        F.col("SNWD").alias("snwd_mm"),
    )


def observation_ids(weather: DataFrame) -> DataFrame:
    """Generate a deterministic hexadecimal ID for each distinct station, date and element."""
    months = observed_months(
        weather.where(has_complete_key()), ["station_id", "element"]
    )
    key_id = stable_id(*(F.col(name).cast("string") for name in GRAIN))
    return explode_day_mask(months, F.col("day_mask")).select(
        *GRAIN, key_id.alias("observation_id")
    )


def deduplicate_by_key(df: DataFrame, *order_cols: str) -> DataFrame:
    """Keep the row with the largest `order_cols` values for each station, date and element.

    Nulls rank lowest, the other columns break ties, and `n_versions` counts the key's rows. Unlike
    a window, an aggregation reduces a skewed station's rows before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*GRAIN, *order_cols)]
    top_row = F.max(F.struct(*order_cols, *other_cols)).alias("best")
    deduplicated = union_all(
        part.groupBy(*GRAIN).agg(top_row, F.count("*").alias("n_versions"))
        for part in split_skewed_stations(df.where(has_complete_key()))
    )
    return deduplicated.select(*GRAIN, "best.*", "n_versions").select(
        *df.columns, "n_versions"
    )


def get_latest_versions(weather: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each key, breaking ties by largest value."""
    return deduplicate_by_key(weather, "ingested_at", "data_value")
