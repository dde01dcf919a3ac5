"""Approximate summary statistics for a very large fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.codes import CORE_ELEMENTS
from skyledger.operators.daily import filter_usable_readings
from skyledger.operators.joins import join_dimension

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_BITS = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_station_counts(weather: DataFrame) -> DataFrame:
    """Estimate distinct station counts for each core element per year, per decade and overall.

    One sketch is built per element and year. Decades and the total are unions of those sketches,
    so the observations are read once.
    """
    yearly_sketches = (
        filter_usable_readings(weather, *CORE_ELEMENTS)
        .groupBy("element", F.year("date").alias("year"), "station_id")
        .agg(F.count("*").alias("n_obs"))
        .groupBy("element", "year")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            # Hash the IDs first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("station_id"), _HLL_BITS).alias("stations"),
        )
    )
    year = F.col("year")
    periods = F.create_map(
        F.lit("year"),
        year,
        F.lit("decade"),
        year - F.pmod(year, F.lit(10)),
        F.lit("all"),
        F.lit(0),
    )
    return (
        yearly_sketches.select("*", F.explode(periods).alias("level", "period_start"))
        .groupBy("element", "level", "period_start")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
        )
    )


def approx_value_quantiles(
    weather: DataFrame, stations: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per country, core element and calendar month."""
    station_countries = stations.where(F.col("country_code").isNotNull()).select(
        "station_id", "country_code"
    )
    readings = filter_usable_readings(weather, *CORE_ELEMENTS).select(
        "station_id", "element", F.month("date").alias("month"), "data_value"
    )
    estimates = F.percentile_approx(
        "data_value", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        join_dimension(readings, station_countries, ["station_id"])
        .groupBy("country_code", "element", "month")
        .agg(F.count("*").alias("n_obs"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(_QUANTILES)})
        .drop("estimates")
    )


def find_skewed_stations(weather: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return stations that account for at least `min_percent` of all rows with a station ID.

    Counting one dictionary-encoded column with partial aggregation costs no more than a
    frequent-items sketch, so `approx_rows` is in fact exact.
    """
    counts = (
        weather.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count("*").alias("approx_rows"))
    )
    # Summing the counts reuses their shuffle, so the facts are scanned once.
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    ).where(F.col("approx_rows") * 100 >= F.col("total_rows") * min_percent)
