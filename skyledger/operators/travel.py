"""Travel recommendations based on a target range of daily highs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.units import to_fahrenheit, mean_within_fahrenheit
from skyledger.operators.daily import (
    MIN_DAYS_PER_MONTH,
    WET_DAY_THRESHOLD_TENTHS,
    daily_highs,
)
from skyledger.operators.observations import pivot_elements


@dataclass(frozen=True)
class ComfortCriteria:
    """Inclusive target range of daily highs and the minimum days needed to evaluate a station."""

    low_f: float = 65
    high_f: float = 80
    min_days: int = MIN_DAYS_PER_MONTH

    def holds_mean(self, total: Column, count: Column) -> Column:
        return mean_within_fahrenheit(total, count, self.low_f, self.high_f)


def vacation_stations(
    weather: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    month: int = 2,
    criteria: ComfortCriteria = ComfortCriteria(),
) -> DataFrame:
    """Return stations whose mean daily high for the given calendar month is in the target range."""
    monthly_stats = _monthly_comfort_by_station(
        weather.where(F.month("date") == month), stations, countries, criteria
    )
    return monthly_stats.where(
        criteria.holds_mean(F.col("high_sum"), F.col("n_days"))
    ).select(
        "station_id",
        "station_name",
        "country",
        "latitude",
        "longitude",
        to_fahrenheit(F.col("high_sum") / F.col("n_days")).alias("avg_high_f"),
        "n_days",
        "days_in_range",
    )


def vacation_top_by_month(
    weather: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    top_n: int = 20,
    criteria: ComfortCriteria = ComfortCriteria(),
) -> DataFrame:
    """Return the `top_n` stations per calendar month by share of days in the target range.

    Spark applies the rank limit in every task before the shuffle, so the twelve window partitions
    receive only each task's top rows.
    """
    rank_window = Window.partitionBy("month").orderBy(*recommendation_order())
    return (
        _monthly_comfort_by_station(weather, stations, countries, criteria)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "month",
            "place",
            "station_id",
            "station_name",
            "country",
            "n_days",
            "days_in_range",
        )
    )


def best_travel_months(
    weather: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    criteria: ComfortCriteria = ComfortCriteria(),
) -> DataFrame:
    """Return the calendar month with the largest share of fine days for each station.

    A fine day is dry and has a high in the target range. Only days with both readings are counted.
    Stations with no fine days are omitted.
    """
    is_fine = criteria.holds_mean(F.col("TMAX"), F.lit(1)) & (
        F.col("PRCP") < WET_DAY_THRESHOLD_TENTHS
    )
    rank_window = Window.partitionBy("station_id").orderBy(
        F.desc(F.col("n_fine_days") / F.col("n_days")), F.desc("n_days"), "month"
    )
    return (
        pivot_elements(weather, "TMAX", "PRCP")
        .dropna()
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(F.count("*").alias("n_days"), F.count_if(is_fine).alias("n_fine_days"))
        .where((F.col("n_days") >= criteria.min_days) & (F.col("n_fine_days") > 0))
        .withColumn("place", F.row_number().over(rank_window))
        .where("place = 1")
        .join(stations.join(countries, "country_code", "left"), "station_id")
        .select(
            "station_id", "station_name", "country", "month", "n_days", "n_fine_days"
        )
    )


def count_comfortable_days(
    weather: DataFrame, criteria: ComfortCriteria, *periods: Column
) -> DataFrame:
    """Compute `n_days`, `days_in_range` and `high_sum` per station and period.

    Groups with fewer than `criteria.min_days` daily highs are dropped.
    """
    return (
        daily_highs(weather)
        .groupBy("station_id", *periods)
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(criteria.holds_mean(F.col("high"), F.lit(1))).alias(
                "days_in_range"
            ),
            F.sum(F.col("high").cast("double")).alias("high_sum"),
        )
        .where(F.col("n_days") >= criteria.min_days)
    )


def recommendation_order() -> list[Column]:
    """Return the ranking sort keys: share of days in range, then day count, then station ID."""
    share = F.col("days_in_range") / F.col("n_days")
    return [share.desc(), F.desc("n_days"), F.asc("station_id")]


def _monthly_comfort_by_station(
    weather: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    criteria: ComfortCriteria,
) -> DataFrame:
    monthly_stats = count_comfortable_days(
        weather, criteria, F.month("date").alias("month")
    )
    return monthly_stats.join(
        stations.join(countries, "country_code", "left"), "station_id"
    )
