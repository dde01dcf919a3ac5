"""Long-term precipitation statistics: return levels and the standardised precipitation index."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.distributions import normal_quantile
from skyledger.operators.daily import MIN_DAYS_PER_MONTH, MIN_DAYS_PER_YEAR, daily_max

EULER_GAMMA = 0.5772156649


def return_levels(
    weather: DataFrame, periods: tuple[int, ...] = (10, 50, 100), min_years: int = 30
) -> DataFrame:
    """Estimate each station's daily precipitation return levels for `periods`, given in years.

    A Gumbel distribution is fitted by L-moments to the maxima of years with at least 300 days of
    data. Levels are null with fewer than `min_years` such years. The mean pairwise difference is
    computed as a weighted sum of the sorted maxima, which avoids a self-join.
    """
    n, annual_max = F.count("*"), F.col("maximum")
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("maximum"))
    weight = 2 * rank - n.over(Window.partitionBy("station_id")) - 1
    scale = F.try_divide(F.sum(F.col("weight") * annual_max), n * (n - 1) * math.log(2))
    levels = (
        F.when(
            n >= min_years,
            F.avg(annual_max)
            - scale * (EULER_GAMMA + math.log(-math.log(1 - 1 / period))),
        ).alias(f"level_{period}_mm")
        for period in periods
    )
    return (
        _daily_precipitation(weather)
        .groupBy("station_id", F.year("date").alias("year"))
        .agg((F.max("amount") / 10).alias("maximum"), n.alias("n_days"))
        .where(F.col("n_days") >= MIN_DAYS_PER_YEAR)
        .withColumn("weight", weight)
        .groupBy("station_id")
        .agg(
            n.alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max(annual_max).alias("record_mm"),
            *levels,
        )
    )


def drought_index(
    weather: DataFrame, n_months: int = 3, min_years: int = 20
) -> DataFrame:
    """Compute the standardised precipitation index for the `n_months` ending in each month.

    A period needs 20 days of data in each month. It is ranked by daily mean among the station's
    `n_years` periods ending in the same calendar month, and `spi` is the normal quantile of that
    rank: below -1 is dry, above 1 is wet. Windows hold only one row per station, year and month.
    """
    rolling_window = (
        Window.partitionBy("station_id").orderBy("serial").rangeBetween(1 - n_months, 0)
    )
    season_window = Window.partitionBy("station_id", "month")
    # Sort by quotient and remainder to keep the order of the means exact for very large totals.
    rank_window = season_window.orderBy(
        F.expr("total div n_days"), F.expr("int(total % n_days) / n_days")
    )
    mean_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    return (
        _daily_precipitation(weather)
        .groupBy(
            "station_id", F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(
            F.expr("sum(cast(amount AS decimal(19, 0))) AS total"),
            F.count("*").alias("n_days"),
        )
        .where(F.col("n_days") >= MIN_DAYS_PER_MONTH)
        .withColumn("serial", F.col("year") * 12 + F.col("month"))
        .select(
            "station_id",
            "year",
            "month",
            *(
                F.sum(name).over(rolling_window).alias(name)
                for name in ("total", "n_days")
            ),
            F.count("*").over(rolling_window).alias("n_months"),
        )
        .where(F.col("n_months") == n_months)
        .withColumns({"n_years": F.count("*").over(season_window), "rank": mean_rank})
        .where(F.col("n_years") >= min_years)
        .select(
            "station_id",
            "year",
            "month",
            F.expr("double(total) / n_days / 10 AS mean_mm"),
            "n_years",
            normal_quantile(F.col("rank") / (F.col("n_years") + 1)).alias("spi"),
        )
    )


def _daily_precipitation(weather: DataFrame) -> DataFrame:
    return daily_max(weather.where("data_value >= 0"), "PRCP", "amount")
