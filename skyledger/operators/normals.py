"""Monthly climate normals and seasonal temperature curves per station."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import MONTHS, season_angle
from skyledger.operators.daily import MIN_DAYS_PER_MONTH, daily_highs, daily_values


def monthly_normals(
    weather: DataFrame,
    first_year: int = 1991,
    last_year: int = 2020,
    min_days: int = MIN_DAYS_PER_MONTH,
) -> DataFrame:
    """Compute the normal high, low and daily precipitation per station and calendar month.

    A normal is the mean of the period's monthly means, in degrees Celsius or millimetres per day.
    Months with fewer than `min_days` days of data are excluded.
    """
    period = (datetime.date(first_year, 1, 1), datetime.date(last_year, 12, 31))
    return (
        daily_values(
            weather.where(F.col("date").between(*period)), "TMAX", "TMIN", "PRCP"
        )
        .groupBy("station_id", "element", F.trunc("date", "month").alias("month_start"))
        .agg((F.avg("value") / 10).alias("mean"), F.count("*").alias("n_days"))
        .where(F.col("n_days") >= min_days)
        .groupBy("station_id", "element", F.month("month_start").alias("month"))
        .agg(
            F.count("*").alias("n_years"),
            F.avg("mean").alias("normal"),
            F.min("mean").alias("lowest_mean"),
            F.max("mean").alias("highest_mean"),
        )
    )


def fit_seasonal_curve(weather: DataFrame) -> DataFrame:
    """Fit `level_c + cos_c * cos(angle) + sin_c * sin(angle)` to each station's daily highs.

    Least squares needs only means and covariances, so the fit is one aggregation followed by a
    two-by-two system solved in closed form. Stations need highs in all twelve calendar months.
    """
    angle = season_angle(F.col("date"))
    moments = (
        daily_highs(weather)
        .withColumns({"y": F.col("high") / 10, "c": F.cos(angle), "s": F.sin(angle)})
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_days"),
            F.expr("bit_count(bit_or(shiftleft(1, month(date))))").alias("n_months"),
            *(F.avg(term).alias(term) for term in "ycs"),
            *(
                F.covar_pop(*pair).alias(pair)
                for pair in ("yy", "yc", "ys", "cc", "cs", "ss")
            ),
        )
        .where(F.col("n_months") == len(MONTHS))
    )
    return moments.withColumns(
        {
            "cos_c": F.expr("(yc * ss - ys * cs) / (cc * ss - cs * cs)"),
            "sin_c": F.expr("(ys * cc - yc * cs) / (cc * ss - cs * cs)"),
        }
    ).selectExpr(
        "station_id",
        "n_days",
        "y - cos_c * c - sin_c * s AS level_c",
        "cos_c",
        "sin_c",
        "sqrt(greatest(yy - cos_c * yc - sin_c * ys, 0)) AS rmse_c",
    )
