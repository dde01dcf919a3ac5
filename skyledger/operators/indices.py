"""Temperature indices for energy planning, agriculture and climate reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.codes import TEMPERATURES
from skyledger.operators.daily import MIN_DAYS_PER_YEAR, daily_values, invert_tmin
from skyledger.operators.observations import pivot_elements


def degree_days(
    weather: DataFrame, base_c: float = 18, growing_base_c: float = 10
) -> DataFrame:
    """Compute heating, cooling and growing degree days per station and year.

    The daily mean is the average of TMAX and TMIN. Heating degree days sum its shortfall below
    `base_c`, cooling degree days its excess over `base_c`, and growing degree days its excess over
    `growing_base_c`. Only days with both readings are included; `n_days` counts them.
    """
    mean_c = F.col("mean_c")
    deltas = {
        "heating": base_c - mean_c,
        "cooling": mean_c - base_c,
        "growing": mean_c - growing_base_c,
    }
    return (
        pivot_elements(weather, *TEMPERATURES)
        .dropna()
        .withColumn("mean_c", (F.col("TMAX").cast("double") + F.col("TMIN")) / 20)
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            *(
                F.sum(F.greatest(delta, F.lit(0.0))).alias(f"{kind}_degree_days")
                for kind, delta in deltas.items()
            ),
        )
    )


def frost_free_seasons(
    weather: DataFrame, stations: DataFrame, min_days: int = MIN_DAYS_PER_YEAR
) -> DataFrame:
    """Find the last spring frost, first autumn frost and frost-free days per station and season.

    Frost is a low below 0 degrees Celsius. A season is the 12 months centred on 1 July (1 January
    in the southern hemisphere), labelled with that date's year, and needs at least `min_days` lows.
    If either half has no frost, its frost date and `frost_free_days` are null.
    """
    month_offsets = stations.where(F.col("latitude").isNotNull()).select(
        "station_id",
        F.when(F.col("latitude") >= 0, 0).otherwise(6).alias("months_ahead"),
    )
    shifted_date = F.add_months("date", "months_ahead")
    is_frost = F.col("value") < 0
    is_spring = F.month(shifted_date) < 7
    return (
        daily_values(weather, "TMIN")
        .join(month_offsets, "station_id")
        .groupBy("station_id", F.year(shifted_date).alias("season"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_frost).alias("n_frost_days"),
            F.max(F.when(is_frost & is_spring, F.col("date"))).alias(
                "last_spring_frost"
            ),
            F.min(F.when(is_frost & ~is_spring, F.col("date"))).alias(
                "first_autumn_frost"
            ),
        )
        .where(F.col("n_days") >= min_days)
        .withColumn(
            "frost_free_days", F.datediff("first_autumn_frost", "last_spring_frost") - 1
        )
    )


def daily_record_counts(weather: DataFrame) -> DataFrame:
    """Count the highs and lows per year that broke their station's record for the calendar day.

    In a stationary climate, the n-th reading for a calendar day sets a record with probability 1/n.
    `n_expected` sums these probabilities, so warming shows as more record highs and fewer record
    lows than expected. Each calendar day's first reading is excluded, and ties are not records.
    """
    calendar_day_window = Window.partitionBy(
        "station_id", "element", "month_day"
    ).orderBy("date")
    prior_years = calendar_day_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_values(weather, *TEMPERATURES, in_sequence=True)
        .withColumns(
            {
                "month_day": F.month("date") * 100 + F.day("date"),
                "extreme": invert_tmin(F.col("value")),
            }
        )
        .withColumns(
            {
                "to_beat": F.max("extreme").over(prior_years),
                "n_earlier": F.count("*").over(prior_years),
            }
        )
        .where("n_earlier > 0")
        .groupBy(F.year("date").alias("year"), "element")
        .agg(
            F.count("*").alias("n_contests"),
            F.count_if(F.col("extreme") > F.col("to_beat")).alias("n_records"),
            F.sum(1 / (F.col("n_earlier") + 1)).alias("n_expected"),
        )
    )
