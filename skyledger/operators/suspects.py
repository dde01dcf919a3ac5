"""Data quality checks for the internal, temporal and spatial consistency of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.codes import TEMPERATURES
from skyledger.functions.dates import streak_id
from skyledger.functions.geo import is_valid_coordinate
from skyledger.operators.daily import (
    daily_highs,
    daily_values,
    explode_day_mask,
    observed_months,
    aggregate_daily,
    filter_complete_readings,
    filter_usable_readings,
)
from skyledger.operators.observations import pivot_elements
from skyledger.workspace import materialize_to_parquet


def find_inconsistent_days(weather: DataFrame) -> DataFrame:
    """Find station-days with a low above the high, or with snowfall but no precipitation."""

    def build_rule(
        name: str, is_violated: Column, suspect_col: str, other_col: str
    ) -> Column:
        return F.struct(
            F.lit(name).alias("rule"),
            F.col(suspect_col).alias("suspect_value"),
            F.col(other_col).alias("other_value"),
            is_violated.alias("broken"),
        )

    low_above_high = F.col("TMIN") > F.col("TMAX")
    snow_without_precipitation = (F.col("SNOW") > 0) & (F.col("PRCP") == 0)
    rules = F.array(
        build_rule("low_above_high", low_above_high, "TMIN", "TMAX"),
        build_rule(
            "snow_without_precipitation", snow_without_precipitation, "SNOW", "PRCP"
        ),
    )
    return (
        pivot_elements(weather, "TMAX", "TMIN", "PRCP", "SNOW")
        .where(low_above_high | snow_without_precipitation)
        .select("station_id", "date", F.inline(rules))
        .where("broken")
        .drop("broken")
    )


def find_temperature_outliers(
    weather: DataFrame, max_deviations: float = 6, min_readings: int = 20
) -> DataFrame:
    """Find unflagged temperatures far from the median for their station and calendar month.

    Distance is measured in median absolute deviations (`mad`), which are robust to outliers.
    Both medians are exact and computed from weighted histograms: each window partition holds one
    row per distinct temperature and year, regardless of how many readings or days have that value.
    """
    month_window = Window.partitionBy("station_id", "element", "month")
    deviation = F.abs(F.col("data_value") - F.col("median_value"))
    outliers = (
        observed_months(
            filter_usable_readings(weather, *TEMPERATURES),
            ["station_id", "element", "data_value"],
        )
        .withColumn("month", F.month("month_start"))
        .withColumns(
            {
                "n_judged": F.sum("n_days").over(month_window),
                "median_value": F.percentile("data_value", 0.5, F.col("n_days")).over(
                    month_window
                ),
            }
        )
        .where(F.col("n_judged") >= min_readings)
        .withColumn(
            "mad", F.percentile(deviation, 0.5, F.col("n_days")).over(month_window)
        )
        .where((F.col("mad") > 0) & (deviation > max_deviations * F.col("mad")))
    )
    return explode_day_mask(outliers, F.col("day_mask")).select(
        "station_id", "date", "element", "data_value", "median_value", "mad"
    )


def find_temperature_spikes(weather: DataFrame, max_jump: int = 250) -> DataFrame:
    """Find unflagged temperatures more than `max_jump` above or below both adjacent days.

    `max_jump` is in tenths of a degree. Unlike the outlier check, this needs no historical
    baseline, so it also covers a station's first weeks.
    """
    date_window = Window.partitionBy("station_id", "element").orderBy("date")
    adjacent_values = {
        "value_before": F.lag("value").over(date_window),
        "value_after": F.lead("value").over(date_window),
    }
    span_days = F.datediff(
        F.lead("date").over(date_window), F.lag("date").over(date_window)
    )
    value = F.col("value").cast("double")
    jump = F.greatest(
        value - F.greatest(*adjacent_values), F.least(*adjacent_values) - value
    )
    return (
        daily_values(weather, *TEMPERATURES, in_sequence=True)
        .withColumns({**adjacent_values, "span": span_days})
        .where((F.col("span") == 2) & (jump > max_jump))
        .selectExpr(
            "station_id", "element", "date", "value AS data_value", *adjacent_values
        )
    )


def find_stuck_sensor_runs(weather: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive days with identical temperatures and count their flagged days."""
    series_keys = ("station_id", "element")
    values = {"data_value": F.col("data_value"), "flagged": F.isnotnull("q_flag")}
    days = aggregate_daily(
        filter_complete_readings(weather, *TEMPERATURES),
        series_keys,
        values,
        in_sequence=True,
    )
    if min_days > 1:
        # Most values differ from both adjacent days, so filter them out before assigning streaks.
        window = Window.partitionBy(*series_keys).orderBy("date")
        adjacent = F.lag("data_value").over(window), F.lead("data_value").over(window)
        days = days.withColumn("repeats", F.col("data_value").isin(*adjacent)).where(
            "repeats"
        )
    return (
        days.withColumn("streak", streak_id(series_keys, same=["data_value"]))
        .groupBy(*series_keys, "data_value", "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.count_if("flagged").alias("n_flagged_days"),
        )
        .where(F.col("n_days") >= min_days)
        .select(
            *series_keys,
            "start_date",
            "end_date",
            "n_days",
            "data_value",
            "n_flagged_days",
        )
    )


def find_neighbour_disagreements(
    weather: DataFrame,
    stations: DataFrame,
    max_difference: int = 100,
    min_stations: int = 3,
) -> DataFrame:
    """Find highs more than `max_difference` from the daily median of their 1-degree grid cell.

    `max_difference` is in tenths of a degree. A cheap first aggregation finds the few cell-days
    whose range exceeds it. Their medians are computed in a second aggregation and joined back,
    which avoids putting a dense cell into a single window partition.
    """
    cells = stations.where(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    ).selectExpr(
        "station_id", "floor(latitude) AS cell_row", "floor(longitude) AS cell_column"
    )
    cell_day_keys = ["date", "cell_row", "cell_column"]
    highs = daily_highs(weather).join(cells, "station_id")
    suspect_days = (
        highs.groupBy(cell_day_keys)
        .agg(
            F.count("*").alias("n_stations"),
            F.expr("cast(max(high) AS decimal(20, 0)) - min(high) AS spread"),
        )
        .where(
            (F.col("n_stations") >= min_stations) & (F.col("spread") > max_difference)
        )
    )
    candidates = materialize_to_parquet(
        highs.join(suspect_days, cell_day_keys), "disputed-highs"
    )
    medians = candidates.groupBy(cell_day_keys).agg(
        F.median("high").alias("cell_median")
    )
    return (
        candidates.join(medians, cell_day_keys)
        .where(F.abs(F.col("high") - F.col("cell_median")) > max_difference)
        .select("station_id", "date", "high", "cell_median", "n_stations")
    )
