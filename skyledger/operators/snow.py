"""High-elevation snowpack trends and seasonal snow cover statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.units import feet_to_metres
from skyledger.operators.daily import daily_max, filter_usable_readings
from skyledger.operators.pruning import prune_by_stations


def snowpack_by_year(
    weather: DataFrame,
    stations: DataFrame,
    states: DataFrame,
    state: str = "COLORADO",
    month: int = 1,
    above_feet: float = 10_000,
) -> DataFrame:
    """Compute the mean snow depth in `month` per year at a state's high-elevation stations.

    `change_mm` is the change from the most recent earlier year that has readings.
    """
    selected_state = states.where(F.col("state") == state)
    yearly_depths = (
        _high_station_years(weather, stations, selected_state, month, above_feet)
        .groupBy("year")
        .agg(
            _mean_depth().alias("avg_snwd_mm"),
            F.sum("n_obs").alias("n_obs"),
            F.count("*").alias("n_stations"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    previous_depth = F.lag("avg_snwd_mm").over(Window.orderBy("year"))
    return yearly_depths.withColumn("change_mm", F.col("avg_snwd_mm") - previous_depth)


def snowpack_slope_by_state(
    weather: DataFrame,
    stations: DataFrame,
    states: DataFrame,
    month: int = 1,
    above_feet: float = 10_000,
) -> DataFrame:
    """Compute the least-squares slope of each state's yearly snow depth; null for a single year."""
    return (
        _high_station_years(weather, stations, states, month, above_feet)
        .groupBy("state_code", "state", "year")
        .agg(_mean_depth().alias("depth"))
        .groupBy("state_code", "state")
        .agg(
            F.count("*").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope("depth", "year").alias("slope_mm_per_year"),
        )
    )


def snow_seasons(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Return first and last snow cover, days with cover and peak depth per station and season.

    A northern hemisphere season runs from July to June and is labelled by its end year. In the
    southern hemisphere, winter falls in mid-year and the season is the calendar year.
    """
    hemispheres = stations.where(F.col("latitude").isNotNull()).select(
        "station_id", (F.col("latitude") >= 0).alias("northern")
    )
    season = F.year("date") + (F.col("northern") & (F.month("date") >= 7)).cast("int")
    snow_date = F.when(F.col("depth") > 0, F.col("date"))
    peak_sort_key = F.struct("depth", -F.unix_date("date"))
    return (
        daily_max(weather, "SNWD", "depth")
        .join(hemispheres, "station_id")
        .groupBy("station_id", season.alias("season"))
        .agg(
            F.count("*").alias("n_days"),
            F.count(snow_date).alias("n_snow_days"),
            F.min(snow_date).alias("first_snow"),
            F.max(snow_date).alias("last_snow"),
            F.max("depth").alias("peak_mm"),
            F.max_by("date", peak_sort_key).alias("peak_date"),
        )
        .where(F.col("n_snow_days") > 0)
    )


def _high_station_years(
    weather: DataFrame,
    stations: DataFrame,
    states: DataFrame,
    month: int,
    above_feet: float,
) -> DataFrame:
    """Sum and count snow depths in `month` per year for each high-elevation station in `states`."""
    high_stations = (
        stations.where(F.col("elevation") > feet_to_metres(above_feet))
        .join(states, "state_code")
        .select("station_id", "state_code", "state")
    )
    return (
        filter_usable_readings(prune_by_stations(weather, high_stations), "SNWD")
        .where(F.month("date") == month)
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(
            F.sum(F.col("data_value").cast("double")).alias("depth_sum"),
            F.count("*").alias("n_obs"),
        )
        .join(high_stations, "station_id")
    )


def _mean_depth() -> Column:
    return F.sum("depth_sum") / F.sum("n_obs")
