"""Weather extremes: state records, heat waves, dry spells and heavy precipitation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.codes import CORE_ELEMENTS
from skyledger.functions.dates import streak_id
from skyledger.operators.daily import (
    MIN_DAYS_PER_YEAR,
    WET_DAY_THRESHOLD_TENTHS,
    daily_highs,
    daily_max,
    observed_months,
    invert_tmin,
    filter_usable_readings,
)
from skyledger.operators.joins import join_dimension
from skyledger.operators.stations import filter_us_states
from skyledger.workspace import checkpoint_eagerly


def us_state_records(
    weather: DataFrame, stations: DataFrame, states: DataFrame
) -> DataFrame:
    """Return each U.S. state's record per core element, and where and when it was first set.

    The record is the minimum for TMIN and the maximum otherwise. The first scan aggregates extremes
    per station to find the record holders. The second dates and counts the rows equal to a record.
    """
    us_stations = stations.join(filter_us_states(states), "state_code").select(
        "station_id", "station_name", "state_code", "state"
    )
    core_readings = filter_usable_readings(weather, *CORE_ELEMENTS)
    station_ids = us_stations.select("station_id")
    us_readings = join_dimension(
        core_readings, station_ids, ["station_id"], "left_semi"
    ).select(
        "station_id",
        "element",
        "date",
        invert_tmin(F.col("data_value")).alias("extreme"),
    )
    rank_window = Window.partitionBy("state_code", "element").orderBy(F.desc("extreme"))
    record_holders = checkpoint_eagerly(
        us_readings.groupBy("station_id", "element")
        .agg(F.max("extreme").alias("extreme"))
        .join(us_stations, "station_id")
        .withColumn("rank", F.rank().over(rank_window))
        .where("rank = 1")
    )

    join_keys = ["station_id", "element", "extreme"]
    first_occurrence = F.min(
        F.struct(F.col("first_date").alias("date"), "station_id", "station_name")
    )
    return (
        observed_months(
            join_dimension(
                us_readings, record_holders.select(join_keys), join_keys, "left_semi"
            ),
            join_keys,
        )
        .join(record_holders, join_keys)
        .groupBy(
            "state_code",
            "element",
            "state",
            invert_tmin(F.col("extreme")).alias("record_value"),
        )
        .agg(first_occurrence.alias("first_set"), F.sum("n_days").alias("n_times"))
        .select(
            "state_code", "element", "state", "record_value", "first_set.*", "n_times"
        )
    )


def heat_waves(
    weather: DataFrame,
    percentile: int = 90,
    min_days: int = 3,
    min_highs: int = MIN_DAYS_PER_YEAR,
) -> DataFrame:
    """Find runs of consecutive days with highs above the station's `percentile` of daily highs."""
    station_window = Window.partitionBy("station_id")
    # Subtract an epsilon so that floating-point error can't push an integer rank up by one.
    threshold = F.expr(
        f"percentile_disc({percentile / 100 - 1e-12}D) WITHIN GROUP (ORDER BY high)"
    )
    hot_days = (
        daily_highs(weather, in_sequence=True)
        .withColumns(
            {
                "threshold": threshold.over(station_window),
                "n_highs": F.count("*").over(station_window),
            }
        )
        .where((F.col("n_highs") >= min_highs) & (F.col("high") > F.col("threshold")))
    )
    return (
        hot_days.withColumn("streak", streak_id(["station_id"]))
        .groupBy("station_id", "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            (F.max("high") / 10).alias("peak_c"),
            (F.max("threshold") / 10).alias("threshold_c"),
        )
        .where(F.col("n_days") >= min_days)
        .drop("streak")
    )


def yearly_precipitation_indices(
    weather: DataFrame, wet_threshold_tenths: int = WET_DAY_THRESHOLD_TENTHS
) -> DataFrame:
    """Compute total precipitation, wet days and the longest dry spell per station and year."""
    group_keys = ("station_id", "year")
    spells = (
        daily_max(weather, "PRCP", "amount", in_sequence=True)
        .withColumns(
            {"year": F.year("date"), "wet": F.col("amount") >= wet_threshold_tenths}
        )
        .withColumn("streak", streak_id(["station_id"], same=["year", "wet"]))
        .groupBy(*group_keys, "wet", "streak")
        .agg(
            F.count("*").alias("length"),
            F.min("date").alias("start"),
            F.sum(F.col("amount").cast("double")).alias("amount"),
        )
    )
    is_wet, length = F.col("wet"), F.col("length")
    longest_then_earliest = F.struct(-length, "start")
    return spells.groupBy(*group_keys).agg(
        F.sum(length).alias("n_days"),
        F.sum(F.when(is_wet, length).otherwise(0)).alias("n_wet_days"),
        (F.sum("amount") / 10).alias("total_mm"),
        F.max(F.when(is_wet, 0).otherwise(length)).alias("longest_dry_days"),
        F.min_by("start", F.when(~is_wet, longest_then_earliest)).alias("dry_start"),
    )


def wettest_days(weather: DataFrame, n_days: int = 5) -> DataFrame:
    """Return the maximum rolling `n_days` precipitation total per station and year.

    Windows are dated by their last day. Those with missing days are excluded, not zero-filled.
    """
    station_window = Window.partitionBy("station_id").orderBy("date")
    rolling_total = F.sum(F.col("amount").cast("double")).over(
        station_window.rowsBetween(1 - n_days, 0)
    )
    return (
        daily_max(weather, "PRCP", "amount", in_sequence=True)
        .withColumns(
            {
                "total": rolling_total,
                "start": F.lag("date", n_days - 1).over(station_window),
            }
        )
        .where(F.datediff("date", "start") == n_days - 1)
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(
            (F.max("total") / 10).alias("total_mm"),
            F.max_by("date", F.struct("total", -F.unix_date("date"))).alias("end_date"),
            F.count("*").alias("n_windows"),
        )
    )
