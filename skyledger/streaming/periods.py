"""Incremental sessionization of observations into reporting periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.pruning import prune_by_stations
from skyledger.workspace import checkpoint_eagerly

PERIODS_SCHEMA = "station_id string, start_date date, end_date date, n_rows long"


def compute_period_changes(
    observations: DataFrame, periods: DataFrame, max_pause_days: int
) -> DataFrame:
    """Return the periods that `observations` create or update, marking superseded ones `deleted`.

    Spark's session windows can only be updated with a watermark, which would drop late rows. Instead,
    rows are aggregated into partial periods and merged with each station's existing `periods`. The
    number of both is bounded by the number of calendar days, regardless of a station's row count.
    """
    valid_df = observations.dropna(subset=["station_id", "date"])
    existing_df = prune_by_stations(
        periods, checkpoint_eagerly(valid_df.select("station_id").distinct())
    )
    intervals_df = (
        _build_partial_periods(valid_df, max_pause_days)
        .withColumn("is_new", F.lit(True))
        .unionByName(existing_df.withColumn("is_new", F.lit(False)))
    )
    start = F.col("start_date")
    window = Window.partitionBy("station_id").orderBy("start_date")
    prev_max_end = F.max(_epoch_day("end_date")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_period_start = F.coalesce(
        _epoch_day("start_date") - prev_max_end > max_pause_days, F.lit(True)
    )
    superseded_start = F.when(~F.col("is_new") & (start > F.col("opening")), start)
    return (
        intervals_df.withColumn("opening", F.when(is_period_start, start))
        .withColumn("opening", F.max("opening").over(window))
        .groupBy("station_id", "opening")
        .agg(
            F.max("end_date").alias("end_date"),
            F.sum("n_rows").alias("n_rows"),
            F.bool_or("is_new").alias("changed"),
            F.collect_list(superseded_start).alias("absorbed"),
        )
        .where("changed")
        .withColumn(
            "start_date", F.explode(F.array_append("absorbed", F.col("opening")))
        )
        .select(*periods.columns, (start > F.col("opening")).alias("deleted"))
    )


def _build_partial_periods(df: DataFrame, max_pause_days: int) -> DataFrame:
    """Aggregate rows into date buckets too narrow to contain a gap longer than `max_pause_days`."""
    return (
        df.groupBy(
            "station_id",
            F.floor(_epoch_day("date") / (max_pause_days + 1)).alias("stretch"),
        )
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_rows"),
        )
        .drop("stretch")
    )


def _epoch_day(date_column: str) -> Column:
    return F.unix_date(date_column).cast("long")
