"""Detection of months whose daily values were copied from another month or station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.daily import MIN_DAYS_PER_MONTH, filter_complete_readings
from skyledger.operators.joins import join_dimension
from skyledger.workspace import materialize_to_parquet

_ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW")
_MIN_DISTINCT_VALUES = 3
_MONTH_KEYS = ["station_id", "element", "month_start"]
_FINGERPRINT_KEYS = ["element", "sheet"]


def find_copied_months(weather: DataFrame) -> DataFrame:
    """Find duplicated months, with their match counts and earliest match.

    Two months of an element match if they have the same values and gaps on every day of the month
    that exists in both. A month needs at least 20 observed days and three distinct nonzero values.
    Flagged readings are included; `n_flagged_days` counts days the source flagged as duplicates.

    To avoid a pairwise self-join, each month gets a fingerprint (`sheet`) for every prefix of its
    values from 28 days to its full length. A full-length entry matches all others with the same
    fingerprint, while a truncated one matches only full-length entries. Matches are then counted by
    aggregation, however many months share a fingerprint.
    """
    entries = _entries(
        materialize_to_parquet(_get_distinctive_months(weather), "months")
    )
    is_full_month = F.col("is_whole")
    count_exprs = {"n": F.count("*"), "n_whole": F.count_if(is_full_month)}
    fingerprint_stats = entries.groupBy(*_FINGERPRINT_KEYS).agg(
        *(count.alias(name) for name, count in count_exprs.items()),
        F.min("who").alias("first"),
        F.min(F.when(is_full_month, F.col("who"))).alias("first_whole"),
    )
    entries = _join_totals(
        entries, fingerprint_stats.where("n > 1 AND n_whole > 0"), _FINGERPRINT_KEYS
    )
    second_earliest = (
        entries.where("who <> first")
        .groupBy(*_FINGERPRINT_KEYS)
        .agg(F.min("who").alias("second"))
    )
    station_counts = entries.groupBy(*_FINGERPRINT_KEYS, "station_id").agg(
        *(count.alias(f"{name}_here") for name, count in count_exprs.items())
    )
    entries = _join_totals(
        _join_totals(entries, second_earliest, _FINGERPRINT_KEYS),
        station_counts,
        [*_FINGERPRINT_KEYS, "station_id"],
    )

    def count_matches(suffix: str) -> Column:
        return F.sum(
            F.when(is_full_month, F.col(f"n{suffix}") - 1).otherwise(
                F.col(f"n_whole{suffix}")
            )
        )

    earliest_match = F.expr(
        "CASE WHEN NOT is_whole THEN first_whole WHEN who = first THEN second END"
    )
    return (
        entries.groupBy(*_MONTH_KEYS, "n_days", "n_flagged_days")
        .agg(
            count_matches("_here").alias("n_same_station"),
            (count_matches("") - count_matches("_here")).alias("n_other_station"),
            F.min(F.coalesce(earliest_match, "first")).alias("match"),
        )
        .withColumn("match_station_id", F.col("match.station_id"))
        .withColumn("match_month", F.col("match.month_start"))
        .drop("match")
    )


def _get_distinctive_months(weather: DataFrame) -> DataFrame:
    """Return months too varied to match by chance, with a `values` array for days 1 to 31."""
    day_values = (
        F.expr(f"max(data_value) FILTER (WHERE day = {day})") for day in range(1, 32)
    )
    n_flagged = F.expr("bit_count(bit_or(if(q_flag = 'D', shiftleft(1L, day), 0L)))")
    non_null_values = F.array_compact("values")
    return (
        filter_complete_readings(weather, *_ELEMENTS)
        .withColumns({"month_start": F.trunc("date", "month"), "day": F.day("date")})
        .groupBy(*_MONTH_KEYS)
        .agg(
            F.array(*day_values).alias("values"),
            n_flagged.cast("long").alias("n_flagged_days"),
        )
        .withColumn("n_days", F.size(non_null_values).cast("long"))
        .where(F.col("n_days") >= MIN_DAYS_PER_MONTH)
        .where(
            F.size(F.array_distinct(F.array_remove(non_null_values, 0)))
            >= _MIN_DISTINCT_VALUES
        )
    )


def _entries(months: DataFrame) -> DataFrame:
    month_length = F.day(F.last_day("month_start"))
    return months.withColumn(
        "length", F.explode(F.sequence(F.lit(28), month_length))
    ).select(
        *_MONTH_KEYS,
        "n_days",
        "n_flagged_days",
        F.array_join(
            F.slice("values", 1, "length").cast("array<string>"), ",", ""
        ).alias("sheet"),
        (F.col("length") == month_length).alias("is_whole"),
        F.struct("month_start", "station_id").alias("who"),
    )


def _join_totals(
    entries: DataFrame, totals: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add `totals` with a broadcast or salted join, since common fingerprints are hot keys."""
    return materialize_to_parquet(
        join_dimension(entries, materialize_to_parquet(totals, "sheets"), join_keys),
        "entries",
    )
