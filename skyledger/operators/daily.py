"""Aggregation of raw readings into daily station values, the first step of most analyses.

The fact table has duplicate keys and is skewed: one station may hold a third of its rows. All
aggregations here support partial aggregation before the shuffle and return at most one row per
series and date. Window partitions over a station are therefore bounded by its number of days,
regardless of its raw row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.partitioning import choose_task_count

MIN_DAYS_PER_MONTH = 20
MIN_DAYS_PER_YEAR = 300
# A wet day has at least 1 mm of precipitation.
WET_DAY_THRESHOLD_TENTHS = 10
_BLOCK_DAYS = 16


def filter_complete_readings(weather: DataFrame, *elements: str) -> DataFrame:
    """Keep rows with a station, date and value, flagged or not, limited to `elements` if given."""
    df = weather.where(
        "station_id IS NOT NULL AND date IS NOT NULL AND data_value IS NOT NULL"
    )
    return df.where(F.col("element").isin(*elements)) if elements else df


def filter_usable_readings(weather: DataFrame, *elements: str) -> DataFrame:
    """Keep complete readings that passed all quality checks. Any `q_flag`, even a space, fails."""
    return filter_complete_readings(weather, *elements).where("q_flag IS NULL")


def aggregate_daily(
    df: DataFrame,
    series_keys: Sequence[str],
    values: Mapping[str, Column],
    agg_func: str = "max",
    in_sequence: bool = False,
) -> DataFrame:
    """Apply `agg_func` to each of `values` by `series_keys` and `date`, dropping all-null days.

    Days are pivoted into blocks of 16 per row for the shuffle. This makes the hash table and the
    shuffle much smaller than grouping by date. It also keeps adjacent days in one partition, which
    helps partial aggregation by month or year downstream.

    Set `in_sequence` if a window over each series follows. Blocks are then repartitioned and sorted
    before unpivoting, so the window needs no extra shuffle. This triggers a row count to choose the
    number of partitions, since Spark would size them by the blocks, not the rows the window sorts.
    """
    offset = f"pmod(unix_date(date), {_BLOCK_DAYS})"
    slots = range(_BLOCK_DAYS)
    blocks = (
        df.withColumns(dict(values))
        .selectExpr(
            *series_keys,
            f"date - {offset} AS block_start",
            f"{offset} AS slot",
            *values,
        )
        .groupBy(*series_keys, "block_start")
        .agg(
            *(
                F.expr(
                    f"{agg_func}({name}) FILTER (WHERE slot = {slot}) AS {name}_{slot}"
                )
                for slot in slots
                for name in values
            )
        )
    )
    if in_sequence:
        repartitioned = blocks.repartition(
            choose_task_count(df.sparkSession, df.count()), *series_keys
        )
        blocks = repartitioned.sortWithinPartitions(*series_keys, "block_start")
    stack_args = ", ".join(
        f"{slot}, " + ", ".join(f"{n}_{slot}" for n in values) for slot in slots
    )
    unpivot_expr = f"stack({_BLOCK_DAYS}, {stack_args}) AS (slot, {', '.join(values)})"
    return (
        blocks.selectExpr(*series_keys, "block_start", unpivot_expr)
        .dropna(how="all", subset=list(values))
        .selectExpr(*series_keys, "block_start + slot AS date", *values)
    )


def invert_tmin(value: Column) -> Column:
    """Apply bitwise NOT to TMIN values, so that `max` selects each element's extreme.

    The operation is its own inverse and, unlike negation, cannot overflow.
    """
    return F.when(F.col("element") == "TMIN", F.bitwise_not(value)).otherwise(value)


def daily_values(
    weather: DataFrame, *elements: str, in_sequence: bool = False
) -> DataFrame:
    """Return one usable `value` per station, element and date: min for TMIN, otherwise max."""
    daily_df = aggregate_daily(
        filter_usable_readings(weather, *elements),
        ["station_id", "element"],
        {"value": invert_tmin(F.col("data_value"))},
        in_sequence=in_sequence,
    )
    return daily_df.withColumn("value", invert_tmin(F.col("value")))


def daily_max(
    weather: DataFrame, element: str, output_col: str, in_sequence: bool = False
) -> DataFrame:
    """Return the maximum usable value of `element` per station and date as `output_col`."""
    values = {output_col: F.col("data_value")}
    return aggregate_daily(
        filter_usable_readings(weather, element),
        ["station_id"],
        values,
        in_sequence=in_sequence,
    )


def daily_highs(weather: DataFrame, in_sequence: bool = False) -> DataFrame:
    """Return the maximum usable TMAX per station and date as `high`, in tenths of a degree."""
    return daily_max(weather, "TMAX", "high", in_sequence)


def yearly_mean_highs(
    weather: DataFrame, min_days: int = MIN_DAYS_PER_YEAR
) -> DataFrame:
    """Average daily highs as `mean_c` per station and year, requiring at least `min_days` days."""
    return (
        daily_highs(weather)
        .groupBy("station_id", F.year("date").alias("year"))
        .agg((F.avg("high") / 10).alias("mean_c"), F.count("*").alias("n_days"))
        .where(F.col("n_days") >= min_days)
        .drop("n_days")
    )


def observed_months(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Encode the distinct dates of each series as one bitmask row per month.

    Bit `d` of `day_mask` is set if there is a row dated `month_start + d`. `n_days`, `first_date`
    and `last_date` summarize the month. This avoids shuffling every distinct date.
    """
    day_mask = F.expr("bit_or(shiftleft(1L, day(date) - 1))")
    return df.groupBy(*series_keys, F.trunc("date", "month").alias("month_start")).agg(
        day_mask.alias("day_mask"),
        F.bit_count(day_mask).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def explode_day_mask(months: DataFrame, mask: Column) -> DataFrame:
    """Return one row per set bit in `mask`, with its position as `day_bit` and its `date`."""
    return (
        months.withColumn("day_bit", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .where(F.getbit(mask, "day_bit") == 1)
        .withColumn("date", F.date_add("month_start", "day_bit"))
    )
