"""Cheap pre-filters that prune irrelevant fact rows before an expensive operation.

Each filter keeps every relevant row and may keep extra ones, so it affects only performance. The
downstream join or aggregation determines the result.
"""

from __future__ import annotations

import heapq
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import BROADCAST_LIMIT_BYTES, join_dimension

MAX_IDS_IN_FILTER = 1_000
MAX_DATE_RANGES = 16


def prune_by_stations(
    weather: DataFrame,
    stations: DataFrame,
    max_ids: int = MAX_IDS_IN_FILTER,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Filter the facts to the given `stations` ahead of a downstream join.

    Up to `max_ids` IDs become a predicate pushed down to the Parquet reader, which skips most of a
    table clustered by station. Larger selections use a semi join that keeps the same rows.
    """
    station_keys = stations.select("station_id")
    ids = [station_id for (station_id,) in station_keys.take(max_ids + 1)]
    if len(ids) <= max_ids:
        return weather.where(F.col("station_id").isin(ids))
    return join_dimension(
        weather, station_keys, ["station_id"], "left_semi", broadcast_limit_bytes
    )


def build_month_filter(df: DataFrame, max_ranges: int = MAX_DATE_RANGES) -> Column:
    """Build a `date` predicate matching every month in `df`, plus null dates if `df` has any.

    It uses up to `max_ranges` simple ranges that skip the longest gaps, so it can be checked
    against Parquet statistics, and a few old rows don't force a scan of all the years since.
    """
    all_months = (
        df.select(F.trunc("date", "month").alias("month"))
        .distinct()
        .selectExpr("unix_date(month) AS first", "unix_date(last_day(month)) AS last")
        .collect()
    )
    months = sorted(month for month in all_months if month.first is not None)
    null_filter = F.isnull("date") & F.lit(len(months) < len(all_months))
    if not months:
        return null_filter

    gaps = [(a.last, b.first) for a, b in pairwise(months) if b.first > a.last + 1]
    longest_gaps = heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    days = sorted(
        [
            months[0].first,
            *(day for gap in longest_gaps for day in gap),
            months[-1].last,
        ]
    )
    bounds = [F.date_from_unix_date(F.lit(day)) for day in days]
    return reduce(
        or_, map(F.col("date").between, bounds[::2], bounds[1::2]), null_filter
    )
