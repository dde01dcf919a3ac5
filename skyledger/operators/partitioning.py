"""Repartition the fact table so that task size stays bounded as the table grows.

Spark sizes a task by its compressed bytes. Observations compress so well that such a task may
hold far more rows than it can sort in memory, so this module sizes tasks by row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A full observation row takes about 200 bytes during a sort.
ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_TASK = 40_000


def choose_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count large enough for each task to fit in memory.

    Uses at least one task per core unless that would make the tasks too small.
    """
    min_tasks = math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK))
    return max(
        min_tasks,
        min(spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK),
        1,
    )


def split_skewed_stations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into non-skewed stations, repartitioned by station, and skewed stations.

    Grouping by nearly unique keys gains nothing from partial aggregation, and scatters a station's
    rows so that they compress poorly. The non-skewed part avoids that shuffle for any grouping or
    window that includes `station_id`. A station is skewed if it would fill over half a task, with
    null IDs treated as one station. The skewed part is not repartitioned, so that partial
    aggregation can reduce it before the shuffle.
    """
    skewed_key = F.when(F.col("count") > ROWS_PER_TASK // 2, F.struct("station_id"))
    counts = rows.groupBy("station_id").count()
    n_rows, skewed_keys = counts.agg(F.sum("count"), F.collect_list(skewed_key)).first()
    ids = [station_id for (station_id,) in skewed_keys if station_id is not None]
    station = F.col("station_id")
    is_skewed = station.isNotNull() & station.isin(ids) | station.isNull() & (
        len(ids) < len(skewed_keys)
    )
    non_skewed = rows.where(~is_skewed).repartition(
        choose_task_count(rows.sparkSession, n_rows or 0), station
    )
    return non_skewed, rows.where(is_skewed)
