"""Distributed global row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint_eagerly


def with_global_rank(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add a 1-based row number as `rank` without moving all rows to a single partition.

    Rows are range-partitioned, then sorted and numbered within each partition. Offsets are computed
    in a window over just one row per shuffle partition and are broadcast back.
    """
    row_id, size = F.col("serial"), F.col("size")
    numbered = df.orderBy(*order_cols).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    partitioned = checkpoint_eagerly(numbered).withColumn(
        "range", F.shiftright(row_id, 33)
    )
    offsets = (
        partitioned.groupBy("range")
        .agg(F.count("*").alias("size"), F.max(row_id).alias("last"))
        .select(
            "range",
            (F.sum(size).over(Window.orderBy("range")) - F.col("last")).alias("shift"),
        )
    )
    rank = (row_id + F.col("shift")).alias("rank")
    return partitioned.join(F.broadcast(offsets), "range").select(*df.columns, rank)
