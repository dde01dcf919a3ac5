"""Aggregate expressions that are not built into Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT_BASE = 2**32


def exact_sum(col_name: str) -> Column:
    """Sum a bigint column, returning null if it has no values or the result overflows a bigint.

    The built-in sum fails on intermediate overflow, so two extreme values could permanently block
    a stream. To avoid this, the high and low 32-bit halves of the values are summed separately.
    """
    high_sum = F.expr(f"sum({col_name} div {_SPLIT_BASE})").cast("decimal(19, 0)")
    return (high_sum * _SPLIT_BASE + F.sum(F.col(col_name) % _SPLIT_BASE)).try_cast(
        "bigint"
    )


def root_mean_square(errors: Column) -> Column:
    """Return the root mean square of the errors, ignoring nulls."""
    return F.sqrt(F.avg(errors * errors))
