"""Joins for unaggregated fact rows that check the dimension's size before broadcasting it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyledger.workspace import checkpoint_eagerly

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_SALTS_PER_PARTITION = 16
_BYTES_PER_FIELD = 16


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join `facts` to a smaller `dimension` using a broadcast join or a salted sort-merge join.

    The dimension is measured first because Spark relies on file size, and a few megabytes of
    Parquet can hold millions of keys. If it fits the limit, it is broadcast to avoid shuffling the
    facts. Otherwise the hot keys are salted, and only their dimension rows are replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would keep the copies of unmatched dimension rows"
        )
    if estimate_size_bytes(dimension) <= broadcast_limit_bytes:
        return facts.join(F.broadcast(dimension), list(keys), how)

    hot_keys = F.broadcast(_find_hot_keys(facts, keys))
    n_salts = F.coalesce("n_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.struct(*keys) == F.col("hot_key"), "left")
        return joined.select(*df.columns, salt.alias("salt"))

    # Salting by partition ID also spreads exact duplicates and is stable across task retries.
    salted_facts = with_salt(facts, F.spark_partition_id() % n_salts)
    salted_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(salted_dimension.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan `df` to compute an upper bound on its size in Spark's row format."""
    return (
        df.agg(F.sum(_estimate_field_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the N most frequent keys as `hot_key`, with `n_salts` proportional to row count.

    N is the number of shuffle partitions, so no other key has enough rows to fill a partition.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = facts.groupBy(F.struct(*keys).alias("hot_key")).count()
    top_keys = counts.orderBy(F.desc("count")).limit(n_partitions)
    n_salts = F.ceil(
        F.expr("count / sum(count) OVER ()") * n_partitions * _SALTS_PER_PARTITION
    )
    return checkpoint_eagerly(top_keys.select("hot_key", n_salts.alias("n_salts")))


def _estimate_field_bytes(value: Column, data_type: DataType) -> Column:
    n_bytes = F.lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        n_bytes += F.octet_length(value)
    elif isinstance(data_type, StructType):
        n_bytes = sum(
            (_estimate_field_bytes(value[f.name], f.dataType) for f in data_type),
            n_bytes,
        )
    elif isinstance(data_type, ArrayType):
        n_bytes = F.aggregate(
            value,
            n_bytes,
            lambda acc, x: acc + _estimate_field_bytes(x, data_type.elementType),
        )
    return F.zeroifnull(n_bytes) + _BYTES_PER_FIELD
