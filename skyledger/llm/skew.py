"""Salted lookup joins for skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, salting keys to spread them across tasks.

    The salt is derived from the `spread_by` column. A lookup row is replicated only for the salts
    that occur with its key, so a rare key needs one copy and a hot key one per shuffle partition.
    `df` is scanned twice, once for just its keys, and should be materialized.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    salted_lookup = salted.select(*join_keys, "salt").distinct().join(lookup, join_keys)
    return salted.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")
