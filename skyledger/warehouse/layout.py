"""Cluster rows by key so that a station's history can be read from a small number of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.partitioning import choose_task_count

_SAMPLED_KEYS_PER_FILE = 300
_MAX_SAMPLED_KEYS = 1_000_000


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_file: int | None = None
) -> DataFrame:
    """Range-partition and sort about `n_rows` rows by `keys`; ranges overlap only at boundaries.

    `CLUSTER BY` on a Parquet table is only catalog metadata, so the clustering is done here.
    Ranges spread a skewed station over many files. The input partition ID is the last range key,
    which splits even duplicate rows and, unlike a random salt, is stable across task retries.
    Each file is sorted by one task, so by default its row count is capped to fit in task memory.
    """
    n_files = choose_task_count(df.sparkSession, n_rows, rows_per_file)
    lower_bounds = _sample_range_boundaries(df.select(*keys), n_rows, n_files)
    assigned_df = df.withColumns(
        {"range_key": _range_key(keys), "starts": lower_bounds, "file": F.lit(0)}
    )
    # Binary search for the last range whose lower bound is at or below the row's key.
    for bit in reversed(range((n_files - 1).bit_length())):
        candidate = F.col("file") + 2**bit
        meets_bound = F.col("range_key") >= F.get("starts", candidate)
        assigned_df = assigned_df.withColumn(
            "file", F.when(meets_bound, candidate).otherwise(F.col("file"))
        )
    return (
        assigned_df.drop("range_key", "starts")
        .repartitionById(n_files, "file")
        .drop("file")
        .sortWithinPartitions(*keys)
    )


def _range_key(keys: Sequence[str]) -> Column:
    return F.struct(*keys, F.spark_partition_id().alias("origin"))


def _sample_range_boundaries(keys_df: DataFrame, n_rows: int, n_files: int) -> Column:
    """Return an array of each file's lower-bound key. Sampling affects only the file sizes.

    `repartitionByRange` would decode every column of every row to draw the same sample.
    """
    sample_size = min(n_files * _SAMPLED_KEYS_PER_FILE, _MAX_SAMPLED_KEYS)
    file_indices = F.sequence(F.lit(0), F.lit(n_files - 1))
    step = F.size("sample") / n_files
    return (
        keys_df.sample(sample_size / max(n_rows, sample_size), seed=0)
        .select(_range_key(keys_df.columns).alias("key"))
        .agg(F.sort_array(F.collect_list("key")).alias("sample"))
        .select(
            F.transform(file_indices, lambda i: F.get("sample", (i * step).cast("int")))
        )
        .scalar()
    )
