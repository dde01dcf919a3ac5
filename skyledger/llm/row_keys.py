"""Composite keys for joining results back to source rows, even when different texts share an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import null_to_empty

ROW_KEY = ["doc_id", "text_hash"]


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Key rows with a non-null id by `ROW_KEY`, nesting each in `row` to avoid name collisions."""
    rows_with_id = documents.where(F.col("doc_id").isNotNull())
    return rows_with_id.select("doc_id", text_hash(), F.struct("*").alias("row"))


def select_rows_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `documents` for each `ROW_KEY` in `keys`."""
    matched = to_keyed_rows(documents).join(keys, ROW_KEY, "left_semi")
    return matched.dropDuplicates(ROW_KEY).select("row.*")
