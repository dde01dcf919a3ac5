"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(col_name: str) -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return F.coalesce(F.col(col_name), F.lit("")).alias(col_name)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and treating null text as empty."""
    valid_df = documents.where(F.col("doc_id").isNotNull())
    return valid_df.select(F.col("doc_id").cast("long"), null_to_empty("text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
