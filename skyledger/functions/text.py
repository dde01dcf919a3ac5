"""Strict parsing of raw text fields.

Spark's casts accept more than the file formats allow (`NaN`, `1e3`, `12d`, tabs), and under ANSI
mode one invalid value fails the whole job. These parsers validate the format first and return null
for invalid input, so that a load can quarantine the line instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
HHMM_PATTERN = r"\A(([01][0-9]|2[0-3])[0-5][0-9]|2400)\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer with optional sign and padding; return null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse a plain decimal with optional sign and padding as a double; return null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd date; return null if invalid."""
    # Casting an ISO string is more than twice as fast as parsing with a pattern.
    parts = (F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(
        text.rlike(COMPACT_DATE_PATTERN), F.concat_ws("-", *parts).try_cast("date")
    )


def minute_of_day(hhmm: Column) -> Column:
    """Convert HHMM to minutes since midnight, with 2400 as end of day; return null if invalid."""
    hours = F.substring(hhmm, 1, 2).try_cast("int")
    minutes = F.substring(hhmm, 3, 2).try_cast("int")
    return F.when(hhmm.rlike(HHMM_PATTERN), hours * 60 + minutes)


def stable_id(*parts: Column) -> Column:
    """Build a deterministic ID: the 32-character MD5 hex digest of `parts` joined by `|`."""
    return F.md5(F.concat_ws("|", *parts))


def stable_id_from_string(text: str) -> str:
    """Compute the `stable_id` of a Python string."""
    return hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()


def format_failed_checks(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failed checks, or null if none failed."""
    failed_names = (
        F.when(condition, name) for name, condition in failure_conditions.items()
    )
    return F.when(
        reduce(or_, failure_conditions.values(), F.lit(False)),
        F.concat_ws(", ", *failed_names),
    )
