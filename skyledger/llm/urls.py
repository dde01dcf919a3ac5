"""Column expressions for URL parsing. A null URL, or one without `://`, yields empty strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.columns import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return ascii_lower(_extract_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_part(url, 2)


def extract_query(url: Column) -> Column:
    """Extract the query string, between the `?` that follows the path and any `#`."""
    return _extract_part(url, 3)


def _extract_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
