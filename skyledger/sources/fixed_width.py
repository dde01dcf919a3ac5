"""Parse the fixed-width source files for the three dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import decimal_number, format_failed_checks, parse_integer


@dataclass(frozen=True)
class Field:
    """A fixed-width field at positions `first` to `last` (1-based, inclusive), and its converter.

    A line is invalid if a `strict` field converts to null.
    """

    name: str
    first: int
    last: int
    convert: Callable[[Column], Column] = F.trim
    strict: bool = False

    def value(self, line: Column) -> Column:
        return self.convert(F.substring(line, self.first, self.last - self.first + 1))


# Character positions in the published country, state and station lists, by table.
LAYOUTS = {
    "countries": (Field("country_code", 1, 2), Field("country", 3, 65)),
    "states": (Field("state_code", 1, 2), Field("state", 3, 65)),
    "stations": (
        Field("station_id", 1, 11),
        Field("country_code", 1, 2),
        Field("latitude", 13, 20, decimal_number, strict=True),
        Field("longitude", 22, 30, decimal_number, strict=True),
        Field("elevation", 32, 37, decimal_number, strict=True),
        Field("state_code", 39, 40),
        Field("station_name", 42, 71),
        Field("gsn_flag", 73, 75),
        Field("hcn_crn_flag", 77, 79),
        Field("wmo_id", 81, 85, lambda text: parse_integer(text, "int")),
    ),
}


def parse_fixed_width(lines_df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse each `line` into columns and add `reason`: its validation errors, or null if valid."""
    parsed_df = lines_df.withColumns(
        {field.name: field.value(F.col("line")) for field in layout}
    )
    null_checks = {
        f"bad {field.name}": F.col(field.name).isNull()
        for field in layout
        if field.strict
    }
    return parsed_df.withColumn("reason", format_failed_checks(null_checks))
