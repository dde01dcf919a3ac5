"""Conversions from stored units: tenths of a degree Celsius, tenths of a millimetre, metres."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.codes import decode

UNITS = {"PRCP": "mm", "SNOW": "mm", "SNWD": "mm", "TMAX": "degC", "TMIN": "degC"}
STORED_IN_TENTHS = ("PRCP", "TMAX", "TMIN")
METRES_PER_FOOT = Decimal("0.3048")
MM_PER_INCH = 25.4
# Maps each metric unit to (imperial unit, conversion factor, offset).
IMPERIAL_CONVERSIONS = {"degC": ("degF", 9 / 5, 32), "mm": ("in", 1 / MM_PER_INCH, 0)}

# Slightly wider than the record low and high air temperatures, in tenths of a degree Celsius.
PLAUSIBLE_TEMPERATURE_RANGE = (-900, 600)


def get_unit(element: Column) -> Column:
    """Return the metric unit of a core element, or null for any other element."""
    return decode(element, UNITS)


def to_metric_units(value: Column, element: Column) -> Column:
    """Convert a stored value to degrees Celsius or millimetres; return null for unknown units."""
    return F.when(element.isin(*STORED_IN_TENTHS), value / 10).when(
        element.isin(*UNITS), value.cast("double")
    )


def to_fahrenheit(tenths_celsius: Column) -> Column:
    """Convert tenths of a degree Celsius to degrees Fahrenheit."""
    return tenths_celsius * 9.0 / 50 + 32


def mean_within_fahrenheit(
    total: Column, count: Column, min_f: float, max_f: float
) -> Column:
    """Check whether the mean stored temperature, `total / count`, is between `min_f` and `max_f`.

    Avoids division so that rounding can't exclude a mean that lies exactly on a bound.
    """
    return (total * 9.0).between(
        count * ((min_f - 32) * 50), count * ((max_f - 32) * 50)
    )


def feet_to_metres(feet: float) -> float:
    """Convert feet to metres using decimal arithmetic, so 10,000 feet is exactly 3,048 metres."""
    return float(Decimal(str(feet)) * METRES_PER_FOOT)
