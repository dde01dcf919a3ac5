"""Calendar arithmetic."""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

FEBRUARY = 2
MONTHS = range(1, 13)
DAYS_PER_YEAR = 365.25


def days_in_year(year: Column) -> Column:
    """Return the number of days in the year (365 or 366)."""
    return 365 + _count_leap_years(year, year)


def days_in_months(
    months: Sequence[int], first_year: Column, last_year: Column
) -> Column:
    """Count the days in the given calendar months over an inclusive range of years."""
    non_leap_days = (last_year - first_year + 1) * sum(
        calendar.mdays[month] for month in months
    )
    return (
        non_leap_days + _count_leap_years(first_year, last_year)
        if FEBRUARY in months
        else non_leap_days
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400))


def in_utc_year(timestamp: Column, year: int) -> Column:
    """Check whether a timestamp is in a UTC year, using a range filter for Parquet pushdown."""
    start, end = (
        F.expr(f"make_timestamp({y}, 1, 1, 0, 0, 0, 'UTC')") for y in (year, year + 1)
    )
    return (timestamp >= start) & (timestamp < end)


def season_angle(date: Column) -> Column:
    """Convert the day of year to an angle in the annual cycle, in radians."""
    return 2 * F.pi() * F.dayofyear(date) / DAYS_PER_YEAR


def streak_id(partition_cols: Sequence[str], same: Sequence[str] = ()) -> Column:
    """Identify streaks of consecutive days, assuming one row per `date` in each window partition.

    Rows sharing `partition_cols`, `same` and this ID form one streak (gaps and islands). Within a
    streak, the date and row number both increase by one, so their difference is constant.
    """
    row_num = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*same, "date")
    )
    return F.unix_date("date") - row_num


def _count_leap_years(first_year: Column, last_year: Column) -> Column:
    def count_through(year: Column) -> Column:
        return F.floor(year / 4) - F.floor(year / 100) + F.floor(year / 400)

    return count_through(last_year) - count_through(first_year - 1)
