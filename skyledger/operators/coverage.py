"""Coverage metrics, gap detection and gap filling for station time series."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.codes import CORE_ELEMENTS, TEMPERATURES
from skyledger.functions.dates import days_in_months, days_in_year
from skyledger.operators.daily import (
    daily_values,
    explode_day_mask,
    observed_months,
    filter_usable_readings,
)

_SERIES_KEYS = ("station_id", "element")


def station_coverage(weather: DataFrame) -> DataFrame:
    """Compute the fraction of days with a usable reading within each series' date range."""
    span_days = F.datediff("last_date", "first_date") + 1
    return (
        _get_series_months(weather)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.sum("n_days").alias("n_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("coverage", F.col("n_days") / span_days)
    )


def find_date_gaps(weather: DataFrame, min_missing_days: int = 1) -> DataFrame:
    """Find date ranges with no usable reading within each (station, element) series.

    A gap ends where a run of observed days starts. The previous observed day is the highest set
    bit below that day in the month's mask, or else the last date of the previous observed month.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("month_start")
    months = _get_series_months(weather).withColumn(
        "seen_before", F.lag("last_date").over(series_window)
    )
    run_starts = explode_day_mask(months, F.expr("day_mask & ~shiftleft(day_mask, 1)"))

    lower_bits = F.expr("day_mask & (shiftleft(1L, day_bit) - 1)")
    prev_date = F.when(
        lower_bits > 0, F.date_add("month_start", F.length(F.bin(lower_bits)) - 1)
    ).otherwise(F.col("seen_before"))
    return run_starts.select(
        *_SERIES_KEYS,
        F.date_add(prev_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", prev_date) - 1).alias("missing_days"),
    ).where(F.col("missing_days") >= max(min_missing_days, 1))


def fill_short_gaps(weather: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return linearly interpolated temperatures for gaps of up to `max_gap_days` days."""
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("date")
    gaps = (
        daily_values(weather, *TEMPERATURES, in_sequence=True)
        .withColumns(
            {
                "gap_days": F.datediff(F.lead("date").over(series_window), "date") - 1,
                "rise": F.lead("value").over(series_window).cast("double")
                - F.col("value"),
            }
        )
        .where(F.col("gap_days").between(1, max_gap_days))
    )
    interpolated = F.col("value") + F.col("rise") * F.col("step") / (
        F.col("gap_days") + 1
    )
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "gap_days"))).select(
        *_SERIES_KEYS,
        F.date_add("date", "step").alias("date"),
        (interpolated / 10).alias("filled_c"),
        "gap_days",
    )


def find_missing_elements(
    weather: DataFrame, stations: DataFrame, year: int = 2023, month: int = 2
) -> DataFrame:
    """Find core elements each listed station lacks in a month, and whether it ever reports them."""
    in_month = F.trunc("date", "month") == datetime.date(year, month, 1)
    # Per element: true if reported in the month, false if only in other months, null if never.
    element_status = (
        filter_usable_readings(weather, *CORE_ELEMENTS)
        .groupBy("station_id")
        .agg(
            *(
                F.bool_or(F.when(F.col("element") == e, in_month)).alias(e)
                for e in CORE_ELEMENTS
            )
        )
    )
    return (
        stations.select("station_id")
        .join(element_status, "station_id", "left")
        .withColumn("station_active", F.greatest(*CORE_ELEMENTS, F.lit(False)))
        .unpivot(
            ["station_id", "station_active"], list(CORE_ELEMENTS), "element", "in_month"
        )
        .where("in_month IS NOT TRUE")
        .select(
            *_SERIES_KEYS,
            F.col("in_month").isNotNull().alias("reported_ever"),
            "station_active",
        )
    )


def most_complete_stations(
    weather: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` stations by observed days per country, year and core element.

    Spark applies the rank limit in every task before the shuffle, so even a country with half
    of all stations does not skew the window partitions.
    """
    station_countries = stations.where(F.col("country_code").isNotNull()).select(
        "station_id", "country_code"
    )
    rank_window = Window.partitionBy("country_code", "year", "element").orderBy(
        F.desc("n_days"), "station_id"
    )
    return (
        count_days_per_year(
            filter_usable_readings(weather, *CORE_ELEMENTS), *_SERIES_KEYS
        )
        .join(station_countries, "station_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("country_code", "year", "element", "place", "station_id", "n_days")
    )


def covered_stations(
    weather: DataFrame, element: str = "TMAX", month: int = 2, min_percent: int = 90
) -> DataFrame:
    """Return stations that meet the coverage threshold for an element and calendar month."""
    month_readings = filter_usable_readings(weather, element).where(
        F.month("date") == month
    )
    return (
        with_month_coverage(
            count_days_per_year(month_readings, "station_id"), month, min_percent
        )
        .where("covered")
        .groupBy("station_id")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("n_days").alias("n_days"),
            F.max("expected_days").cast("bigint").alias("expected_days"),
        )
    )


def with_month_coverage(
    station_years: DataFrame, month: int, min_percent: int
) -> DataFrame:
    """Add `expected_days` and `covered` to one month's `n_days` counts per station and year.

    `expected_days` counts every day of that month from the station's first year to its last. A
    station is covered if those years differ and it reported at least `min_percent` of those days.
    """
    station_window = Window.partitionBy("station_id")
    first_year = F.min("year").over(station_window)
    last_year = F.max("year").over(station_window)
    expected_days = days_in_months([month], first_year, last_year)
    meets_threshold = (
        F.sum("n_days").over(station_window) * 100 >= expected_days * min_percent
    )
    return station_years.withColumns(
        {
            "expected_days": expected_days,
            "covered": (last_year > first_year) & meets_threshold,
        }
    )


def coverage_rollup(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the fraction of station days observed per year at state, country and world level."""
    station_regions = stations.select(
        "station_id", "country_code", "state_code"
    ).fillna("")
    keys = ["year", "country_code", "state_code"]
    level = (
        F.when(F.grouping("country_code") == 1, "world")
        .when(F.grouping("state_code") == 1, "country")
        .otherwise("state")
    )
    possible_days = F.col("n_stations") * days_in_year(F.col("year"))
    return (
        count_days_per_year(filter_usable_readings(weather), "station_id")
        .join(station_regions, "station_id")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.count("*").alias("n_stations"),
            F.sum("n_days").alias("n_station_days"),
        )
        .select(
            "year",
            "level",
            "country_code",
            "state_code",
            "n_stations",
            "n_station_days",
        )
        .withColumn("coverage", F.col("n_station_days") / possible_days)
    )


def network_growth(weather: DataFrame) -> DataFrame:
    """Count the stations that reported, started, ended or were temporarily inactive each year."""
    year = F.col("year")
    station_window = Window.partitionBy("station_id")
    reported_years = (
        weather.where("station_id IS NOT NULL AND date IS NOT NULL")
        .select("station_id", F.year("date").alias("year"))
        .distinct()
        .withColumns(
            {
                "started": year == F.min("year").over(station_window),
                "ended": year == F.max("year").over(station_window),
            }
        )
        .groupBy("year")
        .agg(
            F.count("*").alias("n_reporting"),
            F.count_if("started").alias("n_started"),
            F.count_if("ended").alias("n_ended"),
        )
    )

    # An unpartitioned window is safe here because there is only one row per year.
    year_window = Window.orderBy("year")
    count_cols = ("n_reporting", "n_started", "n_ended")
    all_years = (
        reported_years.withColumn(
            "until", F.coalesce(F.lead("year").over(year_window) - 1, year)
        )
        .select(
            *count_cols,
            F.posexplode(F.sequence("year", "until")).alias("years_since", "year"),
        )
        .withColumns(
            {
                n: F.when(F.col("years_since") == 0, F.col(n)).otherwise(0)
                for n in count_cols
            }
        )
    )
    total_started = F.sum("n_started").over(year_window)
    previously_ended = F.sum("n_ended").over(year_window) - F.col("n_ended")
    return all_years.withColumns(
        {
            "n_silent": total_started - previously_ended - F.col("n_reporting"),
            "n_ever": total_started,
        }
    ).select("year", *count_cols, "n_silent", "n_ever")


def count_days_per_year(df: DataFrame, *series_keys: str) -> DataFrame:
    """Count distinct dates as `n_days`, grouped by `series_keys` and `year`."""
    return (
        observed_months(df, series_keys)
        .groupBy(*series_keys, F.year("month_start").alias("year"))
        .agg(F.sum("n_days").alias("n_days"))
    )


def _get_series_months(weather: DataFrame) -> DataFrame:
    return observed_months(
        filter_usable_readings(weather).where(F.col("element").isNotNull()),
        _SERIES_KEYS,
    )
