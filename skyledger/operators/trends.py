"""Long-term temperature trends, with corrections for uneven station coverage."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.codes import is_us_state
from skyledger.functions.units import to_metric_units
from skyledger.operators.coverage import with_month_coverage
from skyledger.operators.daily import (
    MIN_DAYS_PER_MONTH,
    MIN_DAYS_PER_YEAR,
    daily_highs,
    filter_usable_readings,
    yearly_mean_highs,
)
from skyledger.operators.joins import join_dimension
from skyledger.workspace import checkpoint_eagerly

_TREND_COLUMNS = {"TMAX": "avg_high_c", "TMIN": "avg_low_c"}


def temperature_trend(weather: DataFrame, element: str = "TMAX") -> DataFrame:
    """Compute yearly mean TMAX or TMIN, weighting stations equally regardless of reading count."""
    if element not in _TREND_COLUMNS:
        raise ValueError(f"Not a temperature element: {element!r}")
    return (
        filter_usable_readings(weather, element)
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(F.avg("data_value").alias("mean"), F.count("*").alias("n_obs"))
        .groupBy("year")
        .agg(
            to_metric_units(F.avg("mean"), F.lit(element)).alias(
                _TREND_COLUMNS[element]
            ),
            F.count("*").alias("n_stations"),
            F.sum("n_obs").alias("n_obs"),
        )
    )


def us_state_temperature_trend(
    weather: DataFrame,
    stations: DataFrame,
    states: DataFrame,
    min_days: int = MIN_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute the mean daily high per U.S. state and year, along with the previous year's value.

    Only station-years with at least `min_days` daily highs are included.
    """
    us_stations = stations.join(
        states.where(is_us_state(F.col("state_code"))), "state_code"
    )
    prev_year_window = (
        Window.partitionBy("state_code").orderBy("year").rangeBetween(-1, -1)
    )
    station_ids = us_stations.select("station_id")
    highs = join_dimension(
        filter_usable_readings(weather, "TMAX"),
        station_ids,
        ["station_id"],
        "left_semi",
    )
    return (
        yearly_mean_highs(highs, min_days)
        .join(us_stations, "station_id")
        .groupBy("state_code", "year", "state")
        .agg(F.count("*").alias("n_stations"), F.avg("mean_c").alias("avg_high_c"))
        .withColumn("prev_high_c", F.first("avg_high_c").over(prev_year_window))
    )


def covered_station_trend(
    weather: DataFrame, month: int = 2, min_percent: int = 90
) -> DataFrame:
    """Compute a month's mean daily high by year, using stations that meet `min_percent` coverage."""
    station_years = (
        daily_highs(weather.where(F.month("date") == month))
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum(F.col("high").cast("double")).alias("high_sum"),
        )
    )
    covered = F.col("covered")
    mean_high = F.sum(F.when(covered, F.col("high_sum"))) / F.sum(
        F.when(covered, F.col("n_days"))
    )
    return (
        with_month_coverage(station_years, month, min_percent)
        .groupBy("year")
        .agg(
            F.count_if(covered).alias("n_covered"),
            F.count_if(~covered).alias("n_dropped"),
            (mean_high / 10).alias("avg_high_c"),
        )
    )


def global_anomaly_series(
    weather: DataFrame,
    stations: DataFrame,
    cell_degrees: int = 5,
    min_days: int = MIN_DAYS_PER_MONTH,
) -> DataFrame:
    """Compute the area-weighted global yearly anomaly of daily highs.

    Each station-month is compared with the station's mean for that calendar month. Anomalies are
    averaged per grid cell, and cells are weighted by the cosine of their latitude, so regions
    with many stations are not overrepresented.
    """
    month_window = Window.partitionBy("station_id", "month")
    station_years = (
        daily_highs(weather)
        .groupBy(
            "station_id", F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg((F.avg("high") / 10).alias("mean_c"), F.count("*").alias("n_days"))
        .where(F.col("n_days") >= min_days)
        # Repartition by station so the window, yearly aggregation and join share one shuffle.
        .repartition("station_id")
        .withColumns(
            {
                "anomaly": F.col("mean_c") - F.avg("mean_c").over(month_window),
                "n_years": F.count("*").over(month_window),
            }
        )
        .where(F.col("n_years") >= 2)
        .groupBy("station_id", "year")
        .agg(F.sum("anomaly").alias("anomaly_sum"), F.count("*").alias("n_months"))
    )
    cells = stations.where(
        "latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180"
    ).select(
        "station_id",
        F.floor(F.col("latitude") / cell_degrees).alias("cell_row"),
        F.floor(F.col("longitude") / cell_degrees).alias("cell_column"),
    )
    area_weight = F.cos(F.radians((F.col("cell_row") + 0.5) * cell_degrees))
    return (
        station_years.join(cells, "station_id")
        .groupBy("year", "cell_row", "cell_column")
        .agg(
            (F.sum("anomaly_sum") / F.sum("n_months")).alias("anomaly"),
            F.count("*").alias("n_stations"),
        )
        .groupBy("year")
        .agg(
            (F.sum(area_weight * F.col("anomaly")) / F.sum(area_weight)).alias(
                "anomaly_c"
            ),
            F.count("*").alias("n_cells"),
            F.sum("n_stations").alias("n_stations"),
        )
    )


def station_warming_rates(
    weather: DataFrame, min_years: int = 3, min_days: int = MIN_DAYS_PER_YEAR
) -> DataFrame:
    """Estimate each station's Theil-Sen trend: the median pairwise slope of its yearly means.

    Slopes are computed within a single row from the station's array of yearly means, whose size
    is bounded by the number of years. They are never exploded into rows or shuffled.
    """
    if min_years < 2:
        raise ValueError("A slope needs at least two years")
    station_series = (
        yearly_mean_highs(weather, min_days)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.collect_list(F.struct("year", "mean_c")).alias("years"),
        )
        .where(F.col("n_years") >= min_years)
    )

    def compute_slopes_to_preceding(point: Column, index: Column) -> Column:
        return F.transform(
            F.slice("years", 1, index),
            lambda other: (point.mean_c - other.mean_c) / (point.year - other.year),
        )

    slopes = F.col("slopes")
    n_slopes = F.size("slopes")
    middle_pair_sum = (
        slopes[F.shiftright(n_slopes - 1, 1)] + slopes[F.shiftright(n_slopes, 1)]
    )
    return (
        station_series.withColumn(
            "slopes",
            F.sort_array(F.flatten(F.transform("years", compute_slopes_to_preceding))),
        )
        .withColumn("c_per_decade", 10 * middle_pair_sum / 2)
        .drop("years", "slopes")
    )


def mix_adjusted_trend(
    weather: DataFrame, iterations: int = 10, min_days: int = MIN_DAYS_PER_YEAR
) -> DataFrame:
    """Compute yearly mean highs, adjusted for changes in the set of reporting stations.

    Each station-year is modelled as a station level plus a year effect, fitted alternately.
    Station levels stay on the executors. Only the year effects, one value per calendar year, are
    collected to the driver between iterations, so each iteration shuffles very little data.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    station_series = checkpoint_eagerly(
        yearly_mean_highs(weather, min_days)
        .groupBy("station_id")
        .agg(F.collect_list(F.struct("year", "mean_c")).alias("years"))
        .select("years")
    )
    fit = _refit_year_effects(station_series, {})
    for _ in range(iterations - 1):
        fit = _refit_year_effects(
            station_series, dict(fit.select("year", "effect").collect())
        )

    global_window = Window.partitionBy()
    mean_level = F.sum("level_sum").over(global_window) / F.sum("n_levels").over(
        global_window
    )
    adjusted_high = F.col("effect") + mean_level
    return fit.select(
        "year", "n_stations", "raw_high_c", adjusted_high.alias("adjusted_high_c")
    )


def _refit_year_effects(
    station_series: DataFrame, effects: dict[int, float]
) -> DataFrame:
    """Fit station levels to the given year effects, then year effects to those levels."""
    first_year = min(effects, default=0)
    last_year = max(effects, default=0)
    # A JSON literal needs one call to Spark, whereas a list literal needs one per element.
    effects_json = json.dumps(
        [effects.get(year) for year in range(first_year, last_year + 1)]
    )
    effects_array = F.from_json(F.lit(effects_json), "array<double>")
    residual_sum = F.aggregate(
        "years",
        F.lit(0.0),
        lambda acc, x: acc
        + x.mean_c
        - F.zeroifnull(F.get(effects_array, x.year - first_year)),
    )
    first_row_level = F.when(F.col("position") == 0, F.col("level"))
    return (
        station_series.withColumn("level", residual_sum / F.size("years"))
        .select("level", F.posexplode("years").alias("position", "one"))
        .groupBy(F.col("one.year").alias("year"))
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("one.mean_c").alias("raw_high_c"),
            F.avg(F.col("one.mean_c") - F.col("level")).alias("effect"),
            F.sum(first_row_level).alias("level_sum"),
            F.count(first_row_level).alias("n_levels"),
        )
    )
