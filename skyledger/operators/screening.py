"""Quality checks on the readings that the source left unflagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.codes import TEMPERATURES
from skyledger.operators.joins import join_dimension
from skyledger.operators.observations import has_complete_key, pivot_elements
from skyledger.workspace import materialize_to_parquet

CLEAN = "clean"

# In tenths of a degree: the world record extremes, the daily low at which snowfall becomes
# implausible, and the minimum gap that separates an outlier from its calendar month's other values.
_TEMPERATURE_BOUNDS = (-894, 577)
_SNOW_TEMPERATURE_LIMIT = 70
_GAP_THRESHOLD = 100

_AMOUNT_ELEMENTS = ("PRCP", "SNOW", "SNWD")
_SERIES_KEYS = ["station_id", "element", "month"]


def with_verdict(weather: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first check each row fails, or `clean` if it passes all.

    - `incomplete`: the station, date, element or value is null.
    - `flagged`: the source set a quality flag.
    - `bounds`: a temperature outside the world record range, or a negative amount.
    - `naught`: a positive amount that is flagged as a trace.
    - `warm_snow`: snowfall on a day whose low is 7 degrees or more.
    - `gap`: a temperature 10 degrees or more away from the main cluster of its station's values
      for that calendar month. The main cluster is the one with the most distinct dates.

    The last two checks use only rows that pass the first four. They are computed on aggregates,
    and only the few anomalous days and series are joined back to the rows.
    """
    df = weather.withColumns(
        {"verdict": _row_level_verdict(), "month": F.month("date")}
    )
    valid_readings = df.where("verdict IS NULL")
    warm_days = pivot_elements(valid_readings, "SNOW", "TMIN").where(
        (F.col("SNOW") > 0) & (F.col("TMIN") >= _SNOW_TEMPERATURE_LIMIT)
    )
    warm_days = materialize_to_parquet(
        warm_days.selectExpr("station_id", "date", "true AS is_warm"), "warm"
    )
    df = join_dimension(df, warm_days, ["station_id", "date"], "left")
    df = join_dimension(
        df,
        materialize_to_parquet(_compute_inlier_bounds(valid_readings), "bodies"),
        _SERIES_KEYS,
        "left",
    )

    value = F.col("data_value")
    verdict = F.coalesce(
        "verdict",
        F.when(
            F.col("is_warm") & (F.col("element") == "SNOW") & (value > 0), "warm_snow"
        ),
        F.when(~value.between(F.col("lowest"), F.col("highest")), "gap"),
        F.lit(CLEAN),
    )
    return df.select(*weather.columns, verdict.alias("verdict"))


def _row_level_verdict() -> Column:
    value = F.col("data_value")
    is_amount = F.col("element").isin(*_AMOUNT_ELEMENTS)
    is_out_of_range = F.col("element").isin(*TEMPERATURES) & ~value.between(
        *_TEMPERATURE_BOUNDS
    )
    return (
        F.when(~has_complete_key() | value.isNull(), "incomplete")
        .when(F.col("q_flag").isNotNull(), "flagged")
        .when(is_out_of_range | is_amount & (value < 0), "bounds")
        .when(is_amount & (value > 0) & (F.col("m_flag") == "T"), "naught")
    )


def _compute_inlier_bounds(valid_readings: DataFrame) -> DataFrame:
    """Return the `lowest` and `highest` value of the main cluster for each series with a gap.

    Values are within the world record range, so a series has fewer than 1,500 distinct values.
    """
    temperatures = valid_readings.where(F.col("element").isin(*TEMPERATURES))
    values = F.col("values")
    cluster_starts = F.filter(
        values, lambda value, i: value - F.get(values, i - 1) >= _GAP_THRESHOLD
    )
    gaps = materialize_to_parquet(
        temperatures.groupBy(*_SERIES_KEYS)
        .agg(F.sort_array(F.collect_set("data_value")).alias("values"))
        .select(*_SERIES_KEYS, cluster_starts.alias("openers"))
        .where(F.size("openers") > 0),
        "gaps",
    )
    cluster_id = F.size(F.filter("openers", lambda start: start <= F.col("data_value")))
    bounds = F.struct(
        F.min("data_value").alias("lowest"), F.max("data_value").alias("highest")
    )
    return (
        join_dimension(
            temperatures.select(*_SERIES_KEYS, "date", "data_value"), gaps, _SERIES_KEYS
        )
        .groupBy(*_SERIES_KEYS, cluster_id.alias("body"))
        .agg(F.count_distinct("date").alias("n_dates"), bounds.alias("extent"))
        .groupBy(*_SERIES_KEYS)
        .agg(F.max_by("extent", F.struct("n_dates", -F.col("body"))).alias("extent"))
        .select(*_SERIES_KEYS, "extent.*")
    )
