"""Next-day high temperature forecasts from a station's recent daily highs."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.aggregates import root_mean_square
from skyledger.functions.dates import season_angle
from skyledger.functions.units import PLAUSIBLE_TEMPERATURE_RANGE
from skyledger.models.linear import EvaluatedModel, clamp, fit_least_squares
from skyledger.operators.daily import daily_highs
from skyledger.workspace import materialize_to_parquet

_LAGS = ("lag_1", "lag_2", "lag_3")
_RECENT_DAYS = 14
# Outlier threshold in tenths of a degree. A reading this far from its neighbours is likely an error.
_MAX_DEVIATION = 150


def next_day_high_forecast(
    weather: DataFrame, test_from: datetime.date = datetime.date(2022, 1, 1)
) -> EvaluatedModel:
    """Forecast each high on or after `test_from` that has highs for the previous three days.

    The model is trained on earlier dates only, and predicts the deviation from the median of the
    previous three days. The median baseline keeps a single outlier from distorting subsequent
    forecasts. The model is evaluated against a persistence forecast (the previous day's high).
    """
    features = {
        f"{name}_departure": _deviation_from_base(name)
        for name in (*_LAGS, "recent_mean")
    }
    angle = season_angle(F.col("date"))
    features.update(season_cos=F.cos(angle), season_sin=F.sin(angle))
    examples = materialize_to_parquet(
        _with_lag_features(weather), "forecast-cases"
    ).withColumns(features)

    is_test = F.col("date") >= test_from
    training = examples.where(~is_test).where(_is_near_base("high"))
    model = fit_least_squares(
        training.withColumn("departure", _deviation_from_base("high")),
        list(features),
        "departure",
    )
    predictions = (
        examples.where(is_test)
        .withColumn("departure", model.value())
        .selectExpr(
            "station_id",
            "date",
            "high / 10 AS actual_c",
            "lag_1 / 10 AS previous_c",
            "(base + departure) / 10 AS predicted_c",
        )
    )
    metrics = predictions.agg(
        F.count("*").alias("n_cases"),
        root_mean_square(F.expr("predicted_c - actual_c")).alias("rmse_c"),
        root_mean_square(F.expr("previous_c - actual_c")).alias("persistence_rmse_c"),
    )
    return EvaluatedModel(model, predictions, metrics.first().asDict())


def _with_lag_features(weather: DataFrame) -> DataFrame:
    """Return daily highs with three lags, their median (`base`) and a trailing mean.

    Rows without a high on each of the previous three days are dropped.
    """
    high = F.col("high")
    window = Window.partitionBy("station_id").orderBy("day")
    lag_features = {
        name: F.lag(high, days).over(window) for days, name in enumerate(_LAGS, start=1)
    }
    lag_features["recent_mean"] = F.avg("plausible").over(
        window.rangeBetween(-_RECENT_DAYS, -1)
    )
    lag_features["span"] = F.datediff("date", F.lag("date", len(_LAGS)).over(window))
    median = F.expr(
        "greatest(least(lag_1, lag_2), least(greatest(lag_1, lag_2), lag_3))"
    )
    return (
        daily_highs(weather, in_sequence=True)
        .withColumn(
            "plausible", F.when(high.between(*PLAUSIBLE_TEMPERATURE_RANGE), high)
        )
        .withColumn("day", F.unix_date("date"))
        .withColumns(lag_features)
        .where(F.col("span") == len(_LAGS))
        .withColumn("base", clamp(median, *PLAUSIBLE_TEMPERATURE_RANGE))
        .drop("plausible", "day", "span")
    )


def _is_near_base(col_name: str) -> str:
    return f"{col_name} BETWEEN base - {_MAX_DEVIATION} AND base + {_MAX_DEVIATION}"


def _deviation_from_base(col_name: str) -> Column:
    """Return a reading's deviation from `base`, or 0 if the reading is null or an outlier."""
    return F.expr(f"if({_is_near_base(col_name)}, {col_name} - base, 0)")
