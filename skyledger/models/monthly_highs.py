"""Predict monthly mean highs from location and elevation for stations without temperature data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aggregates import root_mean_square
from skyledger.functions.dates import MONTHS
from skyledger.functions.geo import is_known_elevation, is_valid_coordinate
from skyledger.functions.units import PLAUSIBLE_TEMPERATURE_RANGE
from skyledger.models.linear import EvaluatedModel, fit_least_squares
from skyledger.operators.daily import MIN_DAYS_PER_MONTH, daily_highs
from skyledger.workspace import materialize_to_parquet

_MAX_ELEVATION_KM = 9.0


def monthly_high_model(
    weather: DataFrame, stations: DataFrame, held_out_suffixes: str = "05"
) -> EvaluatedModel:
    """Predict monthly mean highs, alongside observed means, for stations with a valid location.

    Stations whose id ends in a character from `held_out_suffixes` are held out for evaluation.
    Out-of-range highs are excluded from training but included in the observed means.
    """
    high = F.col("high")
    observed = (
        daily_highs(weather)
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(
            F.count("*").alias("n_days"),
            (F.avg(high) / 10).alias("observed_c"),
            (
                F.avg(F.when(high.between(*PLAUSIBLE_TEMPERATURE_RANGE), high)) / 10
            ).alias("target_c"),
        )
        .where(F.col("n_days") >= MIN_DAYS_PER_MONTH)
    )
    features = _build_features()
    examples = materialize_to_parquet(
        stations.where(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .where(is_known_elevation(F.col("elevation")))
        .withColumn("month", F.explode(F.lit(list(MONTHS))))
        .join(observed, ["station_id", "month"], "left")
        .withColumn(
            "held_out", F.substring("station_id", -1, 1).isin(*held_out_suffixes)
        )
        .withColumns(features)
        .select("station_id", "month", "held_out", "observed_c", "target_c", *features),
        "monthly-highs",
    )

    training = examples.where("NOT held_out AND target_c IS NOT NULL")
    model = fit_least_squares(training, list(features), "target_c")
    predictions = examples.select(
        "station_id",
        "month",
        "held_out",
        "observed_c",
        model.value().alias("predicted_c"),
    )
    metrics = predictions.where("held_out").agg(
        F.count("observed_c").alias("n_cases"),
        root_mean_square(F.col("predicted_c") - F.col("observed_c")).alias("rmse_c"),
        F.stddev_pop("observed_c").alias("observed_deviation_c"),
    )
    return EvaluatedModel(model, predictions, metrics.first().asDict())


def _build_features() -> dict[str, Column]:
    """Build latitude, elevation and seasonality features.

    Temperature decreases with latitude and elevation. Seasonal amplitude increases with latitude,
    and the seasons are reversed between hemispheres.
    """
    scaled_lat = F.col("latitude") / 90
    angle = 2 * F.pi() * F.col("month") / len(MONTHS)
    features = {
        "north": scaled_lat,
        "poleward": F.abs(scaled_lat),
        "poleward_squared": scaled_lat * scaled_lat,
        "height_km": F.least(F.col("elevation") / 1000, F.lit(_MAX_ELEVATION_KM)),
    }
    for name, harmonic in {"cos": F.cos(angle), "sin": F.sin(angle)}.items():
        features[f"season_{name}"] = F.signum(scaled_lat) * harmonic
        features[f"poleward_season_{name}"] = scaled_lat * harmonic
    return features
