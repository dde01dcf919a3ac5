"""A classifier that scores how likely temperature readings are to fail quality checks."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.codes import TEMPERATURES
from skyledger.functions.units import PLAUSIBLE_TEMPERATURE_RANGE
from skyledger.models.linear import EvaluatedModel, fit_logistic_regression
from skyledger.operators.daily import filter_complete_readings
from skyledger.schemas import GRAIN
from skyledger.workspace import materialize_to_parquet

_NEIGHBOUR_OFFSETS = (-3, -2, -1, 1, 2, 3)
# Indicator feature thresholds for the distance from neighbouring readings, in tenths of a degree.
_DISTANCE_THRESHOLDS = (50, 80, 110, 140, 170, 200, 250)


def quality_flag_classifier(
    weather: DataFrame, test_from: datetime.date = datetime.date(2022, 1, 1)
) -> EvaluatedModel:
    """Predict the flag probability of each distinct temperature reading on or after `test_from`.

    Features use only the values: whether a reading is out of range, its distance from neighbouring
    readings, and how many of those have the same value. Flags are used only as labels for earlier
    readings, so test-period flags cannot leak into the scores.
    """
    readings = (
        filter_complete_readings(weather, *TEMPERATURES)
        .groupBy(*GRAIN, "data_value")
        .agg(F.bool_or(F.isnotnull("q_flag")).alias("flagged"))
    )
    features = _build_features()
    examples = materialize_to_parquet(
        with_neighbour_stats(readings), "flag-cases"
    ).withColumns(features)

    is_test = F.col("date") >= test_from
    model = fit_logistic_regression(examples.where(~is_test), list(features), "flagged")
    score = 1 / (1 + F.exp(-model.value()))
    predictions = examples.where(is_test).select(
        *GRAIN, "data_value", "flagged", score.alias("score")
    )
    return EvaluatedModel(model, predictions, _compute_roc_auc(predictions))


def with_neighbour_stats(readings: DataFrame) -> DataFrame:
    """Compare each reading with the previous three and next three for its station and element.

    `distance` is the absolute deviation from their trimmed mean (excluding the minimum and
    maximum), and `n_repeats` counts neighbours with the same value. The window is also partitioned
    by year to limit skew from high-volume stations. Readings near a year boundary are recomputed
    in a second window over only the first and last few rows of each year.
    """
    series_keys = ["station_id", "element"]
    sort_keys = ["date", "data_value"]
    max_offset = max(_NEIGHBOUR_OFFSETS)
    neighbour_cols = [
        f"neighbour_{position}" for position in range(len(_NEIGHBOUR_OFFSETS))
    ]

    def get_neighbours(window: WindowSpec) -> dict[str, Column]:
        return dict(
            zip(
                neighbour_cols,
                (F.lead("data_value", n).over(window) for n in _NEIGHBOUR_OFFSETS),
            )
        )

    year_window = Window.partitionBy(*series_keys, "year").orderBy(*sort_keys)

    def is_near_boundary(n_rows: int) -> Column:
        near_start, near_end = (
            F.lead("date", n).over(year_window).isNull() for n in (-n_rows, n_rows)
        )
        return near_start | near_end

    with_neighbours = readings.withColumn("year", F.year("date")).withColumns(
        {
            **get_neighbours(year_window),
            "is_edge": is_near_boundary(max_offset),
            "is_rim": is_near_boundary(2 * max_offset),
        }
    )
    series_window = Window.partitionBy(*series_keys).orderBy(*sort_keys)
    boundary_rows = with_neighbours.where("is_rim").withColumns(
        get_neighbours(series_window)
    )
    # At either end of a series, fill missing neighbours by mirroring those on the other side.
    filled_exprs = [
        f"double(coalesce({a}, {b}, data_value))"
        for a, b in zip(neighbour_cols, reversed(neighbour_cols))
    ]
    args_sql = ", ".join(filled_exprs)
    trimmed_mean = f"({' + '.join(filled_exprs)} - least({args_sql}) - greatest({args_sql})) / {len(filled_exprs) - 2}"
    return (
        with_neighbours.where("NOT is_edge")
        .unionByName(boundary_rows.where("is_edge"))
        .selectExpr(
            *readings.columns,
            f"rint(abs(data_value - {trimmed_mean})) AS distance",
            " + ".join(f"int({name} <=> data_value)" for name in neighbour_cols)
            + " AS n_repeats",
        )
    )


def _build_features() -> dict[str, Column]:
    conditions = {
        "impossible": "data_value NOT BETWEEN {} AND {}".format(
            *PLAUSIBLE_TEMPERATURE_RANGE
        ),
        **{
            f"beyond_{threshold}": f"distance > {threshold}"
            for threshold in _DISTANCE_THRESHOLDS
        },
        **{f"repeated_{count}": f"n_repeats >= {count}" for count in (2, 3, 4)},
    }
    return {name: F.expr(f"int({condition})") for name, condition in conditions.items()}


def _compute_roc_auc(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the area under the ROC curve. The features yield fewer than 100 distinct scores."""
    score_counts = predictions.groupBy("score").agg(
        F.count_if("flagged").cast("double").alias("n_flagged"),
        F.count_if(~F.col("flagged")).cast("double").alias("n_other"),
    )
    negatives_below = (
        F.sum("n_other").over(Window.orderBy("score")) - F.col("n_other") / 2
    )
    metrics = score_counts.withColumn(
        "n_wins", F.col("n_flagged") * negatives_below
    ).agg(
        F.sum(F.col("n_flagged") + F.col("n_other")).alias("n_cases"),
        F.sum("n_flagged").alias("n_flagged"),
        F.try_divide(F.sum("n_wins"), F.sum("n_flagged") * F.sum("n_other")).alias(
            "auc"
        ),
    )
    return metrics.first().asDict()
