"""Linear models over named feature columns, trained on Spark and applied as column arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint_eagerly

# Task results are summed in nondeterministic order, so a coefficient's low bits vary between runs.
_SIGNIFICANT_DIGITS = 6
# Minimal L2 regularization to keep the fit well-defined with collinear features or few examples.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. All are zero if there was no training data."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class EvaluatedModel:
    """A trained model, its predictions, and its evaluation metrics on held-out data."""

    model: LinearModel
    predictions: DataFrame
    metrics: Mapping[str, float | None]


def fit_least_squares(
    examples: DataFrame, feature_cols: list[str], label_col: str
) -> LinearModel:
    """Regress `label_col` on the feature columns by solving the normal equations.

    A single aggregation sums the pairwise column products. MLlib solves the same small system, but
    first converts every row to an object and then rescans the data for its training summary.
    """
    terms = ["1", *feature_cols]
    sums = (
        f"sum(double({row}) * {column})"
        for row in terms
        for column in (*terms, label_col)
    )
    moments = examples.selectExpr(f"array({', '.join(sums)})").first()[0]
    if moments[0] is None:
        return LinearModel()
    system = np.reshape(moments, (len(terms), -1))
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * len(feature_cols))
    return _build_rounded_model(
        feature_cols, np.linalg.lstsq(system[:, :-1] + penalty, system[:, -1])[0]
    )


def fit_logistic_regression(
    examples: DataFrame, feature_cols: list[str], label_col: str
) -> LinearModel:
    """Model the log odds of the boolean `label_col` from low-cardinality features.

    Identical examples are pre-aggregated into weighted rows, so the solver doesn't iterate over
    the full dataset.
    """
    weighted_examples = checkpoint_eagerly(
        examples.groupBy(*feature_cols, label_col)
        .count()
        .select(
            array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
                "features"
            ),
            F.col(label_col).cast("double").alias("label"),
            "count",
        )
    )
    if weighted_examples.isEmpty():
        return LinearModel()
    estimator = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-5
    )
    model = estimator.fit(weighted_examples)
    return _build_rounded_model(
        feature_cols, [model.intercept, *model.coefficients.toArray()]
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_rounded_model(
    feature_cols: list[str], coefficients: Iterable[float]
) -> LinearModel:
    intercept, *weights = (
        float(f"{coef:.{_SIGNIFICANT_DIGITS}g}") for coef in coefficients
    )
    return LinearModel(intercept, dict(zip(feature_cols, weights, strict=True)))
