"""Probability distribution functions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The coefficients of Acklam's rational approximations of the normal quantile, highest power first.
_CENTRE_NUMERATOR = (
    -3.969683028665376e01,
    2.209460984245205e02,
    -2.759285104469687e02,
    1.383577518672690e02,
    -3.066479806614716e01,
    2.506628277459239e00,
)
_CENTRE_DENOMINATOR = (
    -5.447609879822406e01,
    1.615858368580409e02,
    -1.556989798598866e02,
    6.680131188771972e01,
    -1.328068155288572e01,
    1.0,
)
_TAIL_NUMERATOR = (
    -7.784894002430293e-03,
    -3.223964580411365e-01,
    -2.400758277161838e00,
    -2.549732539343734e00,
    4.374664141464968e00,
    2.938163982698783e00,
)
_TAIL_DENOMINATOR = (
    7.784695709041462e-03,
    3.224671290700398e-01,
    2.445134137142996e00,
    3.754408661907416e00,
    1.0,
)
_TAIL_THRESHOLD = 0.02425


def normal_quantile(probability: Column) -> Column:
    """Approximate the standard normal quantile to nine digits, for 0 < `probability` < 1."""
    offset = probability - 0.5
    tail_probability = F.least(probability, 1 - probability)
    centre = offset * _evaluate_rational_function(
        _CENTRE_NUMERATOR, _CENTRE_DENOMINATOR, offset * offset
    )
    lower_tail = _evaluate_rational_function(
        _TAIL_NUMERATOR, _TAIL_DENOMINATOR, F.sqrt(-2 * F.ln(tail_probability))
    )
    return F.when(
        tail_probability < _TAIL_THRESHOLD, -F.signum(offset) * lower_tail
    ).otherwise(centre)


def _evaluate_rational_function(
    numerator: Sequence[float], denominator: Sequence[float], x: Column
) -> Column:
    def evaluate_polynomial(coefficients: Sequence[float]) -> Column:
        return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)

    return evaluate_polynomial(numerator) / evaluate_polynomial(denominator)
