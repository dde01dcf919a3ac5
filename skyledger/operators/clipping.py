"""Sigma-clipped monthly station temperatures, independent of the source's quality flags.

Clipping depends only on value frequencies, so Spark first aggregates each group into a histogram.
This limits skew: even a station with very many rows has only the few hundred distinct values that
a thermometer can report. Clipping is then vectorized across all histograms in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.codes import TEMPERATURES
from skyledger.operators.daily import filter_complete_readings
from skyledger.workspace import ship_library

_GROUP_KEYS = ["station_id", "element", "month"]
_RESULT_SCHEMA = (
    "station_id string, element string, month int, "
    "n_obs bigint, n_kept bigint, n_rounds int, mean_c double"
)
# Well above the relative rounding error of a variance, even over a trillion values.
_BORDERLINE_TOLERANCE = 1e-7


def clipped_station_means(weather: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Compute the sigma-clipped means of TMAX and TMIN per station and calendar month.

    Each iteration removes values more than `n_sigma` standard deviations from the mean of the
    remaining values, until convergence. `n_rounds` counts the iterations that removed a value.
    """
    if n_sigma < 1:
        raise ValueError(
            "Clipping at under one standard deviation could remove every value"
        )

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = (
                column.to_numpy() for column in batch["bins"].flatten().flatten()
            )
            groups = batch["bins"].value_parent_indices().to_numpy()
            stats = _sigma_clip(groups, values, counts, n_sigma)
            yield pa.record_batch(
                {**{name: batch[name] for name in _GROUP_KEYS}, **stats}
            )

    ship_library(weather.sparkSession)
    return (
        filter_complete_readings(weather, *TEMPERATURES)
        .groupBy("station_id", "element", F.month("date").alias("month"), "data_value")
        .count()
        .groupBy(_GROUP_KEYS)
        .agg(F.collect_list(F.struct("data_value", "count")).alias("bins"))
        .mapInArrow(clip_batches, _RESULT_SCHEMA)
    )


def _sigma_clip(
    groups: np.ndarray, values: np.ndarray, counts: np.ndarray, n_sigma: int
) -> dict[str, np.ndarray]:
    """Return sigma-clipped statistics per group. Histogram bins must be sorted by group."""
    n_obs = _sum_by_group(groups, counts)
    n_rounds = np.zeros(len(n_obs), np.int32)
    keep_mask = np.ones(len(groups), bool)
    active_idx = np.arange(len(groups))
    while len(active_idx):
        bins = groups[active_idx], values[active_idx], counts[active_idx]
        outlier_idx = active_idx[_find_outliers(*bins, n_sigma)]
        keep_mask[outlier_idx] = False
        group_changed = np.bincount(groups[outlier_idx], minlength=len(n_obs)) > 0
        n_rounds += group_changed
        active_idx = active_idx[
            keep_mask[active_idx] & group_changed[groups[active_idx]]
        ]

    weights = counts * keep_mask
    n_kept = _sum_by_group(groups, weights)
    # Sum the high and low bits separately to preserve precision when large values cancel out.
    high_sum, low_sum = (
        _sum_by_group(groups, part * weights.astype(float))
        for part in _split_high_low_bits(values)
    )
    mean_c = (high_sum * 2**32 + low_sum) / n_kept / 10
    return {"n_obs": n_obs, "n_kept": n_kept, "n_rounds": n_rounds, "mean_c": mean_c}


def _find_outliers(
    groups: np.ndarray, values: np.ndarray, counts: np.ndarray, n_sigma: int
) -> np.ndarray:
    """Flag outlier bins in floating point, rechecking borderline groups with exact integers."""
    group_min = _expand_to_bins(groups, np.minimum.reduceat(values, _starts(groups)))
    offsets = (values - group_min).view(np.uint64).astype(float)
    distance, limit = _distance_and_limit(
        groups, offsets, counts.astype(float), n_sigma
    )
    is_outlier = distance > limit
    is_borderline = np.abs(distance - limit) < _BORDERLINE_TOLERANCE * limit
    if (recheck := np.isin(groups, groups[is_borderline])).any():
        exact_bins = values[recheck].astype(object), counts[recheck].astype(object)
        is_outlier[recheck] = np.greater(
            *_distance_and_limit(groups[recheck], *exact_bins, n_sigma)
        )
    return is_outlier


def _distance_and_limit(
    groups: np.ndarray, values: np.ndarray, counts: np.ndarray, n_sigma: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's squared distance from the mean and its limit, scaled to avoid division."""
    n, total = (
        _expand_to_bins(groups, _sum_by_group(groups, terms))
        for terms in (counts, counts * values)
    )
    squares = (n * values - total) ** 2
    return n * squares, n_sigma**2 * _expand_to_bins(
        groups, _sum_by_group(groups, counts * squares)
    )


def _split_high_low_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low_bits = np.fmod(values, 2**32)
    return (values - low_bits) >> 32, low_bits


def _starts(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(groups, prepend=-1))


def _sum_by_group(groups: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return np.add.reduceat(terms, _starts(groups))


def _expand_to_bins(groups: np.ndarray, group_values: np.ndarray) -> np.ndarray:
    return np.repeat(group_values, np.diff(_starts(groups), append=len(groups)))
