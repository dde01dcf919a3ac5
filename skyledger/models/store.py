"""Persist model parameters and evaluation metrics to warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from skyledger.frames import create_local_dataframe
from skyledger.models.linear import EvaluatedModel
from skyledger.models.zones import ClimateZones
from skyledger.schemas import TableSpec, column
from skyledger.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

MODEL_REPORTS = TableSpec(
    "model_reports",
    "Coefficients and held-out errors of each model's latest training.",
    (
        column("kind", StringType(), "intercept, weight or metric."),
        column("name", StringType(), "The feature or the metric."),
        column("value", DoubleType(), "Null for a metric that had no cases to go by."),
        column("model", StringType(), "Name of the model."),
    ),
    partition_by="model",
)

ZONE_PROFILES = TableSpec(
    "zone_profiles",
    "The mean profile of each climate zone.",
    (
        column("zone", IntegerType(), "Numbered from the coldest zone, starting at 0."),
        column(
            "monthly_highs_c",
            ArrayType(DoubleType()),
            "Mean highs, January to December.",
        ),
    ),
)


def save_model_report(
    warehouse: Warehouse, model_name: str, result: EvaluatedModel
) -> None:
    """Overwrite the model's partition with its coefficients and metrics, and log the metrics."""
    rows = [("intercept", "intercept", result.model.intercept)]
    rows += [("weight", *weight) for weight in result.model.weights.items()]
    rows += [("metric", *metric) for metric in result.metrics.items()]
    report = create_local_dataframe(
        warehouse.spark, rows, "kind string, name string, value double"
    )
    warehouse.replace_partition(MODEL_REPORTS, model_name, report)
    log.info(
        "%s: %s; details in %s",
        model_name,
        dict(result.metrics),
        warehouse.name(MODEL_REPORTS),
    )


def save_zone_profiles(warehouse: Warehouse, zones: ClimateZones) -> None:
    """Overwrite the zone profiles table."""
    warehouse.replace(ZONE_PROFILES, zones.profiles)
    log.info("Zone profiles are in %s", warehouse.name(ZONE_PROFILES))
