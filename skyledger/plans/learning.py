"""Model training on the stored tables. Each plan saves its training output to a new warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import train
from skyledger.sources.tables import StoredTables
from skyledger.warehouse.catalog import Warehouse


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate zones based on their monthly highs."""
    return train.climate_zones(StoredTables(spark, data_dir), Warehouse.scratch(spark))


def monthly_high_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict monthly mean highs from coordinates and elevation, and include observed values."""
    return train.monthly_high_model(
        StoredTables(spark, data_dir), Warehouse.scratch(spark)
    )


def next_day_high_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day highs from 2022 onward with a model trained on earlier years."""
    return train.next_day_high_forecast(
        StoredTables(spark, data_dir), Warehouse.scratch(spark)
    )


def quality_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score temperatures from 2022 onward with a classifier trained on earlier quality flags."""
    return train.quality_flag_classifier(
        StoredTables(spark, data_dir), Warehouse.scratch(spark)
    )
