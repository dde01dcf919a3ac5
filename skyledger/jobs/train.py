"""Model training jobs. Each saves its fitted parameters to a warehouse and returns predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.models import flag_classifier, forecast, monthly_highs, zones
from skyledger.models.store import save_model_report, save_zone_profiles
from skyledger.sources.tables import StoredTables
from skyledger.warehouse.catalog import Warehouse


def climate_zones(tables: StoredTables, warehouse: Warehouse) -> DataFrame:
    """Save the climate zone profiles and return each station's zone assignment."""
    result = zones.climate_zones(tables.weather)
    save_zone_profiles(warehouse, result)
    return result.stations


def monthly_high_model(tables: StoredTables, warehouse: Warehouse) -> DataFrame:
    """Train the monthly high model and save it with its error on the held-out stations."""
    result = monthly_highs.monthly_high_model(tables.weather, tables.stations)
    save_model_report(warehouse, "monthly_high_model", result)
    return result.predictions


def next_day_high_forecast(tables: StoredTables, warehouse: Warehouse) -> DataFrame:
    """Train the forecast model and save it with its error and the persistence baseline's error."""
    result = forecast.next_day_high_forecast(tables.weather)
    save_model_report(warehouse, "next_day_high_forecast", result)
    return result.predictions


def quality_flag_classifier(tables: StoredTables, warehouse: Warehouse) -> DataFrame:
    """Train the classifier and save it with its ranking performance on later observations."""
    result = flag_classifier.quality_flag_classifier(tables.weather)
    save_model_report(warehouse, "quality_flag_classifier", result)
    return result.predictions


JOBS = (
    climate_zones,
    monthly_high_model,
    next_day_high_forecast,
    quality_flag_classifier,
)
