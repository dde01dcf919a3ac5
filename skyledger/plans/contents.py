"""Views and profiling summaries of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import inventory, observations, sketches
from skyledger.sources.tables import StoredTables


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete readings that passed every check, in degrees Celsius and millimetres."""
    return observations.valid_observations(StoredTables(spark, data_dir).weather)


def observations_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every observation with its station, country and state attributes."""
    tables = StoredTables(spark, data_dir)
    return observations.enrich_observations(
        tables.weather, tables.stations, tables.countries, tables.states
    )


def daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the five core elements into columns, with one row per station and day."""
    return observations.daily_wide(StoredTables(spark, data_dir).weather)


def observation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic hexadecimal ID for each station, date and element."""
    return observations.observation_ids(StoredTables(spark, data_dir).weather)


def dataset_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's size and coverage in a single row."""
    tables = StoredTables(spark, data_dir)
    return inventory.dataset_extent(
        tables.weather, tables.stations, tables.countries, tables.states
    )


def element_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's description, row and station counts, date range and value range."""
    return inventory.element_inventory(StoredTables(spark, data_dir).weather)


def measurement_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per element and measurement flag."""
    return inventory.measurement_flag_counts(StoredTables(spark, data_dir).weather)


def quality_flags_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's readings per quality flag, including unflagged readings."""
    return inventory.quality_flags_by_year(StoredTables(spark, data_dir).weather)


def sources_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's observations by data source."""
    tables = StoredTables(spark, data_dir)
    return inventory.sources_by_country(tables.weather, tables.stations)


def obs_time_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the times of day at which stations take their readings."""
    return inventory.obs_time_minutes(StoredTables(spark, data_dir).weather)


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loaded data and ingestion lag for each source file."""
    return inventory.ingest_lineage(StoredTables(spark, data_dir).weather)


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station counts per core element by year, by decade and overall."""
    return sketches.approx_station_counts(StoredTables(spark, data_dir).weather)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper quantiles per country, core element and calendar month."""
    tables = StoredTables(spark, data_dir)
    return sketches.approx_value_quantiles(tables.weather, tables.stations)


def flooding_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed station keys that each account for at least 1% of the fact table's rows."""
    return sketches.find_skewed_stations(StoredTables(spark, data_dir).weather)
