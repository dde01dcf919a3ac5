"""Station network reports: station counts, co-located sites and data coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import coverage, sites, stations
from skyledger.sources.tables import StoredTables


def stations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of stations in each country."""
    tables = StoredTables(spark, data_dir)
    return stations.stations_by_country(tables.stations, tables.countries)


def stations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations in each state, territory and province."""
    tables = StoredTables(spark, data_dir)
    return stations.stations_by_state(tables.stations, tables.states)


def stations_by_us_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and reporting stations in each of the 50 U.S. states."""
    tables = StoredTables(spark, data_dir)
    return stations.stations_by_us_state(tables.stations, tables.states, tables.weather)


def us_states_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations in the 50 U.S. states, excluding DC, territories and provinces."""
    return stations.filter_us_states(StoredTables(spark, data_dir).stations)


def stations_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by network code, including their reference network membership."""
    return stations.stations_by_network(StoredTables(spark, data_dir).stations)


def stations_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per combination of the two reference network flags to show their overlap."""
    return stations.stations_by_flag(StoredTables(spark, data_dir).stations)


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to a site by transitively grouping stations within 500 metres."""
    return sites.group_colocated_stations(StoredTables(spark, data_dir).stations)


def nearest_temperature_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station without TMAX, find the nearest station within 50 km that reports it."""
    tables = StoredTables(spark, data_dir)
    return sites.find_nearest_reporting_station(
        tables.stations, tables.weather, element="TMAX"
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range and completeness for each station and element."""
    return coverage.station_coverage(StoredTables(spark, data_dir).weather)


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges within the time series of each station and element."""
    return coverage.find_date_gaps(StoredTables(spark, data_dir).weather)


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for gaps of up to three days."""
    return coverage.fill_short_gaps(StoredTables(spark, data_dir).weather)


def missing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the core elements missing from each station in February 2023."""
    tables = StoredTables(spark, data_dir)
    return coverage.find_missing_elements(
        tables.weather, tables.stations, year=2023, month=2
    )


def most_complete_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stations by observed days per country, year and core element."""
    tables = StoredTables(spark, data_dir)
    return coverage.most_complete_stations(tables.weather, tables.stations)


def covered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with at least 90% February TMAX coverage over several years."""
    return coverage.covered_stations(StoredTables(spark, data_dir).weather)


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly coverage to state, country and global level."""
    tables = StoredTables(spark, data_dir)
    return coverage.coverage_rollup(tables.weather, tables.stations)


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that started, stopped, reported or were inactive in each year."""
    return coverage.network_growth(StoredTables(spark, data_dir).weather)
