"""Data quality reports: constraint violations and suspect readings in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.frames import union_all
from skyledger.functions.codes import ALLOWED_VALUES
from skyledger.operators import constraints, copies, suspects
from skyledger.schemas import DIMENSIONS, FOREIGN_KEYS, TABLES
from skyledger.sources.tables import StoredTables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and blanks per column of the four tables and check not-null constraints."""
    tables = StoredTables(spark, data_dir)
    return union_all(
        constraints.null_profile(tables.read(spec), spec) for spec in TABLES
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dimension's primary key is populated and unique, as every join assumes."""
    tables = StoredTables(spark, data_dir)
    return union_all(
        constraints.primary_key_check(tables.read(spec), spec) for spec in DIMENSIONS
    )


def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (station, date, element) keys."""
    return constraints.find_grain_duplicates(StoredTables(spark, data_dir).weather)


def corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value corrected by a later load, with the time of the correction."""
    return constraints.find_corrected_readings(StoredTables(spark, data_dir).weather)


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of the three foreign keys that have no matching parent row."""
    tables = StoredTables(spark, data_dir)
    return union_all(
        constraints.find_orphan_keys(tables.read(fk.child), tables.read(fk.parent), fk)
        for fk in FOREIGN_KEYS
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flags and elements that are not among the documented allowed values."""
    tables = StoredTables(spark, data_dir)
    return union_all(
        constraints.find_domain_violations(
            tables.read(spec), spec.name, ALLOWED_VALUES[spec.name]
        )
        for spec in TABLES
        if spec.name in ALLOWED_VALUES
    )


def station_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed or observed station IDs that do not match the documented format."""
    tables = StoredTables(spark, data_dir)
    return constraints.check_station_ids(
        tables.weather, tables.stations, tables.countries
    )


def inconsistent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days whose unflagged elements contradict each other."""
    return suspects.find_inconsistent_days(StoredTables(spark, data_dir).weather)


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged temperatures that are outliers for their station and calendar month."""
    return suspects.find_temperature_outliers(StoredTables(spark, data_dir).weather)


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged temperatures that differ from both adjacent days by more than 25 degrees."""
    return suspects.find_temperature_spikes(StoredTables(spark, data_dir).weather)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive days with an identical temperature."""
    return suspects.find_stuck_sensor_runs(StoredTables(spark, data_dir).weather)


def neighbour_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily highs more than ten degrees from the same-day median of nearby stations."""
    tables = StoredTables(spark, data_dir)
    return suspects.find_neighbour_disagreements(tables.weather, tables.stations)


def copied_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table and archive months whose daily values duplicate another month or station."""
    return copies.find_copied_months(StoredTables(spark, data_dir).weather_with_archive)
