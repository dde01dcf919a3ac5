"""Tests for fact table shuffles: how often rows are shuffled and how many each task processes."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.merge import merge_delivery
from skyledger.operators import constraints, coverage, indices, partitioning, suspects
from skyledger.operators.observations import get_latest_versions
from skyledger.sources.landing import Landing
from skyledger.warehouse.weather_table import WeatherTable
from tests.builders import (
    LOADED_AT,
    day,
    make_dataframe,
    land_csv,
    make_reading,
    make_daily_readings,
)
from tests.comparison import get_physical_plan, read_keys_by_file, collect_sorted_rows

LATER_LOADED_AT = LOADED_AT.replace(year=2025)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)


@pytest.fixture
def resent(spark):
    """Return a corrected and a single-version reading for normal, hot and null station IDs."""
    rows = [make_reading("HOT", "2020-01-01", value=1)] * 300
    for station_id in ("A", "HOT", None):
        rows += make_daily_readings(station_id, "2020-01-01", "TMAX", [1, 5])
        rows.append(
            make_reading(
                station_id,
                "2020-01-01",
                value=2,
                ingested_at=LATER_LOADED_AT,
                source_file_path="fix",
            )
        )
    return make_dataframe(spark, "weather", rows)


@pytest.fixture
def records(spark):
    """Return 2,000 readings with a stuck-sensor run, spike, gap and next-year record high per station."""
    rows = []
    for station_id in map(str, range(200)):
        rows += make_daily_readings(
            station_id, "2020-01-01", "TMAX", [1, 1, 1, 1, 1, 400, 2, None, 4, 5]
        )
        rows.append(make_reading(station_id, "2021-01-01", value=9))
    return make_dataframe(spark, "weather", rows)


def count_rows_per_partition(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_find_corrected_readings_avoids_self_join(resent):
    corrections_df = constraints.find_corrected_readings(resent)
    assert "Join" not in get_physical_plan(corrections_df)
    actual = collect_sorted_rows(corrections_df, "station_id", "old_value", "new_value")
    assert actual == [("A", 1, 2), ("HOT", 1, 2)]


def test_find_grain_duplicates_avoids_self_join(resent):
    duplicates_df = constraints.find_grain_duplicates(resent)
    assert "Join" not in get_physical_plan(duplicates_df)
    assert collect_sorted_rows(duplicates_df) == [
        ("A", day("2020-01-01"), "TMAX", 2, 2, 2, 1, 2),
        ("HOT", day("2020-01-01"), "TMAX", 302, 2, 2, 1, 2),
    ]


def test_merge_sorts_rewritten_loads_in_bounded_partitions(
    spark, records, warehouse, tmp_path
):
    table = WeatherTable(warehouse)
    table.adopt(records)
    land_csv(tmp_path, "fixes.csv", "0,20200101,TMAX,7", "NEW,20200101,TMAX,7")
    changes_df = merge_delivery(Landing(spark, str(tmp_path)).csv_files(), table)
    assert collect_sorted_rows(changes_df) == [(2020, 1, 1)]
    rows_per_file = list(map(len, read_keys_by_file(table.read())))
    assert sum(rows_per_file) == 2001 and max(rows_per_file) <= 400


def test_recluster_scales_partition_count_with_table_size(records, warehouse):
    table = WeatherTable(warehouse)
    table.append(records, "first")
    table.append(records, "second")
    table.recluster()
    rows_per_file = list(map(len, read_keys_by_file(table.read())))
    assert sum(rows_per_file) == 4000 and max(rows_per_file) <= 400


def test_clustered_load_writes_sorted_files_of_bounded_size(records, warehouse):
    table = WeatherTable(warehouse)
    table.append(records, "stored")
    keys_by_file = read_keys_by_file(table.read())
    keys = sum(keys_by_file, [])
    assert (
        len(keys) == 2000
        and keys == sorted(keys)
        and max(map(len, keys_by_file)) <= 400
    )


def test_daily_record_counts_sizes_partitions_by_row_count(records):
    counts_df = indices.daily_record_counts(records)
    assert re.search(
        r"hashpartitioning\(station_id#\d+, element#\d+, 10\)",
        get_physical_plan(counts_df),
    )
    assert collect_sorted_rows(counts_df) == [(2021, "TMAX", 200, 200, 100.0)]


def test_gap_filling_sizes_partitions_by_row_count(records):
    partition_sizes = count_rows_per_partition(coverage.fill_short_gaps(records))
    assert sum(partition_sizes) == 200 and max(partition_sizes) <= 40


def test_spike_detection_sizes_partitions_by_row_count(records):
    partition_sizes = count_rows_per_partition(
        suspects.find_temperature_spikes(records)
    )
    assert sum(partition_sizes) == 200 and max(partition_sizes) <= 40


def test_deduplication_partitions_by_station_except_for_hot_keys(
    records, resent, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    station_partitions_df = get_latest_versions(records).select(
        "station_id", F.spark_partition_id()
    )
    assert len(set(collect_sorted_rows(station_partitions_df))) == 200
    assert collect_sorted_rows(
        get_latest_versions(resent), "station_id", "data_value", "n_versions"
    ) == [
        ("A", 2, 2),
        ("A", 5, 1),
        ("HOT", 2, 302),
        ("HOT", 5, 1),
    ]


def test_stuck_sensor_detection_sizes_partitions_by_row_count(records):
    partition_sizes = count_rows_per_partition(suspects.find_stuck_sensor_runs(records))
    assert sum(partition_sizes) == 200 and max(partition_sizes) <= 40
