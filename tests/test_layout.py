"""Tests for clustered writes: scan counts, sort order and file sizes."""

import pytest
from pyspark.sql import functions as F

from skyledger.session import get_conf_bytes
from skyledger.warehouse.layout import cluster_by_keys
from skyledger.warehouse.weather_table import WeatherTable
from tests.builders import day, make_dataframe, make_reading
from tests.comparison import read_keys_by_file, collect_sorted_rows

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def test_non_key_columns_are_read_only_once(spark):
    n_reads = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_reads(value):
        n_reads.add(1)
        return value

    df = spark.range(0, 1000, numPartitions=2).withColumn("payload", count_reads("id"))
    clustered_rows = cluster_by_keys(df, ["id"], 1000, rows_per_file=200).collect()
    assert clustered_rows == [(n, n) for n in range(1000)]
    assert n_reads.value == 1000


@pytest.mark.parametrize("estimate", [0, 150, 700, 3000])
def test_staged_files_are_sorted_and_complete_for_any_row_estimate(
    spark, warehouse, estimate
):
    station_ids = [None, "", " A", "A", "a", "B", "Å"]
    dates = [None, *(day("1969-12-01", n) for n in range(49))]
    weather_df = make_dataframe(
        spark, "weather", [make_reading(s, d) for d in dates * 2 for s in station_ids]
    )
    table = WeatherTable(warehouse, rows_per_file=100)
    staged_df = table.read_staged(table.stage(weather_df, "load", estimate))
    keys = sum(read_keys_by_file(staged_df), [])
    assert keys == sorted(keys)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(weather_df)


def test_key_sampling_produces_balanced_partitions(spark):
    df = spark.range(110_000).select((F.col("id") * F.col("id")).alias("key"))
    clustered_df = cluster_by_keys(df, ["key"], 110_000, rows_per_file=10_000)
    sizes = [
        size
        for _, size in clustered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 11 and 7_000 < min(sizes) and max(sizes) < 13_000


@pytest.mark.parametrize(("setting", "expected"), [("128m", 16 * 2**20), ("1m", 2**20)])
def test_recluster_caps_split_size_without_changing_session_config(
    spark, warehouse, configure, monkeypatch, setting, expected
):
    configure(MAX_PARTITION_BYTES_SETTING, setting)
    table = WeatherTable(warehouse)
    table.append(
        make_dataframe(spark, "weather", [make_reading("A", "2020-01-01")]), "first"
    )
    original_stage, split_sizes = table.stage, []

    def stage_spy(rows, load):
        split_sizes.append(
            get_conf_bytes(rows.sparkSession, MAX_PARTITION_BYTES_SETTING)
        )
        return original_stage(rows, load)

    monkeypatch.setattr(table, "stage", stage_spy)
    assert table.recluster()
    assert (
        split_sizes == [expected]
        and spark.conf.get(MAX_PARTITION_BYTES_SETTING) == setting
    )
