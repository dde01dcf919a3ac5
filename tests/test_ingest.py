"""Tests for ingestion from real text and CSV files. Malformed lines are intentional."""

import datetime
import gzip
import math
import os

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from skyledger.jobs.ingest import refresh_dimension, run_ingest, get_warehouse_status
from skyledger.schemas import STATIONS, WEATHER
from skyledger.sources.landing import Landing
from skyledger.sources.tables import StoredTables
from skyledger.streaming.ingest import IngestProgress, ingest_weather
from skyledger.warehouse.catalog import Tags, UnsafeName, generate_temp_schema_name
from skyledger.warehouse.documentation import data_dictionary, describe_tables
from skyledger.warehouse.quarantine import REJECTED_LINES
from skyledger.warehouse.weather_table import WeatherTable
from tests.builders import (
    HEADER,
    day,
    make_dataframe,
    land_csv,
    land_dimensions,
    make_reading,
    make_station_line,
)
from tests.comparison import read_keys_by_file, collect_sorted_rows


@pytest.fixture
def source(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, source):
    return Landing(spark, str(source))


@pytest.fixture
def table(warehouse):
    return WeatherTable(warehouse)


def values(table):
    return [value for (value,) in collect_sorted_rows(table.read(), "data_value")]


def bytes_read(spark):
    """Return the total bytes this process has read through Hadoop file systems."""
    fs_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_statistics)


def land_years(source, n_years):
    for year in range(2000, 2000 + n_years):
        land_csv(
            source,
            f"{year}.csv",
            *[f"A,{year}0101,TMAX,{year},,,,"] * 2,
            "A,bad,TMAX,1,,,,",
        )
    return sorted([*range(2000, 2000 + n_years)] * 2)


def test_ingest_maps_columns_by_file_header_and_adds_lineage(source, landing, table):
    old_file = land_csv(source, "1763.csv", "A,17630101,TMAX,-36,T,X,E,0700")
    os.utime(old_file, (86_400, 86_400))
    land_csv(
        source, "late + é 100%.csv", "5,x,B,20240229", header="DATA_VALUE,NOTE,ID,DATE"
    )
    (old_file.parent / "2001.csv").write_bytes(
        f"﻿{HEADER}\r\nC,20010101,PRCP,1,,,,0800\r\n".encode()
    )
    (old_file.parent / "2002.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nD,20020101,SNOW,2".encode())
    )
    (old_file.parent / "2003.csv").touch()
    start_time = datetime.datetime.now().replace(microsecond=0)

    assert ingest_weather(landing, table) == IngestProgress(n_batches=1, n_rows=4)
    loaded_df = table.read()
    assert loaded_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in WEATHER.fields
    ]
    assert [row[:8] for row in collect_sorted_rows(loaded_df)] == [
        ("A", day("1763-01-01"), -36, "T", "X", "E", "0700", "TMAX"),
        ("B", day("2024-02-29"), 5, None, None, None, None, None),
        ("C", day("2001-01-01"), 1, None, None, None, "0800", "PRCP"),
        ("D", day("2002-01-01"), 2, None, None, None, None, "SNOW"),
    ]
    file_names = ("1763.csv", "late + é 100%.csv", "2001.csv", "2002.csv.gz")
    assert [row[8] for row in collect_sorted_rows(loaded_df)] == [
        f"csv/by_year/{name}" for name in file_names
    ]
    assert (
        loaded_df.agg(F.unix_seconds(F.min("source_file_modification_time"))).first()[0]
        == 86_400
    )
    assert all(
        start_time <= row[10] <= datetime.datetime.now()
        for row in collect_sorted_rows(loaded_df)
    )


def test_multi_split_file_skips_header_once_and_is_written_clustered(
    source, landing, warehouse, configure
):
    table = WeatherTable(warehouse, rows_per_file=500)
    configure("spark.sql.files.maxPartitionBytes", "4096")
    header = "DATA_VALUE,DATE,ID"
    lines = [
        f"{n},{day('2019-12-01', n * 7 % 60):%Y%m%d},S{n * 13 % 50}"
        for n in range(3000)
    ]
    csv_file = land_csv(source, "2020.csv", *lines, header, header=header)
    n_tasks = (
        landing.csv_files().lines.select(F.spark_partition_id()).distinct().count()
    )
    assert n_tasks == math.ceil(csv_file.stat().st_size / 4096)

    ingest_weather(landing, table)
    assert values(table) == list(range(3000))
    assert collect_sorted_rows(
        table.warehouse.read(REJECTED_LINES), "line", "reason"
    ) == [(header, "bad date, bad value")]
    keys_by_file = read_keys_by_file(table.read())
    assert len(keys_by_file) == 6 and sum(keys_by_file, []) == sorted(
        sum(keys_by_file, [])
    )


def test_csv_is_scanned_once_despite_many_malformed_lines(
    spark, source, landing, table
):
    lines = (f"A,20200101,TMAX,{n}{'' if n % 3 == 0 else '?'}" for n in range(300_000))
    # Pad an unused field so the CSV dominates the byte count, which also includes Parquet reads.
    csv_file = land_csv(
        source, "2020.csv", *(f"{line},,,,,{'x' * 200}" for line in lines)
    )
    bytes_before = bytes_read(spark)
    assert ingest_weather(landing, table) == IngestProgress(1, 100_000, 200_000)
    assert 1 <= (bytes_read(spark) - bytes_before) / csv_file.stat().st_size < 1.2
    assert table.read().count() == 100_000
    assert (
        table.warehouse.read(REJECTED_LINES).select("line").distinct().count()
        == 200_000
    )


def test_ingest_handles_blank_headers_and_glob_characters_in_file_names(
    source, landing, table
):
    land_csv(source, "[a]{b,c}*.csv", "A,20200101,TMAX,1,,,,")
    land_csv(source, "ab.csv", "A,20200101,TMAX,2,,,,", "ID", header="")
    land_csv(source, "ids.csv", "ID", header="ID")
    assert ingest_weather(landing, table).n_rows == 4
    assert collect_sorted_rows(table.read(), "station_id") == [
        (None,),
        (None,),
        ("A",),
        ("ID",),
    ]


def test_incremental_runs_load_only_new_files(source, landing, table):
    land_csv(source, "2020.csv", "A,20200101,TMAX,1,,,,")
    ingest_weather(landing, table)
    assert ingest_weather(landing, table) == IngestProgress()

    land_csv(source, "2020.csv", "A,20200101,TMAX,100,,,,", "A,20200102,TMAX,200,,,,")
    os.utime(land_csv(source, "1800.csv", "A,18000101,TMAX,2,,,,"), (1, 1))
    assert ingest_weather(landing, table).n_rows == 1
    assert values(table) == [1, 2]


def test_ingest_skips_already_loaded_paths_across_landing_zones(spark, tmp_path, table):
    existing_rows = [
        make_reading(
            "A", "2020-01-01", value=1, source_file_path="csv/by_year/2020.csv"
        )
    ]
    table.append(make_dataframe(spark, "weather", existing_rows), load="stored")
    for i, landing_dir in enumerate((tmp_path / "first", tmp_path / "second")):
        land_csv(landing_dir, "2020.csv", "A,20200101,TMAX,100,,,,")
        land_csv(landing_dir, "2021.csv", f"A,20210101,TMAX,{2 + i},,,,")
        ingest_weather(Landing(spark, str(landing_dir)), table)
    assert values(table) == [1, 2]


def test_ingest_skips_path_loaded_by_another_job_between_runs(
    spark, source, landing, table
):
    land_csv(source, "2020.csv", "A,20200101,TMAX,1,,,,")
    ingest_weather(landing, table)
    merged_rows = [
        make_reading(
            "A", "2021-01-01", value=2, source_file_path="csv/by_year/2021.csv"
        )
    ]
    table.append(make_dataframe(spark, "weather", merged_rows), load="merge")
    ingest_weather(landing, table)

    land_csv(source, "2021.csv", "A,20210101,TMAX,2,,,,")
    land_csv(source, "2022.csv", "A,20220101,TMAX,3,,,,")
    ingest_weather(landing, table)
    assert values(table) == [1, 2, 3]


def test_backfill_across_multiple_runs_matches_single_run(source, landing, table):
    expected = land_years(source, 3)
    progress = ingest_weather(landing, table, files_per_batch=1, max_batches=1)
    assert progress == IngestProgress(
        n_batches=1, n_rows=2, n_rejected=1, files_waiting=True
    )
    assert len(values(table)) == 2
    assert ingest_weather(landing, table, files_per_batch=1) == IngestProgress(2, 4, 2)
    assert values(table) == expected


def test_crash_between_batch_write_and_commit_creates_no_duplicates(
    source, landing, table
):
    class CrashingTable(WeatherTable):
        def append(self, *args, **kwargs):
            super().append(*args, **kwargs)
            raise OSError("power cut")

    expected = land_years(source, 2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest_weather(landing, CrashingTable(table.warehouse), files_per_batch=1)
    assert len(values(table)) == 2

    table.recluster()
    assert ingest_weather(landing, table, files_per_batch=1).n_batches == 2
    assert values(table) == expected
    assert table.warehouse.read(REJECTED_LINES).count() == 2


def test_dimension_refresh_overwrites_rows_and_rejects_but_preserves_comments(
    source, landing, warehouse
):
    invalid_line = make_station_line("USC00000002", lat="")
    land_dimensions(source, make_station_line("USC00000001"), invalid_line)
    refresh_dimension(landing, warehouse, STATIONS)
    assert collect_sorted_rows(
        warehouse.read(REJECTED_LINES), "source_file_path", "line", "reason"
    ) == [("ghcnd-stations.txt", invalid_line, "bad latitude")]

    land_dimensions(source, make_station_line("USC00000003", wmo="n/a"))
    refresh_dimension(landing, warehouse, STATIONS)
    assert collect_sorted_rows(warehouse.read(STATIONS)) == [
        (
            "USC00000003",
            "US",
            40.0,
            -105.0,
            100.0,
            "CO",
            "SITE USC00000003",
            "GSN",
            "HCN",
            None,
        )
    ]
    assert warehouse.read(REJECTED_LINES).isEmpty()
    table_metadata = describe_tables(warehouse, [STATIONS]).first()
    assert (table_metadata.n_commented, table_metadata.table_comment) == (
        10,
        STATIONS.comment,
    )


def test_ingest_job_resumes_with_empty_catalog(spark, source, tmp_path):
    location = str(tmp_path / "climate")
    land_dimensions(source, make_station_line("USC00000001"))
    land_years(source, 1)
    initial_warehouse = run_ingest(
        spark,
        str(source),
        generate_temp_schema_name(),
        location,
        tags=Tags(dir_name=" a-b "),
    )
    schema_info = dict(
        spark.sql(f"DESCRIBE SCHEMA EXTENDED {initial_warehouse.namespace}").collect()
    )
    assert schema_info["Properties"] == "((dir_name,a-b), (managed_by,climate-demos))"

    land_dimensions(
        source, make_station_line("USC00000001"), make_station_line("USC00000002")
    )
    land_years(source, 2)
    resumed_warehouse = run_ingest(
        spark, str(source), generate_temp_schema_name(), location
    )
    assert collect_sorted_rows(
        get_warehouse_status(resumed_warehouse).drop("table_comment")
    ) == [
        ("countries", 2, 2, 2, 3),
        ("states", 1, 2, 2, 3),
        ("stations", 2, 10, 10, 3),
        ("weather", 4, 11, 11, 3),
    ]
    assert (
        collect_sorted_rows(data_dictionary(resumed_warehouse), "status")
        == [("OK",)] * 25
    )
    assert resumed_warehouse.read(REJECTED_LINES).count() == 2
    assert StoredTables(spark, location).weather.count() == 4


def test_failed_load_does_not_tag_tables(spark, source, tmp_path):
    land_dimensions(source)
    schema = generate_temp_schema_name()
    with pytest.raises(AnalysisException, match="by_year"):
        run_ingest(spark, str(source), schema, str(tmp_path / "climate"))
    assert spark.sql(f"SHOW TBLPROPERTIES {schema}.countries").isEmpty()


@pytest.mark.parametrize(
    "name", ["", " ", "a b", "a`; DROP SCHEMA x", "a.b", "é", "a\nb", "a'"]
)
def test_unsafe_identifiers_are_rejected_before_any_writes(
    spark, source, tmp_path, name
):
    location = tmp_path / "climate"
    with pytest.raises(UnsafeName):
        run_ingest(spark, str(source), name, str(location))
    with pytest.raises(UnsafeName):
        run_ingest(spark, str(source), "fine", str(location), catalog=name)
    with pytest.raises(UnsafeName):
        Tags(area=name)
    assert not location.exists()
