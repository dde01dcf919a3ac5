"""Tests for merge, reload, compaction and rewrite jobs. Malformed lines are intentional."""

import datetime

import pytest

from skyledger.jobs.gate import validate_files
from skyledger.jobs.merge import merge_delivery
from skyledger.jobs.reload import WEATHER_BY_YEAR, load_year_range
from skyledger.jobs.rewrite import write_deduplicated
from skyledger.schemas import WEATHER
from skyledger.sources import filesystem
from skyledger.sources.landing import Landing
from skyledger.sources.tables import StoredTables
from skyledger.warehouse.quarantine import REJECTED_LINES
from skyledger.warehouse.weather_table import WeatherTable
from tests.builders import LOADED_AT, day, make_dataframe, land_csv, make_reading
from tests.comparison import assert_same_table, read_keys_by_file, collect_sorted_rows

INITIAL_ROWS = [
    make_reading("A", "2019-01-01", value=1),
    make_reading("A", "2020-01-01", value=2),
    make_reading("A", "2020-01-01", value=3),
    *[make_reading("B", "2020-01-01", value=4)] * 2,
    make_reading("A", None, value=5),
]
EXPECTED_MERGED_ROWS = [
    ("A", None, 5, None),
    ("A", day("2019-01-01"), 1, None),
    ("A", day("2020-01-01"), -1, "X"),
    ("B", day("2020-01-01"), 4, None),
    ("B", day("2020-01-01"), 4, None),
    ("C", day("2021-01-01"), None, None),
]


@pytest.fixture
def table(spark, warehouse):
    table = WeatherTable(warehouse)
    table.append(make_dataframe(spark, "weather", INITIAL_ROWS[:1]), load="old")
    table.append(make_dataframe(spark, "weather", INITIAL_ROWS[1:]), load="new-1")
    return table


@pytest.fixture
def corrections(spark, tmp_path):
    lines = (
        "A,20200101,TMAX,-7",
        "A,20200101,TMAX,-1,,X",
        "C,20210101,TMAX",
        "A,,TMAX,1",
        "A,x",
    )
    land_csv(tmp_path, "fixes.csv", *lines)
    return Landing(spark, str(tmp_path)).csv_files()


def collect_observations(table):
    return collect_sorted_rows(
        table.read(), "station_id", "date", "data_value", "q_flag"
    )


def list_load_files(table, load):
    return sorted(table.read_load(load).inputFiles())


def read_and_verify_rows(table):
    """Return the rows read from the table's files, asserting that a catalog read matches."""
    rows = collect_sorted_rows(table.warehouse.tables.weather)
    assert collect_sorted_rows(table.warehouse.read(WEATHER)) == rows
    return rows


def test_merge_rewrites_only_affected_loads_and_is_idempotent(table, corrections):
    unaffected_files = list_load_files(table, "old")
    assert collect_sorted_rows(merge_delivery(corrections, table)) == [
        (2020, 1, 0),
        (2021, 0, 1),
    ]
    assert collect_observations(table) == EXPECTED_MERGED_ROWS
    assert unaffected_files and list_load_files(table, "old") == unaffected_files
    assert table.read().where("source_file_path = 'csv/by_year/fixes.csv'").count() == 2

    assert collect_sorted_rows(merge_delivery(corrections, table)) == [
        (2020, 1, 0),
        (2021, 1, 0),
    ]
    assert collect_observations(table) == EXPECTED_MERGED_ROWS
    assert collect_sorted_rows(
        table.warehouse.read(REJECTED_LINES), "line", "reason"
    ) == [
        ("A,,TMAX,1", "no key"),
        ("A,x", "bad date"),
    ]


def test_merge_preserves_rejected_lines_from_earlier_merges(
    spark, table, corrections, tmp_path
):
    merge_delivery(corrections, table)
    land_csv(tmp_path / "later", "fixes.csv", "B,y")
    merge_delivery(Landing(spark, str(tmp_path / "later")).csv_files(), table)
    assert collect_sorted_rows(table.warehouse.read(REJECTED_LINES), "line") == [
        ("A,,TMAX,1",),
        ("A,x",),
        ("B,y",),
    ]


def test_merge_uses_existing_plain_parquet_directory_in_place(
    spark, warehouse, corrections
):
    make_dataframe(spark, "weather", INITIAL_ROWS).repartition(2).write.parquet(
        warehouse.path(WEATHER)
    )
    table = WeatherTable(warehouse)
    assert collect_sorted_rows(merge_delivery(corrections, table)) == [
        (2020, 1, 0),
        (2021, 0, 1),
    ]
    assert collect_observations(table) == EXPECTED_MERGED_ROWS


def test_merge_quarantines_every_line_of_fully_invalid_delivery(spark, table, tmp_path):
    lines = sorted(f"A,20200101,TMAX,{i}.5" for i in range(3000))
    land_csv(tmp_path, "fixes.csv", *lines)
    rows_before = collect_observations(table)
    assert merge_delivery(Landing(spark, str(tmp_path)).csv_files(), table).isEmpty()
    assert collect_observations(table) == rows_before
    assert collect_sorted_rows(table.warehouse.read(REJECTED_LINES), "line") == list(
        zip(lines)
    )


@pytest.mark.parametrize("job", ["load", "merge", "upkeep"])
def test_crash_during_commit_does_not_lose_or_duplicate_rows(
    spark, table, corrections, monkeypatch, job
):
    def simulate_partial_write(session, path, content):
        write_bytes(
            session, path, content[: len(content) // 2 if "/weather." in path else None]
        )
        if "/weather." in path:
            raise OSError("power cut")

    run_job, n_added = {
        "load": (
            lambda: table.append(
                make_dataframe(spark, "weather", INITIAL_ROWS), "again"
            ),
            len(INITIAL_ROWS),
        ),
        "merge": (
            lambda: merge_delivery(corrections, table),
            len(EXPECTED_MERGED_ROWS) - len(INITIAL_ROWS),
        ),
        "upkeep": (table.recluster, 0),
    }[job]
    rows_before = collect_sorted_rows(table.read())
    snapshot_df = table.read()
    write_bytes = filesystem.write_bytes
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(filesystem, "write_bytes", simulate_partial_write)
        run_job()
    assert read_and_verify_rows(table) == rows_before

    run_job()
    assert len(read_and_verify_rows(table)) == len(rows_before) + n_added
    assert job != "merge" or collect_observations(table) == EXPECTED_MERGED_ROWS
    assert collect_sorted_rows(snapshot_df) == rows_before


def test_recluster_sorts_across_loads_and_is_idempotent(spark, awkward_dir, warehouse):
    weather_df = StoredTables(spark, awkward_dir).weather
    table = WeatherTable(warehouse, rows_per_file=3000)
    for load in (0, 1):
        table.append(weather_df.where(f"pmod(hash(data_value), 2) = {load}"), str(load))
        keys = sum(read_keys_by_file(table.read_load(str(load))), [])
        assert keys == sorted(keys)

    assert table.recluster()
    keys_by_file = read_keys_by_file(table.read())
    assert len(keys_by_file) > 4 and sum(keys_by_file, []) == sorted(
        sum(keys_by_file, [])
    )
    assert_same_table(table.read().toArrow(), weather_df.toArrow())

    clustered_files = set(table.read().inputFiles())
    table.append(weather_df, "1")
    assert not table.recluster() and set(table.read().inputFiles()) == clustered_files
    unused_dirs = warehouse.tables.editions(WEATHER).unused()
    assert [path.rpartition("/")[2][:7] for path in unused_dirs] == [
        "load=0.",
        "load=1.",
    ]


def test_reload_overwrites_only_requested_year_partitions(spark, warehouse, tmp_path):
    def reload_years(first_year, last_year):
        load_year_range(
            Landing(spark, str(tmp_path)).csv_files(), warehouse, first_year, last_year
        )
        return collect_sorted_rows(
            warehouse.read(WEATHER_BY_YEAR), "file_year", "data_value"
        )

    for name in (
        "1999.csv",
        "2000.csv",
        "2001.csv",
        "2002.csv",
        "x2001.csv",
        "2001.csv.bak",
    ):
        land_csv(tmp_path, name, "A,19500101,TMAX,1")
    assert reload_years(2000, 2002) == [(2000, 1), (2001, 1), (2002, 1)]

    land_csv(tmp_path, "2000.csv", "A,19500101,TMAX,2")
    land_csv(tmp_path, "2001.csv", "A,19500101,TMAX,2")
    land_csv(tmp_path, "2002.csv", "A,19500101,TMAX,bad")
    assert reload_years(2001, 2002) == [(2000, 1), (2001, 2)]


def test_files_outside_year_range_are_not_opened(spark, tmp_path):
    in_range_file = land_csv(tmp_path, "2000.csv", "A,20000101,TMAX,1")
    land_csv(tmp_path, "2001.csv", "A,20010101,TMAX,2")
    (in_range_file.parent / "1999.csv.gz").write_bytes(b"not gzip")
    selected_files = Landing(spark, str(tmp_path)).csv_files(years=(1990, 2000))
    assert collect_sorted_rows(selected_files.parsed(), "data_value") == [(1,)]


def test_validation_accepts_or_rejects_each_landing_file(spark, warehouse, tmp_path):
    land_csv(tmp_path, "good.csv", "A,20200101,TMAX,1", "")
    land_csv(tmp_path, "bad.csv", "A,20200101,TMAX,1", " A,20200101,TMAX,1.5 ")
    land_csv(tmp_path, "short.csv", "A", header="ID")
    results_df = validate_files(Landing(spark, str(tmp_path)).csv_files(), warehouse)
    assert collect_sorted_rows(
        results_df, "file_path", "n_lines", "header_ok", "accepted"
    ) == [
        ("csv/by_year/bad.csv", 2, True, False),
        ("csv/by_year/good.csv", 1, True, True),
        ("csv/by_year/short.csv", 1, False, False),
    ]
    assert collect_sorted_rows(warehouse.read(REJECTED_LINES), "line") == [
        (" A,20200101,TMAX,1.5 ",)
    ]


def test_deduplication_keeps_all_columns_of_latest_row(spark, warehouse):
    later_timestamp = LOADED_AT + datetime.timedelta(days=1)
    latest_row = make_reading(
        "A", "2020-01-01", value=None, ingested_at=later_timestamp, obs_time="0700"
    )
    rows = [
        make_reading("A", "2020-01-01", value=9, m_flag="T", source_file_path="z"),
        latest_row,
    ]
    deduplicated_df = write_deduplicated(
        make_dataframe(spark, "weather", rows), warehouse
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (*collect_sorted_rows(make_dataframe(spark, "weather", [latest_row]))[0], 2)
    ]
