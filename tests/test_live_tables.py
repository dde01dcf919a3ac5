"""Tests for streaming tables under restarts, crashes and out-of-order data."""

import random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from skyledger.operators import partitioning
from skyledger.plans import sql, streams
from skyledger.sources.tables import StoredTables
from skyledger.streaming import live_tables
from skyledger.streaming.keyed_table import KeyedTable
from skyledger.streaming.periods import PERIODS_SCHEMA, compute_period_changes
from skyledger.streaming.replay import read_observation_stream, replay_as_stream
from skyledger.streaming.runner import run_available_now, get_state_partition_count
from tests.builders import (
    make_arrow_table,
    day,
    make_dataframe,
    make_reading,
    make_station,
    write_tables,
)
from tests.comparison import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

JOBS = (
    "flagged_feed",
    "monthly_summary",
    "latest_readings",
    "distinct_observations",
    "daily_range",
    "reporting_periods",
)


def generate_random_readings(rng, n_rows):
    return [
        make_reading(
            rng.choice(["USA", "USB", "USC", "", None]),
            rng.choice(
                [day("1969-10-01", rng.randrange(60) * 4), day("2020-01-01"), None]
            ),
            rng.choice(["TMAX", "TMIN", "TMAX", "TMIN", None]),
            rng.choice([None, *range(-3, 4)]),
            q_flag=rng.choice([None, None, None, " "]),
        )
        for _ in range(n_rows)
    ]


def write_input_file(input_dir, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("weather", rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_restart_with_replayed_batch_and_late_rows_matches_batch_query(
    spark, tmp_path, job
):
    rng = random.Random(11)
    batches = [generate_random_readings(rng, 250) for _ in range(3)]
    data_dir = write_tables(
        tmp_path,
        weather=sum(batches, []),
        stations=[make_station("USA"), make_station("USB", country_code="??")],
        countries=[("US", "United States")],
    )
    tables = StoredTables(spark, data_dir)
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    static_dfs = (tables.stations, tables.countries) if job == "flagged_feed" else ()

    def run_job():
        observations = read_observation_stream(spark, str(input_dir), files_per_batch=1)
        return getattr(live_tables, job)(observations, str(job_dir), *static_dfs)

    write_input_file(input_dir, batches[0])
    write_input_file(input_dir, batches[1])
    run_job()
    delete_last_commit(job_dir)
    write_input_file(input_dir, batches[2])
    assert_same_table(
        run_job().toArrow(), run_sql(data_dir, sql.get_plan_sql(f"stream_{job}"))
    )


def test_late_rows_extend_and_merge_periods(spark, tmp_path):
    def process_batch(*day_offsets):
        write_input_file(
            tmp_path / "inbox",
            [make_reading("A", day("2020-01-01", n)) for n in day_offsets],
        )
        stream = read_observation_stream(
            spark, str(tmp_path / "inbox"), files_per_batch=1
        )
        periods = collect_sorted_rows(
            live_tables.reporting_periods(stream, str(tmp_path / "job"))
        )
        base_date = day("2020-01-01")
        return [
            ((start - base_date).days, (end - base_date).days, n)
            for _, start, end, n in periods
        ]

    assert process_batch(0, 14, 14, 22) == [(0, 0, 1), (14, 14, 2), (22, 22, 1)]
    assert process_batch(7, -7) == [(-7, 14, 5), (22, 22, 1)]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_folders=2)

    def upsert(batch_id, *rows):
        changes_df = spark.createDataFrame(
            rows, "key string, value int, deleted boolean"
        )
        table.upsert(changes_df, batch_id)
        return collect_sorted_rows(table.read())

    assert upsert(0, ("a", 1, False), (None, 2, False)) == [(None, 2), ("a", 1)]
    (tmp_path / "changes.unfinished").mkdir()
    assert upsert(1, ("a", None, False), ("b", 3, False)) == [
        (None, 2),
        ("a", None),
        ("b", 3),
    ]
    assert upsert(1, ("replayed", 0, False)) == [(None, 2), ("a", None), ("b", 3)]
    assert upsert(2, (None, 2, True)) == [("a", None), ("b", 3)]
    assert all("/folded." in file for file in table.read().inputFiles())
    assert upsert(3, (None, 4, False), ("b", 0, True)) == [(None, 4), ("a", None)]


def test_small_batches_do_not_rewrite_keyed_table_base_files(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL("id long"), ["id"], max_folders=2
    )
    table.upsert(spark.range(100_000), 0)
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 5):
        table.upsert(spark.sql(f"SELECT {batch_id}L AS id, true AS deleted"), batch_id)
    assert base_files < set(table.read().inputFiles())
    assert table.read().count() == 100_000 - 4


def test_daily_range_overflow_returns_null_without_failing_stream(spark, tmp_path):
    readings = [
        make_reading("A", "2020-01-01", "TMAX", 2**63 - 1),
        make_reading("A", "2020-01-01", "TMIN", -5),
    ]
    write_input_file(tmp_path / "inbox", readings)
    stream = read_observation_stream(spark, str(tmp_path / "inbox"))
    ranges_df = live_tables.daily_range(stream, str(tmp_path / "job"))
    assert collect_sorted_rows(ranges_df, "high", "low", "day_range") == [
        (2**63 - 1, -5, None)
    ]


@pytest.mark.parametrize("n_files", [3, 4, 7])
def test_table_with_enough_files_is_replayed_in_place(spark, tmp_path, n_files):
    (tmp_path / "weather.parquet").mkdir()
    for i in range(n_files):
        load_dir = tmp_path / "weather.parquet" / f"load={i % 2}"
        write_input_file(load_dir, [make_reading("A", "2020-01-01", value=i)])
    batches = []
    stream = replay_as_stream(
        StoredTables(spark, str(tmp_path)), ["data_value", "_metadata.file_path"]
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )
    run_available_now(spark, writer, str(tmp_path / "checkpoint"))
    assert len(batches) >= 3
    assert sorted(value for value, _ in sum(batches, [])) == list(range(n_files))
    assert all("/weather.parquet/load=" in path for _, path in sum(batches, []))


def test_single_file_table_is_fully_replayed_in_multiple_batches(
    spark, awkward_dir, tmp_path
):
    tables = StoredTables(spark, awkward_dir)
    batch_sizes = []
    writer = replay_as_stream(tables).writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    run_available_now(spark, writer, str(tmp_path))
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == tables.weather.count()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_distinct_observations_deduplicates_without_state_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    base_rows = [
        make_reading("A", "2020-01-01"),
        make_reading("A", None),
        make_reading("B", "1900-05-01", None, None),
    ]
    hot_key_rows = [make_reading("HOT", "2020-01-01"), make_reading(None, "2020-01-01")]
    correction = make_reading("A", "2020-01-01", value=1)
    write_input_file(tmp_path / "inbox", base_rows + hot_key_rows * 30)
    write_input_file(tmp_path / "inbox", [*base_rows, correction, *hot_key_rows * 30])
    stream = read_observation_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    actual_df = live_tables.distinct_observations(stream, str(tmp_path / "job"))
    expected_df = make_dataframe(
        spark, "weather", [*base_rows, *hot_key_rows, correction]
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df, *actual_df.columns
    )
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_period_changes_exclude_unchanged_periods_and_avoid_python_udfs(spark):
    def date_at(offset):
        return day("2020-01-01", offset)

    existing_periods = [
        ("A", date_at(0), date_at(3), 4),
        ("A", date_at(17), date_at(17), 2),
        ("A", date_at(40), date_at(50), 9),
    ]
    existing_periods += [
        ("B", date_at(0), date_at(30), 5),
        ("C", date_at(0), date_at(0), 1),
    ]
    batch_df = make_dataframe(
        spark,
        "weather",
        [make_reading("A", date_at(10)), make_reading("B", date_at(0))],
    )
    changes_df = compute_period_changes(
        batch_df, spark.createDataFrame(existing_periods, PERIODS_SCHEMA), 7
    )
    assert "Pandas" not in get_physical_plan(
        changes_df
    ) and "InArrow" not in get_physical_plan(changes_df)
    assert collect_sorted_rows(
        changes_df.where("deleted"), "station_id", "start_date"
    ) == [("A", date_at(17))]
    assert collect_sorted_rows(changes_df.where("NOT deleted").drop("deleted")) == [
        ("A", date_at(0), date_at(17), 7),
        ("B", date_at(0), date_at(30), 6),
    ]


@pytest.mark.parametrize(
    ("cores", "setting", "expected"),
    [(12, None, 64), (12, "600", 64), (12, "8", 8), (50, None, 200)],
)
def test_state_partition_count_scales_with_cluster_size(cores, setting, expected):
    context = SimpleNamespace(master="yarn", defaultParallelism=cores)
    session = SimpleNamespace(
        conf={"spark.sql.shuffle.partitions": setting}, sparkContext=context
    )
    assert get_state_partition_count(session) == expected


def test_more_input_files_increase_batch_size_not_batch_count(spark, tmp_path):
    n_files = 7 * spark.sparkContext.defaultParallelism
    for _ in range(n_files):
        write_input_file(
            tmp_path / "weather.parquet", [make_reading("A", "2020-01-01")]
        )
    summary_df = streams.stream_monthly_summary(spark, str(tmp_path))
    assert collect_sorted_rows(summary_df, "n_obs") == [(n_files,)]
    assert len({file.rpartition("/")[0] for file in summary_df.inputFiles()}) == 3


def test_high_shuffle_partition_setting_does_not_inflate_state_partitions(
    spark, tmp_path, configure
):
    shuffle_partitions = str(4 * spark.sparkContext.defaultParallelism + 100)
    configure("spark.sql.shuffle.partitions", shuffle_partitions)
    write_input_file(
        tmp_path / "inbox",
        [make_reading("A", "2020-01-01"), make_reading("A", "2020-01-02", value=7)],
    )
    stream = read_observation_stream(spark, str(tmp_path / "inbox"))
    latest_df = live_tables.latest_readings(stream, str(tmp_path / "job"))
    assert collect_sorted_rows(latest_df, "data_value") == [(7,)]
    state_store_dirs = list(
        (tmp_path / "job" / "checkpoint" / "state" / "0").glob("[0-9]*")
    )
    assert (
        len(state_store_dirs)
        == get_state_partition_count(spark)
        < int(shuffle_partitions)
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_stream_static_join_processes_large_backlog_in_few_batches(spark, tmp_path):
    n_files = 17 * spark.sparkContext.defaultParallelism
    for _ in range(n_files):
        write_input_file(
            tmp_path / "inbox", [make_reading("USA", "2020-01-01", q_flag="X")]
        )
    feed_df = live_tables.flagged_feed(
        read_observation_stream(spark, str(tmp_path / "inbox")),
        str(tmp_path / "job"),
        make_dataframe(spark, "stations", [make_station("USA")]),
        make_dataframe(spark, "countries", [("US", "United States")]),
    )
    assert collect_sorted_rows(feed_df, "country") == [("United States",)] * n_files
    assert len(list((tmp_path / "job" / "table").glob("batch.*"))) <= 8
