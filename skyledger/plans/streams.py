"""Streaming tables, built from scratch by replaying the stored fact table in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import GRAIN, OBSERVATION_COLUMNS
from skyledger.sources.tables import StoredTables
from skyledger.streaming import live_tables
from skyledger.streaming.replay import replay_as_stream
from skyledger.workspace import generate_temp_path

_READING_COLUMNS = (*GRAIN, "data_value", "q_flag")


def stream_flagged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review table of flagged readings, enriched with station name and country."""
    tables = StoredTables(spark, data_dir)
    # The feed is stateless, so it doesn't need smaller batches to limit state size.
    observations = replay_as_stream(tables, min_batches=1)
    work_dir = generate_temp_path(spark, "flagged_feed")
    return live_tables.flagged_feed(
        observations, work_dir, tables.stations, tables.countries
    )


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running aggregates per station, element and month."""
    return _run_streaming_job(
        live_tables.monthly_summary, StoredTables(spark, data_dir), _READING_COLUMNS
    )


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest valid reading for each station and element."""
    columns = (*_READING_COLUMNS, "ingested_at")
    return _run_streaming_job(
        live_tables.latest_readings, StoredTables(spark, data_dir), columns
    )


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, regardless of how often or how late they are redelivered."""
    tables = StoredTables(spark, data_dir)
    return _run_streaming_job(
        live_tables.distinct_observations, tables, OBSERVATION_COLUMNS
    )


def stream_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each station-day's high and low across micro-batches and compute the range."""
    return _run_streaming_job(
        live_tables.daily_range, StoredTables(spark, data_dir), _READING_COLUMNS
    )


def stream_reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings into reporting periods, split on gaps of over a week."""
    tables = StoredTables(spark, data_dir)
    return _run_streaming_job(
        live_tables.reporting_periods, tables, ("station_id", "date")
    )


def _run_streaming_job(
    job: Callable[[DataFrame, str], DataFrame],
    tables: StoredTables,
    columns: Sequence[str],
) -> DataFrame:
    return job(
        replay_as_stream(tables, columns),
        generate_temp_path(tables.spark, job.__name__),
    )
