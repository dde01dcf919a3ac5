"""Exactly-once streaming ingestion of landing zone CSV files into the fact table.

The checkpoint records which files belong to each batch, and each batch is stored under its own
load name. Replaying a batch after a restart is therefore idempotent.

The text is read once, in blocks, and the parsed rows are then range-partitioned by station and
date, so neither a very large file nor a skewed station causes straggler tasks.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from skyledger.functions.text import stable_id_from_string
from skyledger.sources import filesystem
from skyledger.sources.editions import Editions
from skyledger.sources.landing import Landing
from skyledger.streaming.runner import run_available_now
from skyledger.warehouse.quarantine import split_valid_and_rejected
from skyledger.warehouse.weather_table import WeatherTable

log = logging.getLogger(__name__)

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


@dataclass
class IngestProgress:
    """Batch, loaded and rejected counts for one run, and whether it stopped with files pending."""

    n_batches: int = 0
    n_rows: int = 0
    n_rejected: int = 0
    files_waiting: bool = False


class _BatchLimitReached(Exception):
    """Raised to stop the stream between batches once `max_batches` is reached."""


def ingest_weather(
    landing: Landing,
    table: WeatherTable,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> IngestProgress:
    """Append the CSV files that have not been ingested yet, then stop.

    The first run is a backfill and later runs are incremental. Files are identified by path, so a
    file overwritten in place is not reprocessed. Invalid lines are quarantined.

    Batches are sized to the cluster unless `files_per_batch` is given. Use `max_batches` to split a
    long backfill across runs: each run resumes where the previous one stopped.
    """
    spark = landing.spark
    source_id = stable_id_from_string(
        filesystem.qualify_path(spark, landing.csv_folder)
    )
    state_path = f"{table.warehouse.location}/ingest/{source_id}"
    stream_name, excluded_paths_df = _open_stream(table, state_path)
    progress = IngestProgress()

    def load_batch(listing_df: DataFrame, batch_id: int) -> None:
        if progress.n_batches == max_batches:
            progress.files_waiting = True
            raise _BatchLimitReached(f"Stopping as asked after {max_batches} batches")
        progress.n_batches += 1
        load_name = f"{stream_name}-{batch_id}"
        if table.has_had(load_name):
            return
        csv_files = landing.open_csv(listing_df, without=excluded_paths_df)
        split_result = split_valid_and_rejected(
            table.warehouse, csv_files.parsed(), load_name
        )
        table.append(split_result.good, load_name)
        log.info("%s: appended %d rows", load_name, split_result.n_good)
        progress.n_rows += split_result.n_good
        progress.n_rejected += split_result.n_rejected

    if files_per_batch:
        file_stream = landing.csv_stream(maxFilesPerTrigger=files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        file_stream = landing.csv_stream(
            maxBytesPerTrigger=cores * _BATCH_BYTES_PER_CORE
        )
    try:
        run_available_now(
            spark,
            file_stream.writeStream.foreachBatch(load_batch),
            f"{state_path}/checkpoint",
        )
    except StreamingQueryException:
        if not progress.files_waiting:
            raise
    return progress


def _open_stream(table: WeatherTable, state_path: str) -> tuple[str, DataFrame]:
    """Return the stream's unique name and every `file_path` loaded outside this stream.

    The checkpoint tracks the stream's own files. Paths from all other loads (older data, merges or
    other streams) are recorded once, so incremental runs never scan a load twice.
    If `state_path` is lost, the next run starts a new stream that skips all stored paths.
    """
    spark = table.warehouse.spark
    name = filesystem.read_last_record(spark, f"{state_path}/name")
    if name is None:
        filesystem.append_record(
            spark, f"{state_path}/name", name := f"stream-{uuid.uuid4().hex}"
        )
    path_index = Editions(spark, f"{state_path}/other_paths")
    path_index.start()
    indexed_loads = path_index.parts()
    if new_loads := [
        x for x in table.loads() if x not in indexed_loads and not x.startswith(name)
    ]:
        paths_df = (
            table.read_with_load(*new_loads)
            .selectExpr("source_file_path AS file_path")
            .distinct()
        )
        path_index.publish(
            {
                **dict.fromkeys(new_loads),
                new_loads[0]: path_index.stage(paths_df, "paths"),
            }
        )
    return name, spark.read.schema("file_path string").parquet(path_index.location())
