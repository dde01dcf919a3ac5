"""Streaming sources for observations: incoming Parquet files or a replay of a stored table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import WEATHER
from skyledger.sources.tables import StoredTables
from skyledger.workspace import generate_temp_path

_FILES_PER_CORE = 2
_MAX_BATCHES = 8


def read_observation_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each Parquet file in `folder` once, using the fact table's declared schema.

    Every batch has fixed overhead, such as broadcasting the station list. Unless `files_per_batch`
    is given, batches are sized to fill the cluster, and a longer backlog increases their size rather
    than their number. The folder must be append-only: rows rewritten to a new file are read again.
    """
    schema = WEATHER.without_comments().schema
    if not files_per_batch:
        files = (
            spark.read.schema(schema)
            .parquet(folder, recursiveFileLookup=True)
            .inputFiles()
        )
        min_files_per_batch = spark.sparkContext.defaultParallelism * _FILES_PER_CORE
        files_per_batch = max(min_files_per_batch, math.ceil(len(files) / _MAX_BATCHES))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .parquet(folder)
    )


def replay_as_stream(
    tables: StoredTables,
    columns: Sequence[str] = tuple(WEATHER.columns),
    min_batches: int = 3,
) -> DataFrame:
    """Replay the fact table's `columns` in at least `min_batches` batches to backfill a live table.

    A table with enough files is streamed in place. A file stream cannot split a file across batches,
    so a table with too few files is first copied into smaller ones, without a shuffle.
    """
    spark = tables.spark
    weather_df = tables.weather.select(*columns)
    # Empty braces turn the path into a glob, which unlike a plain path may refer to a single file.
    folder = f"{tables.editions(WEATHER).location()}{{}}"
    n_files = len(weather_df.inputFiles())
    if n_files < min_batches:
        folder = generate_temp_path(spark, "replay")
        cores = spark.sparkContext.defaultParallelism
        rows_per_file = max(1, math.ceil(weather_df.count() / (min_batches * cores)))
        weather_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        n_files = len(spark.read.schema(weather_df.schema).parquet(folder).inputFiles())
    # Use equal-sized batches, unless rounding the size up would leave the last batch empty.
    files_per_batch = math.ceil(n_files / min_batches)
    if files_per_batch * (min_batches - 1) >= n_files:
        files_per_batch = max(files_per_batch - 1, 1)
    return read_observation_stream(spark, folder, files_per_batch).select(*columns)
