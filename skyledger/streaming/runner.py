"""Run streaming queries as scheduled jobs with the `availableNow` trigger."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.workspace import is_local_mode

# There are no watermarks, so state is never evicted. RocksDB keeps it on disk instead of on the
# heap, and changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_PARTITIONS = 64
_STREAM_START_LOCK = threading.Lock()


def get_state_partition_count(spark: SparkSession) -> int:
    """Return a new stream's state partition count: one per core locally, four per core on a cluster.

    Small clusters get a minimum count to allow for scaling, and `spark.default.parallelism` can raise
    the core count. `spark.sql.shuffle.partitions` is honored but capped at the cluster default: every
    task reports a metric for every state partition, so a batch's metrics grow quadratically.
    """
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(4 * cores, _MIN_CLUSTER_PARTITIONS)
    default_partitions = cores if is_local_mode(spark) else max_partitions
    return min(
        int(spark.conf.get(_PARTITIONS_SETTING, None) or default_partitions),
        max_partitions,
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all input that is new since the last checkpoint in micro-batches, then stop.

    Settings not configured on the session get defaults for this stream only. The state partition
    count (see `get_state_partition_count`) is fixed by the first run.
    """
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_DEFAULTS.items()
    }
    with _temporary_settings(
        spark, {**settings, _PARTITIONS_SETTING: str(get_state_partition_count(spark))}
    ):
        query = (
            writer.trigger(availableNow=True)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings and restore the previous values on exit.

    A stream copies the session's settings when it starts, so they are only needed until then.
    """
    with _STREAM_START_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
