"""Build Spark sessions tuned for these jobs and share them across threads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static configs, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression takes several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each stream gets its own class loader and recompiles all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An observation is about three bytes in Parquet, so a default split would hold 40 million rows.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    # Unlike the legacy INT96 encoding, this one has min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_MAX_CONCURRENT_STEPS = 8
_REWRITE_SPLIT_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` take precedence; `SQL_DEFAULTS` apply only to unset keys.

    Results don't depend on this tuning, so any other session works as well.
    """
    builder = SparkSession.builder.appName("skyledger").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return _with_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone `spark` with its config, so that config changes don't affect the original session."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def build_rewrite_session(spark: SparkSession) -> SparkSession:
    """Clone `spark` for rewriting full observation rows, with `SQL_DEFAULTS` and small splits.

    A default split decompresses to several GB of these rows, more than a task can buffer for a
    shuffle, and produces so few tasks that cores sit idle until the last one finishes.
    """
    session = _with_defaults(clone_session(spark))
    split_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(
        split_key, min(get_conf_bytes(session, split_key), _REWRITE_SPLIT_BYTES)
    )
    return session


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value such as `64m` in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This keeps small jobs from leaving cores idle. If a step fails, the others run to completion
    before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _with_defaults(spark: SparkSession) -> SparkSession:
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
