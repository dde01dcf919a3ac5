"""Store intermediate data in the cluster's shared folder so that it survives executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import write_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_LIBRARY_ARCHIVE = "skyledger-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, local mode falls back to a temporary directory. On a cluster this raises
    an error instead, because a local directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/skyledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage, for iterative jobs and reused results."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Like `checkpoint_eagerly`, but write Parquet to enable column pruning and size estimates."""
    spark = df.sparkSession
    path = generate_temp_path(spark, prefix)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_LIBRARY_LOCK:
        submitted_as_archive = not package_dir.is_dir()
        if submitted_as_archive or any(
            f.endswith(_LIBRARY_ARCHIVE) for f in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{generate_temp_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
