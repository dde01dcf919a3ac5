"""Atomic updates to Parquet tables, so readers see either the old or the new version.

Spark's overwrite mode deletes before it writes. Here rows are always staged in a new subfolder and
become visible only once a manifest in `_editions` lists it. Nothing is renamed or deleted, so
commits are also atomic on object stores, and running queries can still read their files.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import filesystem

_PUBLISH_LOCK = threading.Lock()
_NO_ROWS = "no-rows"

# Maps each part name to its subfolder, or to None if its rows were merged into another part.
Parts = Mapping[str, str | None]


@dataclass(frozen=True)
class Editions:
    """A versioned table at `path`. Writes are thread-safe, but only one job may write at a time."""

    spark: SparkSession
    path: str

    def parts(self) -> Parts:
        """Return the current parts. Without a manifest, each non-hidden folder entry is a part."""
        manifest = self._published()
        if manifest is not None:
            return manifest
        names = filesystem.entries(self.spark, self.path)
        return {n.rpartition("=")[2]: n for n in names if not n.startswith(("_", "."))}

    def location(self) -> str:
        """Return a path or glob for only the current version, to read with recursive lookup."""
        manifest = self._published()
        if manifest is None:
            return self.path
        folders = sorted(filter(None, manifest.values())) or [_NO_ROWS]
        return f"{self.path}/" + (
            folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        )

    def start(self) -> None:
        """Commit the folder's existing contents as the initial version if there is no manifest."""
        if self._published() is None:
            self.publish({})

    def stage(self, df: DataFrame, prefix: str, partition_by: str | None = None) -> str:
        """Write `df` to a new subfolder, invisible to readers until published; return its name."""
        self.start()
        folder = f"{prefix}.{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        return folder

    def publish(self, changes: Parts, keep_others: bool = True) -> None:
        """Commit all `changes` atomically."""
        with _PUBLISH_LOCK:
            parts = {**self.parts(), **changes} if keep_others else dict(changes)
            if not any(parts.values()):
                filesystem.make_folder(self.spark, f"{self.path}/{_NO_ROWS}")
            filesystem.append_record(self.spark, f"{self.path}/_editions", parts)

    def unused(self) -> list[str]:
        """List superseded and orphaned subfolder paths, which are safe to delete between jobs."""
        referenced = {
            folder.partition("/")[0] for folder in self.parts().values() if folder
        }
        names = set(filesystem.entries(self.spark, self.path)) - referenced - {_NO_ROWS}
        return sorted(
            f"{self.path}/{name}" for name in names if not name.startswith(("_", "."))
        )

    def _published(self) -> Parts | None:
        return filesystem.read_last_record(self.spark, f"{self.path}/_editions")
