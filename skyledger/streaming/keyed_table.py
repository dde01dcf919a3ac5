"""A merge-on-read Parquet table for streaming upserts.

With copy-on-write, one late reading could force a rewrite of a whole partition. Instead, each batch
writes only its changed rows, and readers select the latest row per key. Once there are too many
folders, the recent ones are compacted. An older folder is included only when the newer ones add up
to at least its size, so small batches never rewrite the bulk of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources import filesystem
from skyledger.sources.editions import Editions


@dataclass(frozen=True)
class KeyedTable:
    """A table at `path` with the given `schema` and `keys` as its primary key."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_folders: int = 20

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key, or delete the key if the optional `deleted` column is true.

        Each batch is applied atomically, and only the first time its `batch_id` is seen.
        """
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        table = Editions(self.spark, self.path)
        # Write replayed batches too: a stream commits its state only if its rows are consumed.
        folder = table.stage(
            changes_df.select(*self.schema.names, "deleted", batch_id_col), "changes"
        )
        if batch_id > max(map(int, table.parts()), default=-1):
            table.publish({str(batch_id): folder})
        if len(table.parts()) > self.max_folders:
            self._fold_recent(table)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        latest_df = self._newest(Editions(self.spark, self.path).parts().values())
        return latest_df.where(~F.col("deleted")).select(self.schema.names)

    def _fold_recent(self, table: Editions) -> None:
        batch_ids, folders = zip(*table.parts().items())
        sizes = [
            filesystem.n_bytes(self.spark, f"{self.path}/{folder}")
            for folder in folders
        ]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = self._newest(folders[start:]).where(
            ~F.col("deleted") | F.lit(start > 0)
        )
        older_parts = dict(zip(batch_ids[:start], folders))
        table.publish(
            {**older_parts, batch_ids[-1]: table.stage(compacted_df, "folded")},
            keep_others=False,
        )

    def _newest(self, folders: Iterable[str]) -> DataFrame:
        file_schema = (
            StructType(list(self.schema))
            .add("deleted", "boolean")
            .add("batch_id", "long")
        )
        versions_df = self.spark.read.schema(file_schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )
        value_columns = (name for name in versions_df.columns if name not in self.keys)
        return versions_df.groupBy(*self.keys).agg(
            *(F.max_by(c, "batch_id").alias(c) for c in value_columns)
        )
