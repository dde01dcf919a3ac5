"""The writable fact table: one folder of Parquet files per load, clustered by station and date.

The load name is not stored as a column. Tracking loads makes appends idempotent and lets a
correction rewrite only the affected loads. Every change is staged and then published atomically,
so an interrupted job never loses or duplicates rows. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import WEATHER, TableSpec
from skyledger.session import build_rewrite_session
from skyledger.sources.editions import Parts
from skyledger.sources.tables import StoredTables
from skyledger.warehouse.catalog import Warehouse, enforce_schema, validate_identifier
from skyledger.warehouse.layout import cluster_by_keys

_MAINTENANCE_PREFIX = "upkeep-"
# Load folders are named `load=<name>.<attempt>`; loads registered in place have no attempt suffix.
_LOAD_ID_PATTERN = r"/(?:load=([^/.]+)[^/]*/[^/]+|([^/]+))$"


class WeatherTable:
    """A warehouse's `weather` table, which reports and questions are run against."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec = WEATHER,
        rows_per_file: int | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self._rows_per_file = rows_per_file
        self._editions = warehouse.tables.editions(spec)
        warehouse.declare(spec)

    def read(self) -> DataFrame:
        """Read all published rows."""
        return self.warehouse.tables.read(self.spec)

    def read_with_load(self, *loads: str) -> DataFrame:
        """Read the given `loads` (all by default), adding a `load` column with each row's load."""
        load_folders = self._editions.parts()
        df = (
            self.read_staged(*(load_folders[load] for load in loads))
            if loads
            else self.read()
        )
        matches = (
            F.regexp_extract("_metadata.file_path", _LOAD_ID_PATTERN, group)
            for group in (1, 2)
        )
        return df.withColumn("load", F.concat(*matches))

    def read_load(self, load: str) -> DataFrame:
        """Read one load without listing the files of other loads."""
        return self.read_with_load(load).drop("load")

    def loads(self) -> list[str]:
        """Return the sorted names of the loads that still have their own data."""
        return sorted(load for load, folder in self._editions.parts().items() if folder)

    def has_had(self, load: str) -> bool:
        """Return whether a load was ever published, even if it was later merged into another."""
        return load in self._editions.parts()

    def append(self, rows: DataFrame, load: str) -> None:
        """Append `rows` unless `load` was already published. The input is read more than once."""
        if not self.has_had(load):
            self.publish({load: self.stage(rows, load)})

    def adopt(self, rows: DataFrame, load: str = "stored") -> None:
        """Bootstrap the table by copying an existing table's rows, preserving their order."""
        self.publish({load: self._write(rows, load)})

    def recluster(self) -> bool:
        """Compact all loads into one range-clustered load. Return False if nothing needs doing."""
        loads = self.loads()
        if not loads or len(loads) == 1 and loads[0].startswith(_MAINTENANCE_PREFIX):
            return False
        compacted_load = f"{_MAINTENANCE_PREFIX}{uuid.uuid4().hex}"
        tables = StoredTables(
            build_rewrite_session(self.warehouse.spark), self.warehouse.location
        )
        self.publish(
            {
                **dict.fromkeys(loads),
                compacted_load: self.stage(tables.read(self.spec), compacted_load),
            }
        )
        return True

    def stage(self, rows: DataFrame, load: str, n_rows: int | None = None) -> str:
        """Write a load as clustered files and return the staged folder for `publish`.

        Pass an estimated `n_rows` to avoid counting the input.
        """
        n_rows = rows.count() if n_rows is None else n_rows
        return self._write(
            cluster_by_keys(rows, self.spec.cluster_by, n_rows, self._rows_per_file),
            load,
        )

    def read_staged(self, *folders: str) -> DataFrame:
        """Read the given table folders, whether or not they have been published."""
        paths = (f"{self._editions.path}/{folder}" for folder in folders)
        return self.warehouse.spark.read.schema(self.spec.schema).parquet(*paths)

    def publish(self, load_folders: Parts) -> None:
        """Atomically add or replace loads. A None folder empties a load merged into another."""
        self.warehouse.publish(self.spec, load_folders)

    def _write(self, rows: DataFrame, load: str) -> str:
        return self._editions.stage(
            enforce_schema(rows, self.spec), f"load={validate_identifier(load, 'load')}"
        )
