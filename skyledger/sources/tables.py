"""Readers for the four stored tables, kept in a folder with one `<name>.parquet` per table."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import (
    COUNTRIES,
    STATES,
    STATIONS,
    WEATHER,
    WEATHER_ARCHIVE,
    TableSpec,
)
from skyledger.sources import filesystem
from skyledger.sources.editions import Editions


def table_path(folder: str, name: str) -> str:
    """Return a table's path in `folder`, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class StoredTables:
    """Lazy access to the tables in `folder`, such as a warehouse location."""

    spark: SparkSession
    folder: str

    def editions(self, spec: TableSpec) -> Editions:
        return Editions(self.spark, table_path(self.folder, spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        reader = self.spark.read.schema(spec.without_comments().schema)
        return reader.parquet(self.editions(spec).location(), recursiveFileLookup=True)

    def schema_of_files(self, spec: TableSpec) -> StructType:
        """Infer the schema from the table's first file, or return the declared one if it has none."""
        files = self.read(spec).inputFiles()
        return (
            self.spark.read.parquet(unquote(min(files))).schema
            if files
            else spec.schema
        )

    @property
    def countries(self) -> DataFrame:
        return self.read(COUNTRIES)

    @property
    def states(self) -> DataFrame:
        return self.read(STATES)

    @property
    def stations(self) -> DataFrame:
        return self.read(STATIONS)

    @property
    def weather(self) -> DataFrame:
        return self.read(WEATHER)

    @property
    def weather_with_archive(self) -> DataFrame:
        """The fact table, unioned with the archive of older records if one exists."""
        if not filesystem.exists(self.spark, self.editions(WEATHER_ARCHIVE).path):
            return self.weather
        return self.weather.unionByName(self.read(WEATHER_ARCHIVE))
