"""Management of a schema of Parquet tables in the Spark catalog.

Tables are external and stored at fixed paths under the schema location, along with their versions
and metadata. A session without a persistent metastore can therefore recover them by opening the
warehouse, and the location can be passed to any report as its stored tables folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import TABLES, TableSpec
from skyledger.sources import filesystem
from skyledger.sources.editions import Parts
from skyledger.sources.tables import StoredTables, table_path
from skyledger.workspace import generate_temp_path

DEFAULT_CATALOG = "spark_catalog"


class UnsafeName(ValueError):
    """Raised when a catalog, schema, table or tag name contains invalid characters."""


class SchemaMismatch(ValueError):
    """Raised when a DataFrame, or an existing schema or table, does not match its declaration."""


def validate_identifier(identifier: str, kind: str) -> str:
    """Return `identifier` without surrounding whitespace, raising if it is unsafe to use in SQL."""
    name = identifier.strip()
    if re.fullmatch(r"[A-Za-z0-9_-]+", name) is None:
        raise UnsafeName(
            f"The {kind} may hold only ASCII letters, digits, _ and -, not {identifier!r}"
        )
    return name


@dataclass(frozen=True)
class Tags:
    """Tags identifying the tables' owner, area and folder."""

    managed_by: str = "climate-demos"
    area: str = "sources"
    dir_name: str = "weather"

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            object.__setattr__(self, name, validate_identifier(value, f"tag {name}"))


@dataclass(frozen=True)
class TableMetadata:
    """A table's comment, column comments and properties, stored alongside its data."""

    comment: str | None
    columns: dict[str, str | None]
    properties: dict[str, str] = field(default_factory=dict)

    @classmethod
    def find(cls, spark: SparkSession, path: str, spec: TableSpec) -> TableMetadata:
        """Load the latest metadata for the table at `path`, falling back to the comments in `spec`."""
        if saved := filesystem.read_last_record(spark, f"{path}/_descriptions"):
            return cls(**saved)
        return cls(
            spec.comment, {f.name: f.metadata.get("comment") for f in spec.fields}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this metadata for the table at `path`, unless it is unchanged."""
        if filesystem.read_last_record(spark, f"{path}/_descriptions") != asdict(self):
            filesystem.append_record(spark, f"{path}/_descriptions", asdict(self))


@dataclass(frozen=True)
class Warehouse:
    """A handle to a catalog schema. Create one with `Warehouse.open`, which validates identifiers."""

    spark: SparkSession
    namespace: str
    location: str
    tags: Tags

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        schema: str,
        location: str,
        catalog: str = DEFAULT_CATALOG,
        tags: Tags = Tags(),
    ) -> Warehouse:
        """Open a schema, creating it with its ownership properties if it does not exist.

        Spark's built-in catalog does not allow hyphens in names, so there they become underscores.
        """
        catalog = validate_identifier(catalog, "catalog")
        schema = validate_identifier(schema, "schema")
        if catalog == DEFAULT_CATALOG:
            schema = schema.replace("-", "_")
        namespace = f"`{catalog}`.`{schema}`"
        location = filesystem.qualify_path(spark, location)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION :location "
            "WITH PROPERTIES (managed_by = :managed_by, dir_name = :dir_name)",
            args={"location": location, **asdict(tags)},
        )
        actual_location = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
        if location not in (actual_location, unquote(actual_location)):
            raise SchemaMismatch(
                f"{namespace} already exists at {actual_location}, not at {location}"
            )
        return cls(spark, namespace, location, tags)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in the shared folder, for runs that need isolation."""
        return cls.open(
            spark, generate_temp_schema_name(), generate_temp_path(spark, "warehouse")
        )

    @classmethod
    def over(cls, tables: StoredTables, documented: bool = False) -> Warehouse:
        """Create a temporary warehouse that registers stored tables in place, for read-only use.

        Table schemas are inferred from the files. If `documented` is true, the tables also get their
        saved metadata, falling back to the built-in comments.
        """
        warehouse = cls.scratch(tables.spark)
        for spec in TABLES:
            inferred_spec = replace(spec, fields=tuple(tables.schema_of_files(spec)))
            metadata = TableMetadata(None, {})
            if documented:
                metadata = TableMetadata.find(
                    tables.spark, tables.editions(spec).path, spec
                )
            location = filesystem.qualify_path(
                tables.spark, tables.editions(spec).location()
            )
            warehouse._create(inferred_spec, location, metadata)
        return warehouse

    @property
    def tables(self) -> StoredTables:
        """Path-based access to the tables, bypassing the catalog."""
        return StoredTables(self.spark, self.location)

    def name(self, spec: TableSpec) -> str:
        """Return the table's quoted, fully qualified name."""
        return f"{self.namespace}.`{validate_identifier(spec.name, 'table')}`"

    def path(self, spec: TableSpec) -> str:
        """Return the table's storage path."""
        return table_path(self.location, spec.name)

    def declare(self, spec: TableSpec) -> None:
        """Register the table, or validate the existing table's schema and update its location."""
        name = self.name(spec)
        table = self.tables.editions(spec)
        if self.spark.catalog.tableExists(name):
            describe_rows = self.spark.sql(f"DESCRIBE TABLE {name}").collect()
            columns = [
                row[:2] for row in takewhile(lambda row: row.data_type, describe_rows)
            ]
            if columns != [(f.name, f.dataType.simpleString()) for f in spec.fields]:
                raise SchemaMismatch(
                    f"{name} already exists with other columns: {columns}"
                )
        else:
            self._create(
                spec, table.path, TableMetadata.find(self.spark, table.path, spec)
            )
        table.start()
        self._point_at(spec, table.parts())

    def read(self, spec: TableSpec) -> DataFrame:
        """Refresh the table and read it through the catalog."""
        self.spark.catalog.refreshTable(self.name(spec))
        return self.spark.table(self.name(spec))

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite an unpartitioned table. Existing rows are preserved if the write fails."""
        self.declare(spec)
        folder = self.tables.editions(spec).stage(enforce_schema(df, spec), "rows")
        self.publish(spec, {"rows": folder}, keep_others=False)

    def replace_partitions(
        self, spec: TableSpec, partition_values: Iterable[str | int], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with `df`, emptying any that have no rows in it."""
        if not self.spark.catalog.tableExists(self.name(spec)):
            self.declare(spec)
        folder = self.tables.editions(spec).stage(
            enforce_schema(df, spec), "rows", spec.partition_by
        )
        names = (
            validate_identifier(str(value), "partition") for value in partition_values
        )
        parts = {name: f"{folder}/{spec.partition_by}={name}" for name in names}
        for part in parts.values():
            filesystem.make_folder(self.spark, f"{self.path(spec)}/{part}")
        self.publish(spec, parts)

    def replace_partition(
        self, spec: TableSpec, value: str | int, df: DataFrame
    ) -> None:
        """Overwrite one partition with `df`, which does not need to include the partition column."""
        self.replace_partitions(
            spec, [value], df.withColumn(spec.partition_by, F.lit(value))
        )

    def publish(
        self, spec: TableSpec, changes: Parts, keep_others: bool = True
    ) -> None:
        """Commit a registered table's staged parts, exposing them to path-based and SQL readers."""
        self.tables.editions(spec).publish(changes, keep_others)
        self._point_at(spec, changes)

    def _create(self, spec: TableSpec, location: str, metadata: TableMetadata) -> None:
        """Create the table, binding string values as SQL parameters so they are stored verbatim."""
        params: dict[str, str] = {}

        def bind_param(text: str) -> str:
            params[name := f"text_{len(params)}"] = text
            return f":{name}"

        def build_comment_clause(text: str | None) -> str:
            return f" COMMENT {bind_param(text)}" if text else ""

        schema = spec.without_comments().schema
        column_defs = (
            schema[i : i + 1].toDDL() + build_comment_clause(metadata.columns.get(name))
            for i, name in enumerate(schema.names)
        )
        properties = ", ".join(
            f"`{key}` = {bind_param(v)}" for key, v in metadata.properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.name(spec)} ({', '.join(column_defs)}) USING parquet {_build_layout_clauses(spec)} "
            f"LOCATION {bind_param(location)}{build_comment_clause(metadata.comment)}"
            + (f" TBLPROPERTIES ({properties})" if properties else ""),
            args=params,
        )

    def _point_at(self, spec: TableSpec, changed_parts: Parts) -> None:
        alter_table = f"ALTER TABLE {self.name(spec)}"
        if not spec.partition_by:
            location = self.tables.editions(spec).location()
            self.spark.sql(
                f"{alter_table} SET LOCATION :location", args={"location": location}
            )
            return
        partition = f"PARTITION ({spec.partition_by} = :value)"
        for value, folder in changed_parts.items():
            params = {"value": value, "location": f"{self.path(spec)}/{folder}"}
            self.spark.sql(
                f"{alter_table} ADD IF NOT EXISTS {partition} LOCATION :location",
                args=params,
            )
            self.spark.sql(
                f"{alter_table} {partition} SET LOCATION :location", args=params
            )


def generate_temp_schema_name() -> str:
    """Generate a unique schema name."""
    return f"skyledger_{uuid.uuid4().hex}"


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate column types and NOT NULL constraints, then select the declared columns in order.

    Parquet tables enforce neither, and an insert would cast silently, so this runs before a write.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{f.name} is {actual_types.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
        for f in spec.fields
        if actual_types.get(f.name) != f.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{spec.name}: {'; '.join(mismatches)}")
    for required_column in (f.name for f in spec.fields if not f.nullable):
        if not df.where(F.col(required_column).isNull()).isEmpty():
            raise SchemaMismatch(
                f"{spec.name}: {required_column} is required but has nulls"
            )
    return df.select(spec.columns)


def _build_layout_clauses(spec: TableSpec) -> str:
    """Build the partitioning or clustering clauses for a table's DDL."""
    if spec.partition_by:
        return f"PARTITIONED BY ({spec.partition_by})"
    if spec.cluster_by:
        return f"OPTIONS (recursiveFileLookup true) CLUSTER BY ({', '.join(spec.cluster_by)})"
    return ""
