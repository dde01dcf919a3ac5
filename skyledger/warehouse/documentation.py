"""Apply comments and tags to catalog tables and read them back.

Comments are passed to SQL only as bound parameters, so any text is stored verbatim.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyledger.frames import create_local_dataframe
from skyledger.schemas import FOREIGN_KEYS, TABLES, TableSpec, column
from skyledger.warehouse.catalog import TableMetadata, Tags, Warehouse

log = logging.getLogger(__name__)

TAG_NAMES = tuple(field.name for field in fields(Tags))
STATUSES = ("applied", "skipped", "failed")
# Table property names for the primary key and for each foreign key's referenced column.
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key_{}"

DOCUMENTATION_LOG = TableSpec(
    "documentation_log",
    "What became of each comment and each table's tags when the tables were last documented.",
    (
        column("table_name", StringType(), "The documented table."),
        column(
            "column_name",
            StringType(),
            "Null for the table's own comment and for its tags.",
        ),
        column("kind", StringType(), "comment or tags."),
        column("status", StringType(), "applied, skipped or failed."),
        column("reason", StringType(), "Why it was skipped or failed."),
    ),
)


def get_declared_comments(
    spark: SparkSession, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return the comments declared in the specs as `table_name`, `column_name` and `note`."""
    comments = [(spec.name, None, spec.comment) for spec in tables]
    for spec in tables:
        comments += [
            (spec.name, field.name, field.metadata.get("comment"))
            for field in spec.fields
        ]
    return create_local_dataframe(
        spark, comments, "table_name string, column_name string, note string"
    )


def document_tables(
    warehouse: Warehouse, comments_df: DataFrame, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Apply comments, warehouse tags and declared keys, and return the documentation log.

    A comment is skipped if its column name has no exact match, and fails if it is null or the
    catalog rejects it. Neither aborts the job. Comments for other tables are ignored. The metadata
    is also persisted next to each table's data files for later sessions to load.
    """
    spark = warehouse.spark
    qualified_names = {spec.name: warehouse.name(spec) for spec in tables}
    table_columns_df = create_local_dataframe(
        spark,
        [(table, spark.table(name).columns) for table, name in qualified_names.items()],
        "table_name string, columns array<string>",
    )
    target_exists = F.col("column_name").isNull() | F.array_contains(
        "columns", F.col("column_name")
    )
    joined_df = comments_df.join(table_columns_df, "table_name")
    skipped_df = joined_df.where(~target_exists).selectExpr(
        "table_name",
        "column_name",
        "'comment' AS kind",
        "'skipped' AS status",
        "'no such column' AS reason",
    )

    # Deduplicate to at most one comment per column, which bounds the collect below.
    to_apply_df = (
        joined_df.where(target_exists)
        .groupBy("table_name", "column_name")
        .agg(F.max("note"))
    )
    attempts = [
        (
            table,
            column_name,
            "comment",
            _set_comment(spark, qualified_names[table], column_name, comment),
        )
        for table, column_name, comment in to_apply_df.collect()
    ]
    for spec in tables:
        attempts.append(
            (spec.name, None, "tags", _set_table_properties(warehouse, spec))
        )
        get_table_metadata(spark, qualified_names[spec.name]).save(
            spark, warehouse.path(spec)
        )
    attempts_df = create_local_dataframe(
        spark,
        attempts,
        "table_name string, column_name string, kind string, reason string",
    ).withColumn(
        "status", F.when(F.col("reason").isNull(), "applied").otherwise("failed")
    )
    warehouse.replace(DOCUMENTATION_LOG, attempts_df.unionByName(skipped_df))
    return warehouse.read(DOCUMENTATION_LOG)


def count_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Count the applied, skipped and failed comments per table."""
    is_comment = F.col("kind") == "comment"
    return outcomes_df.groupBy("table_name").agg(
        *(
            F.count_if(is_comment & (F.col("status") == s)).alias(f"n_{s}")
            for s in STATUSES
        )
    )


def data_dictionary(
    warehouse: Warehouse, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return each column's catalog metadata, with a comment status of `OK` or `MISSING`."""
    columns = [
        (
            spec.name,
            f.name,
            position,
            f.dataType.simpleString(),
            f.metadata.get("comment") or "",
        )
        for spec in tables
        for position, f in enumerate(warehouse.read(spec).schema, start=1)
    ]
    return create_local_dataframe(
        warehouse.spark,
        columns,
        "table_name string, column_name string, position int, data_type string, note string",
    ).withColumn("status", F.when(F.col("note") == "", "MISSING").otherwise("OK"))


def get_table_metadata(spark: SparkSession, table: str) -> TableMetadata:
    """Read a table's comments, tags and key properties from the catalog."""
    description = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
    )
    properties = description.get("table_properties", {})
    managed_prefixes = (*TAG_NAMES, PRIMARY_KEY, FOREIGN_KEY.format(""))
    return TableMetadata(
        description.get("comment"),
        {entry["name"]: entry.get("comment") for entry in description["columns"]},
        {
            key: value
            for key, value in properties.items()
            if key.startswith(managed_prefixes)
        },
    )


def describe_tables(
    warehouse: Warehouse, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Summarize each table's catalog metadata: column counts, table comment and a map of tags."""

    def summarize_table(spec: TableSpec) -> tuple:
        metadata = get_table_metadata(warehouse.spark, warehouse.name(spec))
        tags = {
            tag: metadata.properties[tag]
            for tag in TAG_NAMES
            if tag in metadata.properties
        }
        n_commented = sum(map(bool, metadata.columns.values()))
        return spec.name, len(metadata.columns), n_commented, metadata.comment, tags

    return create_local_dataframe(
        warehouse.spark,
        map(summarize_table, tables),
        "table_name string, n_columns int, n_commented int, table_comment string, "
        "tags map<string, string>",
    )


def _set_comment(
    spark: SparkSession, table: str, column_name: str | None, comment: str | None
) -> str | None:
    """Set a column or table comment. Return the failure reason, or None on success."""
    if comment is None:
        return "the note is null"
    if column_name is None:
        return _try_execute_sql(
            spark, f"COMMENT ON TABLE {table} IS :note", note=comment
        )
    escaped_name = column_name.replace("`", "``")
    return _try_execute_sql(
        spark,
        f"ALTER TABLE {table} ALTER COLUMN `{escaped_name}` COMMENT :note",
        note=comment,
    )


def _set_table_properties(warehouse: Warehouse, spec: TableSpec) -> str | None:
    """Store tags and keys as table properties, since Parquet tables have no key constraints."""
    properties = asdict(warehouse.tags)
    if spec.primary_key:
        properties[PRIMARY_KEY] = spec.primary_key
    for parent in (key.parent for key in FOREIGN_KEYS if key.child.name == spec.name):
        properties[FOREIGN_KEY.format(parent.primary_key)] = (
            f"{parent.name}.{parent.primary_key}"
        )
    assignments = ", ".join(f"{key} = :{key}" for key in properties)
    statement = f"ALTER TABLE {warehouse.name(spec)} SET TBLPROPERTIES ({assignments})"
    return _try_execute_sql(warehouse.spark, statement, **properties)


def _try_execute_sql(spark: SparkSession, statement: str, **params: str) -> str | None:
    """Execute a DDL statement. Return the failure reason, or None on success."""
    try:
        spark.sql(statement, args=params)
    except (PySparkException, Py4JJavaError) as error:
        reason = str(error).partition("\n")[0]
        log.warning("%s failed: %s", statement, reason)
        return reason
    return None
