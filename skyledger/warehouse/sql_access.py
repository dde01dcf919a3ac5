"""Expose the four tables to SQL users under unqualified names, with their documentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.frames import create_local_dataframe, union_all
from skyledger.schemas import TABLES
from skyledger.session import clone_session
from skyledger.sources.tables import StoredTables
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.documentation import (
    FOREIGN_KEY,
    PRIMARY_KEY,
    get_table_metadata,
)


def create_sql_session(spark: SparkSession, location: str) -> SparkSession:
    """Create a session in which names such as `weather` resolve to the tables in `location`.

    `DESCRIBE weather` shows the comments, and `SHOW TBLPROPERTIES weather` the tags and declared
    keys. This metadata is loaded from the table directories, so no persistent metastore is needed.
    """
    session = clone_session(spark)
    warehouse = Warehouse.over(StoredTables(session, location), documented=True)
    session.sql(f"USE {warehouse.namespace}")
    return session


def profile_columns(session: SparkSession) -> DataFrame:
    """Return each column's row and non-null counts, comments and declared keys in `session`."""

    def get_column_metadata(table: str) -> list[tuple]:
        metadata = get_table_metadata(session, table)
        return [
            (
                table,
                column,
                metadata.comment or "",
                comment or "",
                metadata.properties.get(PRIMARY_KEY) == column,
                metadata.properties.get(FOREIGN_KEY.format(column)),
            )
            for column, comment in metadata.columns.items()
        ]

    def count_non_nulls(table: str) -> DataFrame:
        df = session.table(table)
        non_null_counts = F.map_from_arrays(
            F.lit(df.columns), F.array(*map(F.count, df.columns))
        )
        return df.agg(
            F.count("*").alias("n_rows"), non_null_counts.alias("filled")
        ).select(
            F.lit(table).alias("table_name"),
            "n_rows",
            F.explode("filled").alias("column_name", "n_filled"),
        )

    metadata_df = create_local_dataframe(
        session,
        (column for spec in TABLES for column in get_column_metadata(spec.name)),
        "table_name string, column_name string, table_comment string, note string, "
        "is_primary_key boolean, refers_to string",
    )
    counts_df = union_all(count_non_nulls(spec.name) for spec in TABLES)
    return counts_df.join(metadata_df, ["table_name", "column_name"])
