"""Ingest raw files from a landing directory into the four documented warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.frames import union_all
from skyledger.schemas import DIMENSIONS, TABLES, WEATHER, TableSpec
from skyledger.session import run_concurrently
from skyledger.sources.fixed_width import LAYOUTS, parse_fixed_width
from skyledger.sources.landing import Landing
from skyledger.streaming.ingest import ingest_weather
from skyledger.warehouse.catalog import DEFAULT_CATALOG, Tags, Warehouse
from skyledger.warehouse.documentation import (
    get_declared_comments,
    document_tables,
    describe_tables,
)
from skyledger.warehouse.quarantine import REJECTED_LINES, quarantine_rejected_lines
from skyledger.warehouse.weather_table import WeatherTable


def run_ingest(
    spark: SparkSession,
    source: str | Landing,
    schema: str,
    location: str,
    catalog: str = DEFAULT_CATALOG,
    tags: Tags = Tags(),
    notes: DataFrame | None = None,
) -> Warehouse:
    """Update a schema's tables from the landing directory `source`. Safe to run at any time.

    Rebuilds the dimensions and appends new CSV files concurrently. Comments and tags are applied
    only if all four loads succeed. Comments come from `notes` if given, otherwise from the
    built-in data dictionary.
    """
    warehouse = Warehouse.open(spark, schema, location, catalog, tags)
    landing = source if isinstance(source, Landing) else Landing(spark, source)

    def resolve_spec(spec: TableSpec) -> TableSpec:
        return spec if notes is None else spec.without_comments()

    warehouse.declare(REJECTED_LINES)
    run_concurrently(
        spark,
        partial(
            ingest_weather, landing, WeatherTable(warehouse, resolve_spec(WEATHER))
        ),
        *(
            partial(refresh_dimension, landing, warehouse, resolve_spec(spec))
            for spec in DIMENSIONS
        ),
    )
    document_tables(warehouse, get_declared_comments(spark) if notes is None else notes)
    return warehouse


def refresh_dimension(landing: Landing, warehouse: Warehouse, spec: TableSpec) -> None:
    """Overwrite a dimension table with the valid rows from its source file, keeping duplicates."""
    layout = LAYOUTS[spec.name]
    parsed_df = parse_fixed_width(landing.dimension_lines(spec), layout)
    if any(field.strict for field in layout):
        quarantine_rejected_lines(warehouse, parsed_df, load=spec.name)
    warehouse.replace(spec, parsed_df.where("reason IS NULL"))


def get_warehouse_status(warehouse: Warehouse) -> DataFrame:
    """Summarise the current row count, columns, comments and tags of each of the four tables."""
    row_counts_df = union_all(
        warehouse.read(spec).agg(
            F.lit(spec.name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for spec in TABLES
    )
    return (
        row_counts_df.join(describe_tables(warehouse), "table_name")
        .withColumn("n_tags", F.size("tags"))
        .drop("tags")
    )
