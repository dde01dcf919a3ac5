"""Load and maintenance jobs, run from a packed delivery into a new warehouse.

Each returns the table it wrote or that table's control totals, so a delivery can be tested end to
end before it is loaded into the production warehouse.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.frames import create_local_dataframe, union_all
from skyledger.functions.aggregates import exact_sum
from skyledger.functions.dates import in_utc_year, utc_date
from skyledger.jobs import gate, ingest, merge, publish, reload, rewrite
from skyledger.operators import deliveries
from skyledger.operators.inventory import control_totals
from skyledger.schemas import (
    COUNTRIES,
    DIMENSIONS,
    GRAIN,
    STATES,
    STATIONS,
    TABLES,
    WEATHER,
    TableSpec,
)
from skyledger.session import run_concurrently, build_rewrite_session
from skyledger.sources.delivery import PackedDelivery
from skyledger.sources.landing import Landing
from skyledger.sources.tables import StoredTables
from skyledger.streaming.ingest import ingest_weather
from skyledger.warehouse import documentation, sql_access
from skyledger.warehouse.catalog import Warehouse, generate_temp_schema_name
from skyledger.warehouse.quarantine import read_rejected_lines
from skyledger.warehouse.weather_table import WeatherTable
from skyledger.workspace import generate_temp_path


def ingest_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four tables twice to simulate a scheduled rerun, and return their status."""
    landing = _unpack_delivery(spark, data_dir, *TABLES)
    notes = PackedDelivery(spark, data_dir).notes()
    schema = generate_temp_schema_name()
    location = generate_temp_path(spark, "warehouse")
    for _ in range(2):
        warehouse = ingest.run_ingest(spark, landing, schema, location, notes=notes)
    return ingest.get_warehouse_status(warehouse)


def refresh_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the countries table from its source text file."""
    return _refresh_dimension(spark, data_dir, COUNTRIES)


def refresh_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the states table from its source text file."""
    return _refresh_dimension(spark, data_dir, STATES)


def refresh_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stations table from the station list entries that have coordinates."""
    return _refresh_dimension(spark, data_dir, STATIONS)


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered CSV files into an empty fact table and return its rows."""
    table = WeatherTable(Warehouse.scratch(spark))
    ingest_weather(_unpack_delivery(spark, data_dir, WEATHER), table)
    return table.read().drop("ingested_at")


def append_new_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new files into the fact table and return totals per source file."""
    weather = StoredTables(spark, data_dir).weather
    table = WeatherTable(Warehouse.scratch(spark))
    landing, _ = run_concurrently(
        spark,
        partial(_unpack_delivery, spark, data_dir, WEATHER),
        partial(table.adopt, weather),
    )
    ingest_weather(landing, table)
    existing_files = weather.select(
        "source_file_path", F.lit(False).alias("is_new")
    ).distinct()
    totals = control_totals(table.read(), "source_file_path")
    return existing_files.join(totals, "source_file_path", "right").fillna(
        {"is_new": True}
    )


def resume_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after one batch, resume it and return totals per station and element."""
    landing = _unpack_delivery(spark, data_dir, WEATHER)
    table = WeatherTable(Warehouse.scratch(spark))
    batch_size = math.ceil(landing.n_csv_files() / 3)
    ingest_weather(landing, table, files_per_batch=batch_size, max_batches=1)
    ingest_weather(landing, table, files_per_batch=batch_size)
    return control_totals(table.read(), "station_id", "element").drop("first_date")


def load_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files named 1900 to 2024 and return totals per file year and element."""
    warehouse = Warehouse.scratch(spark)
    reload.load_year_range(
        PackedDelivery(spark, data_dir).csv_files(), warehouse, 1900, 2024
    )
    return (
        warehouse.read(reload.WEATHER_BY_YEAR)
        .groupBy("file_year", "element")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
            exact_sum("data_value").alias("value_sum"),
        )
    )


def merge_delivered_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest files and return yearly totals with updated and inserted key counts."""
    csv = PackedDelivery(spark, data_dir).csv_files()
    table = WeatherTable(Warehouse.scratch(spark))
    table.adopt(StoredTables(spark, data_dir).weather)
    change_counts = merge.merge_delivery(csv, table)
    return (
        control_totals(table.read(), F.year("date").alias("year"))
        .drop("first_date", "last_date")
        .join(change_counts, "year", "left")
        .fillna(0, ["n_updated", "n_inserted"])
    )


def cluster_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and cluster a fact table copy by station and date, and return station-year totals."""
    table = WeatherTable(Warehouse.scratch(spark))
    table.append(StoredTables(build_rewrite_session(spark), data_dir).weather, "stored")
    return control_totals(table.read(), "station_id", F.year("date").alias("year"))


def keep_weather_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts visible after each yearly load and per-load totals after reclustering."""
    weather = StoredTables(build_rewrite_session(spark), data_dir).weather
    table = WeatherTable(Warehouse.scratch(spark))
    load_year = F.year(utc_date(F.col("ingested_at"))).alias("load_year")
    visible_counts = []
    for (year,) in sorted(weather.select(load_year).distinct().collect()):
        table.append(
            weather.where(in_utc_year(F.col("ingested_at"), year)), f"year-{year}"
        )
        counts = table.read().agg(F.count("*"), F.count_distinct("station_id")).first()
        visible_counts.append((year, *counts))
    table.recluster()
    schema = "load_year int, n_rows_visible bigint, n_stations_visible bigint"
    totals = control_totals(table.read(), load_year)
    return create_local_dataframe(spark, visible_counts, schema).join(
        totals, "load_year"
    )


def screen_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows into clean and quarantine tables and count them per year, element and verdict."""
    return rewrite.write_clean_and_quarantine(
        StoredTables(spark, data_dir).weather, Warehouse.scratch(spark)
    )


def deduplicate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the most recently ingested reading per station, date and element."""
    weather = StoredTables(spark, data_dir).weather
    latest = rewrite.write_deduplicated(weather, Warehouse.scratch(spark))
    return latest.select(*GRAIN, "data_value", "ingested_at", "n_versions")


def strict_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file version's errors and whether it passes strict validation."""
    return gate.validate_files(
        PackedDelivery(spark, data_dir).csv_files(), Warehouse.scratch(spark)
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered CSV lines that fail validation, for reporting to the data provider."""
    warehouse = Warehouse.scratch(spark)
    gate.validate_files(PackedDelivery(spark, data_dir).csv_files(), warehouse)
    return read_rejected_lines(warehouse, gate.VALIDATION_LOAD_ID).drop("load")


def rewritten_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings added, changed or removed by new versions of previously loaded files."""
    csv = PackedDelivery(spark, data_dir).csv_files()
    return deliveries.audit_rewritten_files(StoredTables(spark, data_dir).weather, csv)


def station_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations added, removed, moved or renamed in the delivered station list."""
    lines = PackedDelivery(spark, data_dir).dimension_lines(STATIONS)
    return deliveries.diff_station_list(StoredTables(spark, data_dir).stations, lines)


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank and duplicate primary keys in the three delivered dimension files."""
    delivery = PackedDelivery(spark, data_dir)
    return union_all(
        deliveries.check_delivered_keys(delivery.dimension_lines(spec), spec)
        for spec in DIMENSIONS
    )


def document_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply notes and return each table's catalog tags and applied, skipped and failed counts."""
    warehouse = Warehouse.over(StoredTables(spark, data_dir))
    outcomes = documentation.document_tables(
        warehouse, PackedDelivery(spark, data_dir).notes()
    )
    tags = documentation.describe_tables(warehouse).select(
        "table_name",
        *(F.col("tags")[tag].alias(tag) for tag in documentation.TAG_NAMES),
    )
    return documentation.count_outcomes(outcomes).join(tags, "table_name")


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply notes and return every column's type and comment from the catalog."""
    warehouse = Warehouse.over(StoredTables(spark, data_dir))
    documentation.document_tables(warehouse, PackedDelivery(spark, data_dir).notes())
    return documentation.data_dictionary(warehouse)


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables and profile column completeness, comments and keys in a new SQL session."""
    warehouse = Warehouse.scratch(spark)
    notes = PackedDelivery(spark, data_dir).notes()
    publish.publish_tables(StoredTables(spark, data_dir), warehouse, notes)
    return sql_access.profile_columns(
        sql_access.create_sql_session(spark, warehouse.location)
    )


def _unpack_delivery(spark: SparkSession, data_dir: str, *tables: TableSpec) -> Landing:
    return PackedDelivery(spark, data_dir).unpack(
        generate_temp_path(spark, "landing"), tables
    )


def _refresh_dimension(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ingest.refresh_dimension(_unpack_delivery(spark, data_dir, spec), warehouse, spec)
    return warehouse.read(spec)
