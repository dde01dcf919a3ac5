"""Publish existing tables for SQL users."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from skyledger.schemas import DIMENSIONS, WEATHER
from skyledger.session import run_concurrently
from skyledger.sources.tables import StoredTables
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.documentation import document_tables
from skyledger.warehouse.weather_table import WeatherTable


def publish_tables(
    tables: StoredTables, warehouse: Warehouse, comments_df: DataFrame
) -> None:
    """Copy the four tables into a warehouse, with declared keys and the given comments.

    Key constraints aren't enforced, so no rows are dropped. Republishing overwrites the existing
    rows and comments.
    """
    fact_table = WeatherTable(warehouse, WEATHER.without_comments())
    run_concurrently(
        warehouse.spark,
        partial(fact_table.adopt, tables.weather),
        *(
            partial(warehouse.replace, spec.without_comments(), tables.read(spec))
            for spec in DIMENSIONS
        ),
    )
    document_tables(warehouse, comments_df)
