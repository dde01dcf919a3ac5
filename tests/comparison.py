"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path
from urllib.parse import urlparse
from urllib.request import url2pathname

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with every Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS "
                f"SELECT * FROM read_parquet('{source}', hive_partitioning = false)"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows match, with floats within 1e-9."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~is_equal | pc.xor(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )[:3]
        assert not mismatch_indices.size, (
            f"{field.name}: {actual.take(mismatch_indices).to_pylist()}\n"
            f"instead of {expected.take(mismatch_indices).to_pylist()}"
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_keys_by_file(weather_df: DataFrame) -> list[list]:
    """Read the station and date keys of each non-empty data file, encoded to sort nulls first."""
    paths = (url2pathname(urlparse(uri).path) for uri in weather_df.inputFiles())
    rows_by_file = (
        pq.ParquetFile(path).read(["station_id", "date"]).to_pylist() for path in paths
    )
    keys_by_file = (
        [[(v is not None, v) for v in row.values()] for row in rows]
        for rows in rows_by_file
    )
    return sorted(filter(None, keys_by_file), key=lambda keys: (keys[0], keys[-1]))


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and nullability constraints, and sort rows with float columns as the last keys."""
    normalized_schema = pa.schema(
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    )
    sort_fields = sorted(
        normalized_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(normalized_schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
