"""Builders for small test tables and source files. All test stations and readings are synthetic."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import TABLES, WEATHER

HEADER = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"
LOADED_AT = datetime.datetime(2024, 6, 1, 12, tzinfo=datetime.timezone.utc)

_LINES_SCHEMA = pa.schema([("line", pa.string())])
SCHEMAS = {
    **{spec.name: to_arrow_schema(spec.without_comments().schema) for spec in TABLES},
    "weather_archive": to_arrow_schema(WEATHER.without_comments().schema),
    "questions": pa.schema([("question_id", pa.int64()), ("text", pa.string())]),
    "country_lines": _LINES_SCHEMA,
    "state_lines": _LINES_SCHEMA,
    "station_lines": _LINES_SCHEMA,
    "weather_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_path", pa.string()),
            ("modified_at", pa.timestamp("us", "UTC")),
            ("header_line", pa.string()),
        ]
    ),
    "weather_lines": pa.schema([("file_id", pa.int64()), ("line", pa.string())]),
    "catalog_notes": pa.schema(
        [(n, pa.string()) for n in ("table_name", "column_name", "note")]
    ),
}


def day(iso_date: str, offset_days: int = 0) -> datetime.date:
    return datetime.date.fromisoformat(iso_date) + datetime.timedelta(offset_days)


def make_reading(station_id, date, element="TMAX", value=0, **overrides) -> dict:
    """Build a `weather` row."""
    return {
        "station_id": station_id,
        "date": day(date) if isinstance(date, str) else date,
        "element": element,
        "data_value": value,
        "source_file_path": "csv/by_year/stored.csv",
        "source_file_modification_time": LOADED_AT,
        "ingested_at": LOADED_AT,
        **overrides,
    }


def make_daily_readings(
    station_id: str, start_date: str, element: str, values: Iterable, **overrides
) -> list[dict]:
    """Build readings for consecutive days, skipping days whose value is None."""
    return [
        make_reading(station_id, day(start_date, offset), element, value, **overrides)
        for offset, value in enumerate(values)
        if value is not None
    ]


def make_station(station_id, latitude=40.0, longitude=-105.0, **overrides) -> dict:
    """Build a `stations` row."""
    return {
        "station_id": station_id,
        "country_code": station_id[:2],
        "latitude": latitude,
        "longitude": longitude,
        "elevation": 100.0,
        "state_code": "",
        "station_name": f"SITE {station_id}",
        "gsn_flag": "",
        "hcn_crn_flag": "",
        **overrides,
    }


def make_station_line(
    station_id, lat="40.0000", lon="-105.0000", elevation="100.0", name="", wmo=""
) -> str:
    """Build a line of the fixed-width station file."""
    name = name or f"SITE {station_id}"
    return f"{station_id:11} {lat:>8} {lon:>9} {elevation:>6} CO {name:30} GSN HCN {wmo:>5}"


def make_arrow_table(name: str, rows: Iterable[dict | tuple | str]) -> pa.Table:
    schema = SCHEMAS[name]
    normalized_rows = ((row,) if isinstance(row, str) else row for row in rows)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in normalized_rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(output_dir: Path, **tables: Sequence) -> str:
    """Write every input table to `output_dir` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def land_csv(landing_dir: Path, name: str, *lines: str, header: str = HEADER) -> Path:
    """Write a yearly CSV file under `landing_dir`."""
    path = landing_dir / "csv" / "by_year" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)))
    return path


def land_dimensions(landing_dir: Path, *station_lines: str) -> None:
    """Write the three dimension files to `landing_dir`."""
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / "ghcnd-countries.txt").write_text("US United States\nCA Canada\n")
    (landing_dir / "ghcnd-states.txt").write_text("CO COLORADO\n")
    (landing_dir / "ghcnd-stations.txt").write_text(
        "".join(f"{line}\n" for line in station_lines)
    )
