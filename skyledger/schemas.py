"""Table definitions: columns, types, keys and the built-in data dictionary."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from skyledger.functions import codes


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout. Non-nullable columns are required."""

    name: str
    comment: str | None
    fields: tuple[StructField, ...]
    primary_key: str | None = None
    cluster_by: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def without_comments(self) -> TableSpec:
        """Return a copy without comments, for a catalog documented from another source."""
        uncommented_fields = tuple(
            StructField(f.name, f.dataType, f.nullable) for f in self.fields
        )
        return replace(self, comment=None, fields=uncommented_fields)


@dataclass(frozen=True)
class ForeignKey:
    """A column of `child` that references the primary key of `parent` and has the same name."""

    name: str
    child: TableSpec
    parent: TableSpec


def column(
    name: str, data_type: DataType, comment: str, required: bool = False
) -> StructField:
    """Build a `TableSpec` field with a column comment."""
    return StructField(
        name, data_type, nullable=not required, metadata={"comment": comment}
    )


def _coded_column(
    name: str, comment: str, code_labels: Mapping[str, str], **options: bool
) -> StructField:
    """Build a string field with its code descriptions appended to the comment."""
    legend = ", ".join(f"{code} = {label}" for code, label in code_labels.items())
    return column(name, StringType(), f"{comment}: {legend}.", **options)


COUNTRIES = TableSpec(
    "countries",
    "One row per country that a station can lie in.",
    (
        column(
            "country_code",
            StringType(),
            "Two-letter FIPS code, the key.",
            required=True,
        ),
        column("country", StringType(), "Country name as delivered; names may repeat."),
    ),
    primary_key="country_code",
)

STATES = TableSpec(
    "states",
    "One row per U.S. state, U.S. territory or Canadian province.",
    (
        column(
            "state_code",
            StringType(),
            "Two-letter postal code, the key.",
            required=True,
        ),
        column("state", StringType(), "Name in capitals."),
    ),
    primary_key="state_code",
)

STATIONS = TableSpec(
    "stations",
    "One row per observing station: where it stands and which networks it belongs to.",
    (
        _coded_column(
            "station_id",
            "The key: country (2 characters), numbering network (1) and serial (8). Networks",
            codes.NETWORKS,
            required=True,
        ),
        column("country_code", StringType(), "Start of the id; refers to countries."),
        column("latitude", DoubleType(), "Degrees north; south is negative."),
        column("longitude", DoubleType(), "Degrees east; west is negative."),
        column("elevation", DoubleType(), "Metres above sea level; -999.9 if unknown."),
        column(
            "state_code",
            StringType(),
            "Refers to states; empty outside the U.S. and Canada.",
        ),
        column("station_name", StringType(), "Up to 30 characters; not unique."),
        column(
            "gsn_flag",
            StringType(),
            "GSN in the global surface reference set, else empty.",
        ),
        column(
            "hcn_crn_flag",
            StringType(),
            "HCN or CRN in a U.S. reference set, else empty.",
        ),
        column(
            "wmo_id", IntegerType(), "International station number, where one is known."
        ),
    ),
    primary_key="station_id",
)

LINEAGE_FIELDS = (
    column("source_file_path", StringType(), "File that brought the row."),
    column(
        "source_file_modification_time", TimestampType(), "When that file was written."
    ),
    column(
        "ingested_at", TimestampType(), "When the row was loaded; one value per load."
    ),
)

WEATHER = TableSpec(
    "weather",
    "Daily readings in long form, meant to be unique by station, date and element.",
    (
        column("station_id", StringType(), "Who observed; refers to stations."),
        column("date", DateType(), "Day that the reading describes."),
        column(
            "data_value",
            LongType(),
            "Temperatures in 0.1 degC, precipitation in 0.1 mm, snow in whole mm.",
        ),
        _coded_column(
            "m_flag", "Null, or how the value was obtained", codes.MEASUREMENT_FLAGS
        ),
        _coded_column(
            "q_flag",
            "Null if all checks passed, else the failed one",
            codes.QUALITY_FLAGS,
        ),
        _coded_column(
            "s_flag",
            "Who supplied the value; case matters. Among others",
            codes.SOURCE_FLAGS,
        ),
        column(
            "obs_time",
            StringType(),
            "Clock time of the reading as HHMM text; often null.",
        ),
        _coded_column("element", "What was read. Among others", codes.ELEMENTS),
        *LINEAGE_FIELDS,
    ),
    cluster_by=("station_id", "date"),
)

WEATHER_ARCHIVE = TableSpec(
    "weather_archive",
    "Older readings of some stations, keyed from paper ledgers.",
    WEATHER.fields,
)

DIMENSIONS = (COUNTRIES, STATES, STATIONS)
TABLES = (*DIMENSIONS, WEATHER)

FOREIGN_KEYS = (
    ForeignKey("fk_stations_country", STATIONS, COUNTRIES),
    ForeignKey("fk_stations_state", STATIONS, STATES),
    ForeignKey("fk_weather_station", WEATHER, STATIONS),
)

GRAIN = ("station_id", "date", "element")
OBSERVATION_COLUMNS = (*GRAIN, "data_value", "m_flag", "q_flag", "s_flag", "obs_time")
