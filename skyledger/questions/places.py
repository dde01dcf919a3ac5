"""Resolve a question's places to the stations to query and the regions to group by."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.frames import create_local_dataframe, union_all
from skyledger.functions.codes import is_us_state
from skyledger.functions.geo import is_known_elevation
from skyledger.questions.place_names import UNITED_STATES
from skyledger.questions.question import PlaceName, Question, UnsupportedQuestion
from skyledger.sources.tables import StoredTables

# The level is part of the key because codes aren't unique: CA is both California and Canada.
REGION_COLUMNS = ("region_level", "region_code", "region")
_REGION_SCHEMA = ", ".join(f"{name} string" for name in REGION_COLUMNS)


@dataclass(frozen=True)
class Area:
    """An answer's `regions` and the matching `stations`, with one row per station and region."""

    regions: DataFrame
    stations: DataFrame
    is_narrowed: bool


@dataclass(frozen=True)
class _Place:
    """A region and the predicate (`holds`) that selects its stations."""

    level: str
    code: str
    name: str
    holds: Column

    @property
    def region(self) -> tuple[str, str, str]:
        return self.level, self.code, self.name


def find_mentioned_regions(text: str, tables: StoredTables) -> list[Row]:
    """Return the states and countries whose code or lower-case `name` occurs in `text`."""
    name = F.lower(F.trim(F.regexp_replace("region", r"\s+", " ")))
    name_matches = (name != "") & F.contains(
        F.lit(" ".join(text.lower().split())), name
    )
    matched_df = _list_regions(tables).where(
        name_matches | F.contains(F.lit(text), "region_code")
    )
    return matched_df.withColumn("name", name).fillna("").collect()


def resolve_area(
    question: Question,
    mentioned_regions: Sequence[Row],
    tables: StoredTables,
    fifty_states_only: bool,
) -> Area:
    """Build the area from a state or country breakdown, else the named places, else the world."""
    included, excluded = {}, {}
    for place_name in question.places:
        for place in _resolve_regions(place_name, mentioned_regions, tables.stations):
            (excluded if place_name.excluded else included)[place.region] = place
    exclusion_filters = (~place.holds.eqNullSafe(True) for place in excluded.values())
    conditions = [*_station_conditions(question), *exclusion_filters]
    stations = tables.stations.join(tables.countries, "country_code", "left")
    stations = stations.where(reduce(and_, conditions, F.lit(True)))
    is_narrowed = bool(question.places or conditions)
    world_label = " outside ".join(
        ["World", *(place.name for place in excluded.values())]
    )
    places = list(included.values()) or [_Place("world", "", world_label, F.lit(True))]

    if question.breakdown in ("state", "country"):
        regions = _list_regions(tables).where(
            F.col("region_level") == question.breakdown
        )
        includes_canada = any(place.region[:2] == ("country", "CA") for place in places)
        if question.breakdown == "state" and fifty_states_only and not includes_canada:
            regions = regions.where(is_us_state(F.col("region_code")))
        matched_stations = stations.where(
            reduce(or_, (place.holds for place in places))
        )
        region_stations = matched_stations.withColumn(
            "region_code", F.col(f"{question.breakdown}_code")
        )
        return Area(regions, region_stations.join(regions, "region_code"), is_narrowed)

    region_structs = (
        F.when(
            place.holds,
            F.struct(
                *(F.lit(v).alias(k) for k, v in zip(REGION_COLUMNS, place.region))
            ),
        )
        for place in places
    )
    return Area(
        create_local_dataframe(
            tables.spark, (place.region for place in places), _REGION_SCHEMA
        ),
        stations.select("*", F.inline(F.array_compact(F.array(*region_structs)))),
        is_narrowed,
    )


def _list_regions(tables: StoredTables) -> DataFrame:
    return union_all(
        df.toDF("region_code", "region").withColumn("region_level", F.lit(level))
        for level, df in {"state": tables.states, "country": tables.countries}.items()
    )


def _station_conditions(question: Question) -> Iterator[Column]:
    elevation = F.col("elevation")
    latitude = F.col("latitude")
    if question.above_m is not None:
        yield is_known_elevation(elevation) & (elevation > question.above_m)
    if question.below_m is not None:
        yield is_known_elevation(elevation) & (elevation < question.below_m)
    if question.network:
        yield F.col(
            "gsn_flag" if question.network == "GSN" else "hcn_crn_flag"
        ) == question.network
    if question.hemisphere:
        yield (
            latitude < 0
            if question.hemisphere == "south"
            else (latitude > 0) & (latitude <= 90)
        )


def _resolve_regions(
    place: PlaceName, mentioned_regions: Sequence[Row], stations: DataFrame
) -> list[_Place]:
    """Return all regions matching the name or code. Without a level, states take precedence."""
    if place.level == "station":
        return [_resolve_stations(place.name, stations)]
    if place.name == UNITED_STATES:
        return [_Place("country", "US", "United States", F.col("country_code") == "US")]
    for level in [place.level] if place.level else ["state", "country"]:
        if matches := [
            _Place(
                level,
                row.region_code,
                row.region,
                F.col(f"{level}_code") == row.region_code,
            )
            for row in mentioned_regions
            if row.region_level == level
            and (row.name == place.name.lower() or row.region_code == place.name)
        ]:
            return matches
    raise UnsupportedQuestion(
        f"No {place.level or 'state or country'} is called {place.name!r}"
    )


def _resolve_stations(name: str, stations: DataFrame) -> _Place:
    """Match stations by exact ID, falling back to a case-insensitive ID or name (e.g. a town)."""
    station_id = F.col("station_id")
    name_matches = F.col("station_name").rlike(rf"(?iU)(?<!\w){re.escape(name)}(?!\w)")
    for predicate in (
        station_id == name,
        (F.lower(station_id) == name.lower()) | name_matches,
    ):
        if not stations.where(predicate).isEmpty():
            return _Place("station", name, name, predicate)
    raise UnsupportedQuestion(f"No state, country or station is called {name!r}")
