"""Data model for a parsed question."""

from __future__ import annotations

import datetime
from dataclasses import dataclass, fields

# Derived elements (not stored): the mean of a day's high and low, and either of the two.
DAILY_MEAN = "TMEAN"
ANY_TEMPERATURE = "TMAX or TMIN"

_MEAN_DETAILS = {"period", "days_with", "total", "imperial", "min_days"}
# Options that each topic supports, in addition to those common to all topics.
_TOPIC_DETAILS = {
    "station_count": {"days_with", "lacking"},
    "station_list": {"days_with", "lacking"},
    "day_count": {"days_with", "highs_f", "max_rain_mm"},
    "coverage": set(),
    "average": {*_MEAN_DETAILS, "is_advice"},
    "trend": _MEAN_DETAILS,
    "rate": _MEAN_DETAILS,
    "record": {"period", "imperial"},
    "travel": {"period", "highs_f", "max_rain_mm", "imperial", "min_days"},
}


class UnsupportedQuestion(ValueError):
    """Raised when a question can't be parsed or can't be answered from the tables."""


@dataclass(frozen=True)
class PlaceName:
    """A place name as written. `level` is state, country, station or None (state or country)."""

    name: str
    level: str | None = None
    excluded: bool = False


@dataclass(frozen=True)
class Question:
    """A parsed question's topic and options. None, False and empty values mean unspecified.

    `breakdown` and `period` set the grain of the answer. `extreme` sets the sort direction of a
    ranking, `limit` caps its length, and `ranks_per_place` partitions it by place.
    `days_with` is an (operator, threshold) filter on daily values in Celsius or millimetres.
    `lacking` selects stations without the element, and `total` requests sums, not daily means.

    Raises `UnsupportedQuestion` if an option is set that the topic does not support.
    """

    text: str
    topic: str
    element: str | None = None
    breakdown: str | None = None
    period: str | None = None
    extreme: str | None = None
    limit: int | None = None
    ranks_per_place: bool = False
    places: tuple[PlaceName, ...] = ()
    network: str | None = None
    hemisphere: str | None = None
    above_m: float | None = None
    below_m: float | None = None
    months: tuple[int, ...] = ()
    first_year: int | None = None
    last_year: int | None = None
    day: datetime.date | None = None
    highs_f: tuple[float, float] | None = None
    max_rain_mm: float | None = None
    days_with: tuple[str, float] | None = None
    min_days: int | None = None
    lacking: bool = False
    total: bool = False
    imperial: bool = False
    is_advice: bool = False

    def __post_init__(self) -> None:
        unsupported = set().union(*_TOPIC_DETAILS.values()) - _TOPIC_DETAILS[self.topic]
        specified = {
            f.name for f in fields(self) if getattr(self, f.name) is not f.default
        }
        if invalid_options := ", ".join(sorted(specified & unsupported)):
            raise UnsupportedQuestion(
                f"An answer on {self.topic} can't take in: {invalid_options}"
            )

    @property
    def months_of_year_before(self) -> tuple[int, ...]:
        """The prior-year months of a season that spans two years and takes its January's year."""
        if not {1, 12} <= set(self.months) or len(self.months) == 12:
            return ()
        return tuple(range(max(set(range(1, 13)) - set(self.months)) + 1, 13))
