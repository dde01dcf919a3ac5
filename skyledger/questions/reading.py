"""Parse the topic and query parameters from an English question.

The parser uses keyword matching, not a language model, and rejects questions instead of guessing:
every word must match a rule, be part of a place name, or be a stop word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from typing import Any

from skyledger.questions import wording
from skyledger.questions.place_names import PlaceMarkers
from skyledger.questions.question import (
    ANY_TEMPERATURE,
    DAILY_MEAN,
    Question,
    UnsupportedQuestion,
)
from skyledger.questions.wording import ABOVE, BELOW, NUMBER, QuestionScanner

_HIGHEST = (
    r"(?:hott|warm|wett|raini|snowi|deep|high|heavi|fast|larg|great)est|most|best"
)
_LOWEST = r"(?:cold|cool|dri|low|few|slow|small)est|least"
_SUPERLATIVE = rf"(?:{_HIGHEST}|{_LOWEST})"
_TEMPERATURE_SUPERLATIVE = "(hott|warm|cold|cool)est"
_GROUP_BY_PREFIX = rf"(?:by|each|every|which|what|{_SUPERLATIVE})"
_MEAN = r"average|mean|typical(ly)?|normal(ly)?|usual(ly)?"
_AMOUNT_ELEMENTS = ("PRCP", "SNOW", "SNWD")

# Order matters in these mappings: the first pattern that matches takes precedence.
_TOPICS = {
    "coverage": r"complete(ness)?|coverage",
    "day_count": r"(on )?how many days did|days (of|with)(?= \w+ readings)",
    "station_count": r"(how many|number of|count of|most|fewest) +stations",
    "station_list": r"list(?=( \w+)? +stations)|(highest|lowest) (stations?|elevations?)",
    "travel": (
        r"vacations?|holidays?|travel|trip|visit|destinations?|recommend|ski(ing)?"
        r"|(where|when) \w+ (i|we) go"
    ),
    "rate": r"how (fast|quickly)|fastest|slowest|rates?",
    "trend": (
        rf"trends?|chang(e|ed|es|ing)|over (time|the years)|{_GROUP_BY_PREFIX} (year|decade)s?"
        r"|warming|(getting|got|gotten|become|becoming) (warm|hott|cold|cool)er"
    ),
    "record": (
        rf"records?|recorded|ever|{_SUPERLATIVE} (day|night|temperatures?)"
        r"|(high|low)est(?=( daily)? (highs?|lows?)\b)"
    ),
    "average": rf"{_MEAN}|compare|how much",
}
_ELEMENTS = {
    "SNWD": r"snow ?pack|snow (depths?|cover)|deep(est)?( snow)?|ski(ing)?",
    "SNOW": r"snow(fall|y|iest|s|ed)?",
    "PRCP": r"rain(fall|y|iest|s|ed)?|precipitation|wet(test)?|dry|driest",
    "TMAX": r"highs?|(daily|mean|average) maximum",
    "TMIN": r"lows?|(daily|mean|average) minimum|nights?|(frosts?|freezing)(?= days| nights)",
    DAILY_MEAN: rf"({_MEAN})( daily)? temperatures?",
}
_BREAKDOWNS = {
    "state": rf"({_GROUP_BY_PREFIX}|per) state|(50 |fifty )?states",
    "country": rf"({_GROUP_BY_PREFIX}|per) country|countries",
    "station": rf"({_GROUP_BY_PREFIX}|per|complete|top|rank( all)?( the)?) +(station|place|location)s?",
}
_PERIODS = {
    "decade": rf"{_GROUP_BY_PREFIX} decades?",
    "month": rf"({_GROUP_BY_PREFIX}|per) months?|monthly|best time|when \w+ (i|we)",
}
# Standard thresholds for frost, dry, wet and snow days, in degrees Celsius or millimetres.
_DAY_CONDITIONS = {
    "frosts?|freezing": ("<", 0.0),
    "dry": ("<", 1.0),
    r"rain\w*|wet": (">=", 1.0),
    r"snow\w*": (">", 0.0),
}
# Range of daily highs for each travel preference keyword, in degrees Fahrenheit.
_PREFERRED_HIGHS_F = {
    "cold": (-math.inf, 50),
    "cool": (50, 65),
    "mild|warm": (65, 80),
    "hot": (80, math.inf),
}
_DRY_MM_PER_DAY = 1.0
# Phrases that are ignored because they do not affect the answer.
_FILLER_PHRASES = (
    "(zeros?|dry days) included",
    "that (month|year)",
    "thank you",
    "how high",
    "(?<=st )first",
)


def parse_question(text: str, place_names: Iterable[str] = ()) -> Question:
    """Parse `text` into a `Question`, given the state and country names it contains."""
    markers = PlaceMarkers(text, place_names)
    words = QuestionScanner(markers.text)
    for phrase in _FILLER_PHRASES:
        words.take(phrase)
    details = {"text": text, **_parse_station_details(words), "day": wording.day(words)}
    details.update(_parse_amounts_and_bounds(words))
    limit_match = words.take(
        rf"(?:(?<=top )|(?<=which )|(?<=rank the ))\d+|\d+(?= {_SUPERLATIVE})"
    )
    details["first_year"], details["last_year"] = wording.years(words)
    details.update(
        limit=limit_match and int(limit_match[0]),
        months=wording.months(words),
        topic=words.choose(_TOPICS),
        element=words.choose(_ELEMENTS),
        breakdown=words.choose(_BREAKDOWNS),
        period=words.choose(_PERIODS),
        extreme=words.choose({"lowest": _LOWEST, "highest": f"{_HIGHEST}|top|rank"}),
    )
    words.note(r"rank|top|(?<=rain |snow |tion )(fell|falls?)")
    if details["element"] not in _AMOUNT_ELEMENTS:
        if words.note("temperatures?|how (hot|warm|cold|cool)") or words.sees(
            _TEMPERATURE_SUPERLATIVE
        ):
            details["element"] = details["element"] or ANY_TEMPERATURE
    elif words.sees(_TEMPERATURE_SUPERLATIVE):
        raise UnsupportedQuestion(
            "Ask about temperature and about rain or snow one at a time"
        )
    is_travel = details["topic"] == "travel" or (
        words.sees("where") and details["highs_f"]
    )
    (_infer_travel_details if is_travel else _infer_details)(
        details, details.pop("threshold"), words
    )
    return Question(**details, places=markers.places(words))


def _parse_station_details(words: QuestionScanner) -> dict[str, Any]:
    network = words.take("gsn|hcn|crn")
    hemisphere = words.take("(north|south)(?: of the equator|ern hemisphere)")
    return {
        "network": network and network[0].upper(),
        "hemisphere": hemisphere and hemisphere[1],
        "above_m": wording.parse_elevation(words, ABOVE),
        "below_m": wording.parse_elevation(words, BELOW),
        "lacking": words.note(r"(no|without)(?=( \w+){0,2} (data|readings))"),
    }


def _parse_amounts_and_bounds(words: QuestionScanner) -> dict[str, Any]:
    """Parse numeric limits, ranges and thresholds. Temperatures default to Fahrenheit."""
    skip_prefix = "(?:skip|ignore) stations with (?:fewer|less) than"
    min_days = words.take(
        rf"(?:at least|{skip_prefix}) (\d+)(?: days|(?= (?:\w+ )?(?:highs|lows)))"
    )
    length_unit = "(mm|inch(?:es)?)"
    max_rain = words.take(
        rf"(?:{BELOW}) {NUMBER}{length_unit} of (?:rain|precipitation) (?:a|per) day"
    )
    temp_unit = r"(?:°|degrees)? ?(c(?:elsius)?|f(?:ahrenheit)?|)"
    bound = r"(-?\d{1,3}(?:\.\d+)?) ?"
    separator = "°?[cf]? ?(?:-|–|to|and) ?"
    highs = words.take(
        rf"(?:from |between |(?<![/.-])){bound}{separator}{bound}{temp_unit}"
    )
    return {
        "min_days": min_days and int(min_days[1]),
        "max_rain_mm": max_rain
        and math.nextafter(wording.to_metric(*max_rain.groups()), -math.inf),
        "highs_f": highs
        and tuple(sorted(_to_fahrenheit(n, highs[3]) for n in highs.group(1, 2))),
        "threshold": words.take(
            rf"(?:({ABOVE})|{BELOW}) {NUMBER}(?:{length_unit}|{temp_unit})"
        ),
    }


def _infer_details(
    details: dict[str, Any], threshold: re.Match | None, words: QuestionScanner
) -> None:
    """Update `details` in place with the parameters implied by a non-travel question."""
    topic = details["topic"]
    element = details["element"]
    extreme = details["extreme"]
    is_comparison = details["breakdown"] or details["period"] or words.sees("where")
    if (
        topic in (None, "record")
        and not extreme
        and words.sees("(which|what) +stations")
    ):
        topic = "station_list"
    elif topic is None and (element or threshold):
        topic = "record" if extreme and not is_comparison else "average"
    elif topic is None or topic == "average" and not (element or threshold):
        raise UnsupportedQuestion(
            "Ask about stations, coverage, means, trends, records or travel"
        )

    is_mean = topic in ("average", "trend", "rate")
    if element == ANY_TEMPERATURE and not topic.startswith("station"):
        element = None
    if topic == "record" and extreme == "lowest":
        element = element or "TMIN"
    if is_mean:
        words.note(_MEAN + (f"|{_TOPICS['trend']}" if topic == "rate" else ""))
        details["breakdown"] = details["breakdown"] or (
            words.sees("where") and "station"
        )
        if element in ("PRCP", "SNOW"):
            is_total = words.note("total|annual") or words.sees(f"much|{_SUPERLATIVE}")
            details["total"] = bool(is_total) and not words.sees(rf"({_MEAN}) daily")
    if (
        topic == "day_count"
        and details["highs_f"]
        and words.note("(zero|no) (rain|precipitation)")
    ):
        details["max_rain_mm"], element = 0.0, words.choose({"TMAX": _ELEMENTS["TMAX"]})
    details.update(
        topic=topic,
        element=element,
        ranks_per_place=bool(
            extreme and words.sees("(by|per|each|every) (state|country|station)")
        ),
        days_with=_parse_day_condition(words, threshold, element, is_mean),
        imperial=words.note(
            "fahrenheit|°f" if element not in _AMOUNT_ELEMENTS else "inch(es)?"
        ),
    )
    _validate_details(details, bool(is_comparison), words)


def _validate_details(
    details: dict[str, Any], is_comparison: bool, words: QuestionScanner
) -> None:
    """Reject incomplete or incompatible combinations of otherwise valid keywords."""
    topic = details["topic"]
    extreme = details["extreme"]
    if (
        extreme
        and not is_comparison
        and topic not in ("record", "trend", "station_list")
    ):
        raise UnsupportedQuestion(
            "Say what to rank: stations, states, countries, months or years"
        )
    if details["limit"] is not None and not extreme:
        raise UnsupportedQuestion(
            "Say which come first, such as the highest or the coldest"
        )
    if topic == "station_count" and words.sees(rf"(?!most|fewest){_SUPERLATIVE}"):
        raise UnsupportedQuestion(
            "Places can be ranked by the most or the fewest stations"
        )
    is_ambiguous = words.sees("dry|wet|rainy|snowy|deep") and not details["days_with"]
    if is_ambiguous and topic in ("station_count", "station_list", "day_count"):
        raise UnsupportedQuestion("Give a bound in millimetres or inches")


def _infer_travel_details(
    details: dict[str, Any], threshold: re.Match | None, words: QuestionScanner
) -> None:
    """Update `details` in place with the parameters implied by a travel question.

    A preference for only snow, rain or dry weather ranks places; others map to a range of highs.
    """
    words.note(f"{_MEAN}|places?")
    preference = words.choose({pattern: pattern for pattern in _PREFERRED_HIGHS_F})
    highs_f = details["highs_f"]
    element = details["element"]
    if (
        threshold
        and (highs_f or threshold[3] or element in ("SNOW", "SNWD"))
        or element == "TMIN"
    ):
        raise UnsupportedQuestion(
            "Travel advice goes by one range of highs, dryness or snow"
        )
    if threshold:
        bound = _to_fahrenheit(threshold[2], threshold[4])
        highs_f = (
            (bound + 1e-9, math.inf) if threshold[1] else (-math.inf, bound - 1e-9)
        )
    is_dry = words.note("dry|driest|(no|without|little) (rain|precipitation)")
    is_dry |= details["max_rain_mm"] is not None
    has_bounds = highs_f or preference or details["max_rain_mm"] is not None
    if not has_bounds and (
        element == "PRCP" or element in _AMOUNT_ELEMENTS and not is_dry
    ):
        extreme = "lowest" if is_dry else details["extreme"] or "highest"
        breakdown = details["breakdown"] or "station"
        details.update(
            topic="average", breakdown=breakdown, extreme=extreme, is_advice=True
        )
        return
    if element in (*_AMOUNT_ELEMENTS, DAILY_MEAN) and not (
        is_dry and element == "PRCP"
    ):
        raise UnsupportedQuestion(
            "Travel advice can combine a range of highs only with dryness"
        )
    if details["breakdown"] in ("state", "country") or words.sees(
        rf"(?!best){_SUPERLATIVE}"
    ):
        raise UnsupportedQuestion(
            "Travel advice names the stations that suit a wish most reliably"
        )
    words.note(_ELEMENTS["TMAX"])
    if is_dry and details["max_rain_mm"] is None:
        details["max_rain_mm"] = _DRY_MM_PER_DAY
    details.update(
        topic="travel",
        element="TMAX" if element else None,
        highs_f=highs_f or _PREFERRED_HIGHS_F.get(preference),
        extreme="highest" if details["period"] == "month" else None,
        imperial=words.note("fahrenheit"),
    )


def _parse_day_condition(
    words: QuestionScanner,
    threshold: re.Match | None,
    element: str | None,
    is_mean: bool,
) -> tuple[str, float] | None:
    """Return the filter on daily readings as (operator, metric value), or None.

    Numbers without a unit default to degrees Fahrenheit or millimetres.
    """
    condition = next(
        (cond for pattern, cond in _DAY_CONDITIONS.items() if words.sees(pattern)), None
    )
    is_day_count = (threshold or condition) and words.note(
        "how many|days|nights|how often"
    )
    if not threshold:
        return (
            condition if is_day_count and words.sees("days|nights|how often") else None
        )
    is_above, number, length_unit, temp_unit = threshold.groups()
    mismatched_unit = temp_unit if element in _AMOUNT_ELEMENTS else length_unit
    if (
        mismatched_unit
        or is_mean
        and not is_day_count
        or not (is_mean or element or temp_unit)
    ):
        raise UnsupportedQuestion(
            f"It isn't clear what is to be {threshold[0].strip()!r}"
        )
    unit = length_unit or temp_unit or ("mm" if element in _AMOUNT_ELEMENTS else "f")
    return (">" if is_above else "<"), wording.to_metric(number, unit)


def _to_fahrenheit(number: str, unit: str) -> float:
    return float(number) * 9 / 5 + 32 if unit.startswith("c") else float(number)
