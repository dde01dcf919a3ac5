"""Scan question text and parse numbers, dates and measurements from it."""

from __future__ import annotations

import datetime
import re
from collections.abc import Mapping

from skyledger.functions.units import MM_PER_INCH, feet_to_metres
from skyledger.questions.question import UnsupportedQuestion

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
# The meteorological seasons of the northern hemisphere.
_SEASONS = {
    "winter": {12, 1, 2},
    "spring": {3, 4, 5},
    "summer": {6, 7, 8},
    "autumn": {9, 10, 11},
    "the fall": {9, 10, 11},
}
_NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve".split()

NUMBER = r"(?<![\w.-])(-?\d+(?:\.\d+)?) ?"
ABOVE = "above|over|(?:more|higher|greater|warmer|hotter) than"
BELOW = "below|under|(?:less|lower|colder|cooler) than"
_MONTH = f"({'|'.join(_MONTH_NAMES)})"
_YEAR = r"(1[6-9]\d\d|2\d\d\d)"


class QuestionScanner:
    """Regex scanner over a lowercased question that tracks which text is still unparsed."""

    def __init__(self, text: str) -> None:
        self.text = self.unread = _normalise_text(text)

    def sees(self, pattern: str) -> re.Match | None:
        """Return the first whole-word match without consuming it."""
        return re.search(rf"(?<!\w)(?:{pattern})(?!\w)", self.text)

    def take(self, pattern: str) -> re.Match | None:
        """Consume the first match, masking it from later rules. Other matches stay unparsed."""
        if match := self.sees(pattern):
            self.text, self.unread = _mask_match(self.text, match), _mask_match(
                self.unread, match
            )
        return match

    def note(self, pattern: str) -> bool:
        """Mark all matches as parsed, but keep them visible to other rules."""
        matches = list(re.finditer(rf"(?<!\w)(?:{pattern})(?!\w)", self.text))
        for match in matches:
            self.unread = _mask_match(self.unread, match)
        return bool(matches)

    def choose(self, patterns: Mapping[str, str]) -> str | None:
        """Return the key of the first matching pattern, marking only its matches as parsed."""
        return next(
            (name for name, pattern in patterns.items() if self.note(pattern)), None
        )


def parse_elevation(words: QuestionScanner, direction: str) -> float | None:
    """Parse an `ABOVE` or `BELOW` elevation bound and return it in metres."""
    unit = "(feet|foot|ft|km|(?:kilo)?met(?:er|re)s?|m)"
    match = words.take(
        rf"(?:{direction}) {NUMBER}{unit}(?: (?:of |in )?(?:elevation|altitude))?"
    )
    if match and match[2].startswith("f"):
        return feet_to_metres(float(match[1]))
    return match and round(
        float(match[1]) * (1000 if match[2].startswith("k") else 1), 6
    )


def to_metric(number: str, unit: str) -> float:
    """Convert to degrees Celsius or millimetres from a unit that starts with c, f, m or i."""
    value = float(number)
    return round(
        {"f": (value - 32) * 5 / 9, "i": value * MM_PER_INCH}.get(unit[0], value), 6
    )


def day(words: QuestionScanner) -> datetime.date | None:
    """Parse a date such as 1976-07-04 or July 4th, 1976."""
    match = words.take(
        rf"(\d{{4}}-\d\d-\d\d)|{_MONTH} (\d\d?)(?:st|nd|rd|th)?,? (\d{{4}})"
    )
    try:
        if match and match[2]:
            return datetime.date(
                int(match[4]), _MONTH_NAMES.index(match[2]) + 1, int(match[3])
            )
        return match and datetime.date.fromisoformat(match[1])
    except ValueError:
        raise UnsupportedQuestion(f"There is no such day as {match[0]!r}") from None


def years(words: QuestionScanner) -> tuple[int | None, int | None]:
    """Parse an inclusive year range. A winter such as 2020/21 maps to the year it ends in."""
    if winter := words.take(rf"(?<=winter )(?:of )?{_YEAR}[/–-](?:\d\d)?(\d\d)"):
        if (int(winter[1]) + 1) % 100 != int(winter[2]):
            raise UnsupportedQuestion(f"There is no such winter as {winter[0]!r}")
        return int(winter[1]) + 1, int(winter[1]) + 1
    span = words.take(rf"between {_YEAR} and {_YEAR}")
    if span := span or words.take(
        rf"(?:from )?{_YEAR} ?(?:to|through|until|-|–) ?{_YEAR}"
    ):
        return min(map(int, span.groups())), max(map(int, span.groups()))
    exclude_counts = "(?! (?:readings|stations|highs|lows))"
    match = words.take(
        rf"(?:(since|from|after|before|until) )?(?:the )?{_YEAR}(s?){exclude_counts}"
    )
    if not match:
        return None, None
    first = int(match[2])
    last = int(match[2]) + (9 if match[3] else 0)
    open_ranges = {
        "after": (last + 1, None),
        "before": (None, first - 1),
        "until": (None, last),
    }
    return open_ranges.get(match[1], (first, None)) if match[1] else (first, last)


def months(words: QuestionScanner) -> tuple[int, ...]:
    """Return sorted month numbers, expanding seasons and ranges such as "November to February"."""
    selected = set().union(
        *(numbers for season, numbers in _SEASONS.items() if words.take(season))
    )
    while span := words.take(
        rf"(?!may (?:i|we)\b){_MONTH}(?: (?:to|through) {_MONTH})?"
    ):
        start, end = _MONTH_NAMES.index(span[1]), _MONTH_NAMES.index(span[2] or span[1])
        span_months = {
            (start + offset) % 12 + 1 for offset in range((end - start) % 12 + 1)
        }
        if {1, 12} <= selected | span_months and not (
            {1, 12} <= selected or {1, 12} <= span_months
        ):
            raise UnsupportedQuestion(
                "Ask for January and December apart, or as one span"
            )
        selected |= span_months
    return tuple(sorted(selected))


def _normalise_text(text: str) -> str:
    """Normalise case, numbers, month abbreviations and relative years such as "last 10 years"."""
    cleaned = " ".join(text.lower().split()).replace("weather station", "station")
    cleaned = re.sub(r"(?<=\d),(?=\d{3}\b)|['’](s|m|d|re)\b|[\"“”]", "", cleaned)
    for month in _MONTH_NAMES:
        cleaned = re.sub(rf"\b{month[:3]}\b", month, cleaned)
    for number, word in enumerate(_NUMBER_WORDS, start=2):
        cleaned = re.sub(rf"\b{word}\b", str(number), cleaned)
    current_year = datetime.date.today().year
    cleaned = re.sub(
        r"\b[lp]ast (\d{1,3}) years",
        lambda m: f"after {current_year - int(m[1])}",
        cleaned,
    )
    return cleaned.replace("last year", str(current_year - 1)).replace(
        "this year", str(current_year)
    )


def _mask_match(text: str, match: re.Match) -> str:
    return text[: match.start()] + " " * len(match[0]) + text[match.end() :]
