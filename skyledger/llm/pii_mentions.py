"""Extract validated PII spans, candidate identifiers and their context from a single text."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Context window sizes, as (tokens before, tokens after) a pattern's slot.
CONTEXT_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 2))
# The kind assigned to PII that `RECOGNISERS` do not match.
DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 64
_MIN_CANDIDATE_CHARS, _MIN_CANDIDATE_DIGITS = 6, 4

_NOT_DIGIT = re.compile("[^0-9]")
_CONTEXT_TOKEN = re.compile(r"\w+|[=:#]")
# Digit groups such as `(030) 123 456`, or alphanumeric runs joined by single separators.
_IDENTIFIER = re.compile(
    r"(?<![\w@])(?:\+?\(?[0-9]++\)?(?:[ .-]\(?[0-9]++\)?(?![\w@]))++|\w++(?:[-./+@]\w++)*+)"
)
_DATE_OR_AMOUNT = re.compile(
    r"\d{4}([-./])\d\d?\1\d\d?|\d\d?([-./])\d\d?\2\d{4}|[12]\d{3}[- ][12]\d{3}|\d+\.\d+"
)


class Mention(NamedTuple):
    """A span in code points. `kind` is None for a candidate that no recogniser matched."""

    start: int
    end: int
    kind: str | None


@dataclass(frozen=True)
class Recogniser:
    """Regex-based detector for one kind of PII.

    Spans come from group 1 of the leftmost, non-overlapping matches that pass `valid`. Texts
    containing none of the characters in `clues` cannot match and are skipped.
    """

    kind: str
    clues: str
    pattern: re.Pattern
    valid: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[Mention]:
        if any(char in text for char in self.clues):
            for match in self.pattern.finditer(text):
                if self.valid(match[1]):
                    yield Mention(*match.span(1), self.kind)


def _extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    """Return whether `text` has 16 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


_DIGITS = "0123456789"
# The regexes consume or skip runs that cannot be PII, so long runs take linear time.
RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        re.compile(r"([A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?)"),
        lambda text: "@" in text,
    ),
    Recogniser(
        "ip",
        _DIGITS,
        re.compile(r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})"),
        _is_ipv4_address,
    ),
    Recogniser(
        "card", _DIGITS, re.compile(r"([0-9](?:[\x20-]?[0-9])++)"), _is_card_number
    ),
    Recogniser(
        "phone",
        "+",
        re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
    Recogniser(
        "secret",
        "=:",
        re.compile(
            r"""(?ai)(?:token|key|secret|password)["']? ?[=:] ?["']?([\w+/-]{20,}+=*)"""
        ),
        lambda text: len(_extract_digits(text)) >= 2,
    ),
)
# A card or phone number adjacent to another number yields one match too long to pass validation.
# These regexes match only the common formats. To exclude lists of years or measurements, a
# space-separated card needs an issuer's leading digit, and a phone number a three-digit group.
_EMBEDDED_NUMBER_RECOGNISERS = (
    Recogniser(
        DISCOVERED_KIND,
        _DIGITS,
        re.compile(
            r"(?a)\b(?=(\d{16,19}|\d{4}(?:-\d{4}){3}|[3-6]\d{3}(?: \d{4}){3})\b)"
        ),
        _is_card_number,
    ),
    Recogniser(
        DISCOVERED_KIND,
        "+",
        re.compile(
            r"(?a)(\+\d(?:[ ()-]{0,3}\d){7,14}|\+\d{1,3}(?:\.\d{3,4}){3})(?=[).-]{0,2} )"
        ),
        lambda text: re.search("[0-9]{3}", text) is not None,
    ),
)


def find_mentions(text: str) -> list[Mention]:
    """Return the recognised spans, plus identifier-like candidates that do not overlap them."""
    if not any(char in text for char in _DIGITS + "@"):
        return []
    recognised = _find_recognised_mentions(text)
    starts, max_ends = _build_interval_index(recognised)
    return recognised + [
        Mention(*match.span(), None)
        for match in _IDENTIFIER.finditer(text)
        if _is_candidate(match[0])
        and max_ends[bisect_left(starts, match.end())] <= match.start()
    ]


def extract_context_tokens(text: str) -> list[str]:
    """Tokenise `text` into the lowercase words and punctuation used in context patterns."""
    return _CONTEXT_TOKEN.findall(text.lower())


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Return the lexical patterns that a mention matches, such as `account : <number>`."""
    value = text[mention.start : mention.end]
    slot = (
        "<address>"
        if "@" in value
        else "<code>" if any(map(str.isalpha, value)) else "<number>"
    )
    left = extract_context_tokens(
        text[max(mention.start - _CONTEXT_CHARS, 0) : mention.start]
    )
    right = extract_context_tokens(text[mention.end : mention.end + _CONTEXT_CHARS])
    return [
        " ".join([*left[len(left) - n_before :], slot, *right[:n_after]])
        for n_before, n_after in CONTEXT_SHAPES
        if len(left) >= n_before and len(right) >= n_after
    ]


def _find_recognised_mentions(text: str) -> list[Mention]:
    """Return the recognised spans and any valid embedded numbers they do not cover, sorted."""
    primary = sorted(
        mention for recogniser in RECOGNISERS for mention in recogniser.find(text)
    )
    starts, max_ends = _build_interval_index(primary)
    embedded = (
        mention
        for recogniser in _EMBEDDED_NUMBER_RECOGNISERS
        for mention in recogniser.find(text)
    )
    return sorted(
        primary
        + [m for m in embedded if max_ends[bisect_right(starts, m.start)] < m.end]
    )


def _build_interval_index(
    sorted_mentions: list[Mention],
) -> tuple[list[int], list[int]]:
    """Return the start offsets and the running maximum of the end offsets, prefixed with 0."""
    return [m.start for m in sorted_mentions], list(
        accumulate((m.end for m in sorted_mentions), max, initial=0)
    )


def _is_candidate(token: str) -> bool:
    if len(token) < _MIN_CANDIDATE_CHARS or token.isalpha():
        return False
    is_identifier_like = (
        "@" in token or len(_extract_digits(token)) >= _MIN_CANDIDATE_DIGITS
    )
    return is_identifier_like and not _DATE_OR_AMOUNT.fullmatch(token)
