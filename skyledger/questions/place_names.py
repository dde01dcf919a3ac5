"""Extract place names from the text of a question."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

from skyledger.questions.question import PlaceName, UnsupportedQuestion
from skyledger.questions.wording import QuestionScanner

UNITED_STATES = "the United States"

# Mask each known name with a Unicode private-use character so parsing rules can't match inside it.
_FIRST_MARK, _MARK = 0xE000, "[\ue000-\uf8ff]"
_NEGATION = r"not in|outside(?: of)?|except(?: for)?|excluding"
_PLACE_PREFIX = rf"(?:({_NEGATION}) )?(?:the )?(?:(state|country)(?: of)? )?"
# Words that don't affect the meaning of a question.
_STOP_WORDS = (
    "a all am an and are at be been by can celsius could daily data degrees did do does during "
    "earth for get gets give global had has have hello hi how i ideas if in is it lie like located "
    "looking may me my of on only our please prefer readings recorded report reported reports "
    "should show spend stand station stations tell thanks that the there to using want was we "
    "weather were what where which with world worldwide would you"
).split()


class PlaceMarkers:
    """A question's `text` with known place names and upper-case codes replaced by placeholders."""

    def __init__(self, question: str, known_names: Iterable[str]) -> None:
        self._question = " ".join(question.split())
        self._names: list[str] = []
        text = re.sub(_MARK, "\ufffd", self._question)
        text = re.sub(r"(?i)\bu\.?s\.? (?=states?\b)", "", text)
        for name in sorted(known_names, key=len, reverse=True):
            text = self._marked(text, f"(?i:{re.escape(name)})")
        text = self._marked(
            text, r"(?i:united states|u\.s\.(a\.)?|usa|(?<=the )us)", UNITED_STATES
        )
        self.text = text if text.isupper() else self._marked(text, "[A-Z]{2}")

    def places(self, scanner: QuestionScanner) -> tuple[PlaceName, ...]:
        """Parse the unconsumed text, which must consist of known places, towns or station IDs."""
        scanner.note(
            rf"(?:{_NEGATION}|state|country)(?=(?: the| state| country| of)* {_MARK})"
        )
        scanner.note(rf"(?<!-)(?:{'|'.join(_STOP_WORDS)})(?!-)")
        matches = re.finditer(
            r"\S+(?: \S+)*", re.sub(r"[?!,;:()]|\.(?!\S)", " ", scanner.unread)
        )
        places = tuple(
            self._place(match[0], scanner.text[: match.start()]) for match in matches
        )
        if any(prev.excluded and not curr.excluded for prev, curr in pairwise(places)):
            raise UnsupportedQuestion(
                "Name the places to leave out last, each after 'not in'"
            )
        return places

    def _place(self, phrase: str, preceding_text: str) -> PlaceName:
        name = re.sub(
            _MARK, lambda match: self._names[ord(match[0]) - _FIRST_MARK], phrase
        )
        negation, level = re.search(f"{_PLACE_PREFIX}$", preceding_text).groups()
        if re.fullmatch(_MARK, phrase):
            return PlaceName(name, level, excluded=bool(negation))
        has_location_prefix = re.search(
            r"\b(in|at|for|and|station)( the)? $", preceding_text
        )
        if negation or not has_location_prefix or name.isdigit():
            raise UnsupportedQuestion(f"These words weren't understood: {name[:80]!r}")
        original_match = re.search(re.escape(name), self._question, re.IGNORECASE)
        return PlaceName(original_match[0] if original_match else name, "station")

    def _marked(
        self, text: str, pattern: str, canonical_name: str | None = None
    ) -> str:
        def to_placeholder(match: re.Match) -> str:
            if (name := canonical_name or match[0]) not in self._names:
                self._names.append(name)
            return chr(_FIRST_MARK + self._names.index(name))

        return re.sub(rf"(?<![\w-]){pattern}(?![\w-])", to_placeholder, text)
