"""Split text into pre-tokens using tiktoken's character classes.

Regex libraries follow different versions of Unicode, so they disagree on whether recently added
characters are letters or digits. Token ids must not depend on those differences.
"""

from __future__ import annotations

import re
import sys
from functools import cache
from itertools import chain

import regex
import tiktoken

# One placeholder per class, plus one outside all classes. None appears literally in a split pattern.
_CLASS_PLACEHOLDERS = {
    r"\p{L}": "\N{HIRAGANA LETTER A}",
    r"\p{N}": "\N{ARABIC-INDIC DIGIT ZERO}",
    r"\s": "\N{EM SPACE}",
}
_UNCLASSIFIED_PLACEHOLDER = "\N{REPLACEMENT CHARACTER}"


class PreTokenizer:
    """Regex splitter that classifies letters, numbers and whitespace like the installed tiktoken.

    Characters that `regex` classifies differently are replaced, for matching only, with a
    placeholder from the class that tiktoken assigns to them.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._stand_ins = disputed_characters()
        first_mismatch = chr(min(self._stand_ins, default=sys.maxunicode))
        self._may_be_disputed = re.compile(
            f"[{re.escape(first_mismatch)}-{chr(sys.maxunicode)}]"
        )

    def split(self, text: str, start: int = 0) -> list[str]:
        """Return the pre-tokens of `text`, beginning at offset `start`."""
        if not self._may_be_disputed.search(text):
            return self._pattern.findall(text, start)
        matches = self._pattern.finditer(text.translate(self._stand_ins), start)
        return [text[match.start() : match.end()] for match in matches]


@cache
def disputed_characters() -> dict[int, str]:
    """Map each code point that `regex` and tiktoken classify differently to a placeholder."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    placeholders: dict[int, str] = {}
    for char_class, placeholder in _CLASS_PLACEHOLDERS.items():
        # Without merges, encoding just returns the bytes of the characters that match.
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_matches = set(
            map(ord, bytes(encoding.encode_ordinary(all_chars)).decode())
        )
        regex_matches = set(map(ord, regex.findall(char_class, all_chars)))
        placeholders = (
            dict.fromkeys(regex_matches - tiktoken_matches, _UNCLASSIFIED_PLACEHOLDER)
            | placeholders
        )
        placeholders |= dict.fromkeys(tiktoken_matches - regex_matches, placeholder)
    return placeholders
