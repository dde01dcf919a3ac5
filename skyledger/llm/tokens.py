"""Batch text encoding with a `tokenizers` vocabulary file, tokenizing each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.batches import to_binary_array, flatten_binary_array
from skyledger.llm.piece_cache import PieceCache


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _build_byte_mask(b" \t\n\v\f\r")
_IS_MARK = _build_byte_mask(b"!#$%&*,.:;?")
_IS_LETTER = _build_byte_mask(ascii_letters.encode())
# UTF-8 continuation bytes that form an accented Latin letter after the lead byte 0xC3.
_ENDS_ACCENTED_LETTER = _build_byte_mask(bytes(set(range(0x80, 0xC0)) - {0x97, 0xB7}))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_IN_WIDE_SPACE = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")

# Basic Latin and Cyrillic letters that normalize to a single letter regardless of context.
_PLAIN_LETTERS = "".join(
    char
    for char in map(chr, [*range(0x180), *range(0x400, 0x460)])
    if char.lower().isalpha()
)
_PROBE_TEXT = (
    f"It's one  of the 12 345 tests.\n\nTwo,\tthree!\r\n É, a.b: {_PLAIN_LETTERS} \n"
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a vocabulary file so that executors don't need access to `path`."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON, cached across tasks in this Python worker."""
    return TextEncoder(definition)


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, treating special tokens as ordinary text.

    Most tokenizers never merge a word with trailing whitespace or punctuation, so texts are split
    there and the pieces cached. An uncached word of plain letters is passed directly to the
    tokenizer's model, which is four times as fast as the full pipeline. If these optimizations
    change the ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

        self._spelling = list(map(chr, range(ord(max(_PLAIN_LETTERS)) + 1)))
        for letter in _PLAIN_LETTERS:
            self._spelling[ord(letter)] = self._model_input(letter)
        self._spelling[ord(" ")] = self._model_input(" a")[:-1]
        self.cuts_words = True
        self._cache = PieceCache(self._tokenised)
        self.cuts_words = self.encode(pa.array([_PROBE_TEXT]), 0)[0][
            :-1
        ].tolist() == self._whole(_PROBE_TEXT)
        self._cache = PieceCache(self._tokenised)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of `texts`, with `eos_id` after each text, and text offsets."""
        if not 0 <= eos_id < self.n_ids:
            raise ValueError(f"The vocabulary has no id {eos_id}")
        data, offsets = flatten_binary_array(texts)
        splits = (
            _find_word_boundaries(data, offsets)
            if self.cuts_words
            else np.unique(offsets)
        )
        ids, piece_offsets = self._cache(to_binary_array(data, splits))
        id_offsets = piece_offsets[np.searchsorted(splits, offsets)]
        return np.insert(ids, id_offsets[1:], eos_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _tokenised(self, pieces: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(
            pieces.view(pa.string()), f"^ ?[{_PLAIN_LETTERS}]+$"
        )
        is_plain = is_word.to_numpy(zero_copy_only=False) & self.cuts_words
        words, other_pieces = (
            pieces.filter(mask).to_numpy(False) for mask in (is_plain, ~is_plain)
        )
        normalized = (
            b"\0".join(words)
            .decode()
            .translate(self._spelling)
            .split("\0")[: len(words)]
        )
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in normalized:
            for token in tokenize(word):
                ids.append(token.id)
            offsets.append(len(ids))
        for piece in other_pieces:
            ids += self._whole(piece.decode(errors="replace"))
            offsets.append(len(ids))
        encoded = pa.ListArray.from_arrays(np.int32(offsets), np.array(ids, self.dtype))
        input_order = (
            np.where(is_plain, is_plain.cumsum(), len(words) + (~is_plain).cumsum()) - 1
        )
        return encoded.take(input_order)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_input(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split `data`.

    Splits occur at `offsets`, at whitespace after a character known not to be whitespace, and at
    punctuation after a letter.
    """
    candidates = np.flatnonzero(data[2:] < 0x40)
    prev2, prev, current = (data[shift:].take(candidates) for shift in range(3))
    after_non_space = (prev > 0x20) & (
        (prev < 0x80) | ~_MAY_BE_IN_WIDE_SPACE.take(prev2)
    )
    after_letter = _IS_LETTER.take(prev) | (prev2 == 0xC3) & _ENDS_ACCENTED_LETTER.take(
        prev
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:][candidates] = np.where(
        _IS_SPACE.take(current), after_non_space, _IS_MARK.take(current) & after_letter
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
