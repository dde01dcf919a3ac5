"""Count how often each lexical pattern's context occurs in a corpus, regardless of the slot value.

Contexts are compared by a 64-bit hash, stored in the `wording` column. Tasks prefilter with a
fixed-size bitmap of the target hashes and count only the matches. The bitmap only reduces shuffle
volume: false positives match no pattern and are dropped by the final join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Batches, flat_map_rows, map_batches
from skyledger.llm.pii_mentions import CONTEXT_SHAPES, extract_context_tokens
from skyledger.workspace import materialize_to_parquet

# A hash's high bits select a bucket of the 32 MB bitmap; its low six select a bit in that bucket.
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
# Padding prevents a context window from spanning two texts.
_PADDING_TOKENS = ["", ""]


def with_pattern_counts(patterns_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add `n_uses`, the number of times each pattern's context occurs in `texts_df`.

    `patterns_df` must be unique on `pattern`.
    """
    hashed_df = materialize_to_parquet(
        flat_map_rows(
            patterns_df.select("pattern"),
            lambda pattern: [(pattern, _hash_pattern(pattern))],
            "pattern string, wording long",
        ),
        "wordings",
    )
    broadcast_buckets = patterns_df.sparkSession.sparkContext.broadcast(
        _get_nonzero_buckets(hashed_df)
    )

    def count_contexts(batches: Batches) -> Iterator[Sequence]:
        bitmap = np.zeros(1 << _BUCKET_BITS, np.uint64)
        np.put(bitmap, *broadcast_buckets.value)
        for batch in batches:
            token_hashes = _hash_texts(batch["text"].to_pylist())
            for n_before, n_after in CONTEXT_SHAPES:
                hashes = _hash_contexts(token_hashes, n_before, n_after)
                in_bitmap = (
                    bitmap[hashes >> (64 - _BUCKET_BITS)] >> (hashes & 63) & 1
                ).astype(bool)
                yield np.unique(hashes[in_bitmap].view(np.int64), return_counts=True)

    counts_df = map_batches(
        texts_df.select("text"), count_contexts, "wording long, n long"
    )
    totals_df = hashed_df.join(
        counts_df.groupBy("wording").agg(F.sum("n").alias("n_uses")), "wording"
    )
    return patterns_df.join(totals_df.drop("wording"), "pattern", "left").fillna(
        0, ["n_uses"]
    )


def _get_nonzero_buckets(hashed_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the bitmap's nonzero buckets."""
    buckets = (
        hashed_df.groupBy(
            F.shiftrightunsigned("wording", 64 - _BUCKET_BITS).alias("cell")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(wording & 63)))").alias("bits"))
        .toArrow()
    )
    return buckets["cell"].to_numpy(), buckets["bits"].to_numpy().view(np.uint64)


def _hash_pattern(pattern: str) -> int:
    tokens = pattern.split(" ")
    slot_idx = next(i for i, token in enumerate(tokens) if token.startswith("<"))
    return (
        _hash_contexts(_hash_tokens(tokens), slot_idx, len(tokens) - slot_idx - 1)
        .view(np.int64)
        .item()
    )


def _hash_texts(texts: Iterable[str]) -> np.ndarray:
    tokens = list(_PADDING_TOKENS)
    for text in texts:
        tokens += extract_context_tokens(text) + _PADDING_TOKENS
    return _hash_tokens(tokens)


def _hash_tokens(tokens: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(tokens, object))


def _hash_contexts(token_hashes: np.ndarray, n_before: int, n_after: int) -> np.ndarray:
    """Hash the `n_before` preceding and `n_after` following tokens at each slot position."""
    n_slots = len(token_hashes) - n_before - n_after
    hashes = np.full(n_slots, n_before << 8 | n_after, np.uint64)
    for offset in (*range(n_before), *range(n_before + 1, n_before + 1 + n_after)):
        hashes = hashes * _HASH_MULTIPLIER + token_hashes[offset : offset + n_slots]
    return hashes
