"""A bounded, Arrow-backed cache of token ids for short pieces of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import flatten_binary_array

_TAG_BITS = 22


class PieceCache:
    """Encodes arrays of binary pieces, calling `encode` only for distinct cache misses.

    `encode` must return a list of token ids per piece. Cache hits create no Python objects.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids, self._tags = encode(self._pieces), _compute_tags(self._pieces)

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `pieces` and the offsets that delimit each piece."""
        dict_array = pieces.cast(pa.binary()).dictionary_encode()
        token_ids = self._looked_up(dict_array.dictionary).take(dict_array.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()

    def _looked_up(self, unique_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newer half, since frequent pieces tend to be cached early.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
            self._tags = self._tags[:half]
        # Most cached pieces are rare, so prefilter by hash to avoid comparing their bytes.
        tags = _compute_tags(unique_pieces)
        is_requested = np.zeros(1 << _TAG_BITS, bool)
        is_requested[tags] = True
        candidates = np.flatnonzero(is_requested.take(self._tags))
        input_indices = (
            pc.index_in(self._pieces.take(candidates), unique_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(unique_pieces), -1)
        slots[input_indices[hits]] = candidates[hits]
        misses = unique_pieces.filter(slots < 0)
        slots[slots < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces, self._ids, self._tags = (
            pa.concat_arrays([self._pieces, misses]),
            pa.concat_arrays([self._ids, self._encode(misses)]),
            np.concatenate([self._tags, tags[slots >= len(self._pieces)]]),
        )
        return self._ids.take(slots)


def _compute_tags(pieces: pa.Array) -> np.ndarray:
    """Compute a short hash of each piece's length and last eight bytes."""
    data, offsets = flatten_binary_array(pieces)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    trailing_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)[offsets[1:]]
    lengths = np.diff(offsets).astype(np.uint64)
    suffixes = trailing_bytes >> 8 * (8 - np.minimum(lengths, 8))
    return (
        (suffixes + lengths) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _TAG_BITS
    ).astype(np.int32)
