"""Encode pre-tokens into token ids using byte-level BPE merge ranks."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from skyledger.llm.batches import lengths_to_offsets, flatten_binary_array, ranges
from skyledger.llm.piece_cache import PieceCache

_MAX_VECTORISED_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max


def parse_rank_file(content: str) -> Iterator[tuple[str, int]]:
    """Parse a rank file into (base64 token, rank) pairs."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return ((token, int(rank)) for token, rank in lines)


@lru_cache(maxsize=1)
def load_ranks(content: str) -> BpeRanks:
    """Load the vocabulary from a rank file and cache it for later tasks on this Python worker."""
    return BpeRanks(
        {base64.b64decode(token): rank for token, rank in parse_rank_file(content)}
    )


class BpeRanks:
    """BPE encoder that uses ranks as token ids and merges the leftmost lowest-rank pair first.

    `encode_pieces` takes an array of pre-tokens and returns all ids and each piece's offsets.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE])
        self.encode_pieces = PieceCache(self._encoded)

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(pieces)
        starts, n_bytes = offsets[:-1], np.diff(offsets)
        # A piece has at most one id per byte, so the id buffer can reuse the byte offsets.
        ids = np.zeros(len(data), np.int32)
        n_ids = np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces.to_numpy(zero_copy_only=False)):
            if piece in self._ranks or len(piece) > _MAX_VECTORISED_LENGTH:
                piece_ids = (
                    [self._ranks[piece]]
                    if piece in self._ranks
                    else self._merged_by_heap(piece)
                )
                ids[starts[i] : starts[i] + len(piece_ids)], n_ids[i] = piece_ids, len(
                    piece_ids
                )

        # Merge the rest in a shrinking matrix, adding each piece when the width equals its length.
        pending_lengths = np.where(n_ids == 0, n_bytes, 0)
        rows = np.zeros(0, np.int64)
        tokens = np.zeros((0, pending_lengths.max(initial=0)), np.int64)
        for width in range(tokens.shape[1], 0, -1):
            new_rows = np.flatnonzero(pending_lengths == width)
            columns = np.arange(width)
            rows = np.concatenate([rows, new_rows])
            tokens = np.vstack(
                [tokens, self._byte_ids[data[starts[new_rows, None] + columns]]]
            )
            done, merged = self._merged_once(tokens)
            ids[starts[rows[done], None] + columns], n_ids[rows[done]] = (
                tokens[done],
                width,
            )
            rows, tokens = rows[~done], merged
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_ids), ids[ranges(starts, n_ids)]
        )

    def _merged_once(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of fully merged rows, and the remaining rows after one merge step."""
        if tokens.shape[1] == 1:
            return np.ones(len(tokens), bool), tokens[:0, :0]
        pairs = tokens[:, :-1] << 32 | tokens[:, 1:]
        ranks = self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        merge_pos = ranks.argmin(axis=1)
        row_indices = np.arange(len(tokens))
        merged = np.where(
            np.arange(pairs.shape[1]) < merge_pos[:, None],
            tokens[:, :-1],
            tokens[:, 1:],
        )
        merged[row_indices, merge_pos] = ranks[row_indices, merge_pos]
        done = ranks[row_indices, merge_pos] == _NO_MERGE
        return done, merged[~done]

    def _merged_by_heap(self, piece: bytes) -> list[int]:
        """Encode a piece of any length in O(n log n) using a heap of candidate merges."""
        n = len(piece)
        token_ends = list(range(1, n + 1))
        prev_starts = list(range(-1, n))
        candidates: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < n:
                if (
                    rank := self._ranks.get(piece[start : token_ends[middle]])
                ) is not None:
                    heapq.heappush(
                        candidates, (rank, start, middle, token_ends[middle])
                    )

        for start in range(n):
            push_candidate(start)
        while candidates:
            _, start, middle, end = heapq.heappop(candidates)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]
