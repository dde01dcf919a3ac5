"""BM25 over tokenised documents: corpus-wide statistics and a per-shard inverted index.

See Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond" (2009). Terms
are whole words, hashed from their token ids into `N_TERMS` buckets. This bounds the size of the
statistics for any corpus, and only token ids need to be shuffled rather than text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    flatten_binary_array,
    map_batches,
    ranges,
)
from skyledger.llm.tokens import TextEncoder, text_encoder

_TERM_BITS = 20
N_TERMS = 1 << _TERM_BITS
K1, B = 1.2, 0.75
_WORDS_PER_TASK = 1 << 24
# Above this fraction of documents, summing a dense weight row is cheaper than a posting list scan.
_COMMON_TERM_FRACTION = 1 / 16


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency per term and mean document length in words."""

    idf: np.ndarray
    mean_words: float


def extract_terms(
    encoder: TextEncoder, ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word of the encoded documents and return the term ids and document offsets."""
    is_word_start, is_word_end, token_hashes = _build_token_tables(encoder)
    is_boundary = np.append(is_word_start.take(ids), True)
    is_boundary[1:] |= is_word_end.take(ids)
    is_boundary[bounds] = True
    hashes = token_hashes.take(ids)
    # Mix in the previous token so that a word's hash depends on token order.
    hashes[1:] += (hashes[:-1] >> 7) * hashes[1:] * ~is_boundary[1:-1]
    word_offsets = np.flatnonzero(is_boundary)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint32), np.cumsum(hashes, dtype=np.uint32)]
    )
    return np.diff(prefix_sums[word_offsets]) >> (32 - _TERM_BITS), np.searchsorted(
        word_offsets, bounds
    )


def compute_corpus_statistics(
    encoded_df: DataFrame, tokenizer: Broadcast[str]
) -> CorpusStatistics:
    """Compute BM25 statistics over `encoded_df`, which must have packed `ids` and `n_words`."""

    def count_doc_freqs(batches: Batches) -> Iterator[Sequence]:
        doc_counts = np.zeros(N_TERMS, np.int64)
        for batch in batches:
            encoder = text_encoder(tokenizer.value)
            terms, _, _ = _build_postings(
                *extract_terms(
                    encoder, *flatten_binary_array(batch["ids"], encoder.dtype)
                )
            )
            doc_counts += np.bincount(terms, minlength=N_TERMS)
        seen_terms = np.flatnonzero(doc_counts)
        yield seen_terms.astype(np.int32), doc_counts[seen_terms]

    n_documents, mean_words = encoded_df.agg(F.count("*"), F.avg("n_words")).first()
    # Each task emits one count per distinct term, so fewer, larger tasks shuffle less data.
    parallelism = encoded_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, int(n_documents * (mean_words or 0) / _WORDS_PER_TASK))
    partial_counts = map_batches(
        encoded_df.select("ids").coalesce(n_tasks), count_doc_freqs, "term int, n long"
    )
    counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(N_TERMS)
    doc_freqs[counts["term"].to_numpy()] = counts["n"].to_numpy()
    idf = np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(idf.astype(np.float32), mean_words or 1.0)


class InvertedIndex:
    """Inverted index over one shard's documents, which are numbered from 0.

    The few common terms would dominate query time, so they are scored from dense weight rows
    instead of posting lists.
    """

    def __init__(
        self, terms: np.ndarray, bounds: np.ndarray, statistics: CorpusStatistics
    ) -> None:
        self._terms, self._bounds = terms, bounds
        posting_terms, self._documents, term_freqs = _build_postings(terms, bounds)
        length_norm = K1 * (1 - B + B * np.diff(bounds) / statistics.mean_words)
        saturated_tf = (
            term_freqs * (K1 + 1) / (term_freqs + length_norm[self._documents])
        )
        self._weights = statistics.idf[posting_terms] * saturated_tf
        self._starts = np.flatnonzero(np.diff(posting_terms, prepend=-1) > 0)
        self._lengths = np.diff(self._starts, append=len(posting_terms))
        self._list_of = np.zeros(N_TERMS, np.int32)
        self._list_of[posting_terms[self._starts]] = np.arange(len(self._starts))

        dense_lists = np.flatnonzero(
            self._lengths > _COMMON_TERM_FRACTION * len(length_norm)
        )
        self._row_of = np.full(len(self._starts), -1, np.int32)
        self._row_of[dense_lists] = np.arange(len(dense_lists))
        self._rows = np.zeros((len(dense_lists), len(length_norm)))
        doc_indices, weights = self._entries(dense_lists)
        self._rows[
            self._row_of[dense_lists].repeat(self._lengths[dense_lists]), doc_indices
        ] = weights

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the distinct terms of document `seed` as the query."""
        terms = np.sort(self._terms[self._bounds[seed] : self._bounds[seed + 1]])
        query_lists = self._list_of.take(
            np.concatenate([terms[:1], terms[1:][terms[1:] > terms[:-1]]])
        )
        row_indices = self._row_of.take(query_lists)
        dense_scores = self._rows.take(row_indices[row_indices >= 0], axis=0).sum(
            axis=0
        )
        return dense_scores + np.bincount(
            *self._entries(query_lists[row_indices < 0]), len(dense_scores)
        )

    def _entries(self, list_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        posting_indices = ranges(
            self._starts.take(list_indices), self._lengths.take(list_indices)
        )
        return self._documents.take(posting_indices), self._weights.take(
            posting_indices
        )


def _build_postings(
    terms: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, document index and term frequency of each posting, sorted by term."""
    doc_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, term_freqs = np.unique(
        terms.astype(np.int64) << 32 | doc_indices, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


@lru_cache(maxsize=1)
def _build_token_tables(
    encoder: TextEncoder,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables by token id: word-start flag, word-end flag and a fixed random hash."""
    tokens = [encoder.tokenizer.id_to_token(i) or "" for i in range(encoder.n_ids)]
    return (
        # Byte-level BPE markers for space and line feed, and the SentencePiece marker for space.
        np.array([token.startswith(("Ġ", "Ċ", "▁")) for token in tokens]),
        np.array([token.endswith("</w>") for token in tokens]),
        np.random.RandomState(0).randint(1 << 32, size=len(tokens), dtype=np.uint32),
    )
