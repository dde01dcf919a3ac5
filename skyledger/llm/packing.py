"""Pack related documents into the same training sequence using lexical retrieval.

Documents are tokenised once and routed to index shards by the MinHash of their words, so two
documents share a route with probability equal to the Jaccard similarity of their vocabularies.
Additional MinHashes split routes that exceed the shard size. Each shard builds a BM25 inverted
index weighted by corpus-wide statistics. Each context window starts with a seed document and is
filled with its highest-scoring unused neighbours in the shard. The document that overflows is
split and seeds the next window, so only a shard's last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    map_batches,
    ranges,
)
from skyledger.llm.bm25 import InvertedIndex, compute_corpus_statistics, extract_terms
from skyledger.llm.columns import select_texts
from skyledger.llm.tokens import broadcast_tokenizer, text_encoder
from skyledger.workspace import materialize_to_parquet

# Each odd multiplier permutes the terms differently, giving a different MinHash.
_MINHASH_MULTIPLIERS = {
    "fork_1": 0x9E3779B1,
    "fork_2": 0x85EBCA77,
    "fork_3": 0xC2B2AE3D,
    "fork_4": 0x27D4EB2F,
}
_BRANCHES_PER_SHARD = 16

_ENCODED_SCHEMA = (
    "doc_id long, ids binary, n_tokens long, n_words long, route long, "
    + ", ".join(f"{minhash_col} long" for minhash_col in _MINHASH_MULTIPLIERS)
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_by_retrieval(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most `sequence_length` tokens, one row per piece.

    A piece covers `length` of the `doc_tokens` tokens in document `doc_id`, beginning at `start`.
    Its token ids are stored in `ids` as little-endian uint32 and placed at `offset` in
    `sequence_id`. Sequence ids are unique but not consecutive. A larger `shard_tokens` finds
    closer neighbours but takes longer per seed.

    Every document ends with `end_id`, so a null or empty text encodes to that id alone. Score ties
    go to the smaller `doc_id`, and duplicate rows are each packed. The result is independent of
    input partitioning.
    """
    if sequence_length < 1 or shard_tokens < 1:
        raise ValueError("sequence_length and shard_tokens must be positive")
    spark = documents_df.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            encoder = text_encoder(tokenizer.value)
            ids, doc_offsets = encoder.encode(batch["text"], end_id)
            terms, term_offsets = extract_terms(encoder, ids, doc_offsets)
            starts = term_offsets[:-1]
            route = np.minimum.reduceat(terms, starts)
            minhashes = [
                np.minimum.reduceat(~terms * np.uint32(k), starts)
                for k in _MINHASH_MULTIPLIERS.values()
            ]
            sizes = np.diff(doc_offsets), np.diff(term_offsets)
            yield batch["doc_id"], to_binary_array(
                ids, doc_offsets
            ), *sizes, route, *minhashes

    encoded_df = materialize_to_parquet(
        map_batches(select_texts(documents_df), encode_batches, _ENCODED_SCHEMA),
        "encoded",
    )
    statistics = spark.sparkContext.broadcast(
        compute_corpus_statistics(encoded_df, tokenizer)
    )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        encoder = text_encoder(tokenizer.value)
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, doc_offsets = flatten_binary_array(
            shard["ids"].combine_chunks(), encoder.dtype
        )
        index = InvertedIndex(
            *extract_terms(encoder, ids, doc_offsets), statistics.value
        )
        doc_lengths = np.diff(doc_offsets)
        pieces = np.array(
            list(fill_windows(index, doc_lengths.tolist(), sequence_length))
        )
        doc_idx, start, length, window, offset = pieces.T
        piece_ids = ids[ranges(doc_offsets[doc_idx] + start, length)].astype("<u4")
        return pa.table(
            {
                "doc_id": shard["doc_id"].to_numpy()[doc_idx],
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": (key[0].as_py() << 32) + window,
                "offset": offset,
                "ids": to_binary_array(piece_ids, lengths_to_offsets(length)).cast(
                    pa.binary()
                ),
            }
        )

    return (
        _assign_shards(encoded_df, shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return each sequence's unpadded `ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def fill_windows(
    index: InvertedIndex, doc_lengths: Sequence[int], capacity: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack a shard, yielding (document index, start, length, window, offset) per piece."""
    is_packed = np.zeros(len(doc_lengths), bool)
    scores = np.zeros(len(doc_lengths))
    packed_tokens, doc_idx = 0, 0
    for _ in doc_lengths:
        start, is_seed = 0, False
        while start < doc_lengths[doc_idx]:
            window, offset = divmod(packed_tokens, capacity)
            length = min(doc_lengths[doc_idx] - start, capacity - offset)
            yield doc_idx, start, length, window, offset
            is_seed |= offset == 0
            start = start + length
            packed_tokens = packed_tokens + length
        if is_seed:
            scores = np.where(is_packed, -np.inf, index.scores(doc_idx))
        is_packed[doc_idx], scores[doc_idx] = True, -np.inf
        doc_idx = int(scores.argmax())


def _assign_shards(encoded_df: DataFrame, shard_tokens: int) -> DataFrame:
    """Return `doc_id`, `ids` and `shard`, with about `shard_tokens` per shard despite route skew.

    Each route gets a contiguous range sized by its token count, and the combined range is divided
    evenly into shards. Oversized routes are split by successive MinHashes. Each document hashes to
    a position in its final range, so even heavily duplicated texts spread across shards. A route
    is a term, so the window and the broadcast here hold at most `bm25.N_TERMS` rows.
    """
    width = F.col("width")
    routes_df = (
        encoded_df.groupBy("route")
        .agg(F.sum("n_tokens").alias("width"))
        .withColumn("first", F.sum(width).over(Window.orderBy("route")) - width)
    )
    routed_df = encoded_df.join(
        F.broadcast(materialize_to_parquet(routes_df, "routes")), "route"
    )
    for minhash_col in _MINHASH_MULTIPLIERS:
        routed_df = _split_oversized_routes(routed_df, minhash_col, shard_tokens)
    position = F.col("first") + F.pmod(F.xxhash64("doc_id"), width)
    return routed_df.select(
        F.floor(position / shard_tokens).alias("shard"), "doc_id", "ids"
    )


def _split_oversized_routes(
    routed_df: DataFrame, minhash_col: str, shard_tokens: int
) -> DataFrame:
    """Split routes larger than a shard by `minhash_col`, updating `first` and `width` per branch.

    Smaller routes get a single branch, so every document joins to exactly one. MinHash values are
    bucketed, so a split adds about `_BRANCHES_PER_SHARD` rows per shard to the broadcast.
    """
    width = F.col("width")
    branch_width = F.col("branch_width")
    branch = F.pmod(
        F.xxhash64(minhash_col), F.ceil(_BRANCHES_PER_SHARD * width / shard_tokens)
    )
    routed_df = routed_df.withColumn(
        "branch", F.when(width > shard_tokens, branch).otherwise(0)
    )
    offset = (
        F.sum(branch_width).over(Window.partitionBy("first").orderBy("branch"))
        - branch_width
    )
    branches_df = (
        routed_df.groupBy("first", "branch")
        .agg(F.sum("n_tokens").alias("branch_width"))
        .withColumn("branch_first", F.col("first") + offset)
    )
    return (
        routed_df.join(
            F.broadcast(materialize_to_parquet(branches_df, "routes")),
            ["first", "branch"],
        )
        .drop("first", "width", "branch")
        .withColumnsRenamed({"branch_first": "first", "branch_width": "width"})
    )
