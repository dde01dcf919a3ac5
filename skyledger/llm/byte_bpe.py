"""Byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in separate tasks. A chunk may
start inside a pre-token, but the split pattern has no lookbehind, so adjacent chunks agree from
their first shared boundary onwards. Chunks are stitched at that boundary before BPE merges are
applied, so the result is identical to encoding the whole text in a single pass.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    flat_map_rows,
    map_batches,
    rows_in,
)
from skyledger.llm.columns import select_texts
from skyledger.llm.pre_tokens import PreTokenizer
from skyledger.llm.ranks import load_ranks, parse_rank_file
from skyledger.llm.tokens import broadcast_tokenizer

# Pre-tokens of the 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum pattern lookahead in characters. Boundaries closer to a chunk's end are unreliable.
_LOOKAHEAD = 3

_TEXT_KEY = ["doc_id", "digest", "copies"]


def encode(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without special tokens.

    Null or empty text produces no ids, and duplicate rows are preserved. A custom `pattern` must
    match every character, use no lookbehind, and look ahead at most three characters past a match.
    """
    if not _LOOKAHEAD < overlap <= chunk_chars:
        raise ValueError(f"overlap must be above {_LOOKAHEAD} and at most chunk_chars")
    ranks = broadcast_tokenizer(documents.sparkSession, ranks_path)
    pre_tokenizer = PreTokenizer(pattern)

    def encode_short_texts(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            pre_tokens = (
                pre_tokenizer.split(text) for text in batch["text"].to_pylist()
            )
            yield batch["doc_id"], _encode_rows(pre_tokens, ranks)

    # Texts that fit in one chunk need no stitching, so they skip the shuffle.
    texts = select_texts(documents)
    is_long = F.length("text") > chunk_chars
    encoded_short = map_batches(
        texts.where(~is_long), encode_short_texts, "doc_id long, ids array<int>"
    )
    chunks = _pre_tokenise(
        _split_into_chunks(texts.where(is_long), chunk_chars, overlap),
        pre_tokenizer,
        overlap,
    )
    segments = _encoded(_stitch_chunks(chunks, chunk_chars), pre_tokenizer, ranks)
    return encoded_short.unionByName(_reassemble_documents(segments))


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a binary `decoded` column with the concatenated bytes of the tokens in `ids`.

    The bytes are not decoded as UTF-8, since a slice of ids may end mid-character. A null `ids`
    array produces empty bytes. An out-of-vocabulary id raises an error.
    """
    tokens_by_id = {
        rank: token
        for token, rank in parse_rank_file(Path(ranks_path).read_text("utf-8"))
    }
    vocab_json = json.dumps(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]
    )
    # Spark strings can hold arbitrary bytes, and only string arrays concatenate in one step.
    vocab = F.from_json(F.lit(vocab_json), "array<binary>").cast("array<string>")
    unknown_id_error = F.raise_error("An id is null or isn't in the vocabulary")
    tokens = F.transform(
        "ids", lambda token_id: F.coalesce(F.get(vocab, token_id), unknown_id_error)
    )
    return encoded_df.withColumn("decoded", F.concat_ws("", tokens).cast("binary"))


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each distinct row into numbered chunks extending `overlap` characters into the next."""
    base_chunks = F.col("cores")
    overlapping_chunks = F.transform(
        base_chunks,
        lambda chunk, i: F.concat_ws(
            "", chunk, F.left(F.get(base_chunks, i + 1), F.lit(overlap))
        ),
    )
    return (
        texts.select(
            "doc_id",
            F.sha2("text", 256).alias("digest"),
            F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0).alias(
                "cores"
            ),
        )
        .select(
            "doc_id",
            "digest",
            F.posexplode_outer(overlapping_chunks).alias("number", "text"),
        )
        .groupBy("doc_id", "digest", "number", "text")
        .agg(F.count("*").alias("copies"))
        .select(*_TEXT_KEY, "number", "text")
    )


def _pre_tokenise(
    chunks: DataFrame, pre_tokenizer: PreTokenizer, overlap: int
) -> DataFrame:
    """Add packed pre-token `lengths` and the reliable boundaries in each chunk's `head` and `tail`."""

    def split_chunk(*row) -> Iterator[tuple]:
        text = row[-1]
        boundaries = np.fromiter(
            accumulate(map(len, pre_tokenizer.split(text)), initial=0), "<i4"
        )
        reliable = boundaries[boundaries <= len(text) - _LOOKAHEAD]
        head = reliable[reliable < overlap]
        tail = reliable[reliable >= len(text) - overlap]
        yield *row, np.diff(boundaries).tobytes(), head.tolist(), tail.tolist()

    extra_fields = "lengths binary, head array<int>, tail array<int>"
    return flat_map_rows(
        chunks, split_chunk, f"{chunks.schema.toNullable().toDDL()}, {extra_fields}"
    )


def _stitch_chunks(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Align chunks into segments, each covering the pre-tokens of `text` from `start` to `end`.

    A pre-token longer than the overlap leaves adjacent chunks without a shared boundary. All chunks
    from that point on are merged into a final segment with null `lengths`, to be split again.
    """
    chunk_window = Window.partitionBy(*_TEXT_KEY).orderBy("number")
    prev_tail = F.transform(
        F.col("tail_before"), lambda boundary: boundary - chunk_chars
    )
    shared_boundary = F.when(F.col("number") == 0, 0).otherwise(
        F.array_min(F.array_intersect(prev_tail, "head"))
    )
    first_gap = F.min(F.when(F.col("start").isNull(), F.col("number"))).over(
        Window.partitionBy(*_TEXT_KEY)
    )
    is_merged = F.coalesce(F.col("number") >= F.col("first_gap") - 1, F.lit(False))
    text = F.when(is_merged, F.left("text", F.lit(chunk_chars))).otherwise(
        F.col("text")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", text.alias("text"))))
    return (
        chunks.withColumn("tail_before", F.lag("tail").over(chunk_window))
        .withColumn("start", shared_boundary)
        .withColumns(
            {
                "end": F.lead("start").over(chunk_window) + chunk_chars,
                "first_gap": first_gap,
            }
        )
        .groupBy(*_TEXT_KEY, F.least("number", F.col("first_gap") - 1).alias("segment"))
        .agg(
            F.array_join(sorted_chunks["text"], "").alias("text"),
            F.min(F.when(~is_merged, F.col("lengths"))).alias("lengths"),
            F.min_by("start", "number").alias("start"),
            F.max_by("end", "number").alias("end"),
        )
    )


def _encoded(
    segments: DataFrame, pre_tokenizer: PreTokenizer, ranks: Broadcast[str]
) -> DataFrame:
    key_cols = [*_TEXT_KEY, "segment"]

    def extract_pre_tokens(
        text: str, lengths: bytes | None, start: int, end: int | None
    ) -> list[str]:
        if lengths is None:
            return pre_tokenizer.split(text, start)
        offsets = lengths_to_offsets(np.frombuffer(lengths, "<i4"))
        offsets = offsets[(offsets >= start) & (offsets <= (end or len(text)))]
        return [text[lo:hi] for lo, hi in pairwise(offsets.tolist())]

    def encode_segments(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            pre_tokens = (
                extract_pre_tokens(*row)
                for row in rows_in(batch.drop_columns(key_cols))
            )
            yield *batch.select(key_cols).columns, _encode_rows(pre_tokens, ranks)

    schema = "doc_id long, digest string, copies long, segment int, ids array<int>"
    return map_batches(segments, encode_segments, schema)


def _reassemble_documents(segments: DataFrame) -> DataFrame:
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", "ids")))
    return (
        segments.groupBy(*_TEXT_KEY)
        .agg(F.flatten(sorted_segments["ids"]).alias("ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "ids")
    )


def _encode_rows(
    pre_tokens_per_row: Iterator[list[str]], ranks: Broadcast[str]
) -> pa.Array:
    rows = [pa.array(pre_tokens, pa.string()) for pre_tokens in pre_tokens_per_row]
    ids, pre_token_offsets = load_ranks(ranks.value).encode_pieces(
        pa.concat_arrays(rows)
    )
    return pa.ListArray.from_arrays(
        pre_token_offsets[lengths_to_offsets(list(map(len, rows)))], ids
    )
