import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skyledger.llm import bm25, packing, piece_cache, plans
from skyledger.llm.batches import lengths_to_offsets
from skyledger.llm.tokens import broadcast_tokenizer, text_encoder
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    normalize_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.encoding import to_uint32_bytes, load_reference_encoder

VOCABULARY_FILE = "word_bpe_49k.json"


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_index_scores_match_bm25_formula():
    docs = [[1, 1, 2, 3], [2, 3, 3, 3, 4, 5], [6], [1, 5]]
    idf = np.zeros(bm25.N_TERMS)
    idf[:7] = np.arange(7) / 3
    statistics = bm25.CorpusStatistics(idf, mean_words=5)
    index = bm25.InvertedIndex(
        np.concatenate(docs), lengths_to_offsets(list(map(len, docs))), statistics
    )

    def compute_bm25_score(query, doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / 5)
        return sum(
            idf[t] * doc.count(t) * 2.2 / (doc.count(t) + length_norm)
            for t in set(query)
        )

    for seed, query in enumerate(docs):
        assert index.scores(seed) == pytest.approx(
            [compute_bm25_score(query, doc) for doc in docs]
        )


def test_search_reads_posting_lists_only_for_rare_terms(monkeypatch):
    docs = [[0, 1 + i // 2] for i in range(64)]
    statistics = bm25.CorpusStatistics(np.ones(bm25.N_TERMS), mean_words=2)
    index = bm25.InvertedIndex(
        np.concatenate(docs), lengths_to_offsets([2] * 64), statistics
    )
    posting_lengths, original_ranges = [], bm25.ranges
    monkeypatch.setattr(
        bm25,
        "ranges",
        lambda starts, lengths: posting_lengths.extend(lengths)
        or original_ranges(starts, lengths),
    )
    assert index.scores(0) == pytest.approx([2, 2] + [1] * 62)
    assert posting_lengths == [2]


@pytest.mark.parametrize("max_bytes", [500, 1 << 20])
def test_cache_lookup_compares_only_candidate_pieces(monkeypatch, max_bytes):
    def encode_as_bytes(pieces):
        return pa.array(map(list, pieces.to_pylist()), pa.list_(pa.uint8()))

    pieces = [
        b"",
        b"a-same-ending",
        b"b-same-ending",
        *(b"%d" % n for n in range(1000)),
    ]
    cache = piece_cache.PieceCache(encode_as_bytes, max_bytes)
    candidate_counts = []
    original_index_in = pc.index_in
    cache(pa.array(pieces))
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda a, b: candidate_counts.append(len(a)) or original_index_in(a, b),
    )
    for lookup_keys in (
        [b"b-same-ending", b"999", b"", b"7"],
        [b"c-same-ending", b"7", b"999"],
    ):
        assert cache(pa.array(lookup_keys))[0].tobytes() == b"".join(lookup_keys)
    assert 0 < min(candidate_counts) <= max(candidate_counts) < 10


def test_shard_assignment_keeps_each_document_once_without_outer_join(spark):
    minhash_exprs = (
        f"id % {7 + n} AS {column}"
        for n, column in enumerate(packing._MINHASH_MULTIPLIERS)
    )
    encoded_df = spark.range(500).selectExpr(
        "id AS doc_id",
        "X'' AS ids",
        "10L AS n_tokens",
        "greatest(id, 400) AS route",
        *minhash_exprs,
    )
    sharded_df = packing._assign_shards(encoded_df, shard_tokens=50)
    assert "LeftOuter" not in get_physical_plan(sharded_df)
    assert collect_sorted_rows(sharded_df, "doc_id") == list(zip(range(500)))


def test_nearest_neighbours_fill_window_and_split_document_seeds_next():
    class StubIndex:
        def scores(self, seed):
            return np.array(
                {0: [9, 1, 5, 3, 2], 3: [9, 7, 8, 9, 1], 4: [0] * 5}[seed], float
            )

    assert list(packing.fill_windows(StubIndex(), [4, 7, 3, 6, 1], capacity=10)) == [
        (0, 0, 4, 0, 0),
        (2, 0, 3, 0, 4),
        (3, 0, 3, 0, 7),
        (3, 3, 3, 1, 0),
        (1, 0, 7, 1, 3),
        (4, 0, 1, 2, 0),
    ]


def test_edge_case_tokens_are_packed_once_regardless_of_partitioning(spark, vocabulary):
    rows = make_edge_case_rows(3000) + [
        (100 + i, "a hot text " * 9) for i in range(300)
    ]
    path = vocabulary(VOCABULARY_FILE)
    options = {"sequence_length": 64, "shard_tokens": 2000}
    pieces = packing.pack_by_retrieval(
        make_documents_df(spark, rows), path, 2, **options
    ).collect()
    encode = load_reference_encoder(path, 2)
    assert Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (i, *indexed_token)
        for i, text in normalize_document_rows(rows)
        for indexed_token in enumerate(encode(text))
    )
    assert max(sequence_lengths(pieces)) == 64
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id >= 100}) > 3
    repacked_df = packing.pack_by_retrieval(
        make_documents_df(spark, rows[::-1], 7), path, 2, **options
    )
    assert collect_sorted_rows(repacked_df) == sorted(map(tuple, pieces))


def test_sequences_group_documents_by_topic(spark, vocabulary):
    topics = ["sun", "sea", "oak", "fox"]
    rows = [(i, generate_text(i, 30, 40, topics[i % 4])) for i in range(400)]
    path = vocabulary(VOCABULARY_FILE)
    pieces_df = packing.pack_by_retrieval(
        make_documents_df(spark, rows), path, 2, sequence_length=512
    )
    sequences = packing.assemble_sequences(pieces_df).collect()
    assert sum(len({i % 4 for i in row.doc_ids}) > 1 for row in sequences) < len(topics)
    n_tokens = sum(
        map(len, map(load_reference_encoder(path, 2), (text for _, text in rows)))
    )
    assert sum(len(row.ids) for row in sequences) == 4 * n_tokens
    assert len(sequences) == math.ceil(n_tokens / 512)


def test_skewed_routing_key_colocates_documents_with_same_vocabulary(spark, vocabulary):
    # Synthetic words. Sharing the one with the smallest term ID gives all documents the same first MinHash.
    words = list(map("".join, product("bdgkmnst", "aeiou", "lmnprst")))
    path = vocabulary(VOCABULARY_FILE)
    encoder = text_encoder(broadcast_tokenizer(spark, path).value)
    terms, offsets = bm25.extract_terms(encoder, *encoder.encode(pa.array(words), 2))
    shared_word = words.pop(terms[offsets[:-1]].argmin())
    rows = [
        (i, " ".join([shared_word] * (1 + i // 24) + words[i % 24 :: 24]))
        for i in range(240)
    ]
    pieces_df = packing.pack_by_retrieval(
        make_documents_df(spark, rows), path, 2, 64, shard_tokens=1000
    )
    shards_by_group = defaultdict(set)
    for piece in pieces_df.collect():
        shards_by_group[piece.doc_id % 24].add(piece.sequence_id >> 32)
    assert len(set().union(*shards_by_group.values())) > 4
    assert max(map(len, shards_by_group.values())) <= 2


def test_empty_input(spark, vocabulary):
    assert packing.pack_by_retrieval(
        make_documents_df(spark, []), vocabulary(VOCABULARY_FILE), 2
    ).isEmpty()


def test_sample_documents(spark, sample_dir, sample_texts, vocabulary):
    pieces = plans.packed_pieces(spark, sample_dir).orderBy("start").collect()
    encode = load_reference_encoder(vocabulary(VOCABULARY_FILE), 2)
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in sample_texts.items():
        ids, doc_pieces = encode(text), pieces_by_doc[doc_id]
        assert [0, *accumulate(p.length for p in doc_pieces)] == [
            *(p.start for p in doc_pieces),
            len(ids),
        ]
        for p in doc_pieces:
            checksum = zlib.crc32(to_uint32_bytes(ids[p.start : p.start + p.length]))
            assert (p.ids_crc32, p.doc_tokens) == (checksum, len(ids))
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
