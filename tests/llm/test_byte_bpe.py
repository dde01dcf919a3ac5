import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from skyledger.frames import create_local_dataframe
from skyledger.llm import byte_bpe, plans
from skyledger.llm.pre_tokens import PreTokenizer, disputed_characters
from skyledger.llm.ranks import load_ranks
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    normalize_document_rows,
    make_edge_case_rows,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"


def load_reference_encoding(path, pattern=byte_bpe.SPLIT_PATTERN):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_bpe_merges_match_tiktoken_for_short_and_long_pieces(vocabulary, name):
    unsplit_encoding = load_reference_encoding(vocabulary(name), "(?s).+")
    ranks = load_ranks(Path(vocabulary(name)).read_text())

    @settings(deadline=None)
    @given(
        st.lists(st.text(max_size=30) | st.text("aet h=é", min_size=30, max_size=120))
    )
    def assert_matches_reference(pieces):
        ids, offsets = ranks.encode_pieces(pa.array(pieces))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [unsplit_encoding.encode_ordinary(piece) for piece in pieces]

    assert_matches_reference()


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(7, 7), (31, 12), (1 << 15, 256)])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    fragments = [
        " ",
        " ",
        "\n",
        "'",
        "'ll",
        "l",
        "s",
        "!",
        "7",
        "é",
        "😀",
        "word",
        " " * 9,
        "z" * 14,
    ]
    rows = make_edge_case_rows(8000) + [
        (100 + i, "".join(rng.choices(fragments, k=i))) for i in range(200)
    ]
    docs_df = make_documents_df(spark, rows)
    path = vocabulary(RANKS_FILE)
    encoded_df = byte_bpe.encode(
        docs_df, path, chunk_chars=chunk_chars, overlap=overlap
    )
    encode = load_reference_encoding(path).encode_ordinary
    assert collect_sorted_rows(byte_bpe.decode(encoded_df, path)) == [
        (doc_id, encode(text), text.encode())
        for doc_id, text in normalize_document_rows(rows)
    ]


def test_pre_tokenizer_matches_tiktoken_across_code_points(vocabulary):
    encode = load_reference_encoding(vocabulary(RANKS_FILE)).encode_ordinary
    encode_piece = load_reference_encoding(
        vocabulary(RANKS_FILE), "(?s).+"
    ).encode_ordinary
    pre_tokenizer = PreTokenizer(byte_bpe.SPLIT_PATTERN)
    # An apostrophe starts a contraction after a letter or digit; otherwise it is grouped with the previous character.
    for block_start in (*range(0, 0xD800, 0x800), *range(0xE000, 0x40000, 0x800)):
        text = "".join(
            f"{chr(code_point)}'s "
            for code_point in range(block_start, block_start + 0x800)
        )
        assert [
            i for piece in pre_tokenizer.split(text) for i in encode_piece(piece)
        ] == encode(text)


def test_chunked_encoding_matches_tiktoken_for_recent_unicode_characters(
    spark, vocabulary
):
    text = "".join(
        f"a{chr(code_point)}'s 1" for code_point in sorted(disputed_characters())[::40]
    )
    rows = [(1, text), (2, text[:30])]
    path = vocabulary(RANKS_FILE)
    encoded_df = byte_bpe.encode(
        make_documents_df(spark, rows), path, chunk_chars=31, overlap=12
    )
    encode = load_reference_encoding(path).encode_ordinary
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, encode(text)) for doc_id, text in rows
    ]


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary):
    path = vocabulary(RANKS_FILE)
    partial_char_ids = load_reference_encoding(path).encode_ordinary("😀")[:1]
    rows = [(None, 1), ([], 2), (partial_char_ids, 3)]
    decoded_df = byte_bpe.decode(
        create_local_dataframe(spark, rows, "ids array<int>, decoded int"), path
    )
    assert collect_sorted_rows(decoded_df, "decoded") == [
        (b"",),
        (b"",),
        (b"\xf0\x9f\x98",),
    ]
    for unknown_id in (-1, 50256, None):
        with pytest.raises(PySparkException, match="vocabulary"):
            byte_bpe.decode(
                create_local_dataframe(spark, [([unknown_id],)], "ids array<int>"), path
            ).collect()


def test_empty_input(spark, vocabulary):
    encoded_df = byte_bpe.encode(make_documents_df(spark, []), vocabulary(RANKS_FILE))
    assert byte_bpe.decode(encoded_df, vocabulary(RANKS_FILE)).isEmpty()


def test_sample_documents(spark, sample_dir, sample_texts, vocabulary):
    encode = load_reference_encoding(vocabulary(RANKS_FILE)).encode_ordinary

    def build_expected_report(text):
        digests = (
            hashlib.sha256(t.encode()) for t in (" ".join(map(str, encode(text))), text)
        )
        return len(encode(text)), *(digest.hexdigest() for digest in digests)

    expected = sorted(
        (doc_id, *build_expected_report(text)) for doc_id, text in sample_texts.items()
    )
    assert collect_sorted_rows(plans.byte_bpe_round_trip(spark, sample_dir)) == expected
