from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.piece_cache import PieceCache
from skyledger.llm.tokens import TextEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.encoding import load_reference_encoder

WHITESPACE_CHARS = " \n\t\r\x1c\u0085\u00a0\u1680\u180e\u2009\u205f\u3000"
EDGE_CASE_CHARS = WHITESPACE_CHARS + "aZsl'.,!#*9é×ÀİıŉſẞßΣЖй\u0301\u0338"


def encode_to_id_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 2)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, name):
    encoder = TextEncoder(Path(vocabulary(name)).read_text())
    reference_encoder = load_reference_encoder(vocabulary(name), 2)
    assert encoder.cuts_words

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(EDGE_CASE_CHARS) | st.text(), max_size=6))
    @example(EDGE_CASE_TEXTS[1:])
    def assert_matches_reference(texts):
        assert encode_to_id_lists(encoder, texts) == list(map(reference_encoder, texts))

    assert_matches_reference()


def test_falls_back_to_full_text_when_word_splitting_is_unsafe(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer.to_str())
    assert not encoder.cuts_words
    assert encode_to_id_lists(encoder, ["one,\ntwo"]) == [
        [*tokenizer.encode("one,\ntwo").ids, 2]
    ]


def test_full_cache_evicts_pieces_and_returns_correct_results():
    cache_misses = []

    def encode_as_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(encode_as_lengths, max_bytes=200)
    for n in [*range(2, 40), *range(2, 40)]:
        assert cache(pa.array(["a", "b" * n, "a"]))[0].tolist() == [1, n, 1]
    assert cache_misses.count(b"a") == 1 and cache_misses.count(b"b" * 30) == 2
