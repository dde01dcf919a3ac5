"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.frames import create_local_dataframe
from skyledger.llm import pii, plans
from skyledger.llm.pii_mentions import find_mentions
from skyledger.llm.pii_wording import with_pattern_counts
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    normalize_document_rows,
    make_edge_case_rows,
)


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[d] if i % 2 else d for i, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RECOGNISERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 16 <= len(extract_digits(x)) <= 19 and passes_luhn(x),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 8 <= len(extract_digits(x)) <= 15),
}


def reference_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNISERS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_discovered_pii(spark, texts, **options):
    spans_df = pii.find_pii(make_documents_df(spark, enumerate(texts)), **options)
    return sorted(
        texts[doc_id][span.start : span.end]
        for doc_id, spans in spans_df.collect()
        for span in spans
        if span.kind == pii.DISCOVERED_KIND
    )


FRAGMENTS = [*"a@._-+ (😀1", "0", "0255", "256", ".7", "b.c", "4242" * 2, "+1 "]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_recognisers_match_reference_regexes(fragments):
    text = "".join(fragments * 2)
    actual = [
        (m.kind, m.start, m.end)
        for m in find_mentions(text)
        if m.kind in REFERENCE_RECOGNISERS
    ]
    assert sorted(actual) == sorted(reference_base_spans(text))


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "1.", "a-", "+1", "key="):
        find_mentions(fragment * 100_000 + "1x @")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("ring +1 (843) 555-0172 10.20.30.40", ["+1 (843) 555-0172"]),
        ("ring +1.843.555.0172. 123456 items", ["+1.843.555.0172"]),
        ("4111111111111111 5555555555554444", ["4111111111111111", "5555555555554444"]),
        ("3001 4111 1111 1111 1111 12 2031", ["4111 1111 1111 1111"]),
        (
            "3000 4111 1111 1111 1111 12 2031",
            ["3000 4111 1111 1111", "4111 1111 1111 1111"],
        ),
        ("no 7 4111-1111-1111-1111", ["4111-1111-1111-1111"]),
        ("+1 (843) 555-0172 and 4111111111111111 stand alone", []),
        ("1234567890123456 1234567890123457", []),
        (" ".join(map(str, range(1900, 2030))), []),
        ("+12.5 13.75 14.25 15.5 16.75 11.25", []),
        ("+1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", []),
    ],
)
def test_detects_valid_numbers_adjacent_to_other_numbers(text, expected):
    assert [
        text[m.start : m.end]
        for m in find_mentions(text)
        if m.kind == pii.DISCOVERED_KIND
    ] == expected


CHAINED_DISCOVERY_TEXTS = [
    *(f"please ring +44 20 7946 000{i}" for i in range(9)),
    *(f"please ring 555-010{i}" for i in range(3)),
    *(f"my pager 555-010{i}" for i in range(3)),
    *(f"my pager +44 20 7946 000{i}" for i in range(2)),
    "my pager 77-88-99",
    "😀 elsewhere 77-88-99 turns up again",
    *(f"order 10000{i} was shipped on 2024-01-0{i + 1}" for i in range(8)),
    *["order +44 20 7946 0000"] * 50,
]


def test_confidence_propagates_from_seeds_iteratively(spark):
    expected_first_step = sorted([f"555-010{i}" for i in range(3)] * 2)
    single_step_config = pii.BootstrapConfig(min_confidence=0.55, max_steps=1)
    assert (
        collect_discovered_pii(
            spark, CHAINED_DISCOVERY_TEXTS, settings=single_step_config
        )
        == expected_first_step
    )
    discovered = collect_discovered_pii(
        spark,
        CHAINED_DISCOVERY_TEXTS,
        settings=pii.BootstrapConfig(min_confidence=0.55),
    )
    assert discovered == expected_first_step + ["77-88-99"] * 2


def test_discovers_identifier_five_hops_from_seeds(spark):
    # Three seeds give too little confidence, so each pattern needs the identifier discovered by the previous one.
    numbers = ["+44 20 7946 0009", *(f"555-010{i}" for i in range(5))]
    texts = []
    for step, context_word in enumerate(["ring", "pager", "fax", "dial", "telex"]):
        texts += [f"{context_word} +44 20 7946 00{step + 1}{i}" for i in range(3)]
        texts += [f"{context_word} {number}" for number in numbers[step : step + 2]]
    assert sorted(set(collect_discovered_pii(spark, texts))) == numbers[1:]


def test_custom_seeds_bootstrap_new_identifier_type(spark):
    texts = [f"patient no: PX-{1000 + i} was seen" for i in range(5)] + [
        "model ZR-2000 is out"
    ]
    seeds_df = create_local_dataframe(
        spark, [(f"px-{1000 + i}",) for i in range(4)] + [(None,)], "value string"
    )
    assert collect_discovered_pii(spark, texts, seeds=seeds_df) == [
        f"PX-{1000 + i}" for i in range(5)
    ]


def test_low_selectivity_patterns_are_ignored(spark):
    texts = [f"{word} +44 20 7946 000{i}" for word in ("the", "fax") for i in range(9)]
    texts += ["the 1234567", "fax 7654321", "The cat and the dog. " * 300]
    texts += ["the +44 20 7946 0000"] * 600
    assert collect_discovered_pii(spark, texts) == ["7654321"]
    permissive_config = pii.BootstrapConfig(min_selectivity=0)
    assert collect_discovered_pii(spark, texts, settings=permissive_config) == [
        "1234567",
        "7654321",
    ]


def test_patterns_are_counted_regardless_of_placeholder_values(spark):
    expected_counts = {
        "a <code>": 4,
        "a b <code>": 2,
        "a <number> c": 2,
        "<code> b c": 1,
        "c <code> a": 0,
    }
    patterns_df = create_local_dataframe(
        spark, [(pattern,) for pattern in expected_counts], "pattern string"
    )
    docs_df = make_documents_df(
        spark, enumerate(["A b c, a x c", "", "a b", "a"]), n_partitions=1
    )
    assert dict(with_pattern_counts(patterns_df, docs_df).collect()) == expected_counts


def test_edge_case_rows_have_no_spans(spark):
    spans_df = pii.find_pii(make_documents_df(spark, make_edge_case_rows()))
    assert collect_sorted_rows(spans_df) == [
        (doc_id, []) for doc_id, _ in normalize_document_rows(make_edge_case_rows())
    ]


def test_masking_replaces_only_pii_spans(spark):
    cases = [
        (1, "é😀 ann@example.org, 10.0.0.1!", "é😀 [EMAIL], [IP]!"),
        (1, "same id, 4242 4242 4242 4242", "same id, [CARD]"),
        (2, "+1 200.100.50.25 overlaps", "[PHONE] overlaps"),
        (2, "+1 200.100.50.25 overlaps", "[PHONE] overlaps"),
        (3, 'TOKEN = "0123456789abcdef0123456789"', 'TOKEN = "[SECRET]"'),
        (4, "version 1.2.3.400 of 2024", "version 1.2.3.400 of 2024"),
        (5, None, None),
        (6, "", ""),
        (7, "ring +1 (843) 555-0172 10.20.30.40", "ring [IDENTIFIER] [IP]"),
    ]
    masked_df = pii.mask_pii(make_documents_df(spark, [case[:2] for case in cases]))
    assert collect_sorted_rows(masked_df) == collect_sorted_rows(
        make_documents_df(spark, [case[::2] for case in cases])
    )


def test_invalid_utf8_does_not_fail_job(spark):
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'FF20') || '10.0.0.1' AS text"
    )
    assert collect_sorted_rows(pii.mask_pii(malformed_df)) == [(1, "\ufffd [IP]")]


def test_empty_input(spark):
    assert pii.mask_pii(make_documents_df(spark, [])).isEmpty()


def test_sample_documents(spark, sample_dir, sample_texts):
    reports = plans.personal_data_spans(spark, sample_dir).collect()
    assert len(reports) == len(sample_texts)
    for report in reports:
        spans = reference_base_spans(sample_texts[report.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            report.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(report[1:5]) == [
            sum(s[0] == k for s in spans) for k in REFERENCE_RECOGNISERS
        ]
        assert report.spans.startswith(",".join(serialized_spans))
