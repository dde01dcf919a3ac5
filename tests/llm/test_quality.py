import random
import re
from collections import Counter

from pyspark.sql import functions as F

from skyledger.llm import plans, quality
from skyledger.llm.quality import QualityRule
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python_worker,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "#", " ", " ", "\n", "\r\n"]
    rows = [
        (100 + i, "".join(rng.choices(fragments, k=i))) for i in range(150)
    ] + make_edge_case_rows()
    evaluated_df = quality.evaluate_quality(
        make_documents_df(spark, rows), report=COUNT_COLUMNS
    )
    expected = [
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows
    ]
    assert Counter(
        collect_sorted_rows(evaluated_df, "doc_id", *COUNT_COLUMNS)
    ) == Counter(expected)
    assert not uses_python_worker(evaluated_df)


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    clean_text = generate_text(1, 120)
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(2, 49),
        "repetitive": " ".join(generate_text(3, 20).split() * 4),
        "symbols": clean_text.replace(" ", " | "),
        "repeated_lines": "\nmore\nmore\n".join(clean_text.split("\n")),
        "word_length": " ".join(word * 4 for word in clean_text.split()),
        "shouting": clean_text.upper(),
        "numbers": " ".join(map(str, range(1000, 1100))),
    }
    evaluated_df = quality.evaluate_quality(
        make_documents_df(spark, enumerate(texts_by_rule.values()))
    )
    assert collect_sorted_rows(evaluated_df) == [
        (i, name, name is None) for i, name in enumerate(texts_by_rule)
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def build_expensive_predicate(metrics):
        return (
            F.size(F.transform(F.sequence(F.lit(0), 50 * metrics["n_words"]), F.hex))
            > 0
        )

    rules = [
        QualityRule(
            "never", lambda m: build_expensive_predicate(m) & (m["n_words"] < 0)
        ),
        QualityRule(
            "costly", lambda m: build_expensive_predicate(m) & (m["n_words"] < 160)
        ),
        QualityRule("cheap", lambda m: m["n_words"] < 150),
    ]
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, n)) for n in range(100, 200)]
    )
    cascade = quality.plan_cascade(docs_df, rules)
    assert [(step.rule.name, step.rejection_rate) for step in cascade] == [
        ("cheap", 0.5),
        ("costly", 0.2),
        ("never", 0.0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    asserting_rule = QualityRule(
        "trap", lambda m: F.assert_true(m["n_words"] >= 50).isNotNull()
    )
    cascade = [
        quality.RuleEstimate(rule, 1, 0) for rule in (quality.TOO_SHORT, asserting_rule)
    ]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: cascade)
    docs_df = make_documents_df(spark, [(1, "short"), (2, generate_text(2, 60))])
    assert collect_sorted_rows(quality.evaluate_quality(docs_df), "doc_id", "kept") == [
        (1, False),
        (2, True),
    ]
    assert collect_sorted_rows(quality.drop_low_quality(docs_df), "doc_id") == [(2,)]


def test_filter_preserves_passing_rows_regardless_of_sample_size(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows(500))
    for sample_rows in (0, 100):
        filtered_df = quality.drop_low_quality(docs_df, sample_rows=sample_rows)
        assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
            docs_df.where("doc_id = 10")
        )


def test_empty_input(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_reference_counts_and_labels(
    spark, sample_dir, sample_texts
):
    results = {
        row[0]: row[1:]
        for row in collect_sorted_rows(plans.quality_verdicts(spark, sample_dir))
    }
    for doc_id, text in sample_texts.items():
        counts = reference_quality_counts(text)
        base_failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert results[doc_id][:6] == (*counts, base_failed)
        assert not (base_failed and results[doc_id][6])
    labels = run_sql(
        sample_dir, "SELECT doc_id, quality = 1 AS good FROM labels"
    ).to_pylist()
    eval_labels = [label for label in labels if not results[label["doc_id"]][5]]
    assert sum(results[x["doc_id"]][6] == x["good"] for x in eval_labels) >= 0.93 * len(
        eval_labels
    )
