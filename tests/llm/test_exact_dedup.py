import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm import exact_dedup, plans
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    normalize_document_rows,
    make_edge_case_rows,
    uses_python_worker,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in normalize_document_rows(rows):
        groups[text.encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            select_keep_id(ids),
            len(ids),
            doc_id == select_keep_id(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = (
        rng.choice(["hot", "HOT", f"Text {rng.randrange(99)}"]) for _ in range(600)
    )
    duplicate_rows = list(enumerate(texts, start=100))
    boundary_rows = [
        (-(2**63), "edge"),
        (2**63 - 1, "EDGE"),
        (50, "É"),
        (51, "é"),
        (100, "same id"),
    ]
    return make_edge_case_rows() + duplicate_rows + boundary_rows


@pytest.mark.parametrize(
    ("n_partitions", "rounds_per_shuffle", "pick"),
    [(1, 2, min), (11, 1, max), (11, 3, min)],
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, rows, n_partitions, rounds_per_shuffle, pick
):
    duplicates_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, rows, n_partitions),
        keep_largest_id=pick is max,
        rounds_per_shuffle=rounds_per_shuffle,
        run_entries=16,
    )
    assert collect_sorted_rows(duplicates_df, *DEDUP_RESULT_COLUMNS) == [
        row[:4] for row in reference_exact_dedup(rows, pick)
    ]


def test_digest_collision_does_not_merge_distinct_texts(spark, rows):
    duplicates_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, rows),
        digest=lambda text: F.length(text) % 2,
        compare_texts=False,
    )
    assert collect_sorted_rows(duplicates_df, *DEDUP_RESULT_COLUMNS) == [
        row[:4] for row in reference_exact_dedup(rows, min)
    ]
    assert not uses_python_worker(duplicates_df)


def test_collision_on_both_hashes_raises_instead_of_dropping_rows(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    with pytest.raises(exact_dedup.DigestCollisionError):
        exact_dedup.find_exact_duplicates(
            make_documents_df(spark, [(1, "ab"), (2, "cd")]), digest=F.length
        )
    with pytest.raises(Exception, match="Document 1 shares its digest"):
        exact_dedup.drop_exact_duplicates(
            make_documents_df(spark, [(1, "ab"), (2, "cd")]), digest=F.length
        ).collect()


def test_dedup_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (None, "b")]
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df, keep_largest_id=True)
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs_df.where("doc_id IN (2, 4)").distinct()
    )


def test_removes_duplicates_when_doc_ids_are_not_unique(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (3, "c"), (3, "C"), (4, None), (4, "")]
    deduped_df = exact_dedup.drop_exact_duplicates(
        make_documents_df(spark, rows), keep_largest_id=True, digest=F.length
    )
    texts = [
        (i, text.lower())
        for i, text in normalize_document_rows(
            collect_sorted_rows(deduped_df, "doc_id", "text")
        )
    ]
    assert texts == [(1, "b"), (2, "a"), (3, "c"), (4, "")]


def test_dedup_scans_and_shuffles_rows_once(spark, rows, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "corpus"))
    deduped_df = exact_dedup.drop_exact_duplicates(
        spark.read.parquet(str(tmp_path / "corpus"))
    )
    expected = {
        (keep_id, digest)
        for _, keep_id, _, _, digest in reference_exact_dedup(rows, min)
    }
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        i for i, _ in expected
    )

    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#", plan)) == 1


def test_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_documents(spark, sample_dir, sample_texts):
    expected = reference_exact_dedup(sample_texts.items(), max)
    assert collect_sorted_rows(plans.exact_duplicates(spark, sample_dir)) == expected
