import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.encoding import to_uint32_bytes, load_reference_encoder


def test_each_stage_processes_previous_stage_output(spark, vocabulary, tmp_path):
    long_text = generate_text(1, 3000)
    rows = [
        (1, generate_text(2, 80)),
        (2, generate_text(2, 80).capitalize()),
        (3, long_text),
        (3, long_text),
        (4, long_text + " one more"),
        # The email address is synthetic.
        (5, generate_text(3, 80) + " ann@example.org"),
        (6, generate_text(4, 80).upper()),
        (None, generate_text(5, 80)),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 2, 3, 3, 4, 5],
        "exact_dedup": [2, 3, 4, 5],
        "simhash_near_dedup": [2, 3, 5],
        "pii": [2, 3, 5],
    }
    masked_text = generate_text(3, 80) + " [EMAIL]"
    assert collect_sorted_rows(docs_df.where("doc_id = 5"), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]

    pieces_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path)).where("doc_id = 5")
    expected = load_reference_encoder(vocabulary("word_bpe_49k.json"), 2)(masked_text)
    assert b"".join(
        ids for _, ids in collect_sorted_rows(pieces_df, "start", "ids")
    ) == to_uint32_bytes(expected)


@pytest.mark.parametrize(
    ("rows", "n_pieces"), [([], 0), ([(1, generate_text(1, 60)), (2, None)], 1)]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, n_pieces):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == n_pieces
