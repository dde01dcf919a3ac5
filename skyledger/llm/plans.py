"""Corpus operators with default parameters, each exposed as `(spark, data_dir) -> DataFrame`.

`data_dir` contains the `documents`, `pages` and `labels` tables. Vocabulary files are read from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable. Operators with large
outputs report counts and checksums so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    byte_bpe,
    exact_dedup,
    packing,
    pii,
    quality,
    simhash,
    site_templates,
    token_files,
    url_rules,
)
from skyledger.llm.skew import salted_join
from skyledger.llm.url_rules import ALLOW, BLOCK, CuratedRule
from skyledger.llm.urls import extract_host, extract_path
from skyledger.sources.tables import table_path
from skyledger.workspace import generate_temp_path

CURATED_URL_RULES = (
    CuratedRule(ALLOW, "org", "/"),
    CuratedRule(BLOCK, "example.org", "/es/"),
    CuratedRule(BLOCK, "example.org", "/en/1"),
    CuratedRule(ALLOW, "com", "/fr/"),
    CuratedRule(BLOCK, "com", "/de/"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = quality.evaluate_quality(
        _read_table(spark, data_dir, "documents"), report=count_cols
    )
    base_failed = quality.TOO_SHORT.rejects(evaluated_df) | quality.REPETITIVE.rejects(
        evaluated_df
    )
    return evaluated_df.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    extracted_df = site_templates.extract_main_text(
        _read_table(spark, data_dir, "pages")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by curated rules, falling back to mined rules.

    Labels are per document, and pages join to them using the first number in the URL path as
    `doc_id`. A labelled page counts as a blocked example if its document is toxic or low quality,
    or if the curated rules block it.
    """
    pages_df = _read_table(spark, data_dir, "pages")
    url = F.col("url")
    doc_id = (
        F.regexp_extract(extract_path(url), "[0-9]+", 0)
        .try_cast("long")
        .alias("doc_id")
    )
    labels_df = _read_table(spark, data_dir, "labels").select(
        "doc_id", "quality", "toxic"
    )
    labelled_df = salted_join(
        pages_df.select(url, doc_id), labels_df, ["doc_id"], spread_by="url"
    )
    curated_verdict = url_rules.find_longest_match(
        CURATED_URL_RULES, extract_host(url), extract_path(url)
    )["verdict"]
    is_blocked = (
        (F.col("quality") == 0)
        | (F.col("toxic") == 1)
        | curated_verdict.eqNullSafe(BLOCK)
    )
    mined_rules = url_rules.mine_rules(labelled_df.withColumn("blocked", is_blocked))
    return url_rules.classify_urls(pages_df, mined_rules, CURATED_URL_RULES)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    return pack_documents(
        _read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_documents(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the given documents, returning the `packed_pieces` columns plus the token `ids`."""
    vocab_path = _get_vocabulary_path(tokenizer_dir, "word_bpe_49k.json")
    pieces_df = packing.pack_by_retrieval(
        documents_df, vocab_path, end_id=2, sequence_length=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return pii.find_pii(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks_path = _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    encoded_df = byte_bpe.encode(_read_table(spark, data_dir, "documents"), ranks_path)
    return byte_bpe.decode(encoded_df, ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of four-word shingles, linking at Hamming distance <= 4."""
    documents_df = _read_table(spark, data_dir, "documents")
    groups_df = simhash.find_near_duplicate_groups(
        documents_df, shingle_words=4, max_distance=4
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    groups_df = exact_dedup.find_exact_duplicates(
        _read_table(spark, data_dir, "documents"), keep_largest_id=True
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to Arrow token files, then read them back and summarise each document."""
    output_dir = generate_temp_path(spark, "tokens")
    vocab_path = _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json")
    token_files.write_token_files(
        _read_table(spark, data_dir, "documents"), output_dir, vocab_path, 0
    )
    stored_df = token_files.read_documents(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _get_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
