"""All pages, addresses and chat turns in these tests are synthetic."""

import json

import pytest

from skyledger.llm import byte_bpe, token_files
from skyledger.llm.cli import main
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_text
from tests.llm.encoding import to_uint32_bytes, load_reference_encoder


@pytest.fixture
def json_lines(tmp_path):
    def write_json_lines(name, columns, rows):
        lines = (json.dumps(dict(zip(columns.split(), row))) for row in rows)
        (tmp_path / name).write_text("\n".join(lines))
        return str(tmp_path / name)

    return write_json_lines


@pytest.fixture
def run(spark, tmp_path):
    def run_step(step, input_path, *options):
        main([step, input_path, str(tmp_path / step), *options])
        return str(tmp_path / step)

    return run_step


def test_pages_to_token_ids_end_to_end(spark, run, json_lines, vocabulary):
    story, letter = (
        " ".join(generate_text(seed, n).split()) for seed, n in ((1, 3000), (2, 80))
    )
    texts = [
        story,
        story.capitalize(),
        story + " one more",
        letter + " ann@example.org",
        "short",
    ]
    rows = [
        (i, f"https://s{i}.example/", f"<nav>Home</nav><p>{t}")
        for i, t in enumerate(texts)
    ]
    docs_path = run(
        "extract", json_lines("pages", "page_id url html", rows), "--format", "json"
    )
    for step in ("filter", "dedup", "near-dedup", "mask"):
        docs_path = run(step, docs_path)
    expected_docs = [(0, story), (3, letter + " [EMAIL]")]
    assert (
        collect_sorted_rows(spark.read.parquet(docs_path), "doc_id", "text")
        == expected_docs
    )

    tokenizer_path = vocabulary("byte_bpe_50k.json")
    ranks_path = vocabulary("byte_bpe_50k.tiktoken")
    ids = {
        doc_id: to_uint32_bytes(load_reference_encoder(tokenizer_path, 0)(text))
        for doc_id, text in expected_docs
    }
    options = "--tokenizer", tokenizer_path, "--end-id", "0", "--length", "32768"
    stored_df = token_files.read_documents(
        spark, run("token-files", docs_path, *options)
    )
    assert dict(collect_sorted_rows(stored_df, "doc_id", "ids")) == ids
    packed_df = spark.read.parquet(run("pack", docs_path, *options))
    assert collect_sorted_rows(packed_df, "doc_ids", "ids") == [
        ([0, 3], ids[0] + ids[3])
    ]
    decoded_df = byte_bpe.decode(
        spark.read.parquet(run("encode", docs_path, "--ranks", ranks_path)), ranks_path
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (i, text.encode()) for i, text in expected_docs
    ]


def test_skip_option_disables_quality_rule(spark, run, json_lines):
    input_path = json_lines(
        "documents", "doc_id text", [(1, "a short note"), (2, "LOUD NOTE")]
    )
    output_path = run("filter", input_path, "--format", "json", "--skip", "too_short")
    assert collect_sorted_rows(spark.read.parquet(output_path), "doc_id") == [(1,)]


def test_classifies_urls_from_labelled_examples(spark, run, json_lines):
    examples = [
        (f"https://{h}.example/{i}", h == "bet")
        for h in ("bet", "art")
        for i in range(9)
    ]
    labelled_path = json_lines("labelled", "url blocked", examples)
    pages_path = json_lines(
        "pages", "page_id url", [(1, "http://bet.test/"), (2, "http://art.test/")]
    )
    output_path = run(
        "judge-urls", pages_path, "--labelled", labelled_path, "--format", "json"
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "page_id", "verdict"
    ) == [(1, "block"), (2, "allow")]


def test_tool_calls_are_validated_against_schema_file(spark, run, json_lines):
    rows = [(1, 0, "tool_call", "{}", "a", "find"), (1, 1, "tool", "ok", "a")]
    log_path = json_lines("log", "conv_id turn role text call_id tool", rows)
    schemas_path = json_lines("schemas", "find", [({"required": ["query"]},)])
    output_path = run("chats", log_path, "--schemas", schemas_path, "--format", "json")
    assert collect_sorted_rows(spark.read.parquet(output_path), "problems") == [
        (["$.query: required"],)
    ]


def test_malformed_json_raises(run, tmp_path):
    (tmp_path / "documents").write_text(
        '{"doc_id": 1, "text": "whole"}\n{"doc_id": 2, "te'
    )
    with pytest.raises(Exception, match="FAILFAST"):
        run("dedup", str(tmp_path / "documents"), "--format", "json")


def test_rejects_existing_output_path(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["dedup", "never read", str(tmp_path)])
    assert "already exists" in capsys.readouterr().err
