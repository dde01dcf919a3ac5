"""Run one step of corpus preparation on a table, and write its result to a new folder."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import (
    byte_bpe,
    chat,
    exact_dedup,
    packing,
    pii,
    quality,
    simhash,
    site_templates,
    token_files,
    url_rules,
)
from skyledger.session import build_session
from skyledger.sources.filesystem import exists

# A step returns a DataFrame to write as Parquet, or None if it writes its own output.
Step = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the step selected by `argv`, failing fast if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    if exists(spark, args.output):
        parser.exit(2, f"{parser.prog}: {args.output} already exists\n")
    result = args.step(_read(spark, args.input, args), args)
    if result is not None:
        result.write.parquet(args.output)


def _judge_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Allow or block each page's URL, by rules mined from labelled URLs."""
    labelled_urls = _read(pages.sparkSession, args.labelled, args)
    return url_rules.classify_urls(pages, url_rules.mine_rules(labelled_urls))


def _extract(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn pages into documents: the main text of each, with its page_id as doc_id."""
    return site_templates.extract_main_text(pages).selectExpr(
        "page_id AS doc_id", "url", "text"
    )


def _filter(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    rules = [rule for rule in quality.DEFAULT_RULES if rule.name not in args.skip]
    return quality.drop_low_quality(documents, rules)


def _dedup(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Of texts that are equal but for the case of A to Z, keep the one with the smallest id."""
    return exact_dedup.drop_exact_duplicates(documents)


def _near_dedup(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Of documents whose fingerprints are linked, keep the one with the smallest id."""
    return simhash.drop_near_duplicates(
        documents, args.shingle_words, args.max_distance
    )


def _mask(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace personal data by tags."""
    seeds = _read(documents.sparkSession, args.seeds, args) if args.seeds else None
    return pii.mask_pii(documents, seeds)


def _encode(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List each document's byte-level BPE ids."""
    return byte_bpe.encode(documents, args.ranks)


def _pack(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Pack related documents into training sequences, one per row."""
    segments = packing.pack_by_retrieval(
        documents, args.tokenizer, args.end_id, args.length
    )
    return packing.assemble_sequences(segments)


def _token_files(documents: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents' ids, in order of doc_id, as Arrow files that a trainer can map."""
    token_files.write_token_files(
        documents, args.output, args.tokenizer, args.end_id, args.length
    )


def _chats(log: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Format conversations as canonical JSON, with their tool calls linked and checked."""
    schemas = json.loads(args.schemas.read_text("utf-8")) if args.schemas else {}
    return chat.format_conversations(log, schemas)


def _read(spark: SparkSession, path: str, args: argparse.Namespace) -> DataFrame:
    """Read a table, failing on malformed JSON, which would otherwise produce all-null rows."""
    return spark.read.load(path, args.format, mode="FAILFAST")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="step")

    def add_step(name: str, func: Step, columns: str = "doc_id and text") -> Callable:
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(step=func)
        subparser.add_argument("input", help=f"a table with {columns}")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        subparser.add_argument(
            "--format",
            choices=("parquet", "json"),
            default="parquet",
            help="of the tables read",
        )
        return subparser.add_argument

    add_option = add_step("judge-urls", _judge_urls, "page_id and url")
    add_option("--labelled", required=True, help="a table with url and boolean blocked")
    add_step("extract", _extract, "page_id, url and html")
    add_option = add_step("filter", _filter)
    rule_names = [rule.name for rule in quality.DEFAULT_RULES]
    add_option(
        "--skip",
        action="append",
        default=[],
        choices=rule_names,
        help="a rule to leave out",
    )
    add_step("dedup", _dedup)
    add_option = add_step("near-dedup", _near_dedup)
    add_option("--shingle-words", type=int, default=4, help="words per shingle")
    add_option(
        "--max-distance", type=int, default=4, help="differing bits that still link"
    )
    add_option = add_step("mask", _mask)
    add_option("--seeds", help="a table with known identifiers in a column value")
    add_option = add_step("encode", _encode)
    add_option("--ranks", required=True, help="a tiktoken rank file")
    for add_option in (add_step("pack", _pack), add_step("token-files", _token_files)):
        add_option("--tokenizer", required=True, help="a tokenizers JSON file")
        add_option(
            "--end-id", type=int, required=True, help="the id that ends every document"
        )
        add_option("--length", type=int, default=4096, help="ids per sequence")
    add_option = add_step("chats", _chats, "conv_id, turn, role and text")
    add_option(
        "--schemas",
        type=Path,
        help="a JSON object with each tool's schema under its name",
    )
    return parser
