"""Detect and mask PII using bootstrapped contextual extraction.

Based on Agichtein and Gravano, "Snowball" (2000). The seeds are validated email addresses, IP
addresses, card and phone numbers and credentials. Every identifier-like token in the corpus is an
instance, linked to the lexical patterns it occurs in. Generic patterns, such as "the ...", are not
predictive and are filtered out. A remaining pattern is trusted if most of its instances are known;
its other instances then become known and support further patterns. Detection scans the texts twice
and never shuffles them; the iterations operate only on the pattern-instance graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import pii_mentions
from skyledger.llm.batches import flat_map_rows
from skyledger.llm.columns import select_texts
from skyledger.llm.pii_mentions import DISCOVERED_KIND
from skyledger.llm.pii_wording import with_pattern_counts
from skyledger.llm.row_keys import ROW_KEY, to_keyed_rows, text_hash
from skyledger.llm.skew import salted_join
from skyledger.workspace import materialize_to_parquet

PII_KINDS = (
    *(recogniser.kind for recogniser in pii_mentions.RECOGNISERS),
    DISCOVERED_KIND,
)

_MENTIONS_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, kind string, instance string, "
    "patterns array<string>"
)
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the iteration limit for bootstrapping.

    A pattern needs `min_support` distinct known instances. Its confidence is
    `sum(instance scores) / (instance count + 1)`. Seeds score 1, and a discovered instance takes
    the confidence of the best pattern that found it, so scores decay with each iteration.
    Bootstrapping stops when an iteration discovers nothing, or after `max_steps` if set.

    A pattern's selectivity is `n / (n + other uses of its context in the corpus)`, where `n` is its
    distinct instance count. Patterns below `min_selectivity` are never trusted.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    max_steps: int | None = None
    min_selectivity: float = 0.02


def find_pii(
    documents_df: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, and `start` and `end` in code points).

    Spans are sorted by `PII_KINDS`, then by start; recognised spans of different kinds may overlap.
    A card or phone number that runs into an adjacent number is reported as an `identifier`.
    `seeds` may supply additional known identifiers in a `value` column. Instances are
    case-insensitive and deduplicated for counting; every occurrence of a known one is reported.
    Null or empty texts have no spans, and duplicate rows get identical spans.
    """
    mentions_df = _extract_mentions(documents_df)
    row_keys_df = mentions_df.where("start IS NULL").select(*ROW_KEY)
    joined_df = row_keys_df.join(
        _find_spans_by_text(documents_df, mentions_df, seeds, settings), ROW_KEY, "left"
    )
    return joined_df.select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def mask_pii(
    documents_df: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`, merging overlapping spans.

    Null texts and texts without PII are unchanged.
    """

    @F.pandas_udf("string")
    def mask_texts(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [t and _mask_spans(t, text_spans) for t, text_spans in zip(texts, spans)],
            dtype=object,
        )

    spans_df = _find_spans_by_text(
        documents_df, _extract_mentions(documents_df), seeds, settings
    )
    # Only texts that have spans are sent to the Python UDF.
    masked_text = mask_texts(
        F.when(F.col("spans").isNotNull(), F.make_valid_utf8("row.text")), "spans"
    )
    return (
        to_keyed_rows(documents_df)
        .join(spans_df, ROW_KEY, "left")
        .select(
            F.col("row")
            .withField("text", F.coalesce(masked_text, "row.text"))
            .alias("row")
        )
        .select("row.*")
    )


def bootstrap_instances(
    graph_df: DataFrame, seeds: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each known `instance`, its `score` and the `pattern` that found it (null for seeds).

    `graph_df` must have distinct (`pattern`, `instance`) rows, and `seeds` distinct instances.
    """
    scored_seeds_df = seeds.selectExpr(
        "instance", "1D AS score", "string(NULL) AS pattern"
    )
    known_df = materialize_to_parquet(scored_seeds_df, "known")
    for _ in count() if settings.max_steps is None else range(settings.max_steps):
        scores_df = known_df.select("instance", "score")
        edges_df = materialize_to_parquet(
            salted_join(graph_df, scores_df, ["instance"], "pattern", "left"), "edges"
        )
        trusted_df = (
            edges_df.groupBy("pattern")
            .agg(
                F.count("score").alias("support"),
                (F.sum("score") / (F.count("*") + 1)).alias("confidence"),
            )
            .where(F.col("support") >= settings.min_support)
            .where(F.round("confidence", 9) >= settings.min_confidence)
        )
        discovered_df = materialize_to_parquet(
            salted_join(
                edges_df.where("score IS NULL"), trusted_df, ["pattern"], "instance"
            )
            .groupBy("instance")
            .agg(
                F.max(F.struct(F.col("confidence").alias("score"), "pattern")).alias(
                    "best"
                )
            )
            .select("instance", "best.*"),
            "known",
        )
        if discovered_df.isEmpty():
            break
        known_df = known_df.unionByName(discovered_df)
    return known_df


def _extract_mentions(documents_df: DataFrame) -> DataFrame:
    """Return one row per mention, plus one sentinel row with a null `start` per document."""
    texts_df = select_texts(documents_df).select("*", text_hash())
    return materialize_to_parquet(
        flat_map_rows(texts_df, _iter_mention_rows, _MENTIONS_SCHEMA), "mentions"
    )


def _build_candidate_graph(
    documents_df: DataFrame, mentions_df: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return distinct (`pattern`, `instance`) edges for frequent, selective enough patterns."""
    matches_df = mentions_df.select(F.explode("patterns").alias("pattern"), "instance")
    edges_df = materialize_to_parquet(
        matches_df.groupBy("pattern", "instance").count(), "graph"
    )
    n_instances = F.col("n_instances")
    supported_df = (
        edges_df.groupBy("pattern")
        .agg(F.count("*").alias("n_instances"), F.sum("count").alias("n_mentions"))
        .where(n_instances >= settings.min_support)
    )
    other_uses = F.greatest(F.col("n_uses") - F.col("n_mentions"), F.lit(0))
    selective_df = with_pattern_counts(supported_df, select_texts(documents_df)).where(
        n_instances >= settings.min_selectivity * (n_instances + other_uses)
    )
    graph_df = salted_join(
        edges_df, selective_df.select("pattern"), ["pattern"], spread_by="instance"
    )
    return materialize_to_parquet(graph_df.select("pattern", "instance"), "graph")


def _find_spans_by_text(
    documents_df: DataFrame,
    mentions_df: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapConfig,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `spans` for texts with at least one PII span."""
    mentions_df = mentions_df.where("start IS NOT NULL")
    recognised_df = mentions_df.where("kind IS NOT NULL")
    candidates_df = mentions_df.where("kind IS NULL")
    all_seeds_df = recognised_df.select("instance")
    if seeds is not None:
        all_seeds_df = all_seeds_df.union(seeds.select(F.lower("value")).dropna())
    known_df = bootstrap_instances(
        _build_candidate_graph(documents_df, mentions_df, settings),
        all_seeds_df.distinct(),
        settings,
    )
    discovered_df = salted_join(
        candidates_df, known_df.select("instance"), ["instance"], "doc_id"
    )

    kind_order = F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_set(F.struct(kind_order.alias("order"), "kind", "start", "end"))
    )
    return (
        recognised_df.unionByName(
            discovered_df.withColumn("kind", F.lit(DISCOVERED_KIND))
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("order")).alias(
                "spans"
            )
        )
    )


def _iter_mention_rows(doc_id: int, text: str, text_hash: int) -> Iterator[tuple]:
    yield doc_id, text_hash, *[None] * 5
    for mention in pii_mentions.find_mentions(text):
        instance = text[mention.start : mention.end].lower()
        yield doc_id, text_hash, *mention, instance, pii_mentions.extract_context_patterns(
            text, mention
        )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]
