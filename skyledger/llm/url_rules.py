"""URL filtering with a short curated list and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets in blocked URLs. Those with enough support and confidence
become rules, following Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining"
(KDD 1998). An inverted index keyed on each rule's rarest token limits each URL to a few candidate
rules. Everything runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.frames import union_all
from skyledger.llm.columns import ascii_lower
from skyledger.llm.skew import salted_join
from skyledger.llm.urls import extract_host, extract_path, extract_query
from skyledger.workspace import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
BROADCAST_THRESHOLD_BYTES = 32 << 20


@dataclass(frozen=True)
class CuratedRule:
    """An allow or block rule for a host and its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has up to `max_tokens` tokens. It must match at least `min_urls` blocked URLs and a
    `min_support` fraction of all blocked URLs, and at least a `min_confidence` fraction of the
    labelled URLs it matches must be blocked. FP-growth enumerates every subset of a frequent
    basket, so URLs with more than `basket_tokens` frequent tokens are mined level-wise instead.
    That cutoff never affects the resulting rules.
    """

    min_support: float = 0.002
    min_urls: int = 8
    min_confidence: float = 0.8
    max_tokens: int = 3
    basket_tokens: int = 12


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase words, prefixed by component: `host:shop`, `path:cart`."""

    def tokenize_part(part: str, text: Column) -> Column:
        words = F.regexp_extract_all(ascii_lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": extract_query(url),
    }
    return F.array_distinct(
        F.concat(*(tokenize_part(part, text) for part, text in parts.items()))
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows of `url` and boolean `blocked`.

    Each rule has `tokens` (rarest first), `support` (the number of blocked URLs it matches) and
    `confidence`. A rule is pruned if its tokens are a superset of another rule's, or if its
    confidence depends on URLs already covered by higher-ranked rules. Input rows are deduplicated
    and rows with nulls are dropped. The result is empty if there are no blocked URLs.
    """
    examples = materialize_to_parquet(
        labelled_urls.select("url", "blocked")
        .dropna()
        .distinct()
        .withColumn("tokens", tokenize_url(F.col("url"))),
        "url-examples",
    )
    n_blocked = examples.where("blocked").count()
    min_urls = max(config.min_urls, math.ceil(config.min_support * n_blocked), 1)
    candidates = materialize_to_parquet(
        _find_frequent_itemsets(examples, min_urls, config), "url-itemsets"
    )
    confident_rules = materialize_to_parquet(
        _join_matching_rules(examples, candidates)
        .groupBy(F.col("rule.tokens").alias("tokens"))
        .agg(
            F.count_if("blocked").alias("support"),
            (F.count_if("blocked") / F.count("*")).alias("confidence"),
        )
        .where(
            (F.col("support") >= min_urls)
            & (F.col("confidence") >= config.min_confidence)
        ),
        "url-rules",
    )
    redundant_rules = _join_matching_rules(confident_rules, confident_rules).where(
        "size(rule.tokens) < size(tokens)"
    )
    minimal_rules = materialize_to_parquet(
        confident_rules.join(redundant_rules.select("tokens"), "tokens", "anti"),
        "url-rules",
    )
    return materialize_to_parquet(
        _prune_by_coverage(minimal_rules, examples, config), "url-rules"
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    curated_rules: Sequence[CuratedRule] = (),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Classify each row of `page_id` and `url` as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `mined_rule` for every input row.
    The longest matching curated rule takes precedence and is named in `rule`, with ties broken by
    list order. Otherwise a page is blocked if a rule from `mine_rules` matches, and `mined_rule`
    names the highest-confidence match. A null or malformed URL matches no rule and is allowed.
    """
    url = F.col("url")
    page_urls = pages.select("page_id", "url")
    rule_name = F.array_join(F.sort_array("rule.tokens"), " & ").alias("name")
    mined_matches = (
        _join_matching_rules(
            page_urls.withColumn("tokens", tokenize_url(url)),
            mined_rules,
            broadcast_bytes,
        )
        .groupBy(F.struct("page_id", "url").alias("page"))
        .agg(
            F.max(F.struct("rule.confidence", "rule.support", rule_name))["name"].alias(
                "mined_rule"
            )
        )
    )
    pages_with_rules = (
        page_urls.withColumn("page", F.struct("page_id", "url"))
        .join(mined_matches, "page", "left")
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn(
            "listed", find_longest_match(curated_rules, F.col("host"), F.col("path"))
        )
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    verdict = F.coalesce("listed.verdict", mined_verdict).alias("verdict")
    return pages_with_rules.select(
        "page_id", "host", "path", "listed.rule", verdict, "mined_rule"
    )


def find_longest_match(
    curated_rules: Sequence[CuratedRule], host: Column, path: Column
) -> Column:
    """Return the `rule` and `verdict` of the longest matching curated rule, or null if none."""
    longest_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule:string,verdict:string>")
    )
    for rule in sorted(curated_rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        longest_match = longest_match.when(is_match, result)
    return longest_match


def _find_frequent_itemsets(
    examples: DataFrame, min_urls: int, config: MiningConfig
) -> DataFrame:
    """Find candidate itemsets (`tokens`, rarest first) in at least `min_urls` blocked URLs."""
    occurrences = examples.select("url", "blocked", F.explode("tokens").alias("token"))
    frequent_tokens = (
        occurrences.groupBy("token")
        .agg(F.count("*").alias("n_urls"), F.count_if("blocked").alias("n_blocked"))
        .where(F.col("n_blocked") >= min_urls)
    )
    # Prefix each token with its zero-padded count so that the rarest item sorts first.
    item = F.format_string("%019d %s", "n_urls", "token").alias("item")
    baskets = materialize_to_parquet(
        salted_join(occurrences, frequent_tokens, ["token"], spread_by="url")
        .groupBy("url", "blocked")
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .select(
            "items",
            "blocked",
            (F.size("items") > config.basket_tokens).alias("is_long"),
        ),
        "url-baskets",
    )
    short_baskets = baskets.where("blocked AND NOT is_long")
    n_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_support = (min_urls - 0.5) / max(short_baskets.count(), min_urls)
    frequent_itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=n_partitions)
        .fit(short_baskets)
        .freqItemsets
    )
    # An itemset absent from long baskets has all its support in the short ones, so none is missed.
    itemsets = [
        frequent_itemsets.where(F.size("items") <= config.max_tokens).select("items")
    ]
    if not baskets.where("blocked AND is_long").isEmpty():
        itemsets += _mine_long_basket_itemsets(baskets, min_urls, config)
    tokens = F.transform(
        F.sort_array("items"), lambda item: F.substring_index(item, " ", -1)
    )
    return union_all(itemsets).select(tokens.alias("tokens")).distinct()


def _mine_long_basket_itemsets(
    baskets: DataFrame, min_urls: int, config: MiningConfig
) -> Iterator[DataFrame]:
    """Yield, by size, the itemsets in at least `min_urls` blocked baskets, including a long one.

    Each level extends the previous level's itemsets with a later item from the same basket. An
    itemset is pruned if a proper subset already meets `min_confidence`, or if the added item does
    not reduce the number of matching URLs, since it could only produce a redundant rule.
    """
    basket_counts = materialize_to_parquet(
        baskets.groupBy(F.col("items").alias("tokens"), "blocked", "is_long").count(),
        "url-baskets",
    )
    empty_prefix = F.struct(F.array(), F.lit(None)).cast(
        "struct<tokens:array<string>,n_urls:long>"
    )
    prefixes = basket_counts.withColumn("rule", empty_prefix)
    last_item = F.coalesce(F.array_max("rule.tokens"), F.lit(""))
    for size in range(1, config.max_tokens + 1):
        itemsets = materialize_to_parquet(
            prefixes.withColumn(
                "item", F.explode(F.filter("tokens", lambda item: item > last_item))
            )
            .groupBy(F.array_append("rule.tokens", F.col("item")).alias("items"))
            .agg(
                F.sum("count").alias("n_urls"),
                F.sum(F.when(F.col("blocked"), F.col("count"))).alias("support"),
                F.max("rule.n_urls").alias("stem_urls"),
                F.bool_or(F.col("blocked") & F.col("is_long")).alias("in_long"),
            )
            .where(F.col("in_long") & (F.col("support") >= min_urls))
            .where("n_urls IS DISTINCT FROM stem_urls"),
            "url-itemsets",
        )
        yield itemsets.select("items")
        low_confidence = itemsets.where(
            F.col("support") / F.col("n_urls") < config.min_confidence
        )
        if size == config.max_tokens or low_confidence.isEmpty():
            return
        prefixes = _join_matching_rules(
            basket_counts,
            low_confidence.select(F.col("items").alias("tokens"), "n_urls"),
        )


def _prune_by_coverage(
    rules: DataFrame, examples: DataFrame, config: MiningConfig
) -> DataFrame:
    """Keep rules that are the top match for some examples and meet `min_confidence` on those."""
    top_rule = F.max(F.struct("rule.confidence", "rule.support", "rule.tokens"))[
        "tokens"
    ]
    retained_rules = (
        _join_matching_rules(examples, rules)
        .groupBy("url", "blocked")
        .agg(top_rule.alias("tokens"))
        .groupBy("tokens")
        .agg((F.count_if("blocked") / F.count("*")).alias("own_confidence"))
        .where(F.col("own_confidence") >= config.min_confidence)
    )
    return rules.join(retained_rules, "tokens", "left_semi")


def _join_matching_rules(
    df: DataFrame, rules: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Join each row to every `rule` whose tokens are a subset of the row's `tokens`."""
    inverted_index = rules.groupBy(F.col("tokens")[0].alias("token")).agg(
        F.collect_list(F.struct("*")).alias("postings")
    )
    probes = df.withColumn("row_hash", F.xxhash64(*df.columns))
    probes = probes.withColumn("token", F.explode_outer("tokens"))
    rule_bytes = (
        2 * F.octet_length(F.array_join("tokens", "")) + 16 * F.size("tokens") + 96
    )
    if (rules.agg(F.sum(rule_bytes)).first()[0] or 0) <= broadcast_bytes:
        candidates = probes.join(F.broadcast(inverted_index), "token")
    else:
        candidates = salted_join(
            probes, inverted_index, ["token"], spread_by="row_hash"
        )
    matching_rules = F.filter(
        "postings", lambda r: F.size(F.array_except(r["tokens"], "tokens")) == 0
    )
    return candidates.select(*df.columns, F.explode(matching_rules).alias("rule"))
