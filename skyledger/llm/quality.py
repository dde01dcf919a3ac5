"""Quality rules, evaluated as a short-circuit cascade of column expressions.

Each rule's cost and selectivity are measured on a sample. The rules are then chained in one CASE
expression, most rejections per nanosecond first, so a rejected document skips the remaining rules.
Rule order affects only the cost and the reported rule, never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.frames import with_pushdown_barrier
from skyledger.llm.columns import let, null_to_empty

SAMPLE_ROWS = 2000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NGRAM_SIZE = 3


class TextMetrics:
    """Text metrics as column expressions, evaluated only when a rule needs them.

    `precomputed` supplies metrics that are already available, such as columns added for a report.
    """

    def __init__(self, text: Column, words: Column, **precomputed: Column) -> None:
        self.text = text
        self.words = words
        self._known = precomputed

    def __getitem__(self, name: str) -> Column:
        return (
            self._known[name]
            if name in self._known
            else METRICS[name](self).cast("long")
        )

    def matches(self, pattern: str) -> Column:
        """Count the matches of a regular expression."""
        return F.regexp_count(self.text, F.lit(pattern)).cast("long")

    @property
    def lines(self) -> Column:
        """The lines that contain at least one word."""
        return F.filter(
            F.split(self.text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )


def _filter_repeated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Items must sort by their key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_duplicates)


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as longs, with the hash in the high bits and the position in the low
    bits. Only the few that share a hash are compared as text, so the count is exact and O(n log n).
    """

    def pack_ngram_key(word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, _NGRAM_SIZE))
        return F.shiftleft(F.hash(word, *next_words).cast("long"), 32).bitwiseOR(start)

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    )
    candidates = _filter_repeated_keys(
        F.transform(start_words, pack_ngram_key), lambda k: F.shiftright(k, 32)
    )
    repeated = _filter_repeated_keys(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
    )
    positions = F.transform(
        repeated,
        lambda ngram: F.array(*(ngram["start"] + i for i in range(_NGRAM_SIZE))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


METRICS: dict[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda m: F.size(m.words),
    "word_chars": lambda m: F.length(F.array_join(m.words, "")),
    "n_symbols": lambda m: m.matches("[#*$%&|<>]"),
    "n_lines": lambda m: F.size(m.lines),
    "n_dup_lines": lambda m: let(
        m.lines, lambda x: F.size(x) - F.size(F.array_distinct(x))
    ),
    "n_repeat_words": lambda m: _count_words_in_repeated_ngrams(m.words),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. A predicate that evaluates to null does not reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = QualityRule("repetitive", lambda m: 2 * m["n_repeat_words"] > m["n_words"])
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
    QualityRule("shouting", lambda m: 2 * m.matches(r"\p{Lu}{2,}") > m["n_words"]),
    QualityRule("numbers", lambda m: 2 * m.matches("[0-9]") > m["word_chars"]),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean time per sampled text and rejection rate on texts that pass earlier rules."""

    rule: QualityRule
    nanoseconds: float
    rejection_rate: float


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Choose the rule evaluation order by profiling about `sample_rows` random documents.

    Greedily pick the rule with the highest rejection rate per unit cost on the texts that pass all
    earlier rules, so redundant rules run later. Ties go to the cheaper rule.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    outcomes = _profile_rules(documents.sample(fraction, seed=0), rules).collect()
    n_sampled = max(sum(outcome.n for outcome in outcomes), 1)
    pending_costs = {
        i: max(sum(outcome.nanoseconds[i] for outcome in outcomes) / n_sampled, 1.0)
        for i in range(len(rules))
    }
    cascade = []
    while pending_costs:
        n_remaining = max(sum(outcome.n for outcome in outcomes), 1)
        rates = {
            i: sum(o.n for o in outcomes if o.verdicts[i]) / n_remaining
            for i in pending_costs
        }
        best = max(
            pending_costs,
            key=lambda i: (rates[i] / pending_costs[i], -pending_costs[i]),
        )
        cascade.append(RuleEstimate(rules[best], pending_costs.pop(best), rates[best]))
        outcomes = [outcome for outcome in outcomes if not outcome.verdicts[best]]
    return cascade


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return `doc_id`, the `METRICS` named in `report`, `kept` and `rejected_by` for each row.

    `rejected_by` is the first failed rule in the cascade; if several fail, it depends on profiled
    timings. Words are split on ASCII whitespace. Each row is evaluated on its text alone, including
    duplicate rows and rows with a null id. Null or empty text has no words.
    """
    cascade = plan_cascade(documents, rules, sample_rows)
    text, words = F.col("text"), F.col("words")
    with_metrics = (
        documents.select("doc_id", null_to_empty("text"))
        .withColumn("words", _split_words(text))
        .withColumns({name: TextMetrics(text, words)[name] for name in report})
    )
    reason = _first_failed_rule(
        cascade, TextMetrics(text, words, **{n: F.col(n) for n in report})
    )
    results = with_metrics.select("doc_id", *report, reason.alias("rejected_by"))
    return results.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged and without a shuffle."""
    cascade = plan_cascade(documents, rules, sample_rows)
    text = null_to_empty("text")
    reason = let(
        _split_words(text),
        lambda words: _first_failed_rule(cascade, TextMetrics(text, words)),
    )
    return documents.where(reason.isNull())


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _first_failed_rule(cascade: Sequence[RuleEstimate], metrics: TextMetrics) -> Column:
    reason = F.when(F.lit(False), F.lit(""))
    for estimate in cascade:
        reason = reason.when(estimate.rule.rejects(metrics), estimate.rule.name)
    return reason


def _profile_rules(sample: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return the row count `n` and each rule's total `nanoseconds`, grouped by `verdicts`.

    The JVM clock is read between rules, so a single job times them all without scheduling noise.
    """
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    metrics = TextMetrics(F.col("text"), F.col("words"))
    trace_exprs = [nano_time]
    for rule in rules:
        trace_exprs += [F.when(rule.rejects(metrics), 1).otherwise(0), nano_time]
    texts = sample.select(null_to_empty("text")).withColumn(
        "words", _split_words(F.col("text"))
    )
    trace = F.col("trace")
    result_indices = range(1, len(trace_exprs), 2)
    return (
        with_pushdown_barrier(texts, "trace", F.array(*trace_exprs))
        .groupBy(F.array(*(trace[i] for i in result_indices)).alias("verdicts"))
        .agg(
            F.count("*").alias("n"),
            F.array(
                *(F.sum(trace[i + 1] - trace[i - 1]) for i in result_indices)
            ).alias("nanoseconds"),
        )
    )
