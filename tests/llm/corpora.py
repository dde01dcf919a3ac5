"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.frames import create_local_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "blocks component_id digest fingerprint host ids json keep_id kept n_words row rule salt shard "
    "spans text_hash token tokens words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two  THREE",
    "İSTANBUL Straße ÉCOLE ΟΔΟΣ ǅ ﬁn e\u0301 <\u0338",
    "no\u00a0break\u2003 space\u2028 and\u0085 more\u3000 \x1c kinds \u00a0",
    "😀 emoji 👩\u200d👩\u200d👧 and 漢字かな交じり文、句読点。",
    "it's we'll !'s 'l ''ll 'S 12345 1,5 a.b,c;d!?",
    "<|endoftext|> is <|startoftext|> plain text",
    "nul\x00byte \n\n\n  trailing   \n",
    "x" * 3000,
]


def generate_text(
    seed: int, n_words: int, vocab_size: int = 5000, topic: str = ""
) -> str:
    """Generate lines of synthetic words. Different topics have disjoint vocabularies."""
    rng = random.Random(seed)

    def generate_word() -> str:
        digits = str(rng.randrange(vocab_size))
        return topic + "".join(
            "ba de fi go hu ka le mi no ru".split()[int(d)] for d in digits
        )

    return "".join(
        generate_word() + ("\n" if i % 12 == 11 else " ") for i in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with extra columns to test for name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def make_edge_case_rows(long_text_words: int = 20_000) -> list[tuple]:
    """Build rows with edge-case texts, one very long text, two duplicates and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(0, long_text_words)], start=-2)
    )
    return [*rows, rows[4], rows[-1], (None, "a text without an id")]


def normalize_document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Drop null IDs and replace null texts with empty strings, as most operators do, then sort."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` has a node that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
