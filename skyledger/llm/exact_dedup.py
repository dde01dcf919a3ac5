"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition sorts its digests into runs. In round k of the binomial tree merge, a partition
whose id has bit k set sends its runs to the partition with that bit cleared. Several rounds share
one shuffle, so the receiver performs a multiway merge. Each merge keeps one entry per text, with
the smallest id and the duplicate count, so even a text that makes up a third of the corpus causes
no skew.

Digests are hashed into buckets (the `lane` column), each with its own merge tree. Run length is
bounded by bucket size, and the last round is as parallel as the first. The merge shuffles no text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import ascii_lower, let, select_texts
from skyledger.llm.row_keys import ROW_KEY, to_keyed_rows, text_hash
from skyledger.llm.skew import salted_join
from skyledger.workspace import materialize_to_parquet

# Entries are merged only if the digest, byte length and an independent second hash all match.
_DEDUP_KEY = ["digest", "n_bytes", "witness"]


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, length and secondary hash."""


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep_largest_id: bool = False,
    compare_texts: bool = True,
    digest: Callable[[Column], Column] = sha256,
    rounds_per_shuffle: int = 2,
    run_entries: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and normalised text `digest`.

    Each duplicate group keeps its smallest id, or its largest with `keep_largest_id`. Null and
    empty texts are treated as equal. Repeated rows are each counted and get the same result. Two
    hash columns are also returned: `text_hash` distinguishes rows that share an id, and `witness`
    distinguishes texts that share a digest.

    `compare_texts` adds a final byte-for-byte check of every group, which raises
    `DigestCollisionError` to prevent data loss; it is the only step that shuffles text.
    `run_entries` is the mean length of a fully merged run.
    """
    if rounds_per_shuffle < 1 or run_entries < 1:
        raise ValueError("rounds_per_shuffle and run_entries must be positive")
    # Bitwise NOT reverses the order of ids and, unlike negation, can't overflow.
    sort_key = F.bitwise_not if keep_largest_id else F.col
    texts = select_texts(documents)
    digests = materialize_to_parquet(
        texts.select(
            "doc_id", text_hash(), normalise(F.col("text")).alias("text")
        ).select(
            "doc_id",
            "text_hash",
            digest(F.col("text")).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.xxhash64("text").alias("witness"),
            F.spark_partition_id().alias("holder"),
        ),
        "digests",
    )
    entries = digests.withColumn("identifier", sort_key("doc_id"))
    groups = _tree_merge(entries, rounds_per_shuffle, run_entries).select(
        *_DEDUP_KEY,
        sort_key("identifier").alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    dedup_results = salted_join(digests, groups, _DEDUP_KEY, spread_by="doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "digest",
        "text_hash",
        "witness",
    )
    if compare_texts:
        dedup_results = materialize_to_parquet(dedup_results, "copies")
        _require_equal_texts(dedup_results, texts, normalise)
    return dedup_results


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    compare_texts: bool = True,
    **options,
) -> DataFrame:
    """Keep one row per text, as selected by `find_exact_duplicates` with the same options.

    If several duplicates share the retained id, a hash breaks the tie. Rows with a null id are
    dropped.

    All rows are shuffled once to join with the deduplication results. Only rows in duplicate groups
    are then compared, and the job fails if any text differs from that of the retained row.
    """
    dedup_results = find_exact_duplicates(
        documents, normalise, compare_texts=False, **options
    )
    joined_df = to_keyed_rows(documents).join(
        materialize_to_parquet(dedup_results.distinct(), "copies"), ROW_KEY
    )
    text = normalise(F.coalesce("row.text", F.lit(""))) if compare_texts else F.lit("")
    collision_message = F.format_string(
        "Document %d shares its digest with a different text", "keep_id"
    )
    retained_row = F.min_by(
        F.when(F.col("kept"), F.col("row")), F.struct(~F.col("kept"), "text_hash")
    )
    deduplicated_df = (
        joined_df.where("group_size > 1")
        .groupBy("keep_id", "digest", "witness", text.alias("text"))
        .agg(retained_row.alias("row"))
        .select(F.coalesce("row", F.raise_error(collision_message)).alias("row"))
    )
    return (
        joined_df.where("group_size = 1")
        .select("row")
        .union(deduplicated_df)
        .select("row.*")
    )


def _tree_merge(
    entries: DataFrame, rounds_per_shuffle: int, run_entries: int
) -> DataFrame:
    """Return one row per dedup key, with its minimum `identifier` and row count (`copies`)."""
    n_rows, max_partition_id = entries.agg(F.count("*"), F.max("holder")).first()
    bucket = F.pmod(F.xxhash64("digest"), F.lit(n_rows // run_entries + 1))
    entry = F.struct(F.struct(*_DEDUP_KEY).alias("identity"), "identifier", "copies")
    runs = (
        entries.groupBy("holder", *_DEDUP_KEY)
        .agg(F.min("identifier").alias("identifier"), F.count("*").alias("copies"))
        .groupBy(bucket.alias("lane"), "holder")
        .agg(F.sort_array(F.collect_list(entry)).alias("run"))
    )
    n_rounds = (max_partition_id or 1).bit_length()
    for rounds_done in range(0, n_rounds, rounds_per_shuffle):
        target_partition = F.col("holder").bitwiseAND(
            -1 << (rounds_done + rounds_per_shuffle)
        )
        runs = runs.groupBy("lane", target_partition.alias("holder")).agg(
            _merge_sorted_runs(F.collect_list("run")).alias("run")
        )
    return runs.select(F.inline_outer("run")).select(
        "identity.*", "identifier", "copies"
    )


def _merge_sorted_runs(runs: Column) -> Column:
    """Merge sorted runs, keeping the first entry per dedup key and summing its `copies`.

    Spark sorts structs with a natural merge sort, which detects existing runs and only merges them.
    """

    def deduplicate(entries: Column) -> Column:
        def is_group_boundary(i: Column) -> Column:
            return ~F.get(entries, i)["identity"].eqNullSafe(
                F.get(entries, i - 1)["identity"]
            )

        def merge_group(start: Column, end: Column) -> Column:
            total_copies = F.aggregate(
                F.sequence(start, end - 1),
                F.lit(0).cast("long"),
                lambda acc, i: acc + entries[i]["copies"],
            )
            return entries[start].withField("copies", total_copies)

        def merge_groups(bounds: Column) -> Column:
            n_groups = F.size(bounds) - 1
            return F.zip_with(
                F.slice(bounds, 1, n_groups), F.slice(bounds, 2, n_groups), merge_group
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(entries)), is_group_boundary),
            merge_groups,
        )

    return let(F.sort_array(F.flatten(runs)), deduplicate)


def _require_equal_texts(
    dedup_results: DataFrame, texts: DataFrame, normalise: Callable[[Column], Column]
) -> None:
    duplicates = (
        dedup_results.where("group_size > 1")
        .select("doc_id", "keep_id", "witness")
        .distinct()
    )
    colliding_id = (
        duplicates.join(texts, "doc_id")
        .select("keep_id", "witness", normalise(F.col("text")).alias("text"))
        .distinct()
        .groupBy("keep_id", "witness")
        # A non-unique doc_id joins to several texts; count only those that belong to this group.
        .agg(F.count_if(F.xxhash64("text") == F.col("witness")).alias("n_texts"))
        .agg(F.min(F.when(F.col("n_texts") > 1, F.col("keep_id"))))
        .first()[0]
    )
    if colliding_id is not None:
        raise DigestCollisionError(
            f"Document {colliding_id} shares its digest with a different text"
        )
