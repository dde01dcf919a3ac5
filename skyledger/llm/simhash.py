"""Near-duplicate detection with SimHash fingerprints and sharded vantage-point trees.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002). Fingerprints
are deduplicated first. The top levels of the tree, built from a bounded sample, assign each
fingerprint to a shard and replicate it to any shards whose boundary it overlaps (flagged `guests`).
Each shard indexes its local fingerprints in a subtree and queries it with both local and replicated
ones. The sample, a few fingerprints per shard and at most about `MAX_SAMPLE`, affects only shard
balance: every matching pair is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm import vantage_tree
from skyledger.llm.batches import Batches, flat_map_rows, map_batches, rows_in
from skyledger.llm.columns import select_texts
from skyledger.llm.row_keys import ROW_KEY, select_rows_by_key, text_hash
from skyledger.llm.skew import salted_join
from skyledger.llm.vantage_tree import Probes
from skyledger.operators.components import find_component_roots
from skyledger.workspace import materialize_to_parquet

MAX_SAMPLE = 1 << 20
SHARD_SIZE = 1 << 18

_SEED = 42
_LEAF_SIZE = 128
_MIN_SHARDS, _SAMPLE_PER_SHARD = 12, 16
_SHINGLE_BLOCK = 1 << 15
_PROBE_BLOCK = 1 << 18
_LINK_BLOCK = 1 << 19
_PACKED_PROBE = np.dtype([("bits", "<u8"), ("spent", "i1")])


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes. Text with fewer than `shingle_words` words
    forms a single shingle; text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id`, `text_hash` and `fingerprint` for each row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return flat_map_rows(
        select_texts(documents).select(
            "doc_id", text_hash(), F.col("text").cast("binary")
        ),
        lambda doc_id, digest, text: [
            (doc_id, digest, compute_fingerprint(text, shingle_words))
        ],
        "doc_id long, text_hash long, fingerprint long",
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 4, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each pair (`one`, `other`) of distinct fingerprints within `max_distance` bits once."""
    distinct_fingerprints = materialize_to_parquet(
        fingerprints.select("fingerprint").dropna().distinct(), "fingerprints"
    )
    return _search_pairs(
        distinct_fingerprints, max_distance, shard_size, condense=lambda pairs: pairs
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Texts with no words have
    fingerprint 0 and are matched like any other. Duplicate rows get identical results.
    """
    fingerprints = materialize_to_parquet(
        fingerprint_documents(documents, shingle_words), "fingerprints"
    )
    components = _assign_components(fingerprints, max_distance, shard_size)
    component_ids = components.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    component_lookup = salted_join(
        components, component_ids, ["root"], spread_by="fingerprint"
    )
    return salted_join(
        fingerprints, component_lookup, ["fingerprint"], spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`.

    Ties between texts that share that id are broken by text hash. Rows with a null id are dropped.
    """
    components = _assign_components(
        fingerprint_documents(documents, shingle_words), max_distance, shard_size
    )
    canonical_keys = components.groupBy("root").agg(F.min("first").alias("first"))
    return select_rows_by_key(documents, canonical_keys.select("first.*"))


def _assign_components(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the smallest row key (`first`) and component `root` per distinct `fingerprint`."""
    fingerprint_groups = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*ROW_KEY)).alias("first")
        ),
        "classes",
    )
    edges = _search_pairs(
        fingerprint_groups.select("fingerprint"),
        max_distance,
        shard_size,
        _reduce_to_spanning_forest,
    )
    roots = find_component_roots(
        materialize_to_parquet(edges, "links")
    ).withColumnRenamed("node", "fingerprint")
    components = fingerprint_groups.join(roots, "fingerprint", "left")
    return materialize_to_parquet(
        components.withColumn("root", F.coalesce("root", "fingerprint")), "components"
    )


def _search_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    shard_size: int,
    condense: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Find fingerprint pairs within `max_distance` bits, applying `condense` to each batch."""
    if not 0 <= max_distance < 64 or shard_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and shard_size positive")
    n_points = max(distinct_fingerprints.count(), 1)
    n_sampled = min(
        _SAMPLE_PER_SHARD * max(n_points // shard_size, _MIN_SHARDS), MAX_SAMPLE
    )
    sample = distinct_fingerprints.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(n_points)) < n_sampled
    )
    points = np.sort(sample.toArrow()["fingerprint"].to_numpy().view(np.uint64))
    mask_width = 64 // ((n_points // _LEAF_SIZE).bit_length() + 1)
    routing_tree = distinct_fingerprints.sparkSession.sparkContext.broadcast(
        vantage_tree.build_tree(points, _SAMPLE_PER_SHARD, mask_width)
    )

    def route_to_shards(batches: Batches) -> Iterator[Sequence]:
        shard_ids = {
            leaf: i
            for i, leaf in enumerate(vantage_tree.collect_leaves(routing_tree.value))
        }
        arrays = (batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches)
        for bits in _batch_arrays(arrays, _PROBE_BLOCK):
            for leaf, probes in vantage_tree.route_probes(
                routing_tree.value, Probes.at_home(bits), max_distance
            ):
                packed = [
                    _serialise_probes(probes.where(probes.guest == is_replica))
                    for is_replica in (False, True)
                ]
                yield [shard_ids[leaf]] * 2, [False, True], packed

    def search_shards(batches: Batches) -> Iterator[Sequence]:
        shards = vantage_tree.collect_leaves(routing_tree.value)
        for shard_id, rows in groupby(
            chain.from_iterable(map(rows_in, batches)), itemgetter(0)
        ):
            matches = _find_shard_matches(
                rows, shards[shard_id].free_bits, mask_width, max_distance
            )
            for pairs in _batch_arrays(matches, _LINK_BLOCK):
                yield condense(pairs.view(np.int64)).T

    routed = map_batches(
        distinct_fingerprints,
        route_to_shards,
        "shard int, guests boolean, probes binary",
    )
    # Shards are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    by_shard = routed.repartition(
        len(vantage_tree.collect_leaves(routing_tree.value)), "shard"
    )
    sorted_probes = by_shard.sortWithinPartitions("shard", "guests")
    return map_batches(sorted_probes, search_shards, "one long, other long")


def _serialise_probes(probes: Probes) -> bytes:
    return np.rec.fromarrays([probes.bits, probes.spent], _PACKED_PROBE).tobytes()


def _find_shard_matches(
    rows: Iterable[tuple], free_bits: np.uint64, mask_width: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Index a shard's local fingerprints, then query the index with them and the streamed replicas.

    Local rows must precede replica rows.
    """
    for is_replica, group in groupby(rows, itemgetter(1)):
        arrays = (np.frombuffer(packed, _PACKED_PROBE) for _, _, packed in group)
        if not is_replica:
            local_points = np.sort(np.concatenate(list(arrays))["bits"])
            tree = vantage_tree.build_tree(
                local_points, _LEAF_SIZE, mask_width, free_bits
            )
            yield from vantage_tree.matches(
                tree, Probes.at_home(local_points), max_distance
            )
            continue
        for batch in _batch_arrays(arrays, _PROBE_BLOCK):
            replicas = Probes(batch["bits"], batch["spent"], np.ones(len(batch), bool))
            yield from vantage_tree.matches(tree, replicas, max_distance)


def _batch_arrays(
    arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches of about `batch_size` rows."""
    buffer, n_rows = [], 0
    for array in arrays:
        buffer.append(array)
        n_rows += len(array)
        if n_rows >= batch_size:
            yield np.concatenate(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.concatenate(buffer)


def _reduce_to_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce `pairs` to at most one edge per node while preserving connected components."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return np.column_stack([nodes, nodes[root]])[nodes != nodes[root]]
