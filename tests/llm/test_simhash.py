import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skyledger.frames import create_local_dataframe
from skyledger.llm import plans, simhash, vantage_tree
from skyledger.llm.vantage_tree import Probes
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    normalize_document_rows,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [f"{xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles]
    return sum(
        1 << 63 - i
        for i, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def reference_pairs(points, max_distance):
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return sorted(
        (a, b) for a, b in zip(points[left].tolist(), points[right].tolist()) if a < b
    )


def reference_groups(rows):
    ids = np.array([doc_id for doc_id, _ in rows])
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    labels = ids
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.where(adjacency, labels, ids.max()).min(axis=1)
    return sorted(zip(ids.tolist(), fingerprints.tolist(), labels.tolist()))


def generate_clustered_points(seed):
    """Generate random points with a few neighbours each, a dense cluster and a chain of 1-bit flips."""
    rng = random.Random(seed)

    def flip_bits(point, n_flips, positions=range(64)):
        return point ^ sum(1 << bit for bit in rng.sample(positions, n_flips))

    centers = [rng.getrandbits(64) for _ in range(700)]
    points = {flip_bits(point, rng.randrange(6)) for point in centers for _ in range(3)}
    points |= {
        flip_bits(centers[0], rng.randrange(7), range(0, 64, 5)) for _ in range(600)
    }
    points |= {(1 << n_bits) - 1 for n_bits in range(65)}
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("mask_width", [1, 4, 9, 64])
@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_tree_finds_each_pair_within_max_distance_once(mask_width, max_distance):
    points = generate_clustered_points(mask_width)
    tree = vantage_tree.build_tree(points, 8, mask_width)
    batches = vantage_tree.matches(tree, Probes.at_home(points), max_distance)
    pairs = [pair for batch in batches for pair in batch]
    assert sorted(tuple(sorted(p.tolist())) for p in pairs) == reference_pairs(
        points, max_distance
    )


def test_distance_bounds_prune_most_comparisons():
    points = np.unique(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    visits = vantage_tree.route_probes(
        vantage_tree.build_tree(points, 8, 5), Probes.at_home(points), 4
    )
    n_comparisons = sum(len(leaf.points) * len(probes.bits) for leaf, probes in visits)
    assert n_comparisons < 0.15 * len(points) ** 2 / 2


def test_finds_all_pairs_across_shards(spark):
    points = generate_clustered_points(0)
    rows = [(bits,) for bits in points.view(np.int64).tolist()]
    fingerprints_df = create_local_dataframe(
        spark, [*rows, rows[0], (None,)], "fingerprint long"
    )
    pairs = collect_sorted_rows(
        simhash.find_near_duplicate_pairs(fingerprints_df, shard_size=100)
    )
    unsigned_pairs = sorted(
        tuple(sorted(bits % 2**64 for bits in pair)) for pair in pairs
    )
    assert unsigned_pairs == reference_pairs(points, 4)


def test_groups_match_reference_for_edge_cases_and_edit_chains(spark):
    words = generate_text(7, 1500).split()
    edit_chain = [(1000 - i, " ".join(words[3 * i : 3 * i + 1200])) for i in range(80)]
    rows = (
        make_edge_case_rows()
        + edit_chain
        + [(2000 + i, "ONE TWO three") for i in range(50)]
    )
    groups = collect_sorted_rows(
        simhash.find_near_duplicate_groups(make_documents_df(spark, rows))
    )
    assert [
        (i, bits % 2**64, label) for i, bits, label in groups
    ] == reference_groups(normalize_document_rows(rows))


def test_bit_counts_do_not_overflow_on_large_text():
    text = "the same four words " * 40_000
    assert simhash.compute_fingerprint(
        text.encode(), 4
    ) % 2**64 == reference_fingerprint(text)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 2000)
    rows = [
        (5, text),
        (5, text),
        (6, text + " the end"),
        (7, generate_text(2, 80)),
        (8, None),
        (9, " "),
    ]
    corpus_df = make_documents_df(spark, rows)
    expected = collect_sorted_rows(corpus_df.where("doc_id IN (5, 7, 8)").distinct())
    assert collect_sorted_rows(simhash.drop_near_duplicates(corpus_df)) == expected


def test_removes_near_duplicates_when_ids_are_not_unique(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [(1, text_a), (2, text_a), (2, text_b), (3, text_c), (3, text_c + " ")]
    actual = collect_sorted_rows(
        simhash.drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert [(i, text.split()) for i, text in actual] == [
        (i, text.split()) for i, text in enumerate([text_a, text_b, text_c], start=1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_reference(spark, sample_dir, sample_texts):
    expected = [
        (i, f"{bits:016x}", label)
        for i, bits, label in reference_groups(sample_texts.items())
    ]
    assert collect_sorted_rows(plans.near_duplicates(spark, sample_dir)) == expected
