"""A vantage-point tree over 64-bit fingerprints, with vectorized traversal for arrays of probes.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"
(SODA 1993). A node partitions its points by Hamming distance to a vantage point. By the triangle
inequality, a probe that falls outside a subtree's distance range by g differs from every point in
that subtree in at least g bits.

Distances between unrelated fingerprints concentrate around 32, where a single bound prunes little.
Each node therefore measures distance on bits that its ancestors haven't used. The lower bounds
along a path are then additive, and the number of leaves a probe visits is polynomial in the depth
rather than exponential.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ALL_BITS = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_POINTS_EXAMINED, _VANTAGES_TRIED = 256, 8


class Probes(NamedTuple):
    """A batch of query fingerprints and their traversal state.

    `spent` is a lower bound on a probe's distance to the current subtree. `guest` marks probes
    that have crossed a partition boundary and so aren't stored in that subtree.
    """

    bits: np.ndarray
    spent: np.ndarray
    guest: np.ndarray

    @classmethod
    def at_home(cls, bits: np.ndarray) -> Probes:
        return cls(bits, np.zeros(len(bits), np.int8), np.zeros(len(bits), bool))

    def where(self, selector: np.ndarray) -> Probes:
        return Probes(*(column[selector] for column in self))


@dataclass(frozen=True, eq=False)
class Leaf:
    """Distinct `points`, and the bits still available for additive bounds if the leaf is split."""

    points: np.ndarray
    free_bits: np.uint64


@dataclass(frozen=True)
class Node:
    """An internal node. `inner` holds the points within `radius` of `vantage` on the `mask` bits.

    If `reuses_bits` is set, the mask may overlap its ancestors' masks, so their bounds can't be
    added and the accumulated lower bound is reset.
    """

    vantage: np.uint64
    mask: np.uint64
    radius: int
    reuses_bits: bool
    inner: Node | Leaf
    outer: Node | Leaf


def build_tree(
    points: np.ndarray, leaf_size: int, mask_width: int, free_bits: np.uint64 = ALL_BITS
) -> Node | Leaf:
    """Build a tree over distinct `points`, comparing up to `mask_width` bits at each node."""
    if len(points) <= leaf_size:
        return Leaf(points, free_bits)
    sample = points[:: -(-len(points) // _POINTS_EXAMINED)]
    n_set = ((sample[:, None] & _BITS) != 0).sum(axis=0)
    bit_balance = np.minimum(n_set, len(sample) - n_set)
    free_bit_balance = bit_balance * ((_BITS & free_bits) != 0)
    reuses_bits = bool(4 * free_bit_balance.max() < bit_balance.max())
    if reuses_bits:
        free_bits = ALL_BITS
        free_bit_balance = bit_balance
    bit_indices = np.argsort(-free_bit_balance, kind="stable")[:mask_width]
    mask = np.bitwise_or.reduce(_BITS[bit_indices[free_bit_balance[bit_indices] > 0]])

    vantages = sample[:: -(-len(sample) // _VANTAGES_TRIED)]
    distances = np.bitwise_count((sample ^ vantages[:, None]) & mask)
    n_within = (distances[:, :, None] <= np.arange(mask_width)).sum(axis=1)
    best, radius = np.unravel_index(
        np.abs(2 * n_within - len(sample)).argmin(), n_within.shape
    )
    is_inner = np.bitwise_count((points ^ vantages[best]) & mask) <= radius
    remaining_bits = free_bits & ~mask
    children = (
        build_tree(points[side], leaf_size, mask_width, remaining_bits)
        for side in (is_inner, ~is_inner)
    )
    return Node(vantages[best], mask, int(radius), reuses_bits, *children)


def collect_leaves(tree: Node | Leaf) -> list[Leaf]:
    """Return all leaves in depth-first order, inner subtree first."""
    return (
        [tree]
        if isinstance(tree, Leaf)
        else collect_leaves(tree.inner) + collect_leaves(tree.outer)
    )


def route_probes(
    tree: Node | Leaf, probes: Probes, max_distance: int
) -> Iterator[tuple[Leaf, Probes]]:
    """Yield each visited leaf with the probes that belong to it or may have a match in it.

    When a node separates two points, only the outer one crosses the boundary, so each pair is
    compared once.
    """
    if not len(probes.bits):
        return
    if isinstance(tree, Leaf):
        yield tree, probes
        return
    distance = np.bitwise_count((probes.bits ^ tree.vantage) & tree.mask).astype(
        np.int8
    )
    margin = distance - tree.radius
    lower_bound = 0 if tree.reuses_bits else probes.spent

    inner_probes = Probes(
        probes.bits, lower_bound + np.maximum(margin, 0), probes.guest | (margin > 0)
    )
    yield from route_probes(
        tree.inner, inner_probes.where(inner_probes.spent <= max_distance), max_distance
    )
    outer_probes = Probes(
        probes.bits, lower_bound + np.maximum(1 - margin, 0), probes.guest
    )
    visits_outer = (outer_probes.spent <= max_distance) & inner_probes.guest
    yield from route_probes(tree.outer, outer_probes.where(visits_outer), max_distance)


def matches(
    tree: Node | Leaf, probes: Probes, max_distance: int, batch_size: int = 1024
) -> Iterator[np.ndarray]:
    """Yield bounded batches of (probe, point) rows, one row per pair within `max_distance`."""
    for leaf, leaf_probes in route_probes(tree, probes, max_distance):
        for start in range(0, len(leaf_probes.bits), batch_size):
            distances = np.bitwise_count(
                leaf.points[:, None] ^ leaf_probes.bits[start : start + batch_size]
            )
            if distances.min(initial=64) <= max_distance:
                rows, columns = np.nonzero(distances <= max_distance)
                matched = leaf_probes.where(start + columns)
                points = leaf.points[rows]
                yield np.column_stack([matched.bits, points])[
                    matched.guest | (matched.bits > points)
                ]
