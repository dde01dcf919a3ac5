"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long chains shrink
geometrically, the number of edges never grows, and a node's neighbours are only ever reduced to
their minimum, so no component has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint_eagerly, materialize_to_parquet


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edge_list` holds undirected edges in two columns. Roots and isolated nodes get no output row.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("upper"), F.least(src, dst).alias("lower")
    )
    edges = checkpoint_eagerly(_contract_edges_in_batches(edges).distinct())
    while not _is_forest_of_stars(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(F.col("upper").alias("node"), F.col("lower").alias("root"))


def _contract_edges_in_batches(edges: DataFrame) -> DataFrame:
    """Use union-find to replace each Arrow batch of edges with stars of the same connectivity.

    When adjacent nodes have similar IDs, as grid cubes do, this resolves most components locally.
    The star steps then only need to merge components that span batches.
    """

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def find_root(parents: dict[int, int], node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            parents = {}
            for edge in zip(*batch.to_pydict().values()):
                lower, upper = sorted(find_root(parents, endpoint) for endpoint in edge)
                parents[upper] = lower
            leaves = [node for node, parent in parents.items() if parent != node]
            yield pa.record_batch(
                [leaves, [find_root(parents, n) for n in leaves]], schema=batch.schema
            )

    return edges.orderBy("upper").mapInArrow(contract_to_stars, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("upper", "lower")
    return checkpoint_eagerly(
        edges.join(min_neighbours, "lower", "left").select(
            "upper", F.coalesce("smallest", "lower").alias("lower")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them.

    The result is materialized to Parquet for accurate size statistics. A checkpoint would retain
    the optimizer's size estimate, whose digit count doubles with every join in the loop.
    """
    new_upper = F.when(F.col("lower") == F.col("smallest"), F.col("upper")).otherwise(
        F.col("lower")
    )
    new_edges = edges.join(_min_neighbours(edges), "upper").select(
        new_upper.alias("upper"), F.col("smallest").alias("lower")
    )
    return materialize_to_parquet(new_edges.distinct(), "edges")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each `upper` node's smallest neighbour, checkpointed so AQE can split skewed joins."""
    return checkpoint_eagerly(
        edges.groupBy("upper").agg(F.min("lower").alias("smallest"))
    ).hint("merge")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        edges.selectExpr("stack(2, upper, true, lower, false) AS (node, is_upper)")
        .groupBy("node")
        .agg((F.bool_or("is_upper") & (F.count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
