"""Exact nearest-neighbour search on the globe that avoids all-pairs comparisons in dense areas.

Targets are bucketed into a grid of cubes, each summarised by its bounding box and its lowest-ID
target. The search runs branch and bound on these summaries: the target provides a candidate, and
the box gives a lower bound on the cost. A cube that may hold a better match is searched in full
if it has few targets, or subdivided and searched recursively if it is dense.

Spark estimates exploded rows to be no larger than their source, and a checkpoint keeps that
estimate. It would broadcast dozens of rows per station, so the joins use sort-merge hints.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.frames import union_all
from skyledger.functions import geo
from skyledger.workspace import checkpoint_eagerly

_SMALL_TARGET_COUNT = 64
_SPLITS_PER_AXIS = 4
# Positions have rounding errors of about this size, so smaller cubes cannot separate them.
_MIN_EDGE_M = 1e-9


def explode_nearby_cubes(
    df: DataFrame, box: geo.BoundingBox, radius_m: float, edge_m: float
) -> DataFrame:
    """Explode each row into one row per `cube` that may hold a point within `radius_m` of `box`."""
    (low, high), chord = box, geo.chord_length_m(radius_m)
    index_cols = [f"index_{axis}" for axis in geo.AXES]
    for axis, name in enumerate(index_cols):
        bounds = (
            F.floor(bound / edge_m) for bound in (low[axis] - chord, high[axis] + chord)
        )
        df = df.withColumn(name, F.explode(F.sequence(*bounds)))

    indices = [F.col(name) for name in index_cols]
    centre_radius = edge_m * F.sqrt(
        sum((index + 0.5) * (index + 0.5) for index in indices)
    )
    intersects_surface = (
        F.abs(centre_radius - geo.EARTH_RADIUS_M) <= edge_m * math.sqrt(3) / 2
    )
    cube = geo.encode_cell_id(indices, edge_m)
    return df.where(intersects_surface).withColumn("cube", cube).drop(*index_cols)


def summarise_targets(targets: DataFrame, *keys: str) -> DataFrame:
    """Return `n_targets`, the lowest `target_id` and its `spot`, and the bounding box per `keys`.

    The box spans `low` to `high`. The result is checkpointed because adaptive query execution
    splits a join skewed by a hot cube only when the join has its own shuffle on both sides.
    """
    target_position = F.col("spot")
    return checkpoint_eagerly(
        targets.groupBy(*keys).agg(
            F.count("*").alias("n_targets"),
            F.min("target_id").alias("target_id"),
            F.min_by("spot", "target_id").alias("spot"),
            F.array(*(F.min(target_position[axis]) for axis in geo.AXES)).alias("low"),
            F.array(*(F.max(target_position[axis]) for axis in geo.AXES)).alias("high"),
        )
    )


def find_min_cost_targets(
    probes: DataFrame,
    targets: DataFrame,
    search: Sequence[str],
    edge_m: float,
    cost: Callable[[Column], Column],
    max_cost: int,
) -> DataFrame:
    """Find the lowest-cost `target_id` in each search key's cubes, breaking ties by lowest ID.

    `probes` has the `search` key columns, a `position` and a `cube` of edge `edge_m` to search.
    `targets` has `target_id` and `position`. `cost` maps a distance in metres to an integer and
    must be non-decreasing. Search keys with no target within `max_cost` are omitted.
    """
    position = F.col("position")
    target_position = F.col("spot")
    match = F.struct(
        cost(geo.great_circle_m(position, target_position)).alias("cost"), "target_id"
    )
    box_distance_m = geo.great_circle_between_boxes_m(
        (position, position), (F.col("low"), F.col("high"))
    )
    lower_bound = F.struct(cost(box_distance_m).alias("cost"), "target_id")

    cell_keys = ["cube", "piece"]
    indexed_targets = targets.select("target_id", position.alias("spot")).withColumns(
        {"cube": geo.grid_cell_id(target_position, edge_m), "piece": F.lit(0)}
    )
    probe_cells = probes.join(
        summarise_targets(indexed_targets, *cell_keys).hint("merge"), "cube"
    )
    matches = []
    while True:
        candidates = checkpoint_eagerly(
            probe_cells.withColumns({"match": match, "at_best": lower_bound})
            .where(F.col("at_best.cost") <= max_cost)
            .withColumn("leader", F.min("match").over(Window.partitionBy(*search)))
            .where("at_best <= leader")
            .withColumn("open", F.expr("at_best < leader"))
            .select(*search, "position", *cell_keys, "n_targets", "leader", "open")
        )
        should_split = (F.col("n_targets") > _SMALL_TARGET_COUNT) & F.lit(
            edge_m > _MIN_EDGE_M
        )
        to_compare = candidates.where(F.col("open") & ~should_split)
        to_split = candidates.where(F.col("open") & should_split)
        better_matches = to_compare.join(
            indexed_targets.hint("merge"), cell_keys
        ).where(match < F.col("leader"))
        matches.append(candidates.select(*search, F.col("leader").alias("match")))
        matches.append(better_matches.select(*search, match.alias("match")))
        if to_split.isEmpty():
            break

        # Hash collisions are harmless: the colliding subcells are searched as one.
        edge_m /= _SPLITS_PER_AXIS
        dense_cells = to_split.select(cell_keys).distinct().hint("merge")
        indexed_targets = checkpoint_eagerly(
            indexed_targets.join(dense_cells, cell_keys, "left_semi").withColumns(
                {
                    "parent": F.col("piece"),
                    "piece": F.xxhash64(*geo.grid_indices(target_position, edge_m)),
                }
            )
        )
        probe_cells = to_split.selectExpr(
            *search, "position", "cube", "piece AS parent"
        ).join(
            summarise_targets(indexed_targets, "parent", *cell_keys).hint("merge"),
            ["cube", "parent"],
        )

    return (
        union_all(matches)
        .where(F.col("match.cost") <= max_cost)
        .groupBy(*search)
        .agg(F.min("match").alias("match"))
        .select(*search, "match.target_id", "match.cost")
    )
