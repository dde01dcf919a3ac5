"""Spatial operations: cluster co-located stations and find the nearest donor station."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.components import find_component_roots
from skyledger.operators.daily import filter_usable_readings
from skyledger.operators.proximity import (
    find_min_cost_targets,
    explode_nearby_cubes,
    summarise_targets,
)
from skyledger.workspace import checkpoint_eagerly


def find_nearest_reporting_station(
    stations: DataFrame,
    weather: DataFrame,
    element: str = "TMAX",
    within_m: int = 50_000,
) -> DataFrame:
    """For each station missing `element`, find the nearest donor within `within_m` that has it.

    Distances are rounded to whole metres, and ties are broken by lowest donor ID.
    """
    reporting = filter_usable_readings(weather, element).select(
        "station_id", F.lit(True).alias("is_donor")
    )
    positions = checkpoint_eagerly(
        _get_station_positions(stations).join(
            reporting.distinct(), "station_id", "left"
        )
    )
    recipients = positions.where("is_donor IS NULL").select("station_id", "position")
    donors = positions.where("is_donor").selectExpr(
        "station_id AS target_id", "position"
    )

    radius_m = within_m + 0.5
    position = F.col("position")
    nearest = find_min_cost_targets(
        explode_nearby_cubes(
            recipients, (position, position), radius_m, edge_m=radius_m
        ),
        donors,
        search=["station_id"],
        edge_m=radius_m,
        cost=lambda distance_m: F.floor(distance_m + 0.5),
        max_cost=within_m,
    )
    return recipients.join(nearest.hint("merge"), "station_id", "left").selectExpr(
        "station_id", "target_id AS donor_id", "cost AS distance_m"
    )


def group_colocated_stations(stations: DataFrame, within_m: float = 500) -> DataFrame:
    """Group stations into sites: connected components of stations at most `within_m` apart.

    Grid cubes are small enough that any two stations in one are linked, so components are computed
    on a graph of cubes. Its degree is bounded by geometry, regardless of station density.
    Cubes are first linked through their lowest-ID stations. The remaining stations are searched
    only for nearby cube pairs that are still in different components.
    """
    edge_m = geo.chord_length_m(within_m) / math.sqrt(3)
    positions = _get_station_positions(stations).withColumn(
        "home", geo.grid_cell_id(F.col("position"), edge_m)
    )
    targets = positions.selectExpr(
        "home", "station_id AS target_id", "position AS spot"
    )
    cubes = summarise_targets(targets, "home")

    nearby_pairs = checkpoint_eagerly(_find_nearby_cube_pairs(cubes, within_m, edge_m))
    roots = find_component_roots(nearby_pairs.where("linked").select("home", "other"))
    unresolved_pairs = nearby_pairs.where("NOT linked")
    for cube_col in ("home", "other"):
        unresolved_pairs = _with_site(unresolved_pairs, cube_col, roots)
    unresolved_pairs = checkpoint_eagerly(
        unresolved_pairs.where("home_site <> other_site").select("home", "other")
    )
    if not unresolved_pairs.isEmpty():
        links = find_min_cost_targets(
            positions.join(unresolved_pairs.hint("merge"), "home").withColumn(
                "cube", F.col("other")
            ),
            positions.selectExpr("station_id AS target_id", "position"),
            search=["station_id", "home", "other"],
            edge_m=edge_m,
            cost=lambda distance_m: (distance_m > within_m).cast("int"),
            max_cost=0,
        )
        roots = find_component_roots(
            roots.union(links.select("home", "other").distinct())
        )

    cubes = _with_site(cubes, "home", roots)
    sites = checkpoint_eagerly(
        cubes.groupBy("home_site").agg(
            F.min("target_id").alias("site_id"), F.sum("n_targets").alias("site_size")
        )
    )
    cube_sites = cubes.select("home", "home_site").join(
        sites.hint("merge"), "home_site"
    )
    return positions.join(cube_sites.hint("merge"), "home").select(
        "station_id", "site_id", "site_size"
    )


def _find_nearby_cube_pairs(
    cubes: DataFrame, within_m: float, edge_m: float
) -> DataFrame:
    """Return cube pairs whose bounding boxes are at most `within_m` apart.

    `linked` is true if their lowest-ID stations are also within that distance. Most cubes in range
    are empty, so only cube IDs are shuffled until the empty ones are filtered out.
    """
    box = F.col("low"), F.col("high")
    neighbours = cubes.selectExpr("home AS cube", "struct(spot, low, high) AS far")
    box_distance_m = geo.great_circle_between_boxes_m(
        box, (F.col("far.low"), F.col("far.high"))
    )
    is_linked = geo.great_circle_m(F.col("spot"), F.col("far.spot")) <= within_m
    return (
        explode_nearby_cubes(cubes, box, within_m, edge_m)
        .where("cube > home")
        .select("home", "cube")
        .join(neighbours.hint("merge"), "cube")
        .join(cubes.hint("merge"), "home")
        .where(box_distance_m <= within_m)
        .select("home", F.col("cube").alias("other"), is_linked.alias("linked"))
    )


def _with_site(df: DataFrame, cube_col: str, roots: DataFrame) -> DataFrame:
    """Add `<cube_col>_site`, the root of the connected component of the cube in `cube_col`."""
    joined = df.join(
        roots.withColumnRenamed("node", cube_col).hint("merge"), cube_col, "left"
    )
    return joined.withColumn(f"{cube_col}_site", F.coalesce("root", cube_col)).drop(
        "root"
    )


def _get_station_positions(stations: DataFrame) -> DataFrame:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return stations.where(geo.is_valid_coordinate(latitude, longitude)).select(
        "station_id", geo.to_cartesian(latitude, longitude).alias("position")
    )
