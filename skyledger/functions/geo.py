"""Geometry on a spherical Earth.

Positions are Earth-centred Cartesian coordinates `[x, y, z]` in metres. Chord length increases
with great-circle distance, so a 3D grid supports neighbour searches without special handling
for the poles or the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = range(3)
_CELLS_PER_AXIS = 2**21

# The min and max corners of an axis-aligned bounding box.
BoundingBox = tuple[Column, Column]


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are non-null and within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_known_elevation(elevation: Column) -> Column:
    """Check whether an elevation is known. The station list uses -999.9 for missing values."""
    return elevation > -999


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    return F.array(
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )


def grid_indices(position: Column, cell_size_m: float) -> list[Column]:
    """Return a position's grid cell index along each axis."""
    return [F.floor(position[axis] / cell_size_m) for axis in AXES]


def encode_cell_id(indices: Sequence[Column], cell_size_m: float) -> Column:
    """Encode a cell's three indices as a single integer key for much faster joins and sorts."""
    if 2 * EARTH_RADIUS_M / cell_size_m >= _CELLS_PER_AXIS - 4:
        raise ValueError(
            f"There are too many cubes of {cell_size_m:.1f} metres to number them"
        )
    x, y, z = indices
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z


def grid_cell_id(position: Column, cell_size_m: float) -> Column:
    """Return the ID of the grid cell containing a position."""
    return encode_cell_id(grid_indices(position, cell_size_m), cell_size_m)


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def great_circle_m(position_a: Column, position_b: Column) -> Column:
    """Return the great-circle distance between two positions, in metres."""
    return _arc_length_m([position_a[axis] - position_b[axis] for axis in AXES])


def great_circle_between_boxes_m(box_a: BoundingBox, box_b: BoundingBox) -> Column:
    """Return a lower bound on the great-circle distance between positions in two bounding boxes."""
    (min_a, max_a), (min_b, max_b) = box_a, box_b
    return _arc_length_m(
        [
            F.greatest(min_b[axis] - max_a[axis], min_a[axis] - max_b[axis], F.lit(0.0))
            for axis in AXES
        ]
    )


def _arc_length_m(offsets: list[Column]) -> Column:
    chord = F.sqrt(sum(offset * offset for offset in offsets))
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )
