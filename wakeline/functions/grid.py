"""Spatial grids: latitude/longitude cells for maps, and a 3D cube index for distance joins.

The cubes partition Earth-centred Cartesian space rather than a map projection, so the antimeridian and the poles
need no special handling and cube size is the same at every latitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
)

from wakeline.config import MAP_CELL_DEG
from wakeline.functions.geo import EARTH_RADIUS_M, Position, unit_vector

CELL_KEY = ("lat_cell", "lon_cell")

# With at least this side length, the three cube indices fit into one 64-bit key.
MIN_CUBE_M = 16.0
_AXIS_RANGE = 1 << 21

# Floating-point tolerance at the search radius boundary; about 6 mm.
_MARGIN_RADIANS = 1e-9


def map_cell(point: Position, cell_deg: float = MAP_CELL_DEG) -> dict[str, Column]:
    """Return the `lat_cell` and `lon_cell` index columns, rounding towards negative infinity."""
    return {
        name: floor(degrees / cell_deg).cast("int")
        for name, degrees in zip(CELL_KEY, point)
    }


def _cube_key(x: Column, y: Column, z: Column) -> Column:
    return (x * _AXIS_RANGE + y) * _AXIS_RANGE + z


def containing_cube_key(point: Position, side_m: float) -> Column:
    """Return the join key of the cube containing a position."""
    scale = EARTH_RADIUS_M / side_m
    # Spark adds a null check for a nullable join key, which would evaluate the trigonometry twice.
    return coalesce(
        _cube_key(*(floor(coord * scale) for coord in unit_vector(point))), lit(0)
    ).alias("cube")


def explode_nearby_cubes(
    df: DataFrame, point: Position, radius_m: float | Column, side_m: float | Column
) -> DataFrame:
    """Explode each row into one row per `cube` that may contain a position within `radius_m` of `point`."""
    axes = ("_x", "_y", "_z")
    scale = EARTH_RADIUS_M / side_m
    angular_radius = lit(radius_m / EARTH_RADIUS_M + _MARGIN_RADIANS)

    def get_cube_indices(coord: Column) -> Column:
        # The closer the surface normal is to an axis, the less that coordinate changes along the surface.
        max_delta = least(
            angular_radius,
            angular_radius * (sqrt(1 - coord * coord) + angular_radius / 2),
        )
        return sequence(
            floor((coord - max_delta) * scale), floor((coord + max_delta) * scale)
        )

    exploded_df = df.withColumns(dict(zip(axes, unit_vector(point))))
    for axis in axes:
        exploded_df = exploded_df.withColumn(axis, explode(get_cube_indices(col(axis))))
    return exploded_df.withColumn("cube", _cube_key(*map(col, axes))).drop(*axes)
