"""Spatial join of pings to circular geofences."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    least,
    lit,
    struct,
    when,
)

from wakeline.functions.geo import (
    EARTH_RADIUS_M,
    EARTH_RADIUS_NM,
    Position,
    distance_nm,
    position,
)
from wakeline.functions.grid import containing_cube_key, explode_nearby_cubes
from wakeline.runtime import materialize

# Cube sides of 8 km, 64 km and so on, up to one that is larger than any distance on Earth.
_CUBE_SIDES_M = tuple(8000 * 8**level for level in range(5))


def in_area(point: Position) -> Column:
    """Return whether `point` lies within the circle defined by the row's `center_lat`, `center_lon` and `radius_nm`."""
    return distance_nm(point, position("center_{}")) <= col("radius_nm")


def with_areas(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each ping to every area containing it, adding `area_id` and the circle's columns. `pings` may be a stream.

    Each circle is indexed on the finest grid whose cubes are at least as wide as its radius. It then covers at most 27
    cubes, and distances are computed only for circles that are near the ping relative to their size.
    """
    radius_m = least(col("radius_nm") / EARTH_RADIUS_NM, lit(math.pi)) * EARTH_RADIUS_M
    side_m = coalesce(*(when(radius_m <= side, side) for side in _CUBE_SIDES_M))
    circles = areas.filter(col("radius_nm") >= 0).select(
        "area_id", "center_lat", "center_lon", "radius_nm", side_m.alias("side_m")
    )
    area_index = materialize(
        explode_nearby_cubes(circles, position("center_{}"), radius_m, col("side_m"))
    )
    sides_in_use = [
        row.side_m for row in area_index.select("side_m").distinct().collect()
    ] or _CUBE_SIDES_M[:1]

    cubes = array(
        *(
            struct(lit(side).alias("side_m"), containing_cube_key(position(), side))
            for side in sides_in_use
        )
    )
    indexed_pings = pings.withColumn("_cubes", cubes).select(
        *pings.columns, inline_outer("_cubes")
    )
    return (
        indexed_pings.join(area_index, ["side_m", "cube"])
        .filter(in_area(position()))
        .drop("side_m", "cube")
    )
