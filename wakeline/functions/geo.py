"""Distances, speeds and directions on a spherical Earth."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    isnan,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    when,
)

from wakeline.config import Circle

# Mean Earth radius in each unit, and the length of a nautical mile.
EARTH_RADIUS_NM = 3440.065
EARTH_RADIUS_M = 6371000.0
METRES_PER_NM = 1852.0


class Position(NamedTuple):
    """Latitude and longitude in degrees."""

    lat: Column
    lon: Column


def position(name_template: str = "{}") -> Position:
    """Build a position from a column name template, e.g. `position("prev_{}")` or `position("{}_a")`."""
    return Position(col(name_template.format("lat")), col(name_template.format("lon")))


def is_valid_position(point: Position) -> Column:
    """Check that both coordinates are in range; never true for null, NaN or the AIS sentinel values 91 and 181."""
    return point.lat.between(-90.0, 90.0) & point.lon.between(-180.0, 180.0)


def unit_vector(point: Position) -> list[Column]:
    """Convert a position to Cartesian x, y and z on the unit sphere."""
    lat = radians(point.lat)
    lon = radians(point.lon)
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def central_angle(start: Position, end: Position) -> Column:
    """Return the central angle in radians between two positions, or null if a coordinate is null or NaN."""
    delta_lat = end.lat - start.lat
    delta_lon = end.lon - start.lon
    cos_lat_product = cos(radians(start.lat)) * cos(radians(end.lat))
    half_angle = asin(
        sqrt(_haversine(delta_lat) + cos_lat_product * _haversine(delta_lon))
    )
    # For antipodal points, floating-point error can push the sine above 1, where asin returns NaN.
    return 2 * nanvl(half_angle, when(~isnan(delta_lat + delta_lon), math.pi / 2))


def distance_m(start: Position, end: Position) -> Column:
    """Return the great-circle distance in metres."""
    return central_angle(start, end) * EARTH_RADIUS_M


def distance_nm(start: Position, end: Position) -> Column:
    """Return the great-circle distance in nautical miles."""
    return central_angle(start, end) * EARTH_RADIUS_NM


def may_be_within(start: Position, end: Position, max_dist_m: float | Column) -> Column:
    """Prefilter on latitude to avoid trigonometry for most distant pairs, with no false negatives."""
    return F.abs(end.lat - start.lat) <= (max_dist_m + 0.01) * math.degrees(
        1 / EARTH_RADIUS_M
    )


def speed_knots(dist_nm: Column, elapsed_s: Column) -> Column:
    """Return the speed in knots, or 0 if the elapsed time is null or not positive."""
    return when(elapsed_s > 0, dist_nm / (elapsed_s / 3600)).otherwise(0.0)


def in_circle(point: Position, circle: Circle) -> Column:
    """Check whether a position is inside a circular geofence.

    A bounding box is applied first because it can be pushed down to Parquet statistics, unlike the distance predicate.
    """
    margin_deg = 1e-6
    angular_radius = circle.radius_nm / EARTH_RADIUS_NM
    delta_lat = math.degrees(angular_radius) + margin_deg
    in_bbox = point.lat.between(circle.lat - delta_lat, circle.lat + delta_lat)
    if abs(circle.lat) + delta_lat < 90:
        delta_lon = (
            math.degrees(
                math.asin(math.sin(angular_radius) / math.cos(math.radians(circle.lat)))
            )
            + margin_deg
        )
        if abs(circle.lon) + delta_lon < 180:
            in_bbox &= point.lon.between(circle.lon - delta_lon, circle.lon + delta_lon)
    return in_bbox & (
        distance_nm(point, Position(lit(circle.lat), lit(circle.lon)))
        <= circle.radius_nm
    )


def midpoint(start: Position, end: Position) -> Position:
    """Return the arithmetic mean of each coordinate."""
    return Position((start.lat + end.lat) / 2, (start.lon + end.lon) / 2)


def interpolate(start: Position, end: Position, fraction: Column) -> Position:
    """Linearly interpolate each coordinate from start to end by `fraction`, taking the shorter longitude arc."""
    lon = wrap_degrees(start.lon + wrap_degrees(end.lon - start.lon) * fraction)
    return Position(start.lat + (end.lat - start.lat) * fraction, lon)


def wrap_degrees(angle: Column) -> Column:
    """Normalize an angle to [-180, 180), preserving values already in range exactly."""
    return angle - 360 * floor((angle + 180) / 360)


def offset_m(start: Position, end: Position) -> tuple[Column, Column]:
    """Return metres east and north from start to a nearby end, using a planar approximation at their mean latitude."""
    cos_lat = cos(radians((start.lat + end.lat) / 2))
    east_m = EARTH_RADIUS_M * cos_lat * radians(wrap_degrees(end.lon - start.lon))
    return east_m, EARTH_RADIUS_M * radians(end.lat - start.lat)


def displace(start: Position, east_m: Column, north_m: Column) -> Position:
    """Offset a position by a short distance east and north. The resulting longitude is not normalized."""
    cos_lat = cos(radians(start.lat))
    return Position(
        start.lat + F.degrees(north_m / EARTH_RADIUS_M),
        start.lon + F.degrees(east_m / (EARTH_RADIUS_M * cos_lat)),
    )


def velocity_ms(sog: Column, cog: Column) -> tuple[Column, Column]:
    """Convert speed in knots and course in degrees clockwise from north to east and north velocity in m/s."""
    speed = sog * METRES_PER_NM / 3600
    return speed * sin(radians(cog)), speed * cos(radians(cog))
