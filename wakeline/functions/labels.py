"""Display formatting for names, times and measurements in reports and plots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, substring_index, when

from wakeline.functions.geo import METRES_PER_NM, Position
from wakeline.functions.times import format_utc


def display_name(name: Column, mmsi: Column) -> Column:
    """Return the vessel name, or its MMSI if the name is null or empty. Whitespace-only names are preserved."""
    return when(name != "", name).otherwise(mmsi)


def format_second(unix_ts: Column) -> Column:
    """Format epoch seconds as `2023-03-01 08:15:30 UTC`."""
    return concat(format_utc(unix_ts), lit(" UTC"))


def format_minute(unix_ts: Column) -> Column:
    """Format epoch seconds as `2023-03-01 08:15 UTC`."""
    return concat(substring_index(format_utc(unix_ts), ":", 2), lit(" UTC"))


def format_distance(metres: Column) -> Column:
    """Format a distance as `92.6 m  (0.0500 nm)`."""
    return format_string("%.1f m  (%.4f nm)", metres, metres / METRES_PER_NM)


def format_position(point: Position) -> Column:
    """Format a position as degrees north and east; southern and western coordinates are negative."""
    return format_string("%.6f°N  %.6f°E", point.lat, point.lon)
