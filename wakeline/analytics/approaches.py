"""Alternatives to per-minute proximity matching: full-rate, interpolated and projected distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    greatest,
    hypot,
    least,
    radians,
    sequence,
    struct,
    try_divide,
)

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.evaluation import with_computed_once
from wakeline.functions.geo import (
    EARTH_RADIUS_M,
    METRES_PER_NM,
    Position,
    distance_m,
    may_be_within,
    offset_m,
    position,
    velocity_ms,
    wrap_degrees,
)
from wakeline.functions.grid import containing_cube_key, explode_nearby_cubes
from wakeline.functions.times import time_bucket
from wakeline.operators.crowds import salted_join
from wakeline.operators.encounters import PAIR, distinct_matches, flatten_sides
from wakeline.operators.proximity import cube_side_m, near_pairs, nearest_neighbours
from wakeline.operators.search import CollisionSearch
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    first_ping_per_bucket,
    is_plausible_step,
    with_steps,
)
from wakeline.operators.validation import has_course, has_speed, located_pings
from wakeline.runtime import materialize

# Distances within this tolerance are ties, so floating-point noise does not determine the time of closest approach.
TIE_TOLERANCE_M = 1e-6

_SEGMENT_S = 30
# Distance covered in one leg segment at a typical speed. Only used to size the grid.
_TYPICAL_SEGMENT_M = 100.0


def find_feed_matches(
    feed: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find all close pairs of downsampled pings worldwide, without applying keep rules or track cleaning."""
    downsampled = materialize(
        first_ping_per_bucket(located_pings(feed), bucket_s=thresholds.bucket_s)
    )
    return flatten_sides(
        near_pairs(downsampled, thresholds.max_dist_m, thresholds.bucket_offsets)
    )


def find_full_rate_matches(search: CollisionSearch) -> DataFrame:
    """Find close ping pairs at full rate, one per pair of timestamps, to catch passes that downsampling misses."""
    thresholds = search.thresholds
    pings = materialize(search.tracks.select("mmsi", *FIX_COLUMNS).distinct())
    bucketed = pings.withColumn(
        "bucket", time_bucket(col("unix_ts"), thresholds.bucket_s)
    )
    matches = flatten_sides(
        near_pairs(bucketed, thresholds.max_dist_m, thresholds.bucket_offsets)
    )
    return distinct_matches(matches.select(*PAIR, "ts_a", "ts_b", "dist_m"))


def find_nearest_vessels(
    feed: DataFrame, max_dist_m: float = METRES_PER_NM
) -> DataFrame:
    """Return the neighbour count and nearest neighbour within `max_dist_m` for each vessel and minute."""
    pings = materialize(first_ping_per_bucket(located_pings(feed)).drop("unix_ts"))
    return nearest_neighbours(pings, max_dist_m).withColumnRenamed(
        "bucket", "minute_no"
    )


def projected_risks(
    pings: DataFrame,
    max_cpa_m: float = 100.0,
    horizon_s: int = 600,
    range_m: float = METRES_PER_NM,
) -> DataFrame:
    """Find times when two vessels within `range_m` are projected to pass within `max_cpa_m` in the next `horizon_s`.

    Assumes constant course and speed. `tcpa_s` is the time from `event_ts` to the closest point of approach (CPA),
    and `cpa_m` is the distance at that point.
    """
    downsampled = materialize(
        first_ping_per_bucket(pings.filter(has_speed() & has_course()), "sog", "cog")
    )
    east, north = velocity_ms(col("sog"), col("cog"))
    pairs = near_pairs(
        downsampled.select(
            "mmsi", "bucket", *FIX_COLUMNS, east.alias("east"), north.alias("north")
        ),
        range_m,
        [0],
    )

    a, b = col("a"), col("b")
    event_ts = greatest(a.unix_ts, b.unix_ts)
    relative_motion = {"mmsi_a": a.mmsi, "mmsi_b": b.mmsi, "event_ts": event_ts}
    for axis, offset in zip(
        ("east", "north"), offset_m(position("a.{}"), position("b.{}"))
    ):
        relative_motion[axis] = (
            offset + b[axis] * (event_ts - b.unix_ts) - a[axis] * (event_ts - a.unix_ts)
        )
        relative_motion[f"{axis}_rate"] = b[axis] - a[axis]
    x, y, x_rate, y_rate, tcpa = map(
        col, ("east", "north", "east_rate", "north_rate", "tcpa_s")
    )
    return (
        with_computed_once(pairs, relative_motion)
        .withColumn(
            "tcpa_s",
            try_divide(-(x * x_rate + y * y_rate), x_rate * x_rate + y_rate * y_rate),
        )
        .withColumn("cpa_m", hypot(x + x_rate * tcpa, y + y_rate * tcpa))
        .select(*PAIR, "event_ts", "tcpa_s", "cpa_m")
        .filter((tcpa > 0) & (tcpa <= horizon_s) & (col("cpa_m") <= max_cpa_m))
    )


def _interpolate_leg(leg: Column, ts: Column) -> Position:
    fraction = (ts - leg.start_ts) / leg.gap_s
    return Position(
        leg.start_lat + leg.north * fraction, leg.start_lon + leg.east * fraction
    )


def _split_legs(fixes: DataFrame, max_gap_s: int, max_knots: float) -> DataFrame:
    """Split legs into time-aligned segments, each with its midpoint and a bounding radius `half_m`."""
    leg = struct(
        col("prev_ts").alias("start_ts"),
        "gap_s",
        col("prev_lat").alias("start_lat"),
        col("prev_lon").alias("start_lon"),
        (col("lat") - col("prev_lat")).alias("north"),
        wrap_degrees(col("lon") - col("prev_lon")).alias("east"),
    )
    slots = sequence(
        time_bucket(col("prev_ts"), _SEGMENT_S), time_bucket(col("unix_ts"), _SEGMENT_S)
    )
    segments = (
        with_steps(fixes, sparse=True)
        .filter(is_plausible_step(max_gap_s, max_knots))
        .withColumn("slot", explode(slots))
        .select(
            "mmsi",
            "slot",
            leg.alias("leg"),
            greatest("prev_ts", col("slot") * _SEGMENT_S).alias("from_ts"),
            least("unix_ts", (col("slot") + 1) * _SEGMENT_S - 1).alias("to_ts"),
        )
    )
    leg = col("leg")
    midpoint = _interpolate_leg(leg, (col("from_ts") + col("to_ts")) / 2)
    max_lon_scale = cos(radians(leg.start_lat)) + F.abs(radians(leg.north))
    length_m = EARTH_RADIUS_M * radians(hypot(leg.north, leg.east * max_lon_scale))
    half_m = length_m * (col("to_ts") - col("from_ts")) / leg.gap_s / 2
    return segments.withColumns(
        {"lat": midpoint.lat, "lon": midpoint.lon, "half_m": half_m}
    )


def _find_candidate_leg_pairs(segments: DataFrame, max_dist_m: float) -> DataFrame:
    """Return leg pairs (`one`, `other`) for each time interval in which two vessels may be within `max_dist_m`."""
    side_m = cube_side_m(max_dist_m + _TYPICAL_SEGMENT_M)
    segment = struct(*segments.drop("slot").columns)
    # Probe from the longer segment of each pair, so its own length bounds the search radius.
    indexed = segments.select(
        containing_cube_key(position(), side_m), "slot", segment.alias("short")
    )
    probes = explode_nearby_cubes(
        segments, position(), max_dist_m + 2 * col("half_m"), side_m
    )

    short, long = col("short"), col("long")
    overlap_start = greatest(short.from_ts, long.from_ts)
    overlap_end = least(short.to_ts, long.to_ts)
    is_shorter = (short.half_m < long.half_m) | (
        (short.half_m == long.half_m) & (short.mmsi < long.mmsi)
    )
    midpoints = (position("short.{}"), position("long.{}"))
    radius_m = max_dist_m + short.half_m + long.half_m
    return (
        salted_join(
            indexed,
            probes.select("cube", "slot", segment.alias("long")),
            ["cube", "slot"],
        )
        .filter(
            may_be_within(*midpoints, radius_m)
            & is_shorter
            & (overlap_start <= overlap_end)
            & (short.mmsi != long.mmsi)
        )
        .filter(distance_m(*midpoints) <= radius_m)
        .select(
            least(short.mmsi, long.mmsi).alias("mmsi_a"),
            greatest(short.mmsi, long.mmsi).alias("mmsi_b"),
            overlap_start.alias("from_ts"),
            overlap_end.alias("to_ts"),
            short.leg.alias("one"),
            long.leg.alias("other"),
        )
    )


def find_closest_approaches(
    fixes: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, max_gap_s: int = 180
) -> DataFrame:
    """Return the minimum same-second distance for each close vessel pair, and the earliest time it occurred.

    Positions are interpolated only along plausible steps of at most `max_gap_s`. These legs are split into short
    segments and joined on the spatial grid. Only segment pairs that may be within the distance threshold are
    exploded to one row per second.
    """
    segments = materialize(_split_legs(fixes, max_gap_s, thresholds.max_knots))
    candidates = materialize(
        _find_candidate_leg_pairs(segments, thresholds.max_dist_m + 2 * TIE_TOLERANCE_M)
    )
    separation_m = distance_m(
        *(_interpolate_leg(col(leg), col("second")) for leg in ("one", "other"))
    )
    exploded_seconds = explode(sequence("from_ts", "to_ts"))
    min_distances = (
        candidates.withColumn("second", exploded_seconds)
        .groupBy(*PAIR)
        .agg(F.min(separation_m).alias("dist_m"))
    )
    return (
        candidates.join(
            materialize(min_distances.filter(col("dist_m") <= thresholds.max_dist_m)),
            list(PAIR),
        )
        .withColumn("second", exploded_seconds)
        .filter(separation_m <= col("dist_m") + TIE_TOLERANCE_M)
        .groupBy(*PAIR)
        .agg(F.min("second").alias("closest_ts"), F.min("dist_m").alias("dist_m"))
    )
