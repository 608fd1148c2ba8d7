"""Distance joins implemented as equi-joins on a spatial grid. Results match a brute-force cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from wakeline.config import MAP_CELL_DEG
from wakeline.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    may_be_within,
    position,
    unit_vector,
)
from wakeline.functions.grid import (
    CELL_KEY,
    MIN_CUBE_M,
    map_cell,
    containing_cube_key,
    explode_nearby_cubes,
)
from wakeline.functions.times import time_bucket
from wakeline.operators.crowds import salted_join
from wakeline.operators.grouping import collapse_copies, min_row_per_key
from wakeline.runtime import materialize

# Larger cubes and longer periods mean fewer replicated rows to shuffle, but more candidate pairs to filter. One replica
# costs about as much as fifty pairs. Within these bounds, each row is replicated to two to four join keys.
_DEFAULT_CUBE_SIDE_M = 1000.0
_LEAST_REACHES_PER_CUBE = 3
_MOST_REACHES_PER_CUBE = 8
_LAGS_PER_PERIOD = 3

# Tolerance that exceeds any floating-point difference between chord-based and haversine distances.
_CHORD_MARGIN_M = 1e-3


def cube_side_m(radius_m: float) -> float:
    """Return the grid cube side length for a search radius. This only affects performance."""
    return max(
        min(_DEFAULT_CUBE_SIDE_M, _MOST_REACHES_PER_CUBE * radius_m),
        _LEAST_REACHES_PER_CUBE * radius_m,
        MIN_CUBE_M,
    )


def near_pairs(
    pings: DataFrame,
    radius_m: float,
    bucket_offsets: Sequence[int],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Find pairs of pings from different vessels that are at most `radius_m` apart, anywhere on Earth.

    `pings` must have `mmsi`, `bucket`, `lat` and `lon`, and should be materialized. Each pair is returned once, with
    the shared `scope` columns, structs `a` and `b` holding the remaining columns, and `dist_m`. Side a has the
    smaller MMSI, and its bucket minus side b's is one of `bucket_offsets`.
    """
    side_m = cube_side_m(radius_m)
    ping = struct(*(name for name in pings.columns if name not in scope))
    max_lag = max(map(abs, bucket_offsets))
    buckets_per_period = max(_LAGS_PER_PERIOD * max_lag, 1)
    ping_period, last_period = (
        floor((col("bucket") + lag) / buckets_per_period) for lag in (0, max_lag)
    )
    indexed = pings.select(
        *scope,
        containing_cube_key(position(), side_m),
        ping_period.alias("period"),
        ping.alias("resident"),
    )
    # Probe forwards in time only, to reduce replication; the two sides are ordered by MMSI afterwards.
    probes = explode_nearby_cubes(pings, position(), radius_m, side_m).select(
        *scope,
        "cube",
        explode(sequence(ping_period, last_period)).alias("period"),
        ping.alias("visitor"),
    )

    indexed_ping = col("resident")
    probe_ping = col("visitor")
    positions = position("resident.{}"), position("visitor.{}")
    lag = indexed_ping.bucket - probe_ping.bucket
    indexed_is_a = (indexed_ping.mmsi < probe_ping.mmsi) & lag.isin(*bucket_offsets)
    probe_is_a = (
        (probe_ping.mmsi < indexed_ping.mmsi) & (lag > 0) & (-lag).isin(*bucket_offsets)
    )
    pairs = salted_join(indexed, probes, ["cube", "period", *scope]).filter(
        may_be_within(*positions, radius_m) & (lag >= 0) & (indexed_is_a | probe_is_a)
    )
    return pairs.select(
        *scope,
        when(indexed_is_a, indexed_ping).otherwise(probe_ping).alias("a"),
        when(indexed_is_a, probe_ping).otherwise(indexed_ping).alias("b"),
        distance_m(*positions).alias("dist_m"),
    ).filter(col("dist_m") <= radius_m)


def candidate_pairs(
    pings: DataFrame, radius_m: float, bucket_offsets: Sequence[int]
) -> DataFrame:
    """Return the pairs that pass a coarse filter: within `radius_m` both north-south and east-west.

    The two components are the terms of the haversine formula, so this is a superset of `near_pairs` at the same radius.
    """
    a, b = position("a.{}"), position("b.{}")
    lat_term = sin(radians(b.lat - a.lat) / 2) ** 2
    lon_term = (
        cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    )
    threshold = math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2) ** 2
    corner_dist_m = (
        2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(2 * threshold, 1)))
        + _CHORD_MARGIN_M
    )
    return near_pairs(pings, corner_dist_m, bucket_offsets).filter(
        greatest(lat_term, lon_term) <= threshold
    )


def _count_neighbours(pings: DataFrame, max_dist_m: float, side_m: float) -> DataFrame:
    """Add each ping's `neighbour_count` and `reach_m`, the distance to its nearest neighbour plus a small tolerance.

    Chord length between unit vectors is monotonic in distance and needs no trigonometry. Each ping also matches
    itself, so vessels without neighbours are not dropped by the join.
    """
    vector_cols = ("x", "y", "z")
    other_vector_cols = ("other_x", "other_y", "other_z")
    vector = unit_vector(position())
    indexed = pings.withColumns(dict(zip(vector_cols, vector))).select(
        "*", containing_cube_key(position(), side_m)
    )
    probes = explode_nearby_cubes(
        pings.withColumns(dict(zip(other_vector_cols, vector))),
        position(),
        max_dist_m,
        side_m,
    )
    probes = probes.select(
        "cube", "bucket", col("mmsi").alias("other_mmsi"), *other_vector_cols
    )

    dx, dy, dz = (
        col(left) - col(right) for left, right in zip(vector_cols, other_vector_cols)
    )
    chord = sqrt(dx * dx + dy * dy + dz * dz)
    min_chord = F.min(when(col("mmsi") != col("other_mmsi"), chord))
    radius_m = 2 * EARTH_RADIUS_M * asin(min_chord / 2) + _CHORD_MARGIN_M
    return (
        salted_join(indexed, probes, ["cube", "bucket"])
        .filter(chord <= 2 * math.sin(min(max_dist_m / EARTH_RADIUS_M, math.pi) / 2))
        .groupBy(*pings.columns)
        .agg((count("*") - 1).alias("neighbour_count"), radius_m.alias("reach_m"))
    )


def nearest_neighbours(pings: DataFrame, max_dist_m: float) -> DataFrame:
    """Return the `neighbour_count` within `max_dist_m`, the `nearest_mmsi` and its `dist_m` per vessel and bucket.

    `pings` must have one position per `mmsi` and `bucket`, and should be materialized. The first pass aggregates pairs
    to a count and a minimum distance per ping; tracking the MMSI too would force Spark to sort all pairs. A second
    pass, bounded by the nearest-neighbour distance, then finds the smallest MMSI at that distance.
    """
    side_m = cube_side_m(max_dist_m)
    neighbour_counts = materialize(_count_neighbours(pings, max_dist_m, side_m))
    is_isolated = col("neighbour_count") == 0
    probes = explode_nearby_cubes(
        neighbour_counts.filter(~is_isolated), position(), col("reach_m"), side_m
    )
    indexed = pings.select(
        "*", containing_cube_key(position(), side_m)
    ).withColumnsRenamed({name: f"nearest_{name}" for name in ("mmsi", "lat", "lon")})
    positions = position(), position("nearest_{}")
    candidates = (
        salted_join(indexed, probes, ["cube", "bucket"])
        .filter(
            may_be_within(*positions, col("reach_m"))
            & (col("mmsi") != col("nearest_mmsi"))
        )
        .withColumn("dist_m", distance_m(*positions))
        .filter(col("dist_m") <= col("reach_m"))
    )
    keys = ["mmsi", "bucket", "neighbour_count"]
    nearest = min_row_per_key(candidates, keys, ["dist_m", "nearest_mmsi"]).select(
        *keys, "nearest_mmsi", "dist_m"
    )
    return nearest.unionByName(
        neighbour_counts.filter(is_isolated).select(*keys), allowMissingColumns=True
    )


def pings_near_events(
    pings: DataFrame, events: DataFrame, max_dist_m: float, bucket_s: int
) -> DataFrame:
    """Join each event to the distinct pings within `max_dist_m` of it, adding their `copies` and `dist_m`.

    An event is located at `scene_lat`, `scene_lon` and spans `from_ts` to `to_ts`. It is replicated to every cube in
    range and every `bucket_s` time bucket it overlaps, and only pings with those join keys are shuffled.
    """
    side_m = cube_side_m(max_dist_m)
    join_keys = ["cube", "bucket"]
    buckets = sequence(
        time_bucket(col("from_ts"), bucket_s), time_bucket(col("to_ts"), bucket_s)
    )
    event_cubes = explode_nearby_cubes(events, position("scene_{}"), max_dist_m, side_m)
    probes = materialize(event_cubes.withColumn("bucket", explode(buckets)))
    indexed = pings.select(
        "*",
        containing_cube_key(position(), side_m),
        time_bucket(col("unix_ts"), bucket_s).alias("bucket"),
    )
    candidates = materialize(
        collapse_copies(
            indexed.join(probes.select(*join_keys).distinct(), join_keys, "left_semi")
        )
    )
    return (
        salted_join(candidates, probes, join_keys)
        .withColumn("dist_m", distance_m(position(), position("scene_{}")))
        .filter(
            col("unix_ts").between(col("from_ts"), col("to_ts"))
            & (col("dist_m") <= max_dist_m)
        )
        .drop(*join_keys)
    )


def neighbor_cells(
    pings: DataFrame, bucket_offsets: Sequence[int], cell_deg: float = MAP_CELL_DEG
) -> DataFrame:
    """Explode each ping across its 3 x 3 neighbourhood of map cells and each bucket offset.

    `lat_cell` and `lon_cell` hold the ping's own cell; `near_lat_cell`, `near_lon_cell` and `near_bucket` hold the
    cell and bucket it is replicated to.
    """
    exploded = pings.withColumns(map_cell(position(), cell_deg))
    for name, offsets in (
        *((axis, (-1, 0, 1)) for axis in CELL_KEY),
        ("bucket", sorted(set(bucket_offsets))),
    ):
        exploded = exploded.withColumn(
            f"near_{name}", explode(array(*(col(name) + offset for offset in offsets)))
        )
    return exploded
