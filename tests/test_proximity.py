"""Check grid-based spatial joins against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    METRES_PER_DEGREE,
    as_tuples,
    assert_rows,
    make_df,
    metres_between,
)
from wakeline.operators.geofences import with_areas
from wakeline.operators.proximity import (
    near_pairs,
    nearest_neighbours,
    pings_near_events,
)
from wakeline.runtime import CROWD_ROWS

SCHEMA = "mmsi string, bucket bigint, lat double, lon double"


def make_random_pings(
    lat: float, lon: float, radius_m: float, count: int = 120
) -> list[dict]:
    """Generate pings across many vessels and time buckets, at random bearings and distances from (lat, lon)."""
    rng, points = random.Random(5), []
    lat_rotation = complex(math.cos(math.radians(lat)), math.sin(math.radians(lat)))
    for i in range(count):
        angle = rng.uniform(0, radius_m) / 6371000
        bearing = rng.uniform(0, 2 * math.pi)
        meridian = lat_rotation * complex(
            math.cos(angle), math.sin(angle) * math.cos(bearing)
        )
        east = math.sin(angle) * math.sin(bearing)
        points.append(
            {
                "mmsi": str(i // 8),
                "bucket": i % 8 - 4,
                "lat": math.degrees(
                    math.atan2(meridian.imag, math.hypot(meridian.real, east))
                ),
                "lon": math.remainder(
                    lon + math.degrees(math.atan2(east, meridian.real)), 360
                ),
            }
        )
    return points


def brute_force_close_pairs(points, max_dist_m, offsets):
    return [
        (a["mmsi"], a["bucket"], b["mmsi"], b["bucket"])
        for a, b in permutations(points, 2)
        if a["mmsi"] < b["mmsi"]
        and a["bucket"] - b["bucket"] in offsets
        and metres_between(a, b) <= max_dist_m
    ]


def collect_pair_keys(pairs_df):
    return pairs_df.select("a.mmsi", "a.bucket", "b.mmsi", "b.bucket").collect()


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    lat=st.floats(-90, 90),
    lon=st.floats(-180, 180),
    max_dist_m=st.sampled_from([1.0, 100.0, 1852.0, 300_000.0]),
    offsets=st.sets(st.integers(-3, 3), min_size=1).map(tuple),
)
@example(lat=90, lon=0, max_dist_m=100.0, offsets=(-1, 0, 1))
@example(lat=-89.999, lon=77, max_dist_m=100.0, offsets=(0, 1))
@example(lat=0, lon=180, max_dist_m=100.0, offsets=(-1, 0, 1))
@example(lat=0, lon=0, max_dist_m=15_000_000.0, offsets=(0,))
def test_near_pairs_match_brute_force_at_any_location(
    spark, lat, lon, max_dist_m, offsets
):
    points = make_random_pings(lat, lon, 4 * max_dist_m, 240)
    expected = brute_force_close_pairs(points, max_dist_m, offsets)
    assert expected
    assert_rows(
        collect_pair_keys(
            near_pairs(make_df(spark, points, SCHEMA), max_dist_m, offsets)
        ),
        expected,
    )


def test_zero_max_distance_matches_identical_positions(spark):
    points_df = make_df(
        spark, [("1", 0, 5.0, 5.0), ("2", 0, 5.0, 5.0), ("3", 0, 5.0, 5.000001)], SCHEMA
    )
    assert_rows(collect_pair_keys(near_pairs(points_df, 0, [0])), [("1", 0, "2", 0)])


def test_skewed_cell_is_spread_across_partitions_without_losing_pairs(spark, tune):
    tune(CROWD_ROWS, 10)
    skewed_points = [
        point | {"mmsi": str(i), "bucket": 0}
        for i, point in enumerate(make_random_pings(55.2, 14.2, 5, 300))
    ]
    points = skewed_points + make_random_pings(10, 10, 400)
    pairs_df = near_pairs(make_df(spark, points, SCHEMA), 100, (-1, 0, 1))
    assert_rows(
        collect_pair_keys(pairs_df), brute_force_close_pairs(points, 100, (-1, 0, 1))
    )
    partition_counts = Counter(as_tuples(pairs_df.select(spark_partition_id())))
    assert max(partition_counts.values()) < partition_counts.total() / 3


@pytest.mark.parametrize(
    ("lat", "lon"), [(55.2, 14.2), (-31.4, -180.0), (89.999, 40.0)]
)
def test_area_join_matches_brute_force_for_wide_range_of_radii(spark, lat, lon):
    points = [
        point
        for radius_m in (5e3, 2e5, 2e7)
        for point in make_random_pings(lat, lon, radius_m)
    ]
    areas = [
        (area_id, lat, lon, radius_nm)
        for area_id, radius_nm in enumerate(
            [-1.0, 0.0, 1.0, 1.0, 30.0, 2000.0, 20000.0]
        )
    ]
    joined_df = with_areas(
        make_df(spark, points, SCHEMA),
        make_df(
            spark,
            areas,
            "area_id bigint, center_lat double, center_lon double, radius_nm double",
        ),
    )
    expected = [
        (area_id, point["lat"], point["lon"])
        for area_id, _, _, radius_nm in areas
        for point in points
        if metres_between(point, {"lat": lat, "lon": lon}) / 6371000 * 3440.065
        <= radius_nm
    ]
    assert_rows(joined_df.select("area_id", "lat", "lon"), expected)


@pytest.mark.parametrize(("lat", "lon"), [(55.2, 14.2), (90.0, 0.0), (0.0, 180.0)])
def test_nearest_neighbours_match_brute_force_with_ties_and_skew(spark, tune, lat, lon):
    tune(CROWD_ROWS, 10)
    points = make_random_pings(lat, lon, 7000, 400)
    points += [point | {"mmsi": f"twin {point['mmsi']}"} for point in points[::3]]
    expected = []
    for point in points:
        candidates = (
            other
            for other in points
            if other["bucket"] == point["bucket"] and other is not point
        )
        neighbours = [
            (dist_m, other["mmsi"])
            for other in candidates
            if (dist_m := metres_between(point, other)) <= 1852
        ]
        expected.append(
            (
                point["mmsi"],
                point["bucket"],
                len(neighbours),
                *min(neighbours, default=(None, None))[::-1],
            )
        )
    assert_rows(nearest_neighbours(make_df(spark, points, SCHEMA), 1852), expected)


def test_pings_near_events_includes_time_bounds_and_excludes_pings_outside_radius(
    spark,
):
    pings = [
        (second, 55 + dist_m / METRES_PER_DEGREE, 14.0)
        for second in (99, 100, 700, 701)
        for dist_m in (499, 501)
    ]
    events_df = make_df(
        spark,
        [(55.0, 14.0, 100, 700)],
        "scene_lat double, scene_lon double, from_ts bigint, to_ts bigint",
    )
    nearby_df = pings_near_events(
        make_df(spark, pings, "unix_ts bigint, lat double, lon double"),
        events_df,
        500,
        300,
    )
    assert_rows(nearby_df.select("unix_ts", "dist_m"), [(100, 499.0), (700, 499.0)])
