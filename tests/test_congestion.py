"""Check tiled pair counts for adjacent grid cells against brute-force enumeration."""

import math
import random
from collections import Counter
from itertools import permutations

from pyspark.sql.functions import col, floor

from tests.support import assert_rows, make_df, metres_between, make_ping
from wakeline.analytics import traffic
from wakeline.config import MAP_CELL_DEG, Thresholds
from wakeline.operators.search import CollisionSearch
from wakeline.runtime import BURST_ROWS


def get_cell_minute_key(ping):
    return (
        math.floor(ping["lat"] / MAP_CELL_DEG),
        math.floor(ping["lon"] / MAP_CELL_DEG),
        ping["unix_ts"] // 60,
    )


def test_pairs_are_counted_once_across_tile_and_id_range_boundaries(spark, tune):
    tune(BURST_ROWS, 7)
    rng = random.Random(1)
    pings = [
        make_ping(
            f"ship {i}", 60 * minute, rng.randint(-6, 6) / 45, rng.randint(-6, 6) / 45
        )
        for i in range(40)
        for minute in range(-3, 3)
    ]
    pairs = [
        (a, b)
        for a, b in permutations(pings, 2)
        if a["mmsi"] < b["mmsi"]
        and all(
            abs(x - y) <= 1
            for x, y in zip(get_cell_minute_key(a), get_cell_minute_key(b))
        )
    ]
    ping_counts = Counter(get_cell_minute_key(ping)[:2] for ping in pings)
    candidate_counts = Counter(get_cell_minute_key(a)[:2] for a, _ in pairs)
    match_counts = Counter(
        get_cell_minute_key(a)[:2] for a, b in pairs if metres_between(a, b) <= 100
    )
    actual_df = traffic.compute_cell_congestion(
        CollisionSearch(make_df(spark, pings), Thresholds(max_knots=1e9))
    )
    assert_rows(
        actual_df,
        [
            (*cell, ping_counts[cell], candidate_counts[cell], match_counts[cell])
            for cell in ping_counts
        ],
    )


def test_tile_assignment_replicates_few_rows_on_dense_grid(spark):
    row_id = col("id")
    grid_columns = {
        "bucket": row_id % 200,
        "lat_cell": floor(row_id / 200) % 50,
        "lon_cell": floor(row_id / 10_000),
    }
    assert (
        traffic._assign_tiles(spark.range(500_000).withColumns(grid_columns)).count()
        < 1.1 * 500_000
    )
