"""Check time-based lookups against a linear scan of each track."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds

from tests.support import MARCH_START_TS, as_tuples, assert_rows, make_df, make_ping
from wakeline.analytics.requests import lookup_positions, lookup_track_slices
from wakeline.operators import lookups
from wakeline.operators.lookups import track_slice, with_later_pings
from wakeline.runtime import CROWD_ROWS, materialize

_rng = random.Random(4)
PINGS = [
    make_ping(
        _rng.choice("112"), _rng.randrange(0, 6000, 50), _rng.choice([55.0, 55.1])
    )
    for _ in range(300)
]
MAX_WINDOW_S = 2**31 - 1


def make_requests_df(spark, requests):
    df = make_df(
        spark, requests, "request_id bigint, mmsi string, second bigint, window_s int"
    )
    return df.withColumn(
        "center_ts", timestamp_seconds(MARCH_START_TS + col("second"))
    ).drop("second")


def fixes_within(mmsi, second, window_s):
    vessel_pings = (row for row in PINGS if row["mmsi"] == mmsi and second is not None)
    fixes = sorted((row["unix_ts"], row["lat"], row["lon"]) for row in vessel_pings)
    return [
        fix
        for fix in fixes
        if abs(fix[0] - MARCH_START_TS - second)
        <= (600 if window_s is None else window_s)
    ]


@pytest.mark.parametrize("longest", [2000, MAX_WINDOW_S])
def test_track_slices_handle_overlapping_duplicate_and_unmatched_requests(
    spark, longest
):
    request_params = [
        (mmsi, second, window_s)
        for mmsi in ("1", "1", "2", "3", None)
        for second in (-700, 900, 2725, 10**8, None)
        for window_s in (-50, 0, 100, None, longest)
    ]
    requests = [
        (request_id, *request) for request_id, request in enumerate(request_params)
    ]
    expected = [
        (request_id, seq, request[0], *fix)
        for request_id, *request in requests
        for seq, fix in enumerate(fixes_within(*request), 1)
    ]
    assert_rows(
        lookup_track_slices(make_df(spark, PINGS), make_requests_df(spark, requests)),
        expected,
    )


def test_duplicate_requests_are_spread_across_partitions(spark, tune):
    tune(CROWD_ROWS, 10)
    requests_df = make_requests_df(
        spark, [(request_id, "1", 400, 300) for request_id in range(500)]
    )
    partition_counts = Counter(
        as_tuples(
            lookup_track_slices(make_df(spark, PINGS), requests_df).select(
                spark_partition_id()
            )
        )
    )
    assert partition_counts.total() == 500 * len(fixes_within("1", 400, 300))
    assert max(partition_counts.values()) < partition_counts.total() / 3


def test_max_window_for_unknown_mmsi_generates_no_slots(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        lookups, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    assert lookup_track_slices(
        make_df(spark, PINGS),
        make_requests_df(spark, [(1, "unknown", 0, MAX_WINDOW_S)]),
    ).isEmpty()
    assert captured_dfs[0].columns == ["mmsi", "_slot"] and captured_dfs[0].isEmpty()


def test_track_slice_is_sorted(spark):
    assert as_tuples(
        track_slice(make_df(spark, PINGS), "1", MARCH_START_TS + 900).drop("ts")
    ) == fixes_within("1", 900, None)


def test_position_lookup_covers_every_basis(spark):
    pings_df = make_df(
        spark,
        [
            make_ping("1", 0, 10.0, 179.0),
            make_ping("1", 0, 11.0, 0.0),
            make_ping("1", 40000, 14.0, -177.0),
        ],
    )
    cases = {
        (0, 0): ("exact", 10.0, 179.0),
        (0, -1): ("none", None, None),
        (600, None): ("previous", 10.0, 179.0),
        (601, None): ("none", None, None),
        (39000, 1000): ("next", 14.0, -177.0),
        (10000, 30000): ("interpolated", 11.0, -180.0),
        (10**8, MAX_WINDOW_S): ("previous", 14.0, -177.0),
        (None, MAX_WINDOW_S): ("none", None, None),
    }
    requests_df = make_requests_df(
        spark, [(request_id, "1", *case) for request_id, case in enumerate(cases)]
    )
    actual_df = lookup_positions(pings_df, requests_df).select(
        "request_id", "basis", "lat", "lon"
    )
    assert_rows(
        actual_df,
        [(request_id, *expected) for request_id, expected in enumerate(cases.values())],
    )


def test_later_pings_are_strictly_later_and_include_duplicates(spark):
    tracks_df = make_df(
        spark,
        [("1", 10, 2), ("1", 11, 3), ("1", 10**6, 1)],
        "mmsi string, unix_ts bigint, copies bigint",
    )
    events_df = make_df(
        spark,
        [("1", 9), ("1", 10), ("1", 10), ("1", 10**6), ("2", 0)],
        "mmsi string, at bigint",
    )
    actual_df = with_later_pings(events_df, "at", tracks_df).select(
        "later_pings", "first_later_ts", "last_later_ts"
    )
    assert_rows(
        actual_df,
        [
            (6, 10, 10**6),
            (4, 11, 10**6),
            (4, 11, 10**6),
            (0, None, None),
            (0, None, None),
        ],
    )
