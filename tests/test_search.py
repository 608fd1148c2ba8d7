"""Test each collision search rule on dedicated vessels, and check the physical query plans."""

import re

import pytest
from pyspark.sql.functions import col

from tests.support import MARCH_START_TS, as_tuples, assert_rows, make_df, make_ping
from wakeline.config import Thresholds
from wakeline.operators.grouping import collapse_copies
from wakeline.operators.presentation import report_lines, trajectories
from wakeline.operators.search import CollisionSearch
from wakeline.operators.tracks import drop_jumps
from wakeline.plans.inputs import read_valid_pings
from wakeline.runtime import SLICE_SECONDS

HOUR = 3600


def make_track(mmsi: str, start_s: int, lats: list[float]) -> list[dict]:
    return [make_ping(mmsi, start_s + 60 * step, lat) for step, lat in enumerate(lats)]


def make_approach(
    mmsi: str, time_s: int, lat: float, from_lat: float, next_ping_s: int | None = None
) -> list[dict]:
    """Build a track that reaches `lat` at `time_s`, with an optional later ping slightly farther east."""
    track = [make_ping(mmsi, time_s - 600, from_lat), make_ping(mmsi, time_s, lat)]
    return track + (
        [make_ping(mmsi, time_s + next_ping_s, lat, 14.2001)] if next_ping_s else []
    )


def make_encounter(
    name: str, hour: int, seconds=(0, 0), next_ping_s=(None, None), lat_b=55.2001
) -> list[dict]:
    return [
        *make_approach(
            f"{name} a", hour * HOUR + seconds[0], 55.2, 55.18, next_ping_s[0]
        ),
        *make_approach(
            f"{name} b", hour * HOUR + seconds[1], lat_b, 55.22, next_ping_s[1]
        ),
    ]


PINGS = [
    *make_track("spike", HOUR - 180, [55.2, 55.203, 55.4, 55.209, 55.212]),
    *make_track("twice", 2 * HOUR - 120, [55.2, 55.203, 55.4, 55.209, 55.212]),
    make_ping("twice", 2 * HOUR, 55.4),
    *(make_ping("same second", 3 * HOUR, lat) for lat in (55.2, 55.3)),
    *make_track("moored with a spike", 4 * HOUR, [55.2, 55.4, 55.2, 55.204]),
    *(
        make_ping("eastbound", 5 * HOUR + 60 * step, lon=14.2 + 0.006 * step)
        for step in (0, 1)
    ),
    make_ping("lone", 6 * HOUR),
    *(
        make_ping("frequent", 7 * HOUR + offset_s, 55.2 + offset_s / 10000)
        for offset_s in (0, 59, 60)
    ),
    *make_encounter("both stop", 8),
    *make_encounter("one stops", 9, next_ping_s=(30, None), lat_b=55.2008),
    *make_encounter("both go on", 10, next_ping_s=(1, 7 * 86400)),
    *make_encounter(
        "heard at the event", 11, seconds=(0, 20), next_ping_s=(20, 5), lat_b=55.2002
    ),
    *make_encounter("too far", 12, lat_b=55.2009),
    *make_encounter("adjacent minutes", 13, seconds=(0, 119), lat_b=55.2003),
    *make_encounter("minutes apart", 14, seconds=(59, 120)),
    *make_approach("12", 15 * HOUR, 55.2, 55.18),
    *make_approach("012", 15 * HOUR, 55.2001, 55.22),
    make_ping("12", 15 * HOUR - 601, 55.1799),
]


@pytest.fixture(scope="module")
def search(spark):
    return CollisionSearch(make_df(spark, PINGS))


@pytest.fixture(scope="module")
def tracks(search):
    rows = search.tracks.orderBy("unix_ts", "lat").collect()
    return lambda mmsi: [
        row.lat for row in rows if row.mmsi == mmsi for _ in range(row.copies)
    ]


def test_jump_filter_drops_single_spike_and_next_ping(tracks):
    assert tracks("spike") == [55.2, 55.203, 55.212]


def test_jump_filter_drops_only_first_copy_of_duplicate_spike(tracks):
    assert tracks("twice") == [55.2, 55.203, 55.4, 55.212]


def test_jump_filter_keeps_pings_with_same_timestamp(tracks):
    assert tracks("same second") == [55.2, 55.3]


def test_movement_filter_runs_after_jump_filter_and_accepts_either_axis(tracks):
    assert (tracks("moored with a spike"), tracks("lone"), tracks("eastbound")) == (
        [],
        [],
        [55.2, 55.2],
    )


def test_downsampling_keeps_first_ping_per_minute(search):
    assert_rows(
        search.thinned.where("mmsi = 'frequent'").select(col("unix_ts") % HOUR),
        [(0,), (60,)],
    )


def test_collisions_are_ranked_by_distance_then_mmsi(search):
    expected = [
        "012",
        "both stop a",
        "heard at the event a",
        "adjacent minutes a",
        "one stops a",
    ]
    assert_rows(
        search.ranked.select("collision_rank", "mmsi_a"), enumerate(expected, 1)
    )


def test_later_pings_from_both_vessels_mark_near_miss_regardless_of_gap(search):
    assert_rows(
        search.near_misses.select("mmsi_a", "event_ts"),
        [("both go on a", MARCH_START_TS + 10 * HOUR)],
    )


def test_one_sided_bucket_offsets_miss_pair_when_lower_mmsi_reports_first(
    spark, search
):
    one_sided = CollisionSearch(
        make_df(spark, PINGS), Thresholds(bucket_offsets=(0, 1))
    )
    assert_rows(
        one_sided.encounters, search.encounters.where("mmsi_a <> 'adjacent minutes a'")
    )


def test_results_are_independent_of_row_order_slice_size_and_join_strategy(
    spark, search, tune
):
    expected = as_tuples(search.ranked)
    tune(SLICE_SECONDS, 1)
    tune("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_rows(
        CollisionSearch(make_df(spark, reversed(PINGS)).repartition(5)).ranked, expected
    )


def test_trajectory_window_bounds_are_inclusive(search):
    trajectories_df = trajectories(search.tracks, search.ranked.where("mmsi_b = '12'"))
    offsets_df = trajectories_df.select(
        "side", "seq", col("unix_ts") - MARCH_START_TS - 15 * HOUR
    )
    assert_rows(offsets_df, [("A", 1, -600), ("A", 2, 0), ("B", 1, -600), ("B", 2, 0)])


def test_empty_input_preserves_schema_and_reports_zero_collisions(spark, search):
    ranked_df = CollisionSearch(make_df(spark, [])).ranked
    assert ranked_df.dtypes == search.ranked.dtypes
    assert_rows(
        report_lines(ranked_df),
        enumerate(["=" * 62, "  COLLISIONS — 0 CANDIDATE(S)", "=" * 62, "=" * 62], 1),
    )


@pytest.fixture
def plan_of(capsys, tune):
    tune("spark.sql.maxMetadataStringLength", 10000)

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_cleaning_plan_uses_single_scan_filter_pushdown_and_sliced_windows(
    spark, data_root, plan_of
):
    pings_df = read_valid_pings(spark, f"{data_root}/sf0.001").select(
        "mmsi", "unix_ts", "lat", "lon", "sog"
    )
    plan = plan_of(drop_jumps(collapse_copies(pings_df)))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert "GreaterThanOrEqual(lat," in plan and "LessThanOrEqual(lon," in plan
    assert "ship_name" not in plan
    assert all(
        "_slice" in spec
        for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    )


def test_detection_uses_only_equi_joins_and_stays_in_the_jvm(search, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|SinglePartition",
        plan_of(search.collisions),
    )
