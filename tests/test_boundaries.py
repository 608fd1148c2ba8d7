"""The evidence and behaviour analyses on made-up situations, worked out by hand on each side of a limit."""

import math

import pytest
from pyspark.sql.functions import col, substring_index, timestamp_seconds

from tests.support import (
    METRES_PER_DEGREE,
    MARCH_START_TS,
    assert_rows,
    make_df,
    make_ping,
)
from wakeline.analytics.approaches import projected_risks, find_closest_approaches
from wakeline.analytics.backtest import backtest
from wakeline.analytics.evidence import (
    disappearances,
    encounter_kinematics,
    encounter_outcomes,
)
from wakeline.analytics.identity import mirrored_ids
from wakeline.analytics.voyages import find_area_visits, stops
from wakeline.operators.search import CollisionSearch
from wakeline.operators.validation import valid_pings

KNOT_MS = 1852 / 3600
CASE_SPACING_S = 36000


def make_encounter(cog_a: float = 0.0, cog_b: float = 0.0) -> list[dict]:
    """Ships a and b close in and are 56 m apart at second 0."""
    approach = [make_ping("a", -700, 55.18), make_ping("b", -700, 55.22)]
    return [
        *approach,
        make_ping("a", 0, 55.2, cog=cog_a),
        make_ping("b", 0, 55.2005, cog=cog_b),
    ]


def make_cases_feed(spark, cases: dict[str, list[dict]]):
    """The cases one after the other, each with its name before its ships' ids."""
    pings = [
        row
        | {
            "mmsi": f"{name}/{row['mmsi']}",
            "unix_ts": row["unix_ts"] + number * CASE_SPACING_S,
        }
        for number, (name, rows) in enumerate(cases.items())
        for row in rows
    ]
    return make_df(spark, pings)


def extract_case_name(column: str = "mmsi_a"):
    return substring_index(column, "/", 1)


def second(column: str):
    return (col(column) - MARCH_START_TS) % CASE_SPACING_S


def check(spark, analyse, columns, cases, key="mmsi_a"):
    """Each case is its pings and then the rows that it must give."""
    found = analyse(
        make_cases_feed(spark, {name: rows[0] for name, rows in cases.items()})
    ).select(extract_case_name(key), *columns)
    assert_rows(
        found, [(name, *row) for name, rows in cases.items() for row in rows[1:]]
    )


def wrap_search_analysis(analyse):
    return lambda feed: analyse(CollisionSearch(valid_pings(feed)), feed)


def test_every_cause_of_a_disappearance(spark):
    def then(*pings):
        return [*make_encounter(), make_ping("b", 60, 55.197), *pings]

    moored = {"nav_status": "Moored"}
    cases = {
        "sank": [
            then(make_ping("a", 0, **moored), make_ping("a", 1801, **moored)),
            ("A", "silent", 0),
        ],
        "lost its position": [
            then(make_ping("a", 1, 91.0, 181.0)),
            ("A", "position", 1),
        ],
        "left the circle": [
            then(make_ping("a", 1800, 56.1), make_ping("a", 1800, 56.1)),
            ("A", "radius", 2),
        ],
        "moored": [
            then(make_ping("a", 5, sog=0.0), make_ping("a", 6, sog=0.0, **moored)),
            ("A", "nav_status", 1),
        ],
        "became a buoy": [
            then(make_ping("a", 5, mobile_type="AtoN")),
            ("A", "mobile_type", 1),
        ],
        "became a tug": [
            then(make_ping("a", 5, ship_type="Tug")),
            ("A", "ship_type", 1),
        ],
        "stopped": [
            then(
                make_ping("a", 5, **moored),
                make_ping("a", 6, sog=0.0),
                make_ping("a", 7, sog=None),
            ),
            ("A", "speed", 2),
        ],
        "jumped": [then(make_ping("a", 5, 55.5)), ("A", "jump", 1)],
        "moved on": [then(make_ping("a", 60, 55.203))],
    }
    check(
        spark,
        wrap_search_analysis(disappearances),
        ["side", "cause", "cause_pings"],
        cases,
    )


def test_outcomes_look_from_61_to_600_seconds_after_the_event(spark):
    adrift = {"nav_status": "Not under command"}
    cases = {
        "outside": [
            [*make_encounter(), make_ping("a", 60, 55.203), make_ping("b", 601)],
            ("silent", "silent", False, True),
        ],
        "inside": [
            [
                *make_encounter(),
                make_ping("a", 61, **adrift),
                make_ping("b", 600, **adrift),
            ],
            ("moving", "moving", True, True),
        ],
        "no speed": [
            [
                *make_encounter(),
                make_ping("a", 61, sog=102.3, **adrift),
                make_ping("b", 61, sog=None),
                make_ping("b", 62, sog=0.0),
            ],
            ("stopped", "stopped", True, False),
        ],
        "sailed on": [
            [*make_encounter(), make_ping("a", 61, 55.203), make_ping("b", 600)],
            ("moving", "moving", False, False),
        ],
    }
    check(
        spark,
        wrap_search_analysis(encounter_outcomes),
        ["outcome_a", "outcome_b", "is_collision", "disputed"],
        cases,
    )


def test_situations_change_at_their_angles(spark):
    cases = {
        "opposed": [make_encounter(350.0, 160.0), (170.0, "head_on")],
        "nearly opposed": [make_encounter(0.0, 169.9), (169.9, "crossing")],
        "nearly alongside": [make_encounter(10.0, 77.6), (67.6, "crossing")],
        "alongside": [make_encounter(330.0, 37.5), (67.5, "overtaking")],
        "no course": [make_encounter(360.0, 0.0), (None, "unknown")],
    }
    check(
        spark,
        wrap_search_analysis(encounter_kinematics),
        ["course_angle", "situation"],
        cases,
    )


def test_speeds_are_averaged_over_600_seconds_to_either_side(spark):
    speeds = {-601: 50.0, -600: 4.0, -5: 102.3, 1: 0.0, 600: 3.0, 601: 50.0}
    pings = [
        *make_encounter(),
        *(make_ping("a", at, None, None, sog=sog) for at, sog in speeds.items()),
    ]
    columns = ["sog_before_a", "sog_after_a", "sog_before_b", "sog_after_b"]
    check(
        spark,
        wrap_search_analysis(encounter_kinematics),
        columns,
        {"slowed": [pings, (7.0, 1.5, 10.0, None)]},
    )


def test_a_risk_needs_a_pass_within_100_m_in_the_next_600_seconds(spark):
    def head_on(
        seconds: float, beside_m: float = 0.0, sog: float = 2.0, later_s: int = 0
    ) -> list[dict]:
        ahead_deg = (2 * seconds + later_s) * sog * KNOT_MS / METRES_PER_DEGREE
        other = make_ping(
            "b",
            later_s,
            ahead_deg / 2,
            beside_m / METRES_PER_DEGREE,
            sog=sog,
            cog=180.0,
        )
        return [make_ping("a", 0, -ahead_deg / 2, 0.0, sog=sog), other]

    cases = {
        "just in time": [head_on(599.9), (0, 599.9, 0.0)],
        "too late": [head_on(600.1)],
        "just near enough": [head_on(100, 99.9), (0, 100.0, 99.9)],
        "too wide": [head_on(100, 100.1)],
        "past each other": [head_on(-1)],
        "beyond a mile": [head_on(181, sog=10.0)],
        "heard later": [head_on(50, later_s=59), (59, 50.0, 0.0)],
        "in the next minute": [head_on(50, later_s=60)],
        "in convoy": [[make_ping("a", 0), make_ping("b", 0, 55.2001)]],
    }
    check(spark, projected_risks, [second("event_ts"), "tcpa_s", "cpa_m"], cases)


def test_ships_are_compared_only_along_short_plausible_legs(spark):
    def passing(
        beside_m: float, leg_s: int = 180, way_m: float = 900.0, delay_s: int = 0
    ) -> list[dict]:
        half_deg = way_m / 2 / METRES_PER_DEGREE
        waiting = [
            make_ping("b", at + delay_s, beside_m / METRES_PER_DEGREE, 0.0)
            for at in (0, 180)
        ]
        return [
            make_ping("a", 0, 0.0, -half_deg),
            make_ping("a", leg_s, 0.0, half_deg),
            *waiting,
        ]

    cases = {
        "between reports": [passing(99.9), (90, 99.9)],
        "too wide": [passing(100.1)],
        "too long a gap": [passing(10, leg_s=181)],
        "just under 60 knots": [passing(10, leg_s=60, way_m=1850), (30, 10.0)],
        "too fast": [passing(10, leg_s=60, way_m=1854)],
        "side by side": [passing(10, way_m=0, delay_s=20), (20, 10.0)],
        "one second in common": [passing(10, way_m=0, delay_s=180), (180, 10.0)],
        "one after the other": [passing(10, way_m=0, delay_s=181)],
    }
    columns = [second("closest_ts"), "dist_m"]
    check(
        spark,
        lambda feed: find_closest_approaches(
            feed.select("mmsi", "unix_ts", "lat", "lon")
        ),
        columns,
        cases,
    )


def test_a_stop_lasts_600_seconds_and_survives_1800_of_silence(spark):
    def still(*seconds: int, **other) -> list[dict]:
        return [make_ping("a", at, sog=0.0, **other) for at in seconds]

    cases = {
        "long enough": [
            [*still(0), *still(600, nav_status="Moored"), make_ping("a", 9000)],
            (0, 600, 2, 1, True),
        ],
        "too short": [still(0, 599)],
        "silent": [
            still(0, 1800, 3601, 4201),
            (0, 1800, 2, 2, False),
            (3601, 4201, 2, 2, False),
        ],
        "nudged": [[*still(0, 500, 700), make_ping("a", 550, sog=0.1)]],
        "speed unknown": [
            [*still(0, 0, 700), make_ping("a", 550, sog=102.3)],
            (0, 700, 2, 2, False),
        ],
    }
    columns = [
        second("start_ts"),
        second("end_ts"),
        "fix_count",
        "engine_fixes",
        "moved_again",
    ]
    check(spark, stops, columns, cases, "mmsi")


def test_a_visit_ends_outside_the_circle_or_after_1800_seconds_of_silence(spark):
    areas = make_df(
        spark,
        [(1, 0.0, 180.0, 1.0)],
        "area_id long, center_lat double, center_lon double, radius_nm double",
    )

    def at(time: int, east_nm: float = 0.0) -> dict:
        return make_ping(
            "a", time, 0.0, math.remainder(180 + math.degrees(east_nm / 3440.065), 360)
        )

    cases = {
        "across": [
            [at(0, -1.001), at(10, -0.999), at(20, 0.999), at(1820, 1.001)],
            (10, 20, 2, "exit"),
        ],
        "gone": [[at(0), at(1801, 2.0)], (0, 0, 1, "silence")],
        "quiet": [
            [at(0), at(1800), at(3601)],
            (0, 1800, 2, "silence"),
            (3601, 3601, 1, "silence"),
        ],
        "out and back": [
            [at(0), at(1, 2.0), at(2)],
            (0, 0, 1, "exit"),
            (2, 2, 1, "silence"),
        ],
    }
    columns = [second("enter_ts"), second("leave_ts"), "fix_count", "ended_by"]
    check(spark, lambda feed: find_area_visits(feed, areas), columns, cases, "mmsi")


def test_an_id_mirrors_another_from_ten_equal_fixes(spark):
    def track(mmsi: str, count: int, late_s: int = 0) -> list[dict]:
        return [
            make_ping(mmsi, 10 * step + late_s, 55 + step / 1000)
            for step in range(count)
        ]

    cases = {
        "ten": [
            track("a", 12) + track("b", 10) * 2 + [make_ping("b", 500)],
            ("ten/a", 0, 90, 10, 11),
        ],
        "nine": [track("a", 12) + track("b", 9) * 2],
        "in its wake": [track("a", 12) + track("b", 12, late_s=1)],
        "three": [
            track("a", 10) + track("b", 10) + track("c", 10),
            *[("three/a", 0, 90, 10, 10)] * 2,
        ],
    }
    columns = [
        "original_mmsi",
        second("first_ts"),
        second("last_ts"),
        "shared_fixes",
        "fix_count",
    ]
    check(spark, mirrored_ids, columns, cases, "mmsi")


@pytest.mark.parametrize(
    ("collided", "outcomes"),
    [
        (1, ("false_negative", "true_positive")),
        (0, ("true_negative", "false_positive")),
        (None, (None, None)),
    ],
)
def test_a_backtest_names_the_step_that_lost_each_meeting(spark, collided, outcomes):
    cases = {
        "no_pair": make_encounter(),
        "unheard": [*make_encounter()[:3], make_ping("b", -1)],
        "filtered": [*make_encounter()[:3], make_ping("b", 0, sog=0.0)],
        "cleaned": make_encounter()[1:],
        "not_close": [*make_encounter()[:3], make_ping("b", 0, 55.201)],
        "closer_elsewhere": [
            *make_encounter(),
            make_ping("a", 1201),
            make_ping("b", 1200),
        ],
        "moved_on": [*make_encounter(), make_ping("a", 5000), make_ping("b", 9000)],
        "flagged": make_encounter(),
    }
    rows = [
        (n, f"{name}/b", f"{name}/a" if n else None, collided)
        for n, name in enumerate(cases)
    ]
    reviews = make_df(
        spark, rows, "review_id long, own_mmsi string, other_mmsi string, collided int"
    )
    timed = reviews.withColumn(
        "occurred_at",
        timestamp_seconds(MARCH_START_TS + 600 + col("review_id") * CASE_SPACING_S),
    )
    expected = [(n, name, outcomes[name == "flagged"]) for n, name in enumerate(cases)]
    assert_rows(backtest(timed, make_cases_feed(spark, cases)), expected)
