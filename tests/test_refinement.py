"""Check the recursive track operators against sequential Python references, on whole and block-split tracks."""

import math
import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.support import assert_rows, make_df, metres_between, run_sql
from wakeline.analytics.refinement import judge_by_last_good_fix, simplify, smooth
from wakeline.plans import inputs_sql, tracks
from wakeline.runtime import TASK_ROWS

SCHEMA = "mmsi string, unix_ts bigint, lat double, lon double"


def make_random_walk(
    mmsi: str, count: int, spike_share: float = 0.0, gaps=(5, 10, 30)
) -> list[dict]:
    rng, fixes = random.Random(mmsi), []
    ts, lat, lon, course = 0, 55.0, 14.0, 0.0
    for _ in range(count):
        gap_s = rng.choice(gaps)
        course = course + rng.gauss(0, 0.3)
        ts = ts + gap_s
        lat = lat + 4e-5 * gap_s * math.cos(course)
        lon = lon + 7e-5 * gap_s * math.sin(course)
        error = 0.03 if rng.random() < spike_share else rng.gauss(0, 3e-5)
        fixes.append({"mmsi": mmsi, "unix_ts": ts, "lat": lat + error, "lon": lon})
    return fixes


FIXES = [
    *make_random_walk("winding", 400, gaps=(2, 3)),
    *make_random_walk("spiky", 150, spike_share=0.2),
    *make_random_walk("broken", 60, gaps=(30, 30, 600, 601)),
    *make_random_walk("single", 1),
    *(
        {"mmsi": "straight", "unix_ts": step, "lat": 55 + step / 1e5, "lon": 14.0}
        for step in range(250)
    ),
    *(
        {"mmsi": "two boats", "unix_ts": step, "lat": 55.0 + step % 2, "lon": 14.0}
        for step in range(1, 380)
    ),
    *(
        {"mmsi": "tied", "unix_ts": 60 * step, "lat": lat, "lon": 14.0}
        for step, lat in enumerate([55, 55.0003, 55.0003, 55])
    ),
]


def knots_between(start: dict, end: dict) -> float:
    return (
        metres_between(start, end)
        / 6371000
        * 3440.065
        / ((end["unix_ts"] - start["unix_ts"]) / 3600)
    )


def split_tracks(fixes):
    sorted_fixes = sorted(fixes, key=lambda fix: (fix["mmsi"], fix["unix_ts"]))
    return [list(track) for _, track in groupby(sorted_fixes, lambda fix: fix["mmsi"])]


def split_runs(fixes):
    for track in split_tracks(fixes):
        runs = [track[:1]]
        for prev_fix, fix in pairwise(track):
            if (
                fix["unix_ts"] - prev_fix["unix_ts"] > 600
                or knots_between(prev_fix, fix) > 60
            ):
                runs.append([])
            runs[-1].append(fix)
        yield from enumerate(runs, 1)


def judged_in_one_pass(fixes):
    for anchor, *remaining in split_tracks(fixes):
        yield *anchor.values(), True, None
        for fix in remaining:
            accepted = knots_between(anchor, fix) <= 60
            yield *fix.values(), accepted, anchor["unix_ts"]
            anchor = fix if accepted else anchor


def smoothed_with_matrices(fixes):
    for run_no, run in split_runs(fixes):
        state = np.array([[run[0]["lat"], run[0]["lon"]], [0.0, 0.0]])
        covariance = np.eye(2)
        yield run[0]["mmsi"], run_no, run[0]["unix_ts"], *state[0].tolist()
        for prev_fix, fix in pairwise(run):
            dt = fix["unix_ts"] - prev_fix["unix_ts"]
            transition = np.array([[1, dt], [0, 1]])
            noise = 0.001 * np.array([[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]])
            state = transition @ state
            covariance = transition @ covariance @ transition.T + noise
            gain = covariance[:, :1] / (covariance[0, 0] + 1)
            state = state + gain * ([fix["lat"], fix["lon"]] - state[0])
            covariance = covariance - gain @ covariance[:1]
            yield fix["mmsi"], run_no, fix["unix_ts"], *state[0].tolist()


def simplified_by_recursion(fixes):
    def simplify_interior(run: list[dict]) -> list[dict]:
        first, last = run[0], run[-1]

        def interpolation_error(fix: dict) -> float:
            fraction = (fix["unix_ts"] - first["unix_ts"]) / (
                last["unix_ts"] - first["unix_ts"]
            )
            return metres_between(
                fix,
                {
                    axis: first[axis] + (last[axis] - first[axis]) * fraction
                    for axis in ("lat", "lon")
                },
            )

        errors = [interpolation_error(fix) for fix in run[1:-1]]
        if (max_error := max(errors, default=0)) <= 25:
            return []
        split_index = next(
            index for index, error in enumerate(errors, 1) if error >= max_error - 1e-6
        )
        return [
            *simplify_interior(run[: split_index + 1]),
            run[split_index],
            *simplify_interior(run[split_index:]),
        ]

    for run_no, run in split_runs(fixes):
        for fix in [run[0], *simplify_interior(run), *run[1:][-1:]]:
            yield fix["mmsi"], run_no, fix["unix_ts"], float(fix["lat"]), fix["lon"]


@pytest.mark.parametrize("task_rows", [TASK_ROWS.default, 100])
@pytest.mark.parametrize(
    ("operator", "plain"),
    [
        (judge_by_last_good_fix, judged_in_one_pass),
        (smooth, smoothed_with_matrices),
        (simplify, simplified_by_recursion),
    ],
)
def test_operator_matches_python_reference(spark, tune, operator, plain, task_rows):
    tune(TASK_ROWS, task_rows)
    tune("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    fixes_df = make_df(spark, FIXES, SCHEMA)
    assert_rows(operator(fixes_df), plain(fixes_df.toArrow().to_pylist()))


VALID_POSITIONS_SQL = f"SELECT mmsi, unix_ts, lat, lon FROM ({inputs_sql.VALID})"
VALID_FIXES_SQL = inputs_sql.first_per(VALID_POSITIONS_SQL, "mmsi, unix_ts", "lat, lon")
CLEAN_FIXES_SQL = f"{inputs_sql.SEARCH} FROM fixes"


@pytest.mark.parametrize(
    ("query", "plain", "fixes"),
    [
        (tracks.jump_filter_last_good_fix, judged_in_one_pass, VALID_FIXES_SQL),
        (tracks.smoothed_tracks, smoothed_with_matrices, CLEAN_FIXES_SQL),
        (tracks.simplified_tracks, simplified_by_recursion, CLEAN_FIXES_SQL),
    ],
    ids=["judged", "smoothed", "simplified"],
)
def test_query_matches_python_reference_on_sample_data(
    spark, data_root, query, plain, fixes
):
    data_dir = f"{data_root}/sf0.01"
    assert_rows(query(spark, data_dir), plain(run_sql(fixes, data_dir).to_pylist()))
