"""Check that the sliced operators match a single pass per key, regardless of slice boundaries."""

import random
import statistics
from itertools import accumulate, groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from tests.support import as_tuples, assert_rows, make_df
from wakeline.operators import sequences
from wakeline.operators.grouping import collapse_copies, min_row_per_key, restore_copies
from wakeline.runtime import BURST_ROWS, SLICE_SECONDS

SCHEMA = "key string, unix_ts bigint, value bigint"
_rng = random.Random(3)
TRACKS = {
    key: [
        (key, ts, _rng.randrange(3))
        for ts in sorted(_rng.sample(range(-500, 500), size))
    ]
    for key, size in {"busy": 600, "sparse": 12, "single": 1}.items()
}


@pytest.fixture(params=[1, 7, 300, 3600])
def rows(spark, tune, request):
    tune(SLICE_SECONDS, request.param)
    tune(BURST_ROWS, 150 if request.param == 300 else 1000)
    all_rows = [row for track in TRACKS.values() for row in track]
    return make_df(
        spark, random.Random(request.param).sample(all_rows, len(all_rows)), SCHEMA
    )


def test_lag_and_lead_span_empty_slices(rows):
    lag_df = sequences.with_previous(
        rows, ["key"], {"unix_ts": "other_ts", "value": "other_value"}
    )
    lead_df = sequences.with_next(
        rows, ["key"], {"unix_ts": "other_ts", "value": "other_value"}
    )
    null_row = (None, None, None)
    assert_rows(
        lag_df,
        [
            row + other[1:]
            for track in TRACKS.values()
            for row, other in zip(track, [null_row, *track])
        ],
    )
    assert_rows(
        lead_df,
        [
            row + other[1:]
            for track in TRACKS.values()
            for row, other in zip(track, [*track[1:], null_row])
        ],
    )


@pytest.mark.parametrize("from_end", [False, True])
def test_running_aggregates(rows, from_end):
    aggregates = {"total": (F.sum, col("value")), "least": (F.min, col("value"))}
    expected = []
    for track in TRACKS.values():
        ordered = sorted(track, reverse=from_end)
        values = [value for _, _, value in ordered]
        expected += [
            (*row, *running)
            for row, *running in zip(
                ordered, accumulate(values), accumulate(values, min)
            )
        ]
    assert_rows(
        sequences.with_running(
            rows, ["key"], ["unix_ts"], from_end=from_end, **aggregates
        ),
        expected,
    )


def test_runs_are_merged_across_slices(rows):
    lag_df = sequences.with_previous(
        sequences.with_slice(rows),
        ["key"],
        {"unix_ts": "prev_ts", "value": "prev_value"},
    )
    runs_df = sequences.summarise_runs(
        lag_df,
        ["key"],
        col("value") == col("prev_value"),
        start=(F.min, col("unix_ts")),
        size=(F.sum, lit(1)),
    )
    expected = [
        (key, run_no, run[0][1], len(run))
        for key, track in TRACKS.items()
        for run_no, run in enumerate(
            (list(group) for _, group in groupby(track, itemgetter(2))), 1
        )
    ]
    assert_rows(runs_df, expected)


def test_ranks_are_consecutive_across_range_partitions(spark, tune):
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    data = [row for track in TRACKS.values() for row in track]
    overall = sequences.with_rank(
        make_df(spark, data, SCHEMA), [desc("value"), "key", "unix_ts"], "rank"
    )
    assert_rows(
        overall,
        [
            (rank, *row)
            for rank, row in enumerate(sorted(data, key=lambda row: (-row[2], row)), 1)
        ],
    )
    per_key = sequences.with_rank(
        make_df(spark, data, SCHEMA), ["unix_ts"], "rank", within=["key"]
    )
    assert_rows(
        per_key,
        [
            (key, rank, *row[1:])
            for key, track in TRACKS.items()
            for rank, row in enumerate(track, 1)
        ],
    )


def test_median_of_odd_even_and_tied_groups(spark):
    groups = {
        "one": [4.0],
        "two": [1.0, 9.0],
        "odd": [1.0, 2.0, 9.0],
        "tied": [0.0] * 5 + [7.0] * 4,
        "split": [0.0, 0.0, 3.0, 3.0],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(sequences.exact_median(df, ["key"], "value", slice_width=2.5), expected)


def test_min_row_per_key_sorts_nulls_first(spark):
    df = make_df(spark, [("a", 1, 5), ("a", 1, None), ("a", 2, 0)], SCHEMA)
    assert_rows(
        min_row_per_key(df, ["key"], ["unix_ts", "value"], size=count("*")),
        [("a", 1, None, 3)],
    )


def test_large_duplicate_group_is_restored_across_multiple_partitions(spark, tune):
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    collapsed_df = collapse_copies(
        make_df(spark, [("a", 1, None)] * 30000, SCHEMA)
    ).withColumn("seq", col("copies"))
    restored_rows = as_tuples(
        restore_copies(collapsed_df, "seq").withColumn("task", spark_partition_id())
    )
    assert sorted(row[:4] for row in restored_rows) == [
        ("a", 1, None, seq) for seq in range(1, 30001)
    ]
    assert len({row[4] for row in restored_rows}) > 2
