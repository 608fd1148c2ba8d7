import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, concat, lit, timestamp_seconds, when

from tests.llm.corpus import assert_passthrough_preserved, with_conflicting_columns
from tests.support import assert_rows, make_df
from wakeline.llm.url_filter import ACTIONS, flag_blocked_captures, validity_intervals

# All hosts and blocklist entries in this module are synthetic.
ENTRY_SCHEMA = (
    "pattern string, action string, effective_at timestamp, expires_at timestamp"
)


def at(hour):
    return (
        None
        if hour is None
        else datetime(2024, 3, 9, tzinfo=UTC) + timedelta(hours=hour)
    )


def make_entries_df(spark, entries):
    rows = [
        (pattern, action, at(start), at(end)) for pattern, action, start, end in entries
    ]
    return with_conflicting_columns(make_df(spark, rows, ENTRY_SCHEMA))


def judged(spark, captures, entries):
    rows = [(i, url, at(hour)) for i, (url, hour, *_) in enumerate(captures)]
    captures_df = with_conflicting_columns(
        make_df(spark, rows, "number int, url string, fetched_at timestamp"),
        "blocked",
        "pattern",
    )
    return flag_blocked_captures(captures_df, make_entries_df(spark, entries)).orderBy(
        "number"
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("HTTP://A.example./x/", "block", 0, None),
        ("a.example/x", "allow", 5, 7),
        ("a.example/x", "allow", 100, None),
        ("a.example/x", "BLOCK", 100, 500),
        ("a.example/x", "block", 100, 101),
        ("a.example/x", "delist", 200, None),
        *[("b.example", "block", 3, None)] * 2,
        ("c.example", "block", 3, 3),
        *[
            (None, "block", 1, None),
            ("/x", "block", 1, None),
            ("b.example", "ban", 9, None),
        ],
        *[("b.example", None, 9, None), ("b.example", "allow", None, None)],
    ]
    intervals = validity_intervals(make_entries_df(spark, entries)).select(
        "pattern", "action", "valid_from", "valid_to"
    )
    expected = [
        ("a.example/x", "block", 0, 5),
        ("a.example/x", "allow", 5, 7),
        ("a.example/x", "block", 100, 200),
    ]
    expected.append(("b.example", "block", 3, None))
    assert_rows(
        intervals,
        [
            (pattern, action, at(start), at(end))
            for pattern, action, start, end in expected
        ],
    )


def test_url_edge_cases_and_interval_boundaries(spark):
    entries = [
        ("bad.example", "block", 10, 20),
        ("bad.example/ok", "allow", 0, None),
        ("[::1]/a", "block", 0, None),
    ]
    captures = [
        ("https://bad.example", 10, True),
        ("https://bad.example", 10, True),
        ("https://bad.example", 9.9999, False),
        ("https://bad.example", 20, False),
        (" HTTP://user:pw@WWW.Bad.Example.:8080/a?b#c", 15, True),
        ("bad.example:8080/okay", 15, True),
        ("//x.bad.example//ok/deeper?q=1", 15, False),
        ("https://notbad.example", 15, False),
        ("https://bad.example.good.example/bad.example?u=a@bad.example", 15, False),
        ("https://bad.example@good.example", 15, False),
        ("http://[::1]:80/a/b", 15, True),
        (f"https://{'a.' * 20_000}bad.example/{'b/' * 20_000}", 15, True),
        *[
            ("https://bad.example", None, False),
            (None, 15, False),
            ("", 15, False),
            ("?", 15, False),
        ],
    ]
    assert_passthrough_preserved(result := judged(spark, captures, entries))
    assert [row.blocked for row in result.collect()] == [
        capture[2] for capture in captures
    ]


def test_point_in_time_lookup_matches_brute_force_for_long_histories(spark):
    rng = random.Random(1)
    most_specific_first = ["w.a.example/x/y", "w.a.example", "a.example/x", "a.example"]
    starts = [rng.randrange(300) for _ in range(150)]
    entries = [
        (
            rng.choice(most_specific_first),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 4]),
        )
        for start in starts
    ]
    pattern_indices_by_url = {
        "w.a.example/x/y/z": [0, 1, 2, 3],
        "w.a.example/z": [1, 3],
        "m.a.example/x": [2, 3],
        "b.example": [],
    }
    captures = [
        (url, hour) for url in pattern_indices_by_url for hour in range(-2, 340)
    ]

    def find_effective_rule(url, hour):
        for pattern in (most_specific_first[i] for i in pattern_indices_by_url[url]):
            history = [
                (start, ACTIONS.index(action), end or 999)
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern
            ]
            _, strictness, end = max(
                (entry for entry in history if entry[0] <= hour), default=(0, 0, 0)
            )
            if strictness and hour < end:
                return pattern, ACTIONS[strictness]
        return None, None

    actual = judged(spark, captures, entries).collect()
    assert [(row.pattern, row.action) for row in actual] == [
        find_effective_rule(*capture) for capture in captures
    ]


def test_handles_skewed_host_with_frequently_updated_rule(spark):
    row_id = col("id")
    entries = spark.range(20_000).select(
        lit("busy.example").alias("pattern"),
        when(row_id % 2 == 0, "block").otherwise("delist").alias("action"),
        timestamp_seconds(4 * row_id).alias("effective_at"),
        timestamp_seconds(4 * row_id + 3).alias("expires_at"),
    )
    fetched_ts = when(row_id % 3 == 0, 40_000).otherwise(row_id % 80_000)
    url = concat(lit("https://busy.example/"), row_id)
    captures = spark.range(150_000).withColumns(
        {"url": url, "fetched_at": timestamp_seconds(fetched_ts)}
    )
    matches_expected = col("blocked") == (fetched_ts % 8 < 3)
    assert_rows(
        flag_blocked_captures(captures, entries).groupBy(matches_expected).count(),
        [(True, 150_000)],
    )


def test_deeply_nested_pattern_adds_a_single_lookup_depth(spark):
    deep_pattern = f"{'a.' * 5000}example/{'b/' * 5000}"
    actual = judged(
        spark,
        [(f"w.{deep_pattern}c", 1), ("a.example/b", 1)],
        [(deep_pattern, "block", 0, None)],
    )
    assert [row.blocked for row in actual.collect()] == [True, False]


def test_empty_tables(spark):
    assert judged(spark, [], [("a.example", "block", 0, None)]).collect() == []
    assert [row.blocked for row in judged(spark, [("a.example", 1)], []).collect()] == [
        False
    ]
