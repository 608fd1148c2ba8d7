"""Check web captures against a block/allow list as of each capture's fetch time.

The list is a change log of entries with `pattern`, `action`, `effective_at` and an optional `expires_at`. A pattern is
a domain, which also matches its subdomains, with an optional path, which also matches its subpaths. The action is
`block`, `allow` or `delist`, and applies until it expires or the pattern's next entry takes effect.

The as-of join uses only the DataFrame API. Entries and captures are unioned into one range-partitioned, sorted
timeline, and each capture joins only to the latest entry of each matching pattern. The work therefore scales with the
sum of the two table sizes and is not skewed by frequently changing patterns or by hosts with many captures, even at a
single timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    collect_set,
    concat_ws,
    desc,
    element_at,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    struct,
)

from wakeline.llm.frames import (
    join_results,
    checkpoint_to_scratch,
    stores_result,
    with_exclusive_prefix_sum,
)
from wakeline.operators.sequences import with_rank

# Ordered from least to most strict.
ACTIONS = ("delist", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_CAPTURE_KEY = ("url", "fetched_at")


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _effective_changes(entries: DataFrame) -> DataFrame:
    """Return effective entries with their validity intervals, numbered from 1 in `change` by pattern, then time."""
    parsed = entries.select(
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        col("effective_at").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("strictness"),
        col("expires_at").isNull().alias("is_lasting"),
        "expires_at",
    )
    valid = parsed.filter(
        (col("strictness") > 0)
        & col("valid_from").isNotNull()
        & col("pattern").rlike("^[^/]")
    )
    strictest_entry = F.max(struct("strictness", "is_lasting", "expires_at")).alias(
        "entry"
    )
    changes = with_rank(
        valid.groupBy("pattern", "valid_from").agg(strictest_entry),
        ["pattern", "valid_from"],
        "change",
    )
    next_changes = changes.select(
        "pattern",
        (col("change") - 1).alias("change"),
        col("valid_from").alias("replaced_at"),
    )
    return changes.join(next_changes, ["pattern", "change"], "left").select(
        "change",
        "pattern",
        size(_host_labels("pattern")).alias("labels"),
        size(_path_segments("pattern")).alias("segments"),
        element_at(lit(list(ACTIONS)), col("entry.strictness").cast("int")).alias(
            "action"
        ),
        "valid_from",
        least("replaced_at", "entry.expires_at").alias("valid_to"),
    )


def _is_active_at(time_col: str) -> Column:
    """Return whether a change blocks or allows at `time_col`, which must not be earlier than `valid_from`."""
    return (col("action") != "delist") & (
        col("valid_to").isNull() | (col(time_col) < col("valid_to"))
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the block and allow intervals of each `pattern`: `action` applies over [`valid_from`, `valid_to`).

    `valid_to` is null for open-ended intervals. Patterns are normalised like URLs, and `labels` and `segments` count
    their host labels and path segments. Among entries with the same pattern and timestamp, the strictest takes
    precedence, then the one that expires last. Entries without a host, a timestamp or a known action are ignored.
    """
    return (
        _effective_changes(entries).filter(_is_active_at("valid_from")).drop("change")
    )


def _expand_lookup_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into one row per matching `pattern`, using only host and path depths found in the list."""
    host_depths, path_depths = intervals.agg(
        collect_set("labels"), collect_set("segments")
    ).first()

    def explode_depths(parts_col: str, depths: list[int]) -> Column:
        return explode(
            F.filter(
                lit(sorted(depths)).cast("array<int>"),
                lambda depth: depth <= size(parts_col),
            )
        )

    parsed = captures.withColumns(
        {"host": _host_labels("url"), "path": _path_segments("url")}
    )
    exploded = parsed.withColumn("labels", explode_depths("host", host_depths))
    exploded = exploded.withColumn("segments", explode_depths("path", path_depths))
    pattern = _build_pattern(
        F.slice("host", -col("labels"), "labels"), F.slice("path", 1, "segments")
    )
    return exploded.select(*_CAPTURE_KEY, pattern.alias("pattern"))


def _with_latest_change(lookups: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the latest `change` as of each lookup. It may belong to another pattern if the lookup's has none yet."""
    change_events = changes.select(
        "pattern", col("valid_from").alias("at"), lit(1).alias("is_change")
    )
    fetch_events = lookups.withColumns({"at": col("fetched_at"), "is_change": lit(0)})
    timeline = fetch_events.unionByName(change_events, allowMissingColumns=True)
    with_change_ids = with_exclusive_prefix_sum(
        timeline, ["pattern", "at", desc("is_change")], "is_change", "change"
    )
    return with_change_ids.filter("is_change = 0").select(*lookups.columns, "change")


@stores_result
def _match_active_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """As-of join each distinct capture to the most specific pattern that was active at its fetch time."""
    changes = checkpoint_to_scratch(_effective_changes(entries))
    intervals = changes.filter(_is_active_at("valid_from"))
    lookups = _expand_lookup_patterns(
        captures.select(*_CAPTURE_KEY).dropna(), intervals
    )
    matched_lookups = checkpoint_to_scratch(
        lookups.join(
            checkpoint_to_scratch(intervals.select("pattern").distinct()),
            "pattern",
            "semi",
        )
    )
    latest = _with_latest_change(matched_lookups, changes).join(
        intervals, ["pattern", "change"]
    )
    most_specific = F.max(
        struct("labels", "segments", "pattern", "action", "valid_from", "valid_to")
    ).alias("entry")
    best_matches = (
        latest.filter(_is_active_at("fetched_at"))
        .groupBy(*_CAPTURE_KEY)
        .agg(most_specific)
    )
    return best_matches.select(*_CAPTURE_KEY, "entry.*").drop("labels", "segments")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` and the matched `pattern`, `action`, `valid_from`, `valid_to` to captures (`url`, `fetched_at`).

    Among active patterns the longest host takes precedence, then the longest path. Scheme, user, port, query, fragment
    and host case are ignored. An entry's start time is inclusive. A capture with no matching entry, a null URL or
    timestamp, or no host is not blocked and has null entry columns. Each input row, including duplicates, produces
    exactly one output row. An empty list blocks nothing.
    """
    joined = join_results(
        captures, _match_active_entries(captures, entries), _CAPTURE_KEY
    )
    return joined.withColumn("blocked", col("action").eqNullSafe("block"))
