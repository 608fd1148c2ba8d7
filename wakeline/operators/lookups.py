"""Time-based track lookups: range joins on time windows, as-of joins and aggregates of subsequent pings.

A window is a row with `mmsi`, `from_ts` and `to_ts` (both inclusive). The join key is the vessel plus a 15-minute time
slot, so a window on a high-volume MMSI is only compared with that MMSI's pings in the slots it overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from wakeline.config import DEFAULT_THRESHOLDS
from wakeline.functions.times import time_bucket
from wakeline.operators.crowds import salted_join
from wakeline.operators.grouping import restore_copies
from wakeline.operators.sequences import SLICE, with_running, with_slice
from wakeline.operators.tracks import FIX_COLUMNS, VESSEL_KEY, distinct_in_slices
from wakeline.runtime import materialize

_SLOT_S = 900


def track_slice(
    pings: DataFrame, mmsi: str, at: int, window_s: int = DEFAULT_THRESHOLDS.window_s
) -> DataFrame:
    """Return one vessel's sorted pings within `window_s` of epoch second `at`. Both filters push down to a stage scan."""
    in_window = (col("mmsi") == mmsi) & col("unix_ts").between(
        at - window_s, at + window_s
    )
    return (
        pings.filter(in_window)
        .select(*FIX_COLUMNS, timestamp_seconds("unix_ts").alias("ts"))
        .orderBy(*FIX_COLUMNS)
    )


def with_window(df: DataFrame, centre_ts: Column, reach_s: int | Column) -> DataFrame:
    """Add `from_ts` and `to_ts` for a window extending `reach_s` seconds either side of `centre_ts`."""
    return df.withColumns(
        {"from_ts": centre_ts - reach_s, "to_ts": centre_ts + reach_s}
    )


def _slot(ts_col: str) -> Column:
    return time_bucket(col(ts_col), _SLOT_S)


def _with_slots(windows: DataFrame) -> DataFrame:
    slots = when(
        col("from_ts") <= col("to_ts"), sequence(_slot("from_ts"), _slot("to_ts"))
    )
    return windows.withColumn("_slot", explode(slots))


def filter_pings_to_window_slots(pings: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep only pings in slots that overlap a window, as a prefilter for more expensive operations."""
    window_slots = materialize(_with_slots(windows).select("mmsi", "_slot").distinct())
    return (
        pings.withColumn("_slot", _slot("unix_ts"))
        .join(window_slots, ["mmsi", "_slot"], "left_semi")
        .drop("_slot")
    )


def join_windows(
    windows: DataFrame, pings: DataFrame, sparse: bool = False
) -> DataFrame:
    """Range-join each window to its vessel's pings, salting slots that are skewed on either side.

    Both sides are counted first to detect skew. Set `sparse` to skip counting the pings when they have at most one row
    per vessel and second.
    """
    slotted_pings = pings.withColumn("_slot", _slot("unix_ts"))
    joined = salted_join(
        _with_slots(windows),
        slotted_pings,
        ["mmsi", "_slot"],
        visitors_burst=not sparse,
    )
    return joined.filter(col("unix_ts").between(col("from_ts"), col("to_ts"))).drop(
        "_slot"
    )


def join_window_seconds(
    windows: DataFrame, pings: DataFrame, **measures: Column
) -> DataFrame:
    """Join each window to per-second aggregates of its vessel's pings, so it matches at most one row per second.

    Each window also gets one null-padded row, so windows without pings survive downstream aggregation.
    """
    grouped = filter_pings_to_window_slots(pings, windows).groupBy("mmsi", "unix_ts")
    per_second = grouped.agg(*(value.alias(name) for name, value in measures.items()))
    return join_windows(windows, per_second, sparse=True).unionByName(
        windows, allowMissingColumns=True
    )


def slice_tracks(windows: DataFrame, pings: DataFrame) -> DataFrame:
    """Return one row per window and ping inside it, with the ping's time, position and 1-based sequence number `seq`.

    Overlapping windows make the result much larger than the input, so it is never sorted. Instead, pings are numbered
    once per vessel alongside marker rows for the window starts, and `seq` is the ping's number minus the marker's.
    """
    counted_pings = (
        pings if "copies" in pings.columns else pings.withColumn("copies", lit(1))
    )
    candidate_pings = filter_pings_to_window_slots(
        counted_pings.select("mmsi", *FIX_COLUMNS, "copies"), windows
    )
    # Markers have a null position, so they sort before pings with the same timestamp.
    markers = windows.select(
        "mmsi", col("from_ts").alias("unix_ts"), lit(0).alias("copies")
    ).dropna()
    timeline = distinct_in_slices(
        candidate_pings.unionByName(markers, allowMissingColumns=True)
    )
    numbered = materialize(
        with_running(
            timeline, VESSEL_KEY, FIX_COLUMNS, seq=(F.sum, col("copies"))
        ).drop(SLICE)
    )

    is_marker = col("copies") == 0
    offsets = numbered.filter(is_marker).select(
        "mmsi", col("unix_ts").alias("from_ts"), col("seq").alias("_before")
    )
    joined = join_windows(
        windows.join(offsets, ["mmsi", "from_ts"]),
        restore_copies(numbered.filter(~is_marker), "seq"),
    )
    return joined.select(
        *windows.columns, (col("seq") - col("_before")).alias("seq"), *FIX_COLUMNS
    )


def _build_timeline(
    lookups: DataFrame, at: str, pings: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate pings per vessel and second, including a row for each lookup time, flagged as `_asked`."""
    lookup_times = lookups.select(
        "mmsi", col(at).alias("unix_ts"), lit(True).alias("_asked")
    ).dropna()
    grouped = pings.unionByName(lookup_times, allowMissingColumns=True).groupBy(
        "mmsi", "unix_ts"
    )
    aggregates = (value.alias(name) for name, value in measures.items())
    return with_slice(
        materialize(grouped.agg(F.max("_asked").alias("_asked"), *aggregates))
    )


def _join_timeline(
    lookups: DataFrame, at: str, timeline: DataFrame, *columns: str
) -> DataFrame:
    lookup_results = timeline.filter("_asked").select(
        "mmsi", col("unix_ts").alias(at), *columns
    )
    return lookups.join(lookup_results, ["mmsi", at], "left")


def with_surrounding_fixes(lookups: DataFrame, at: str, pings: DataFrame) -> DataFrame:
    """Add the vessel's nearest fix at or `before` time `at`, and at or `after` it, using a bidirectional as-of join.

    Each is a struct of time and position, or null. Ties within a second resolve to the smallest position.
    """
    timeline = _build_timeline(
        lookups,
        at,
        pings.select("mmsi", "unix_ts", struct(*FIX_COLUMNS).alias("fix")),
        fix=F.min("fix"),
    )
    timeline = with_running(
        timeline, VESSEL_KEY, ["unix_ts"], before=(F.max, col("fix"))
    )
    timeline = with_running(
        timeline, VESSEL_KEY, ["unix_ts"], from_end=True, after=(F.min, col("fix"))
    )
    return _join_timeline(lookups, at, timeline, "before", "after")


def with_later_pings(lookups: DataFrame, at: str, tracks: DataFrame) -> DataFrame:
    """Add the count and the first and last timestamps of all the vessel's pings strictly after `at`.

    Running aggregates are computed backwards from the end of each track, which avoids joining every ping to all
    earlier lookup rows.
    """
    lookups = lookups.withColumn("_next_second", col(at) + 1)
    pings = tracks.join(lookups.select("mmsi").distinct(), "mmsi", "left_semi").select(
        "mmsi", "unix_ts", "copies"
    )
    ping_ts = when(col("copies") > 0, col("unix_ts"))
    measures = {
        "later_pings": (F.sum, coalesce("copies", lit(0))),
        "first_later_ts": (F.min, ping_ts),
        "last_later_ts": (F.max, ping_ts),
    }
    timeline = _build_timeline(lookups, "_next_second", pings, copies=F.sum("copies"))
    totals = with_running(timeline, VESSEL_KEY, ["unix_ts"], from_end=True, **measures)
    return _join_timeline(lookups, "_next_second", totals, *measures).drop(
        "_next_second"
    )
