"""Batch track and position lookups for a table of requests with `request_id`, `mmsi`, `center_ts` and `window_s`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from wakeline.config import DEFAULT_THRESHOLDS
from wakeline.functions.geo import interpolate, position
from wakeline.functions.times import DAY_S, epoch_seconds
from wakeline.operators.lookups import (
    filter_pings_to_window_slots,
    slice_tracks,
    with_surrounding_fixes,
    with_window,
)
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.operators.validation import located_pings
from wakeline.runtime import materialize

# Cost is proportional to window length, so longer windows are first clipped to the time range of the vessel's track.
_LONG_WINDOW_S = 2 * DAY_S


def _build_request_windows(requests: DataFrame, pings: DataFrame) -> DataFrame:
    normalized = requests.withColumn("center_ts", epoch_seconds(requests, "center_ts"))
    windows = with_window(
        normalized,
        col("center_ts"),
        coalesce("window_s", lit(DEFAULT_THRESHOLDS.window_s)),
    )
    if requests.filter(col("window_s") > _LONG_WINDOW_S).isEmpty():
        return windows
    track_bounds = pings.groupBy("mmsi").agg(
        F.min("unix_ts").alias("first_ts"), F.max("unix_ts").alias("last_ts")
    )
    start, end = col("from_ts"), col("to_ts")
    # If the vessel has no track or the window does not overlap it, the window gets null bounds and matches no pings.
    overlaps_track = (start <= col("last_ts")) & (end >= col("first_ts"))
    clipped_bounds = {
        "from_ts": when(overlaps_track, greatest(start, "first_ts")),
        "to_ts": when(overlaps_track, least(end, "last_ts")),
    }
    return materialize(
        windows.join(track_bounds, "mmsi", "left")
        .withColumns(clipped_bounds)
        .select(*windows.columns)
    )


def lookup_track_slices(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's pings, including duplicates, numbered in time order. Unmatched requests yield no rows."""
    pings = located_pings(feed)
    return slice_tracks(_build_request_windows(requests, pings), pings).select(
        "request_id", "seq", "mmsi", *FIX_COLUMNS
    )


def lookup_positions(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate each requested vessel's position at `center_ts` from the nearest fix on either side within the window.

    `basis` records how the position was derived: 'exact', 'interpolated', 'previous', 'next' or 'none'.
    """
    pings = located_pings(feed)
    windows = _build_request_windows(requests, pings)
    surrounding_fixes = with_surrounding_fixes(
        windows, "center_ts", filter_pings_to_window_slots(pings, windows)
    )
    before, after = col("before"), col("after")
    fixes_in_window = surrounding_fixes.withColumns(
        {
            "before": when(before.unix_ts >= col("from_ts"), before),
            "after": when(after.unix_ts <= col("to_ts"), after),
        }
    )
    is_between = before.unix_ts < after.unix_ts
    basis = (
        when(before.unix_ts == after.unix_ts, "exact")
        .when(is_between, "interpolated")
        .when(before.isNotNull(), "previous")
        .when(after.isNotNull(), "next")
        .otherwise("none")
    )
    fraction = try_divide(
        col("center_ts") - before.unix_ts, after.unix_ts - before.unix_ts
    )
    interpolated = interpolate(position("before.{}"), position("after.{}"), fraction)
    return fixes_in_window.select(
        "request_id",
        basis.alias("basis"),
        before.unix_ts.alias("prev_ts"),
        after.unix_ts.alias("next_ts"),
        coalesce(interpolated.lat, before.lat, after.lat).alias("lat"),
        coalesce(interpolated.lon, before.lon, after.lon).alias("lon"),
    )
