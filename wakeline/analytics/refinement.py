"""Track refinement: outlier detection, Kalman filtering and trajectory simplification."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from wakeline.analytics.approaches import TIE_TOLERANCE_M
from wakeline.config import DEFAULT_THRESHOLDS
from wakeline.functions.geo import (
    EARTH_RADIUS_M,
    EARTH_RADIUS_NM,
    distance_m,
    interpolate,
    position,
)
from wakeline.operators.recurrence import (
    map_whole_groups,
    oversized_groups,
    scan_tracks,
)
from wakeline.operators.tracks import FIX_COLUMNS, VESSEL_KEY, with_run_numbers
from wakeline.runtime import materialize

RUN_GAP_S = 600

_RUN_KEY = ("mmsi", "run_no")
# A segment is the part of a run from the fix at `cut_ts` to the next split point, both inclusive.
_SEGMENT_KEY = (*_RUN_KEY, "cut_ts")
_NO_CUT_TS = -(2**62)
# Filter state at a run's first fix: zero velocity on both axes and an identity covariance matrix.
_INITIAL_KALMAN_STATE = np.array([[0.0], [0.0], [1.0], [0.0], [1.0]])


def _central_angle(
    lat: np.ndarray, lon: np.ndarray, other_lat: np.ndarray, other_lon: np.ndarray
) -> np.ndarray:
    """Return the central angle between two positions in radians, using the haversine formula."""
    sin_half_dlat = np.sin(np.radians(other_lat - lat) / 2)
    sin_half_dlon = np.sin(np.radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(lat)) * np.cos(np.radians(other_lat)) * sin_half_dlon**2
    )
    return 2 * np.arctan2(np.sqrt(haversine), np.sqrt(abs(1 - haversine)))


def _accept_fixes(
    max_knots: float, anchors: np.ndarray, fixes: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Check each track's next fix against `max_knots`. The state (`anchors`) is each track's last accepted fix."""
    length_nm = EARTH_RADIUS_NM * _central_angle(*anchors[1:], *fixes[1:])
    accepted = np.isnan(anchors[0]) | (
        length_nm / ((fixes[0] - anchors[0]) / 3600) <= max_knots
    )
    return np.where(accepted, fixes, anchors), (accepted, anchors[0])


def judge_by_last_good_fix(
    fixes: DataFrame, max_knots: float = DEFAULT_THRESHOLDS.max_knots
) -> DataFrame:
    """Mark a fix `accepted` if it is reachable at `max_knots` from the last accepted fix, whose time is `anchor_ts`.

    Unlike the collision search's jump filter, this keeps the valid fix after a spike and rejects consecutive outliers.
    """
    return scan_tracks(
        fixes,
        VESSEL_KEY,
        partial(_accept_fixes, max_knots),
        len(FIX_COLUMNS),
        "accepted boolean, anchor_ts bigint",
    )


def _wrap_degrees(degrees: np.ndarray) -> np.ndarray:
    return degrees - 360 * np.round(degrees / 360)


def _kalman_filter(
    process_noise: float, states: np.ndarray, fixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Kalman predict and update step for each track.

    Both axes share one covariance matrix, which depends only on the timestamps. The measurement variance is 1.
    """
    last_ts, lat, lon, lat_rate, lon_rate, position_var, covariance, rate_var = states
    ts, measured_lat, measured_lon = fixes
    dt = ts - last_ts
    position_var = (
        position_var
        + 2 * covariance * dt
        + rate_var * dt * dt
        + process_noise * dt * dt * dt / 3
    )
    covariance = covariance + rate_var * dt + process_noise * dt * dt / 2
    rate_var = rate_var + process_noise * dt
    lat = lat + lat_rate * dt
    lon = lon + lon_rate * dt

    gain = position_var / (position_var + 1)
    rate_gain = covariance / (position_var + 1)
    lat_residual = measured_lat - lat
    lon_residual = _wrap_degrees(measured_lon - lon)
    estimated_pos = lat + gain * lat_residual, _wrap_degrees(lon + gain * lon_residual)
    rates = lat_rate + rate_gain * lat_residual, lon_rate + rate_gain * lon_residual
    updated = np.array(
        [ts, *estimated_pos, *rates, gain, rate_gain, rate_var - rate_gain * covariance]
    )
    is_first = np.isnan(last_ts)
    updated[: len(FIX_COLUMNS), is_first], updated[len(FIX_COLUMNS) :, is_first] = (
        fixes[:, is_first],
        _INITIAL_KALMAN_STATE,
    )
    return updated, updated[1 : len(FIX_COLUMNS)]


def smooth(
    fixes: DataFrame, process_noise: float = 0.001, max_gap_s: int = RUN_GAP_S
) -> DataFrame:
    """Apply a forward constant-velocity Kalman filter to each continuous run of a track."""
    runs = with_run_numbers(fixes, max_gap_s)
    step = partial(_kalman_filter, process_noise)
    filtered = scan_tracks(
        runs,
        _RUN_KEY,
        step,
        len(FIX_COLUMNS) + len(_INITIAL_KALMAN_STATE),
        "smooth_lat double, smooth_lon double",
    )
    return filtered.select(*_RUN_KEY, "unix_ts", "smooth_lat", "smooth_lon")


def _simplify_segments(
    tolerance_m: float, frame: pd.DataFrame, starts: np.ndarray
) -> pd.DataFrame:
    """Split each interval between retained fixes at its maximum-error fix until all are within `tolerance_m`.

    Each pass is vectorised over all intervals of all segments.
    """
    ts, lat, lon = (frame[name].to_numpy() for name in FIX_COLUMNS)
    keep_mask = np.zeros(len(frame), bool)
    keep_mask[starts] = keep_mask[starts - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        retained = np.flatnonzero(keep_mask)
        interval_ids = np.searchsorted(retained, pending)
        left = retained[interval_ids - 1]
        right = retained[interval_ids]
        fraction = (ts[pending] - ts[left]) / (ts[right] - ts[left])
        delta_lon = lon[right] - lon[left]
        delta_lon -= 360 * np.floor((delta_lon + 180) / 360)
        interpolated = (
            lat[left] + (lat[right] - lat[left]) * fraction,
            lon[left] + delta_lon * fraction,
        )
        error = EARTH_RADIUS_M * _central_angle(
            lat[pending], lon[pending], *interpolated
        )
        max_error = pd.Series(error).groupby(interval_ids).transform("max").to_numpy()
        is_candidate = (max_error > tolerance_m) & (
            error >= max_error - TIE_TOLERANCE_M
        )
        keep_mask[
            pending[is_candidate][
                np.unique(interval_ids[is_candidate], return_index=True)[1]
            ]
        ] = True
        pending = pending[(max_error > tolerance_m) & ~keep_mask[pending]]
    return frame[keep_mask]


def _split_once(fixes: DataFrame, tolerance_m: float) -> DataFrame:
    """Run one pass of `_simplify_segments` using aggregations and joins, for segments too large for one task."""
    segment_key = list(_SEGMENT_KEY)
    ts = col("unix_ts")
    endpoints = fixes.groupBy(*segment_key).agg(
        F.min(struct(*FIX_COLUMNS)).alias("first"),
        F.max(struct(*FIX_COLUMNS)).alias("last"),
    )
    first_ts = col("first.unix_ts")
    last_ts = col("last.unix_ts")
    split_ts = col("split_ts")
    interpolated = interpolate(
        position("first.{}"),
        position("last.{}"),
        (ts - first_ts) / (last_ts - first_ts),
    )
    is_interior = (ts > first_ts) & (ts < last_ts)
    error = when(is_interior, distance_m(position(), interpolated))
    errors = fixes.join(materialize(endpoints), segment_key).withColumn("error", error)
    max_errors = materialize(
        errors.groupBy(*segment_key)
        .agg(F.max("error").alias("worst"))
        .where(col("worst") > tolerance_m)
    )
    candidates = errors.join(max_errors, segment_key).where(
        col("error") >= col("worst") - TIE_TOLERANCE_M
    )
    splits = materialize(
        candidates.groupBy(*segment_key).agg(F.min(ts).alias("split_ts"))
    )
    segment_starts = (
        when(ts == split_ts, array("cut_ts", split_ts))
        .when(ts > split_ts, array(split_ts))
        .when((ts < split_ts) | ~is_interior, array("cut_ts"))
    )
    return (
        errors.join(splits, segment_key, "left")
        .withColumn("cut_ts", explode(segment_starts))
        .select(*fixes.columns)
    )


def simplify(
    fixes: DataFrame, tolerance_m: float = 25.0, max_gap_s: int = RUN_GAP_S
) -> DataFrame:
    """Keep only the fixes needed to reconstruct each run within `tolerance_m` by linear interpolation in time.

    This is top-down splitting on the time-synchronised error (Meratnia and de By, 2004). Very long runs are split
    in distributed passes until each segment fits in a single task.
    """
    segments = materialize(with_run_numbers(fixes, max_gap_s)).withColumn(
        "cut_ts", lit(_NO_CUT_TS)
    )
    small_segments = []
    while not (oversized := oversized_groups(segments, _SEGMENT_KEY)).isEmpty():
        oversized = materialize(oversized)
        small_segments.append(segments.join(oversized, list(_SEGMENT_KEY), "left_anti"))
        segments = materialize(
            _split_once(
                segments.join(oversized, list(_SEGMENT_KEY), "left_semi"), tolerance_m
            )
        )
    segments = reduce(DataFrame.unionByName, small_segments, segments)
    simplified = map_whole_groups(
        segments,
        _SEGMENT_KEY,
        partial(_simplify_segments, tolerance_m),
        segments.schema,
    )
    return simplified.where(col("unix_ts") != col("cut_ts")).select(
        *_RUN_KEY, *FIX_COLUMNS
    )
