"""Track operators: steps between fixes, GPS jump and stationary vessel filters, and downsampling.

Where an operator takes `keys`, they identify a track: the vessel id, or a study area and the vessel id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.evaluation import with_computed_once
from wakeline.functions.geo import distance_nm, speed_knots, position
from wakeline.functions.times import MINUTE_S, time_bucket
from wakeline.operators.grouping import collapse_copies, min_row_per_key, restore_copies
from wakeline.operators.sequences import (
    SLICE,
    find_skewed_slices,
    drop_null_keys,
    split_skewed_slices,
    with_previous,
    with_running,
    with_slice,
)
from wakeline.runtime import fits_broadcast, is_large, materialize, repartition_by_keys

VESSEL_KEY = ("mmsi",)
FIX_COLUMNS = ("unix_ts", "lat", "lon")
PREVIOUS_FIX_ALIASES = {"unix_ts": "prev_ts", "lat": "prev_lat", "lon": "prev_lon"}


def one_fix_per_second(pings: DataFrame, *tiebreakers: str) -> DataFrame:
    """Deduplicate to one fix per vessel and second, keeping the smallest `(lat, lon)`.

    This caps each id at 86,400 rows a day, even if many vessels share it.
    """
    return min_row_per_key(pings, ["mmsi", "unix_ts"], ["lat", "lon", *tiebreakers])


def first_ping_per_bucket(
    pings: DataFrame,
    *tiebreakers: str,
    bucket_s: int = MINUTE_S,
    **aggregations: Column,
) -> DataFrame:
    """Downsample to the first ping per vessel and `bucket`, ordered by time, position and `tiebreakers`."""
    bucketed = pings.withColumn("bucket", time_bucket(col("unix_ts"), bucket_s))
    return min_row_per_key(
        bucketed, ["mmsi", "bucket"], [*FIX_COLUMNS, *tiebreakers], **aggregations
    )


def _with_step_measures(df: DataFrame) -> DataFrame:
    steps = df.withColumns(
        {
            "gap_s": col("unix_ts") - col("prev_ts"),
            "seg_nm": distance_nm(position("prev_{}"), position()),
        }
    )
    return steps.withColumn("implied_knots", speed_knots(col("seg_nm"), col("gap_s")))


def with_steps(
    pings: DataFrame, keys: Sequence[str] = VESSEL_KEY, sparse: bool = False
) -> DataFrame:
    """Add the previous fix and the metrics of the step from it: `gap_s`, `seg_nm` and `implied_knots`.

    Pings are ordered by time, position and then their other columns, so ties are broken deterministically.
    The speed is 0 for a track's first ping and for steps within the same second; the other values are null for the
    first ping. Set `sparse` only if the input has at most one ping per track and second.
    """
    return _with_step_measures(with_previous(pings, keys, PREVIOUS_FIX_ALIASES, sparse))


def distinct_in_slices(
    pings: DataFrame, keys: Sequence[str] = VESSEL_KEY, slice_s: int | None = None
) -> DataFrame:
    """Deduplicate pings, counting occurrences in `copies`, and partition the tracks into time slices.

    Both steps and the downstream windows share one shuffle. A heavily duplicated ping also counts as skew, and only
    the rows of skewed slices are pre-aggregated on the map side.
    """
    sliced = with_slice(drop_null_keys(pings, keys), width=slice_s)
    if (skewed_slices := find_skewed_slices(sliced, keys)) is not None:
        non_skewed, skewed = (
            sliced.join(skewed_slices, [*keys, SLICE], how)
            for how in ("left_anti", "left_semi")
        )
        pre_aggregated = non_skewed.unionByName(
            collapse_copies(skewed), allowMissingColumns=True
        ).fillna({"copies": 1})
        sliced = split_skewed_slices(
            pre_aggregated.select(*dict.fromkeys([*sliced.columns, "copies"])),
            keys,
            skewed_slices,
        )
    return collapse_copies(repartition_by_keys(sliced, *keys, SLICE))


def is_plausible_step(
    max_gap_s: int, max_knots: float = DEFAULT_THRESHOLDS.max_knots
) -> Column:
    """Return whether a step's time gap and implied speed are low enough to assume straight-line travel."""
    return (col("gap_s") <= max_gap_s) & (col("implied_knots") <= max_knots)


def numbered_steps(
    pings: DataFrame, max_knots: float = DEFAULT_THRESHOLDS.max_knots
) -> DataFrame:
    """Return every ping, including duplicates, with its track sequence number `seq`, step metrics and `is_jump` flag."""
    lagged = with_previous(
        distinct_in_slices(pings.select("mmsi", *FIX_COLUMNS)),
        VESSEL_KEY,
        PREVIOUS_FIX_ALIASES,
    )
    numbered = materialize(
        with_running(lagged, VESSEL_KEY, FIX_COLUMNS, seq=(F.sum, col("copies"))).drop(
            SLICE
        )
    )
    expanded = restore_copies(
        numbered.withColumn("_original", col("seq") - col("copies") + 1), "seq"
    )
    is_duplicate = col("seq") > col("_original")
    prev_cols = [
        when(is_duplicate, col(curr)).otherwise(col(prev)).alias(prev)
        for curr, prev in PREVIOUS_FIX_ALIASES.items()
    ]
    steps = _with_step_measures(
        expanded.select("mmsi", "seq", *FIX_COLUMNS, *prev_cols)
    )
    return steps.withColumn("is_jump", col("implied_knots") > max_knots)


def drop_jumps(
    distinct_pings: DataFrame,
    max_knots: float = DEFAULT_THRESHOLDS.max_knots,
    keys: Sequence[str] = VESSEL_KEY,
) -> DataFrame:
    """Drop pings whose implied speed from the previous ping exceeds `max_knots`.

    The previous ping is used even if it is itself dropped, so a single outlier also removes the valid ping after it.
    Input and output both have a `copies` column. Only the first copy of a jump is dropped, because its duplicates
    follow in the same second and have an implied speed of 0.
    """
    is_jump = (col("implied_knots") > max_knots).cast("long")
    steps = with_computed_once(
        with_steps(distinct_pings, keys), {"_left": col("copies") - is_jump}
    )
    return (
        steps.filter(col("_left") > 0)
        .withColumn("copies", col("_left"))
        .select(*distinct_pings.columns)
    )


def vessel_extents(
    distinct_pings: DataFrame,
    min_spread_deg: float = DEFAULT_THRESHOLDS.min_spread_deg,
    keys: Sequence[str] = VESSEL_KEY,
) -> DataFrame:
    """Compute each vessel's ping count, coordinate spread, `is_moving` flag and latest timestamp with a positive speed."""
    extents = distinct_pings.groupBy(*keys).agg(
        F.sum("copies").alias("ping_count"),
        *(
            (F.max(axis) - F.min(axis)).alias(f"{axis}_spread")
            for axis in ("lat", "lon")
        ),
        F.max(when(col("sog") > 0, col("unix_ts"))).alias("last_moving_ts"),
    )
    return extents.withColumn(
        "is_moving", greatest("lat_spread", "lon_spread") >= min_spread_deg
    )


def drop_stationary(
    pings: DataFrame, extents: DataFrame, keys: Sequence[str] = VESSEL_KEY
) -> DataFrame:
    """Drop all pings of vessels that `extents` marks as stationary, regardless of their reported status.

    For a large feed, the stationary vessels are materialized first so that Spark knows their size and can broadcast them
    instead of shuffling the pings. If they are too large to broadcast, the join result is materialized too, which
    bounds the number of pings sorted per task.
    """
    stationary = extents.filter(~col("is_moving")).select(*keys)
    if not is_large(pings):
        return pings.join(stationary, list(keys), "left_anti")
    stationary = materialize(stationary)
    moving = pings.join(stationary, list(keys), "left_anti")
    return moving if fits_broadcast(stationary) else materialize(moving)


def clean_tracks(
    pings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Drop GPS jumps and then stationary vessels.

    The order matters: a jump would otherwise make a moored vessel appear to move. Duplicate pings are returned as one
    row with their count in `copies`.
    """
    without_jumps = materialize(
        drop_jumps(distinct_in_slices(pings), thresholds.max_knots).drop(SLICE)
    )
    return drop_stationary(
        without_jumps, vessel_extents(without_jumps, thresholds.min_spread_deg)
    )


def with_run_numbers(
    fixes: DataFrame, max_gap_s: int, max_knots: float = DEFAULT_THRESHOLDS.max_knots
) -> DataFrame:
    """Sessionize each vessel's track into runs of consecutive plausible steps, numbered from 1 in `run_no`."""
    is_run_start = ~is_plausible_step(max_gap_s, max_knots).eqNullSafe(True)
    flagged = materialize(
        with_steps(fixes, sparse=True).select(
            *fixes.columns, is_run_start.cast("long").alias("_begins")
        )
    )
    return with_running(
        flagged, VESSEL_KEY, ["unix_ts"], run_no=(F.sum, col("_begins"))
    ).drop("_begins")
