"""Collision search pipeline, from valid pings to ranked collisions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.times import time_bucket
from wakeline.operators.encounters import (
    closest_per_pair,
    flatten_sides,
    rank_collisions,
    with_collision_flags,
)
from wakeline.operators.proximity import near_pairs
from wakeline.operators.sequences import (
    SLICE,
    has_split_slices,
    with_previous,
    slice_window,
)
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    distinct_in_slices,
    drop_jumps,
    drop_stationary,
    vessel_extents,
)
from wakeline.runtime import SLICE_SECONDS, materialize, materialize_if_large


class CollisionSearch:
    """The stages of a collision search. Each is built lazily, and those with several consumers are materialized once.

    Args:
        pings: pings that passed validation.
        thresholds: cleaning and detection thresholds.
        scope: columns that partition the data into independent searches, such as a study area ID.
        carry: pass-through columns to keep in the tracks and report for both sides of a match. They also act as
            tie-breakers, in the given order, for pings with the same time, position and speed.
    """

    def __init__(
        self,
        pings: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        scope: Sequence[str] = (),
        carry: Sequence[str] = ("ship_name",),
    ) -> None:
        self.thresholds = thresholds
        self._scope = tuple(scope)
        self._carry = tuple(carry)
        self._keys = ("mmsi", *scope)
        self._order = (*FIX_COLUMNS, "sog", *carry)
        self._pings = pings.select(*self._keys, *self._order)

    @cached_property
    def _sliced_pings(self) -> DataFrame:
        bucket_s = self.thresholds.bucket_s
        slice_s = (
            math.ceil(SLICE_SECONDS.of(self._pings.sparkSession) / bucket_s) * bucket_s
        )
        return distinct_in_slices(self._pings, self._keys, slice_s)

    @property
    def has_bursts(self) -> bool:
        """Whether any track has a skewed time slice, with too many pings to sort in one window partition."""
        return has_split_slices(self._sliced_pings)

    @cached_property
    def _steady_pings(self) -> DataFrame:
        """The pings with position jumps removed.

        Unless a skewed slice was split, slices contain whole buckets, so downsampling needs no extra shuffle.
        """
        bucket_s = self.thresholds.bucket_s
        filtered = drop_jumps(self._sliced_pings, self.thresholds.max_knots, self._keys)
        if self.has_bursts:
            filtered = with_previous(filtered, self._keys, {"unix_ts": "prev_ts"})
            previous_ts = col("prev_ts")
        else:
            previous_ts = lag("unix_ts").over(slice_window(self._keys, *self._order))
        is_bucket_start = ~time_bucket(col("unix_ts"), bucket_s).eqNullSafe(
            time_bucket(previous_ts, bucket_s)
        )
        return materialize(
            filtered.withColumn("opens_bucket", is_bucket_start).drop(SLICE, "prev_ts")
        )

    @cached_property
    def vessels(self) -> DataFrame:
        """The extent of each vessel after jump removal, including stationary vessels."""
        return materialize(
            vessel_extents(
                self._steady_pings, self.thresholds.min_spread_deg, self._keys
            )
        )

    @cached_property
    def tracks(self) -> DataFrame:
        """The cleaned, deduplicated tracks, with each ping's occurrence count in `copies`."""
        return drop_stationary(self._steady_pings, self.vessels, self._keys)

    @cached_property
    def thinned(self) -> DataFrame:
        """The tracks downsampled to their first ping per `bucket` (one minute by default)."""
        bucket = time_bucket(col("unix_ts"), self.thresholds.bucket_s)
        return materialize(
            self.tracks.filter("opens_bucket").select(
                *self._keys, bucket.alias("bucket"), *self._order
            )
        )

    @cached_property
    def matches(self) -> DataFrame:
        """All pairs of downsampled pings within the distance and time thresholds. Positions are not interpolated."""
        pings = self.thinned.select(
            *self._keys, "bucket", *self._carry, "lat", "lon", "unix_ts"
        )
        return flatten_sides(
            near_pairs(
                pings,
                self.thresholds.max_dist_m,
                self.thresholds.bucket_offsets,
                self._scope,
            )
        )

    @cached_property
    def encounters(self) -> DataFrame:
        """The closest match for each vessel pair."""
        return materialize(closest_per_pair(self.matches, self._scope))

    @cached_property
    def verdicts(self) -> DataFrame:
        """The classified encounters, with `event_ts`, `moved_a`, `moved_b` and `is_collision`."""
        return materialize_if_large(
            with_collision_flags(self.encounters, self.vessels, self._scope)
        )

    @cached_property
    def near_misses(self) -> DataFrame:
        """The encounters after which both vessels moved again."""
        return self.verdicts.filter(~col("is_collision")).select(
            *self.encounters.columns, "event_ts"
        )

    @cached_property
    def collisions(self) -> DataFrame:
        """The encounters after which at least one vessel has no further recorded movement."""
        return self.verdicts.filter("is_collision").select(*self.encounters.columns)

    @cached_property
    def ranked(self) -> DataFrame:
        """The collisions with their `collision_rank`."""
        return rank_collisions(self.collisions, self._scope)


def clean_fixes(
    pings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean valid pings into tracks with one fix per vessel and second, breaking ties by smallest position."""
    return CollisionSearch(
        pings, replace(thresholds, bucket_s=1), carry=()
    ).thinned.select("mmsi", *FIX_COLUMNS)
