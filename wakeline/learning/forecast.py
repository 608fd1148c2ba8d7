"""Short-term vessel position forecasting."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    hypot,
    inline,
    lit,
    struct,
    when,
)

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.geo import (
    METRES_PER_NM,
    displace,
    offset_m,
    position,
    velocity_ms,
)
from wakeline.learning.fitting import is_held_out_vessel
from wakeline.operators.search import CollisionSearch
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.operators.validation import has_course, has_speed
from wakeline.runtime import materialize

# Lags in time buckets. Velocity is estimated from the reported speed and course, and from displacement over each lag.
_LAGS = {"recent": 1, "earlier": 4}
_VELOCITY_ESTIMATES = ("reported", *_LAGS)
_COLUMNS = (*_VELOCITY_ESTIMATES, "label")
_AXES = ("east", "north")
# Dead reckoning error at which an example's weight is halved. Turns are unpredictable, so they are down-weighted.
_ERROR_SCALE_M = 200.0
# The prior has the same weight as one example with this displacement.
_PRIOR_DISPLACEMENT_M = 1000.0


def _build_examples(downsampled: DataFrame, buckets_ahead: int) -> DataFrame:
    """Return one row per ping that has a `target_` ping, including its lagged pings. Uses one shuffle and no window."""
    shifts = {"now": 0, "target": -buckets_ahead, **_LAGS}
    exploded = downsampled.withColumn("shift", explode(lit(list(shifts.values()))))

    def value_at(shift_name: str, value: Column) -> Column:
        return F.max(when(col("shift") == shifts[shift_name], value))

    pivoted = exploded.groupBy(
        "mmsi", (col("bucket") + col("shift")).alias("bucket")
    ).agg(
        *(
            value_at(shift_name, col(name)).alias(f"{shift_name}_{name}")
            for shift_name in shifts
            for name in FIX_COLUMNS
        ),
        value_at("now", when(has_speed(), col("sog"))).alias("sog"),
        value_at("now", when(has_course(), col("cog"))).alias("cog"),
    )
    return pivoted.dropna(subset=["now_unix_ts", "target_unix_ts"])


def _with_dead_reckoning(examples: DataFrame, max_knots: float) -> DataFrame:
    """Add the displacement predicted by each velocity estimate. Missing or implausible ones fall back to the others."""

    def velocity_if_plausible(east: Column, north: Column) -> Column:
        velocity = struct(east.alias("east"), north.alias("north"))
        return when(hypot(east, north) <= max_knots * METRES_PER_NM / 3600, velocity)

    velocities = {
        "reported": velocity_if_plausible(*velocity_ms(col("sog"), col("cog")))
    }
    for lag in _LAGS:
        elapsed_s = col("now_unix_ts") - col(f"{lag}_unix_ts")
        velocities[lag] = velocity_if_plausible(
            *(
                offset / elapsed_s
                for offset in offset_m(position(lag + "_{}"), position("now_{}"))
            )
        )
    horizon_s = col("target_unix_ts") - col("now_unix_ts")
    displacements = {
        f"{name}_{axis}": coalesce(coalesce(name, *_VELOCITY_ESTIMATES)[axis], lit(0.0))
        * horizon_s
        for name in _VELOCITY_ESTIMATES
        for axis in _AXES
    }
    return examples.withColumns(velocities).withColumns(displacements).drop(*velocities)


def _fit_blend(examples: DataFrame) -> list[float]:
    """Fit one weight per velocity estimate, shared by both axes, using ridge regression on all examples.

    The weights are regularised towards plain dead reckoning, which is therefore the fallback without training data.
    """
    offsets = dict(zip(_AXES, offset_m(position("now_{}"), position("target_{}"))))
    error_m = hypot(
        *(offset - col(f"reported_{axis}") for axis, offset in offsets.items())
    )
    per_axis = [
        struct(
            offset.alias("label"),
            *(col(f"{name}_{axis}").alias(name) for name in _VELOCITY_ESTIMATES),
        )
        for axis, offset in offsets.items()
    ]
    weighted = examples.select(
        (1 / (1 + (error_m / _ERROR_SCALE_M) ** 2)).alias("weight"),
        inline(array(*per_axis)),
    )
    moments = [
        F.sum(col("weight") * col(row) * col(column))
        for row in _VELOCITY_ESTIMATES
        for column in _COLUMNS
    ]
    sums = np.reshape(
        [value or 0.0 for value in weighted.agg(*moments).first()],
        (len(_VELOCITY_ESTIMATES), -1),
    )
    ridge = _PRIOR_DISPLACEMENT_M**2 * np.eye(len(_VELOCITY_ESTIMATES))
    return (
        np.linalg.solve(
            sums[:, :-1] + ridge,
            sums[:, -1] + ridge[_VELOCITY_ESTIMATES.index("reported")],
        )
        .round(6)
        .tolist()
    )


def forecast_positions(
    pings: DataFrame,
    buckets_ahead: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """For each downsampled ping of a held-out vessel, predict the position of its ping `buckets_ahead` buckets later.

    The model blends three dead reckoning estimates, with weights fitted by least squares on the remaining vessels.
    Predictions use only the timestamp of the target ping.
    """
    downsampled = CollisionSearch(pings, thresholds, carry=["cog"]).thinned
    examples = materialize(
        _with_dead_reckoning(
            _build_examples(downsampled, buckets_ahead), thresholds.max_knots
        )
    )
    weights = dict(
        zip(_VELOCITY_ESTIMATES, _fit_blend(examples.filter(~is_held_out_vessel())))
    )
    offsets = (
        reduce(
            add, (col(f"{name}_{axis}") * weight for name, weight in weights.items())
        )
        for axis in _AXES
    )
    lat, lon = displace(position("now_{}"), *offsets)
    return examples.filter(is_held_out_vessel()).select(
        "mmsi",
        col("now_unix_ts").alias("unix_ts"),
        col("target_unix_ts").alias("target_ts"),
        lat.alias("pred_lat"),
        lon.alias("pred_lon"),
    )
