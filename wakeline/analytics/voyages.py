"""Track segmentation into voyages, stops and area visits, and resampling to a fixed interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from wakeline.config import DEFAULT_RULES, DEFAULT_THRESHOLDS
from wakeline.functions.geo import interpolate, position
from wakeline.functions.times import MINUTE_S, time_bucket
from wakeline.operators.geofences import in_area, with_areas
from wakeline.operators.sequences import (
    summarise_runs,
    with_next,
    with_previous,
    with_slice,
)
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    VESSEL_KEY,
    is_plausible_step,
    one_fix_per_second,
    with_steps,
)
from wakeline.operators.validation import has_speed, located_pings
from wakeline.runtime import materialize

SILENCE_S = 1800


def split_voyages(
    feed: DataFrame,
    silence_s: int = SILENCE_S,
    max_knots: float = DEFAULT_THRESHOLDS.max_knots,
) -> DataFrame:
    """Split each track into voyages at gaps longer than `silence_s`.

    Position jumps are counted but excluded from distance and speed.
    """
    steps = with_steps(with_slice(one_fix_per_second(located_pings(feed))))
    is_same_voyage = col("gap_s") <= silence_s
    is_plausible = is_plausible_step(silence_s, max_knots)
    runs = summarise_runs(
        steps,
        VESSEL_KEY,
        is_same_voyage,
        start_ts=(F.min, col("unix_ts")),
        end_ts=(F.max, col("unix_ts")),
        fix_count=(F.sum, lit(1)),
        jump_count=(F.sum, when(is_same_voyage & ~is_plausible, 1).otherwise(0)),
        distance_nm=(F.sum, when(is_plausible, col("seg_nm")).otherwise(0.0)),
        sailed_s=(F.sum, when(is_plausible, col("gap_s"))),
    )
    mean_knots = col("distance_nm") / (col("sailed_s") / 3600)
    return (
        runs.withColumn("mean_knots", mean_knots)
        .drop("sailed_s")
        .withColumnRenamed("run_no", "voyage_no")
    )


def stops(
    feed: DataFrame, min_duration_s: int = 600, silence_s: int = SILENCE_S
) -> DataFrame:
    """Find each vessel's zero-speed periods of at least `min_duration_s`, counting fixes with an under-way status."""
    fixes = materialize(
        one_fix_per_second(located_pings(feed).filter(has_speed()), "sog", "nav_status")
    )
    fixes_with_prev = with_previous(
        with_slice(fixes), VESSEL_KEY, {"unix_ts": "prev_ts", "sog": "prev_sog"}
    )
    runs = summarise_runs(
        fixes_with_prev.filter(col("sog") == 0),
        VESSEL_KEY,
        (col("prev_sog") == 0) & (col("unix_ts") - col("prev_ts") <= silence_s),
        first=(F.min, struct(col("unix_ts").alias("start_ts"), "lat", "lon")),
        end_ts=(F.max, col("unix_ts")),
        fix_count=(F.sum, lit(1)),
        engine_fixes=(
            F.sum,
            when(col("nav_status").isin(*DEFAULT_RULES.nav_statuses), 1).otherwise(0),
        ),
    )
    last_moving_times = (
        fixes.filter(col("sog") > 0)
        .groupBy("mmsi")
        .agg(F.max("unix_ts").alias("last_moving_ts"))
    )
    moved_again = (
        (col("last_moving_ts") > col("end_ts")).eqNullSafe(True).alias("moved_again")
    )
    return (
        runs.filter(col("end_ts") - col("first.start_ts") >= min_duration_s)
        .join(last_moving_times, "mmsi", "left")
        .select(
            "mmsi",
            "first.start_ts",
            "end_ts",
            "first.lat",
            "first.lon",
            "fix_count",
            "engine_fixes",
            moved_again,
        )
    )


def find_area_visits(
    feed: DataFrame, areas: DataFrame, silence_s: int = SILENCE_S
) -> DataFrame:
    """Find each vessel's visits to each area, with `ended_by` set to 'exit' or 'silence'.

    The next fix is looked up once per fix, before the join with areas. Visits are then sessionized in reverse time
    order, because the next fix determines both whether a visit ends and why.
    """
    fixes = one_fix_per_second(located_pings(feed))
    fixes_with_next = with_next(
        fixes,
        VESSEL_KEY,
        dict(zip(FIX_COLUMNS, ("next_ts", "next_lat", "next_lon"))),
        sparse=True,
    )
    is_followed = (col("next_ts") - col("unix_ts") <= silence_s).eqNullSafe(True)
    area_fixes = with_areas(fixes_with_next, areas).select(
        "area_id",
        "mmsi",
        "unix_ts",
        (-col("unix_ts")).alias("countdown"),
        is_followed.alias("is_followed"),
        (is_followed & in_area(position("next_{}"))).alias("stays"),
    )
    visits = summarise_runs(
        area_fixes,
        ["area_id", "mmsi"],
        col("stays"),
        axis="countdown",
        enter_ts=(F.min, col("unix_ts")),
        leave_ts=(F.max, col("unix_ts")),
        fix_count=(F.sum, lit(1)),
        left=(F.min, col("is_followed")),
    )
    return visits.withColumn(
        "ended_by", when(col("left"), "exit").otherwise("silence")
    ).drop("run_no", "left")


def resample(
    fixes: DataFrame,
    tick_s: int = MINUTE_S,
    max_gap_s: int = 600,
    max_knots: float = DEFAULT_THRESHOLDS.max_knots,
) -> DataFrame:
    """Resample tracks at multiples of `tick_s`, using exact fixes or interpolating along plausible steps.

    Positions are never extrapolated.
    """
    fix_ts = col("unix_ts")
    tick_ts = col("tick") * tick_s
    exclusive_start_ts = when(
        is_plausible_step(max_gap_s, max_knots), col("prev_ts")
    ).otherwise(fix_ts - 1)
    first_tick = col("first_tick")
    last_tick = time_bucket(fix_ts, tick_s)
    ticks = (
        with_steps(fixes, sparse=True)
        .withColumn("first_tick", time_bucket(exclusive_start_ts, tick_s) + 1)
        .withColumn(
            "tick",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
    )
    interpolated = interpolate(
        position("prev_{}"), position(), (tick_ts - col("prev_ts")) / col("gap_s")
    )
    is_exact = tick_ts == fix_ts
    return ticks.select(
        "mmsi",
        tick_ts.alias("unix_ts"),
        when(is_exact, col("lat")).otherwise(interpolated.lat).alias("lat"),
        when(is_exact, col("lon")).otherwise(interpolated.lon).alias("lon"),
        when(is_exact, 0).otherwise(col("gap_s")).alias("gap_s"),
    )
