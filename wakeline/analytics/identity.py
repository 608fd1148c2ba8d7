"""Vessel identity analytics: name history, shared and mirrored MMSIs, and assignment of pings to vessels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hypot,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from wakeline.config import DEFAULT_THRESHOLDS
from wakeline.functions.geo import displace, offset_m, position, velocity_ms
from wakeline.functions.grid import containing_cube_key, explode_nearby_cubes
from wakeline.functions.times import MINUTE_S, time_bucket, utc_date
from wakeline.operators.components import with_component
from wakeline.operators.crowds import salted_join
from wakeline.operators.grouping import min_row_per_key
from wakeline.operators.proximity import cube_side_m
from wakeline.operators.sequences import (
    summarise_runs,
    with_previous,
    with_rank,
    with_slice,
)
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    VESSEL_KEY,
    one_fix_per_second,
    with_steps,
)
from wakeline.operators.validation import has_course, has_speed, located_pings
from wakeline.runtime import materialize, materialize_if_large

# Maximum dead-reckoning error for linking two pings, and the uncertainty added per second between them.
_MAX_POSITION_ERROR_M = 300.0
_UNCERTAINTY_M_PER_S = 0.5
# A ping without a speed or course cannot be projected to the start of its minute, so it needs a wider search radius.
_WIDE_SEARCH_M = 1000.0
# Maximum expected reporting interval for a vessel under way.
_SHORT_GAP_S = 65


def build_identity_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each MMSI's name and ship type.

    Each version is valid from its first report until the first report of the next version.
    """
    named_pings = feed.dropna(subset=["mmsi", "unix_ts", "ship_type"]).filter(
        col("ship_name") != ""
    )
    reports = min_row_per_key(
        named_pings, ["mmsi", "unix_ts"], ["ship_name", "ship_type"]
    ).select("mmsi", "unix_ts", struct("ship_name", "ship_type").alias("identity"))
    versions = summarise_runs(
        with_previous(
            with_slice(reports),
            VESSEL_KEY,
            {"unix_ts": "prev_ts", "identity": "prev_identity"},
        ),
        VESSEL_KEY,
        col("identity") == col("prev_identity"),
        identity=(F.min, col("identity")),
        valid_from=(F.min, col("unix_ts")),
        report_count=(F.sum, lit(1)),
    ).withColumnRenamed("run_no", "version_no")
    end_times = versions.select(
        "mmsi",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return materialize_if_large(
        versions.join(end_times, ["mmsi", "version_no"], "left")
    ).select(
        "mmsi", "version_no", "identity.*", "valid_from", "valid_to", "report_count"
    )


def find_shared_id_suspects(
    feed: DataFrame,
    min_jumps: int = 10,
    max_steps_per_jump: int = 20,
    max_knots: float = DEFAULT_THRESHOLDS.max_knots,
) -> DataFrame:
    """Find MMSIs whose frequent position jumps indicate use by multiple vessels or a faulty transponder."""
    steps = with_steps(one_fix_per_second(located_pings(feed)), sparse=True).filter(
        col("prev_ts").isNotNull()
    )
    is_jump = col("implied_knots") > max_knots
    jump_stats = steps.groupBy("mmsi").agg(
        count("*").alias("step_count"),
        count_if(is_jump).alias("jump_count"),
        count_distinct(when(is_jump, utc_date(col("unix_ts")))).alias("jump_days"),
        F.max("implied_knots").alias("max_knots"),
    )
    jump_count = col("jump_count")
    return jump_stats.filter(
        (jump_count >= min_jumps)
        & (jump_count * max_steps_per_jump >= col("step_count"))
    )


def mirrored_ids(feed: DataFrame, min_shared_fixes: int = 10) -> DataFrame:
    """Find MMSIs that duplicate another MMSI's exact positions and timestamps, which double-counts encounters.

    The lowest MMSI that reported a fix is its `original_mmsi`; the others are not paired with each other.
    """
    fixes = materialize(located_pings(feed).select("mmsi", *FIX_COLUMNS).distinct())
    senders = fixes.groupBy(*FIX_COLUMNS).agg(
        F.min("mmsi").alias("original_mmsi"), count("*").alias("senders")
    )
    mirrored = (
        fixes.join(senders.filter(col("senders") > 1), list(FIX_COLUMNS))
        .filter(col("mmsi") != col("original_mmsi"))
        .groupBy("mmsi", "original_mmsi")
        .agg(
            F.min("unix_ts").alias("first_ts"),
            F.max("unix_ts").alias("last_ts"),
            count("*").alias("shared_fixes"),
        )
        .filter(col("shared_fixes") >= min_shared_fixes)
    )
    return mirrored.join(
        fixes.groupBy("mmsi").agg(count("*").alias("fix_count")), "mmsi"
    )


def _find_best_predecessors(
    targets: DataFrame, pings: DataFrame, max_gap_s: int, search_m: float
) -> DataFrame:
    """Link each `target` ping to the earlier ping of its MMSI (`source`) that best matches its motion, if any.

    Pings are joined on the spatial grid using their dead-reckoned positions at the start of a minute.
    """
    minute = time_bucket(col("unix_ts"))
    side_m = cube_side_m(search_m)
    offset_s = col("minute") * MINUTE_S - col("unix_ts")
    projection = displace(
        position(), *(coalesce(axis, lit(0.0)) * offset_s for axis in ("east", "north"))
    )

    def project_to_minutes(df: DataFrame, minutes: Column) -> DataFrame:
        return df.withColumn("minute", minutes).withColumns(
            {"then_lat": projection.lat, "then_lon": projection.lon}
        )

    ping = struct("ping_no", *FIX_COLUMNS, "east", "north")
    projected_pos = position("then_{}")
    source_cubes = project_to_minutes(pings, minute).select(
        "mmsi",
        "minute",
        containing_cube_key(projected_pos, side_m),
        ping.alias("early"),
    )
    lookback = project_to_minutes(
        targets, explode(sequence(time_bucket(col("unix_ts") - max_gap_s), minute))
    )
    target_cubes = explode_nearby_cubes(
        lookback, projected_pos, search_m, side_m
    ).select("mmsi", "minute", "cube", ping.alias("late"))

    early, late = col("early"), col("late")
    gap_s = late.unix_ts - early.unix_ts
    east_m, north_m = offset_m(position("early.{}"), position("late.{}"))

    def position_error_m(primary: Column, fallback: Column) -> Column:
        east, north = (
            coalesce(primary[axis], fallback[axis], lit(0.0))
            for axis in ("east", "north")
        )
        return hypot(east_m - east * gap_s, north_m - north * gap_s)

    # Crossing vessels briefly share a position, so penalise links by how far the two would diverge in half a minute.
    divergence_m = coalesce(
        hypot(late.east - early.east, late.north - early.north) * MINUTE_S / 2, lit(0.0)
    )
    links = (
        salted_join(source_cubes, target_cubes, ["cube", "minute", "mmsi"])
        .filter(gap_s.between(1, max_gap_s))
        .select(
            early.ping_no.alias("source"),
            late.ping_no.alias("target"),
            (
                least(position_error_m(early, late), position_error_m(late, early))
                + divergence_m
            ).alias("miss_m"),
            gap_s.alias("gap_s"),
            early.lat.alias("lat"),
            early.lon.alias("lon"),
        )
        .filter(col("miss_m") <= _MAX_POSITION_ERROR_M)
        .withColumn("doubt", col("miss_m") + _UNCERTAINTY_M_PER_S * col("gap_s"))
    )
    return min_row_per_key(
        links, ["target"], ["doubt", "gap_s", "lat", "lon", "source"]
    ).select("source", "target")


def split_shared_tracks(
    feed: DataFrame, shared_ids: DataFrame, max_gap_s: int = 400
) -> DataFrame:
    """Assign a `boat_no` to each distinct ping of `shared_ids`, so that (`mmsi`, `boat_no`) identifies one track.

    Each ping is linked to its most likely predecessor by dead reckoning, and each connected component is one vessel.
    No task scans an MMSI's full history sequentially. A vessel gets a new number after a gap longer than `max_gap_s`,
    and a GPS outlier gets its own number; use `boat_pings` to distinguish such fragments from real tracks.
    """
    east, north = velocity_ms(
        when(has_speed(), col("sog")), when(has_course(), col("cog"))
    )
    shared_pings = located_pings(feed).join(
        materialize(shared_ids.select("mmsi")), "mmsi", "left_semi"
    )
    deduplicated = shared_pings.groupBy("mmsi", *FIX_COLUMNS).agg(
        F.min(east).alias("east"),
        F.min(north).alias("north"),
        count("*").alias("ping_count"),
    )
    pings = materialize(
        deduplicated.withColumn("ping_no", monotonically_increasing_id())
    )
    # Most pings have a recent predecessor nearby; only unmatched pings need the costlier long, wide search.
    short_links = materialize(
        _find_best_predecessors(
            pings, pings, min(_SHORT_GAP_S, max_gap_s), _MAX_POSITION_ERROR_M / 2
        )
    )
    unmatched = pings.join(
        short_links.withColumnRenamed("target", "ping_no"), "ping_no", "left_anti"
    )
    links = short_links.union(
        _find_best_predecessors(unmatched, pings, max_gap_s, _WIDE_SEARCH_M)
    )
    assigned = with_component(pings, "ping_no", links)
    boats = min_row_per_key(
        assigned, ["mmsi", "component"], FIX_COLUMNS, boat_pings=F.sum("ping_count")
    )
    boat_numbers = with_rank(boats, FIX_COLUMNS, "boat_no", within=VESSEL_KEY).drop(
        *FIX_COLUMNS
    )
    return assigned.join(boat_numbers, ["mmsi", "component"]).select(
        "mmsi", "boat_no", *FIX_COLUMNS, "ping_count", "boat_pings"
    )
