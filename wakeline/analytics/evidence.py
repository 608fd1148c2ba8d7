"""Evidence for or against a suspected collision, beyond checking whether both vessels moved after the encounter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    least,
    lit,
    try_divide,
    when,
)

from wakeline.config import DEFAULT_RULES, KeepRules
from wakeline.functions.geo import METRES_PER_NM
from wakeline.operators.encounters import (
    PAIR,
    SIDES,
    event_time,
    scene,
    with_participants,
)
from wakeline.operators.grouping import min_row_per_key
from wakeline.operators.lookups import (
    join_window_seconds,
    with_later_pings,
    with_window,
)
from wakeline.operators.proximity import pings_near_events
from wakeline.operators.search import CollisionSearch
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.operators.validation import (
    first_failed_rule,
    has_course,
    has_speed,
    is_making_way,
    validation_conditions,
    located_pings,
)
from wakeline.runtime import materialize

RESPONDER_TYPES = ("SAR", "Tug", "Pilot", "Law enforcement")

# Course difference thresholds: the minimum for a head-on encounter and the maximum for overtaking.
HEAD_ON_DEG = 170.0
OVERTAKING_DEG = 67.5


def explode_participants(encounters: DataFrame) -> DataFrame:
    """Explode each encounter into two rows, one per vessel, with the event time."""
    return with_participants(encounters).select(
        *PAIR, "side", "mmsi", event_time().alias("event_ts")
    )


def summarise_post_event_movement(search: CollisionSearch) -> DataFrame:
    """Return the count and time range of post-event pings that show movement, for both vessels of each encounter."""
    participants = explode_participants(search.encounters)
    movement = with_later_pings(
        participants, "event_ts", search.tracks.filter(col("sog") > 0)
    )
    return movement.select(
        *participants.columns, "later_pings", "first_later_ts", "last_later_ts"
    )


def find_post_event_pings(search: CollisionSearch) -> DataFrame:
    """Return the deduplicated pings that show a vessel moving after its first encounter, with their `copies` count."""
    first_encounters = (
        explode_participants(search.encounters)
        .groupBy("mmsi")
        .agg(F.min("event_ts").alias("event_ts"))
    )
    later_pings = search.tracks.join(first_encounters, "mmsi").filter(
        (col("unix_ts") > col("event_ts")) & (col("sog") > 0)
    )
    return later_pings.select("mmsi", "event_ts", *FIX_COLUMNS, "sog", "copies")


def _value_for_side(side: str, value: Column) -> Column:
    return when(col("side") == side.upper(), value)


def encounter_outcomes(
    search: CollisionSearch, feed: DataFrame, grace_s: int = 60, horizon_s: int = 600
) -> DataFrame:
    """Classify each vessel as 'moving', 'stopped' or 'silent' shortly after an encounter, using the unfiltered feed.

    An encounter is `disputed` when these outcomes contradict the search's `is_collision` flag.
    """
    event_ts = col("event_ts")
    encounters = materialize(search.verdicts.select(*PAIR, "event_ts", "is_collision"))
    windows = with_participants(encounters).withColumns(
        {"from_ts": event_ts + grace_s + 1, "to_ts": event_ts + horizon_s}
    )
    per_second = join_window_seconds(
        windows, feed, moving=F.max(is_making_way().eqNullSafe(True))
    )

    def classify_outcome(side: str) -> Column:
        is_moving = F.max(_value_for_side(side, col("moving")))
        return (
            when(is_moving, "moving")
            .when(~is_moving, "stopped")
            .otherwise("silent")
            .alias(f"outcome_{side}")
        )

    outcomes = per_second.groupBy(*encounters.columns).agg(
        *map(classify_outcome, SIDES)
    )
    both_moving = (col("outcome_a") == "moving") & (col("outcome_b") == "moving")
    disputed = (col("is_collision") == both_moving).alias("disputed")
    return outcomes.select(
        *PAIR, "event_ts", "outcome_a", "outcome_b", "is_collision", disputed
    )


def disappearances(
    search: CollisionSearch,
    feed: DataFrame,
    rules: KeepRules = DEFAULT_RULES,
    horizon_s: int = 1800,
) -> DataFrame:
    """Determine why no post-event movement was observed for each vessel that triggered a collision flag.

    `cause` is the keep rule that rejected the most of its post-event pings, 'jump' if the jump filter dropped them,
    or 'silent' if there are none. 'radius' means that the vessel simply left the study area.
    """
    event_ts = col("event_ts")
    without_movement = with_participants(search.verdicts, "moved").filter(~col("moved"))
    vessels = materialize(without_movement.select(*PAIR, "side", "mmsi", "event_ts"))
    causes = [*validation_conditions(rules), "jump"]
    per_second = join_window_seconds(
        vessels.withColumns({"from_ts": event_ts + 1, "to_ts": event_ts + horizon_s}),
        feed.withColumn("cause", coalesce(first_failed_rule(rules), lit("jump"))),
        **{f"by_{cause}": count_if(col("cause") == cause) for cause in causes},
    )
    cause_counts = array(
        *(coalesce(F.sum(f"by_{cause}"), lit(0)) for cause in causes)
    ).alias("tallies")
    max_count = array_max("tallies")
    top_cause = element_at(
        lit(causes), array_position("tallies", max_count).cast("int")
    )
    cause_cols = {
        "cause": when(max_count == 0, "silent").otherwise(top_cause),
        "cause_pings": max_count,
    }
    return (
        per_second.groupBy(*vessels.columns)
        .agg(cause_counts)
        .withColumns(cause_cols)
        .drop("tallies")
    )


def encounter_kinematics(
    search: CollisionSearch, feed: DataFrame, window_s: int = 600
) -> DataFrame:
    """Classify encounters as 'head_on', 'crossing', 'overtaking' or 'unknown', with mean speeds before and after."""
    encounters = search.encounters.select(*PAIR, "ts_a", "ts_b")
    per_second = join_window_seconds(
        with_window(with_participants(encounters, "ts"), event_time(), window_s),
        feed,
        cog=F.min(when(has_course(), col("cog"))),
        sog_sum=F.sum(when(has_speed(), col("sog"))),
        sog_count=count_if(has_speed()),
    )

    def mean_sog(side: str, period: Column) -> Column:
        return try_divide(
            *(
                F.sum(_value_for_side(side, when(period, col(name))))
                for name in ("sog_sum", "sog_count")
            )
        )

    periods = {
        "before": col("unix_ts") <= event_time(),
        "after": col("unix_ts") > event_time(),
    }
    speeds = {
        f"sog_{name}_{side}": mean_sog(side, period)
        for side in SIDES
        for name, period in periods.items()
    }
    encounter_course = when(col("unix_ts") == col("ts"), col("cog"))
    course_diff = F.abs(
        F.min(_value_for_side("a", encounter_course))
        - F.min(_value_for_side("b", encounter_course))
    )
    kinematics = per_second.groupBy(*PAIR).agg(
        F.round(least(course_diff, 360 - course_diff), 1).alias("course_angle"),
        *(speed.alias(name) for name, speed in speeds.items()),
    )
    angle = col("course_angle")
    situation = (
        when(angle.isNull(), "unknown")
        .when(angle >= HEAD_ON_DEG, "head_on")
        .when(angle <= OVERTAKING_DEG, "overtaking")
        .otherwise("crossing")
    )
    return kinematics.select(*PAIR, angle, situation.alias("situation"), *speeds)


def _find_third_party_pings(
    collisions: DataFrame, pings: DataFrame, max_dist_m: float, from_s: int, to_s: int
) -> DataFrame:
    """Find pings from third-party vessels near each collision, between `from_s` and `to_s` seconds after it."""
    lat, lon = scene()
    event_windows = collisions.select(
        *PAIR,
        lat.alias("scene_lat"),
        lon.alias("scene_lon"),
        (event_time() + from_s).alias("from_ts"),
        (event_time() + to_s).alias("to_ts"),
    )
    nearby_pings = pings_near_events(
        located_pings(pings).select("mmsi", *FIX_COLUMNS),
        event_windows,
        max_dist_m,
        (to_s - from_s) // 2 + 1,
    )
    return nearby_pings.filter(~col("mmsi").isin(*map(col, PAIR)))


def find_collision_witnesses(
    collisions: DataFrame,
    feed: DataFrame,
    max_dist_m: float = METRES_PER_NM,
    window_s: int = 600,
) -> DataFrame:
    """Find other vessels within `max_dist_m` and `window_s` of each collision, and the time each was closest."""
    vessel_pings = feed.filter(col("mobile_type").isin(*DEFAULT_RULES.mobile_types))
    nearby_pings = _find_third_party_pings(
        collisions, vessel_pings, max_dist_m, -window_s, window_s
    )
    return min_row_per_key(
        nearby_pings, [*PAIR, "mmsi"], ["dist_m", "unix_ts"], ping_count=F.sum("copies")
    ).select(
        *PAIR,
        col("mmsi").alias("witness_mmsi"),
        "ping_count",
        col("dist_m").alias("min_dist_m"),
        col("unix_ts").alias("closest_ts"),
    )


def summarise_collision_responders(
    collisions: DataFrame,
    feed: DataFrame,
    max_dist_m: float = 500.0,
    horizon_s: int = 10800,
) -> DataFrame:
    """Return the count of responding rescue or service vessels, first responder and response time per collision."""
    collisions = materialize(collisions)
    responder_pings = feed.filter(col("ship_type").isin(*RESPONDER_TYPES))
    nearby_pings = _find_third_party_pings(
        collisions, responder_pings, max_dist_m, 1, horizon_s
    )
    arrivals = nearby_pings.groupBy(*PAIR, "mmsi").agg(
        F.min("unix_ts").alias("arrival_ts")
    )
    first_responders = min_row_per_key(
        arrivals, PAIR, ["arrival_ts", "mmsi"], responder_count=count("*")
    )
    return collisions.join(first_responders, list(PAIR), "left").select(
        *PAIR,
        event_time().alias("event_ts"),
        coalesce("responder_count", lit(0)).alias("responder_count"),
        col("mmsi").alias("first_responder"),
        (col("arrival_ts") - event_time()).alias("response_s"),
    )
