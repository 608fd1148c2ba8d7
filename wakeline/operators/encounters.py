"""Aggregate matched pings into encounters and classify them as collisions or near misses.

Where an operator takes `scope`, those columns are extra grouping keys that separate independent searches, such as one
per study area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from wakeline.functions.geo import Position, midpoint, position
from wakeline.operators.grouping import min_row_per_key
from wakeline.operators.sequences import with_rank

SIDES = ("a", "b")
PAIR = ("mmsi_a", "mmsi_b")
CLOSEST_FIRST = ("dist_m", "ts_a", "ts_b")
RANK_ORDER = ("dist_m", *PAIR)

# Maps ping column names to match column names, without the side suffix.
_MATCH_NAMES = {
    "mmsi": "mmsi",
    "ship_name": "name",
    "lat": "lat",
    "lon": "lon",
    "unix_ts": "ts",
}
ENCOUNTER_COLUMNS = (
    *(f"{name}_{side}" for side in SIDES for name in _MATCH_NAMES.values()),
    "dist_m",
)


def flatten_sides(pairs: DataFrame) -> DataFrame:
    """Flatten the structs `a` and `b` into columns suffixed with `_a` and `_b`."""
    fields = [name for name in pairs.schema["a"].dataType.names if name != "bucket"]
    side_cols = [
        col(side)[name].alias(f"{_MATCH_NAMES.get(name, name)}_{side}")
        for side in SIDES
        for name in fields
    ]
    return pairs.select(
        *side_cols, *(name for name in pairs.columns if name not in SIDES)
    )


def event_time() -> Column:
    """Return the event time of a match or encounter: the later of its two ping timestamps."""
    return greatest("ts_a", "ts_b")


def scene() -> Position:
    """Return the location of a match or encounter: the midpoint of its two pings."""
    return midpoint(position("{}_a"), position("{}_b"))


def closest_per_pair(
    matches: DataFrame, scope: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Keep each vessel pair's closest match (earliest on ties), with `measures` aggregated over all its matches."""
    keys = [*scope, *PAIR]
    order = [
        name
        for name in dict.fromkeys([*CLOSEST_FIRST, *matches.columns])
        if name not in (*keys, *measures)
    ]
    return min_row_per_key(matches, keys, order, **measures).select(
        *dict.fromkeys([*matches.columns, *measures])
    )


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by vessel pair and timestamps, keeping the closest. Unthinned tracks can produce several."""
    return closest_per_pair(matches, scope=["ts_a", "ts_b"])


def with_participants(encounters: DataFrame, *fields: str) -> DataFrame:
    """Explode each encounter into `side` 'A' and 'B' rows, adding that side's `mmsi` and other `fields` unsuffixed."""

    def build_participant(side: str) -> Column:
        side_cols = (col(f"{name}_{side}").alias(name) for name in ("mmsi", *fields))
        return struct(lit(side.upper()).alias("side"), *side_cols)

    return encounters.select("*", inline(array(*map(build_participant, SIDES))))


def with_collision_flags(
    encounters: DataFrame, vessels: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `event_ts`, whether each vessel moved after it (`moved_a`, `moved_b`) and `is_collision`.

    An encounter is a collision unless both vessels are observed moving at any later time. This is a heuristic: a
    vessel that leaves the study area or changes its status also counts as stopped. Only each vessel's
    `last_moving_ts` in `vessels` is needed, which avoids joining the full tracks.
    """
    flagged = encounters.withColumn("event_ts", event_time())
    columns = flagged.columns
    for side in SIDES:
        last_moving = vessels.select(
            *scope, col("mmsi").alias(f"mmsi_{side}"), "last_moving_ts"
        )
        flagged = (
            flagged.join(last_moving, [*scope, f"mmsi_{side}"], "left")
            .withColumn(
                f"moved_{side}",
                (col("last_moving_ts") > col("event_ts")).eqNullSafe(True),
            )
            .drop("last_moving_ts")
        )
    return flagged.select(
        *columns,
        "moved_a",
        "moved_b",
        (~(col("moved_a") & col("moved_b"))).alias("is_collision"),
    )


def rank_collisions(collisions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based `collision_rank`, ordered by ascending distance."""
    return with_rank(collisions, RANK_ORDER, "collision_rank", within=scope)


def closest_collisions(collisions: DataFrame, count: int = 1) -> DataFrame:
    """Return the `count` closest collisions without ranking the rest."""
    return collisions.orderBy(*RANK_ORDER).limit(count)
