"""Patterns among encounters: where they gather, between which ships, at which distances and in which groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    when,
)

from wakeline.config import DEFAULT_RULES, DEFAULT_THRESHOLDS, KeepRules, Thresholds
from wakeline.functions.geo import position
from wakeline.functions.grid import CELL_KEY, map_cell
from wakeline.functions.times import time_bucket
from wakeline.operators.components import with_component
from wakeline.operators.encounters import (
    CLOSEST_FIRST,
    PAIR,
    closest_per_pair,
    event_time,
    scene,
    with_participants,
    with_collision_flags,
)
from wakeline.operators.geofences import with_areas
from wakeline.operators.grouping import min_row_per_key
from wakeline.operators.search import CollisionSearch
from wakeline.operators.sequences import exact_median, with_rank
from wakeline.operators.validation import valid_pings
from wakeline.runtime import materialize, materialize_if_large


def find_collisions_by_area(
    feed: DataFrame,
    areas: DataFrame,
    rules: KeepRules = DEFAULT_RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """One search per study area, all in the same jobs; each judges its vessels only by the pings inside it."""
    pings = with_areas(valid_pings(feed, replace(rules, circle=None)), areas)
    return CollisionSearch(pings, thresholds, scope=["area_id"]).ranked


def sweep_thresholds(
    pings: DataFrame,
    limits_m: Sequence[int] = (25, 50, 100, 200, 500),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The matches, encounters, collisions and vessels that a search of valid pings finds at each distance limit.

    One join at the widest limit serves them all: a pair's closest match is the same under every limit that it meets.
    """
    search = CollisionSearch(
        pings, replace(thresholds, max_dist_m=max(limits_m)), carry=()
    )
    within = {
        f"within_{index}": count_if(col("dist_m") <= limit)
        for index, limit in enumerate(limits_m)
    }
    pairs = with_collision_flags(
        closest_per_pair(search.matches.select(*PAIR, *CLOSEST_FIRST), **within),
        search.vessels,
    )
    limits = lit(list(limits_m)).alias("max_dist_m")
    at_each_limit = inline(arrays_zip(limits, array(*within).alias("matches")))
    sides = with_participants(
        pairs.select(*PAIR, "is_collision", at_each_limit).filter(col("matches") > 0)
    )
    # A blank row per limit keeps those at which nothing is found.
    blanks = pings.sparkSession.range(1, numPartitions=1).select(
        explode(limits).alias("max_dist_m")
    )
    once_per_pair = col("side") == "A"
    return (
        sides.unionByName(blanks, allowMissingColumns=True)
        .groupBy("max_dist_m")
        .agg(
            F.sum(when(once_per_pair, col("matches")).otherwise(0)).alias(
                "match_count"
            ),
            count_if(once_per_pair).alias("encounter_count"),
            count_if(once_per_pair & col("is_collision")).alias("collision_count"),
            count_distinct("mmsi").alias("vessel_count"),
        )
    )


def sessionize_matches(matches: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Split each pair's matches into episodes at gaps longer than `max_gap_s`.

    Matches in one bucket of that length cannot be in different episodes, so they are aggregated first and the window
    sees one row per bucket.
    """
    events = matches.select(*PAIR, "dist_m", event_time().alias("event_ts"))
    buckets = min_row_per_key(
        events.withColumn("bucket", time_bucket(col("event_ts"), max_gap_s)),
        [*PAIR, "bucket"],
        ["dist_m", "event_ts"],
        start_ts=F.min("event_ts"),
        end_ts=F.max("event_ts"),
        match_count=count("*"),
    )
    in_time = Window.partitionBy(*PAIR).orderBy("bucket")
    continues = col("start_ts") - lag("end_ts").over(in_time) <= max_gap_s
    numbered = buckets.withColumn("begins", ~continues.eqNullSafe(True)).withColumn(
        "episode_no", count_if("begins").over(in_time)
    )
    spans = {
        "start_ts": F.min("start_ts"),
        "end_ts": F.max("end_ts"),
        "match_count": F.sum("match_count"),
    }
    return min_row_per_key(
        numbered, [*PAIR, "episode_no"], ["dist_m", "event_ts"], **spans
    ).select(
        *PAIR,
        "episode_no",
        *spans,
        col("dist_m").alias("min_dist_m"),
        col("event_ts").alias("closest_ts"),
    )


def rank_encounter_hotspots(search: CollisionSearch) -> DataFrame:
    """Map cells ranked by their encounters, beside the traffic that those encounters came from."""
    cells = search.verdicts.withColumns(map_cell(scene())).groupBy(*CELL_KEY)
    counts = cells.agg(
        count("*").alias("encounter_count"),
        count_if("is_collision").alias("collision_count"),
        F.min("dist_m").alias("min_dist_m"),
    )
    traffic = (
        search.thinned.withColumns(map_cell(position()))
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("vessel_minutes"))
    )
    rated = counts.join(traffic, list(CELL_KEY), "left").withColumns(
        {
            "vessel_minutes": coalesce("vessel_minutes", lit(0)),
            "per_1000_minutes": 1000 * col("encounter_count") / col("vessel_minutes"),
        }
    )
    ranked = with_rank(rated, [desc("encounter_count"), *CELL_KEY], "hotspot_rank")
    return ranked.select(*dict.fromkeys([*CELL_KEY, *ranked.columns]))


def count_encounters_by_ship_type(
    feed: DataFrame,
    rules: KeepRules = DEFAULT_RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Encounters per pair of ship types when no type is excluded, which shows the types that are close by trade."""
    pings = valid_pings(feed, replace(rules, excluded_types=()))
    search = CollisionSearch(pings, thresholds, carry=["ship_name", "ship_type"])
    types = {
        "type_low": least("ship_type_a", "ship_type_b"),
        "type_high": greatest("ship_type_a", "ship_type_b"),
    }
    typed = materialize(
        search.verdicts.withColumns(types).select(*types, "dist_m", "is_collision")
    )
    counts = typed.groupBy(*types).agg(
        count("*").alias("encounter_count"),
        count_if("is_collision").alias("collision_count"),
        count_if(~col("is_collision")).alias("near_miss_count"),
    )
    medians = exact_median(
        typed, list(types), "dist_m", slice_width=max(thresholds.max_dist_m, 1) / 1000
    )
    return materialize_if_large(
        counts.join(medians.withColumnRenamed("median", "median_dist_m"), list(types))
    )


def group_multi_vessel_incidents(
    encounters: DataFrame, max_gap_s: int = 600
) -> DataFrame:
    """Group encounters into incidents: chains in which neighbours share a ship and are at most `max_gap_s` apart.

    A ship's encounters are never paired up. Those in one bucket of that length are all linked, so the graph's nodes
    are a ship's buckets, joined by each encounter and to the next bucket if the gap between the two is short enough.
    """
    events = encounters.select(*PAIR, event_time().alias("event_ts"))
    events = materialize(events).withColumn(
        "bucket", time_bucket(col("event_ts"), max_gap_s)
    )

    def node(mmsi: str, shift: int = 0) -> Column:
        return concat_ws(":", col("bucket") + shift, mmsi)

    # Each event is offered to the boundary at the start of its bucket and to the one at its end.
    offers = with_participants(events).withColumn("shift", explode(lit([0, 1])))
    boundaries = offers.groupBy(
        "mmsi", (col("bucket") + col("shift")).alias("bucket")
    ).agg(
        F.min(when(col("shift") == 0, col("event_ts"))).alias("first_after"),
        F.max(when(col("shift") == 1, col("event_ts"))).alias("last_before"),
    )
    bridged = boundaries.filter(col("first_after") - col("last_before") <= max_gap_s)
    meetings = events.withColumns({"source": node("mmsi_a"), "target": node("mmsi_b")})
    edges = meetings.select("source", "target").union(
        bridged.select(node("mmsi", -1), node("mmsi"))
    )
    grouped = with_component(meetings, "source", edges)

    leads = min_row_per_key(
        grouped, ["component"], ["event_ts", *PAIR], encounter_count=count("*")
    ).select(
        "component",
        *(col(name).alias(f"lead_{name}") for name in PAIR),
        "encounter_count",
    )
    vessels = (
        with_participants(grouped)
        .groupBy("component")
        .agg(count_distinct("mmsi").alias("vessel_count"))
    )
    incidents = leads.join(vessels, "component")
    return (
        grouped.select("component", *PAIR, "event_ts")
        .join(incidents, "component")
        .drop("component")
    )
