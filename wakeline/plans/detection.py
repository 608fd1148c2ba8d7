"""Queries for each stage from cleaned tracks to ranked collisions, and for variants of the search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.analytics import approaches, audits, backtest, evidence, patterns
from wakeline.config import Thresholds
from wakeline.operators import encounters, proximity
from wakeline.operators.encounters import PAIR, SIDES
from wakeline.operators.search import clean_fixes
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.plans.inputs import (
    read_valid_pings,
    search_feed,
    search_feed_without_names,
)
from wakeline.sources.tables import read_pings, read_table

_MATCH_COLUMNS = (
    *(f"{name}_{side}" for side in SIDES for name in ("mmsi", "ts", "lat", "lon")),
    "dist_m",
)


def first_ping_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the cleaned tracks to one ping per vessel and minute."""
    return search_feed_without_names(spark, data_dir).thinned.select(
        "mmsi", "bucket", *FIX_COLUMNS
    )


def neighbor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each downsampled ping into the 27 combinations of grid cell and minute in its neighbourhood."""
    downsampled = first_ping_per_bucket(spark, data_dir)
    return proximity.neighbor_cells(downsampled, (-1, 0, 1)).select(
        "mmsi", "unix_ts", "near_lat_cell", "near_lon_cell", "near_bucket"
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of downsampled pings within 100 m both north-south and east-west, a superset of the matches."""
    search = search_feed_without_names(spark, data_dir)
    pairs = proximity.candidate_pairs(
        search.thinned.select("mmsi", "bucket", *FIX_COLUMNS),
        search.thresholds.max_dist_m,
        search.thresholds.bucket_offsets,
    )
    return encounters.flatten_sides(pairs).select(*_MATCH_COLUMNS)


def proximity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of the unfiltered feed's thinned pings within 100 m and adjacent minutes, anywhere on Earth."""
    return approaches.find_feed_matches(read_pings(spark, data_dir)).select(
        *_MATCH_COLUMNS
    )


def closest_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel pair's closest match in the unfiltered feed."""
    return encounters.closest_per_pair(proximity_join(spark, data_dir))


def full_rate_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of close pings in the cleaned tracks, without downsampling."""
    return approaches.find_full_rate_matches(search_feed_without_names(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest match for every pair of vessels that came within 100 m."""
    return search_feed(spark, data_dir).encounters


def close_encounters_one_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters, ignoring matches where the vessel with the smaller id reports in the earlier minute.

    Use this to reproduce runs made with that rule.
    """
    return search_feed(spark, data_dir, Thresholds(bucket_offsets=(0, 1))).encounters


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's two ping timestamps, with the later one as `event_ts`."""
    return close_encounters(spark, data_dir).select(
        *PAIR, "ts_a", "ts_b", encounters.event_time().alias("event_ts")
    )


def encounter_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each encounter into one row per vessel."""
    return evidence.explode_participants(close_encounters(spark, data_dir))


def post_event_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings that show a vessel moving after its earliest encounter."""
    return evidence.find_post_event_pings(search_feed_without_names(spark, data_dir))


def post_event_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and time range of pings that show post-event movement, per encounter and vessel."""
    return evidence.summarise_post_event_movement(
        search_feed_without_names(spark, data_dir)
    )


def post_event_mover_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vessels that moved after each encounter, omitting encounters where neither did."""
    moving_count = (col("moved_a").cast("long") + col("moved_b").cast("long")).alias(
        "moving_count"
    )
    return (
        search_feed_without_names(spark, data_dir)
        .verdicts.select(*PAIR, moving_count)
        .filter(col("moving_count") > 0)
    )


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters after which both vessels kept moving."""
    return search_feed(spark, data_dir).near_misses


def verified_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters after which at least one vessel reported no further movement."""
    return search_feed(spark, data_dir).collisions


def ranked_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the likely collisions in the typed feed by ascending distance."""
    return search_feed(spark, data_dir).ranked


def closest_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely collision with the smallest distance."""
    return encounters.closest_collisions(verified_collisions(spark, data_dir))


def collisions_by_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked collisions for each study area."""
    return patterns.find_collisions_by_area(
        read_pings(spark, data_dir), read_table(spark, data_dir, "study_areas")
    )


def distance_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the search results for distance thresholds from 25 to 500 m."""
    return patterns.sweep_thresholds(read_valid_pings(spark, data_dir))


def detection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and vessels remaining after each pipeline step, from the feed to the collisions."""
    return audits.build_detection_funnel(read_pings(spark, data_dir))


def detection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each reviewed encounter is flagged, which step drops it if not, and whether that is correct."""
    return backtest.backtest(
        read_table(spark, data_dir, "encounter_reviews"), read_pings(spark, data_dir)
    )


def simultaneous_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest approach of vessel pairs, interpolating their positions to the same second."""
    return approaches.find_closest_approaches(
        clean_fixes(read_valid_pings(spark, data_dir))
    )


def projected_collision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times when two vessels were on course to pass within 100 m in the next ten minutes."""
    return approaches.projected_risks(read_valid_pings(spark, data_dir))


def nearest_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbour and neighbour count within one nautical mile, per vessel and minute."""
    return approaches.find_nearest_vessels(read_pings(spark, data_dir))
