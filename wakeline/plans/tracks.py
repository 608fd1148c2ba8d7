"""Queries on individual vessel tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wakeline.analytics import identity, refinement, requests, voyages
from wakeline.config import DEFAULT_RULES
from wakeline.functions.geo import Position, distance_m, distance_nm, position
from wakeline.functions.grid import CELL_KEY, map_cell
from wakeline.functions.times import time_bucket
from wakeline.operators import tracks
from wakeline.operators.grouping import restore_copies
from wakeline.operators.search import clean_fixes
from wakeline.operators.sequences import SLICE
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.operators.validation import PING_COLUMNS, located_pings
from wakeline.plans.inputs import read_valid_pings
from wakeline.runtime import materialize
from wakeline.sources.tables import read_pings, read_table


def _read_located_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_pings(read_pings(spark, data_dir)).select("mmsi", *FIX_COLUMNS)


def _read_valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_pings(spark, data_dir).select(*PING_COLUMNS)


def great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each located ping's distance from the centre of the study circle, in nautical miles and metres."""
    centre = Position(lit(DEFAULT_RULES.circle.lat), lit(DEFAULT_RULES.circle.lon))
    distance_cols = {
        "dist_nm": distance_nm(position(), centre),
        "dist_m": distance_m(position(), centre),
    }
    return _read_located_pings(spark, data_dir).withColumns(distance_cols)


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each located ping to a grid cell."""
    return _read_located_pings(spark, data_dir).withColumns(map_cell(position()))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each located ping to a one-minute time bucket."""
    return _read_located_pings(spark, data_dir).withColumn(
        "bucket", time_bucket(col("unix_ts"))
    )


def first_ping_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the feed to each vessel's first ping per minute, with its grid cell and that minute's ping count."""
    downsampled = tracks.first_ping_per_bucket(
        _read_located_pings(spark, data_dir), ping_count=count("*")
    )
    return downsampled.withColumns(map_cell(position())).select(
        "mmsi", col("bucket").alias("minute_no"), *FIX_COLUMNS, *CELL_KEY, "ping_count"
    )


def previous_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one fix per vessel and second, and add the previous fix and the time gap in seconds."""
    fixes = tracks.one_fix_per_second(_read_located_pings(spark, data_dir))
    return tracks.with_steps(fixes, sparse=True).drop("seg_nm", "implied_knots")


def implied_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each located ping with its previous fix, segment distance, implied speed and GPS jump flag."""
    return tracks.numbered_steps(_read_located_pings(spark, data_dir))


def gps_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove GPS jumps from the valid pings."""
    filtered_pings = tracks.drop_jumps(
        tracks.distinct_in_slices(_read_valid_pings(spark, data_dir))
    )
    return restore_copies(materialize(filtered_pings.drop(SLICE)))


def vessel_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's spatial extent after removing GPS jumps, and flag whether it counts as moving."""
    filtered_pings = tracks.drop_jumps(
        tracks.distinct_in_slices(
            _read_valid_pings(spark, data_dir).select("mmsi", *FIX_COLUMNS, "sog")
        )
    )
    return tracks.vessel_extents(filtered_pings).drop("last_moving_ts")


def moving_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stationary vessels from the valid pings. GPS jumps are retained and count as movement."""
    pings = _read_valid_pings(spark, data_dir)
    return tracks.drop_stationary(
        pings, tracks.vessel_extents(pings.withColumn("copies", lit(1)))
    )


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove GPS jumps and then stationary vessels from the valid pings."""
    return restore_copies(tracks.clean_tracks(_read_valid_pings(spark, data_dir)))


def track_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings matching each track request."""
    return requests.lookup_track_slices(
        read_pings(spark, data_dir), read_table(spark, data_dir, "track_requests")
    )


def position_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vessel's position at the requested timestamp for each track request."""
    return requests.lookup_positions(
        read_pings(spark, data_dir), read_table(spark, data_dir, "track_requests")
    )


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the cleaned tracks to aligned one-minute intervals."""
    return voyages.resample(clean_fixes(read_valid_pings(spark, data_dir)))


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vessel's track into voyages at reporting gaps, and compute their duration and distance."""
    return voyages.split_voyages(read_pings(spark, data_dir))


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and location of each vessel stop lasting at least ten minutes."""
    return voyages.stops(read_pings(spark, data_dir))


def study_area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's study area entries and exits."""
    return voyages.find_area_visits(
        read_pings(spark, data_dir), read_table(spark, data_dir, "study_areas")
    )


def vessel_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each MMSI's name and ship type history, with validity intervals."""
    return identity.build_identity_history(read_pings(spark, data_dir))


def shared_mmsi_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs with too many position jumps to come from a single working transponder."""
    return identity.find_shared_id_suspects(read_pings(spark, data_dir))


def shared_mmsi_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pings of each shared MMSI into one numbered track per vessel."""
    feed = read_pings(spark, data_dir)
    return identity.split_shared_tracks(feed, identity.find_shared_id_suspects(feed))


def mirrored_mmsi_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs that duplicate another MMSI's positions, causing a vessel's encounters to be double-counted."""
    return identity.mirrored_ids(read_pings(spark, data_dir))


def jump_filter_last_good_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each valid fix as accepted or rejected based on its implied speed from the last accepted fix."""
    return refinement.judge_by_last_good_fix(
        tracks.one_fix_per_second(read_valid_pings(spark, data_dir))
    )


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the cleaned tracks with a 25 m tolerance, and return the retained fixes."""
    return refinement.simplify(clean_fixes(read_valid_pings(spark, data_dir)))


def smoothed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the cleaned tracks to reduce position noise."""
    return refinement.smooth(clean_fixes(read_valid_pings(spark, data_dir)))
