"""Queries backed by probabilistic sketches and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import estimates
from wakeline.learning.contact import classify_reviews
from wakeline.learning.flows import score_anomalies, cluster_flows
from wakeline.learning.forecast import forecast_positions
from wakeline.learning.ship_types import predict_ship_types
from wakeline.plans.inputs import read_valid_pings, search_feed_without_names
from wakeline.runtime import new_scratch_folder
from wakeline.sources.tables import read_pings, read_table


def approx_vessels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vessel count per grid cell."""
    return estimates.estimate_vessels_per_cell(read_pings(spark, data_dir))


def approx_rolling_area_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct vessel counts per study area from persisted daily sketches."""
    sketch_dir = new_scratch_folder(spark, "sketches")
    estimates.store_daily_sketches(
        read_pings(spark, data_dir),
        read_table(spark, data_dir, "study_areas"),
        sketch_dir,
    )
    return estimates.estimate_rolling_area_vessels(spark, sketch_dir)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate implied speed quantiles per ship type, for comparison with the GPS jump threshold."""
    return estimates.estimate_speed_quantiles(read_pings(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's heavy-hitter MMSIs as candidates for the deny list."""
    return estimates.find_heavy_senders(read_pings(spark, data_dir))


def approx_travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs whose daily tracks overlap in space and time."""
    return estimates.find_travel_companions(
        search_feed_without_names(spark, data_dir).tracks
    )


def collision_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out and undecided encounters with a classifier trained to detect physical contact."""
    reviews = read_table(spark, data_dir, "encounter_reviews")
    return classify_reviews(
        reviews, read_pings(spark, data_dir), new_scratch_folder(spark, "model")
    )


def ship_type_from_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ship type of held-out vessels and vessels with no reported type."""
    return predict_ship_types(read_pings(spark, data_dir))


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the positions of held-out vessels ten minutes after each downsampled ping."""
    return forecast_positions(read_valid_pings(spark, data_dir))


def traffic_flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vessel-minute to one of 16 traffic flow clusters."""
    return cluster_flows(read_valid_pings(spark, data_dir))


def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores for each vessel from its course and speed."""
    return score_anomalies(read_valid_pings(spark, data_dir))
