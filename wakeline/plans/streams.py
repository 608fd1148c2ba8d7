"""Queries that replay the recorded feed through a streaming job, with restarts, and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from wakeline.analytics.audits import summarise_pings
from wakeline.jobs.staging import PINGS_TABLE
from wakeline.plans.inputs import day_file_loads, land_day_files
from wakeline.runtime import new_scratch_folder
from wakeline.sources.landing import extract_delivery_id
from wakeline.sources.store import Store
from wakeline.sources.tables import read_table
from wakeline.streaming import alerts, tables
from wakeline.streaming.feed import run_available_now
from wakeline.streaming.replay import replay


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., list[DataStreamWriter]],
    **inputs: DataFrame,
) -> str:
    output_dir = new_scratch_folder(spark, "stream")
    replay(
        read_table(spark, data_dir, "ais_pings"),
        lambda feed: job(feed, folder=output_dir, **inputs),
    )
    return output_dir


def stream_ingest_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily files as they land, restarting the stream twice, and summarise the staged pings by file."""
    landing_dir = new_scratch_folder(spark, "landing")
    stage_dir = new_scratch_folder(spark, "stage")
    for batch in day_file_loads(spark, data_dir, 3):
        run_available_now(
            tables.stage_landing_files(
                spark, land_day_files(batch, landing_dir), stage_dir
            )
        )
    staged_pings = Store(spark, stage_dir).read_or_empty(
        PINGS_TABLE, "file string, mmsi string, unix_ts bigint"
    )
    return summarise_pings(
        staged_pings, extract_delivery_id(col("file")).alias("file_id")
    )


def stream_distinct_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's on-time positions, deduplicated."""
    return tables.read_distinct_pings(
        spark, _run_replay(spark, data_dir, tables.keep_distinct_pings)
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's last known position and name."""
    return tables.read_latest_positions(
        spark, _run_replay(spark, data_dir, tables.keep_latest_positions)
    )


def stream_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per study area over a one-hour sliding window."""
    areas = read_table(spark, data_dir, "study_areas")
    return tables.read_area_traffic(
        spark, _run_replay(spark, data_dir, tables.keep_area_traffic, areas=areas)
    )


def stream_gps_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each GPS jump."""
    return alerts.read_jump_alerts(
        spark, _run_replay(spark, data_dir, alerts.alert_on_jumps)
    )


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time two moving vessels were within 100 m of each other."""
    return alerts.read_proximity_alerts(
        spark, _run_replay(spark, data_dir, alerts.alert_on_proximity)
    )


def stream_collision_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch list of suspected and cleared collisions."""
    return alerts.read_watch_list(
        spark, _run_replay(spark, data_dir, alerts.watch_collisions)
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each moving vessel that stopped reporting, with the time reporting resumed."""
    return alerts.read_silence_alerts(
        spark, _run_replay(spark, data_dir, alerts.alert_on_silence)
    )
