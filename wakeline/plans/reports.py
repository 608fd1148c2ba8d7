"""Collision reporting queries: labels, the text report, trajectories and exports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from wakeline.config import (
    DEFAULT_RULES,
    DEFAULT_THRESHOLDS,
    Circle,
    KeepRules,
    Thresholds,
)
from wakeline.functions import labels
from wakeline.functions.geo import Position, distance_nm, position
from wakeline.jobs.reporting import (
    REPORT_FILE,
    RESULTS_DIR,
    SERIES_TABLE,
    STAGE_DIR,
    export_geojson,
    report_collisions,
)
from wakeline.jobs.staging import PINGS_TABLE
from wakeline.operators.encounters import PAIR, SIDES, scene
from wakeline.operators.presentation import plot_series, report_lines, trajectories
from wakeline.plans.inputs import land_archives, search_feed, search_feed_without_names
from wakeline.runtime import new_scratch_folder
from wakeline.sources.text_file import write_text_file


def archive_to_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (stage, search, report, plot series) on the archives and return the ranked collisions."""
    return report_collisions(
        spark, land_archives(spark, data_dir), new_scratch_folder(spark, "output")
    )


def _read_report_outputs(spark: SparkSession, output: str, circle: Circle) -> tuple:
    """Summarise the staged pings, text report and plot series, reading them by path as an external consumer would."""
    centre_dist_nm = distance_nm(position(), Position(lit(circle.lat), lit(circle.lon)))
    ping_stats = spark.read.parquet(f"{output}/{STAGE_DIR}/{PINGS_TABLE}").agg(
        count("*"), count_distinct("mmsi"), F.max(centre_dist_nm)
    )
    series_stats = spark.read.parquet(f"{output}/{RESULTS_DIR}/{SERIES_TABLE}").agg(
        count("*"), *map(F.min, PAIR)
    )
    return (
        *ping_stats.first(),
        spark.read.text(f"{output}/{REPORT_FILE}").count(),
        *series_stats.first(),
    )


def rerun_with_new_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline twice into the same directory with different settings, and summarise each run's output."""
    archives = land_archives(spark, data_dir)
    output_dir = new_scratch_folder(spark, "output")
    rerun_settings = KeepRules(
        replace(DEFAULT_RULES.circle, radius_nm=25.0)
    ), Thresholds(max_dist_m=200.0, window_s=300)
    run_summaries = []
    for run_no, (rules, thresholds) in enumerate(
        [(DEFAULT_RULES, DEFAULT_THRESHOLDS), rerun_settings], 1
    ):
        report_collisions(spark, archives, output_dir, rules, thresholds)
        run_summaries.append(
            (run_no, *_read_report_outputs(spark, output_dir, rules.circle))
        )
    return spark.createDataFrame(
        run_summaries,
        "run_no int, ping_count bigint, vessel_count bigint, farthest_nm double, report_lines bigint, "
        "series_rows bigint, mmsi_a string, mmsi_b string",
    )


def _write_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    lines = report_lines(search_feed(spark, data_dir).ranked)
    path = f"{new_scratch_folder(spark, 'output')}/{REPORT_FILE}"
    write_text_file(lines, path)
    return lines, path


def collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report of collisions in the typed feed, and return its numbered lines."""
    return _write_report(spark, data_dir)[0]


def report_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report, and return its lines as read back from the file."""
    return spark.read.text(_write_report(spark, data_dir)[1]).toDF("line")


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display names of both vessels in each encounter."""
    name_cols = (
        labels.display_name(col(f"name_{side}"), col(f"mmsi_{side}")).alias(
            f"name_{side}"
        )
        for side in SIDES
    )
    return search_feed(spark, data_dir).encounters.select(*PAIR, *name_cols)


def utc_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each encounter's two timestamps as UTC strings, plus vessel A's timestamp at minute precision."""
    time_cols = (
        labels.format_second(col(f"ts_{side}")).alias(f"time_{side}") for side in SIDES
    )
    return search_feed_without_names(spark, data_dir).encounters.select(
        *PAIR, *time_cols, labels.format_minute(col("ts_a")).alias("minute_a")
    )


def measure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each encounter's distance and both vessel positions as strings."""
    position_cols = (
        labels.format_position(position(f"{{}}_{side}")).alias(f"position_{side}")
        for side in SIDES
    )
    distance_col = labels.format_distance(col("dist_m")).alias("distance")
    return search_feed_without_names(spark, data_dir).encounters.select(
        *PAIR, distance_col, *position_cols
    )


def encounter_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint between the two vessels in each encounter."""
    return (
        search_feed_without_names(spark, data_dir)
        .encounters.select(*PAIR, *scene())
        .toDF(*PAIR, "lat", "lon")
    )


def encounter_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' trajectories for the ten minutes before and after each encounter."""
    search = search_feed_without_names(spark, data_dir)
    return trajectories(search.tracks, search.encounters)


def ordered_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vessels' trajectories for the ten minutes before and after each likely collision."""
    search = search_feed_without_names(spark, data_dir)
    return trajectories(search.tracks, search.collisions)


def trajectory_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled plot series for the collision with the closest approach."""
    search = search_feed(spark, data_dir)
    return plot_series(search, search.collisions)


def trajectory_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trajectories around each collision as GeoJSON, and return the features."""
    return export_geojson(
        search_feed(spark, data_dir), new_scratch_folder(spark, "geojson")
    )
