"""End-to-end pipeline from archives to the collision report, and GeoJSON export for mapping tools."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.config import DEFAULT_RULES, DEFAULT_THRESHOLDS, KeepRules, Thresholds
from wakeline.jobs.encounter_tables import COLLISIONS
from wakeline.jobs.staging import read_stage, stage_archives
from wakeline.operators.presentation import geojson_features, plot_series, report_lines
from wakeline.operators.search import CollisionSearch
from wakeline.runtime import materialize
from wakeline.sources.store import Store
from wakeline.sources.text_file import write_text_file

REPORT_FILE = "collision_report.txt"
STAGE_DIR = "stage"
RESULTS_DIR = "results"
SERIES_TABLE = "trajectory_series"
FEATURES_TABLE = "features"


def report_on_stage(
    spark: SparkSession,
    stage: str,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Find likely collisions in staged pings, optionally within `date_range`, and return them ranked.

    Writes the following to `output_dir`, overwriting any previous results:

    - the Parquet tables `results/collisions` and, for the closest collision, `results/trajectory_series`;
    - `collision_report.txt`, even if no collisions are found.
    """
    search = CollisionSearch(read_stage(spark, stage, date_range), thresholds)
    results_store = Store(spark, f"{output_dir}/{RESULTS_DIR}")
    with results_store.load():
        results_store.replace(COLLISIONS, search.ranked)
        results_store.replace(
            SERIES_TABLE, plot_series(search, results_store.read(COLLISIONS))
        )
    ranked_df = results_store.read(COLLISIONS)
    write_text_file(report_lines(ranked_df), f"{output_dir}/{REPORT_FILE}")
    return ranked_df


def report_collisions(
    spark: SparkSession,
    archives_path: str,
    output_dir: str,
    rules: KeepRules = DEFAULT_RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    batches: int = 1,
) -> DataFrame:
    """Stage valid pings from ZIP archives in `<output_dir>/stage/pings`, then run `report_on_stage`."""
    stage = f"{output_dir}/{STAGE_DIR}"
    stage_archives(spark, archives_path, stage, rules, batches)
    return report_on_stage(spark, stage, output_dir, thresholds)


def export_geojson(search: CollisionSearch, folder: str) -> DataFrame:
    """Overwrite `<folder>/features` with both vessels' tracks around each collision, one GeoJSON Feature per line."""
    features = materialize(
        geojson_features(search.tracks, search.ranked, search.thresholds.window_s)
    )
    store = Store(features.sparkSession, folder)
    store.replace(FEATURES_TABLE, features.select("feature"), file_format="text")
    store.commit()
    return features
