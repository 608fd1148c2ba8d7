"""Input helpers shared by the queries."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.times import epoch_seconds, in_period
from wakeline.operators.search import CollisionSearch
from wakeline.operators.validation import valid_pings
from wakeline.runtime import new_scratch_folder
from wakeline.sources.landing import land_files
from wakeline.sources.tables import read_pings, read_table


def read_valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_pings(read_pings(spark, data_dir))


def search_feed(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> CollisionSearch:
    """Build the collision search over the typed feed's valid pings."""
    return CollisionSearch(read_valid_pings(spark, data_dir), thresholds)


def search_feed_without_names(spark: SparkSession, data_dir: str) -> CollisionSearch:
    """Build the collision search without vessel names, to avoid shuffling and materializing them when unused."""
    return CollisionSearch(read_valid_pings(spark, data_dir), carry=())


def land_archives(spark: SparkSession, data_dir: str) -> str:
    """Write the archives table as ZIP files to a new landing folder and return its path."""
    landing_dir = new_scratch_folder(spark, "archives")
    land_files(
        read_table(spark, data_dir, "ais_archives"),
        landing_dir,
        "archive_id",
        "zip_bytes",
        ".zip",
    )
    return landing_dir


def land_day_files(day_files: DataFrame, landing_dir: str | None = None) -> str:
    """Write the daily files as CSV to `landing_dir`, by default a new scratch folder, and return its path."""
    landing_dir = landing_dir or new_scratch_folder(day_files.sparkSession, "day-files")
    land_files(day_files, landing_dir, "file_id", "csv_text", ".csv")
    return landing_dir


def split_into_loads(
    df: DataFrame, arrival_col: str, num_loads: int = 2
) -> list[DataFrame]:
    """Split rows into loads that cover equal intervals of arrival time. A row on a boundary goes to the earlier load."""
    arrival_ts = epoch_seconds(df, arrival_col)
    min_ts, max_ts = (
        ts or 0 for ts in df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    upper_bounds = [
        min_ts + (max_ts - min_ts) * i // num_loads for i in range(1, num_loads + 1)
    ]
    periods = pairwise([min_ts, *(bound + 1 for bound in upper_bounds)])
    return [df.filter(in_period(df, arrival_col, *period)) for period in periods]


def day_file_loads(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> list[DataFrame]:
    """Split the daily files into loads by delivery time."""
    return split_into_loads(
        read_table(spark, data_dir, "ais_day_files"), "delivered_at", num_loads
    )
