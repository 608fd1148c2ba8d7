"""Schemas and readers for the Parquet tables in a data directory.

Explicit schemas avoid reading Parquet footers for inference. Timestamps are stored as UTC without a time zone;
declaring them as `timestamp` reads them as UTC instants regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.times import epoch_seconds

FEED_SCHEMA = (
    "mmsi string, ts timestamp, lat double, lon double, sog double, cog double, nav_status string, "
    "mobile_type string, ship_name string, ship_type string, received_at timestamp"
)

SCHEMAS = {
    "ais_pings": FEED_SCHEMA,
    "ais_reports": (
        "mmsi string, ts_text string, lat_text string, lon_text string, sog_text string, cog_text string, "
        "nav_status string, mobile_type string, ship_name string, ship_type string, destination string"
    ),
    "ais_archives": "archive_id bigint, archive_name string, zip_bytes binary",
    "ais_day_files": "file_id bigint, file_name string, delivered_at timestamp, csv_text string",
    "study_areas": "area_id bigint, area_name string, center_lat double, center_lon double, radius_nm double",
    "track_requests": "request_id bigint, mmsi string, center_ts timestamp, window_s int",
    "encounter_reviews": "review_id bigint, own_mmsi string, other_mmsi string, occurred_at timestamp, collided int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def with_epoch_seconds(feed: DataFrame) -> DataFrame:
    """Add each ping's event time as `unix_ts` and its arrival time as `received_ts`, both in epoch seconds."""
    return feed.withColumns(
        {
            "unix_ts": epoch_seconds(feed, "ts"),
            "received_ts": epoch_seconds(feed, "received_at"),
        }
    )


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, unfiltered ping feed."""
    return with_epoch_seconds(read_table(spark, data_dir, "ais_pings"))
