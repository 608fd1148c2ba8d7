"""Streaming jobs that maintain tables of staged pings, deduplicated pings, latest vessel positions and area traffic."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    struct,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wakeline.config import DEFAULT_RULES, KeepRules
from wakeline.functions.times import utc_date
from wakeline.jobs.staging import write_stage
from wakeline.operators.geofences import with_areas
from wakeline.operators.tracks import FIX_COLUMNS
from wakeline.operators.validation import has_speed, ingest_records, is_located
from wakeline.runtime import materialize, temporary_scratch
from wakeline.sources.change_log import ChangeLog
from wakeline.sources.records import read_file_lines, parse_file_records
from wakeline.sources.store import Store
from wakeline.streaming.feed import (
    MAX_LATENESS_S,
    build_store_writer,
    is_on_time,
    filter_on_time_pings,
    aggregate_by_vessel_bucket,
)

DISTINCT = "distinct"
LATE = "late"
WINDOWS = "windows"
_OPEN_SLIDES = "open_slides"


def stage_landing_files(
    spark: SparkSession,
    landing_dir: str,
    stage_dir: str,
    rules: KeepRules = DEFAULT_RULES,
    files_per_batch: int = 5000,
) -> list[DataStreamWriter]:
    """Append valid pings from each CSV file in the landing directory to a stage, along with their source `file`."""

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            records = parse_file_records(
                lines, lines.select("file").distinct(), repeated_headers=False
            )
            write_stage(
                ingest_records(records, rules, carry=("file",)), stage_dir, batch_id
            )

    lines = read_file_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), landing_dir
    )
    return [
        lines.writeStream.option(
            "checkpointLocation", f"{stage_dir}/_checkpoint"
        ).foreachBatch(write_batch)
    ]


def keep_distinct_pings(feed: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Append deduplicated on-time positions to the Parquet directory `distinct`, and late pings to `late`.

    Duplicates are aggregated map-side, so no single task receives them all. A position is emitted and evicted from
    state once the watermark guarantees that no on-time duplicate can arrive.
    """
    deduplicated = (
        filter_on_time_pings(feed, is_located())
        .groupBy("mmsi", "event_time", "lat", "lon")
        .count()
    )
    outputs = {
        DISTINCT: deduplicated.withColumn("unix_ts", unix_seconds("event_time")).select(
            "mmsi", *FIX_COLUMNS
        ),
        LATE: feed.filter(is_located() & ~is_on_time()),
    }
    return [
        df.writeStream.format("parquet").options(
            path=f"{folder}/{name}", checkpointLocation=f"{folder}/_checkpoint/{name}"
        )
        for name, df in outputs.items()
    ]


def read_distinct_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated positions written by `keep_distinct_pings`."""
    return spark.read.schema(
        "mmsi string, unix_ts bigint, lat double, lon double"
    ).parquet(f"{folder}/{DISTINCT}")


def _get_latest_aggregates(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version of each key's running aggregate, identified by the highest `ping_count`."""
    value_columns = dict.fromkeys(
        ["ping_count", *(name for name in df.columns if name not in keys)]
    )
    latest = df.groupBy(*keys).agg(F.max(struct(*value_columns)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*df.columns)


POSITIONS = ChangeLog("positions", lambda df: _get_latest_aggregates(df, "mmsi"))


def keep_latest_positions(feed: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Upsert each vessel's latest position and name by event time; a late-arriving older ping overwrites neither."""
    negated_ts = (-col("unix_ts")).alias("age")
    latest_position = F.min(struct(negated_ts, "lat", "lon"))
    latest_name = F.min(when(col("ship_name") != "", struct(negated_ts, "ship_name")))
    vessels = (
        feed.filter(is_located())
        .groupBy("mmsi")
        .agg(
            (-latest_position.age).alias("unix_ts"),
            latest_position.lat.alias("lat"),
            latest_position.lon.alias("lon"),
            coalesce(latest_name.ship_name, col("mmsi")).alias("display_name"),
            count("*").alias("ping_count"),
        )
    )
    return [build_store_writer(vessels, folder, POSITIONS.update, "update")]


def read_latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current vessel positions maintained by `keep_latest_positions`."""
    schema = "mmsi string, unix_ts bigint, lat double, lon double, display_name string, ping_count bigint"
    return POSITIONS.read(Store(spark, folder), schema)


def keep_area_traffic(
    feed: DataFrame,
    areas: DataFrame,
    folder: str,
    slide_s: int = 900,
    slides_per_window: int = 4,
) -> list[DataStreamWriter]:
    """Maintain ping count, exact distinct vessel count and mean speed per area and sliding window, including open ones.

    Spark's state holds one partial aggregate per vessel, area and slide. The store retains the partial aggregates of
    windows that can still receive on-time pings, and those windows are recomputed from them after each batch.
    """
    known_sog = when(has_speed(), col("sog"))
    pings = with_areas(filter_on_time_pings(feed, is_located()), areas)
    partial_aggregates = aggregate_by_vessel_bucket(
        pings,
        slide_s,
        "area_id",
        ping_count=count("*"),
        sog_sum=F.sum(known_sog),
        sog_count=count(known_sog),
    )

    def process_batch(store: Store, updates: DataFrame) -> None:
        slides = materialize(
            _get_latest_aggregates(
                store.read_or_empty(_OPEN_SLIDES, updates).union(updates),
                "mmsi",
                "area_id",
                "bucket",
            )
        )
        window_starts = array(
            *((col("bucket") - offset) * slide_s for offset in range(slides_per_window))
        )
        windows = (
            slides.withColumn("window_start", explode(window_starts))
            .groupBy("area_id", "window_start")
            .agg(
                F.sum("ping_count").alias("ping_count"),
                count_distinct("mmsi").alias("vessel_count"),
                try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("mean_sog"),
            )
            .withColumn("day", utc_date(col("window_start")))
        )
        store.upsert(
            WINDOWS,
            windows,
            "day",
            lambda df: _get_latest_aggregates(df, "area_id", "window_start"),
        )
        oldest_open_bucket = slides.agg(F.max("bucket")).first()[0] - math.ceil(
            MAX_LATENESS_S / slide_s
        )
        store.replace(
            _OPEN_SLIDES,
            slides.filter(col("bucket") > oldest_open_bucket - slides_per_window),
        )

    return [build_store_writer(partial_aggregates, folder, process_batch, "update")]


def read_area_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current window aggregates maintained by `keep_area_traffic`."""
    schema = "area_id bigint, window_start bigint, ping_count bigint, vessel_count bigint, mean_sog double"
    return Store(spark, folder).read_or_empty(WINDOWS, schema).drop("day")
