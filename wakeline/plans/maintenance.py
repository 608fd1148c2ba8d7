"""Queries that build a persisted table from incremental loads and read it back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import utc_date
from wakeline.jobs.deliveries import replace_redelivered, upsert_pings
from wakeline.jobs.encounter_tables import PAIRS, refresh_collisions, upsert_encounters
from wakeline.jobs.staging import compact_by_day, read_stage
from wakeline.operators.validation import PING_COLUMNS
from wakeline.plans.inputs import day_file_loads, split_into_loads
from wakeline.runtime import new_scratch_folder
from wakeline.sources.store import Store
from wakeline.sources.tables import read_pings, read_table


def stage_replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after replacing each daily file's earlier deliveries with its latest valid one."""
    stage_dir = new_scratch_folder(spark, "stage")
    for batch in day_file_loads(spark, data_dir):
        replace_redelivered(batch, stage_dir)
    return read_stage(spark, stage_dir).select("file_name", "file_id", *PING_COLUMNS)


def stage_upsert_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pings by vessel and second, keeping each key's latest delivery, and return the staging table."""
    stage_dir = new_scratch_folder(spark, "stage")
    for batch in day_file_loads(spark, data_dir):
        upsert_pings(batch, stage_dir)
    return read_stage(spark, stage_dir).select(*PING_COLUMNS, "file_id")


def stage_compact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed by day, deduplicating repeated receptions, and return daily compaction statistics."""
    return compact_by_day(
        read_table(spark, data_dir, "ais_pings"), new_scratch_folder(spark, "compacted")
    )


def encounter_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel pair's closest approach and match count, upserted in two loads split by date."""
    feed = read_pings(spark, data_dir)
    table_dir = new_scratch_folder(spark, "encounters")
    min_ts = F.min("unix_ts")
    max_ts = F.max("unix_ts")
    for cutoff_date in feed.agg(
        utc_date((min_ts + max_ts) / 2), utc_date(max_ts)
    ).first():
        upsert_encounters(feed, table_dir, cutoff_date or date(1970, 1, 1))
    return Store(spark, table_dir).read(PAIRS).drop("shard")


def collision_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store collisions from the first half of the feed, refresh from the full feed, and return the change log."""
    feed = read_pings(spark, data_dir)
    table_dir = new_scratch_folder(spark, "collisions")
    initial_batch, _ = split_into_loads(feed, "received_at")
    refresh_collisions(initial_batch, table_dir)
    return refresh_collisions(feed, table_dir)
