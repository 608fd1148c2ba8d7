"""Ingestion queries, from raw source files to a staging table of valid pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from wakeline.analytics.audits import audit_members, summarise_pings
from wakeline.functions.parsing import parse_time
from wakeline.functions.times import utc_date
from wakeline.jobs.staging import (
    read_stage,
    stage_archives,
    stage_csv_files,
    stage_with_quarantine,
    write_stage,
)
from wakeline.operators.validation import (
    PING_COLUMNS,
    ingest_records,
    validation_conditions,
    valid_pings,
    with_typed_fields,
)
from wakeline.plans.inputs import (
    day_file_loads,
    split_into_loads,
    land_archives,
    land_day_files,
)
from wakeline.runtime import new_scratch_folder
from wakeline.sources.archives import list_members, read_archive_records
from wakeline.sources.landing import extract_delivery_id
from wakeline.sources.records import read_csv_records
from wakeline.sources.tables import read_pings, read_table


def _with_landed_id(df: DataFrame, path: str) -> DataFrame:
    return df.withColumn(path, extract_delivery_id(col(path))).withColumnRenamed(
        path, f"{path}_id"
    )


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text records of every archive member, using each member's own header."""
    return _with_landed_id(
        read_archive_records(spark, land_archives(spark, data_dir)), "archive"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text records of every daily file, using each file's own header."""
    landing_dir = land_day_files(read_table(spark, data_dir, "ais_day_files"))
    return _with_landed_id(read_csv_records(spark, landing_dir), "file")


def archive_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid archives and members, and summarise the contents of each valid member."""
    return _with_landed_id(
        audit_members(list_members(spark, land_archives(spark, data_dir))), "archive"
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's timestamp string with its value in epoch seconds, or null if it is unparseable."""
    records = read_table(spark, data_dir, "ais_reports")
    return records.select(
        "mmsi", "ts_text", unix_seconds(parse_time(col("ts_text"))).alias("unix_ts")
    )


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's event time and arrival time as epoch seconds."""
    return read_pings(spark, data_dir).select("mmsi", "unix_ts", "received_ts")


def ping_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw record into a typed ping, without validation."""
    return with_typed_fields(read_table(spark, data_dir, "ais_reports")).select(
        *PING_COLUMNS
    )


def _read_pings_passing_rule(
    spark: SparkSession, data_dir: str, rule: str
) -> DataFrame:
    return (
        read_pings(spark, data_dir)
        .filter(validation_conditions()[rule])
        .select(*PING_COLUMNS)
    )


def valid_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings with a non-null timestamp."""
    return _read_pings_passing_rule(spark, data_dir, "time")


def valid_position_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings whose latitude and longitude are in the valid range."""
    return _read_pings_passing_rule(spark, data_dir, "position")


def radius_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings inside the study circle."""
    return _read_pings_passing_rule(spark, data_dir, "radius")


def invalid_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings whose id is neither null nor a placeholder."""
    return _read_pings_passing_rule(spark, data_dir, "mmsi")


def nav_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings whose navigational status is under way using engine."""
    return _read_pings_passing_rule(spark, data_dir, "nav_status")


def mobile_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings from vessel transponders, excluding base stations and buoys."""
    return _read_pings_passing_rule(spark, data_dir, "mobile_type")


def ship_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings with a non-null ship type, excluding service vessels."""
    return _read_pings_passing_rule(spark, data_dir, "ship_type")


def positive_speed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings that report a speed above zero."""
    return _read_pings_passing_rule(spark, data_dir, "speed")


def ingest_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw records and return those that pass all validation rules."""
    return ingest_records(read_table(spark, data_dir, "ais_reports"))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw records and return the quarantined ones, each with the first rule it failed."""
    return stage_with_quarantine(
        read_table(spark, data_dir, "ais_reports"), new_scratch_folder(spark, "stage")
    )


def parquet_stage_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging table from the feed's earlier valid pings, append the later ones, and read it back."""
    stage_dir = new_scratch_folder(spark, "stage")
    for load_id, load in enumerate(
        split_into_loads(read_pings(spark, data_dir), "received_at")
    ):
        write_stage(
            valid_pings(load).select(*PING_COLUMNS),
            stage_dir,
            load_id,
            fresh=load_id == 0,
        )
    return read_stage(spark, stage_dir)


def _summarise_by_day(pings: DataFrame) -> DataFrame:
    return summarise_pings(pings, utc_date(col("unix_ts")).alias("ping_date"))


def parquet_stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily summary of a staging table written in multiple loads."""
    return _summarise_by_day(parquet_stage_write(spark, data_dir))


def archive_ingest_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives into a staging table and read it back."""
    stage_dir = new_scratch_folder(spark, "stage")
    stage_archives(spark, land_archives(spark, data_dir), stage_dir)
    return read_stage(spark, stage_dir)


def daily_csv_ingest_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a staging table from the earlier daily files, append the later ones, and read it back."""
    landing_dir = new_scratch_folder(spark, "day-files")
    stage_dir = new_scratch_folder(spark, "stage")
    for load_id, load in enumerate(day_file_loads(spark, data_dir)):
        stage_csv_files(
            spark, land_day_files(load, landing_dir), stage_dir, fresh=load_id == 0
        )
    return read_stage(spark, stage_dir)


def rerun_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an archive load halfway, rerun it on the same folders, and summarise the staging table by day."""
    archive_dir = land_archives(spark, data_dir)
    stage_dir = new_scratch_folder(spark, "stage")
    stage_archives(spark, archive_dir, stage_dir, batches=2, max_batches=1)
    stage_archives(spark, archive_dir, stage_dir, batches=2)
    return _summarise_by_day(read_stage(spark, stage_dir))
