"""Load raw deliveries into a stage: a store whose `pings` table holds typed, valid pings as date-partitioned Parquet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from wakeline.config import DEFAULT_RULES, KeepRules
from wakeline.functions.times import (
    DAY_S,
    end_of_day,
    epoch_seconds,
    in_period,
    utc_date,
)
from wakeline.operators.validation import (
    PING_COLUMNS,
    first_failed_rule,
    ingest_records,
    located_pings,
    with_typed_fields,
)
from wakeline.runtime import materialize, temporary_scratch
from wakeline.sources.archives import list_members, read_member_records
from wakeline.sources.records import (
    RECORD_HEADERS,
    read_file_lines,
    parse_file_records,
    list_files,
)
from wakeline.sources.store import Store

PINGS_TABLE = "pings"
FILES_TABLE = "files"
QUARANTINE_TABLE = "quarantine"
REPORTS_TABLE = "reports"


def read_stage(
    spark: SparkSession, stage: str, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Read staged pings as one DataFrame, so tracks continue across file and date boundaries.

    An inclusive UTC `date_range` is applied through partition pruning. If the stage is not partitioned by
    `ping_date`, files and row groups are skipped using Parquet statistics instead.
    """
    store = Store(spark, stage)
    if missing_batches := store.notes.get("missing_batches"):
        raise RuntimeError(
            f"the load into {stage} stopped with {missing_batches} batches to go; run it again"
        )
    pings = store.read(PINGS_TABLE)
    if date_range and "ping_date" in pings.columns:
        pings = pings.filter(
            col("ping_date").between(
                *(lit(day.isoformat()).cast("date") for day in date_range)
            )
        )
    elif date_range:
        pings = pings.filter(
            in_period(
                pings,
                "unix_ts",
                end_of_day(date_range[0]) - DAY_S,
                end_of_day(date_range[1]),
            )
        )
    return pings.drop("batch", "ping_date")


def _append_by_day(store: Store, pings: DataFrame, *parent_partition_cols: str) -> None:
    """Append pings partitioned by UTC event date. Rebalancing splits large partitions and coalesces small ones."""
    dated_pings = pings.withColumn("ping_date", utc_date(col("unix_ts")))
    store.append(
        PINGS_TABLE,
        dated_pings.hint("rebalance", "ping_date"),
        by=[*parent_partition_cols, "ping_date"],
    )


def write_stage(
    pings: DataFrame, stage: str, load_no: int, fresh: bool = False
) -> None:
    """Append pings to a stage, or overwrite the stage if `fresh` is set.

    Load numbers increase from 0. A load at or below the last committed number is skipped, so retries are idempotent.
    """
    store = Store(pings.sparkSession, stage)
    if fresh:
        store.start_over()
    if load_no > store.notes.get("last_load", -1):
        _append_by_day(store, pings)
        store.notes["last_load"] = load_no
        store.commit()


def stage_csv_files(
    spark: SparkSession,
    location: str,
    stage: str,
    rules: KeepRules = DEFAULT_RULES,
    fresh: bool = False,
) -> DataFrame:
    """Append valid pings from the CSV files at a path, folder or glob, skipping files that are already staged.

    The `files` table tracks staged files, so the job can run incrementally on a growing folder. With `fresh` it
    starts from an empty stage. Returns each `file` whose size or modification time has changed since it was staged;
    its previously staged pings are retained until a full reload with `fresh`.
    """
    store = Store(spark, stage)
    source_files = list_files(spark, location)
    with store.load():
        if fresh:
            store.start_over()
        new_files = materialize(
            source_files.join(
                store.read_or_empty(FILES_TABLE, source_files), "file", "left_anti"
            ).hint("rebalance")
        )
        # Filtering on modification time lets Spark skip older files without opening them.
        min_mtime = timestamp_millis(
            lit(new_files.agg(F.min(unix_millis("modified_at"))).first()[0]).cast(
                "long"
            )
        )
        lines = read_file_lines(spark.read, location).filter(
            col("modified_at") >= min_mtime
        )
        _append_by_day(
            store,
            ingest_records(
                parse_file_records(lines, new_files, repeated_headers=False), rules
            ),
        )
        store.append(FILES_TABLE, new_files)
    return source_files.join(
        store.read(FILES_TABLE), source_files.columns, "left_anti"
    ).select("file")


def _fingerprint_batches(
    members: DataFrame, batches: int, rules: KeepRules
) -> dict[str, str]:
    """Return a fingerprint per batch for detecting changes to its archive members or the filter rules."""
    digest = xxhash64(
        "archive", "member_no", "member_name", "size", "crc", lit(repr(rules))
    )
    fingerprints = members.groupBy("batch").agg(
        concat_ws(":", count("*"), bit_xor(digest)).alias("fingerprint")
    )
    return {str(batch): "" for batch in range(batches)} | {
        str(row.batch): row.fingerprint for row in fingerprints.collect()
    }


def _discard_stale_batches(
    store: Store, expected_fingerprints: dict[str, str]
) -> dict[str, str]:
    """Drop staged batches that do not match their expected fingerprint and return the remaining ones."""
    staged = store.notes.get("batches", {})
    current = {
        batch: fingerprint
        for batch, fingerprint in staged.items()
        if expected_fingerprints.get(batch) == fingerprint
    }
    if current:
        store.retire(PINGS_TABLE, staged.keys() - current.keys())
    else:
        store.start_over()
    return current


def stage_archives(
    spark: SparkSession,
    location: str,
    stage: str,
    rules: KeepRules = DEFAULT_RULES,
    batches: int = 1,
    max_batches: int | None = None,
) -> int:
    """Sync a stage with the valid pings in the ZIP archives at `location` and return the number of pending batches.

    Members are hashed into `batches`, each committed with a fingerprint of its members' checksums and the rules. A run
    drops stale batches and loads missing ones, so it can resume after a crash at any point or be limited to
    `max_batches` per run. Only unfinished batches are reread.
    """
    if batches < 1:
        raise ValueError("a load needs at least one batch")
    store = Store(spark, stage)
    with temporary_scratch(spark):
        batch_no = pmod(xxhash64("archive", "member_name"), lit(batches))
        members = list_members(spark, location).withColumn("batch", batch_no)
        expected_fingerprints = _fingerprint_batches(members, batches, rules)
        completed_batches = _discard_stale_batches(store, expected_fingerprints)

        def commit_progress() -> None:
            store.notes.update(
                batches=completed_batches,
                missing_batches=batches - len(completed_batches),
            )
            store.commit()

        pending_batches = [
            batch for batch in expected_fingerprints if batch not in completed_batches
        ][:max_batches]
        for batch in pending_batches:
            pings = ingest_records(
                read_member_records(members.filter(col("batch") == int(batch))), rules
            )
            _append_by_day(store, pings.withColumn("batch", lit(int(batch))), "batch")
            completed_batches[batch] = expected_fingerprints[batch]
            commit_progress()
        if not pending_batches:
            commit_progress()
    return batches - len(completed_batches)


def stage_with_quarantine(
    records: DataFrame, stage: str, rules: KeepRules = DEFAULT_RULES
) -> DataFrame:
    """Stage valid records and quarantine the rest, partitioned by `reason`. Returns the quarantined records.

    The load is committed only if the row counts read back from both tables reconcile with the input count.
    """
    validated_df = with_typed_fields(records).withColumn(
        "reason", first_failed_rule(rules)
    )
    store = Store(records.sparkSession, stage)
    store.start_over()
    store.append(
        PINGS_TABLE, validated_df.filter(col("reason").isNull()).select(*PING_COLUMNS)
    )
    store.append(
        QUARANTINE_TABLE,
        validated_df.filter(col("reason").isNotNull()).select(
            *RECORD_HEADERS, "reason"
        ),
        by="reason",
    )
    valid_count = store.read(PINGS_TABLE).count()
    rejected_count = store.read(QUARANTINE_TABLE).count()
    input_count = records.count()
    if valid_count + rejected_count != input_count:
        raise RuntimeError(
            f"{valid_count} kept and {rejected_count} rejected records do not add up to {input_count}"
        )
    store.commit()
    return store.read(QUARANTINE_TABLE)


def with_ping_date(feed: DataFrame) -> DataFrame:
    """Filter a typed feed with `located_pings` and add `ping_date`, the UTC event date regardless of arrival time."""
    pings = located_pings(feed.withColumn("unix_ts", epoch_seconds(feed, "ts")))
    return pings.withColumn("ping_date", utc_date(col("unix_ts"))).drop("unix_ts")


def compact_by_day(feed: DataFrame, folder: str) -> DataFrame:
    """Deduplicate a typed feed, keeping the earliest `received_at`, and overwrite the date-partitioned `reports` table.

    Returns daily counts of rows before and after, distinct vessels and late reports (first received on a later day).
    """
    pings = with_ping_date(feed)
    key_cols = [name for name in pings.columns if name != "received_at"]
    deduplicated_df = pings.groupBy(*key_cols).agg(
        F.min("received_at").alias("received_at")
    )
    sorted_df = deduplicated_df.hint("rebalance", "ping_date").sortWithinPartitions(
        "ping_date", "mmsi", "ts"
    )
    store = Store(feed.sparkSession, folder)
    store.replace(REPORTS_TABLE, sorted_df.select(*pings.columns), by="ping_date")
    # Materialize the counts first, because the feed may be the table that the commit replaces.
    input_counts = materialize(
        pings.groupBy("ping_date").agg(count("*").alias("rows_before"))
    )
    store.commit()

    compacted_df = store.read(REPORTS_TABLE)
    output_counts = compacted_df.groupBy("ping_date").agg(
        count("*").alias("rows_after"),
        count_distinct("mmsi").alias("vessel_count"),
        count_if(
            utc_date(epoch_seconds(compacted_df, "received_at")) > col("ping_date")
        ).alias("late_reports"),
    )
    return input_counts.join(output_counts, "ping_date")
