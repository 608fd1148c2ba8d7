"""Update a stage when daily files are redelivered.

A delivery is a row with `file_id`, `file_name`, `delivered_at` and `csv_text`. Precedence depends only on
`delivered_at` and `file_id`, so loads are idempotent and can run in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct

from wakeline.config import DEFAULT_RULES, KeepRules
from wakeline.functions.times import epoch_seconds, utc_date
from wakeline.jobs.staging import PINGS_TABLE
from wakeline.operators.grouping import min_row_per_key
from wakeline.operators.validation import PING_COLUMNS, ingest_records
from wakeline.runtime import materialize
from wakeline.sources.records import (
    parse_header_positions_from_text,
    parse_text_records,
)
from wakeline.sources.store import Store, get_partition_values

DELIVERIES_TABLE = "deliveries"


def _with_delivered_ts(deliveries: DataFrame) -> DataFrame:
    delivered_ts = epoch_seconds(deliveries, "delivered_at")
    return deliveries.select(
        "file_name", "file_id", delivered_ts.alias("delivered_ts"), "csv_text"
    )


def _get_active_deliveries(delivery_log: DataFrame) -> DataFrame:
    valid_by_file = delivery_log.filter(~col("is_broken")).groupBy("file_name")
    return valid_by_file.agg(
        F.max(struct("delivered_ts", "file_id")).alias("latest")
    ).select("latest.*")


def replace_redelivered(
    deliveries: DataFrame, stage: str, rules: KeepRules = DEFAULT_RULES
) -> None:
    """Replace each file name's pings with those from its latest valid delivery, removing withdrawn records.

    The `deliveries` table logs every delivery and sets `is_broken` on those missing a required header. Pings are
    partitioned by delivery date, and only partitions containing a replaced file are rewritten.
    """
    deliveries = _with_delivered_ts(deliveries)
    delivery_date = utc_date(col("delivered_ts")).alias("delivery_date")
    log_entries = deliveries.withColumn(
        "is_broken", parse_header_positions_from_text(col("csv_text")).isNull()
    ).drop("csv_text")

    store = Store(deliveries.sparkSession, stage)
    with store.load():
        delivery_log = store.read_or_empty(DELIVERIES_TABLE, log_entries)
        store.replace(DELIVERIES_TABLE, delivery_log.union(log_entries).distinct())
        before_df = _get_active_deliveries(delivery_log)
        after_df = _get_active_deliveries(store.read(DELIVERIES_TABLE))
        replaced_df = materialize(
            before_df.join(after_df, "file_id", "left_anti").select(
                "file_id", delivery_date
            )
        )
        new_deliveries = deliveries.join(
            materialize(after_df.join(before_df, "file_id", "left_anti")),
            "file_id",
            "left_semi",
        )

        files = new_deliveries.select("file_name", "file_id", delivery_date, "csv_text")
        new_pings = ingest_records(
            parse_text_records(files),
            rules,
            carry=("file_name", "file_id", "delivery_date"),
        )
        affected_dates = get_partition_values(replaced_df, "delivery_date")
        retained_pings = store.read_or_empty(
            PINGS_TABLE, new_pings, affected_dates
        ).join(replaced_df.select("file_id"), "file_id", "left_anti")
        store.retire(PINGS_TABLE, affected_dates)
        store.append(
            PINGS_TABLE,
            new_pings.unionByName(retained_pings).hint("rebalance", "delivery_date"),
            by="delivery_date",
        )


def read_broken_deliveries(spark: SparkSession, stage: str) -> DataFrame:
    """Return the deliveries that `replace_redelivered` skipped because a required header is missing."""
    return (
        Store(spark, stage).read(DELIVERIES_TABLE).filter("is_broken").drop("is_broken")
    )


def _get_latest_per_second(pings: DataFrame) -> DataFrame:
    key_cols = ("mmsi", "unix_ts", "ping_date")
    delivery_cols = ("delivered_ts", "file_id")
    latest_first = struct(*(bitwise_not(name) for name in delivery_cols))
    value_cols = [name for name in PING_COLUMNS if name not in key_cols]
    return min_row_per_key(
        pings.withColumn("_age", latest_first),
        key_cols,
        ["_age", *value_cols, *delivery_cols],
    ).drop("_age")


def upsert_pings(
    deliveries: DataFrame, stage: str, rules: KeepRules = DEFAULT_RULES
) -> None:
    """Upsert pings by vessel and second across all files, keeping the ping from the latest delivery.

    Pings absent from later deliveries are not deleted. Only date partitions with incoming pings are rewritten.
    """
    pings = ingest_records(
        parse_text_records(_with_delivered_ts(deliveries)),
        rules,
        carry=("delivered_ts", "file_id"),
    )
    dated_pings = pings.withColumn("ping_date", utc_date(col("unix_ts")))
    store = Store(deliveries.sparkSession, stage)
    with store.load():
        store.upsert(PINGS_TABLE, dated_pings, "ping_date", _get_latest_per_second)
