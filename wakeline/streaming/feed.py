"""Streaming helpers for the live feed, a directory where Parquet files of pings land in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, unix_seconds, when, window
from pyspark.sql.streaming import DataStreamWriter

from wakeline.runtime import materialize, temporary_scratch
from wakeline.sources.store import Store
from wakeline.sources.tables import FEED_SCHEMA, with_epoch_seconds

MAX_LATENESS_S = 600
BATCH_BYTES = 1 << 30


def read_feed(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream pings from a directory and its subdirectories, using an explicit schema.

    A backlog is read oldest file first in micro-batches of about `batch_bytes`. Files that land together and overlap in
    arrival time must be read in the same batch: pass None so that each batch reads all available files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        **{"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    )
    return with_epoch_seconds(reader.parquet(folder, recursiveFileLookup=True))


def is_on_time() -> Column:
    """Check that a ping arrived at most `MAX_LATENESS_S` after its event time, independent of batch boundaries."""
    return (col("received_ts") - col("unix_ts")).between(0, MAX_LATENESS_S)


def filter_on_time_pings(feed: DataFrame, condition: Column) -> DataFrame:
    """Return the on-time pings that satisfy `condition`, with a watermark on `event_time` that drops none of them.

    Filtered-out rows still advance the watermark by their arrival time. A row with only `received_at` therefore acts as
    a heartbeat, which flushes pending results when the feed is idle or has ended.
    """
    accepted_ts = when(condition & is_on_time(), col("ts"))
    events = feed.withColumns(
        {"_counted_ts": accepted_ts, "event_time": coalesce(accepted_ts, "received_at")}
    )
    # Referencing the event-time column prevents Spark from pushing the filter below the watermark.
    return (
        events.withWatermark("event_time", f"{MAX_LATENESS_S + 1} seconds")
        .filter(col("event_time").eqNullSafe(col("_counted_ts")))
        .drop("_counted_ts")
    )


def aggregate_by_vessel_bucket(
    pings: DataFrame, bucket_s: int, *keys: str, **aggregations: Column
) -> DataFrame:
    """Aggregate the output of `filter_on_time_pings` by vessel, `keys` and time `bucket`.

    In append mode a bucket is emitted once no on-time ping can change it, in the same micro-batch for all vessels. This
    orders the feed by event time without sending all pings for a hot key to a single task.
    """
    grouped = pings.groupBy("mmsi", *keys, window("event_time", f"{bucket_s} seconds"))
    bucket = floor(unix_seconds("window.start") / bucket_s).alias("bucket")
    aggregated = grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return aggregated.select("mmsi", *keys, bucket, *aggregations)


def build_store_writer(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[Store, DataFrame], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that applies each non-empty batch to a store via `process_batch`, atomically and exactly once."""
    # Stateful streams run in a session with adaptive query execution disabled, so process batches in the original one.
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, folder)
        with temporary_scratch(spark):
            # Compute the batch even if it was committed before a restart, because Spark only saves its state that way.
            df = materialize(batch, spark)
            if batch_id > store.notes.get("last_batch", -1) and not df.isEmpty():
                process_batch(store, df)
                store.notes["last_batch"] = batch_id
                store.commit()

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(write_batch)
    )


def run_available_now(writers: Iterable[DataStreamWriter]) -> None:
    """Process all available data, then stop the queries."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
