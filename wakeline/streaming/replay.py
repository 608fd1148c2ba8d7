"""Replay recorded pings through a streaming job to backfill its tables or test its settings."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.times import DAY_S, epoch_seconds
from wakeline.runtime import TASK_ROWS, new_scratch_folder, get_shuffle_partitions
from wakeline.sources.filesystem import SharedPath
from wakeline.streaming.feed import read_feed, run_available_now


def replay(
    pings: DataFrame,
    job: Callable[[DataFrame], Iterable[DataStreamWriter]],
    min_deliveries: int = 3,
) -> None:
    """Split recorded pings into deliveries by arrival time, and resume the job from its checkpoint after each lands.

    Deliveries are roughly equal in size, and small enough for each to fit in the job's state. The last one ends with a
    heartbeat, which advances the watermark to flush pending results.
    """
    spark = pings.sparkSession
    arrival_ts = epoch_seconds(pings, "received_at")
    row_count, last_arrival_ts = pings.agg(count("*"), F.max(arrival_ts)).first()
    heartbeat_time = timestamp_seconds(lit((last_arrival_ts or 0) + DAY_S))
    heartbeat = spark.range(1, numPartitions=1).select(
        heartbeat_time.alias("received_at")
    )
    feed = pings.unionByName(heartbeat, allowMissingColumns=True).withColumn(
        "arrival", arrival_ts
    )

    num_deliveries = max(
        min_deliveries,
        math.ceil(row_count / (TASK_ROWS.of(spark) * get_shuffle_partitions(spark))),
    )
    discretizer = QuantileDiscretizer(
        numBuckets=num_deliveries,
        inputCol="arrival",
        outputCol="delivery",
        relativeError=0.1 / num_deliveries,
    )
    staging_dir, landing_dir = (
        SharedPath(spark, new_scratch_folder(spark, label))
        for label in ("deliveries", "feed")
    )
    deliveries = discretizer.fit(feed).transform(feed).drop("arrival")
    deliveries.write.partitionBy("delivery").parquet(str(staging_dir))

    landing_dir.make_folder()
    for index, name in enumerate(
        sorted(staging_dir.names(), key=lambda name: float(name.partition("=")[2]))
    ):
        (staging_dir / name).move_to(landing_dir / str(index))
        run_available_now(job(read_feed(spark, str(landing_dir), batch_bytes=None)))
