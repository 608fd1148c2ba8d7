"""Streaming alerts for GPS jumps, close encounters, suspected collisions and vessels that stop reporting.

Each job uses the watermark to process the feed in event-time order (`aggregate_by_vessel_bucket`) and applies the same
operators as the batch jobs to each micro-batch. State for the next batch is committed to the store with the alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from wakeline.analytics.voyages import SILENCE_S
from wakeline.config import DEFAULT_RULES, DEFAULT_THRESHOLDS, KeepRules, Thresholds
from wakeline.jobs.encounter_tables import find_incremental_matches
from wakeline.operators.encounters import (
    CLOSEST_FIRST,
    PAIR,
    closest_per_pair,
    with_collision_flags,
)
from wakeline.operators.grouping import min_row_per_key
from wakeline.operators.sequences import with_next
from wakeline.operators.tracks import FIX_COLUMNS, VESSEL_KEY, with_steps
from wakeline.operators.validation import is_located, is_making_way, is_valid
from wakeline.runtime import materialize
from wakeline.sources.change_log import ChangeLog
from wakeline.sources.store import Store
from wakeline.streaming.feed import (
    build_store_writer,
    filter_on_time_pings,
    aggregate_by_vessel_bucket,
)

ALERTS = "alerts"


def _get_latest_per_vessel(rows: DataFrame) -> DataFrame:
    latest = F.max(struct(*dict.fromkeys(["unix_ts", *rows.drop("mmsi").columns])))
    return rows.groupBy("mmsi").agg(latest.alias("latest")).select("mmsi", "latest.*")


def _get_current_verdicts(pairs: DataFrame) -> DataFrame:
    """Return each pair's closest match, preferring the version in which the most vessels have since moved."""
    pending_count = (~col("moved_a")).cast("int") + (~col("moved_b")).cast("int")
    sort_columns = dict.fromkeys(
        [*CLOSEST_FIRST, "_waiting", *pairs.drop(*PAIR).columns]
    )
    return min_row_per_key(
        pairs.withColumn("_waiting", pending_count), PAIR, list(sort_columns)
    ).select(*pairs.columns)


def _get_current_silences(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("mmsi", "last_ts").agg(
        F.max("resumed_ts").alias("resumed_ts")
    )


WATCH_LIST = ChangeLog("watch_list", _get_current_verdicts, by=("status",))
SILENCES = ChangeLog(ALERTS, _get_current_silences)
_LAST_SEEN = ChangeLog("last_seen", _get_latest_per_vessel)


def _prepend_last_seen(store: Store, rows: DataFrame) -> DataFrame:
    """Prepend each vessel's latest row from previous batches, and save its new latest row for the next batch."""
    latest = materialize(_get_latest_per_vessel(rows))
    previous = _get_latest_per_vessel(
        _LAST_SEEN.versions(store, latest).join(latest, "mmsi", "left_semi")
    )
    _LAST_SEEN.update(store, latest)
    return previous.unionByName(rows)


def alert_on_jumps(
    feed: DataFrame, folder: str, max_knots: float = DEFAULT_THRESHOLDS.max_knots
) -> list[DataStreamWriter]:
    """Append an alert when the speed implied by a vessel's consecutive fixes, in event time, exceeds `max_knots`."""
    fixes_per_second = aggregate_by_vessel_bucket(
        filter_on_time_pings(feed, is_located()), 1, fix=F.min(struct(*FIX_COLUMNS))
    )

    def process_batch(store: Store, fixes: DataFrame) -> None:
        jumps = with_steps(_prepend_last_seen(store, fixes), sparse=True).filter(
            col("implied_knots") > max_knots
        )
        store.append(
            ALERTS,
            jumps.select("mmsi", "unix_ts", "prev_ts", "lat", "lon", "implied_knots"),
        )

    return [
        build_store_writer(
            fixes_per_second.select("mmsi", "fix.*"), folder, process_batch
        )
    ]


def read_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by `alert_on_jumps`."""
    schema = "mmsi string, unix_ts bigint, prev_ts bigint, lat double, lon double, implied_knots double"
    return Store(spark, folder).read_or_empty(ALERTS, schema)


def _downsample_feed(
    feed: DataFrame, rules: KeepRules, thresholds: Thresholds
) -> DataFrame:
    pings = filter_on_time_pings(feed, is_valid(rules))
    buckets = aggregate_by_vessel_bucket(
        pings,
        thresholds.bucket_s,
        first=F.min(struct(*FIX_COLUMNS)),
        last_ts=F.max("unix_ts"),
    )
    return buckets.select("mmsi", "bucket", "first.*", "last_ts")


def alert_on_proximity(
    feed: DataFrame,
    folder: str,
    rules: KeepRules = DEFAULT_RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[DataStreamWriter]:
    """Append an alert for each proximity match between two valid, downsampled pings.

    Tracks are not cleaned, because cleaning requires pings that have not arrived yet.
    """

    def process_batch(store: Store, downsampled: DataFrame) -> None:
        store.append(
            ALERTS,
            find_incremental_matches(store, downsampled, thresholds).select(
                *PAIR, "ts_a", "ts_b", "dist_m"
            ),
        )

    return [
        build_store_writer(
            _downsample_feed(feed, rules, thresholds), folder, process_batch
        )
    ]


def read_proximity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by `alert_on_proximity`."""
    schema = "mmsi_a string, mmsi_b string, ts_a bigint, ts_b bigint, dist_m double"
    return Store(spark, folder).read_or_empty(ALERTS, schema)


def watch_collisions(
    feed: DataFrame,
    folder: str,
    rules: KeepRules = DEFAULT_RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[DataStreamWriter]:
    """Maintain a watch list of each pair's closest match: 'suspected' until both vessels move again, then 'cleared'.

    A closer match resets a cleared pair to 'suspected'. Each batch writes only pairs with a new match or changed
    movement flags, and does not read pairs that were cleared long ago.
    """

    def process_batch(store: Store, downsampled: DataFrame) -> None:
        last_moving = downsampled.groupBy("mmsi").agg(
            F.max("last_ts").alias("last_moving_ts")
        )
        status = when(col("moved_a") & col("moved_b"), "cleared").otherwise("suspected")
        matches = with_collision_flags(
            closest_per_pair(find_incremental_matches(store, downsampled, thresholds)),
            last_moving,
        )
        matches = matches.drop("is_collision").withColumn("status", status)

        is_suspected = col("status") == "suspected"
        suspected_pairs = _get_current_verdicts(
            WATCH_LIST.versions(store, matches, is_suspected)
        ).filter(is_suspected)
        previous = suspected_pairs.select(
            *PAIR, *CLOSEST_FIRST, struct("moved_a", "moved_b").alias("before")
        )
        moved_flags = {
            name: col(name) | col("before")[name] for name in ("moved_a", "moved_b")
        }
        reevaluated = (
            with_collision_flags(previous, last_moving)
            .withColumns(moved_flags)
            .withColumn("status", status)
        )
        changed_pairs = reevaluated.filter(
            struct(*moved_flags) != col("before")
        ).select(*matches.columns)
        WATCH_LIST.update(store, matches.union(changed_pairs))

    return [
        build_store_writer(
            _downsample_feed(feed, rules, thresholds), folder, process_batch
        )
    ]


def read_watch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current watch list maintained by `watch_collisions`."""
    schema = "mmsi_a string, mmsi_b string, event_ts bigint, dist_m double, moved_a boolean, moved_b boolean, status string"
    pairs = WATCH_LIST.read(Store(spark, folder), schema)
    return pairs.select(*PAIR, "event_ts", "dist_m", "moved_a", "moved_b", "status")


def alert_on_silence(
    feed: DataFrame, folder: str, silence_s: int = SILENCE_S
) -> list[DataStreamWriter]:
    """Raise an alert when a moving vessel has not reported for `silence_s`, and set `resumed_ts` when it resumes.

    Gaps are measured against the latest event time across all vessels, so neither wall-clock time nor a feed outage
    triggers alerts.
    """
    pings = filter_on_time_pings(feed, col("mmsi").isNotNull())
    activity_per_second = aggregate_by_vessel_bucket(
        pings, 1, moving=F.max(is_making_way().eqNullSafe(True))
    )

    def process_batch(store: Store, activity: DataFrame) -> None:
        max_event_ts = activity.agg(F.max("unix_ts")).first()[0]
        intervals = with_next(
            _prepend_last_seen(store, activity),
            VESSEL_KEY,
            {"unix_ts": "resumed_ts"},
            sparse=True,
        )
        closed_gaps = intervals.filter(col("resumed_ts") - col("unix_ts") > silence_s)
        last_seen = _LAST_SEEN.versions(store, activity)
        if "clock" in store.notes:
            last_seen = last_seen.filter(
                col("unix_ts") >= store.notes["clock"] - silence_s
            )
        open_gaps = _get_latest_per_vessel(last_seen).filter(
            col("unix_ts") < max_event_ts - silence_s
        )
        silences = closed_gaps.unionByName(open_gaps, allowMissingColumns=True).filter(
            "moving"
        )
        SILENCES.update(
            store,
            silences.select("mmsi", col("unix_ts").alias("last_ts"), "resumed_ts"),
        )
        store.notes["clock"] = max_event_ts

    return [
        build_store_writer(
            activity_per_second.withColumnRenamed("bucket", "unix_ts"),
            folder,
            process_batch,
        )
    ]


def read_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by `alert_on_silence`. Open alerts have a null `resumed_ts`."""
    return SILENCES.read(
        Store(spark, folder), "mmsi string, last_ts bigint, resumed_ts bigint"
    )
