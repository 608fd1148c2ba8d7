"""Update the encounter and collision tables as new pings arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, struct, when, xxhash64

from wakeline.config import DEFAULT_RULES, DEFAULT_THRESHOLDS, KeepRules, Thresholds
from wakeline.functions.times import end_of_day, in_period
from wakeline.operators.encounters import (
    CLOSEST_FIRST,
    ENCOUNTER_COLUMNS,
    PAIR,
    closest_per_pair,
    event_time,
    flatten_sides,
)
from wakeline.operators.proximity import near_pairs
from wakeline.operators.search import CollisionSearch
from wakeline.operators.tracks import FIX_COLUMNS, first_ping_per_bucket
from wakeline.operators.validation import located_pings, valid_pings
from wakeline.runtime import TABLE_SHARDS, materialize, materialize_if_large
from wakeline.sources.store import Store

PAIRS = "pairs"
COLLISIONS = "collisions"
CHANGES = "changes"
_LAST_BUCKETS = "last_buckets"


def find_incremental_matches(
    store: Store, downsampled_pings: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the new matches for a load of complete time buckets that are later than those already loaded.

    Pings from the trailing buckets are stored between loads, so a match spanning two loads is found exactly once, by
    the later load, without rereading older data. `downsampled_pings` should be materialized.
    """
    downsampled_pings = downsampled_pings.select("mmsi", "bucket", *FIX_COLUMNS)
    previous_pings = store.read_or_empty(_LAST_BUCKETS, downsampled_pings)
    pings = downsampled_pings.withColumn("is_new", lit(True)).union(
        previous_pings.withColumn("is_new", lit(False))
    )
    last_bucket = pings.agg(F.max("bucket")).first()[0]
    in_lookback = col("bucket") > lit(last_bucket) - max(
        map(abs, thresholds.bucket_offsets)
    )
    store.replace(_LAST_BUCKETS, pings.filter(in_lookback).drop("is_new"))
    pairs = near_pairs(pings, thresholds.max_dist_m, thresholds.bucket_offsets)
    return flatten_sides(pairs.filter(col("a.is_new") | col("b.is_new"))).select(
        *PAIR, *CLOSEST_FIRST
    )


def _merge_pairs(pairs: DataFrame) -> DataFrame:
    return closest_per_pair(
        pairs,
        match_count=F.sum("match_count"),
        first_ts=F.min("first_ts"),
        last_ts=F.max("last_ts"),
    )


def upsert_encounters(
    pings: DataFrame,
    folder: str,
    end_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Upsert each vessel pair's closest match and match count into `pairs`, up to `end_date` (UTC, inclusive).

    The store records the last loaded day as a high-water mark and only later pings are read, so loads are idempotent
    and resumable. The date filter uses the feed's `ts` column if present, otherwise `unix_ts`.
    """
    store = Store(pings.sparkSession, folder)
    start_ts = (
        end_of_day(date.fromisoformat(store.notes["last_day"]))
        if "last_day" in store.notes
        else None
    )
    if start_ts is not None and start_ts >= end_of_day(end_date):
        return

    in_load_window = in_period(
        pings,
        "ts" if "ts" in pings.columns else "unix_ts",
        start_ts,
        end_of_day(end_date),
    )
    downsampled_pings = first_ping_per_bucket(
        located_pings(pings).filter(in_load_window), bucket_s=thresholds.bucket_s
    )
    shard = pmod(
        xxhash64(*PAIR),
        lit(store.notes.setdefault("shards", TABLE_SHARDS.of(pings.sparkSession))),
    )
    with store.load():
        matches = find_incremental_matches(
            store, materialize(downsampled_pings), thresholds
        ).withColumns(
            {
                "match_count": lit(1),
                "first_ts": least("ts_a", "ts_b"),
                "last_ts": event_time(),
            }
        )
        store.upsert(
            PAIRS,
            _merge_pairs(matches).withColumn("shard", shard),
            "shard",
            _merge_pairs,
        )
        store.notes["last_day"] = end_date.isoformat()


def _select_version(collisions: DataFrame, name: str) -> DataFrame:
    content = struct(*ENCOUNTER_COLUMNS).alias("content")
    return collisions.select(
        *PAIR,
        struct("collision_rank", event_time().alias("event_ts"), content).alias(name),
    )


def _diff_collisions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "retracted")
        .when(old.content.eqNullSafe(new.content), "unchanged")
        .otherwise("updated")
    )
    joined_df = _select_version(old_df, "old").join(
        _select_version(new_df, "new"), list(PAIR), "full"
    )
    return joined_df.withColumn("change_kind", change_kind)


def _build_change_log(diff_df: DataFrame) -> DataFrame:
    time_cols = (
        col(f"{version}.event_ts").alias(f"{version}_event_ts")
        for version in ("old", "new")
    )
    distance_cols = (
        col(f"{version}.content.dist_m").alias(f"{version}_dist_m")
        for version in ("old", "new")
    )
    return diff_df.select(*PAIR, "change_kind", *time_cols, *distance_cols)


def refresh_collisions(
    pings: DataFrame,
    folder: str,
    rules: KeepRules = DEFAULT_RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Recompute the `collisions` table from all pings to date and return the change log for this refresh.

    A full recompute is needed because a late-arriving ping can affect GPS jump detection, a vessel's coordinate range
    or evidence of movement after an encounter of any age. Each log is appended to `changes` under its `refresh_no`.
    """
    store = Store(pings.sparkSession, folder)
    refresh_no = store.notes["refresh_no"] = store.notes.get("refresh_no", 0) + 1
    with store.load():
        ranked_df = CollisionSearch(valid_pings(pings, rules), thresholds).ranked
        diff_df = materialize_if_large(
            _diff_collisions(store.read_or_empty(COLLISIONS, ranked_df), ranked_df)
        )
        store.append(
            CHANGES,
            _build_change_log(diff_df).withColumn("refresh_no", lit(refresh_no)),
            by="refresh_no",
        )
        # Unchanged rows are written too, because an insert or a delete shifts every rank after it.
        merged_df = diff_df.filter(col("change_kind") != "retracted").select(
            "new.collision_rank", "new.content.*"
        )
        store.replace(COLLISIONS, merged_df)
    return store.read(CHANGES, [refresh_no]).drop("refresh_no")
