"""Backtest the collision search against manually reviewed encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    to_json,
    when,
)

from wakeline.config import DEFAULT_RULES, DEFAULT_THRESHOLDS, KeepRules, Thresholds
from wakeline.functions.times import epoch_seconds
from wakeline.operators.encounters import PAIR, event_time, with_participants
from wakeline.operators.lookups import join_window_seconds, with_window
from wakeline.operators.search import CollisionSearch
from wakeline.operators.validation import is_valid, valid_pings

# Indexed by how many steps (ingestion, keep rules, cleaning) a vessel's pings around an encounter passed.
_DROP_REASONS = ("unheard", "filtered", "cleaned")


def _count_steps_passed(
    review_windows: DataFrame, feed: DataFrame, tracks: DataFrame, rules: KeepRules
) -> DataFrame:
    """Count the steps `passed` by the pings in each review's window, taking the minimum across the two vessels."""
    feed_pings = feed.select(
        "mmsi", "unix_ts", when(is_valid(rules), 2).otherwise(1).alias("passed")
    )
    pings = feed_pings.union(tracks.select("mmsi", "unix_ts", lit(len(_DROP_REASONS))))
    per_second = join_window_seconds(
        with_participants(review_windows), pings, passed=F.max("passed")
    )
    per_side = per_second.groupBy("review_id", "side").agg(
        coalesce(F.max("passed"), lit(0)).alias("passed")
    )
    return per_side.groupBy("review_id").agg(F.min("passed").alias("passed"))


def _flag_matched_reviews(review_windows: DataFrame, matches: DataFrame) -> DataFrame:
    """Flag whether each review's vessel pair has a match within its window (`was_close`).

    The serialized pair key is used as `mmsi` to reuse the per-vessel window join.
    """
    pair_key = to_json(array(*PAIR))
    keyed_matches = matches.select(
        pair_key.alias("mmsi"), event_time().alias("unix_ts")
    )
    per_second = join_window_seconds(
        review_windows.withColumn("mmsi", pair_key), keyed_matches, matches=count("*")
    )
    return per_second.groupBy("review_id").agg(
        (count("matches") > 0).alias("was_close")
    )


def backtest(
    reviews: DataFrame,
    feed: DataFrame,
    rules: KeepRules = DEFAULT_RULES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    window_s: int = 600,
) -> DataFrame:
    """Compare each review's label with the search result within `window_s` of the reviewed encounter.

    `finding` is 'flagged', or identifies the first step that dropped the encounter: 'no_pair', 'unheard',
    'filtered', 'cleaned', 'not_close', 'closer_elsewhere' or 'moved_on'. `outcome` classifies the finding as a true or
    false positive or negative, and is null for unlabelled encounters.
    """
    search = CollisionSearch(valid_pings(feed, rules), thresholds, carry=())
    pair_cols = dict(
        zip(PAIR, (func("own_mmsi", "other_mmsi") for func in (least, greatest)))
    )
    keyed_reviews = with_window(
        reviews.withColumns(pair_cols), epoch_seconds(reviews, "occurred_at"), window_s
    )
    is_pair = col("mmsi_a") < col("mmsi_b")
    review_windows = keyed_reviews.filter(is_pair).select(
        "review_id", *PAIR, "from_ts", "to_ts"
    )
    enriched_reviews = (
        keyed_reviews.join(
            _count_steps_passed(review_windows, feed, search.tracks, rules),
            "review_id",
            "left",
        )
        .join(
            _flag_matched_reviews(review_windows, search.matches), "review_id", "left"
        )
        .join(
            search.verdicts.select(*PAIR, "event_ts", "is_collision"),
            list(PAIR),
            "left",
        )
    )
    finding = (
        when(~is_pair.eqNullSafe(True), "no_pair")
        .when(
            col("passed") < len(_DROP_REASONS), get(lit(list(_DROP_REASONS)), "passed")
        )
        .when(~col("was_close"), "not_close")
        .when(
            ~col("event_ts").between(col("from_ts"), col("to_ts")), "closer_elsewhere"
        )
        .when(~col("is_collision"), "moved_on")
        .otherwise("flagged")
    )
    is_flagged = col("finding") == "flagged"
    collided = col("collided")
    outcome_prefix = when(is_flagged == (collided == 1), "true_").otherwise("false_")
    outcome = when(
        collided.isin(0, 1),
        concat(outcome_prefix, when(is_flagged, "positive").otherwise("negative")),
    )
    return enriched_reviews.withColumn("finding", finding).select(
        "review_id", "finding", outcome.alias("outcome")
    )
