"""Approximate analytics using bounded-size sketches, for queries that are expensive to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    trunc,
    unix_date,
    xxhash64,
)

from wakeline.config import DEFAULT_RULES, DEFAULT_THRESHOLDS, KeepRules
from wakeline.functions.geo import position
from wakeline.functions.grid import CELL_KEY, map_cell
from wakeline.functions.times import time_bucket, utc_date
from wakeline.operators.crowds import salted_join
from wakeline.operators.encounters import PAIR, SIDES
from wakeline.operators.geofences import with_areas
from wakeline.operators.tracks import one_fix_per_second, with_steps
from wakeline.operators.validation import located_pings
from wakeline.runtime import materialize
from wakeline.sources.store import Store

DAILY_SKETCHES = "daily_sketches"

# 2^14 registers: at most 16 KB per sketch, and a standard error under 1%.
_HLL_LOG_REGISTERS = 14
# Quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000
# With these settings, two sets share a band with probability 0.98 at a Jaccard similarity of 0.5, and 0.004 at 0.05.
_LSH_BANDS = 30
_HASHES_PER_BAND = 3


def _vessel_sketch() -> Column:
    # Hash the MMSI first: the sketch ignores empty strings, which are valid IDs here.
    return hll_sketch_agg(xxhash64("mmsi"), _HLL_LOG_REGISTERS)


def estimate_vessels_per_cell(feed: DataFrame) -> DataFrame:
    """Return the exact ping count and a HyperLogLog estimate of distinct vessels for each map cell."""
    cells = located_pings(feed).withColumns(map_cell(position())).groupBy(*CELL_KEY)
    return cells.agg(
        count("*").alias("ping_count"),
        hll_sketch_estimate(_vessel_sketch()).alias("vessel_estimate"),
    )


def store_daily_sketches(feed: DataFrame, areas: DataFrame, store_path: str) -> None:
    """Upsert one vessel sketch per area and day. The merge is idempotent, so loads may overlap or be repeated."""
    by_area_day = with_areas(located_pings(feed), areas).groupBy(
        "area_id", utc_date(col("unix_ts")).alias("ping_date")
    )
    sketches = by_area_day.agg(_vessel_sketch().alias("sketch")).withColumn(
        "month", trunc("ping_date", "month")
    )

    def merge_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy("area_id", "ping_date", "month").agg(
            hll_union_agg("sketch").alias("sketch")
        )

    store = Store(feed.sparkSession, store_path)
    store.upsert(DAILY_SKETCHES, sketches, "month", merge_sketches)
    store.commit()


def estimate_rolling_area_vessels(spark: SparkSession, store_path: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct vessel counts per area, using only the stored sketches."""
    week_window = (
        Window.partitionBy("area_id")
        .orderBy(unix_date("ping_date"))
        .rangeBetween(-6, 0)
    )
    return (
        Store(spark, store_path)
        .read(DAILY_SKETCHES)
        .select(
            "area_id",
            "ping_date",
            hll_sketch_estimate("sketch").alias("day_vessels"),
            hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
                "week_vessels"
            ),
        )
    )


def estimate_speed_quantiles(
    feed: DataFrame,
    max_gap_s: int = 600,
    max_knots: float = DEFAULT_THRESHOLDS.max_knots,
) -> DataFrame:
    """Return the count of steps between fixes, the jump count and approximate speed quantiles for each ship type."""
    fixes = one_fix_per_second(located_pings(feed), "ship_type")
    steps = with_steps(fixes, sparse=True).filter(col("gap_s") <= max_gap_s)
    quantile_levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "implied_knots", list(quantile_levels.values()), _QUANTILE_ACCURACY
    )
    return steps.groupBy(
        coalesce("ship_type", lit("Undefined")).alias("ship_type")
    ).agg(
        count("*").alias("step_count"),
        count_if(col("implied_knots") > max_knots).alias("jump_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(quantile_levels)),
    )


def find_heavy_senders(
    feed: DataFrame, min_share: float = 0.002, rules: KeepRules = DEFAULT_RULES
) -> DataFrame:
    """Find heavy-hitter MMSIs using a frequent-items sketch.

    The result includes every MMSI with at least `min_share` of the rows and none with less than half that share.
    """
    top_k = math.ceil(2 / min_share)
    # Tracking ten times as many IDs keeps each count's error below a quarter of `min_share`.
    top_items = call_function("approx_top_k", col("mmsi"), lit(top_k), lit(10 * top_k))
    summary = feed.filter(col("mmsi").isNotNull()).agg(
        count("*").alias("total"), top_items.alias("top")
    )
    return (
        summary.select("total", inline("top").alias("mmsi", "ping_estimate"))
        .filter(col("ping_estimate") >= 0.75 * min_share * col("total"))
        .select(
            "mmsi",
            "ping_estimate",
            col("mmsi").isin(*rules.invalid_ids).alias("on_deny_list"),
        )
    )


def find_travel_companions(
    tracks: DataFrame,
    min_jaccard: float = 0.5,
    min_footprint_size: int = 3,
    bucket_s: int = 600,
) -> DataFrame:
    """Find vessel pairs with similar daily footprints, where a footprint is a set of (map cell, time bucket) visits.

    Candidates come from MinHash LSH, so a few pairs near the threshold may be missed. Each reported `jaccard` is exact.
    """
    visit_key = [*CELL_KEY, "bucket"]
    time_cols = {
        "ping_date": utc_date(col("unix_ts")),
        "bucket": time_bucket(col("unix_ts"), bucket_s),
    }
    visits = materialize(
        tracks.withColumns(map_cell(position()) | time_cols)
        .select("ping_date", "mmsi", *visit_key)
        .distinct()
    )

    def hash_band(band: int) -> Column:
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        return xxhash64(*(F.min(xxhash64("place", lit(seed))) for seed in seeds))

    footprints = (
        visits.withColumn("place", xxhash64(*visit_key))
        .groupBy("ping_date", "mmsi")
        .agg(
            count("*").alias("size"),
            array(*map(hash_band, range(_LSH_BANDS))).alias("bands"),
        )
    )
    signatures = materialize(footprints.filter(col("size") >= min_footprint_size))
    bands = signatures.withColumn("band", explode("bands")).drop("bands")
    left, right = (
        bands.withColumnsRenamed({"mmsi": f"mmsi_{side}", "size": f"size_{side}"})
        for side in SIDES
    )
    size_filter = least("size_a", "size_b") >= min_jaccard * greatest(
        "size_a", "size_b"
    )
    pair_cols = ["ping_date", *PAIR, "size_a", "size_b"]
    candidates = salted_join(left, right, ["band", "ping_date"]).filter(
        (col("mmsi_a") < col("mmsi_b")) & size_filter
    )

    shared_visits = (
        candidates.select(*pair_cols)
        .distinct()
        .join(visits.withColumnRenamed("mmsi", "mmsi_a"), ["mmsi_a", "ping_date"])
        .join(
            visits.withColumnRenamed("mmsi", "mmsi_b"),
            ["mmsi_b", "ping_date", *visit_key],
        )
    )
    jaccard = count("*") / (col("size_a") + col("size_b") - count("*"))
    scored_pairs = shared_visits.groupBy(*pair_cols).agg(jaccard.alias("jaccard"))
    return scored_pairs.filter(col("jaccard") >= min_jaccard).drop("size_a", "size_b")
