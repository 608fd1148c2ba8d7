"""Grid-based traffic analytics: density, congestion and anchorages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    grouping,
    lit,
    sequence,
    try_divide,
    when,
)

from wakeline.config import UNKNOWN_SOG
from wakeline.functions.geo import position
from wakeline.functions.grid import CELL_KEY, map_cell
from wakeline.operators.components import with_component
from wakeline.operators.grouping import min_row_per_key
from wakeline.operators.search import CollisionSearch
from wakeline.operators.sequences import with_rank
from wakeline.operators.validation import located_pings
from wakeline.runtime import BURST_ROWS, materialize, materialize_if_large

STATIONARY_STATUSES = ("Moored", "At anchor")

# Bins per tile along each axis, where a bin is one map cell in one time bucket. Affects performance only.
_TILE_SIZES = {"bucket": 240, **dict.fromkeys(CELL_KEY, 64)}
_RANK_BITS = 40


def build_density_rollup(thinned: DataFrame) -> DataFrame:
    """Aggregate vessel minutes, distinct vessels and mean speed per `grain`: 'cell_type', 'cell', 'type' and 'all'."""
    known_sog = when(col("sog") < UNKNOWN_SOG, col("sog"))
    dimensions = [*CELL_KEY, "ship_type"]
    per_vessel = thinned.withColumns(map_cell(position())).groupBy(*dimensions, "mmsi")
    vessel_stats = per_vessel.agg(
        count("*").alias("minutes"),
        F.sum(known_sog).alias("sog_sum"),
        count(known_sog).alias("sog_count"),
    )
    by_cell = grouping("lat_cell") == 0
    by_type = grouping("ship_type") == 0
    grain = (
        when(by_cell & by_type, "cell_type")
        .when(by_cell, "cell")
        .when(by_type, "type")
        .otherwise("all")
    )
    totals = vessel_stats.groupingSets(
        [dimensions, CELL_KEY, ["ship_type"], []], *dimensions
    ).agg(
        grain.alias("grain"),
        F.sum("minutes").alias("vessel_minutes"),
        count_distinct("mmsi").alias("vessel_count"),
        try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("mean_sog"),
    )
    return materialize_if_large(
        totals.select(*dict.fromkeys(["grain", *totals.columns]))
    )


def _assign_tiles(binned: DataFrame) -> DataFrame:
    """Assign each row to its tile and replicate boundary rows to adjacent tiles."""
    for axis, width in _TILE_SIZES.items():
        first, last = (floor((col(axis) + offset) / width) for offset in (-1, 1))
        binned = binned.withColumn(f"tile_{axis}", explode(sequence(first, last)))
    return binned


def _count_in_tile(tile: pa.Table) -> pa.Table:
    """Count each row's pairs with higher-ranked pings in the same or adjacent bins, for one tile.

    Sorting by bin and rank makes a bin's higher-ranked rows contiguous, so a prefix sum gives their ping count.
    """
    bin_id, is_in_tile, offsets = 0, True, np.zeros(1, np.int64)
    for axis, width in _TILE_SIZES.items():
        local_coord = tile[axis].to_numpy() - tile[f"tile_{axis}"].to_numpy() * width
        bin_id = bin_id * (width + 2) + local_coord + 1
        is_in_tile &= (local_coord >= 0) & (local_coord < width)
        offsets = np.add.outer(offsets * (width + 2), (-1, 0, 1)).ravel()
    keys = bin_id << _RANK_BITS | tile["rank"].to_numpy()
    pings = tile["pings"].to_numpy()
    order = np.argsort(keys)
    in_tile_idx = order[is_in_tile[order]]
    sorted_keys = keys[order]
    prefix_sum = np.append(0, np.cumsum(pings[order]))

    def count_pings_up_to(max_keys: np.ndarray) -> np.ndarray:
        return prefix_sum[np.searchsorted(sorted_keys, max_keys, "right")]

    adjacent_keys = (keys[in_tile_idx] + (offset << _RANK_BITS) for offset in offsets)
    higher_rank_pings = sum(
        count_pings_up_to(key | ((1 << _RANK_BITS) - 1)) - count_pings_up_to(key)
        for key in adjacent_keys
    )
    return (
        tile.select([*CELL_KEY, "pings"])
        .take(in_tile_idx)
        .append_column("pairs", pa.array(pings[in_tile_idx] * higher_rank_pings))
    )


def _count_higher_rank_pairs(ranked: DataFrame, *group_cols: str) -> DataFrame:
    """Return each row's cell, `pings` and count of `pairs` with pings of higher `rank` in the same or adjacent bins."""
    tiles = _assign_tiles(ranked).groupBy(
        *group_cols, *(f"tile_{axis}" for axis in _TILE_SIZES)
    )
    return tiles.applyInArrow(
        _count_in_tile, "lat_cell int, lon_cell int, pings long, pairs long"
    )


def compute_cell_congestion(search: CollisionSearch) -> DataFrame:
    """Count downsampled pings, candidate pairs within the same or adjacent cells, and matches for each map cell.

    A pair is attributed to the cell of its lower MMSI. Pairs are counted per tile of cells and time buckets without
    being enumerated, so only pings on tile boundaries are replicated. Vessels are grouped into MMSI ranges: pair counts
    across ranges are products of group sizes, and MMSIs are compared only within a range, which has a bounded size.
    """
    vessel_ranks = with_rank(search.vessels.select("mmsi"), ["mmsi"], "rank")
    id_range = floor(col("rank") / BURST_ROWS.of(vessel_ranks.sparkSession)).alias(
        "range"
    )
    binned = search.thinned.withColumns(map_cell(position()))
    ranked = materialize(
        binned.join(vessel_ranks, "mmsi").select(*_TILE_SIZES, "rank", id_range)
    )
    range_counts = (
        ranked.groupBy(*_TILE_SIZES, "range")
        .count()
        .toDF(*_TILE_SIZES, "rank", "pings")
    )

    within_ranges = _count_higher_rank_pairs(
        ranked.withColumn("pings", lit(1).cast("bigint")), "range"
    )
    across_ranges = _count_higher_rank_pairs(range_counts).drop("pings")
    by_cell = within_ranges.unionByName(
        across_ranges, allowMissingColumns=True
    ).groupBy(*CELL_KEY)
    candidate_counts = by_cell.agg(
        F.sum("pings").alias("minute_pings"), F.sum("pairs").alias("candidate_count")
    )
    matches = search.matches.withColumns(map_cell(position("{}_a")))
    match_counts = matches.groupBy(*CELL_KEY).agg(count("*").alias("match_count"))
    return materialize(
        candidate_counts.join(match_counts, list(CELL_KEY), "left")
    ).fillna({"match_count": 0})


def find_anchorages(
    feed: DataFrame, cell_deg: float = 0.005, min_vessels: int = 2
) -> DataFrame:
    """Find cells with at least `min_vessels` stationary vessels and cluster adjacent cells into regions.

    Each region is identified by its minimum cell key.
    """
    stationary = located_pings(feed).filter(
        (col("sog") == 0) & col("nav_status").isin(*STATIONARY_STATUSES)
    )
    vessel_cells = materialize(
        stationary.withColumns(map_cell(position(), cell_deg))
        .select(*CELL_KEY, "mmsi")
        .distinct()
    )

    def node_id(lat_offset: int = 0, lon_offset: int = 0) -> Column:
        return concat_ws(
            ":", col("lat_cell") + lat_offset, col("lon_cell") + lon_offset
        )

    cell_counts = vessel_cells.groupBy(*CELL_KEY).agg(count("*").alias("cell_vessels"))
    dense_cells = materialize(
        cell_counts.filter(col("cell_vessels") >= min_vessels).withColumn(
            "source", node_id()
        )
    )
    candidate_edges = dense_cells.select(
        "source",
        explode(
            array(node_id(0, 1), node_id(1, -1), node_id(1, 0), node_id(1, 1))
        ).alias("target"),
    )
    edges = candidate_edges.join(
        dense_cells.select(col("source").alias("target")), "target", "left_semi"
    )
    cells = with_component(dense_cells, "source", edges).drop("source")

    regions = min_row_per_key(cells, ["component"], CELL_KEY, region_cells=count("*"))
    vessel_counts = (
        vessel_cells.join(cells, list(CELL_KEY))
        .groupBy("component")
        .agg(count_distinct("mmsi").alias("region_vessels"))
    )
    region_stats = regions.withColumnsRenamed(
        {name: f"region_{name}" for name in CELL_KEY}
    ).join(vessel_counts, "component")
    return cells.join(region_stats, "component").drop("component")
