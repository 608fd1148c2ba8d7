"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index has a posting list for each
byte position and value. Pairs that share at least that many posting lists become candidates, and their exact distance
is then verified.

A single posting list would hold 1/256 of the corpus, so the index is sharded on sets of three byte positions, chosen so
that every qualifying pair shares a shard, where its match count starts at three. Shards skewed by near duplicates are
split into tiles of bounded size. Edges are first built within each tile, which connects most of a skewed shard. Only
members outside the shard's largest connected component then probe the other tiles, since no other edge could change
the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wakeline.llm.arrays import (
    is_run_start,
    chunk_by_size,
    concat_ranges,
    rebatch_by_key,
)
from wakeline.llm.frames import (
    DOC_KEY,
    join_results,
    doc_key,
    deduplicate_by_key,
    checkpoint_to_scratch,
    stores_result,
    text_bytes,
)
from wakeline.operators.components import component_roots, with_component
from wakeline.runtime import Setting, materialize_if_any, get_shuffle_partitions

TILE_FINGERPRINTS = Setting("spark.wakeline.llm.tileFingerprints", 2048)

_BYTES = 8
_SHARD_BYTES = 3
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_POSTING_BATCH_SIZE = 1 << 14
_PAIR_COUNT_BATCH_SIZE = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of the ASCII-lowercased text: the bits set in over half of its word shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), signed=True)


def shard_positions(min_matches: int) -> list[tuple[int, ...]]:
    """Choose sets of byte positions by greedy set cover, so that any `min_matches` positions contain one of them."""
    candidates = list(combinations(range(_BYTES), min(_SHARD_BYTES, min_matches)))
    uncovered = [
        set(positions) for positions in combinations(range(_BYTES), min_matches)
    ]
    selected = []
    while uncovered:
        selected.append(
            max(
                candidates,
                key=lambda candidate: sum(
                    matches.issuperset(candidate) for matches in uncovered
                ),
            )
        )
        uncovered = [
            matches for matches in uncovered if not matches.issuperset(selected[-1])
        ]
    return selected


def _find_candidate_pairs(
    posting_keys: np.ndarray, probes: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, later row) pairs that share at least `min_matches` keys. `posting_keys[i]` holds row i's keys."""
    num_rows, keys_per_row = posting_keys.shape
    order = np.argsort(posting_keys.ravel(), kind="stable")
    postings = order // keys_per_row
    sorted_keys = posting_keys.ravel()[order]
    positions = np.empty_like(order)
    positions[order] = np.arange(len(order))
    num_following = (
        np.searchsorted(sorted_keys, sorted_keys, "right") - np.arange(len(order)) - 1
    )[positions].reshape(num_rows, keys_per_row)
    positions = positions.reshape(num_rows, keys_per_row)
    for chunk in chunk_by_size(
        num_following[probes].sum(axis=1), _PAIR_COUNT_BATCH_SIZE
    ):
        probe_rows = probes[chunk]
        matched_rows = postings[
            concat_ranges(
                positions[probe_rows].ravel() + 1, num_following[probe_rows].ravel()
            )
        ]
        pairs, match_counts = np.unique(
            np.repeat(probe_rows, num_following[probe_rows].sum(axis=1)) * num_rows
            + matched_rows,
            return_counts=True,
        )
        yield np.divmod(pairs[match_counts >= min_matches], num_rows)


def _build_tile_edges(postings: DataFrame, max_distance: int) -> DataFrame:
    """Build edges connecting probes to their near duplicates within each `tile`, at most one edge per posting."""
    layouts = shard_positions(_BYTES - max_distance)
    non_shard_shifts = np.array(
        [[8 * pos for pos in range(_BYTES) if pos not in layout] for layout in layouts]
    )
    remaining_matches = _BYTES - max_distance - len(layouts[0])

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _POSTING_BATCH_SIZE):
            fingerprints = batch["fingerprint"].to_numpy()
            tile_ids = np.cumsum(is_run_start(batch["tile"].to_numpy()))[:, None]
            shifts = non_shard_shifts[batch["layout"].to_numpy()]
            posting_keys = (
                tile_ids << 16 | shifts << 8 | (fingerprints[:, None] >> shifts) & 0xFF
                if remaining_matches
                else tile_ids
            )
            roots = np.arange(len(fingerprints))
            for left, right in _find_candidate_pairs(
                posting_keys,
                np.flatnonzero(batch["probes"].to_numpy()),
                max(remaining_matches, 1),
            ):
                is_close = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                roots = component_roots(
                    len(fingerprints), roots[left[is_close]], roots[right[is_close]]
                )[roots]
            non_root_rows = np.flatnonzero(fingerprints[roots] != fingerprints)
            yield pa.record_batch(
                {
                    "source": fingerprints[non_root_rows],
                    "target": fingerprints[roots[non_root_rows]],
                }
            )

    tile_key = xxhash64("layout", "shard", "member_block", "probe_block").alias("tile")
    num_partitions = get_shuffle_partitions(postings.sparkSession)
    partitioned = postings.select(
        tile_key, "layout", "fingerprint", "probes"
    ).repartition(num_partitions, "tile")
    sorted_postings = partitioned.sortWithinPartitions("tile", desc("probes"))
    return checkpoint_to_scratch(
        sorted_postings.mapInArrow(
            generate_edges, "source long, target long"
        ).distinct()
    )


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("layout", "fingerprint"), col(block_count_col))


def _explode_block_ids(block_count_col: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), col(block_count_col) - 1))


def _tiles_across_blocks(skewed_postings: DataFrame, tile_size: int) -> DataFrame:
    """Pair each block of a skewed shard with each block of the members outside its largest `component`."""
    shard_key = ["layout", "shard"]
    component_sizes = skewed_postings.groupBy(*shard_key, "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    probe_blocks = ceil((F.sum("count") - F.max("count")) / tile_size).alias(
        "probe_blocks"
    )
    multi_component_postings = skewed_postings.join(
        checkpoint_to_scratch(
            component_sizes.groupBy(*shard_key)
            .agg(largest, probe_blocks)
            .filter("probe_blocks > 0")
        ),
        shard_key,
    )
    members = multi_component_postings.withColumn(
        "probe_block", _explode_block_ids("probe_blocks")
    ).withColumn("probes", lit(False))
    outside_largest = multi_component_postings.filter(
        col("component") != col("largest")
    )
    probes = outside_largest.withColumns(
        {"probe_block": _hash_block_id("probe_blocks"), "probes": lit(True)}
    )
    return members.unionByName(
        probes.withColumn("member_block", _explode_block_ids("member_blocks"))
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Add the connected `component` of each 64-bit `fingerprint`. The input must be distinct and materialized."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_BYTES - 1}, or linked fingerprints need share no byte"
        )
    tile_size = TILE_FINGERPRINTS.of(fingerprints.sparkSession)
    masks = [
        int.from_bytes(
            bytes(0xFF * (pos in layout) for pos in range(_BYTES)),
            "little",
            signed=True,
        )
        for layout in shard_positions(_BYTES - max_distance)
    ]
    shards = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    postings = fingerprints.select(
        "fingerprint", posexplode(shards).alias("layout", "shard")
    )
    block_counts = postings.groupBy("layout", "shard").agg(
        ceil(count("*") / tile_size).alias("member_blocks")
    )
    probe_all_cols = {"probe_block": lit(0), "probes": lit(True)}
    if (
        skewed_shards := materialize_if_any(block_counts.filter("member_blocks > 1"))
    ) is None:
        edges = _build_tile_edges(
            postings.withColumns(probe_all_cols | {"member_block": lit(0)}),
            max_distance,
        )
    else:
        with_block_counts = postings.join(
            skewed_shards, ["layout", "shard"], "left"
        ).fillna({"member_blocks": 1})
        members = with_block_counts.withColumn(
            "member_block", _hash_block_id("member_blocks")
        )
        edges = _build_tile_edges(members.withColumns(probe_all_cols), max_distance)
        skewed_postings = checkpoint_to_scratch(
            with_component(members.filter("member_blocks > 1"), "fingerprint", edges)
        )
        edges = edges.unionByName(
            _build_tile_edges(
                _tiles_across_blocks(skewed_postings, tile_size), max_distance
            )
        )
    return with_component(fingerprints, "fingerprint", edges)


@stores_result
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `text_hash`, the 64-bit `fingerprint`, `component_id` and `represents` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum id in the connected
    component, and is null only if all its ids are null. `represents` flags the document with that id as the group's
    representative, with ties going to the lowest text hash. A text shorter than `shingle_words` is a single shingle.
    Texts that are null or have no words get fingerprint zero and are matched as usual. Texts are never truncated, and
    empty input yields no rows.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    doc_fingerprints = checkpoint_to_scratch(
        docs.select(*doc_key(), compute_fingerprints(text_bytes()).alias("fingerprint"))
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOC_KEY)
    distinct_fingerprints = checkpoint_to_scratch(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = checkpoint_to_scratch(
        group_fingerprints(distinct_fingerprints, max_distance)
    )
    representatives = checkpoint_to_scratch(
        components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    with_representative = doc_fingerprints.join(
        components.join(representatives, "component").select("fingerprint", "leader"),
        "fingerprint",
    )
    is_representative = (sort_key == col("leader")).alias("represents")
    return with_representative.select(
        *DOC_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        is_representative,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row from each of the `near_duplicate_groups`, even if the input has duplicate rows."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.filter("represents").select(*DOC_KEY)
    return deduplicate_by_key(
        join_results(
            docs, checkpoint_to_scratch(representatives.distinct()), how="semi"
        ),
        representatives,
    )
