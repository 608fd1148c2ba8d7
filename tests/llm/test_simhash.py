import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array, collect_list, lit, xxhash64

from tests.llm.corpus import (
    assert_passthrough_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wakeline.llm.simhash import (
    TILE_FINGERPRINTS,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    near_duplicate_groups,
    shard_positions,
)

MASK_64_BITS = (1 << 64) - 1


def brute_force_groups(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                ((value ^ member) & MASK_64_BITS).bit_count() <= max_distance
                for member in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    return {frozenset(group) for group in groups}


def flip_bits(value, bits):
    return int.from_bytes(
        ((value & MASK_64_BITS) ^ sum(1 << bit for bit in bits)).to_bytes(8),
        signed=True,
    )


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        ("", []),
        (" \t\n", []),
        ("One  ÄB", ["one Äb"]),
        ("a\vb\fc\rd\N{NO-BREAK SPACE}e", ["a b c d\N{NO-BREAK SPACE}e"]),
        ("A b c d e", ["a b c d", "b c d e"]),
        ("a a a a a b", ["a a a a", "a a a a", "a a a b"]),
    ],
)
def test_a_bit_is_set_by_a_strict_majority_of_shingle_hashes(spark, text, shingles):
    hashes = (
        spark.range(1)
        .select(array(*(xxhash64(lit(shingle)) for shingle in shingles)))
        .first()[0]
    )
    majority_bits = [
        bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    ]
    assert fingerprint(text.encode(), 4) == flip_bits(0, majority_bits)


def test_fingerprint_does_not_truncate_very_long_text():
    assert fingerprint(b"a " * 70_000 + b"b " * 70_010, 4) == fingerprint(b"b b b b", 4)


@pytest.mark.parametrize("min_matches", range(1, 9))
def test_every_set_of_matching_positions_contains_a_shard(min_matches):
    shards = shard_positions(min_matches)
    assert all(
        any(set(shard) <= set(positions) for shard in shards)
        for positions in combinations(range(8), min_matches)
    )


@pytest.mark.parametrize(("max_distance", "tile"), [(4, 2048), (4, 6), (1, 6), (6, 20)])
def test_groups_match_brute_force_regardless_of_tile_size(
    spark, tune, max_distance, tile
):
    tune(TILE_FINGERPRINTS, tile)
    rng, fingerprints = random.Random(max_distance), [0, -1]
    for _ in range(150):
        fingerprints.append(flip_bits(rng.getrandbits(64), []))
        for distance in (max_distance, max_distance, max_distance + 1):
            bits_in_distinct_bytes = [
                8 * byte_idx + rng.randrange(8)
                for byte_idx in rng.sample(range(8), distance)
            ]
            fingerprints.append(flip_bits(fingerprints[-1], bits_in_distinct_bytes))
    fingerprints += [
        flip_bits(fingerprints[2], rng.sample(range(20, 64), rng.randint(1, 9)))
        for _ in range(300)
    ]
    grouped = group_fingerprints(
        make_df(spark, [(value,) for value in set(fingerprints)], "fingerprint long"),
        max_distance,
    )
    actual = {
        frozenset(row[1])
        for row in grouped.groupBy("component")
        .agg(collect_list("fingerprint"))
        .collect()
    }
    assert actual == brute_force_groups(fingerprints, max_distance)


LONG_TEXT = generate_text(1, 3000)
EDGE_CASE_ROWS = [
    (5, LONG_TEXT),
    (3, f"{LONG_TEXT.upper()} more"),
    (None, LONG_TEXT),
    (7, generate_text(2, 50), "aa", "second"),
    (7, generate_text(2, 50), "aa", "first"),
    (7, generate_text(3, 50)),
    (None, generate_text(4, 50)),
    (9, None),
    (8, ""),
    (10, " "),
]


def test_edge_case_groups_use_min_doc_id_as_component_id(spark):
    groups = near_duplicate_groups(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "fingerprint", "component_id"
        )
    )
    expected = zip(
        (row[0] for row in EDGE_CASE_ROWS), [3, 3, 3, 7, 7, 7, None, 8, 8, 8]
    )
    assert_rows(groups.select("doc_id", "component_id"), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "fingerprint", "represents"
        )
    )
    assert_passthrough_preserved(deduplicated)
    assert_rows(
        deduplicated.select("doc_id", "source"),
        [(3, None), (7, "first"), (7, None), (None, None), (8, None)],
    )


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        near_duplicate_groups(documents(spark, ["a"]), max_distance=8)
