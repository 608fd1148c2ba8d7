import random
from operator import mul

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df
from wakeline.llm import top_k
from wakeline.llm.top_k import (
    QUERY_COMPONENTS,
    SCORE_LIMIT,
    quantise,
    top_inner_products,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        products = [
            (sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        scores = [
            (-max(min(product, SCORE_LIMIT), -SCORE_LIMIT), vec_id)
            for product, vec_id in products
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def search(spark, queries, vectors, k, **options):
    tables = (
        with_conflicting_columns(
            make_df(spark, rows, VECTOR_SCHEMA).repartition(3), "score", "rank"
        )
        for rows in (queries, vectors)
    )
    return top_inner_products(*tables, k, **options)


def random_vectors(count, dim, max_abs_value):
    rng = random.Random(max_abs_value)
    return [
        (vec_id, [rng.randint(-max_abs_value, max_abs_value) for _ in range(dim)])
        for vec_id in range(count)
    ]


@pytest.mark.parametrize(("largest", "slices"), [(100, 2), (1, 3), (1 << 28, 4)])
def test_results_match_brute_force_with_ties_and_with_huge_scores(
    spark, tune, largest, slices
):
    tune(QUERY_COMPONENTS, 64 * 30)
    tune("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    vectors = random_vectors(500, 8, largest)
    assert_rows(
        search(spark, vectors[::10], vectors, 5, slices=slices),
        brute_force_top_k(vectors[::10], vectors, 5),
    )


def test_candidate_count_is_bounded_for_duplicate_vectors_and_a_zero_query(
    spark, monkeypatch
):
    candidate_counts = []
    original_prune = top_k._BlockSearch.prune
    monkeypatch.setattr(
        top_k._BlockSearch,
        "prune",
        lambda *args: candidate_counts.append(args[2].count()) or original_prune(*args),
    )
    vectors = random_vectors(2000, 16, 50)
    vectors += [(vec_id, vectors[7][1]) for vec_id in range(2000, 3000)]
    queries = [vectors[7], vectors[2500], vectors[3], (-1, [0] * 16)]
    assert_rows(
        search(spark, queries, vectors, 5), brute_force_top_k(queries, vectors, 5)
    )
    assert candidate_counts[0] < 400


@pytest.mark.parametrize("k", [2, 9])
def test_edge_case_rows_match_brute_force(spark, k):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [-4]),
        (3, []),
        (4, [1, 1, 1, 9]),
        (4, [0, 5, 0]),
        (-5, [-1, -1, -1]),
    ]
    invalid_rows = [(None, [9, 9, 9]), (6, None), (7, [9, None, 9])]
    valid_rows += [
        (8, [1 << 40, 1 << 40, 1]),
        (9, [1 << 41, -(1 << 41), 3]),
        (10, [-(1 << 63), 7]),
    ]
    rows = valid_rows + invalid_rows + valid_rows[:2]
    assert_rows(
        search(spark, rows, rows, k), brute_force_top_k(valid_rows, valid_rows, k)
    )


@pytest.mark.parametrize(
    ("queries", "vectors"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])]
)
def test_returns_no_rows_without_queries_or_candidates(spark, queries, vectors):
    assert search(spark, queries, vectors, 5).collect() == []


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        [0.5, -0.001, 0.999],
        [1e38],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [-float("inf")],
    ]
    quantised = make_df(
        spark, [(row,) for row in rows], "embedding array<float>"
    ).select(quantise("embedding", 256))
    assert [row[0] for row in quantised.collect()] == [
        [128, -1, 255],
        [(1 << 63) - 1],
        [],
        None,
        None,
        None,
        None,
    ]
