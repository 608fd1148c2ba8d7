"""Exact top-k inner-product search by the three-phase uniform threshold method (Cao and Wang, PODC 2004).

Vector components are split round-robin into m slices. A vector's score is the sum of its per-slice partial scores.

1. Take the top entries of each slice as candidates. Their k-th best full score is a safe cutoff (a lower bound).
2. Broadcast the cutoffs. A vector that reaches a cutoff scores at least cutoff / m in some slice, so collect only
   those entries. They tighten the cutoff and give an upper bound on each collected vector's score.
3. Compute full scores for the vectors whose upper bound still reaches the cutoff, and rank them.

Partial scores can be negative, so candidates are scored in full rather than by their observed partial sums. All
arithmetic is on integers. Queries are broadcast in blocks of bounded size, and only one cutoff per query is collected
to the driver between phases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    transform,
    try_add,
    try_multiply,
    try_sum,
    when,
)

from wakeline.llm.arrays import chunk_by_size
from wakeline.llm.frames import (
    broadcast_object,
    iter_row_blocks,
    checkpoint_to_scratch,
    checkpoint_and_union,
    stores_result,
)
from wakeline.runtime import Setting

QUERY_COMPONENTS = Setting("spark.wakeline.llm.queryComponents", 1 << 20)

_SCORE_BATCH_SIZE = 1 << 21
# More candidates bring the cutoff closer to the true k-th score, so fewer entries pass it.
_CANDIDATES_PER_RESULT = 40
SCORE_LIMIT = (1 << 63) - 2
_SELF_MATCH_SCORE = -(1 << 63)
_ENTRY_SCHEMA = "query long, row long, vec_id long, score long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null or not finite."""
    doubles = transform(embedding, lambda x: x.cast("double"))
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    ).distinct()


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise row inner products. Floating point is much faster, and exact while sums stay below 2**53."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).max(initial=0)
        * np.abs(right_float).max(initial=0)
        * left.shape[-1]
        < 2.0**52
    ):
        return (left_float @ right_float.mT).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.mT.astype(object), -SCORE_LIMIT, SCORE_LIMIT
    ).astype(np.int64)


def _top_k_per_group(df: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("score"), "vec_id")
    )
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _partial_scores(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    slices: int,
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield (slice id, rows, query-by-row partial scores) in chunks. Self-matches get the lowest possible score."""
    for batch in batches:
        for slice_id in range(slices):
            slice_rows = batch.filter(batch["slice"].to_numpy() == slice_id)
            query_parts = queries[:, slice_id::slices]
            for chunk in chunk_by_size(
                slice_rows["part"].value_lengths().to_numpy() + len(queries),
                _SCORE_BATCH_SIZE,
            ):
                scores = _inner_products(
                    query_parts,
                    _to_matrix(slice_rows["part"][chunk], query_parts.shape[1]),
                )
                scores[query_ids[:, None] == slice_rows["vec_id"][chunk].to_numpy()] = (
                    _SELF_MATCH_SCORE
                )
                yield slice_id, slice_rows[chunk], scores


def _select_score_entries(
    rows: pa.RecordBatch, scores: np.ndarray, mask: np.ndarray
) -> dict[str, np.ndarray]:
    query_idx, row_idx = np.divmod(np.flatnonzero(mask), len(rows))
    ids = {name: rows[name].to_numpy()[row_idx] for name in ("row", "vec_id")}
    return {"query": query_idx, **ids, "score": scores[query_idx, row_idx]}


class _BlockSearch:
    """Three-phase search for one block of queries, each identified by its index in the block."""

    def __init__(
        self,
        vectors: DataFrame,
        lists: DataFrame,
        block: list[Row],
        k: int,
        slices: int,
    ) -> None:
        self._vectors = vectors
        self._lists = lists
        self._k = k
        self._slices = slices
        self._size = len(block)
        queries = pa.array([query.vector for query in block], pa.list_(pa.int64()))
        ids = np.array([query.vec_id for query in block])
        width = max(len(query.vector) for query in block)
        self._fetch_queries = broadcast_object(
            vectors.sparkSession, (ids, _to_matrix(queries, width))
        )

    def gather(self) -> DataFrame:
        """Phase 1: return the `query` and `row` of the top-scoring entries in each slice."""
        fetch_queries = self._fetch_queries
        slices = self._slices
        local_k = 2 * self._k

        def select_local_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_by_slice: dict[int, dict[str, np.ndarray]] = {}
            for slice_id, rows, scores in _partial_scores(
                batches, *fetch_queries(), slices
            ):
                kth = max(len(rows) - local_k, 0)
                threshold = np.maximum(
                    np.partition(scores, kth, axis=1)[:, kth], _SELF_MATCH_SCORE + 1
                )
                hits = _select_score_entries(rows, scores, scores >= threshold[:, None])
                if slice_id in top_by_slice:
                    hits = {
                        name: np.concatenate([top_by_slice[slice_id][name], values])
                        for name, values in hits.items()
                    }
                order = np.lexsort((hits["vec_id"], -hits["score"], hits["query"]))
                query_idx = hits["query"][order]
                top_idx = order[
                    np.arange(len(order)) - np.searchsorted(query_idx, query_idx)
                    < local_k
                ]
                top_by_slice[slice_id] = {
                    name: values[top_idx] for name, values in hits.items()
                }
            for slice_id, hits in top_by_slice.items():
                yield pa.record_batch(
                    hits | {"slice": np.full(len(hits["query"]), slice_id)}
                )

        local_top_k = self._lists.mapInArrow(
            select_local_top_k, f"{_ENTRY_SCHEMA}, slice long"
        )
        return _top_k_per_group(
            local_top_k, ["query", "slice"], _CANDIDATES_PER_RESULT * self._k
        )

    def collect(self, candidates: DataFrame) -> DataFrame:
        """Phase 2: return vectors that reach the threshold in any slice, with an upper-bound `score` and `is_exact`."""
        # A query with fewer than k candidates has already scored every vector, so there is nothing more to collect.
        cutoffs = np.full(self._size, SCORE_LIMIT)
        kth_ids = np.zeros(self._size, np.int64)
        for kth_row in candidates.filter(col("rank") == self._k).collect():
            cutoffs[kth_row.query], kth_ids[kth_row.query] = (
                kth_row.score,
                kth_row.vec_id,
            )
        fetch_cutoffs = broadcast_object(candidates.sparkSession, (cutoffs, kth_ids))
        fetch_queries = self._fetch_queries
        slices = self._slices

        def filter_by_threshold(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cutoff, kth_id = fetch_cutoffs()
            for _, rows, scores in _partial_scores(batches, *fetch_queries(), slices):
                hits = _select_score_entries(
                    rows, scores, scores >= (cutoff // slices)[:, None]
                )
                # A vector that would lose the tie-break with the k-th candidate must strictly exceed the cutoff.
                min_score = cutoff[hits["query"]] + (
                    hits["vec_id"] > kth_id[hits["query"]]
                )
                threshold = -(-min_score // slices)
                yield pa.record_batch(hits | {"unseen": threshold - 1}).filter(
                    hits["score"] >= threshold
                )

        entries = self._lists.mapInArrow(
            filter_by_threshold, f"{_ENTRY_SCHEMA}, unseen long"
        )
        num_missing = slices - count("*")
        total = try_add(try_sum("score"), try_multiply(num_missing, F.max("unseen")))
        bound = when(
            (F.max(F.abs("score")) < SCORE_LIMIT)
            & total.between(-SCORE_LIMIT, SCORE_LIMIT),
            total,
        )
        return entries.groupBy("query", "row", "vec_id").agg(
            coalesce(bound, lit(SCORE_LIMIT)).alias("score"),
            ((num_missing == 0) & bound.isNotNull()).alias("is_exact"),
        )

    def prune(self, candidates: DataFrame, upper_bounds: DataFrame) -> DataFrame:
        """Keep the candidates and collected vectors whose upper bound reaches the k-th best exact score so far."""
        columns = ["query", "row", "vec_id", "score"]
        exact_scores = (
            upper_bounds.filter("is_exact")
            .select(columns)
            .union(candidates.select(columns))
            .distinct()
        )
        cutoffs = (
            _top_k_per_group(exact_scores, ["query"], self._k)
            .groupBy("query")
            .agg(F.min("score").alias("cutoff"))
        )
        all_candidates = upper_bounds.select(columns).union(candidates.select(columns))
        return all_candidates.join(checkpoint_to_scratch(cutoffs), "query").filter(
            col("score") >= col("cutoff")
        )

    def resolve(self, pairs: DataFrame) -> DataFrame:
        """Phase 3: return each query's top k pairs by full score. A vector is fetched once for all its queries."""
        fetch_queries = self._fetch_queries

        def compute_full_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, queries = fetch_queries()
            for batch in batches:
                sizes = batch["queries"].value_lengths().to_numpy() * np.int64(
                    queries.shape[1]
                )
                for rows in (
                    batch[chunk] for chunk in chunk_by_size(sizes, _SCORE_BATCH_SIZE)
                ):
                    query_idx, row_idx = (
                        rows["queries"].flatten().to_numpy(),
                        rows["queries"].value_parent_indices().to_numpy(),
                    )
                    vectors = _to_matrix(rows["vector"], queries.shape[1])
                    score = _inner_products(
                        queries[query_idx, None], vectors[row_idx, None]
                    ).ravel()
                    id_cols = {
                        name: rows[name].take(row_idx) for name in ("row", "vec_id")
                    }
                    yield pa.record_batch(
                        {
                            "query": query_idx,
                            "query_id": ids[query_idx],
                            **id_cols,
                            "score": score,
                        }
                    )

        candidate_vectors = self._vectors.join(
            pairs.groupBy("row").agg(collect_set("query").alias("queries")), "row"
        )
        scored = candidate_vectors.mapInArrow(
            compute_full_scores,
            "query long, query_id long, row long, vec_id long, score long",
        )
        return _top_k_per_group(scored, ["query"], self._k)


@stores_result
def _search_block(
    vectors: DataFrame, lists: DataFrame, block: list[Row], k: int, slices: int
) -> DataFrame:
    search = _BlockSearch(vectors, lists, block, k, slices)
    candidates = checkpoint_to_scratch(search.resolve(search.gather()))
    final_candidates = search.prune(
        candidates, checkpoint_to_scratch(search.collect(candidates))
    )
    return search.resolve(final_candidates).select(
        "query_id", "rank", "vec_id", "score"
    )


@stores_result
def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, *, slices: int = 2
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties are broken by the smaller
    id, and a query never matches its own id. Short or empty vectors are zero-padded. Identical rows are deduplicated,
    but different vectors with the same id are all kept. Rows with a null id, vector or component are dropped. Scores
    that overflow 64 bits are clamped to plus or minus `SCORE_LIMIT`. If either input is empty, so is the result.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    spark = vectors.sparkSession
    # Among identical vectors only the first k can rank; keep one extra in case one of them is the query itself.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = (
        _filter_valid_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    indexed = checkpoint_to_scratch(
        eligible.select(monotonically_increasing_id().alias("row"), "vec_id", "vector")
    )
    parts = array(
        *(F.filter("vector", _in_slice(slice_id, slices)) for slice_id in range(slices))
    )
    lists = checkpoint_to_scratch(
        indexed.select("row", "vec_id", posexplode(parts).alias("slice", "part"))
    )
    valid_queries = checkpoint_to_scratch(_filter_valid_vectors(queries))
    width = valid_queries.agg(F.max(size("vector"))).first()[0]
    blocks = iter_row_blocks(
        valid_queries, lambda _: max(width, 64), QUERY_COMPONENTS.of(spark)
    )
    return checkpoint_and_union(
        spark,
        (_search_block(indexed, lists, block, k, slices) for block in blocks),
        _RESULT_SCHEMA,
    )


def _in_slice(slice_id: int, slices: int) -> Callable[[Column, Column], Column]:
    return lambda _, index: index % slices == slice_id
