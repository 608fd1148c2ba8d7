"""Find benchmark items inside documents by size-partitioned MinHash containment search (Zhu et al., VLDB 2016).

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. Items are
therefore partitioned by shingle count, and for each partition documents are split into passages as long as its largest
item. With both sizes bounded, the containment threshold gives a lower bound on the probability that an item's min-hash
matches that of a passage, however the item is spread across the document. Each partition derives a minimum number of
hits from that bound, and candidate pairs that reach it are verified against the exact shingles.

The benchmark is indexed in blocks of bounded size. The corpus is scanned once for each block and is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from wakeline.llm.arrays import (
    ngram_hashes,
    is_run_start,
    chunk_by_size,
    concat_ranges,
    mix64,
    chunk_texts,
)
from wakeline.llm.frames import (
    DOC_KEY,
    join_results,
    broadcast_object,
    sanitize_utf8,
    doc_key,
    iter_row_blocks,
    checkpoint_to_scratch,
    checkpoint_and_union,
)
from wakeline.llm.words import TermHasher, terms
from wakeline.runtime import Setting

INDEX_BYTES = Setting("spark.wakeline.llm.indexBytes", 32 << 20)

_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, shared_shingles long, item_shingles long"
_HITS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Containment:
    """Matching rule: a document contains an item if it has at least `threshold` of the item's distinct shingles.

    Each shingle has `shingle_words` terms. The false negative probability is at most `miss_rate`, and there are no
    false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 128
    miss_rate: float = 1e-9

    def hits_needed(self, item_shingles: int, passage_shingles: int) -> int:
        hit_prob = self.threshold * item_shingles / (item_shingles + passage_shingles)
        trials = self.permutations
        pmf = (
            math.comb(trials, hits) * hit_prob**hits * (1 - hit_prob) ** (trials - hits)
            for hits in range(trials)
        )
        if min_hits := sum(cdf <= self.miss_rate for cdf in accumulate(pmf)):
            return min_hits
        raise ValueError("too few permutations for this threshold and miss rate")


def _shingles(words: list[str], shingle_size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(islice(words, offset, None) for offset in range(shingle_size)))


def _shingle_hashes(
    hasher: TermHasher, texts: list[str | None], shingle_size: int
) -> tuple[np.ndarray, ...]:
    """Return the 32-bit shingle hashes of all texts, with each text's start offset and shingle count."""
    hashes, offsets = hasher(texts)
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, 0)
    return (
        ngram_hashes(hashes[:, 0], shingle_size).astype(np.uint32),
        offsets[:-1],
        counts,
    )


def _minhash_signatures(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute min-hashes for non-empty ranges of `hashes`: one row per permutation, with its index in the high bits."""
    range_hashes = hashes[
        np.minimum(
            starts + np.arange((stops - starts).max(initial=1))[:, None], stops - 1
        )
    ]
    perm_ids = np.arange(num_permutations, dtype=np.uint64)
    min_hashes = [
        (range_hashes * factor).min(axis=0)
        for factor in mix64(perm_ids + 1).astype(np.uint32) | 1
    ]
    return perm_ids[:, None] << 32 | np.array(min_hashes)


class _SizePartition:
    """An inverted index of the min-hashes of items whose sizes lie within a factor of two."""

    def __init__(
        self, items: np.ndarray, shingle_sets: list[np.ndarray], rule: Containment
    ) -> None:
        sizes = np.array(list(map(len, shingle_sets)))
        self._passage = int(sizes.max())
        self._shortest_text = max(int(rule.threshold * sizes.min()), 1)
        self._hits_needed = rule.hits_needed(int(sizes.min()), self._passage)
        self._permutations = rule.permutations
        stops = np.cumsum(sizes)
        keys = _minhash_signatures(
            np.concatenate(shingle_sets), stops - sizes, stops, rule.permutations
        ).ravel()
        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        self._keys = pd.Index(keys[order[run_starts]])
        self._offsets = np.append(run_starts, len(keys)).astype(np.int32)
        self._items = items[order % len(items)].astype(np.int32)

    def candidates(
        self, hashes: np.ndarray, text_offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text index, item index) pairs that share enough min-hashes to be candidates."""
        passage_counts = np.where(
            counts >= self._shortest_text, -(-counts // self._passage), 0
        )
        text_idx = np.repeat(np.arange(len(counts)), passage_counts)
        starts = text_offsets[text_idx] + self._passage * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        stops = np.minimum(starts + self._passage, (text_offsets + counts)[text_idx])
        key_idx = self._keys.get_indexer(
            _minhash_signatures(hashes, starts, stops, self._permutations).ravel()
        )
        matched = np.flatnonzero(key_idx >= 0)
        text_idx, key_idx = np.divmod(
            np.unique(
                text_idx[matched % max(len(text_idx), 1)] << 32 | key_idx[matched]
            ),
            1 << 32,
        )
        posting_counts = self._offsets[key_idx + 1] - self._offsets[key_idx]
        run_offsets = np.append(np.flatnonzero(is_run_start(text_idx)), len(text_idx))
        for chunk in chunk_by_size(
            np.add.reduceat(posting_counts, run_offsets[:-1], dtype=np.int64),
            _HITS_PER_BATCH,
        ):
            span = slice(run_offsets[chunk.start], run_offsets[chunk.stop])
            items = self._items[
                concat_ranges(self._offsets[key_idx[span]], posting_counts[span])
            ]
            pairs, hits = np.unique(
                np.repeat(text_idx[span], posting_counts[span]) << 32 | items,
                return_counts=True,
            )
            yield from (
                divmod(pair, 1 << 32)
                for pair in pairs[hits >= self._hits_needed].tolist()
            )


class ContainmentIndex:
    """A size-partitioned MinHash index over one block of benchmark texts."""

    def __init__(
        self, item_texts: list[str], rule: Containment, hasher: TermHasher
    ) -> None:
        self._texts, self._rule = item_texts, rule
        hashes, starts, counts = _shingle_hashes(hasher, item_texts, rule.shingle_words)
        shingle_sets = [
            np.unique(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
        size_class = np.array([len(shingles).bit_length() for shingles in shingle_sets])
        groups = (
            np.flatnonzero(size_class == value)
            for value in np.unique(size_class[size_class > 0])
        )
        self._partitions = [
            _SizePartition(items, [shingle_sets[item] for item in items], rule)
            for items in groups
        ]

    def search(
        self, texts: list[str | None], hasher: TermHasher
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, shared shingle count, item shingle count) for each verified match."""
        shingle_size = self._rule.shingle_words
        shingled = _shingle_hashes(hasher, texts, shingle_size)
        pairs = sorted(
            pair
            for partition in self._partitions
            for pair in partition.candidates(*shingled)
        )
        for text_idx, group in groupby(pairs, key=lambda pair: pair[0]):
            candidates = {
                item_idx: set(_shingles(terms(self._texts[item_idx]), shingle_size))
                for _, item_idx in group
            }
            matched = (
                set()
                .union(*candidates.values())
                .intersection(_shingles(terms(texts[text_idx]), shingle_size))
            )
            for item_idx, shingles in candidates.items():
                if (shared := len(shingles & matched)) / len(
                    shingles
                ) >= self._rule.threshold:
                    yield text_idx, item_idx, shared, len(shingles)


def _search_block(docs: DataFrame, items: list[Row], rule: Containment) -> DataFrame:
    index = ContainmentIndex([item.text for item in items], rule, TermHasher())
    fetch_block = broadcast_object(
        docs.sparkSession,
        (index, pa.array([item.item_id for item in items], pa.int64())),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (local_index, item_ids), hasher = fetch_block(), TermHasher()
        for batch in batches:
            for rows in (batch[chunk] for chunk in chunk_texts(batch["text"])):
                if matches := list(
                    local_index.search(rows["text"].to_pylist(), hasher)
                ):
                    text_idx, item_idx, shared, size = map(pa.array, zip(*matches))
                    match_cols = {
                        "item_id": item_ids.take(item_idx),
                        "shared_shingles": shared,
                        "item_shingles": size,
                    }
                    yield pa.record_batch(
                        {name: rows[name].take(text_idx) for name in DOC_KEY}
                        | match_cols
                    )

    return docs.select(*doc_key(), sanitize_utf8()).mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Return one row for each pair of a row in `docs` and a `benchmark` item (`item_id`, `text`) that it contains.

    The output columns are `doc_id`, `text_hash`, `item_id`, `shared_shingles`, `item_shingles` and their ratio,
    `containment`. The threshold is inclusive. Case and punctuation are ignored, and texts are never truncated. Items
    and documents that are null, empty or shorter than one shingle have no shingles and never match. Benchmark items
    are deduplicated, but documents are not. Null ids are preserved, and an empty input produces no rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("bigint"), sanitize_utf8()).dropna(
        subset="text"
    )
    signature_bytes = 16 * rule.permutations
    blocks = iter_row_blocks(
        items.distinct(),
        lambda item: len(item.text) + signature_bytes,
        INDEX_BYTES.of(spark),
    )
    matches = checkpoint_and_union(
        spark, (_search_block(docs, block, rule) for block in blocks), _MATCH_SCHEMA
    )
    return matches.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Drop the rows of `docs` matched by `find_contamination` and return the rest unchanged."""
    return join_results(
        docs,
        checkpoint_to_scratch(
            find_contamination(docs, benchmark, rule).select(*DOC_KEY).distinct()
        ),
        how="anti",
    )
