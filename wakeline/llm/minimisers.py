"""Find duplicate windows in a corpus by bucketing on minimisers (Roberts et al., Bioinformatics 2004).

A text is a sequence of tokens, either bytes or words. A window's *minimiser* is the smallest hash among its n-grams, so
identical windows have the same minimiser regardless of position. Consecutive windows usually share a minimiser and are
shuffled as one string, a *super-k-mer*, here called a segment (the `piece` column). All occurrences of a window thus
land in the same bucket, where they are compared by content; hashes only determine the bucket.

Three optimisations keep buckets small without changing the result:

- A minimiser that occurs once in the corpus cannot belong to a repeated window, so its segment is not shuffled.
- Identical segments of a frequent minimiser are combined map-side into one counted row, however many documents contain
  them.
- A minimiser with too many distinct segments, such as a stock phrase in many different contexts, is *skewed*. Its
  segments are split again using longer n-grams, up to the full window. Every segment keeps its document offset, so
  segments from all rounds are matched in one shuffle and mapped back to their documents in one join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from wakeline.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    sliding_minimum,
    chunk_texts,
    rebatch_by_key,
)
from wakeline.llm.frames import checkpoint_to_scratch, stores_result
from wakeline.operators.grouping import collapse_copies
from wakeline.runtime import Setting, materialize_if_any, get_shuffle_partitions

BUCKET_PIECES = Setting("spark.wakeline.llm.bucketPieces", 1000)

_BLOCK_UNITS = 1 << 16
_PIECES_AT_ONCE = 100


class WindowMatcher(Protocol):
    """Interface for tokenising texts and finding repeated windows within a bucket."""

    window: int

    def split(self, text: bytes) -> Sequence:
        """Split a text or segment into tokens."""

    def pack(self, tokens: Sequence) -> bytes:
        """Serialise tokens into a segment that `split` turns back into the same tokens."""

    def codes(self, texts: list[Sequence]) -> np.ndarray:
        """Encode the tokens of all texts as one array of unsigned integers. Equal tokens get equal codes."""

    def repeated(
        self, segments: list[bytes], copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and start of each repeated window, in order. Each segment counts `copies` times."""


def _window_minimisers(
    codes: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and minimiser of each window whose minimising n-gram differs from the previous window's."""
    starts = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    for block_start in range(0, len(codes) - window + 1, _BLOCK_UNITS):
        overlap_start = max(block_start - 1, 0)
        hashes = ngram_hashes(
            codes[overlap_start : block_start + _BLOCK_UNITS + window - 1].astype(
                np.uint64
            ),
            gram,
        )
        min_hashes = sliding_minimum(hashes, window - gram + 1)
        is_new = is_run_start(min_hashes)
        is_new[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        is_new[0] = block_start == 0
        starts.append(np.flatnonzero(is_new) + overlap_start)
        values.append(min_hashes[is_new])
    return np.concatenate(starts), np.concatenate(values)


def minimiser_runs(
    codes: np.ndarray, lengths: np.ndarray, window: int, gram: int
) -> dict[str, np.ndarray]:
    """Group the windows of the texts concatenated in `codes` into runs that share a minimiser.

    Return each run's `text` index, `start`, number of `windows` and `minimiser`, and whether the minimiser `recurs`
    within the run. A minimiser that spans more than `window` windows, as in periodic text, produces multiple runs.
    """
    offsets = lengths_to_offsets(lengths)
    change_points, values = _window_minimisers(codes, window, gram)
    starts = np.union1d(change_points, offsets[:-1][lengths >= window])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[text_idx + 1]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    minimiser = values[np.searchsorted(change_points, starts, "right") - 1]

    boundaries = np.flatnonzero(is_run_start(minimiser) | is_run_start(text_idx))
    recurs = np.diff(boundaries, append=len(starts)) > 1
    starts = starts[boundaries]
    text_idx = text_idx[boundaries]
    minimiser = minimiser[boundaries]
    ends = np.minimum(
        np.append(starts, len(codes))[1:], offsets[text_idx + 1] - window + 1
    )

    part_counts = (ends - starts + window - 1) // window
    run_idx = np.repeat(np.arange(len(starts)), part_counts)
    part_starts = starts[run_idx] + window * concat_ranges(
        np.zeros_like(part_counts), part_counts
    )
    return {
        "text": text_idx[run_idx],
        "start": (part_starts - offsets[text_idx[run_idx]]).astype(np.int32),
        "windows": np.minimum(ends[run_idx] - part_starts, window).astype(np.int32),
        "minimiser": minimiser[run_idx].view(np.int64),
        "recurs": recurs[run_idx],
    }


def _key_type(texts: DataFrame) -> str:
    return texts.schema["key"].dataType.simpleString()


@stores_result
def _shared_runs(texts: DataFrame, matcher: WindowMatcher, gram: int) -> DataFrame:
    """For each text's `key`, return the `runs` whose minimiser occurs more than once in the corpus."""

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in chunk_texts(batch["text"], 1 << 20)):
                tokens = [matcher.split(text) for text in rows["text"].to_pylist()]
                runs = minimiser_runs(
                    matcher.codes(tokens),
                    np.array(list(map(len, tokens))),
                    matcher.window,
                    gram,
                )
                text_idx = runs.pop("text")
                runs["recurs"] |= rows["copies"].to_numpy()[text_idx] > 1
                yield pa.record_batch({"key": rows["key"].take(text_idx), **runs})

    schema = f"key {_key_type(texts)}, start int, windows int, minimiser long, recurs boolean"
    runs = checkpoint_to_scratch(texts.mapInArrow(compute_runs, schema))
    is_shared = (F.count("*") > 1) | bool_or("recurs")
    shared = checkpoint_to_scratch(
        runs.groupBy("minimiser")
        .agg(is_shared.alias("shared"))
        .filter("shared")
        .select("minimiser")
    )
    run = struct("start", "windows", "minimiser")
    return (
        runs.join(shared, "minimiser", "semi")
        .groupBy("key")
        .agg(sort_array(collect_set(run)).alias("runs"))
    )


@stores_result
def _pieces(texts: DataFrame, matcher: WindowMatcher, gram: int) -> DataFrame:
    """Return each run's segment as `piece`, with its `minimiser` and its source `key` and `start`.

    Each input text begins at offset `start` in document `key`. If the input has a `runs` column of shared runs, only
    those are extracted. A segment is flagged as `shared` if its minimiser is already known to occur more than once.
    """

    def get_runs(rows: pa.RecordBatch, tokens: list[Sequence]) -> Sequence[np.ndarray]:
        if "runs" not in rows.schema.names:
            lengths = np.array(list(map(len, tokens)))
            return list(
                minimiser_runs(
                    matcher.codes(tokens), lengths, matcher.window, gram
                ).values()
            )
        text_idx = rows["runs"].value_parent_indices().to_numpy()
        return [
            text_idx,
            *(field.to_numpy() for field in rows["runs"].flatten().flatten()),
            np.ones(len(text_idx), bool),
        ]

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in chunk_texts(batch["text"], 1 << 20)):
                tokens = [matcher.split(text) for text in rows["text"].to_pylist()]
                text_idx, start, windows, minimiser, shared = get_runs(rows, tokens)
                bounds = zip(text_idx.tolist(), start.tolist(), windows.tolist())
                segments = [
                    matcher.pack(tokens[i][pos : pos + count + matcher.window - 1])
                    for i, pos, count in bounds
                ]
                source_cols = {
                    "key": rows["key"].take(text_idx),
                    "start": rows["start"].to_numpy()[text_idx] + start,
                }
                segment_cols = {
                    "minimiser": minimiser,
                    "shared": shared,
                    "piece": pa.array(segments, pa.binary()),
                }
                yield pa.record_batch(
                    source_cols
                    | segment_cols
                    | {"copies": rows["copies"].take(text_idx)}
                )

    schema = f"key {_key_type(texts)}, start int, minimiser long, shared boolean, piece binary, copies long"
    return texts.mapInArrow(extract_segments, schema).withColumn(
        "digest", unhex(sha2("piece", 256))
    )


def _drop_singleton_buckets(buckets: pa.Table) -> pa.Table:
    """Drop segments whose minimiser occurs only once. The input must hold complete buckets, sorted by minimiser."""
    is_first = is_run_start(buckets["minimiser"].to_numpy())
    is_singleton = (
        is_first & np.roll(is_first, -1) & (buckets["copies"].to_numpy() == 1)
    )
    return buckets.filter(buckets["shared"].to_numpy() | ~is_singleton)


def _match_in_buckets(segments: DataFrame, matcher: WindowMatcher) -> DataFrame:
    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in filter(
            len,
            map(
                _drop_singleton_buckets,
                rebatch_by_key(batches, "minimiser", _PIECES_AT_ONCE),
            ),
        ):
            segment_idx, start = matcher.repeated(
                bucket["piece"].to_pylist(), np.minimum(bucket["copies"].to_numpy(), 2)
            )
            boundaries = np.flatnonzero(
                is_run_start(segment_idx) | is_run_start(start - np.arange(len(start)))
            )
            windows = np.diff(boundaries, append=len(start))
            digests = bucket["digest"].combine_chunks().take(segment_idx[boundaries])
            columns = [
                digests,
                pa.array(start[boundaries], pa.int32()),
                pa.array(windows, pa.int32()),
            ]
            yield pa.record_batch(columns, ["digest", "offset", "windows"])

    contents = segments.select("minimiser", "shared", "digest", "piece", "copies")
    buckets = collapse_copies(
        contents.repartition(get_shuffle_partitions(segments.sparkSession), "minimiser")
    )
    return buckets.sortWithinPartitions("minimiser").mapInArrow(
        find_matches, "digest binary, offset int, windows int"
    )


def _find_skewed_minimisers(segments: DataFrame) -> DataFrame | None:
    counts = segments.groupBy("minimiser").count()
    return materialize_if_any(
        counts.filter(col("count") > BUCKET_PIECES.of(segments.sparkSession)).drop(
            "count"
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, summing their `copies` and keeping the smallest (`key`, `start`) position."""
    first_position = F.min(struct("key", "start")).alias("place")
    grouped = segments.groupBy("minimiser", "shared", "digest", "piece")
    return checkpoint_to_scratch(
        grouped.agg(first_position, F.sum("copies").alias("copies"))
        .select("*", "place.*")
        .drop("place")
    )


def _split_skewed_buckets(
    segments: DataFrame, matcher: WindowMatcher, gram: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return all segment occurrences from each splitting round, and the segments to compare in size-bounded buckets.

    Most segments go directly to their bucket. Those with a frequent minimiser are first deduplicated and recounted.
    The sub-segments of a skewed segment represent only one of its occurrences, so a segment with multiple occurrences
    also gets its own bucket.
    """
    if (hot_keys := _find_skewed_minimisers(segments)) is None:
        return [segments], [segments]
    segments_by_round = [segments]
    candidates = [segments.join(hot_keys, "minimiser", "anti")]
    deduped_df = _deduplicate_segments(segments.join(hot_keys, "minimiser", "semi"))
    is_unskewed = col("crowded").isNull()
    bucket_key = when(is_unskewed, col("minimiser")).otherwise(xxhash64("digest"))
    while (
        gram < matcher.window
        and (skewed_keys := _find_skewed_minimisers(deduped_df)) is not None
    ):
        flagged_df = deduped_df.join(
            skewed_keys.withColumn("crowded", lit(True)), "minimiser", "left"
        )
        candidates.append(
            flagged_df.filter(is_unskewed | (col("copies") > 1))
            .withColumn("minimiser", bucket_key)
            .drop("crowded")
        )
        skewed_df = flagged_df.filter(~is_unskewed).select(
            "key", "start", "copies", col("piece").alias("text")
        )
        gram = matcher.window - (matcher.window - gram) // 3
        segments_by_round.append(_pieces(skewed_df, matcher, gram))
        deduped_df = _deduplicate_segments(segments_by_round[-1])
    return segments_by_round, [*candidates, deduped_df]


def repeated_windows(texts: DataFrame, matcher: WindowMatcher, gram: int) -> DataFrame:
    """Return runs of repeated windows as `key`, `start` and `windows`. The input needs `key`, `text` and `copies`."""
    texts_with_runs = texts.join(
        _shared_runs(texts, matcher, gram).hint("shuffle_hash"), "key"
    ).withColumn("start", lit(0))
    segments_by_round, candidates = _split_skewed_buckets(
        _pieces(texts_with_runs, matcher, gram), matcher, gram
    )
    matches = checkpoint_to_scratch(
        _match_in_buckets(reduce(DataFrame.unionByName, candidates), matcher)
    )
    occurrences = (
        reduce(DataFrame.unionByName, segments_by_round)
        .select("key", "start", "digest")
        .join(matches, "digest")
    )
    return occurrences.select(
        "key", (col("start") + col("offset")).alias("start"), "windows"
    )
