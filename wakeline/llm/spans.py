"""Compute and remove the spans of each document that are covered by repeated windows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
)

from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.frames import join_results, doc_key, stores_result, text_bytes
from wakeline.llm.minimisers import WindowMatcher, repeated_windows

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _merge(lists: pa.Array) -> pa.Array:
    """Sort each span list and merge overlapping or adjacent spans. Row indices in the high bits prevent cross-row merges."""
    row_prefix = lists.value_parent_indices().to_numpy() << 32
    starts, ends = (
        np.sort(row_prefix | bounds.to_numpy()) for bounds in lists.flatten().flatten()
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    merged_spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(len(lists) + 1)), merged_spans
    )


@stores_result
def _repeated_spans(docs: DataFrame, matcher: WindowMatcher, gram: int) -> DataFrame:
    copy_count = lit(1).cast("bigint").alias("copies")
    texts_df = docs.select(
        struct(*doc_key()).alias("key"), text_bytes().alias("text"), copy_count
    )
    covered_span = struct(
        "start", (col("start") + col("windows") + matcher.window - 1).alias("end")
    )
    doc_spans_df = (
        repeated_windows(texts_df, matcher, gram)
        .groupBy("key")
        .agg(collect_set(covered_span).alias("spans"))
    )
    return doc_spans_df.select(
        "key.*", arrow_udf(_merge, _SPANS_SCHEMA)("spans").alias("removed_spans")
    )


def with_removed_spans(
    docs: DataFrame, matcher: WindowMatcher, gram: int | None
) -> DataFrame:
    """Add `removed_spans`: the maximal `[start, end)` ranges, in the matcher's units, covered by repeated windows."""
    gram = (matcher.window + 3) // 4 if gram is None else gram
    if not 1 <= gram <= matcher.window:
        raise ValueError(
            "window and minimiser must be positive, and the minimiser no longer than the window"
        )
    # A shuffle hash join avoids sorting the texts. Broadcasting is unsafe: spans grow with the corpus
    # and are far larger in memory than on disk.
    joined_df = join_results(
        docs, _repeated_spans(docs, matcher, gram).hint("shuffle_hash")
    )
    return joined_df.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(_SPANS_SCHEMA))
    )


def total_length(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def iter_texts_with_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Yield each text with the start and end offsets of its spans."""
    starts, ends = (bounds.to_numpy() for bounds in spans.flatten().flatten())
    for text, (start_index, end_index) in zip(
        texts, pairwise(lengths_to_offsets(spans.value_lengths().to_numpy()))
    ):
        yield text.as_py(), starts[start_index:end_index], ends[start_index:end_index]


def remove_byte_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(
        text[keep_start:keep_end]
        for keep_start, keep_end in zip(
            [0, *ends.tolist()], [*starts.tolist(), len(text)]
        )
    )
