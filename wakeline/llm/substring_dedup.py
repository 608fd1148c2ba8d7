"""Remove repeated word sequences from a corpus by super-k-mer partitioning (Deorowicz et al., Bioinformatics 2015)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from xxhash import xxh3_64_intdigest

from wakeline.llm.arrays import concat_ranges
from wakeline.llm.frames import text_bytes
from wakeline.llm.spans import (
    remove_byte_spans,
    iter_texts_with_spans,
    with_removed_spans,
)
from wakeline.llm.words import word_bounds


@dataclass(frozen=True)
class WordMatcher:
    """Finds repeated word windows in a bucket by dictionary-encoding words, then sorting and counting the windows."""

    window: int

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def pack(self, units: list[bytes]) -> bytes:
        return b" ".join(units)

    def codes(self, texts: list[list[bytes]]) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64
        )

    def repeated(
        self, segments: list[bytes], copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(pa.array(segments, pa.binary()), b" ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        offsets = words.offsets.to_numpy()
        window_counts = np.diff(offsets) - self.window + 1
        segment_ids = np.repeat(np.arange(len(segments)), window_counts)
        starts = concat_ranges(np.zeros_like(window_counts), window_counts)
        windows = sliding_window_view(word_ids, self.window)[
            offsets[segment_ids] + starts
        ]
        window_ids = np.unique(
            windows.view(f"V{windows[0].nbytes}").ravel(), return_inverse=True
        )[1]
        is_repeated = np.bincount(window_ids, copies[segment_ids])[window_ids] > 1
        return segment_ids[is_repeated], starts[is_repeated]


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove word spans and their trailing whitespace. If a span ends the text, also strip the whitespace before it."""
    if not len(starts):
        return text
    word_starts = np.append(word_bounds(text)[0], len(text))
    kept_text = remove_byte_spans(text, word_starts[starts], word_starts[ends])
    return kept_text.rstrip() if ends[-1] == len(word_starts) - 1 else kept_text


def _remove_word_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_texts = (
        _remove_word_spans(*document)
        for document in iter_texts_with_spans(texts, spans)
    )
    return pa.array(kept_texts, pa.binary(), size=len(texts))


def remove_repeated_words(
    docs: DataFrame, window: int = 35, *, minimiser_words: int | None = None
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Adds `removed_spans`, the maximal removed word index ranges, and `kept_text`, the remaining text with its original
    spacing. Words are compared exactly, ignoring the whitespace between them. All occurrences are removed, including
    overlapping ones within a document and those in duplicate rows. Null texts stay null, null ids are treated as
    regular ids, texts are never truncated, and empty input yields no rows. `minimiser_words` defaults to a quarter of
    the window and affects only performance.
    """
    docs_with_spans = with_removed_spans(docs, WordMatcher(window), minimiser_words)
    kept_text = arrow_udf(_remove_word_spans_batch, "binary")(
        text_bytes(), "removed_spans"
    ).cast("string")
    return docs_with_spans.withColumn(
        "kept_text", when(col("text").isNotNull(), kept_text)
    )
