"""Remove long repeated byte strings from a corpus using one run-length index per bucket."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wakeline.llm.frames import text_bytes
from wakeline.llm.run_length_index import RunLengthIndex
from wakeline.llm.spans import (
    remove_byte_spans,
    iter_texts_with_spans,
    with_removed_spans,
)


@dataclass(frozen=True)
class ByteMatcher:
    """Finds repeated byte windows by indexing a bucket's segments and locating matches of at least `window` bytes."""

    window: int

    def split(self, text: bytes) -> bytes:
        return text

    def pack(self, units: bytes) -> bytes:
        return units

    def codes(self, texts: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(texts), np.uint8)

    def repeated(
        self, segments: list[bytes], copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        duplicates = [segment for segment, count in zip(segments, copies) if count > 1]
        index = RunLengthIndex.build(segments + duplicates)
        starts = np.flatnonzero(
            index.matching_statistics()[: index.offsets[len(segments)]] >= self.window
        )
        segment_ids = np.searchsorted(index.offsets, starts, "right") - 1
        return segment_ids, starts - index.offsets[segment_ids]


def _remove_byte_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (
            remove_byte_spans(*document)
            for document in iter_texts_with_spans(texts, spans)
        ),
        pa.binary(),
        size=len(texts),
    )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, *, minimiser_bytes: int | None = None
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Adds `removed_spans`, the maximal byte ranges removed from the UTF-8 text, and `kept_bytes`, the remaining bytes. A
    span boundary may split a multi-byte character. All occurrences are removed, including overlapping ones within a
    document and those in duplicate rows, and matches never cross document boundaries. Null texts are treated as empty,
    null ids are treated as regular ids, texts are never truncated, and empty input yields no rows. `minimiser_bytes`
    defaults to a quarter of `min_bytes` and affects only performance.
    """
    docs_with_spans = with_removed_spans(docs, ByteMatcher(min_bytes), minimiser_bytes)
    return docs_with_spans.withColumn(
        "kept_bytes",
        arrow_udf(_remove_byte_spans_batch, "binary")(text_bytes(), "removed_spans"),
    )
