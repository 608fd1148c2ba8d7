"""NumPy and Arrow helpers that keep the working set of a Python task small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to `window_size`, at most doubling it at each step."""
    width = 1
    while width < window_size:
        yield (step := min(width, window_size - width))
        width += step


def ngram_hashes(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` 64-bit codes."""
    for level, step in enumerate(_doubling_steps(ngram_size), 1):
        codes = codes[:-step] * (mix64(np.array([level], np.uint64)) | 1) + codes[step:]
    return mix64(codes)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def chunk_by_size(
    sizes: Iterable[int] | np.ndarray, target_size: int
) -> Iterator[slice]:
    """Split a sequence into slices of about `target_size`. Any excess is smaller than the slice's last element."""
    starts = lengths_to_offsets(sizes)[:-1]
    boundaries = np.flatnonzero(is_run_start(starts // target_size)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(starts)]))


def chunk_texts(texts: pa.Array, target_bytes: int = 1 << 18) -> Iterator[slice]:
    """Split a string or binary column into slices of about `target_bytes` bytes."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer `key` into tables of about `target_rows` rows, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        starts = np.flatnonzero(is_run_start(table[key].to_numpy()))
        boundaries = starts[is_run_start(starts // target_rows)].tolist()
        yield from (table[start:stop] for start, stop in pairwise(boundaries))
        pending = table[boundaries[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
