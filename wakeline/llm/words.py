"""Tokenise text into words or terms.

A *word* is an unmodified token delimited by ASCII whitespace, matching `bytes.split`. A *term* is a case-folded run of
letters, marks and digits, so term matching ignores case and surrounding punctuation.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

from wakeline.llm.arrays import lengths_to_offsets, concat_ranges, mix64

_WORD = r"[^\x20\x09-\x0D]+"
_TERM = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_BLOCK_CHARS = 1 << 16


def words(text: Column | str) -> Column:
    """Split text into words. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in `text`."""
    data = np.frombuffer(text, np.uint8)
    return _run_bounds((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def _run_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def terms(text: str | None) -> list[str]:
    return _TERM.findall((text or "").casefold())


class TermHasher:
    """Vectorised hasher for the `terms` of a batch of texts and each term's prefixes of the given lengths."""

    def __init__(self, stem_lengths: Sequence[int] = ()) -> None:
        self._lengths = np.array([sys.maxsize, *stem_lengths])
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._is_term_character = np.zeros(len(all_chars), bool)
        for match in _TERM.finditer(all_chars):
            self._is_term_character[match.start() : match.end()] = True

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of hashes per term (full term first, then prefixes) and the row offsets of each text."""
        casefolded = [(text or "").casefold() for text in texts]
        joined = " ".join(casefolded) + " "
        hashes, positions, start = [], [], 0
        while start < len(joined):
            boundary_term = _TERM.match(joined, start + _BLOCK_CHARS)
            stop = boundary_term.end() if boundary_term else start + _BLOCK_CHARS
            block_hashes, block_positions = self._hash_block(joined[start:stop])
            hashes.append(block_hashes)
            positions.append(block_positions + start)
            start = stop
        text_starts = lengths_to_offsets([len(text) + 1 for text in casefolded])
        return np.concatenate(hashes), np.searchsorted(
            np.concatenate(positions), text_starts
        )

    def by_text(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Return one matrix of term hashes per text, truncated to 32 bits."""
        hashes, offsets = self(texts)
        return [
            hashes[start:stop].astype(np.uint32) for start, stop in pairwise(offsets)
        ]

    def _hash_block(self, block: str) -> tuple[np.ndarray, np.ndarray]:
        """Hash each term by summing a pseudorandom value for each of its (position, character) pairs."""
        code_points = np.frombuffer(block.encode("utf-32-le"), "<u4")
        term_mask = self._is_term_character.take(code_points)
        starts, ends = _run_bounds(term_mask)
        lengths = ends - starts
        char_keys = (
            concat_ranges(np.zeros_like(starts), lengths) << 21 | code_points[term_mask]
        )
        prefix_sums = np.cumulative_sum(
            mix64(char_keys.view(np.uint64)), include_initial=True
        )
        term_offsets = lengths_to_offsets(lengths)[:-1, None]
        hashes = (
            prefix_sums[term_offsets + np.minimum(lengths[:, None], self._lengths)]
            - prefix_sums[term_offsets]
        )
        return hashes + self._lengths.view(np.uint64), starts
