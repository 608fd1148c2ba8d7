"""A run-length compressed Burrows-Wheeler transform with sampled run ends (Gagie, Navarro and Prezza, JACM 2020).

The index stores a symbol, a length and two suffix-array samples per BWT run, and repetitive text has few runs. This is
enough to compute the matching statistics of the text against itself, excluding self-matches. Within a run, adjacent
suffixes are preceded by the same byte, so their longest common prefix (LCP) is one byte shorter than that of the
suffixes starting one position earlier. Only LCPs at run boundaries need direct comparison; the rest are derived by
scanning the text from sample to sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets, is_run_start

TERMINATOR = 256
_COMPARISON_BATCH_SIZE = 1 << 18


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes by prefix doubling, packing as many ranks into a 64-bit sort key as fit beside the position."""
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    rank = symbols.astype(np.uint64) + 1
    prefix_length = 1
    while True:
        rank_bits = int(rank.max(initial=1)).bit_length()
        ranks_per_key = max((64 - position_bits) // rank_bits, 2)
        keys = rank.copy()
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(size - shift, 0)] |= rank[shift:]
        if ranks_per_key * rank_bits + position_bits <= 64:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & ((1 << position_bits) - 1)).view(np.int64)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_key = is_run_start(keys)
        if is_new_key.all():
            return order
        rank[order] = np.cumsum(is_new_key, dtype=np.uint64)
        prefix_length *= ranks_per_key


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length BWT index over byte strings. Each has a unique terminator, so matches never span strings."""

    text: np.ndarray
    offsets: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, strings: list[bytes]) -> RunLengthIndex:
        offsets = lengths_to_offsets([len(string) + 1 for string in strings])
        text = np.frombuffer(
            b"".join(string + b"\0" for string in strings), np.uint8
        ).astype(np.int32)
        text[offsets[1:] - 1] = TERMINATOR + np.arange(len(strings))
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        run_starts = np.flatnonzero(is_run_start(bwt))
        lengths = np.diff(run_starts, append=len(text))
        return cls(
            text,
            offsets,
            bwt[run_starts],
            lengths,
            suffixes[run_starts],
            suffixes[run_starts + lengths - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest substring starting at each position that also occurs elsewhere."""
        boundary_lcp = self._common_lengths(
            self.last_samples[:-1], self.first_samples[1:]
        )
        prev_lcp = self._stream(self.first_samples[1:], boundary_lcp)
        next_lcp = self._stream(self.last_samples[:-1], boundary_lcp)
        return np.maximum(prev_lcp, next_lcp)

    def _stream(self, samples: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Propagate sampled match lengths to every position using a running maximum of the match end offsets."""
        positions = np.arange(len(self.text))
        match_ends = positions.copy()
        match_ends[samples] += lengths
        return np.maximum.accumulate(match_ends) - positions

    def _common_lengths(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Return LCP lengths for pairs of distinct suffixes. Most mismatch early, so strides start small and grow."""
        lengths = np.zeros(len(left_starts), np.int64)
        active, stride = np.arange(len(left_starts)), 1
        while len(active):
            offsets = lengths[active] + np.arange(stride)[:, None]
            left, right = (
                self.text.take(starts[active] + offsets, mode="clip")
                for starts in (left_starts, right_starts)
            )
            matched = np.logical_and.accumulate(left == right).sum(axis=0)
            lengths[active] += matched
            active = active[matched == stride]
            stride = min(
                2 * stride, max(_COMPARISON_BATCH_SIZE // max(len(active), 1), 1)
            )
        return lengths
