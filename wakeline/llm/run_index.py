"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix-array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). Its size scales with the number of runs, which for a
repetitive text is a small fraction of its length. Matching statistics of the text against itself are computed from
right to left with longest-common-extension queries, following Boucher et al., "PHONI" (2021).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from wakeline.llm.arrays import run_start_mask, run_offsets
from wakeline.llm.texts import sliding_uint64

_BLOCK_SIZE = 1 << 16


class Matches(NamedTuple):
    """For each text position, its predecessor in the suffix array and their longest common prefix (LCP) length."""

    positions: np.ndarray
    sources: np.ndarray
    lengths: np.ndarray


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The input must be 9-bit symbols ending in a unique 0 sentinel.

    Tied suffixes are ranked by the first row of their group; a suffix is skipped once its rank is unique.
    """
    size = len(symbols)
    bits = max(size.bit_length(), 18)
    padded = np.concatenate([symbols, np.zeros(3, symbols.dtype)]).astype(np.int64)
    keys = padded[:-3] << 27 | padded[1:-2] << 18 | padded[2:-1] << 9 | padded[3:]
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    suffixes = np.arange(size)
    prefix_length = 4
    while len(rows):
        if 3 * bits < 64:
            keys = np.sort(keys << bits | suffixes)
            keys, suffixes = keys >> bits, keys & ((1 << bits) - 1)
        else:
            order = np.argsort(keys)
            keys = keys.take(order)
            suffixes = suffixes.take(order)
        is_run_start = run_start_mask(keys)
        rank[suffixes] = ranks = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        keys = ranks.take(tied) << bits | rank.take(suffixes + prefix_length)
        prefix_length *= 2
    order = np.empty(size, np.int64)
    order[rank] = np.arange(size)
    return order


@dataclass(frozen=True)
class RunIndex:
    """An r-index storing each BWT run's symbol (byte + 1), length, and first and last suffix-array entries."""

    text: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> Self:
        """Index an array of bytes. The full suffix array is discarded after sampling."""
        symbols = np.append(text.astype(np.uint16) + 1, np.uint16(0))
        suffixes = suffix_array(symbols)
        bwt = symbols.take(suffixes - 1)
        runs = run_offsets(bwt)
        return cls(
            text,
            bwt[runs[:-1]],
            np.diff(runs),
            suffixes[runs[:-1]],
            suffixes[runs[1:] - 1],
        )

    def matching_statistics(self, max_length: int) -> Iterator[Matches]:
        """Yield the matches for all positions in blocks, from right to left. Lengths are capped at ``max_length``.

        Within a run, each step to the left extends the match by one byte. At a run's first row, the match jumps
        to the last sample of the previous run in symbol order, and its length is recomputed.
        """
        size = int(self.lengths.sum())
        by_symbol = np.argsort(self.symbols, kind="stable")
        breaks = (self.first_samples[by_symbol] - 1) % size
        sources = (np.roll(self.last_samples[by_symbol], 1) - 1) % size
        jumps = np.sort(breaks << 32 | sources)
        breaks, sources = jumps >> 32, jumps & 0xFFFFFFFF
        lengths = self._common_lengths(breaks, sources, max_length)
        for end in range(size - 1, 0, -_BLOCK_SIZE):
            start = max(end - _BLOCK_SIZE, 0)
            first, last = np.searchsorted(breaks, [start, end - 1])
            span_lengths = np.diff(
                np.minimum(breaks[first : last + 1], end - 1), prepend=start - 1
            )
            positions = np.arange(start, end)
            jump = np.repeat(np.arange(first, last + 1), span_lengths)
            steps = breaks.take(jump) - positions
            yield Matches(
                positions,
                sources.take(jump) - steps,
                np.minimum(lengths.take(jump) + steps, max_length),
            )

    def first_occurrences(self, length: int, valid_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the first occurrence of each ``length``-byte substring among positions in ``valid_mask``.

        Equal substrings are adjacent in the suffix array, so long enough matches link them to a common root.
        """
        parent = np.arange(len(self.text), dtype=np.int32)
        for matches in self.matching_statistics(length):
            parent[matches.positions] = np.where(
                matches.lengths >= length, matches.sources, matches.positions
            )
        while not np.array_equal(grandparent := parent.take(parent), parent):
            parent = grandparent
        positions = np.flatnonzero(valid_mask)
        earliest = np.full(len(parent), len(parent))
        np.minimum.at(earliest, parent.take(positions), positions)
        is_first = np.zeros(len(parent) + 1, bool)
        is_first[earliest] = True
        return is_first[:-1]

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the LCP length of each suffix pair, capped at ``max_length``, comparing eight bytes at a time."""
        blocks = sliding_uint64(self.text)
        limits = np.minimum(len(self.text) - np.maximum(left, right), max_length)
        lengths = np.zeros(len(left), np.int64)
        pairs = np.arange(len(left))
        offset = 0
        while len(pairs):
            diff_bits = (
                blocks[left.take(pairs) + offset] ^ blocks[right.take(pairs) + offset]
            )
            lengths[pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            offset += 8
            pairs = pairs[(diff_bits == 0) & (limits.take(pairs) > offset)]
        return np.minimum(lengths, limits)
