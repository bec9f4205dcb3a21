"""Exact search for items shorter than a passage, where surrounding words would dilute the cosine similarity.

A text missing at most ``k`` of an item's words must contain one of its ``k + 1`` rarest words. Around each such hit,
a bit-parallel longest common subsequence (LCS) is computed, vectorised across positions with one bit per item word.
"""

from collections.abc import Iterator

import numpy as np

from wakeline.llm.latent import STRIDE, Passages

GROUP_ITEMS = 32
_TILE_POSITIONS = 1 << 14


class ShortItems:
    """A matcher for up to ``GROUP_ITEMS`` items of under 32 terms, each with a minimum LCS length for a match."""

    def __init__(
        self, items: list[list[int]], min_lcs_lengths: list[int], idf: np.ndarray
    ):
        self.terms = np.unique(np.concatenate([[0], *items]))
        self.n_terms = len(idf)
        self.needs = np.array(min_lcs_lengths)
        self.reach = max(map(len, items)) * 3 // 2
        self.word_bits = np.zeros((len(items), len(self.terms)), np.uint32)
        self.item_bits = np.zeros(len(self.terms), "<u4")
        for item_idx, (terms, min_lcs) in enumerate(
            zip(items, min_lcs_lengths, strict=True)
        ):
            local_ids = np.searchsorted(self.terms, terms)
            np.bitwise_or.at(
                self.word_bits[item_idx],
                local_ids,
                1 << np.arange(len(terms), dtype=np.uint32),
            )
            self.item_bits[local_ids[np.argsort(idf[terms])[min_lcs - 1 :]]] |= (
                1 << item_idx
            )

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (passage, item) pairs, at least one for each match spanning up to 1.5 times the item's length."""
        local_ids = np.zeros(self.n_terms, np.uint16)
        local_ids[self.terms] = np.arange(len(self.terms))
        strides = local_ids.take(passages.strides)
        first_strides = passages.first_strides()
        hits = np.bitwise_or.reduce(self.item_bits.take(strides.T), axis=0)
        hit_positions = np.flatnonzero(
            np.unpackbits(hits.view(np.uint8), bitorder="little").view(bool)
        )
        padded = np.pad(strides.ravel(), self.reach)
        for tile_start in range(0, len(hit_positions), _TILE_POSITIONS):
            stride_ids, item_ids = np.divmod(
                hit_positions[tile_start : tile_start + _TILE_POSITIONS], GROUP_ITEMS
            )
            starts = stride_ids * STRIDE
            row_offsets = item_ids * len(self.terms)
            unmatched = ~np.zeros(len(item_ids), np.uint32)
            for step in range(STRIDE + 2 * self.reach):
                matches = unmatched & self.word_bits.take(
                    row_offsets + padded[step:].take(starts)
                )
                unmatched = (unmatched + matches) | (unmatched - matches)
            is_candidate = np.bitwise_count(~unmatched) >= self.needs[item_ids]
            passage_ids = (
                np.searchsorted(first_strides, stride_ids[is_candidate], "right") - 1
            )
            yield from zip(
                passage_ids.tolist(), item_ids[is_candidate].tolist(), strict=True
            )
