"""Parity bitmaps for set similarity filtering, based on Sandes, Teodoro and Melo, "Bitmap Filter" (2020).

Each set element flips one bit. Shared elements flip the same bits in both sets, so the Hamming distance between
two bitmaps is a lower bound on the size of the sets' symmetric difference. This prunes most dissimilar pairs
with no false negatives, using two to four bits per element.
"""

from collections.abc import Sequence

import numpy as np

_WORD_BITS = 64
_MIN_BITS_PER_ELEMENT = 2


def parity_bitmap(keys: np.ndarray) -> bytes:
    """Build the parity bitmap for a set of hashed keys. Its width is a power of two."""
    width = max(1 << (_MIN_BITS_PER_ELEMENT * len(keys)).bit_length(), _WORD_BITS)
    return np.packbits(
        np.bincount(keys.view(np.int64) & (width - 1), minlength=width) & 1
    ).tobytes()


class BitmapFilter:
    """Finds candidate sets whose Jaccard similarity to a query set may be at least ``percent`` per cent."""

    def __init__(self, bitmaps: Sequence[bytes], sizes: np.ndarray, percent: int):
        self._percent, self._by_width = percent, []
        widths = np.array([len(bitmap) for bitmap in bitmaps])
        for width in np.unique(widths):
            indices = np.flatnonzero(widths == width)
            indices = indices[np.argsort(sizes[indices], kind="stable")]
            words = np.stack(
                [np.frombuffer(bitmaps[i], np.uint64) for i in indices], axis=1
            )
            self._by_width.append((indices, sizes[indices], words))

    def candidates(self, bitmap: bytes, size: int) -> np.ndarray:
        """Return the indices of the sets that pass both the size filter and the bitmap filter."""
        query = np.frombuffer(bitmap, np.uint64)[:, None]
        percent = self._percent
        matches = [np.zeros(0, np.int64)]
        for indices, sizes, words in self._by_width:
            start, end = np.searchsorted(
                sizes, [-(-size * percent // 100), size * 100 // percent + 1]
            )
            if start < end:
                n_words = min(len(query), len(words))
                diff_bits = _fold_bitmaps(words[:, start:end], n_words) ^ _fold_bitmaps(
                    query, n_words
                )
                max_distance = (
                    (size + sizes[start:end]) * (100 - percent) // (100 + percent)
                )
                matches.append(
                    indices[start:end][
                        np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32)
                        <= max_distance
                    ]
                )
        return np.concatenate(matches)


def _fold_bitmaps(words: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold bitmaps, stored one per column, down to ``n_words`` words each."""
    if len(words) == n_words:
        return words
    return np.bitwise_xor.reduce(words.reshape(-1, n_words, words.shape[1]))
