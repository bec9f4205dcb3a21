"""NumPy helpers for hashing and for ragged arrays stored as flat values and row offsets."""

import numpy as np
import pyarrow as pa

# SplitMix64 increment and multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal elements."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
