"""Arrow text columns as contiguous UTF-8 byte arrays, so that tasks can vectorise instead of looping over words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wakeline.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets

_LONG_WORD_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")
ALPHANUMERIC = byte_lookup_table(
    value for value in range(256) if value >= 128 or chr(value).isalnum()
)


def chunk_bounds(
    column: pa.Array, max_bytes: int = 1 << 18, max_rows: int = 512
) -> Iterator[slice]:
    """Yield consecutive row slices sized to fit the CPU cache. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end
    # Workers are reused, so their allocators would otherwise retain the peak memory of every operator they have run.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks based on the byte size of ``column``."""
    for batch in batches:
        for rows in chunk_bounds(batch[column], **limits):
            yield batch[rows]


@dataclass(frozen=True)
class Words:
    """Byte ranges and 64-bit hashes of words; ``offsets`` delimits the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a string or binary column. Nulls are treated as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def lowered(cls, column: pa.Array) -> Self:
        """Create lowercased texts from a column of valid UTF-8 strings."""
        return cls.of(pc.utf8_lower(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def padded(self) -> Self:
        """Return a copy with a leading and trailing space added to each text."""
        data = np.insert(self.data, np.repeat(self.offsets, 2)[1:-1], ord(" "))
        return type(self)(data, self.offsets + 2 * np.arange(len(self.offsets)))

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Unicode code points and each text's offset into them. Texts must be valid UTF-8."""
        lengths = pc.utf8_length(self.to_arrow().view(pa.string())).to_numpy()
        return np.frombuffer(
            str(self.data, "utf-8").encode("utf-32-le"), np.uint32
        ), lengths_to_offsets(lengths)

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        """Tokenise each text into maximal runs of the bytes selected by the ``word_bytes`` lookup table."""
        in_word = np.concatenate([[False], word_bytes.take(self.data), [False]])
        continues_word = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        return Words(
            starts,
            ends,
            _hash_ranges(self.data, starts, ends),
            np.searchsorted(starts, self.offsets),
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position, including the end, as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = mix64(
            hashes[active]
            + (
                blocks[starts[active] + offset]
                & _BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        active = active[remaining > 8]
    for word_idx in active:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : ends[word_idx]]
        )
    return hashes
