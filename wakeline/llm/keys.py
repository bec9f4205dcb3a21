"""Helpers for hashed keys: detect and look up frequent (skewed) keys, and keep each key's rows in one batch."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import run_start_mask

# Fraction of rows sampled to detect frequent keys. These keys affect only execution, never the result.
SKEW_SAMPLE = 1 / 32
MAX_FREQUENT_KEYS = 500_000
_MIN_SAMPLED_COUNT = 4


def find_frequent_keys(sample_df: DataFrame, key: str) -> np.ndarray:
    """Return up to ``MAX_FREQUENT_KEYS`` frequent values of an integer column in a sample, most frequent first."""
    counts_df = (
        sample_df.groupBy(key).count().filter(F.col("count") >= _MIN_SAMPLED_COUNT)
    )
    return (
        counts_df.orderBy(F.desc("count"), key)
        .limit(MAX_FREQUENT_KEYS)
        .toArrow()[key]
        .to_numpy()
    )


class HashIndex:
    """Lookup index for hashed keys. A prefilter on the low bits rejects most misses with one table lookup."""

    _MASK = (1 << 22) - 1

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._maybe = np.zeros(self._MASK + 1, bool)
        self._maybe[keys & self._MASK] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their indices in the original ``keys``."""
        candidate_idx = np.flatnonzero(self._maybe.take(hashes & self._MASK))
        sorted_idx = np.searchsorted(self._keys, hashes[candidate_idx])
        is_match = self._keys.take(sorted_idx, mode="clip") == hashes[candidate_idx]
        return candidate_idx[is_match], self._order[sorted_idx[is_match]]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches. Groups must be of bounded size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        is_group_start = run_start_mask(*(batch[key].to_numpy() for key in keys))
        is_group_start[0] = bool(buffered) and any(
            buffered[-1][key][-1] != batch[key][0] for key in keys
        )
        if is_group_start.any():
            last_group_start = np.flatnonzero(is_group_start)[-1]
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)
