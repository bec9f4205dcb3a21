"""Exact-size random sampling. A seeded hash makes the result independent of input partitioning and order."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.schemas import REPORT_ID

_HASH_RANGE = 2**64
# Once rejected values outnumber those still needed by this factor, the batch size grows beyond the number needed.
_MAX_DRAW_ROUNDS = 16


class SampleResult(NamedTuple):
    """Usable and unusable sampled values, each in sampling order."""

    usable: list
    unusable: list


def sampling_hash(key: Sequence[str], seed: int) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of the key columns and seed."""
    return F.xxhash64(F.lit(seed), *key)


def sample_rows(
    df: DataFrame, size: int, key: Sequence[str] = REPORT_ID, seed: int = limits.SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer. ``key`` must be unique."""
    row_hash = sampling_hash(key, seed)
    # Without a pre-filter, every task would send ``size`` rows to the single task that applies the final limit.
    # The filter keeps 2 * size + 200 rows on average; the probability of keeping too few is below 1e-40.
    expected_rows = 2 * size + 200
    total_rows = df.count()
    if expected_rows < total_rows:
        df = df.filter(
            row_hash < _HASH_RANGE * expected_rows // total_rows - _HASH_RANGE // 2
        )
    return df.orderBy(row_hash, *key).limit(size)


def sample_groups(
    df: DataFrame, key: str, size: int, seed: int = limits.SEED
) -> DataFrame:
    """Return all rows for ``size`` distinct ``key`` values, sampled uniformly regardless of group size."""
    sampled_keys = (
        df.select(key).distinct().orderBy(sampling_hash([key], seed), key).take(size)
    )
    return df.filter(F.col(key).isin([row[key] for row in sampled_keys]))


def sample_usable_values(
    values: DataFrame,
    size: int,
    find_usable: Callable[[list], Collection],
    seed: int = limits.SEED,
) -> SampleResult:
    """Sample from a column of distinct values until ``size`` are usable or the input is exhausted.

    ``find_usable`` is called on small batches of candidates, so it can do expensive work such as opening files.
    """
    (key,), result = values.columns, SampleResult([], [])
    ordered = values.orderBy(sampling_hash([key], seed), key)
    while needed := size - len(result.usable):
        offset, limit = len(result.usable) + len(result.unusable), max(
            needed, len(result.unusable) // _MAX_DRAW_ROUNDS
        )
        if not (
            candidates := [value for (value,) in ordered.offset(offset).take(limit)]
        ):
            break
        usable = set(find_usable(candidates))
        for value in candidates:
            if len(result.usable) < size:
                (result.usable if value in usable else result.unusable).append(value)
    return result


def sample_files(
    reports: DataFrame, size: int = 10, seed: int = limits.SEED
) -> DataFrame:
    """Return all reports from ``size`` sampled poll files."""
    return sample_groups(reports, "batch_id", size, seed)


def sample_aircraft(
    reports: DataFrame, size: int = 10, seed: int = limits.SEED
) -> DataFrame:
    """Return the full tracks of ``size`` sampled aircraft."""
    return sample_groups(reports, "icao24", size, seed)
