"""Exact global row numbering and top-N selection without a single-partition sort."""

import bisect
import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.values import constant, encode_constant
from wakeline.operators.cuts import find_slice_boundaries


def sort_and_number(
    df: DataFrame, order: Sequence[str], index_col: str, total_rows: int | None = None
) -> DataFrame:
    """Sort by the unique key ``order`` and add a contiguous, 0-based row index as ``index_col``.

    Each slice becomes one partition, so writing the result gives sorted files with non-overlapping
    key ranges and names that follow the sort order. Only the key columns are read more than once.
    """
    sliced, offsets = _assign_slices(df, order, total_rows)
    offset = F.get(constant(json.dumps(offsets), "array<bigint>"), "_slice")
    row_number = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return (
        sliced.repartitionById(len(offsets), "_slice")
        .withColumn(index_col, offset + row_number - 1)
        .drop("_slice")
    )


def is_in_first_n(
    df: DataFrame, order: Sequence[str], n: int, total_rows: int | None = None
) -> Column:
    """Build a filter predicate that matches the first ``n`` rows by the unique key ``order``.

    Only the slice containing the boundary is sorted.
    """
    keys = df.select(*order)
    key = F.struct(*order)
    sliced, offsets = _assign_slices(keys, order, total_rows)
    boundary_slice = bisect.bisect_right(offsets, n) - 1
    index = (
        offsets[boundary_slice]
        + F.row_number().over(Window.partitionBy("_slice").orderBy(*order)).cast("long")
        - 1
    )
    indexed = sliced.filter(F.col("_slice") == boundary_slice).withColumn(
        "_place", index
    )
    boundary = (
        indexed.filter(F.col("_place") == n).select(encode_constant(key)).collect()
    )
    if not boundary:
        return F.lit(True)
    upper_bound = constant(boundary[0][0], keys.schema)
    # Single-column predicates are pushed down to the Parquet scan; struct comparisons are not.
    return (
        F.col(order[0]) < upper_bound[order[0]]
        if len(order) == 1
        else key < upper_bound
    )


def _assign_slices(
    df: DataFrame, order: Sequence[str], total_rows: int | None
) -> tuple[DataFrame, list[int]]:
    """Return the rows tagged with their ``_slice`` in the global order, and each slice's starting row offset."""
    boundaries = find_slice_boundaries(
        df, (), order, df.count() if total_rows is None else total_rows
    )
    sliced = boundaries.place(df, "_slice")
    sizes = dict(sliced.groupBy("_slice").count().collect()) if boundaries else {}
    return sliced, list(
        itertools.accumulate(
            (sizes.get(index, 0) for index in range(len(boundaries))), initial=0
        )
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies the limit before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def top_rows(df: DataFrame, order: Sequence[str], n: int, index_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 0-based row index as ``index_col``."""
    entry = F.struct(F.struct(*order).alias("key"), F.struct(*df.columns).alias("row"))
    ranking = (
        df.orderBy(*order)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("ranking"))
    )
    return ranking.select(F.posexplode("ranking.row").alias(index_col, "row")).select(
        index_col, "row.*"
    )
