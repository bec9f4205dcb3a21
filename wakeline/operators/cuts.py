"""Compute range boundaries that split large ordered groups into slices to avoid data skew.

Boundaries are sampled on the full sort key, so they can split even a million reports from one
aircraft in the same second. They only affect load balancing: results are the same for any boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from wakeline.functions.values import constant, encode_constant

# Session config that sets the rows per slice explicitly instead of deriving it from the input size.
SLICE_ROWS_SETTING = "spark.wakeline.sliceRows"

# MAX_SLICES bounds all slice metadata that is collected or broadcast, regardless of input size.
MAX_SLICES = 32_768
MIN_SLICE_ROWS = 20_000
MAX_SLICE_ROWS = 4_000_000

_MIN_TASK_ROWS = 5_000
_SLICES_PER_SLOT = 6
# Small enough for a single task to sort if all sampled keys belong to one group.
_MAX_SAMPLE_ROWS = 4_000_000
_MAX_NAMED_GROUPS = 256
_SAMPLE_PER_SLICE = 64
_SAMPLE_PER_CONTEXT_ROW = 16


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count so that the number of partial aggregates merged on one node does not grow with the input."""
    return df.coalesce(4 * target_parallelism(df.sparkSession))


def target_slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows per slice."""
    configured_rows = spark.conf.get(SLICE_ROWS_SETTING, None)
    default_rows = min(
        max(
            total_rows // (_SLICES_PER_SLOT * target_parallelism(spark)), MIN_SLICE_ROWS
        ),
        MAX_SLICE_ROWS,
    )
    return max(int(configured_rows or default_rows), math.ceil(total_rows / MAX_SLICES))


def task_count(spark: SparkSession, total_rows: int) -> int:
    """Return the number of tasks to use for ``total_rows`` sliced rows."""
    useful_parallelism = min(
        target_parallelism(spark), total_rows // _MIN_TASK_ROWS + 1
    )
    return max(useful_parallelism, min(total_rows // MAX_SLICE_ROWS, MAX_SLICES))


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, or a constant if there are none."""
    return F.xxhash64(*keys or [F.lit(0)])


@dataclass(frozen=True)
class SliceBoundaries:
    """``marks`` holds ascending sort keys, three per boundary: the overlap start, the boundary and the overlap end."""

    keys: Sequence[str]
    key_type: StructType
    marks: Sequence[str] = ()
    group_hashes: Sequence[int] = ()
    leading_keys: Sequence = ()

    def __len__(self) -> int:
        return len(self.marks) // 3

    def in_cut_group(self) -> Column:
        """Check whether a row's group is split. A hash collision only costs an unnecessary search.

        A single key with few values is filtered on those values directly, which allows Parquet predicate pushdown.
        """
        if (
            len(self.keys) == 1
            and len(self.leading_keys) <= _MAX_NAMED_GROUPS
            and None not in self.leading_keys
        ):
            return F.col(self.keys[0]).isNotNull() & F.col(self.keys[0]).isin(
                *self.leading_keys
            )
        return group_hash(self.keys).isin(*self.group_hashes)

    def place(
        self, df: DataFrame, slice_col: str, all_slices_col: str | None = None
    ) -> DataFrame:
        """Add each row's slice ID as ``slice_col``: 0 in unsplit groups, otherwise increasing with the sort order.

        The optional array column ``all_slices_col`` holds that ID plus, for rows in an overlap, the adjacent slice's.
        """
        # Passing the sort key through a lambda builds it once per row, not once per step of the search.
        n_marks = F.transform(
            F.array(F.struct(*self.key_type.names)), self._marks_passed
        )[0]
        # On a local relation, Spark would run the search during planning, before constant-folding the parsed
        # marks. Sorting by a constant prevents that, and the optimizer removes the sort later.
        rows = df.sortWithinPartitions(F.lit(True))
        rows = rows.withColumn(
            "_passed", F.when(self.in_cut_group(), n_marks) if self.keys else n_marks
        )
        first_slice, slice_id, last_slice = (
            F.zeroifnull(((F.col("_passed") + offset) / 3).cast("int"))
            for offset in range(3)
        )
        columns = {slice_col: slice_id} | (
            {all_slices_col: F.sequence(first_slice, last_slice)}
            if all_slices_col
            else {}
        )
        return rows.withColumns(columns).drop("_passed")

    def _marks_passed(self, key: Column) -> Column:
        """Count the marks less than or equal to ``key`` using binary search."""
        marks = constant(f"[{','.join(self.marks)}]", ArrayType(self.key_type))
        strides = [2**bit for bit in reversed(range(len(self.marks).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            next_index = index.bitwiseOR(stride)
            return F.when(
                F.try_element_at(marks, next_index) <= key, next_index
            ).otherwise(index)

        return F.aggregate(constant(str(strides), "array<int>"), F.lit(0), advance)


def empty_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SliceBoundaries:
    """Return empty boundaries, which leave every group unsplit."""
    return SliceBoundaries(
        keys,
        StructType(
            [StructField(name, df.schema[name].dataType) for name in (*keys, *order)]
        ),
    )


def find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    total_rows: int,
    behind: int = 0,
    ahead: int = 0,
) -> SliceBoundaries:
    """Find boundaries for the ``keys`` groups that exceed the slice size. Without keys, the table is one group.

    The overlap extends ``behind`` sampled rows before each boundary and ``ahead`` sampled rows after it.
    The sample is a subset of the input, so the overlap is guaranteed to contain at least that many rows.
    """
    unsplit = empty_boundaries(df, keys, order)
    target_rows = target_slice_rows(df.sparkSession, total_rows)
    if total_rows <= 2 * target_rows:
        return unsplit

    context_rows = behind + ahead
    step = max(
        min(
            max(_SAMPLE_PER_SLICE, _SAMPLE_PER_CONTEXT_ROW * context_rows), target_rows
        ),
        context_rows,
    )
    fraction = min(1.0, step / target_rows, _MAX_SAMPLE_ROWS / total_rows)
    sample = df.select(*unsplit.key_type.names).sample(fraction, seed=0)

    # Window functions stream through each group's sample, so no row ever holds more than one boundary.
    window_spec = Window.partitionBy("_hash", *keys).orderBy(*order)
    key = F.struct(*sample.columns)
    marks = F.array(
        *(encode_constant(mark) for mark in (F.col("_from"), key, F.col("_to")))
    )
    candidates = (
        sample.withColumn("_hash", group_hash(keys)).repartition("_hash").distinct()
    )
    candidates = candidates.withColumns(
        {
            "_place": F.row_number().over(window_spec) - 1,
            "_from": F.lag(key, behind).over(window_spec),
            "_to": F.lead(key, ahead).over(window_spec),
            "_rest": F.lead(F.lit(True), max(ahead, step // 2)).over(window_spec),
        }
    )
    boundaries = candidates.filter(
        F.col("_rest") & (F.col("_place") > 0) & (F.col("_place") % step == 0)
    )
    leading_key = F.col(keys[0]) if keys else F.lit(None)
    rows = (
        boundaries.orderBy(*sample.columns)
        .select("_hash", marks.alias("marks"), leading_key)
        .take(2 * MAX_SLICES)
    )
    return replace(
        unsplit,
        marks=[mark for row in rows for mark in row.marks],
        group_hashes=sorted({row[0] for row in rows}),
        leading_keys=list({row[2] for row in rows}),
    )
