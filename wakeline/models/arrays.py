"""NumPy helpers for Spark tasks: convert array columns to matrices and sum vectors across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.cuts import limit_partitions


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equally shaped, possibly nested lists to an ndarray. Nulls become NaN."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    shape = [len(values)]
    while pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        shape.append(len(values[0]))
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols,
        matrix.astype(np.float64).ravel(),
    )


def compute_row_scores(
    score_fn: Callable[[np.ndarray], np.ndarray], array_col: Column
) -> Column:
    """Apply ``score_fn`` to an array column in batches, returning one score per row."""

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(score_fn(to_numpy(batch)), pa.float64())

    return F.arrow_udf(score_batch, "double")(array_col)


def compute_row_vectors(
    transform_fn: Callable[[np.ndarray], np.ndarray], array_col: Column
) -> Column:
    """Like ``compute_row_scores``, but return one vector per row."""

    def transform_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(transform_fn(to_numpy(batch)))

    return F.arrow_udf(transform_batch, "array<double>")(array_col)


def sum_vectors(vectors: DataFrame) -> np.ndarray:
    """Return the element-wise sum of column ``vector``, or an empty array if there are no rows."""
    sums = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    return sums.toArrow().sort_by("pos")["total"].to_numpy()


def sum_statistic(
    df: DataFrame, statistic: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``statistic(*columns)``, an array of a fixed ``shape``, over all record batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += statistic(*map(to_numpy, batch.columns))
        yield pa.record_batch({"vector": to_list_array(total.reshape(1, -1))})

    total = sum_vectors(
        limit_partitions(df).mapInArrow(sum_partition, "vector array<double>")
    )
    return total.reshape(shape) if total.size else np.zeros(shape)
