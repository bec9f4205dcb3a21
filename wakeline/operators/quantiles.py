"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` collects all distinct values of a group in one task. Here, a first pass builds
a log-scale histogram to find the buckets that contain the target ranks. A second pass ranks only
the distinct values in those few buckets, splitting large buckets into slices.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.values import is_one_of
from wakeline.operators.cuts import target_slice_rows
from wakeline.operators.folds import running_sum
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.slices import Slices
from wakeline.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Buckets have a relative width of 0.5%. The logarithm of a double lies between -745 and 710, so a group
# has fewer than 600,000 buckets regardless of its size.
_BUCKETS_PER_LOG_UNIT = 200
_LOG_OFFSET = 746

_MOMENTS = ("n", "mean", "std", "min_value", "max_value")


def summarize(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group statistics of the finite numbers in column ``value``. Group columns must not be null.

    Returns the group columns, ``n``, ``mean``, the sample ``std``, ``min_value``, ``max_value`` and one
    column per entry of ``quantiles``, linearly interpolated at position ``p * (n - 1)``.
    """
    value = F.col("value").cast("double")
    bucket_key = [*group_cols, "bucket"]
    bucketed = df.filter(F.abs(value) < float("inf")).select(
        *group_cols, _bucket(value), value.alias("value")
    )
    targets = materialize(
        _find_target_buckets(bucketed, group_cols, quantiles.values())
    )
    target_stats = targets.agg(
        F.count("*"), F.max("size"), F.max("n"), F.collect_set("bucket")
    )
    n_targets, max_bucket_size, max_group_size, bucket_ids = target_stats.first()

    # Pre-filtering on the bucket ID is much cheaper than the join and leaves few rows to join.
    candidates = bucketed.filter(is_one_of("bucket", bucket_ids))
    candidates = (
        candidates.join(broadcast_if_small(targets, n_targets), bucket_key, "left_semi")
        .groupBy(*bucket_key, "value")
        .count()
    )
    if n_targets and max_bucket_size > target_slice_rows(
        df.sparkSession, max_group_size
    ):
        slices = Slices.of(materialize(candidates), bucket_key, ["value"])
    else:
        slices = Slices.whole(candidates, bucket_key, ["value"])
    ranked = slices.accumulate({"so_far": running_sum(F.col("count"))}).rows()
    cumulative_count = F.col("before") + F.col("so_far")
    return (
        ranked.join(broadcast_if_small(targets, n_targets), bucket_key)
        .groupBy(*group_cols)
        .agg(
            *(F.max(name).alias(name) for name in _MOMENTS),
            *(
                interpolate(_place(p), cumulative_count).alias(name)
                for name, p in quantiles.items()
            ),
        )
    )


def interpolate(position: Column, cumulative_count: Column) -> Column:
    """Return an aggregate that interpolates ``value`` at ``position`` using its inclusive ``cumulative_count``."""

    def value_at(rank: Column) -> Column:
        return F.min(F.when(rank < cumulative_count, F.col("value")))

    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))


def _place(p: float) -> Column:
    return (F.col("n") - 1) * float(p)


def _bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is monotonically non-decreasing in ``value``."""
    log_scaled = (
        F.signum(value) * (F.log(F.abs(value)) + _LOG_OFFSET) * _BUCKETS_PER_LOG_UNIT
    )
    return F.coalesce(F.floor(log_scaled), F.lit(0)).alias("bucket")


def _find_target_buckets(
    bucketed: DataFrame, group_cols: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Return the buckets containing a target rank, with the row count ``before`` each and its group's statistics.

    ``size`` is an upper bound on the number of distinct values in a bucket.
    """
    buckets = bucketed.groupBy(*group_cols, "bucket").agg(
        F.count("*").alias("count"),
        F.avg("value").alias("centre"),
        F.var_pop("value").alias("spread"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("bucket")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.col("count")
    buckets = buckets.withColumns(
        {
            "before": F.sum(count).over(cumulative_window) - count,
            "n": F.sum(count).over(group_window),
            "mean": F.sum(count * F.col("centre")).over(group_window)
            / F.sum(count).over(group_window),
            "min_value": F.min("low").over(group_window),
            "max_value": F.max("high").over(group_window),
        }
    )
    sum_of_squares = F.sum(
        count * (F.col("spread") + (F.col("centre") - F.col("mean")) ** 2)
    ).over(group_window)
    buckets = buckets.withColumn(
        "std", F.sqrt(F.try_divide(sum_of_squares, F.col("n") - 1))
    )
    has_target_rank = F.exists(
        F.array(*map(_place, probabilities)),
        lambda position: (F.ceil(position) >= F.col("before"))
        & (F.floor(position) < F.col("before") + count),
    )
    size = F.when(F.col("low") == F.col("high"), 1).otherwise(count).alias("size")
    return buckets.filter(has_target_rank).select(
        *group_cols, "bucket", size, "before", *_MOMENTS
    )
