"""Resample segments to a regular time grid.

After averaging reports per bucket, a segment has at most one row per grid step (2,880 per day by
default), regardless of its report count. Later stages therefore do not need to slice segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.times import period_index
from wakeline.operators.folds import next_present
from wakeline.operators.segments import (
    FILLED_COLUMNS,
    filter_segments,
    sessionize_tracks,
)
from wakeline.operators.slices import Slices
from wakeline.operators.tracks import as_tracks
from wakeline.operators.windows import build_sliding_windows, step_struct
from wakeline.schemas import GRID_FEATURES, SEGMENT_KEY


def dedup_timestamps(segmented: DataFrame) -> DataFrame:
    """Deduplicate by message timestamp within each segment, keeping the first report."""
    return segmented.filter((F.col("segment_pos") == 0) | (F.col("time_diff") > 0))


def resample_mean(
    segmented: DataFrame,
    step_s: int = limits.GRID_STEP_S,
    columns: Sequence[str] = GRID_FEATURES,
) -> DataFrame:
    """Average ``columns`` per segment and non-empty ``bucket``, the index of an epoch-aligned time step.

    Headings use the arithmetic mean, not the circular mean, so 359 and 1 average to 180.
    """
    bucket = period_index(F.unix_seconds("ts"), step_s).alias("bucket")
    return segmented.groupBy(*SEGMENT_KEY, bucket).agg(
        *(F.avg(name).alias(name) for name in columns)
    )


def interpolate_gaps(
    means: DataFrame,
    limit: int = limits.GRID_FILL_LIMIT,
    columns: Sequence[str] = GRID_FEATURES,
    nullable: Sequence[str] = FILLED_COLUMNS,
) -> DataFrame:
    """Insert missing buckets and linearly interpolate the first ``limit`` nulls of each gap.

    Trailing nulls are forward-filled up to ``limit``; leading nulls stay null. Only the ``nullable``
    columns may be null in ``means``. ``segment_pos`` is the zero-based bucket index within the segment.
    """
    bucket = F.col("bucket")
    window = Window.partitionBy(*SEGMENT_KEY).orderBy(bucket)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Attach the nearest non-null values on both sides to each bucket, then explode it over the gap that follows.
    non_null_at = {
        f"_at_{name}": F.when(F.col(name).isNotNull(), bucket)
        for name in columns
        if name in nullable
    }
    bounds = {
        "_first": F.first(bucket).over(running_window),
        "_next": F.lead(bucket).over(window),
    }
    for name in columns:
        if name in nullable:
            left = [
                F.last(column, ignorenulls=True).over(running_window)
                for column in (f"_at_{name}", name)
            ]
            right = [next_present(column, window) for column in (f"_at_{name}", name)]
        else:
            left, right = [bucket, F.col(name)], [
                bounds["_next"],
                F.lead(name).over(window),
            ]
        bounds |= zip(_endpoint_columns(name), left + right, strict=True)
    bucket_range = F.sequence(bucket, F.coalesce(F.col("_next") - 1, bucket))
    grid = (
        means.withColumns(non_null_at)
        .withColumns(bounds)
        .withColumn("bucket", F.explode_outer(bucket_range))
    )

    def interpolate(name: str) -> Column:
        left_bucket, left, right_bucket, right = map(F.col, _endpoint_columns(name))
        delta = (right - left) * (bucket - left_bucket) / (right_bucket - left_bucket)
        return F.when(
            bucket - left_bucket <= limit, F.coalesce(left + delta, left)
        ).alias(name)

    return grid.select(
        *SEGMENT_KEY,
        bucket,
        *map(interpolate, columns),
        (bucket - F.col("_first")).alias("segment_pos"),
    )


def _endpoint_columns(name: str) -> list[str]:
    return [f"_{prefix}_{name}" for prefix in ("left_at", "left", "right_at", "right")]


def resample_segments(
    cleaned: DataFrame,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = 1,
    step_s: int = limits.GRID_STEP_S,
    limit: int = limits.GRID_FILL_LIMIT,
) -> DataFrame:
    """Resample segments with at least ``min_rows`` reports, interpolating up to ``limit`` steps per gap."""
    segments = sessionize_tracks(as_tracks(cleaned, ahead=min_rows - 1), max_gap)
    filtered = filter_segments(segments, min_rows) if min_rows > 1 else segments.rows()
    grid = interpolate_gaps(resample_mean(dedup_timestamps(filtered), step_s), limit)
    bucket_start = F.timestamp_seconds(F.col("bucket") * step_s).alias("bucket_start")
    return grid.select(*SEGMENT_KEY, bucket_start, *GRID_FEATURES, "segment_pos")


def grid_windows(
    resampled: DataFrame, size: int = limits.GRID_WINDOW_SIZE
) -> DataFrame:
    """Build sliding windows over resampled segments. Unfilled steps are retained to keep the spacing even."""
    segments = Slices.whole(resampled, SEGMENT_KEY, ["bucket_start"], ahead=size - 1)
    return build_sliding_windows(
        segments, step_struct(GRID_FEATURES), size, time="bucket_start"
    )
