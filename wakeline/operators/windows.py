"""Sliding windows over consecutive steps of a segment, used as input to sequence models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.segments import (
    FILLED_COLUMNS,
    in_long_segment,
    sessionize_tracks,
    with_step_deltas,
)
from wakeline.operators.slices import Slices
from wakeline.operators.tracks import as_tracks
from wakeline.schemas import SEGMENT_KEY, STEP_FEATURES, WINDOW_KEY

FILLED_FEATURES = tuple(name for name in FILLED_COLUMNS if name in STEP_FEATURES)


@dataclass(frozen=True)
class WindowConfig:
    """Settings for splitting tracks into segments and windows."""

    max_gap: int = limits.MAX_GAP_S
    min_rows: int = limits.MIN_SEGMENT_ROWS
    size: int = limits.WINDOW_SIZE

    def __post_init__(self) -> None:
        if self.max_gap < 0 or self.min_rows < 1 or self.size < 1:
            raise ValueError(
                f"The gap must not be negative and the lengths must be positive: {self}"
            )


def step_struct(features: Sequence[str] = STEP_FEATURES) -> Column:
    """Build the struct for one window step, casting each feature to double."""
    return F.struct(*(F.col(name).cast("double").alias(name) for name in features))


def build_sliding_windows(
    segments: Slices,
    step: Column,
    size: int,
    min_rows: int = 1,
    time: str = "ts",
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per window of ``size`` rows (stride 1) in segments with at least ``min_rows`` rows.

    ``totals`` are aggregates to compute over each window's rows. The step arrays replicate each row
    ``size`` times, so they are built after the last shuffle.
    """
    segments = segments.with_columns({"_step": step})
    window_spec = segments.neighbours(ahead=size - 1)
    is_complete = segments.lead("segment_pos", size - 1) >= size - 1
    if min_rows > size:
        is_complete &= in_long_segment(segments, min_rows)
    columns = {
        "window_idx": F.col("segment_pos"),
        "window_start": F.col(time),
        "window_end": segments.lead(time, size - 1),
        "steps": F.array(
            "_step", *(segments.lead("_step", offset) for offset in range(1, size))
        ),
        **{
            name: agg_expr.over(window_spec)
            for name, agg_expr in (totals or {}).items()
        },
    }
    windows = (
        segments.with_columns({**columns, "_complete": is_complete})
        .rows()
        .filter("_complete")
    )
    return windows.select(*dict.fromkeys([*segments.keys, *SEGMENT_KEY, *columns]))


def build_windows(
    reports: DataFrame,
    rules: WindowConfig = WindowConfig(),
    bucket: str | None = None,
    totals: Mapping[str, Column] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Clean and sessionize reports, fill missing values, add deltas, and build ``schemas.WINDOW`` rows.

    See ``Slices.of`` for ``bucket`` and ``n_rows``, and ``build_sliding_windows`` for ``totals``.
    """
    lookahead = max(rules.size, rules.min_rows) - 1
    tracks = as_tracks(
        clean_reports(reports), behind=2, ahead=lookahead, bucket=bucket, n_rows=n_rows
    )
    segments = sessionize_tracks(tracks, rules.max_gap, fill=FILLED_FEATURES)
    return build_sliding_windows(
        with_step_deltas(segments),
        step_struct(),
        rules.size,
        rules.min_rows,
        totals=totals,
    )


def flatten_windows(windows: DataFrame) -> DataFrame:
    """Explode windows into one row per 0-based ``step``, with the step's fields as columns."""
    other_cols = [name for name in windows.columns if name != "steps"]
    return windows.select(
        *other_cols, F.posexplode("steps").alias("step", "fields")
    ).select(*other_cols, "step", "fields.*")


def window_steps(windows: DataFrame) -> DataFrame:
    """Return one row per window step, keeping only the window key, time bounds, step index and features."""
    return flatten_windows(windows).select(
        *WINDOW_KEY, "step", "window_start", "window_end", *STEP_FEATURES
    )


def step_mean(feature: str) -> Column:
    """Return the mean of a feature over a window's steps, ignoring nulls."""
    non_null_values = F.array_compact(F.col("steps")[feature])
    total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.size(non_null_values)).alias(f"mean_{feature}")
