"""Cleaning, segmentation, resampling and windowing queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import segments
from wakeline.operators.windows import step_mean, window_steps
from wakeline.plans import preprocess
from wakeline.queries import inputs
from wakeline.schemas import WINDOW_KEY
from wakeline.sources import files
from wakeline.sources.window_table import WindowTable
from wakeline.workspace import new_temp_path

_FIRST_OF_APRIL = datetime(2026, 4, 1, tzinfo=UTC)


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reports with plausible speed and altitude, clamp their vertical rate, and write the result."""
    return preprocess.clean_stage(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "cleaned")
    )


def segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports from segments that meet the minimum length, with missing values filled and step deltas added."""
    segmented_reports = preprocess.segment_stage(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "segmented")
    )
    return segmented_reports.drop("snapshot_time")


def resample_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each segment to 30-second intervals, interpolate short gaps, and write the result."""
    return preprocess.resample_stage(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "resampled")
    )


def build_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten-report sliding windows and return their steps."""
    stored_windows = preprocess.build_windows(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "windows")
    )
    return window_steps(stored_windows)


def refresh_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's windows, refresh them with the pending report files, and summarise each window."""
    lake_path = inputs.path(data_dir, "reports")
    output_path = new_temp_path(spark, "windows")
    preprocess.build_windows(spark, lake_path, output_path)
    stored_windows = preprocess.refresh_windows(
        spark, lake_path, inputs.path(data_dir, "new_reports"), output_path
    )
    mean_cols = step_mean("alt"), step_mean("velocity")
    return stored_windows.select(
        *WINDOW_KEY, "window_start", "window_end", *mean_cols, "new_steps"
    )


def compact_windows(
    spark: SparkSession, data_dir: str, second_from: datetime = _FIRST_OF_APRIL
) -> DataFrame:
    """Write the lake's windows, refresh them with two batches of pending reports, compact, and return the steps."""
    lake_path = inputs.path(data_dir, "reports")
    pending_reports = inputs.new_reports(spark, data_dir)
    late_path, windows_path, output_path = (
        new_temp_path(spark, name) for name in ("late", "windows", "compacted")
    )
    preprocess.build_windows(spark, lake_path, windows_path)
    in_first_batch = F.col("snapshot_time") < int(second_from.timestamp())
    for batch_name, batch_filter in (
        ("first", in_first_batch),
        ("second", ~in_first_batch),
    ):
        pending_reports.filter(batch_filter).write.parquet(
            files.join(late_path, batch_name)
        )
        stored_windows = preprocess.refresh_windows(
            spark, lake_path, late_path, windows_path
        )
    if WindowTable(spark, windows_path).rules():
        stored_windows = preprocess.compact_windows(spark, windows_path, output_path)
    return window_steps(stored_windows)


def resampled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write windows of 30 evenly spaced steps and summarise each one."""
    stored_windows = preprocess.build_grid_windows(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "windows")
    )
    empty_steps = F.size(F.filter("steps.alt", F.isnull)).alias("empty_steps")
    return stored_windows.select(
        *WINDOW_KEY,
        "window_start",
        empty_steps,
        step_mean("alt"),
        step_mean("velocity")
    )


def trainable_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that are long enough for training, with their window counts."""
    return segments.trainable_segments(inputs.cleaned(spark, data_dir))


def segment_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, distance, climb, descent and speed of each usable segment."""
    return segments.segment_summaries(inputs.cleaned(spark, data_dir))


def preprocess_yield_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of reports dropped by each preprocessing rule and of reports used in windows."""
    return segments.yield_by_day(inputs.reports(spark, data_dir))


def segmentation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the segments and windows produced by each combination of gap threshold and window size."""
    return segments.segmentation_sweep(inputs.cleaned(spark, data_dir))
