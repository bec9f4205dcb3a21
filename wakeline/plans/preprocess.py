"""Preprocessing jobs: the full pipeline from the report lake to stored windows, and its individual stages."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.operators import resample, segments, windows
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.cuts import task_count
from wakeline.operators.joins import KeySet
from wakeline.operators.windows import WindowConfig
from wakeline.schemas import REPORT_ID
from wakeline.session import session_settings
from wakeline.sources import files
from wakeline.sources.lake import read_reports
from wakeline.sources.partitions import rebalance_by_partition
from wakeline.sources.tables import NoInputError, store
from wakeline.sources.window_table import BUCKET, STORED_WINDOW_SCHEMA, WindowTable
from wakeline.workspace import materialize, materialize_with_metrics, scratch_space

log = logging.getLogger(__name__)

# A task that writes at most this many buckets uses concurrent writers and avoids sorting its rows first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}


def clean_stage(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Write the reports with plausible speed and altitude."""
    return store(clean_reports(_read_input(spark, lake, output)), output)


def segment_stage(
    spark: SparkSession,
    lake: str,
    output: str,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
) -> DataFrame:
    """Write the cleaned reports of segments that meet the minimum length, with gaps filled and step deltas added."""
    cleaned = clean_reports(_read_input(spark, lake, output))
    return store(segments.segment_reports(cleaned, max_gap, min_rows), output)


def resample_stage(
    spark: SparkSession,
    lake: str,
    output: str,
    max_gap: int = limits.MAX_GAP_S,
    step_s: int = limits.GRID_STEP_S,
) -> DataFrame:
    """Resample every cleaned segment to a regular time grid and write the result."""
    cleaned = clean_reports(_read_input(spark, lake, output))
    return store(
        resample.resample_segments(cleaned, max_gap, step_s=step_s).drop("segment_pos"),
        output,
    )


def build_grid_windows(
    spark: SparkSession,
    lake: str,
    output: str,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
    window_size: int = limits.GRID_WINDOW_SIZE,
) -> DataFrame:
    """Build and write windows with a fixed time step from resampled segments."""
    cleaned = clean_reports(_read_input(spark, lake, output))
    return store(
        resample.grid_windows(
            resample.resample_segments(cleaned, max_gap, min_rows), window_size
        ),
        output,
    )


def build_windows(
    spark: SparkSession,
    lake: str,
    output: str,
    max_gap: int = limits.MAX_GAP_S,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
    window_size: int = limits.WINDOW_SIZE,
) -> DataFrame:
    """Clean and segment a lake, or one of its time partitions, and write every window of consecutive reports.

    A rerun overwrites the stored windows. If there are no windows, no file is written.
    """
    reports = _read_input(spark, lake, output)
    write_windows(
        reports, output, WindowConfig(max_gap, min_rows, window_size), reports.count()
    )
    return read_stored_windows(spark, output)


def refresh_windows(
    spark: SparkSession, lake: str, late_files: str, output: str
) -> DataFrame:
    """Incrementally update the windows built from ``lake`` with the reports found only in ``late_files``.

    Windows are recomputed and written only for aircraft whose new reports changed since the last refresh, using the
    stored window config. ``new_steps`` counts the new reports in each window. ``late_files`` must retain every
    file that is missing from the lake. Rerunning with the same files writes nothing.
    """
    reports = _read_input(spark, lake, output)
    late_reports = _read_input(spark, late_files, output)
    table = WindowTable(spark, output)
    with scratch_space(spark):
        redelivered = KeySet(late_reports, "batch_id").keep(reports)
        new_reports = materialize(
            late_reports.dropDuplicates(list(REPORT_ID)).join(
                redelivered, list(REPORT_ID), "left_anti"
            )
        )
        all_reports = reports.withColumn("is_new", F.lit(False)).unionByName(
            new_reports.withColumn("is_new", F.lit(True))
        )
        if rules := table.rules():
            versions = (
                clean_reports(new_reports)
                .groupBy("icao24")
                .agg(F.bit_xor(F.xxhash64(*REPORT_ID)).alias("version"))
            )
            changed_aircraft, n_changed = materialize_with_metrics(
                versions.join(table.holders(), versions.columns, "left_anti")
            )
            log.info("New reports touch %d aircraft.", n_changed)
            if n_changed:
                tracks = KeySet(changed_aircraft, "icao24").extract(all_reports)
                n_rows = tracks.count()
                n_buckets = table.buckets() or 1
                # Using a multiple of the table's bucket count only subdivides the existing buckets.
                tracks = _with_bucket(
                    tracks, n_buckets * math.ceil(task_count(spark, n_rows) / n_buckets)
                )
                table.replace_aircraft(
                    changed_aircraft,
                    _compute_windows(tracks, rules, n_rows).drop(BUCKET),
                )
        else:
            log.warning(
                "%s holds no finished windows; building them all with the default rules.",
                output,
            )
            write_windows(all_reports, output, WindowConfig(), all_reports.count())
    return read_stored_windows(spark, output)


def compact_windows(spark: SparkSession, windows: str, output: str) -> DataFrame:
    """Compact refreshed windows into a plain table, dropping the stale windows left by refreshes.

    Builds and refreshes already write windows by bucket, so they are copied without a shuffle.
    A table is repartitioned only if it has outgrown its bucket count.
    """
    files.require_disjoint_paths(spark, windows, output)
    table = WindowTable(spark, windows)
    if not (rules := table.rules()):
        raise NoInputError(f"No finished windows found at {windows}.")
    with scratch_space(spark):
        current_windows = table.read()
        n_buckets = table.buckets() or 0
        if (
            target_buckets := task_count(spark, current_windows.count())
        ) > 2 * n_buckets:
            WindowTable(spark, output).write(
                rebalance_by_partition(
                    _with_bucket(current_windows, target_buckets), [BUCKET]
                ),
                rules,
                target_buckets,
            )
        else:
            with session_settings(spark, _UNSORTED_WRITE_CONF):
                WindowTable(spark, output).write(
                    _with_bucket(current_windows, n_buckets), rules, n_buckets
                )
    return read_stored_windows(spark, output)


def read_stored_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the windows written to ``path`` by ``build_windows`` and later refreshes. The result may be empty."""
    return WindowTable(spark, path).read()


def write_windows(
    reports: DataFrame, output: str, rules: WindowConfig, n_reports: int
) -> bool:
    """Overwrite ``output`` with the windows built from ``reports`` and return whether any were written."""
    n_buckets = task_count(reports.sparkSession, n_reports)
    windows_df = _compute_windows(_with_bucket(reports, n_buckets), rules, n_reports)
    if not (
        written := WindowTable(reports.sparkSession, output).write(
            windows_df, rules, n_buckets
        )
    ):
        log.warning(
            "No segment is long enough for a window; nothing was written to %s.", output
        )
    return written


def _read_input(spark: SparkSession, path: str, output: str) -> DataFrame:
    files.require_disjoint_paths(spark, path, output)
    return read_reports(spark, path)


def _with_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("icao24"), n_buckets).cast("int"))


def _compute_windows(reports: DataFrame, rules: WindowConfig, n_rows: int) -> DataFrame:
    """Build windows in the storage schema. ``new_steps`` counts the reports flagged ``is_new``, if any."""
    aggregations = (
        {"new_steps": F.count_if("is_new")} if "is_new" in reports.columns else {}
    )
    windows_df = windows.build_windows(reports, rules, BUCKET, aggregations, n_rows)
    new_steps = F.col("new_steps").cast("int") if aggregations else F.lit(0)
    return windows_df.withColumn("new_steps", new_steps).select(
        *STORED_WINDOW_SCHEMA.names, BUCKET
    )
