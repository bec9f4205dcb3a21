"""Backtests that replay a stored table through each streaming job, restarting the job partway through."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.learning import train_sequence_model
from wakeline.queries import inputs
from wakeline.sources import files
from wakeline.sources.feed import decode_responses, read_responses
from wakeline.sources.lake import read_stored_reports
from wakeline.sources.poll_files import unpack_archive, written_at
from wakeline.sources.response_files import save_response_files
from wakeline.sources.tables import read_table
from wakeline.streaming import (
    aircraft_state,
    alerts,
    collector,
    health,
    imports,
    scoring,
    segments,
    totals,
    traffic,
    windows,
)
from wakeline.streaming.replay import LandingWriter, as_parquet, replay
from wakeline.workspace import materialize, new_temp_path


def collect_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the snapshots into a lake partitioned by hour and return its reports."""
    lake_path, _ = _run_backtest(
        inputs.snapshots(spark, data_dir), collector.start_collector
    )
    return read_stored_reports(spark, lake_path).withColumnRenamed(
        "batch_id", "poll_id"
    )


def collect_response_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived responses as JSON files, ingest them into a lake partitioned by hour, and return its reports."""
    archive = read_responses(spark, inputs.path(data_dir, "feed_responses"))
    # The server time is only used to assign each file to a replay batch.
    decoded = decode_responses(archive.withColumn("text", F.col("body")))
    history = materialize(
        decoded.select("response_id", "snapshot_time", F.col("text").alias("body"))
    )
    lake_path, _ = _run_backtest(
        history, collector.start_response_collector, save_response_files
    )
    return read_stored_reports(spark, lake_path).withColumnRenamed(
        "batch_id", "response_id"
    )


def continue_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the snapshots, resuming from the lake with a new checkpoint on each restart, and return its reports."""
    feed_path = new_temp_path(spark, "feed")
    lake_path = new_temp_path(spark, "lake")

    def start_with_new_checkpoint() -> StreamingQuery:
        checkpoint_path = new_temp_path(spark, "checkpoint")
        if files.has_data_files(spark, lake_path):
            collector.adopt_lake(spark, lake_path, checkpoint_path)
        return collector.start_collector(spark, feed_path, lake_path, checkpoint_path)

    replay(inputs.snapshots(spark, data_dir), feed_path, start_with_new_checkpoint)
    return read_stored_reports(spark, lake_path).withColumnRenamed(
        "batch_id", "poll_id"
    )


def stream_poll_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the single-machine collector's files through the streaming import and return the lake's reports."""
    archive = read_table(spark, inputs.path(data_dir, "poll_files"))
    history = archive.withColumn("snapshot_time", F.unix_seconds(written_at()))
    lake_path, _ = _run_backtest(history, imports.start_poll_import, unpack_archive)
    return read_stored_reports(spark, lake_path)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return hourly counts of failed, empty and successful responses and outages over a minute."""
    archive = read_responses(spark, inputs.path(data_dir, "feed_responses"))
    table_path, _ = _run_backtest(
        archive.withColumn("snapshot_time", F.unix_seconds("received_at")),
        health.start_feed_health,
    )
    return health.read_feed_health(spark, table_path)


def stream_aircraft_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all snapshots and return the latest state of each aircraft."""
    table_path, _ = _run_backtest(
        inputs.snapshots(spark, data_dir), aircraft_state.start_aircraft_state
    )
    return aircraft_state.read_aircraft_state(spark, table_path)


def stream_ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows saved per poll, with a running total."""
    table_path, _ = _run_backtest(
        inputs.reports(spark, data_dir), totals.start_ingest_totals
    )
    return totals.read_ingest_totals(spark, table_path)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reports and return hourly traffic per grid cell, including late-arriving data."""
    table_path, _ = _run_backtest(
        inputs.reports(spark, data_dir), traffic.start_hourly_traffic
    )
    return traffic.read_hourly_traffic(spark, table_path)


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of extreme vertical rate or acceleration, including alerts that are still open."""
    table_path, checkpoint_path = _run_backtest(
        inputs.reports(spark, data_dir), alerts.start_extreme_alerts
    )
    return alerts.read_extreme_alerts(spark, table_path, checkpoint_path)


def stream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the report stream and return its segments, including those that are still open."""
    output_path, checkpoint_path = _run_backtest(
        inputs.reports(spark, data_dir), segments.start_segments
    )
    return segments.read_segments(spark, output_path, checkpoint_path)


def stream_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every window emitted from the report stream."""

    def compute_net_change(feature: str) -> Column:
        values = F.col("steps")[feature]
        return (F.element_at(values, -1) - values[0]).alias(f"{feature}_change")

    table_path, _ = _run_backtest(
        inputs.reports(spark, data_dir), windows.start_windows
    )
    peak_vertical_rate = F.array_max(F.transform("steps.vertical_rate", F.abs)).alias(
        "peak_vertical_rate"
    )
    emitted_windows = windows.read_streaming_windows(spark, table_path)
    return emitted_windows.select(
        "icao24",
        "window_start",
        "window_end",
        compute_net_change("alt"),
        compute_net_change("velocity"),
        peak_vertical_rate,
    )


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the LSTM with the saved scaler, then score the feed's windows and flag those that trigger an alert."""
    model_path, feed_path, output_path, checkpoint_path = (
        new_temp_path(spark, name)
        for name in ("model", "feed", "scoring", "checkpoint")
    )
    train_sequence_model(
        spark,
        inputs.path(data_dir, "track_windows"),
        model_path,
        inputs.path(data_dir, "saved_scaler"),
    )
    start_query = functools.partial(
        scoring.start_scoring,
        spark,
        feed_path,
        model_path,
        output_path,
        checkpoint_path,
    )
    replay(inputs.snapshots(spark, data_dir), feed_path, start_query)
    return scoring.read_scores(spark, output_path)


def _run_backtest(
    history: DataFrame,
    start: Callable[[SparkSession, str, str, str], StreamingQuery],
    land: LandingWriter = as_parquet,
) -> tuple[str, str]:
    """Replay ``history`` through a streaming job and return its output and checkpoint paths."""
    spark = history.sparkSession
    base_path = new_temp_path(spark, "back-test")
    feed_path, output_path, checkpoint_path = (
        files.join(base_path, name) for name in ("feed", "output", "checkpoint")
    )
    replay(
        history,
        feed_path,
        functools.partial(start, spark, feed_path, output_path, checkpoint_path),
        land=land,
    )
    return output_path, checkpoint_path
