"""Streaming alerts: one per aircraft and burst of extreme vertical rate or acceleration."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import limits, schemas
from wakeline.functions.motion import is_extreme
from wakeline.operators.events import peak_rates
from wakeline.schemas import DOUBLE, LONG, STRING
from wakeline.sources import files
from wakeline.streaming.runner import (
    last_committed_batch_id,
    read_parquet_stream,
    start_steps,
)
from wakeline.streaming.tables import MICRO_BATCH, BatchTable
from wakeline.workspace import materialize, run_concurrently

_ALERT = schemas.struct(
    icao24=STRING,
    opened_at=LONG,
    last_at=LONG,
    n_reports=LONG,
    peak_vertical_rate=DOUBLE,
    peak_acceleration=DOUBLE,
)


def start_extreme_alerts(
    spark: SparkSession,
    lake: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    quiet_s: int = limits.MAX_GAP_S,
) -> StreamingQuery:
    """Open an alert on an aircraft's first extreme report and close it after more than ``quiet_s`` without another.

    Alerts use arrival time, so late reports count when they arrive. Closed alerts are appended to
    ``table``, and open alerts are stored in the checkpoint directory. A streaming session window
    would emit an alert only after it closes, and would drop files that arrive behind its watermark.
    """
    files.require_disjoint_paths(spark, lake, table)
    rates_df = read_parquet_stream(
        spark,
        lake,
        schemas.report_subschema(
            "icao24", "snapshot_time", "vertical_rate", "acceleration"
        ),
    )
    process_batch = functools.partial(
        _update_alerts, *_alert_tables(spark, table, checkpoint), quiet_s
    )
    return start_steps(rates_df, checkpoint, interval, process_batch)


def read_extreme_alerts(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Read all closed and open alerts as of the last committed micro-batch."""
    (closed, still_open), batch_id = _alert_tables(
        spark, table, checkpoint
    ), last_committed_batch_id(spark, checkpoint)
    return closed.up_to(batch_id).drop(MICRO_BATCH).unionByName(still_open.of(batch_id))


def _alert_tables(
    spark: SparkSession, table: str, checkpoint: str
) -> tuple[BatchTable, BatchTable]:
    return BatchTable(spark, table, _ALERT), BatchTable(
        spark, files.join(checkpoint, "open_alerts"), _ALERT
    )


def _update_alerts(
    closed: BatchTable,
    still_open: BatchTable,
    quiet_s: int,
    reports: DataFrame,
    batch_id: int,
) -> None:
    (latest_poll,) = reports.agg(F.max("snapshot_time")).first()
    # Pre-aggregate so that at most one row per aircraft and second reaches the session window.
    by_second = reports.filter(is_extreme()).groupBy(
        "icao24", F.col("snapshot_time").alias("opened_at")
    )
    bursts_df = by_second.agg(
        F.max("snapshot_time").alias("last_at"),
        F.count("*").alias("n_reports"),
        *peak_rates(),
    )
    bursts_df = bursts_df.unionByName(still_open.of(batch_id - 1))

    # Add half a second so that a report arriving exactly quiet_s later falls in the same session.
    gap_duration = F.make_interval(
        secs=F.col("last_at") - F.col("opened_at") + quiet_s + 0.5
    )
    alerts_df = bursts_df.groupBy(
        "icao24", F.session_window(F.timestamp_seconds("opened_at"), gap_duration)
    ).agg(
        F.min("opened_at").alias("opened_at"),
        F.sum("n_reports").alias("n_reports"),
        *(
            F.max(name).alias(name)
            for name in ("last_at", "peak_vertical_rate", "peak_acceleration")
        ),
    )
    alerts_df = materialize(alerts_df.select(*_ALERT.names))
    is_closed = (
        F.lit(False)
        if latest_poll is None
        else latest_poll - F.col("last_at") > quiet_s
    )
    run_concurrently(
        reports.sparkSession,
        lambda: closed.write(alerts_df.filter(is_closed), batch_id),
        lambda: still_open.write(alerts_df.filter(~is_closed), batch_id),
    )
