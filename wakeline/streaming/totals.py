"""Ingestion log of rows saved per poll, with a running total that each micro-batch resumes from the last entry."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import schemas
from wakeline.operators.folds import running_sum
from wakeline.operators.slices import Slices
from wakeline.schemas import LONG
from wakeline.sources import files
from wakeline.sources.tables import read_or_empty
from wakeline.streaming.runner import read_parquet_stream, start_steps
from wakeline.streaming.tables import BatchTable
from wakeline.workspace import materialize_with_metrics

_POLL = ("snapshot_time", "batch_id")
_LOG_LINE = schemas.struct(
    schemas.report_subschema(*_POLL), rows_saved=LONG, total_saved=LONG
)


def start_ingest_totals(
    spark: SparkSession,
    lake: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a log entry for each poll that lands in ``lake``. All of a poll's reports must land together."""
    files.require_disjoint_paths(spark, lake, table)
    process_batch = functools.partial(
        _log_polls, log=BatchTable(spark, table, _LOG_LINE)
    )
    return start_steps(
        read_parquet_stream(spark, lake, schemas.report_subschema(*_POLL)),
        checkpoint,
        interval,
        process_batch,
    )


def read_ingest_totals(spark: SparkSession, table: str) -> DataFrame:
    """Read the ingestion log."""
    return read_or_empty(spark, table, _LOG_LINE)


def _log_polls(reports: DataFrame, batch_id: int, log: BatchTable) -> None:
    poll_counts, n_polls = materialize_with_metrics(
        reports.groupBy(*_POLL).agg(F.count("*").alias("rows_saved"))
    )
    ordered_polls = Slices.of(poll_counts, [], _POLL, n_rows=n_polls)
    running_totals = ordered_polls.accumulate(
        {"total_saved": running_sum(F.col("rows_saved"))}
    ).rows()
    log.write(
        running_totals.withColumn(
            "total_saved", _total_before(log, batch_id) + F.col("total_saved")
        ),
        batch_id,
    )


def _total_before(log: BatchTable, batch_id: int) -> int:
    """Return the running total from the latest non-empty micro-batch before ``batch_id``, or 0 if there is none."""
    totals = (
        log.of(previous_id).agg(F.max("total_saved")).first()[0]
        for previous_id in reversed(range(batch_id))
    )
    return next(filter(None, totals), 0)
