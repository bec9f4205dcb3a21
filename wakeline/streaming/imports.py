"""Streaming ingestion from a running single-machine collector's directory into the lake, for downstream streams."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import schemas
from wakeline.functions.times import DAY_S, period_index
from wakeline.plans.poll_files import UNREADABLE, first_import_id
from wakeline.schemas import LONG, STRING
from wakeline.sources import files
from wakeline.sources.lake import TimeRange, append_reports
from wakeline.sources.poll_files import PollFiles, stream_poll_files
from wakeline.streaming.runner import last_committed_batch_id, start_steps
from wakeline.streaming.tables import BatchTable

log = logging.getLogger(__name__)

_UNREADABLE_FILE_SCHEMA = schemas.struct(path=STRING, n_bytes=LONG, error=STRING)


def start_poll_import(
    spark: SparkSession,
    poll_files: str,
    lake: str,
    checkpoint: str,
    interval: str | None = None,
    time_zone: str = "UTC",
) -> StreamingQuery:
    """Ingest a single-machine collector's files into a lake as they land. Column types may vary between files.

    Row ids match those assigned by ``import_poll_files``, and neither job duplicates the other's rows. The stream
    reads each file only once, so a partially written file may be listed in ``unreadable_files``, or skipped if still
    empty. A later batch import picks it up.
    """
    files.require_disjoint_paths(spark, poll_files, lake)
    file_stream = stream_poll_files(spark, poll_files)
    first_id = first_import_id(spark, lake)
    unreadable_table = _unreadable_table(spark, checkpoint)

    def process_batch(decoded: DataFrame, batch_id: int) -> None:
        polls = PollFiles.of(decoded, time_zone)
        if polls.n_rows:
            append_reports(polls.reports(first_id), lake, _daily_time_ranges(polls))
        unreadable_table.write(polls.unreadable(), batch_id)
        if n_unreadable := polls.n_found - polls.n_readable:
            log.warning("Skipped %d unreadable files.", n_unreadable)

    return start_steps(file_stream, checkpoint, interval, process_batch)


def unreadable_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the files skipped by a streaming import, with ``path``, ``n_bytes``, ``error`` and ``micro_batch``."""
    return _unreadable_table(spark, checkpoint).up_to(
        last_committed_batch_id(spark, checkpoint)
    )


def _unreadable_table(spark: SparkSession, checkpoint: str) -> BatchTable:
    return BatchTable(
        spark, files.join(checkpoint, UNREADABLE), _UNREADABLE_FILE_SCHEMA
    )


def _daily_time_ranges(polls: PollFiles) -> list[TimeRange]:
    """Return one time range per day with files, so a single old file does not force a scan of every day since."""
    written_at_s = F.unix_seconds("written_at")
    daily_bounds = (
        polls.readable()
        .groupBy(period_index(written_at_s, DAY_S))
        .agg(F.min(written_at_s), F.max(written_at_s))
    )
    return sorted((first, last) for _, first, last in daily_bounds.collect())
