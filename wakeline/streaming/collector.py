"""Streaming collector that ingests snapshots or saved responses into the hourly partitioned report lake."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import limits, schemas
from wakeline.operators import ingest
from wakeline.schemas import ARRIVAL_ORDER, LONG, MESSAGE_KEY, STRING
from wakeline.sources import feed as feed_io
from wakeline.sources import files, response_files
from wakeline.sources.lake import append_reports, read_reports
from wakeline.sources.tables import NoInputError, read_or_empty, create_small_df, store
from wakeline.streaming.duplicates import (
    RETAINED_MESSAGE_SCHEMA,
    POLL_MARKER,
    new_reports,
)
from wakeline.streaming.runner import (
    last_committed_batch_id,
    read_parquet_stream,
    start_steps,
)
from wakeline.streaming.tables import BatchTable, HourlyTable, get_latest_rows
from wakeline.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_space,
)

log = logging.getLogger(__name__)

_PREDECESSOR = schemas.report_subschema(
    *MESSAGE_KEY, *ARRIVAL_ORDER, "alt", "velocity", "true_track"
)
_SKIPPED_FILE = schemas.struct(path=STRING, response_id=LONG, outcome=STRING)
_RESUME_POINT = schemas.struct(resume_from=LONG)
# State bootstrapped from an existing lake is stored under the batch ID preceding the first micro-batch.
_INHERITED = -1


class Totals(NamedTuple):
    """Cumulative collector metrics across runs. A poll is late if it arrives after one with a later server time."""

    total_saved: int = 0
    late_polls: int = 0
    latest_poll: int | None = None


class CollectedBatch(NamedTuple):
    """The result of a micro-batch: its saved reports and one row per new poll."""

    reports: DataFrame
    polls: DataFrame


def start_collector(
    spark: SparkSession,
    feed: str,
    lake: str,
    checkpoint: str,
    interval: str | None = None,
    lateness_s: int = limits.LANDING_DELAY_S,
) -> StreamingQuery:
    """Validate and deduplicate the snapshots arriving in ``feed``, derive rates, and append to ``lake``.

    Message and aircraft state is retained for an extra ``lateness_s`` to handle polls that arrive out of order.
    """
    files.require_disjoint_paths(spark, feed, lake)
    stream_df = _filter_unstored_reports(
        read_parquet_stream(spark, feed, schemas.SNAPSHOT), checkpoint, lateness_s
    )
    return start_steps(
        stream_df,
        checkpoint,
        interval,
        LakeWriter(spark, lake, checkpoint, lateness_s).save,
    )


def start_response_collector(
    spark: SparkSession,
    responses: str,
    lake: str,
    checkpoint: str,
    interval: str | None = None,
    lateness_s: int = limits.LANDING_DELAY_S,
) -> StreamingQuery:
    """Run the collector on a directory in which a fetcher saves each response as a JSON file.

    Files that are not valid snapshots, such as empty or truncated ones, are skipped and recorded (``skipped_files``).
    """
    files.require_disjoint_paths(spark, responses, lake)
    decoded_df = feed_io.decode_responses(
        response_files.stream_response_files(spark, responses)
    )
    stream_df = _filter_unstored_reports(
        decoded_df.withColumnRenamed("response_id", "poll_id"), checkpoint, lateness_s
    )
    writer = LakeWriter(spark, lake, checkpoint, lateness_s)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        invalid_df = writer.save(rows, batch_id).polls.filter(
            F.col("snapshot_time").isNull()
        )
        invalid_df = invalid_df.withColumnRenamed("batch_id", "response_id").select(
            *_SKIPPED_FILE.names
        )
        empty_files_df = feed_io.decode_responses(
            response_files.list_empty_response_files(rows.sparkSession, responses)
        )
        _record_skipped(
            invalid_df.union(empty_files_df.select(*_SKIPPED_FILE.names)), lake
        )

    return start_steps(stream_df, checkpoint, interval, process_batch)


def adopt_lake(
    spark: SparkSession,
    lake: str,
    checkpoint: str,
    lateness_s: int = limits.LANDING_DELAY_S,
) -> None:
    """Bootstrap a new checkpoint from a lake so a collector can resume without duplicating messages or resetting rates.

    Use this after a backfill, after losing a checkpoint, or to change settings fixed at a stream's first start, such
    as the number of state partitions. No job may write to the lake concurrently. The feed may keep its old files: polls
    more than ``lateness_s`` before the lake's latest are treated as ingested, and later ones add only missing reports.
    """
    files.require_disjoint_paths(spark, lake, checkpoint)
    if files.list_child_names(spark, files.join(checkpoint, "offsets")):
        raise ValueError(
            f"A stream has run from {checkpoint} already; choose a new folder."
        )
    reports = read_reports(spark, lake)
    snapshot_time = F.col("snapshot_time")
    n_reports, latest_poll = reports.agg(F.count("*"), F.max(snapshot_time)).first()
    if not n_reports:
        raise NoInputError(f"{lake} holds no report to continue from.")

    resume_from = latest_poll - lateness_s
    recent_df = reports.filter(
        snapshot_time > resume_from - limits.DEDUP_WINDOW_S
    ).select(*RETAINED_MESSAGE_SCHEMA.names)
    # Write the messages first and the resume point last so that a collector can detect an incomplete bootstrap.
    store(recent_df.distinct(), _adopted_state_path(checkpoint, "messages"))
    with scratch_space(spark):
        LakeWriter(spark, lake, checkpoint, lateness_s).inherit(
            reports, n_reports, latest_poll
        )
    store(
        create_small_df(spark, [(resume_from,)], _RESUME_POINT),
        _adopted_state_path(checkpoint, "resume_point"),
    )
    log.info(
        "Adopted %d reports; collecting resumes from server time %d.",
        n_reports,
        resume_from,
    )


def totals(spark: SparkSession, checkpoint: str) -> Totals:
    """Return a collector's cumulative metrics as of its last committed micro-batch."""
    return Totals(
        *_totals_log(spark, checkpoint)
        .of(last_committed_batch_id(spark, checkpoint))
        .first()
        or ()
    )


def skipped_files(spark: SparkSession, lake: str) -> DataFrame:
    """Return the ``path``, ``response_id`` and decoding ``outcome`` of response files that were not valid snapshots."""
    return read_or_empty(spark, _skipped_files_path(lake), _SKIPPED_FILE)


class LakeWriter:
    """The collector's sink. Stores a log of totals and each aircraft's latest report in the checkpoint directory.

    The latest reports are partitioned by expiry hour, so expired aircraft are never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        checkpoint: str,
        lateness_s: int = limits.LANDING_DELAY_S,
    ):
        self._lake = lake
        self._lateness_s = lateness_s
        self._log = _totals_log(spark, checkpoint)
        state_schema = schemas.struct(_PREDECESSOR, expires=LONG)
        self._last_reports = HourlyTable(
            spark, files.join(checkpoint, "last_reports"), state_schema
        )

    def inherit(self, reports: DataFrame, n_reports: int, latest_poll: int) -> None:
        """Bootstrap the report count and each aircraft's latest report from the lake before the first micro-batch."""
        latest_df = materialize(
            ingest.last_reports(reports.select(*_PREDECESSOR.names))
        )
        self._keep_last_reports(
            latest_df.withColumn("expires", F.lit(None).cast(LONG)),
            _INHERITED,
            latest_poll,
        )
        self._log.write(
            create_small_df(
                reports.sparkSession, [Totals(n_reports)], self._log.schema
            ),
            _INHERITED,
        )

    def save(self, rows: DataFrame, batch_id: int) -> CollectedBatch:
        """Derive rates for the reports in a ``new_reports`` micro-batch and append the reports to the lake."""
        spark = rows.sparkSession
        prev_totals = Totals(*self._log.of(batch_id - 1).first() or ())
        is_poll = F.col("seq") == POLL_MARKER
        snapshot_time = F.col("snapshot_time")
        is_late = is_poll & (snapshot_time < prev_totals.latest_poll)
        metrics = (
            F.count_if(~is_poll),
            F.count_if(is_late),
            F.min(snapshot_time),
            F.max(snapshot_time),
        )
        rows, _, n_saved, n_late, min_time, max_time = materialize_with_metrics(
            rows, *metrics
        )
        latest_poll = max(
            (time for time in (max_time, prev_totals.latest_poll) if time is not None),
            default=None,
        )
        new_totals = Totals(
            prev_totals.total_saved + n_saved,
            prev_totals.late_polls + n_late,
            latest_poll,
        )

        # Write the log first, so only a retried micro-batch (one already logged) has to check the lake for its rows.
        retry_ranges = [(min_time, max_time)] if self._log.has(batch_id) else []
        self._log.write(
            create_small_df(spark, [new_totals], self._log.schema), batch_id
        )
        reports = create_small_df(spark, [], schemas.REPORT)
        if n_saved:
            new_df = rows.filter(~is_poll).withColumn("fresh", F.lit(True))
            unexpired_df = self._last_reports.up_to(batch_id - 1, min_time).filter(
                F.col("expires") >= min_time
            )
            combined_df = new_df.unionByName(
                get_latest_rows(unexpired_df, new_df), allowMissingColumns=True
            )
            reports = (
                ingest.derive_rates(combined_df, n_rows=n_saved)
                .filter("fresh")
                .select(*schemas.REPORT.names)
            )
            run_concurrently(
                spark,
                lambda: append_reports(reports, self._lake, retry_ranges),
                lambda: self._keep_last_reports(combined_df, batch_id, max_time),
            )
        log.info("Saved %d reports, %d in all.", n_saved, new_totals.total_saved)
        if n_late:
            log.warning(
                "%d polls landed after the stream had passed their server time.", n_late
            )
        return CollectedBatch(reports, rows.filter(is_poll))

    def _keep_last_reports(
        self, reports: DataFrame, batch_id: int, latest_poll: int
    ) -> None:
        # A late report supersedes newer reports that arrived before it, so retain it until they would have expired.
        expires = F.max(
            F.greatest(F.unix_seconds("ts") + limits.STATE_TTL_S, "expires")
        ).alias("expires")
        latest_df = ingest.last_reports(reports.select(*_PREDECESSOR.names))
        latest_df = latest_df.join(reports.groupBy("icao24").agg(expires), "icao24")
        self._last_reports.write(
            latest_df.filter(F.col("expires") >= latest_poll - self._lateness_s),
            batch_id,
            F.col("expires"),
        )


def _filter_unstored_reports(
    polls_df: DataFrame, checkpoint: str, lateness_s: int
) -> DataFrame:
    """Apply ``new_reports`` to a poll stream, excluding reports already in the lake at bootstrap (``adopt_lake``)."""
    spark = polls_df.sparkSession
    snapshot_time = F.col("snapshot_time")
    if not files.exists(spark, _adopted_state_path(checkpoint)):
        return new_reports(polls_df, lateness_s)
    resume_point = read_or_empty(
        spark, _adopted_state_path(checkpoint, "resume_point"), _RESUME_POINT
    ).first()
    if resume_point is None:
        raise NoInputError(
            f"Adopting a lake into {checkpoint} was stopped half way; run it again."
        )
    messages_df = read_parquet_stream(
        spark, _adopted_state_path(checkpoint, "messages"), RETAINED_MESSAGE_SCHEMA
    )
    return new_reports(
        polls_df.filter(
            snapshot_time.isNull() | (snapshot_time >= resume_point.resume_from)
        ),
        lateness_s,
        kept_before=messages_df,
    )


def _adopted_state_path(checkpoint: str, *parts: str) -> str:
    return files.join(checkpoint, "adopted", *parts)


def _totals_log(spark: SparkSession, checkpoint: str) -> BatchTable:
    return BatchTable(
        spark,
        files.join(checkpoint, "totals"),
        schemas.struct(**dict.fromkeys(Totals._fields, LONG)),
    )


def _skipped_files_path(lake: str) -> str:
    return files.join(lake, "_collector", "skipped_files")


def _record_skipped(skipped_df: DataFrame, lake: str) -> None:
    unrecorded_df, count = materialize_with_metrics(
        skipped_df.join(skipped_files(skipped_df.sparkSession, lake), "path", "anti")
    )
    if count:
        unrecorded_df.hint("rebalance").write.parquet(
            _skipped_files_path(lake), mode="append"
        )
        log.warning("Skipped %d files that are no snapshot.", count)
