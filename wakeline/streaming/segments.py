"""Streaming segmentation in event-time order, where late reports can extend, merge or split segments.

Reports are buffered until they fall behind the *frontier*, a watermark that trails the latest arrival time by
``lateness_s``. No more reports are accepted behind the frontier, so their order is final. Apart from this buffer,
the only state is each aircraft's latest segment, aggregated into a single row. A micro-batch reads only the
buffered reports that the frontier passes and the segments of those aircraft.
"""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import limits, schemas
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.folds import running_sum
from wakeline.operators.segments import starts_segment
from wakeline.operators.tracks import as_tracks
from wakeline.schemas import (
    LONG,
    REPORT_ID,
    SEGMENT_KEY,
    STRING,
    TIMESTAMP,
    TRACK_ORDER,
)
from wakeline.sources import files
from wakeline.sources.lake import get_arrival_range
from wakeline.sources.tables import create_small_df
from wakeline.streaming.runner import (
    last_committed_batch_id,
    read_parquet_stream,
    start_steps,
)
from wakeline.streaming.tables import (
    MICRO_BATCH,
    BatchTable,
    HourlyTable,
    history_path,
    get_latest_rows,
)
from wakeline.workspace import materialize, materialize_with_metrics, run_concurrently

FINISHED = "finished"
TOO_LATE = "too_late"
OUT_OF_ORDER = "out_of_order"

_SEGMENT = schemas.struct(
    icao24=STRING, segment_id=LONG, start_ts=TIMESTAMP, end_ts=TIMESTAMP, n_reports=LONG
)
# A partial segment: a single report, or a segment aggregated up to ``ts``. Only the latter has a segment_id.
_PIECE = schemas.struct(
    schemas.report_subschema("icao24", *TRACK_ORDER, "on_ground"),
    segment_id=LONG,
    start_ts=TIMESTAMP,
    n_reports=LONG,
)
_WAITING = schemas.struct(_PIECE, second=LONG)
_FRONTIER = schemas.struct(frontier=LONG, max_gap=LONG)
_BEGINNING = -(2**62)


def start_segments(
    spark: SparkSession,
    lake: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    max_gap: int = limits.MAX_GAP_S,
    lateness_s: int = limits.STATE_TTL_S,
    history: str | None = None,
) -> StreamingQuery:
    """Start a query that appends ``finished`` segments and ``too_late`` reports under ``output``.

    If a delayed file lands after the frontier has passed its reports, they are written to ``out_of_order``.
    ``history`` may point to a compacted history.
    """
    files.require_disjoint_paths(spark, lake, output)
    process_batch = functools.partial(
        _update_segments,
        _SegmentTables(spark, output, checkpoint, history),
        max_gap,
        lateness_s,
    )
    return start_steps(
        read_parquet_stream(spark, lake, schemas.REPORT),
        checkpoint,
        interval,
        process_batch,
    )


def read_segments(
    spark: SparkSession,
    output: str,
    checkpoint: str,
    min_rows: int = limits.MIN_SEGMENT_ROWS,
    history: str | None = None,
) -> DataFrame:
    """Return finished and open segments as of the last committed micro-batch."""
    tables = _SegmentTables(spark, output, checkpoint, history)
    last_batch_id = last_committed_batch_id(spark, checkpoint)
    frontier, max_gap = tables.frontier_after(last_batch_id)
    buffered_reports = (
        tables.waiting.up_to(last_batch_id, frontier)
        .filter(F.col("second") >= frontier)
        .select(*_PIECE.names)
    )
    partial_segments = get_latest_rows(
        tables.latest_segments.up_to(last_batch_id)
    ).unionByName(buffered_reports)
    open_segments = _merge_partial_segments(partial_segments, max_gap).filter(
        ~_is_segment_closed(frontier, max_gap)
    )
    segments = (
        tables.finished.up_to(last_batch_id)
        .drop(MICRO_BATCH)
        .unionByName(open_segments.select(*_SEGMENT.names))
    )
    return segments.withColumn("trainable", F.col("n_reports") >= min_rows)


class _SegmentTables:
    """The job's three output tables and the state tables carried between micro-batches."""

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, history: str | None
    ):
        self.finished = BatchTable(spark, files.join(output, FINISHED), _SEGMENT)
        self.too_late = BatchTable(spark, files.join(output, TOO_LATE), schemas.REPORT)
        self.out_of_order = BatchTable(
            spark, files.join(output, OUT_OF_ORDER), schemas.REPORT
        )
        self.frontiers = BatchTable(
            spark, files.join(checkpoint, "frontiers"), _FRONTIER
        )
        self.waiting = HourlyTable(spark, files.join(checkpoint, "waiting"), _WAITING)
        self.latest_segments = BatchTable(
            spark, files.join(history_path(checkpoint, history), "segments"), _PIECE
        )

    def frontier_after(self, batch_id: int) -> tuple[int, int]:
        return self.frontiers.of(batch_id).first() or (_BEGINNING, 0)


def _update_segments(
    tables: _SegmentTables,
    max_gap: int,
    lateness_s: int,
    reports: DataFrame,
    batch_id: int,
) -> None:
    spark = reports.sparkSession
    arrival_range = get_arrival_range(reports)
    old_frontier, _ = tables.frontier_after(batch_id - 1)
    frontier = (
        max(old_frontier, arrival_range[1] - lateness_s)
        if arrival_range
        else old_frontier
    )
    with_event_time = reports.withColumn("second", F.unix_seconds("ts"))
    event_time_s = F.col("second")
    is_too_late = F.col("snapshot_time") - event_time_s > lateness_s
    if arrival_range and arrival_range[0] - lateness_s < old_frontier:
        tables.out_of_order.write(
            with_event_time.filter(~is_too_late & (event_time_s < old_frontier)),
            batch_id,
        )

    segment_defaults = {
        "segment_id": F.lit(None),
        "start_ts": F.col("ts"),
        "n_reports": F.lit(1),
    }
    new_reports = (
        clean_reports(
            with_event_time.filter(~is_too_late & (event_time_s >= old_frontier))
        )
        .withColumns(segment_defaults)
        .to(_WAITING)
    )
    # Retain reports for max_gap behind the frontier to identify aircraft whose segment may still need closing.
    scan_range = old_frontier - max_gap, frontier - 1
    ready_reports = new_reports.unionByName(
        tables.waiting.up_to(batch_id - 1, *scan_range).drop(MICRO_BATCH)
    )
    ready_reports = ready_reports.filter(event_time_s.between(*scan_range))
    previous_segments = get_latest_rows(
        tables.latest_segments.up_to(batch_id - 1), ready_reports
    )
    partial_segments = (
        ready_reports.filter(event_time_s >= old_frontier)
        .drop("second")
        .unionByName(previous_segments)
    )
    merged_segments = materialize(_merge_partial_segments(partial_segments, max_gap))

    is_newly_finished = (
        ~F.col("is_latest") | _is_segment_closed(frontier, max_gap)
    ) & ~_is_segment_closed(old_frontier, max_gap)
    latest_segments = merged_segments.filter("is_latest").withColumns(
        {"ts": F.col("end_ts"), **dict.fromkeys(REPORT_ID, F.lit(None))}
    )
    run_concurrently(
        spark,
        lambda: tables.too_late.write(with_event_time.filter(is_too_late), batch_id),
        lambda: tables.finished.write(
            merged_segments.filter(is_newly_finished), batch_id
        ),
        lambda: tables.latest_segments.write(latest_segments.to(_PIECE), batch_id),
        lambda: tables.waiting.write(
            new_reports.filter(event_time_s >= frontier - max_gap),
            batch_id,
            event_time_s,
        ),
        lambda: tables.frontiers.write(
            create_small_df(spark, [(frontier, max_gap)], _FRONTIER), batch_id
        ),
    )


def _is_segment_closed(frontier: int, max_gap: int) -> Column:
    """Return whether a segment ended too early for any report at or after ``frontier`` to extend it."""
    return F.unix_seconds("end_ts") + max_gap < frontier


def _merge_partial_segments(partial_segments: DataFrame, max_gap: int) -> DataFrame:
    """Merge partial segments, setting ``is_latest`` and the last ``on_ground`` on each aircraft's latest segment."""
    partial_segments, n_rows = materialize_with_metrics(partial_segments)
    tracks = as_tracks(partial_segments, ahead=1, n_rows=n_rows)
    id_increment = F.coalesce(
        "segment_id", starts_segment(tracks, max_gap).cast("long")
    )
    tracks = tracks.with_columns(
        {"id_step": id_increment, "is_latest": tracks.lead("ts").isNull()}
    )
    with_segment_ids = tracks.accumulate(
        {"segment_id": running_sum(F.col("id_step"))}
    ).rows()
    return with_segment_ids.groupBy(*SEGMENT_KEY).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.sum("n_reports").alias("n_reports"),
        F.max("is_latest").alias("is_latest"),
        F.max(F.when(F.col("is_latest"), F.col("on_ground"))).alias("on_ground"),
    )
