"""Streaming sliding windows per aircraft, emitted as soon as a report completes them and never updated."""

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from wakeline import limits, schemas
from wakeline.functions.motion import step_deltas
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.folds import last_before, max_before
from wakeline.operators.ordering import top_n_per_key
from wakeline.operators.segments import breaks_from, time_diff
from wakeline.operators.slices import Slices
from wakeline.operators.tracks import as_tracks
from wakeline.operators.windows import FILLED_FEATURES
from wakeline.schemas import ARRIVAL_ORDER, DELTAS, DOUBLE, STRING, TIMESTAMP
from wakeline.sources import files
from wakeline.sources.tables import read_or_empty
from wakeline.sources.window_table import WINDOW_ENCODING
from wakeline.streaming.runner import read_parquet_stream, start_steps
from wakeline.streaming.tables import BatchTable, history_path, get_latest_rows
from wakeline.workspace import materialize_with_metrics

# A step holds a full report plus the same derived features as the batch windows.
_LIVE_STEP = schemas.struct(
    schemas.report_subschema(
        *(name for name in schemas.REPORT.names if name != "icao24")
    ),
    **dict.fromkeys(("time_diff", *DELTAS), DOUBLE),
)
_LIVE_WINDOW = schemas.struct(
    icao24=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    steps=ArrayType(_LIVE_STEP),
)


def start_windows(
    spark: SparkSession,
    lake: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    max_gap: int = limits.MAX_GAP_S,
    window_size: int = limits.WINDOW_SIZE,
    history: str | None = None,
) -> StreamingQuery:
    """Stream reports from ``lake`` and append completed windows to ``table``.

    ``history`` may point to a compacted history directory.
    """
    files.require_disjoint_paths(spark, lake, table)
    windows_table, history = BatchTable(
        spark, table, _LIVE_WINDOW, WINDOW_ENCODING
    ), history_path(checkpoint, history)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        windows_table.write(
            completed_windows(reports, batch_id, history, max_gap, window_size),
            batch_id,
        )

    return start_steps(
        read_parquet_stream(spark, lake, schemas.REPORT),
        checkpoint,
        interval,
        process_batch,
    )


def read_streaming_windows(spark: SparkSession, table: str) -> DataFrame:
    """Read the streaming windows table. Each window holds its reports in order."""
    return read_or_empty(spark, table, _LIVE_WINDOW)


def completed_windows(
    reports: DataFrame,
    batch_id: int,
    history: str,
    max_gap: int = limits.MAX_GAP_S,
    size: int = limits.WINDOW_SIZE,
) -> DataFrame:
    """Return the windows that end in this micro-batch.

    Saves the last ``size`` accepted reports of each aircraft in the batch to ``history``. A report is accepted only
    if it is newer than all earlier arrivals for its aircraft; late and duplicate reports are dropped. Missing
    headings and classes are filled as in batch windows, using only reports up to the end of each window.
    """
    cleaned = clean_reports(reports)
    tails_table = BatchTable(
        reports.sparkSession, files.join(history, "tails"), schemas.REPORT
    )
    prior_reports = get_latest_rows(
        tails_table.up_to(batch_id - 1), cleaned
    ).withColumn("fresh", F.lit(False))
    combined, n_combined = materialize_with_metrics(
        cleaned.withColumn("fresh", F.lit(True)).unionByName(prior_reports)
    )
    arrivals = Slices.of(
        combined, ["icao24"], ("fresh", *ARRIVAL_ORDER), n_rows=n_combined
    )
    flagged = _fill_forward(_mark_accepted_reports(arrivals, max_gap)).rows()
    filled, n_accepted = materialize_with_metrics(flagged.filter("used").drop("used"))
    tails_table.write(top_n_per_key(filled, ["icao24"], [F.desc("ts")], size), batch_id)

    tracks = as_tracks(filled, behind=size, n_rows=n_accepted)
    is_start = F.col("starts")
    deltas = step_deltas(lambda name: F.when(~is_start, tracks.lag(name)))
    steps = tracks.with_columns(
        {
            "break_ts": F.when(is_start, F.col("ts")),
            "time_diff": time_diff(tracks),
            **deltas,
        }
    )
    steps = steps.with_columns({"step": F.struct(*_LIVE_STEP.names)})
    windows = steps.with_columns(
        {
            "window_start": steps.lag("ts", size - 1),
            "window_end": F.col("ts"),
            "steps": F.array(
                *(steps.lag("step", offset) for offset in range(size - 1, 0, -1)),
                "step",
            ),
            "last_break": F.max("break_ts").over(steps.neighbours(behind=size - 1)),
        }
    )
    is_single_segment = F.col("last_break").isNull() | (
        F.col("last_break") == F.col("window_start")
    )
    completed = windows.rows().filter(F.col("fresh") & is_single_segment)
    # Only a report with a null timestamp can end a window that has fewer than ``size`` reports.
    non_null_steps = F.when(
        F.col("window_start").isNull(), F.array_compact("steps")
    ).otherwise(F.col("steps"))
    completed = completed.withColumn("steps", non_null_steps)
    return completed.withColumn("steps", _fill_backward(F.col("steps"))).select(
        *_LIVE_WINDOW.names
    )


def _mark_accepted_reports(arrivals: Slices, max_gap: int) -> Slices:
    """Flag accepted reports (``used``) and segment starts (``starts``).

    For accepted reports, arrival order matches event-time order.
    """
    arrivals = arrivals.accumulate({"newest": max_before(F.col("ts"))})
    arrivals = arrivals.with_columns(
        {"used": F.coalesce(F.col("ts") > F.col("newest"), F.lit(True))}
    )
    arrivals = arrivals.accumulate(
        {"previous": last_before(F.when(_is_accepted_report(), F.struct("on_ground")))}
    )
    previous = {"ts": F.col("newest"), "on_ground": F.col("previous.on_ground")}
    return arrivals.with_columns({"starts": breaks_from(previous.get, max_gap)}).drop(
        "newest", "previous"
    )


def _is_accepted_report() -> Column:
    return F.col("used") & F.col("ts").isNotNull()


def _fill_forward(tracks: Slices) -> Slices:
    """Forward-fill nulls from accepted reports in the same segment. ``starts`` flags each segment's first report."""
    is_start = F.col("starts")
    last_values = {
        f"_{name}": last_before(
            F.when(
                _is_accepted_report() & (is_start | F.col(name).isNotNull()),
                F.struct(name),
            )
        )
        for name in FILLED_FEATURES
    }
    filled = {
        name: F.coalesce(name, F.when(~is_start, F.col(f"_{name}")[name]))
        for name in FILLED_FEATURES
    }
    return tracks.accumulate(last_values).with_columns(filled).drop(*last_values)


def _fill_backward(steps: Column) -> Column:
    """Backward-fill a window's leading nulls with each feature's first non-null value.

    Only leading nulls remain after forward filling, so checking the first and last steps is enough to tell whether
    the array needs rebuilding.
    """

    def fill_step(step: Column) -> Column:
        filled = step
        for name in FILLED_FEATURES:
            filled = filled.withField(
                name, F.coalesce(step[name], F.get(F.array_compact(steps[name]), 0))
            )
        return filled

    first, last = steps[0], F.element_at(steps, -1)
    fillable = (
        first[name].isNull() & last[name].isNotNull() for name in FILLED_FEATURES
    )
    return F.when(
        functools.reduce(operator.or_, fillable), F.transform(steps, fill_step)
    ).otherwise(steps)
