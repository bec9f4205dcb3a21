"""Streaming anomaly detection: ingest the feed, score completed windows and raise alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import limits, schemas
from wakeline.functions.times import seconds_between
from wakeline.models.detector import Detector
from wakeline.operators.folds import max_before
from wakeline.operators.ordering import top_n_per_key
from wakeline.operators.slices import Slices
from wakeline.schemas import BOOLEAN, DOUBLE, STRING, TIMESTAMP
from wakeline.sources import files
from wakeline.sources.tables import read_or_empty
from wakeline.streaming.collector import LakeWriter
from wakeline.streaming.duplicates import new_reports
from wakeline.streaming.runner import read_parquet_stream, start_steps
from wakeline.streaming.tables import BatchTable, history_path, get_latest_rows
from wakeline.streaming.windows import completed_windows
from wakeline.workspace import materialize, run_concurrently

LAKE, SCORES, ALERTS = "lake", "scores", "alerts"

_ALERT = schemas.struct(
    icao24=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP, score=DOUBLE
)
_SCORE = schemas.struct(_ALERT, is_anomaly=BOOLEAN, raises_alert=BOOLEAN)


def start_scoring(
    spark: SparkSession,
    feed: str,
    model: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    quiet_s: int = limits.MAX_GAP_S,
    history: str | None = None,
) -> StreamingQuery:
    """Score the snapshots that land in ``feed``, writing ``lake``, ``scores`` and ``alerts`` under ``output``.

    A single outlier report makes ten consecutive windows anomalous, so an alert is suppressed if the aircraft had
    another anomalous window in the preceding ``quiet_s``. ``history`` may point to a compacted history.
    """
    files.require_disjoint_paths(spark, feed, output)
    detector, history = Detector.load(spark, model), history_path(checkpoint, history)
    lake_writer = LakeWriter(spark, files.join(output, LAKE), checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = completed_windows(
            lake_writer.save(batch_df, batch_id).reports, batch_id, history
        )
        _raise_alerts(
            detector.flag(materialize(detector.score(windows))),
            batch_id,
            output,
            history,
            quiet_s,
        )

    return start_steps(
        new_reports(read_parquet_stream(spark, feed, schemas.SNAPSHOT)),
        checkpoint,
        interval,
        process_batch,
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Return all scored windows."""
    return read_or_empty(spark, files.join(output, SCORES), _SCORE)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the windows that raised an alert."""
    return read_or_empty(spark, files.join(output, ALERTS), _ALERT)


def _raise_alerts(
    scored: DataFrame, batch_id: int, output: str, history: str, quiet_s: int
) -> None:
    spark = scored.sparkSession
    last_anomalies_table = BatchTable(
        spark, files.join(history, "last_anomalies"), scored.schema
    )
    previous_anomalies = get_latest_rows(
        last_anomalies_table.up_to(batch_id - 1), scored.filter("is_anomaly")
    )
    combined = scored.withColumn("fresh", F.lit(True)).unionByName(
        previous_anomalies, allowMissingColumns=True
    )
    is_anomaly = F.col("is_anomaly")
    timeline = Slices.of(combined, ["icao24"], ["window_end"])
    timeline = timeline.accumulate(
        {"previous": max_before(F.when(is_anomaly, F.col("window_end")))}
    ).rows()
    cooldown_elapsed = F.coalesce(
        seconds_between("previous", "window_end") > quiet_s, F.lit(True)
    )
    scores = timeline.filter("fresh").withColumn(
        "raises_alert", is_anomaly & cooldown_elapsed
    )
    scores = BatchTable(spark, files.join(output, SCORES), _SCORE).write(
        scores, batch_id
    )
    latest_anomalies = top_n_per_key(
        combined.filter(is_anomaly).drop("fresh"), ["icao24"], [F.desc("window_end")]
    )
    run_concurrently(
        spark,
        lambda: BatchTable(spark, files.join(output, ALERTS), _ALERT).write(
            scores.filter("raises_alert"), batch_id
        ),
        lambda: last_anomalies_table.write(latest_anomalies, batch_id),
    )
