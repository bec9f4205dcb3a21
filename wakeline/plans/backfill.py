"""Batch jobs that process an archive of raw feed responses."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.operators import ingest
from wakeline.sources import feed, files
from wakeline.sources.lake import append_reports, read_stored_reports
from wakeline.sources.tables import store
from wakeline.workspace import materialize, materialize_with_metrics, scratch_space

log = logging.getLogger(__name__)

SKIPPED_RESPONSES = "skipped_responses"
TOTALS_FILE = "totals.json"


def backfill_reports(spark: SparkSession, archive: str, lake: str) -> DataFrame:
    """Load an archive into the hourly partitioned lake: validate, deduplicate, and derive motion rates.

    Reruns append only missing reports. Skipped responses and the saved row count are
    recorded under ``backfill_log_path(archive, lake)``.
    """
    files.require_disjoint_paths(spark, archive, lake)
    log_dir = backfill_log_path(archive, lake)
    with scratch_space(spark):
        decoded = materialize(
            feed.decode_responses(feed.read_responses(spark, archive))
        )
        _write_skipped_responses(decoded, log_dir)
        # Duplicate responses contain the same messages, so deduplicating reports handles them too.
        reports = ingest.dedup_reports(
            ingest.to_valid_reports(feed.flatten_snapshots(decoded, "response_id"))
        )
        reports, n_reports, *time_range = materialize_with_metrics(
            reports, F.min("snapshot_time"), F.max("snapshot_time")
        )
        if n_reports:
            append_reports(
                ingest.derive_rates(reports, n_rows=n_reports).select(
                    *schemas.REPORT.names
                ),
                lake,
                [tuple(time_range)],
            )
    files.write_json(
        spark,
        files.join(log_dir, TOTALS_FILE),
        {"archive": str(archive), "total_saved": n_reports},
    )
    log.info("Saved %d reports from %s.", n_reports, archive)
    return read_stored_reports(spark, lake)


def backfill_log_path(archive: str, lake: str) -> str:
    """Return an archive's backfill log directory, which is inside the lake but hidden from its readers."""
    return files.join(
        lake, "_backfills", hashlib.sha256(str(archive).encode()).hexdigest()[:16]
    )


def extract_vectors(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write an archive's unfiltered state vectors so that alternative ingest rules can be tested on them."""
    files.require_disjoint_paths(spark, archive, output)
    with scratch_space(spark):
        decoded = feed.decode_responses(
            feed.read_responses(spark, archive)
        ).dropDuplicates(["response_id"])
        decoded = materialize(decoded)
        _write_skipped_responses(decoded, output)
        vectors = feed.flatten_snapshots(decoded, "response_id").withColumnRenamed(
            "batch_id", "response_id"
        )
        return store(vectors, files.join(output, "state_vectors"))


def quarantine_vectors(spark: SparkSession, snapshots: str, output: str) -> DataFrame:
    """Write every state vector that the collector rejects, with all its fields and the rejection reason."""
    files.require_disjoint_paths(spark, snapshots, output)
    rejected = ingest.find_rejected_vectors(
        feed.flatten_snapshots(feed.read_snapshots(spark, snapshots))
    )
    return store(rejected.withColumnRenamed("batch_id", "poll_id"), output)


def _write_skipped_responses(decoded: DataFrame, output_dir: str) -> None:
    skipped = decoded.filter(F.col("outcome") != feed.GOOD).drop("states").distinct()
    store(skipped, files.join(output_dir, SKIPPED_RESPONSES))
