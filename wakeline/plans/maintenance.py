"""Report lake maintenance: importing, compacting, merging late-arriving files and repairing rates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.operators import quality
from wakeline.operators.ingest import dedup_reports
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.tracks import sort_tracks
from wakeline.schemas import ARRIVAL_ORDER, MESSAGE_KEY, RATES, REPORT_ID
from wakeline.sources import files
from wakeline.sources import lake as lake_io
from wakeline.sources.lake import PARTITION_COLUMNS, read_reports
from wakeline.sources.partitions import (
    commit_staged_partitions,
    get_partition_paths,
    overwrite_partitions,
)
from wakeline.sources.tables import read_or_empty, store
from wakeline.workspace import materialize, scratch_space

log = logging.getLogger(__name__)


def compact_lake(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Compact small poll files into sorted files with non-overlapping ranges of aircraft and time.

    Columns with mismatched types in some files are cast to the declared schema.
    """
    files.require_disjoint_paths(spark, lake, output)
    compacted = store(sort_tracks(read_reports(spark, lake)), output)
    log.info(
        "Compacted %d files into %d.",
        lake_io.count_files(spark, lake),
        lake_io.count_files(spark, output),
    )
    return compacted


def deduplicate_lake(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Write an hourly partitioned lake that keeps the first report to arrive per aircraft and message time."""
    files.require_disjoint_paths(spark, lake, output)
    lake_io.write_reports(dedup_reports(read_reports(spark, lake)), output)
    return lake_io.read_stored_reports(spark, output)


def merge_reports(spark: SparkSession, new_files: str, lake: str) -> DataFrame:
    """Upsert report files into a deduplicated lake, keeping the earliest arrival of each message.

    Only partitions that gain or lose a report are rewritten, and an interrupted merge is safe to rerun.
    Returns the lake with this run's ``outcome``: ``inserted``, ``replaced`` or ``unchanged``.
    """
    files.require_disjoint_paths(spark, new_files, lake)
    commit_staged_partitions(spark, lake)
    join_keys = list(MESSAGE_KEY)
    with scratch_space(spark):
        candidates = materialize(dedup_reports(read_reports(spark, new_files)))
        changes = store(
            _select_upsert_rows(candidates, lake), files.join(lake, "_merges", "latest")
        )
    n_changes = changes.count()
    outcomes = broadcast_if_small(changes.select(*join_keys, "outcome"), n_changes)

    if n_changes:
        snapshot_times = changes.select(
            F.explode(F.array("snapshot_time", "old_snapshot_time")).alias(
                "snapshot_time"
            )
        )
        partitions = get_partition_paths(
            lake_io.with_partition_columns(snapshot_times.dropna()), PARTITION_COLUMNS
        )
        existing_paths = [
            path
            for partition in partitions
            if files.exists(spark, path := files.join(lake, partition))
        ]
        unchanged = lake_io.read_partitions(spark, existing_paths).join(
            outcomes, join_keys, "left_anti"
        )
        merged = changes.select(*schemas.REPORT.names).unionByName(unchanged)
        overwrite_partitions(
            lake_io.partition_reports(merged), lake, PARTITION_COLUMNS, partitions
        )
        log.info("Merged %d reports into %d folders.", n_changes, len(partitions))

    result = (
        lake_io.read_stored_reports(spark, lake)
        .join(outcomes, join_keys, "left")
        .fillna("unchanged", ["outcome"])
    )
    return result.select(*schemas.REPORT.names, "outcome")


def _select_upsert_rows(candidates: DataFrame, lake: str) -> DataFrame:
    """Return candidates that are missing from the lake or arrived before the stored report with the same key."""
    join_keys = list(MESSAGE_KEY)
    n_candidates, min_ts, max_ts = candidates.agg(
        F.count("*"), F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    in_range = F.col("ts").between(
        *(F.timestamp_micros(F.lit(ts).cast("long")) for ts in (min_ts, max_ts))
    )
    existing_reports = (
        lake_io.read_stored_reports(candidates.sparkSession, lake)
        .filter(in_range)
        .join(
            broadcast_if_small(candidates.select(join_keys), n_candidates),
            join_keys,
            "left_semi",
        )
        .select(*join_keys, F.struct(*ARRIVAL_ORDER).alias("rival"))
    )
    existing_arrival = F.col("rival")
    outcome = F.when(existing_arrival.isNull(), "inserted").when(
        F.struct(*ARRIVAL_ORDER) < existing_arrival, "replaced"
    )
    joined = candidates.join(existing_reports, join_keys, "left")
    joined = joined.withColumns(
        {"outcome": outcome, "old_snapshot_time": existing_arrival["snapshot_time"]}
    )
    return joined.dropna(subset="outcome").drop("rival")


def repair_rates(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Write a copy of the lake with invalid motion rates corrected, and return the corrections.

    Corrected reports keep their original rates in extra columns, which report readers ignore.
    """
    files.require_disjoint_paths(spark, lake, output)
    repaired = quality.repair_rates(read_reports(spark, lake))
    lake_io.write_reports(repaired, output)
    corrections = read_or_empty(spark, output, repaired.schema).filter(
        F.col(quality.OLD_RATES[0]).isNotNull()
    )
    return corrections.select(*REPORT_ID, *MESSAGE_KEY, *RATES, *quality.OLD_RATES)
