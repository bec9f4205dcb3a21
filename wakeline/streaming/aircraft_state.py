"""A streaming table of each aircraft's last known state, stored as Parquet and partitioned by address hash."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import limits, schemas
from wakeline.operators import ingest
from wakeline.schemas import INT, LONG, REPORT_ID
from wakeline.sources import files
from wakeline.sources.partitions import upsert
from wakeline.sources.tables import read_or_empty, create_small_df
from wakeline.streaming.duplicates import POLL_MARKER, new_reports
from wakeline.streaming.runner import read_parquet_stream, start_steps
from wakeline.workspace import materialize_with_metrics, run_concurrently

# Aircraft addresses are 24 bits, so a bucket holds at most about half a million rows.
N_BUCKETS = 32

_STATE_COLUMNS = (
    "icao24",
    "snapshot_time",
    "ts",
    "lat",
    "lon",
    "alt",
    "velocity",
    "true_track",
    "on_ground",
)
_STATE = schemas.struct(
    schemas.report_subschema(*_STATE_COLUMNS, *REPORT_ID), bucket=INT
)
_CLOCK = schemas.struct(latest_poll=LONG, bucket=INT)


def start_aircraft_state(
    spark: SparkSession,
    feed: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    lateness_s: int = limits.LANDING_DELAY_S,
) -> StreamingQuery:
    """Upsert one row per aircraft. Every accepted state vector overwrites the row, even if it is late or has nulls.

    Each micro-batch rewrites only the buckets containing its aircraft. Redelivered polls have no effect.
    """
    files.require_disjoint_paths(spark, feed, table)
    stream_df = new_reports(
        read_parquet_stream(spark, feed, schemas.SNAPSHOT), lateness_s
    )
    return start_steps(
        stream_df, checkpoint, interval, functools.partial(_upsert_states, table=table)
    )


def read_aircraft_state(
    spark: SparkSession, table: str, lifetime_s: int = limits.STATE_TTL_S
) -> DataFrame:
    """Read the stored states. A state is ``expired`` if its ``ts`` is over ``lifetime_s`` before the latest poll."""
    (latest_poll,) = (
        read_or_empty(spark, _clock_table_path(table), _CLOCK)
        .agg(F.max("latest_poll"))
        .first()
    )
    age_s = F.lit(latest_poll).cast("long") - F.unix_seconds("ts")
    return read_or_empty(spark, table, _STATE).select(
        *_STATE_COLUMNS, (age_s > lifetime_s).alias("expired")
    )


def _upsert_states(rows: DataFrame, _batch_id: int, table: str) -> None:
    """Upsert aircraft states and the latest poll time. Both keep the latest arrival, so retries are idempotent."""
    spark = rows.sparkSession
    rows, _, latest_poll = materialize_with_metrics(rows, F.max("snapshot_time"))
    bucket = F.pmod(F.xxhash64("icao24"), F.lit(N_BUCKETS))
    updates_df = (
        rows.filter(F.col("seq") != POLL_MARKER).withColumn("bucket", bucket).to(_STATE)
    )
    latest_poll_df = create_small_df(spark, [(latest_poll, 0)], _CLOCK)
    run_concurrently(
        spark,
        lambda: upsert(
            updates_df,
            table,
            "bucket",
            lambda stored, new: ingest.last_reports(stored.unionByName(new)),
        ),
        lambda: upsert(
            latest_poll_df, _clock_table_path(table), "bucket", _merge_latest_poll
        ),
    )


def _clock_table_path(table: str) -> str:
    return files.join(table, "_feed", "clock")


def _merge_latest_poll(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("bucket")
        .agg(F.max("latest_poll").alias("latest_poll"))
    )
