"""Live feed health metrics (failed, empty and good responses, and outages) from a per-minute streaming aggregation.

Spark's state store holds one key per response and one row of totals per minute. There is no watermark, so a response
is counted in its own minute however late it arrives, and may close a previously reported outage. A gap of over a minute
always crosses a minute boundary, so each minute's first and last good response identify all outages exactly.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import schemas
from wakeline.functions.times import (
    DAY_S,
    HOUR_S,
    period_index,
    period_start,
    seconds_between,
)
from wakeline.operators.slices import Slices
from wakeline.schemas import LONG, TIMESTAMP
from wakeline.sources import feed, files
from wakeline.sources.partitions import upsert
from wakeline.sources.tables import read_or_empty
from wakeline.streaming.runner import read_parquet_stream, start_steps
from wakeline.workspace import materialize

_MINUTE_S = 60
_COUNTS = ("n_responses", "n_failed", "n_empty", "n_good", "n_vectors")
_MINUTE = schemas.struct(
    minute=LONG,
    **dict.fromkeys(_COUNTS, LONG),
    first_good=TIMESTAMP,
    last_good=TIMESTAMP,
    day=LONG,
)


def start_feed_health(
    spark: SparkSession,
    responses: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains per-minute totals of raw responses, deduplicated by ``response_id``.

    Each micro-batch rewrites only the day partitions that contain updated minutes.
    """
    files.require_disjoint_paths(spark, responses, table)
    decoded = feed.decode_responses(
        read_parquet_stream(spark, responses, schemas.FEED_RESPONSE)
    )
    polls = decoded.select(
        "response_id",
        "received_at",
        "outcome",
        F.array_size("states").alias("n_vectors"),
    )
    outcome = F.col("outcome")
    minute = period_index(F.unix_seconds("received_at"), _MINUTE_S)
    good_received_at = F.when(outcome == feed.GOOD, F.col("received_at"))
    minute_totals = (
        polls.dropDuplicates(["response_id"])
        .groupBy(minute.alias("minute"))
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(outcome.isin(feed.FAILED, feed.UNREADABLE)).alias("n_failed"),
            F.count_if(outcome == feed.EMPTY).alias("n_empty"),
            F.count(good_received_at).alias("n_good"),
            F.sum(F.zeroifnull("n_vectors")).alias("n_vectors"),
            F.min(good_received_at).alias("first_good"),
            F.max(good_received_at).alias("last_good"),
        )
    )
    upsert_batch = functools.partial(_upsert_minutes, table=table)
    return start_steps(
        minute_totals, checkpoint, interval, upsert_batch, output_mode="update"
    )


def read_outages(
    spark: SparkSession, table: str, longer_than_s: int = _MINUTE_S
) -> DataFrame:
    """Return gaps between good responses exceeding ``longer_than_s`` (at least 60): ``began``, ``ended``, ``wait_s``."""
    if longer_than_s < _MINUTE_S:
        raise ValueError(
            f"Totals by minute cannot show all waits of over {longer_than_s} s."
        )
    good_minutes = Slices.of(
        read_or_empty(spark, table, _MINUTE).filter(F.col("n_good") > 0),
        [],
        ["minute"],
        behind=1,
    )
    gaps = good_minutes.with_columns(
        {"began": good_minutes.lag("last_good"), "ended": F.col("first_good")}
    ).rows()
    gaps = gaps.select(
        "began", "ended", seconds_between("began", "ended").alias("wait_s")
    )
    return gaps.filter(F.col("wait_s") > longer_than_s)


def read_feed_health(
    spark: SparkSession, table: str, longer_than_s: int = _MINUTE_S
) -> DataFrame:
    """Return totals for each hour with a response, plus the count and maximum duration of outages ending in it."""
    hour = period_start(F.col("minute") * _MINUTE_S, HOUR_S).alias("hour_start")
    counts = (
        read_or_empty(spark, table, _MINUTE)
        .groupBy(hour)
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )
    end_hour = period_start(F.unix_seconds("ended"), HOUR_S).alias("hour_start")
    outages = read_outages(spark, table, longer_than_s).groupBy(end_hour)
    outages = outages.agg(
        F.count("*").alias("n_outages"), F.max("wait_s").alias("longest_outage_s")
    )
    return counts.join(outages, "hour_start", "left").fillna({"n_outages": 0})


def _upsert_minutes(minutes: DataFrame, _batch_id: int, table: str) -> None:
    """Upsert per-minute totals. Rows are full aggregates from Spark's state, so replaying a batch is idempotent."""
    updates = materialize(
        minutes.withColumn("day", period_index(F.col("minute") * _MINUTE_S, DAY_S)).to(
            _MINUTE
        )
    )
    upsert(
        updates,
        table,
        "day",
        lambda existing, new: existing.join(new, "minute", "left_anti").unionByName(
            new
        ),
    )
