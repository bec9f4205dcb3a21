"""Data quality checks for ingestion: outages, latency, late and duplicate messages, and incorrect rates."""

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.motion import motion_rates
from wakeline.functions.times import HOUR_S, period_start, seconds_between
from wakeline.operators.folds import last_before, max_before
from wakeline.operators.quantiles import summarize
from wakeline.operators.slices import Slices
from wakeline.operators.tracks import as_tracks
from wakeline.schemas import ARRIVAL_ORDER, MESSAGE_KEY, RATES, REPORT_ID
from wakeline.sources import feed
from wakeline.workspace import materialize

OLD_RATES = tuple(f"old_{name}" for name in RATES)

_MESSAGE_CONTENT = ("lat", "lon", "alt", "velocity", "true_track", "on_ground")
_RATE_TOLERANCE = 1e-6


def feed_health_by_hour(decoded: DataFrame) -> DataFrame:
    """Return hourly counts of failed, empty and successful polls, and the longest gap between successful ones."""
    polls = decoded.select(
        "response_id",
        "received_at",
        "outcome",
        F.array_size("states").alias("n_vectors"),
    )
    hour = period_start(F.unix_seconds("received_at"), HOUR_S)
    polls = materialize(polls.distinct()).withColumn("hour_start", hour)
    outcome = F.col("outcome")
    counts = polls.groupBy("hour_start").agg(
        F.count("*").alias("n_responses"),
        F.count_if(outcome.isin(feed.FAILED, feed.UNREADABLE)).alias("n_failed"),
        F.count_if(outcome == feed.EMPTY).alias("n_empty"),
        F.count_if(outcome == feed.GOOD).alias("n_good"),
        F.coalesce(F.sum("n_vectors"), F.lit(0)).alias("n_vectors"),
    )
    successful = Slices.of(
        polls.filter(outcome == feed.GOOD), [], ["received_at", "response_id"], behind=1
    )
    gaps = successful.with_columns(
        {"wait": seconds_between(successful.lag("received_at"), "received_at")}
    ).rows()
    return counts.join(
        gaps.groupBy("hour_start").agg(F.max("wait").alias("longest_wait_s")),
        "hour_start",
        "left",
    )


def message_delay_by_hour(reports: DataFrame) -> DataFrame:
    """Summarize report latency per hour and count reports whose message time is outside their hourly partition."""
    arrival_s = F.col("snapshot_time")
    message_s = F.unix_seconds("ts")
    delays = reports.select(
        period_start(arrival_s, HOUR_S).alias("hour_start"),
        (period_start(message_s, HOUR_S) != period_start(arrival_s, HOUR_S)).alias(
            "strayed"
        ),
        (arrival_s - message_s).alias("value"),
    )
    hour_mismatches = delays.groupBy("hour_start").agg(
        F.count_if("strayed").alias("other_hour")
    )
    summary = summarize(
        delays, ["hour_start"], {"median_delay": 0.5, "p99_delay": 0.99}
    )
    return summary.join(hour_mismatches, "hour_start").select(
        "hour_start",
        F.col("n").alias("n_reports"),
        "other_hour",
        F.col("min_value").cast("long").alias("min_delay"),
        F.col("max_value").cast("long").alias("max_delay"),
        F.col("mean").alias("mean_delay"),
        "median_delay",
        "p99_delay",
    )


def late_reports(reports: DataFrame) -> DataFrame:
    """Return reports that arrived after a newer report from the same aircraft, with their lateness."""
    arrivals = Slices.of(reports, ["icao24"], ARRIVAL_ORDER).accumulate(
        {"newest_ts": max_before(F.col("ts"))}
    )
    message_s = F.unix_seconds("ts")
    late = arrivals.rows().filter(F.col("ts") < F.col("newest_ts"))
    return late.select(
        *REPORT_ID,
        *MESSAGE_KEY,
        "newest_ts",
        (F.unix_seconds("newest_ts") - message_s).alias("behind_s"),
        (F.col("snapshot_time") - message_s).alias("delay_s"),
    )


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Return the messages stored more than once, with counts of their copies and distinct versions."""
    # Duplicates are adjacent in track order. Filtering to them first keeps the distinct aggregations small.
    tracks = as_tracks(reports, ahead=1)
    is_duplicate = F.col("ts").isin(tracks.lag("ts"), tracks.lead("ts"))
    duplicates = (
        tracks.with_columns({"repeated": is_duplicate}).rows().filter("repeated")
    )
    return duplicates.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("n_copies"),
        F.count_distinct("batch_id").alias("n_files"),
        F.count_distinct(F.struct(*_MESSAGE_CONTENT)).alias("n_versions"),
        F.min("snapshot_time").alias("first_snapshot_time"),
        F.max("snapshot_time").alias("last_snapshot_time"),
    )


def repair_rates(reports: DataFrame, ttl_s: int = limits.STATE_TTL_S) -> DataFrame:
    """Recompute rates in message time order, which is unaffected by restarts and late reports.

    Returns every report, but only the first copy of a message is used or updated. Updated rows
    keep their original rates in ``OLD_RATES``, which are null for all other rows.
    """
    tracks = Slices.of(reports, ["icao24"], ("ts", *ARRIVAL_ORDER), behind=1)
    tracks = tracks.with_columns(
        {"first_copy": ~F.col("ts").eqNullSafe(tracks.lag("ts"))}
    )
    motion = F.when(
        F.col("first_copy"), F.struct("ts", "velocity", "alt", "true_track")
    )
    with_previous = tracks.accumulate({"previous": last_before(motion)}).rows()

    previous = F.col("previous")
    rates = motion_rates(
        previous.getField, seconds_between(previous["ts"], "ts") <= ttl_s
    )
    differs = functools.reduce(
        operator.or_,
        (F.abs(rates[name] - F.col(name)) > _RATE_TOLERANCE for name in RATES),
    )
    needs_repair = F.col("spoiled")
    old = {
        old_name: F.when(needs_repair, F.col(name))
        for old_name, name in zip(OLD_RATES, RATES, strict=True)
    }
    new = {
        name: F.when(needs_repair, rates[name]).otherwise(F.col(name)) for name in RATES
    }
    flagged = with_previous.withColumn("spoiled", F.col("first_copy") & differs)
    return flagged.withColumns(old | new).select(*reports.columns, *old)
