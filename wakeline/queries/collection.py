"""Queries for ingesting reports from the feed and checking their data quality."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import quality
from wakeline.plans import backfill, responses
from wakeline.queries import inputs
from wakeline.sources import feed
from wakeline.workspace import new_temp_path


def backfill_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived feed responses into a lake partitioned by hour and return its reports."""
    reports = backfill.backfill_reports(
        spark, inputs.path(data_dir, "feed_responses"), new_temp_path(spark, "lake")
    )
    return reports.withColumnRenamed("batch_id", "response_id")


def parse_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state vectors of the archived responses as a typed, unfiltered table."""
    return backfill.extract_vectors(
        spark, inputs.path(data_dir, "feed_responses"), new_temp_path(spark, "vectors")
    )


def read_response_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export archived responses as JSON and load them back: their vectors, plus a row per empty or failed response."""
    responses_dir = new_temp_path(spark, "responses")
    responses.export_responses(
        spark, inputs.path(data_dir, "feed_responses"), responses_dir
    )
    return responses.load_responses(
        spark, responses_dir, new_temp_path(spark, "vectors")
    )


def rejected_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the state vectors that the collector drops, with the reason for each."""
    rejected = backfill.quarantine_vectors(
        spark, inputs.path(data_dir, "snapshots"), new_temp_path(spark, "rejected")
    )
    measurement_columns = ("latitude", "longitude", "velocity", "baro_altitude")
    return rejected.select(
        "poll_id",
        "seq",
        "snapshot_time",
        "ts",
        "icao24",
        *measurement_columns,
        "reason"
    )


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed and empty poll counts and the longest feed outage per hour."""
    archive = feed.read_responses(spark, inputs.path(data_dir, "feed_responses"))
    return quality.feed_health_by_hour(feed.decode_responses(archive))


def message_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between event time and arrival time of reports per hour."""
    return quality.message_delay_by_hour(inputs.reports(spark, data_dir))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order reports that arrived after a newer report from the same aircraft."""
    return quality.late_reports(inputs.reports(spark, data_dir))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages in the lake and report whether their values conflict."""
    return quality.duplicate_reports(inputs.reports(spark, data_dir))
