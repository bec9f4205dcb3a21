"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.cleaning import clean_reports
from wakeline.sources import files
from wakeline.sources.feed import read_snapshots
from wakeline.sources.lake import read_reports


def path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return files.join(data_dir, f"{table}.parquet")


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored reports."""
    return read_reports(spark, path(data_dir, "reports"))


def new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports pending ingestion into the lake."""
    return read_reports(spark, path(data_dir, "new_reports"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored reports and apply the cleaning rules."""
    return clean_reports(reports(spark, data_dir))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all decoded feed snapshots."""
    return read_snapshots(spark, path(data_dir, "snapshots"))
