"""Queries over a single-machine collector's output files, archived in the ``poll_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.windows import window_steps
from wakeline.plans import poll_files
from wakeline.queries import inputs
from wakeline.sources.lake import write_reports
from wakeline.sources.poll_files import PollFiles
from wakeline.workspace import new_temp_path


def import_poll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a lake with the stored reports, import the poll files, and return the newly added reports."""
    lake_path = new_temp_path(spark, "lake")
    write_reports(inputs.reports(spark, data_dir), lake_path)
    return poll_files.import_poll_files(
        spark, inputs.path(data_dir, "poll_files"), lake_path
    )


def preprocess_poll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten-report sliding windows directly from the poll files and return their steps."""
    polls = PollFiles.read(spark, inputs.path(data_dir, "poll_files"))
    return window_steps(
        poll_files.write_poll_windows(polls, new_temp_path(spark, "windows"))
    )


def profile_poll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the poll files and summarise file sizes, track lengths and segment lengths."""
    return poll_files.profile_poll_files(
        spark, inputs.path(data_dir, "poll_files"), new_temp_path(spark, "profile")
    )


def quick_look(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the poll files and return the rows of ten randomly sampled files, flagging ten of their aircraft."""
    return poll_files.quick_look(
        spark, inputs.path(data_dir, "poll_files"), new_temp_path(spark, "look")
    )
