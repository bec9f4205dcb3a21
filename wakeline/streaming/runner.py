"""Helpers for starting file streams. Spark's checkpoint is the only record of what a job has read and committed.

File order does not reflect poll order: files are written by parallel tasks, and their timestamps are copy times.
Each micro-batch therefore reads all available files and sorts their rows itself, so a stream's event time never
advances past a poll that has landed but has not been read.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wakeline.session import session_settings
from wakeline.sources import files
from wakeline.workspace import scratch_space

# Timed-out state emits no rows, so eviction can wait for the next micro-batch with input.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files under ``path``, including subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(str(path))
    )


def start_steps(
    stream: DataFrame,
    checkpoint: str,
    interval: str | None,
    step: Callable[[DataFrame, int], Any],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``step`` with each micro-batch and its id. Spark retries an uncommitted one on restart.

    Without a trigger ``interval`` such as ``"30 seconds"``, the query processes all available data and stops.
    """
    # Stateful streams disable AQE in their session. Steps are batch jobs and need it to size their output files.
    batch_settings = {_AQE_ENABLED_KEY: stream.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, batch_settings), scratch_space(
            batch_df.sparkSession
        ):
            step(batch_df, batch_id)

    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.option("checkpointLocation", str(checkpoint))
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
    )
    with session_settings(stream.sparkSession, _STREAM_SETTINGS):
        return writer.outputMode(output_mode).start()


def last_committed_batch_id(spark: SparkSession, checkpoint: str) -> int:
    """Return the id of the last committed micro-batch, or -1 if there is none."""
    commit_files = files.list_child_names(spark, files.join(checkpoint, "commits"))
    return max((int(name) for name in commit_files if name.isdigit()), default=-1)
