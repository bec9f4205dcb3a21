"""Plain Parquet tables partitioned by the id of the micro-batch that wrote each row.

A micro-batch reads earlier partitions and overwrites its own, so retries are idempotent. Jobs that need per-aircraft
ordering keep their small state in these tables and run the sliced batch operators on it. This avoids skew: a stateful
operator would send all of an aircraft's rows to one task, and one address can account for a third of the feed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.functions.times import HOUR_S, period_index
from wakeline.sources import files
from wakeline.sources.partitions import partitioned_writer, rebalance_by_partition
from wakeline.sources.tables import (
    NoInputError,
    read_or_empty,
    read_table,
    create_small_df,
    store,
)
from wakeline.streaming.runner import last_committed_batch_id

MICRO_BATCH = "micro_batch"


def with_micro_batch_field(schema: StructType) -> StructType:
    """Return ``schema`` with the micro-batch id field appended."""
    return schemas.struct(schema, **{MICRO_BATCH: schemas.LONG})


def get_latest_rows(df: DataFrame, aircraft: DataFrame | None = None) -> DataFrame:
    """Return each aircraft's rows from the latest micro-batch that contains it, optionally limited to ``aircraft``."""
    if aircraft is not None:
        df = df.join(aircraft.select("icao24").distinct(), "icao24", "left_semi")
    is_latest = F.col(MICRO_BATCH) == F.max(MICRO_BATCH).over(
        Window.partitionBy("icao24")
    )
    return (
        df.withColumn("_newest", is_latest)
        .filter("_newest")
        .drop("_newest", MICRO_BATCH)
    )


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned as ``micro_batch=<id>``. Every micro-batch writes a partition, even if it is empty."""

    spark: SparkSession
    path: str
    schema: StructType
    write_options: Mapping[str, object] | None = None

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch's partition, overwriting any earlier attempt, and return the stored rows."""
        return store(
            df.select(*self.schema.names), self._folder(batch_id), self.write_options
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a micro-batch's partition exists, even if only partially written."""
        return files.exists(self.spark, self._folder(batch_id))

    def of(self, batch_id: int) -> DataFrame:
        """Read one completed micro-batch. The id -1 returns an empty DataFrame."""
        self._require(batch_id)
        return read_or_empty(self.spark, self._folder(batch_id), self.schema)

    def up_to(self, batch_id: int) -> DataFrame:
        """Read a completed micro-batch and all earlier ones, including the ``micro_batch`` column."""
        self._require(batch_id)
        return read_or_empty(
            self.spark, self.path, with_micro_batch_field(self.schema)
        ).filter(F.col(MICRO_BATCH) <= batch_id)

    def _folder(self, batch_id: int) -> str:
        return files.join(self.path, f"{MICRO_BATCH}={batch_id}")

    def _require(self, batch_id: int) -> None:
        if batch_id >= 0 and not self.has(batch_id):
            raise NoInputError(
                f"{self.path} lacks micro-batch {batch_id}, so it does not belong to this checkpoint."
            )


@dataclass(frozen=True)
class HourlyTable:
    """A table partitioned as ``hour=<n>/micro_batch=<id>``, for short-lived rows.

    Hour partitions that the stream has advanced past are never read again and can be deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int, epoch_seconds: Column) -> None:
        """Write a micro-batch's rows, partitioned by the hour of ``epoch_seconds``."""
        partition_columns = {
            "hour": period_index(epoch_seconds, HOUR_S),
            MICRO_BATCH: F.lit(batch_id),
        }
        rebalanced = rebalance_by_partition(
            df.withColumns(partition_columns).select(
                *self.schema.names, *partition_columns
            ),
            ["hour"],
        )
        partitioned_writer(
            rebalanced, list(partition_columns), only_own_folders=True
        ).parquet(self.path, mode="overwrite")

    def up_to(
        self, batch_id: int, first_second: int, last_second: float = math.inf
    ) -> DataFrame:
        """Like ``BatchTable.up_to``, but read only the whole hour partitions that overlap a range of epoch seconds."""
        parsed_names = (
            name.partition("=")
            for name in files.list_child_names(self.spark, self.path)
        )
        hour_starts = (
            int(value) * HOUR_S for key, _, value in parsed_names if key == "hour"
        )
        matching_starts = [
            start
            for start in hour_starts
            if first_second < start + HOUR_S and start <= last_second
        ]
        if not matching_starts:
            return create_small_df(self.spark, [], with_micro_batch_field(self.schema))
        reader = self.spark.read.schema(with_micro_batch_field(self.schema)).option(
            "basePath", self.path
        )
        df = reader.parquet(
            *(
                files.join(self.path, f"hour={start // HOUR_S}")
                for start in matching_starts
            )
        )
        return df.filter(F.col(MICRO_BATCH) <= batch_id).drop("hour")


def history_path(checkpoint: str, history: str | None) -> str:
    """Return the path of a job's permanent per-aircraft state: ``history`` if set, otherwise under its checkpoint."""
    return history or files.join(checkpoint, "history")


def compact_history(
    spark: SparkSession, checkpoint: str, output: str, history: str | None = None
) -> None:
    """Copy a stopped job's history to ``output`` without superseded rows. Restart with that path as ``history``.

    The streaming segment, window and scoring jobs scan their full history every micro-batch, so run this periodically.
    """
    source = history_path(checkpoint, history)
    last_batch_id = last_committed_batch_id(spark, checkpoint)
    files.require_disjoint_paths(spark, source, output)
    if last_batch_id < 0 or not (table_names := files.list_child_names(spark, source)):
        raise NoInputError(f"No history of a finished micro-batch found at {source}.")
    for name in table_names:
        schema = read_table(
            spark, files.join(source, name, f"{MICRO_BATCH}={last_batch_id}")
        ).schema
        latest_rows = get_latest_rows(
            BatchTable(spark, files.join(source, name), schema).up_to(last_batch_id)
        )
        BatchTable(spark, files.join(output, name), schema).write(
            latest_rows, last_batch_id
        )
