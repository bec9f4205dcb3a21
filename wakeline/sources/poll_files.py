"""Directories written by a single-node pandas collector: one small file per poll, without key columns.

Files are stored at ``y=YYYY/m=MM/d=DD/h=HH/batch_MMSS_<microseconds>.parquet`` in the collector's local time. Each
holds the 13 observation columns, with the time column named ``timestamp``, in the types pandas inferred for that poll.
Files are read as binary and decoded on executors, so neither schema drift nor corrupt files fail a job.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from wakeline import schemas
from wakeline.schemas import LONG, STRING
from wakeline.sources import files, whole_files
from wakeline.sources.tables import read_table, create_small_df
from wakeline.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_FILE_SUFFIX = ".parquet"
_WRITE_TIME_PATTERN = r"(?s)^(?:.*/)?y=(\d{4})/m=(\d\d)/d=(\d\d)/h=(\d\d)/batch_(\d\d)(\d\d)_(\d{6})\.parquet$"
_COLUMNS = ["timestamp" if name == "ts" else name for name in schemas.OBSERVATION.names]
_OBSERVATION_ARROW_SCHEMA = to_arrow_schema(schemas.OBSERVATION)
_DECODED_SCHEMA = schemas.struct(
    path=STRING,
    n_bytes=LONG,
    error=STRING,
    types=ArrayType(STRING),
    rows=ArrayType(schemas.OBSERVATION),
)
_DECODED_ARROW_SCHEMA = to_arrow_schema(_DECODED_SCHEMA)


class PollFolder:
    """All ``.parquet`` data files under a collector's directory, including unreadable ones.

    A ``source`` that itself ends in ``.parquet`` is read as an archive: a table of each file's ``path`` and ``content``.
    """

    def __init__(self, spark: SparkSession, source: str):
        self._spark = spark
        self._root = whole_files.require_input(spark, source)
        self._archive = (
            read_table(spark, source) if str(source).endswith(_FILE_SUFFIX) else None
        )

    def names(self) -> DataFrame:
        """Return each file's ``path`` relative to the directory, without opening the files."""
        if self._archive is not None:
            return _filter_data_files(self._archive).select("path")
        listing_df = _filter_data_files(whole_files.list_files(self._spark, self._root))
        return listing_df.select(whole_files.relative_path(self._root).alias("path"))

    def decode(self) -> DataFrame:
        """Decode each file into ``path``, ``n_bytes`` and either an ``error`` or its stored ``types`` and ``rows``."""
        files_df = (
            whole_files.read_files(self._spark, self._root, _FILE_SUFFIX)
            if self._archive is None
            else self._archive
        )
        return _decode_poll_files(_filter_data_files(files_df))

    def decode_some(self, paths: Sequence[str]) -> DataFrame:
        """Like ``decode``, but open only ``paths``, a small subset of those returned by ``names``."""
        if not paths:
            return create_small_df(self._spark, [], _DECODED_SCHEMA)
        if self._archive is not None:
            return _decode_poll_files(
                self._archive.where(F.col("path").isin(list(paths)))
            )
        files_df = whole_files.open_files(
            self._spark, [files.join(self._root, path) for path in paths]
        )
        contents_df = files_df.select(
            whole_files.relative_path(self._root).alias("path"), "content"
        )
        requested_df = create_small_df(
            self._spark, zip(paths), schemas.struct(path=STRING)
        )
        empty_files_df = requested_df.join(
            contents_df.select("path"), "path", "left_anti"
        )
        return _decode_poll_files(
            contents_df.unionByName(empty_files_df, allowMissingColumns=True)
        )


@dataclass(frozen=True)
class PollFiles:
    """A collector's decoded, materialized files. ``table`` has one row per file, with an ``error`` or its ``rows``."""

    table: DataFrame
    n_found: int
    n_readable: int
    n_rows: int

    @classmethod
    def read(cls, spark: SparkSession, source: str, time_zone: str = "UTC") -> Self:
        """Decode the ``.parquet`` files in ``source``. ``time_zone`` is the collector's time zone.

        A file is unreadable if its content is missing or corrupt, it lacks a column, or its path has no timestamp.
        """
        return cls.of(PollFolder(spark, source).decode(), time_zone)

    @classmethod
    def of(cls, decoded_df: DataFrame, time_zone: str = "UTC") -> Self:
        """Like ``read``, but for the output of ``PollFolder.decode`` or a micro-batch of ``stream_poll_files``."""
        files_df = decoded_df.withColumn("written_at", written_at(time_zone))
        path_error = F.when(F.col("written_at").isNull(), "The path names no time.")
        is_readable = F.col("error").isNull()
        metrics = F.count_if(is_readable), F.zeroifnull(
            F.sum(F.when(is_readable, F.size("rows")))
        )
        polls = cls(
            *materialize_with_metrics(
                files_df.withColumn("error", F.coalesce("error", path_error)), *metrics
            )
        )
        log.info(
            "Found %d poll files; %d readable ones hold %d rows.",
            polls.n_found,
            polls.n_readable,
            polls.n_rows,
        )
        return polls

    def readable(self, id_offset: int = 0) -> DataFrame:
        """Return readable files with a ``batch_id``: the path's timestamp in epoch microseconds plus ``id_offset``."""
        return self.table.where(F.col("error").isNull()).withColumn(
            "batch_id", F.unix_micros("written_at") + id_offset
        )

    def unreadable(self) -> DataFrame:
        """Return the unreadable files with their size and ``error``."""
        return self.table.where(F.col("error").isNotNull()).select(
            "path", "n_bytes", "error"
        )

    def reports(self, id_offset: int = 0) -> DataFrame:
        """Explode files into reports. ``snapshot_time`` and ``batch_id`` come from the path, ``seq`` from row order."""
        snapshot_time = F.unix_seconds("written_at").alias("snapshot_time")
        rows_df = self.readable(id_offset).select(
            "batch_id", snapshot_time, F.posexplode("rows").alias("seq", "row")
        )
        return rows_df.select("batch_id", "seq", "snapshot_time", "row.*")

    def stored_types(self) -> DataFrame:
        """Count the readable files by column name and stored type."""
        types = F.explode(F.map_from_arrays(F.lit(_COLUMNS), "types")).alias(
            "column_name", "stored_type"
        )
        return (
            self.readable()
            .select(types)
            .groupBy("column_name", "stored_type")
            .agg(F.count("*").alias("n_files"))
        )


def written_at(time_zone: str = "UTC") -> Column:
    """Parse the write timestamp from a file's ``path`` in ``time_zone``; null if the path has no valid timestamp."""
    return F.regexp_replace(
        "path", _WRITE_TIME_PATTERN, f"$1-$2-$3 $4:$5:$6.$7 {time_zone}"
    ).try_cast("timestamp")


def stream_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream data files as they arrive, decoded as in ``PollFolder.decode``. Streams skip zero-byte files."""
    return _decode_poll_files(
        whole_files.stream_files(spark, folder, f"*{_FILE_SUFFIX}")
    )


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write each archived ``content`` unchanged to its ``path``. Null content produces an empty file."""
    path = F.col("path")
    traversal_error = F.raise_error(
        F.concat(F.lit("An archived path leads out of the folder: "), path)
    )
    safe_path = F.when(path.rlike(r"^/|(^|/)\.\.(/|$)"), traversal_error).otherwise(
        path
    )
    repartitioned_df = archive.repartition(
        archive.sparkSession.sparkContext.defaultParallelism, "path"
    )
    whole_files.write_files(
        repartitioned_df.select(safe_path.alias("name"), "content"), folder
    )


def _filter_data_files(files_df: DataFrame) -> DataFrame:
    return files_df.where(F.col("path").endswith(_FILE_SUFFIX))


def _decode_poll_files(files_df: DataFrame) -> DataFrame:
    return files_df.select("path", "content").mapInArrow(
        _decode_file_batches, _DECODED_SCHEMA
    )


def _decode_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].fill_null(b""), strict=True
        ):
            rows, types, error = _OBSERVATION_ARROW_SCHEMA.empty_table(), None, None
            try:
                raw_table = pyarrow.parquet.ParquetFile(
                    pa.BufferReader(content.as_buffer())
                ).read(use_threads=False)
                raw_table = raw_table.select(_COLUMNS).rename_columns(
                    _OBSERVATION_ARROW_SCHEMA.names
                )
                rows, types = raw_table.cast(_OBSERVATION_ARROW_SCHEMA), [
                    str(dtype) for dtype in raw_table.schema.types
                ]
            except (pa.ArrowException, OSError, KeyError) as exc:
                error = str(exc)
            structs = pa.StructArray.from_arrays(
                [column.combine_chunks() for column in rows],
                fields=_OBSERVATION_ARROW_SCHEMA,
            )
            rows_array = pa.ListArray.from_arrays(
                np.array([0, len(rows)], np.int32), structs
            )
            yield pa.record_batch(
                [[path], [content.as_buffer().size], [error], [types], rows_array],
                _DECODED_ARROW_SCHEMA,
            )
