"""Read and write the report lake: Snappy Parquet partitioned by UTC arrival hour (``y=/m=/d=/h=``)."""

import secrets
import time
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.functions.times import partition_keys
from wakeline.sources import files
from wakeline.sources.mixed import read_mixed_schemas
from wakeline.sources.partitions import partitioned_writer, rebalance_by_partition
from wakeline.sources.tables import read_or_empty, read_table, create_small_df

PARTITION_COLUMNS = ("y", "m", "d", "h")
PARTITION_PATH_PATTERN = "y=%s/m=%s/d=%s/h=%s"

# Inclusive (min, max) range of snapshot_time values.
TimeRange = tuple[int, int]


def with_partition_columns(reports: DataFrame) -> DataFrame:
    """Add the partition columns. A late-arriving report lands in a later partition than its ``ts`` suggests."""
    return reports.withColumns(partition_keys(F.col("snapshot_time")))


def partition_reports(reports: DataFrame) -> DataFrame:
    """Add the partition columns and rebalance the reports for writing."""
    return rebalance_by_partition(with_partition_columns(reports), PARTITION_COLUMNS)


def write_reports(reports: DataFrame, lake_path: str) -> None:
    """Overwrite the lake with ``reports``."""
    files.require_replaceable(reports.sparkSession, lake_path, PARTITION_COLUMNS[0])
    partitioned_writer(partition_reports(reports), PARTITION_COLUMNS).parquet(
        str(lake_path), mode="overwrite"
    )


def append_reports(
    reports: DataFrame, lake_path: str, dedup_ranges: Sequence[TimeRange]
) -> None:
    """Append reports to the lake, skipping those that already exist within ``dedup_ranges``.

    Existing data is not modified. To retry an interrupted call idempotently, pass ranges covering all the reports.
    """
    existing_reports = read_time_ranges(reports.sparkSession, lake_path, dedup_ranges)
    new_reports = reports.join(
        existing_reports, [*schemas.ARRIVAL_ORDER, *schemas.MESSAGE_KEY], "left_anti"
    ).select(reports.columns)
    # With the default attempt ID, this write would also commit files left behind by a killed write.
    write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    partitioned_writer(partition_reports(new_reports), PARTITION_COLUMNS).options(
        **write_options
    ).parquet(str(lake_path), mode="append")


def get_arrival_range(df: DataFrame) -> TimeRange | None:
    """Return the minimum and maximum ``snapshot_time``, or None if ``df`` is empty."""
    min_time, max_time = df.agg(F.min("snapshot_time"), F.max("snapshot_time")).first()
    return None if min_time is None else (min_time, max_time)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read report files at or below ``path``, normalizing numeric types. Raise ``NoInputError`` if there are none."""
    return read_mixed_schemas(spark, path, schemas.REPORT)


def read_stored_reports(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the reports a job wrote to the lake, returning an empty DataFrame if there are none."""
    return read_or_empty(spark, lake_path, schemas.REPORT)


def period_partition_path(
    lake_path: str,
    year: int,
    month: int,
    day: int | None = None,
    hour: int | None = None,
) -> str:
    """Return the partition path for a month, day or hour."""
    if hour is not None and day is None:
        raise ValueError("An hour needs a day.")
    parts = zip(PARTITION_COLUMNS, (year, month, day, hour), (4, 2, 2, 2), strict=True)
    return files.join(
        lake_path,
        *(
            f"{key}={value:0{width}}"
            for key, value, width in parts
            if value is not None
        ),
    )


def read_period(
    spark: SparkSession,
    lake_path: str,
    year: int,
    month: int,
    day: int | None = None,
    hour: int | None = None,
) -> DataFrame:
    """Read the reports that arrived in one period, with partition columns. Other partitions are not listed."""
    return with_partition_columns(
        read_reports(spark, period_partition_path(lake_path, year, month, day, hour))
    )


def read_time_ranges(
    spark: SparkSession,
    lake_path: str,
    time_ranges: Sequence[TimeRange],
    schema: StructType = schemas.REPORT,
) -> DataFrame:
    """Read the hourly partitions that overlap ``time_ranges``, which must be ascending and disjoint.

    Only reports between the first range's start and the last range's end are kept. Other partitions are not listed.
    """

    def find_partitions(
        directory: str, period: tuple[int, ...], start: tuple, end: tuple
    ) -> Iterator[str]:
        depth = len(period)
        if depth == len(PARTITION_COLUMNS) or start[:depth] < period < end[:depth]:
            yield directory
            return
        for name in files.list_child_names(spark, directory):
            key, _, value = name.partition("=")
            if (
                key == PARTITION_COLUMNS[depth]
                and start[: depth + 1] <= (*period, int(value)) <= end[: depth + 1]
            ):
                yield from find_partitions(
                    files.join(directory, name), (*period, int(value)), start, end
                )

    partition_paths = {
        path
        for time_range in time_ranges
        for path in find_partitions(lake_path, (), *map(time.gmtime, time_range))
    }
    reports = read_partitions(spark, sorted(partition_paths), schema)
    return (
        reports.filter(
            F.col("snapshot_time").between(time_ranges[0][0], time_ranges[-1][1])
        )
        if time_ranges
        else reports
    )


def read_partitions(
    spark: SparkSession, partition_paths: list[str], schema: StructType = schemas.REPORT
) -> DataFrame:
    """Read reports from the given partition directories, which must exist."""
    if not partition_paths:
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*partition_paths, recursiveFileLookup=True)


def count_files(spark: SparkSession, path: str) -> int:
    """Count the physical files that contain reports, excluding the empty files Spark can write.

    No data columns are selected, so tasks get row counts from the footers without reading data pages.
    """
    return (
        read_table(spark, path, schemas.REPORT)
        .filter(F.col("_metadata.row_index") == 0)
        .count()
    )
