"""Partitioned table writes and crash-safe partition overwrites.

Spark overwrites a partition by deleting it and then moving the new one into place. A crash in between
would lose rows that exist nowhere else. New data is therefore staged first in a directory inside the
table that readers ignore, and the next run completes any overwrite that was staged but not committed.
Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wakeline.sources import files
from wakeline.sources.tables import read_or_empty, store

_STAGING = "_staging"


def rebalance_by_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance so that a small partition is written by one task and a large one by many."""
    return df.hint("rebalance", *keys)


def partitioned_writer(
    df: DataFrame, keys: Sequence[str], only_own_folders: bool = False
) -> DataFrameWriter:
    """Return a writer that partitions by ``keys`` and uses Snappy compression.

    Overwrite mode replaces the whole table or, with ``only_own_folders``, only the partitions present in ``df``.
    """
    overwrite_mode = "dynamic" if only_own_folders else "static"
    return df.write.partitionBy(*keys).options(
        compression="snappy", partitionOverwriteMode=overwrite_mode
    )


def get_partition_paths(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the sorted relative paths of the partitions present in ``df``."""
    return sorted(
        "/".join(f"{key}={row[key]}" for key in keys)
        for row in df.select(*keys).distinct().collect()
    )


def overwrite_partitions(
    rows: DataFrame, table: str, keys: Sequence[str], partitions: Sequence[str] = ()
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any of ``partitions`` that receive no rows.

    ``rows`` may be derived from the target table itself.
    """
    spark = rows.sparkSession
    staging_path = files.join(table, _STAGING, uuid.uuid4().hex)
    staged_df = store(rows, staging_path)
    emptied = (
        sorted(set(partitions) - set(get_partition_paths(staged_df, keys)))
        if partitions
        else []
    )
    files.write_json(
        spark, f"{staging_path}.plan", {"keys": list(keys), "emptied": emptied}
    )
    _publish(staged_df, table, keys, emptied)
    # Delete the plan first so that partially deleted staging data is never published.
    for cleanup_path in (f"{staging_path}.plan", staging_path):
        filesystem, path = files.resolve_path(spark, cleanup_path)
        filesystem.delete(path, True)


def upsert(
    updates_df: DataFrame,
    table: str,
    key: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by the materialized ``updates_df`` with ``merge(existing_df, updates_df)``."""
    spark = updates_df.sparkSession
    commit_staged_partitions(spark, table)
    if partition_values := [
        row[0] for row in updates_df.select(key).distinct().collect()
    ]:
        existing_df = read_or_empty(spark, table, updates_df.schema).filter(
            F.col(key).isin(partition_values)
        )
        overwrite_partitions(
            rebalance_by_partition(merge(existing_df, updates_df), [key]), table, [key]
        )


def commit_staged_partitions(spark: SparkSession, table: str) -> None:
    """Commit overwrites staged by an interrupted run. Call this before reading a table in order to modify it."""
    names = set(files.list_child_names(spark, files.join(table, _STAGING)))
    for name in sorted(names):
        staging_path = files.join(table, _STAGING, name)
        is_pending = f"{name}.plan" in names and f"{name}.done" not in names
        if is_pending and (plan := files.read_json(spark, f"{staging_path}.plan")):
            _publish(spark.read.parquet(staging_path), table, **plan)
            files.write_json(spark, f"{staging_path}.done", {})


def _publish(
    staged_df: DataFrame, table: str, keys: Sequence[str], emptied: Sequence[str]
) -> None:
    partitioned_writer(staged_df, keys, only_own_folders=True).parquet(
        str(table), mode="overwrite"
    )
    for partition in emptied:
        staged_df.drop(*keys).limit(0).write.parquet(
            files.join(table, partition), mode="overwrite"
        )
