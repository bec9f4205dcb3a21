"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that several passes read is written there once. Unlike a cache, the copy outlives any
executor, and unlike ``DataFrame.checkpoint`` it is compressed and can be read column by column.
All tables of an application lie in one folder of its own, which is removed when the application exits.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.sources import files

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


@functools.cache
def _local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wakeline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_dir()


@functools.cache
def _create_app_dir(context: SparkContext, shared: str) -> str:
    """Create this application's subdirectory under ``shared`` and register it for deletion on exit."""
    app_dir = files.join(shared, f"wakeline-{uuid.uuid4().hex}")
    filesystem, path = files.resolve_path(context, app_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return app_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. It is cleaned up when the application exits."""
    return files.join(
        _create_app_dir(spark.sparkContext, get_shared_dir(spark)),
        f"{prefix}-{uuid.uuid4().hex}",
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Direct ``materialize`` output within the block to a scratch directory that is deleted on exit."""
    scratch_dir = new_temp_path(spark, "scratch")
    token = _scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        filesystem, path = files.resolve_path(spark, scratch_dir)
        filesystem.delete(path, True)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, inside the active ``scratch_space`` if there is one."""
    scratch_dir = _scratch_dir.get()
    return (
        files.join(scratch_dir, f"table-{uuid.uuid4().hex}")
        if scratch_dir
        else new_temp_path(spark, "table")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it."""
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, int, *tuple[Any, ...]]:
    """Materialize ``df`` and return it with its row count and ``aggregates``, all computed in a single pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"total_{index}")
        for index, aggregate in enumerate((F.count("*"), *aggregates))
    ]
    return materialize(df.observe(observation, *metrics)), *observation.get.values()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(job)) for job in jobs
        ]
        return [future.result() for future in futures]
