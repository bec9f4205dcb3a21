"""Helpers for paths and small sidecar files on any file system that Spark can access."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    return resolve_path(spark, path)[1].toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = resolve_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether Spark would find a data file at or below ``path``, stopping at the first match."""
    filesystem, root = resolve_path(spark, path)

    def contains_data(status: JavaObject) -> bool:
        if status.getPath().getName().startswith(("_", ".")):
            return False
        return status.isFile() or any(
            map(contains_data, filesystem.listStatus(status.getPath()))
        )

    return filesystem.exists(root) and any(
        map(contains_data, filesystem.listStatus(root))
    )


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the output would overwrite the input or be read back as part of it."""
    source_prefix, target_prefix = (
        join(qualify_path(spark, path), "") for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(
            f"The output {target} and the input {source} must not contain each other."
        )


def require_replaceable(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> None:
    """Raise if ``path`` contains anything but Spark output, partitioned first by ``partition_column`` if given."""
    allowed_prefixes = ("part-", "_", f"{partition_column}=")
    if unexpected := [
        name
        for name in list_child_names(spark, path)
        if not name.startswith(allowed_prefixes)
    ]:
        raise ValueError(
            f"{path} holds {unexpected[0]}, so it is no earlier result of this job and is not replaced."
        )


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON document, overwriting any existing file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a document written by ``write_json``. Return None if it is missing or truncated by an interrupted write."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
