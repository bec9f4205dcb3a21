"""List, read and write whole files, with one DataFrame row per file.

Spark's scans skip zero-byte files, hold the full listing on the driver and launch a task for every few dozen small
files; its writers choose their own file names. Where that is a problem, executors access storage through PyArrow
filesystems. Paths are fully qualified and use the same format as Spark's ``binaryFile`` source.
"""

import functools
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from wakeline import schemas
from wakeline.operators.cuts import limit_partitions, target_parallelism
from wakeline.schemas import LONG, STRING, TIMESTAMP
from wakeline.sources import files
from wakeline.sources.tables import NoInputError, create_small_df

_BINARY_FILE = schemas.struct(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)
# A null length marks a directory that has not been listed yet.
_ENTRY = schemas.struct(path=STRING, length=LONG)
# Repartition at the year, month and day levels so that no task lists more than one day of an hourly layout.
_DEALT_LEVELS = 3
_CONTENT = schemas.struct(path=STRING, content=BinaryType())
_BATCH_ENTRIES, _BATCH_BYTES = 10_000, 16 * 2**20

# Use a plain dict because a function wrapped in ``functools.cache`` cannot be serialized with a task.
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow filesystem and the path within that filesystem."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    scheme, _, rest = path.partition("://")
    authority, _, subpath = rest.partition("/")
    if (
        uri := f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    ) not in _filesystem_cache:
        _filesystem_cache[uri] = FileSystem.from_uri(uri)
    filesystem, root = _filesystem_cache[uri]
    return filesystem, posixpath.join(root, subpath)


def is_pyarrow_accessible(path: str) -> bool:
    """Whether PyArrow finds an existing path. Some stores are known only to Spark."""
    try:
        filesystem, fs_path = locate(path)
        return filesystem.get_file_info(fs_path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def require_input(spark: SparkSession, folder: str) -> str:
    """Return the qualified path of ``folder``, or raise ``NoInputError`` if it is missing."""
    if not files.exists(spark, folder):
        raise NoInputError(f"No data files found at {folder}.")
    return files.qualify_path(spark, folder)


def relative_path(root: str) -> Column:
    """Return the ``path`` column relative to the qualified directory ``root``."""
    return F.substr("path", F.lit(len(files.join(root, "")) + 1))


def scan_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan the ``path``, ``length`` and ``content`` of non-empty files. Files are opened only if content is selected."""
    return spark.read.load(
        list(map(str, paths)), "binaryFile", _BINARY_FILE, recursiveFileLookup=True
    )


def open_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like ``scan_files``, but read a few files by exact path without listing any directory."""
    return scan_files(
        spark, *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    )


def stream_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Like ``scan_files``, but stream the files arriving in ``folder`` whose names match the glob ``pattern``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    return spark.readStream.load(str(folder), "binaryFile", _BINARY_FILE, **options)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``length`` of files under ``folder``, including empty files and excluding hidden paths.

    Listing is distributed across executors to avoid a single-node bottleneck, unless only Spark can access the storage.
    """
    root = require_input(spark, folder)
    if not is_pyarrow_accessible(root):
        return _list_files_with_spark(scan_files(spark, root))
    entries_df = create_small_df(spark, [(root, None)], _ENTRY)
    for _ in range(_DEALT_LEVELS):
        entries_df = entries_df.mapInArrow(
            functools.partial(_list_folders, recursive=False), _ENTRY
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return entries_df.mapInArrow(
        functools.partial(_list_folders, recursive=True), _ENTRY
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and empty ``content`` of the zero-byte files that Spark's scans skip."""
    return (
        list_files(spark, folder)
        .where(F.col("length") == 0)
        .select("path", F.lit(b"").alias("content"))
    )


def read_files(spark: SparkSession, folder: str, ending: str = "") -> DataFrame:
    """Read the ``path`` and ``content`` of every file under ``folder`` whose name ends with ``ending``.

    Executors list and open the files, unless only Spark can access the storage. Either way, the task count scales with
    the cluster size rather than the directory size. Raises ``NoInputError`` if the directory is missing.
    """
    has_suffix = F.col("path").endswith(ending)
    if not is_pyarrow_accessible(require_input(spark, folder)):
        scan_df = limit_partitions(scan_files(spark, folder).select(*_CONTENT.names))
        return list_empty_files(spark, folder).unionByName(scan_df).where(has_suffix)
    listing_df = (
        list_files(spark, folder)
        .where(has_suffix)
        .repartition(target_parallelism(spark), "path")
    )
    return listing_df.mapInArrow(_read_listed_files, _CONTENT)


def write_files(rows: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``name``. Each file is written atomically and overwritten on retry."""
    filesystem, path = files.resolve_path(rows.sparkSession, folder)
    filesystem.mkdirs(path)
    root = path.toString()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, output_dir = locate(root)
        temp_path = posixpath.join(output_dir, f".{uuid.uuid4().hex}.tmp")
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"].fill_null(b""), strict=True
            ):
                with arrow_fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                if subdir := posixpath.dirname(name):
                    arrow_fs.create_dir(posixpath.join(output_dir, subdir))
                arrow_fs.move(temp_path, posixpath.join(output_dir, name))
            yield batch.select(["name"])

    rows.select("name", "content").mapInArrow(write_batches, "name string").write.save(
        format="noop", mode="append"
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    file_types = [FileType.File] if recursive else [FileType.File, FileType.Directory]
    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        for folder in batch["path"].filter(batch["length"].is_null()).to_pylist():
            filesystem, fs_path = locate(folder)
            file_infos = filesystem.get_file_info(
                FileSelector(fs_path, allow_not_found=True, recursive=recursive)
            )
            children = (
                (info.path.removeprefix(fs_path), info.size)
                for info in file_infos
                if info.type in file_types
            )
            entries = (
                {"path": folder + subpath, "length": size}
                for subpath, size in children
                if not re.search("/[._]", subpath)
            )
            for chunk in itertools.batched(entries, _BATCH_ENTRIES):
                yield pa.RecordBatch.from_pylist(list(chunk), to_arrow_schema(_ENTRY))


def _read_listed_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_bytes(path: str) -> bytes:
        filesystem, fs_path = locate(path)
        with filesystem.open_input_file(fs_path) as file:
            return file.read()

    for batch in batches:
        path_offsets = zip(
            batch["path"].to_pylist(),
            itertools.accumulate(batch["length"].to_pylist()),
            strict=True,
        )
        for _, chunk in itertools.groupby(
            path_offsets, lambda entry: entry[1] // _BATCH_BYTES
        ):
            paths = [path for path, _ in chunk]
            yield pa.record_batch(
                [paths, list(map(read_bytes, paths))], schema=to_arrow_schema(_CONTENT)
            )


def _list_files_with_spark(scan_df: DataFrame) -> DataFrame:
    uris_df = scan_df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    )
    return (
        uris_df.select(_decode_uri("uri").alias("path"))
        .join(scan_df.select(*_ENTRY.names), "path", "left")
        .fillna(0)
    )


def _decode_uri(uri: str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
