"""Directories in which a simple fetcher saves each feed response as one UTF-8 JSON file.

A file named ``<number>.json`` uses that number as its ``response_id``; any other ``.json`` file uses a hash of its
name. Subdirectories do not affect the ID. The fetcher should write with a different extension and then rename,
because a stream reads each file only once, even if it is still incomplete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources import whole_files

_FILE_SUFFIX = ".json"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``response_id``, ``path`` and ``body`` of every response file under ``folder``, including empty ones."""
    return _as_responses(whole_files.read_files(spark, folder, _FILE_SUFFIX))


def stream_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream response files as they arrive. Streams skip zero-byte files; see ``list_empty_response_files``."""
    return _as_responses(whole_files.stream_files(spark, folder, f"*{_FILE_SUFFIX}"))


def list_empty_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-byte response files, which a fetcher leaves when a request returns nothing."""
    return _as_responses(whole_files.list_empty_files(spark, folder))


def save_response_files(responses: DataFrame, folder: str) -> None:
    """Deduplicate by ``response_id`` and write each ``body`` unchanged to a file. A null body produces an empty file."""
    file_name = F.concat(F.col("response_id").cast("string"), F.lit(_FILE_SUFFIX))
    repartitioned_df = responses.repartition(
        responses.sparkSession.sparkContext.defaultParallelism, "response_id"
    )
    deduped_df = repartitioned_df.dropDuplicates(["response_id"])
    whole_files.write_files(
        deduped_df.select(
            file_name.alias("name"), F.col("body").cast("binary").alias("content")
        ),
        folder,
    )


def _as_responses(files_df: DataFrame) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    parsed_id = F.regexp_extract(file_name, r"^(-?\d+)\.json$", 1).try_cast("long")
    response_id = F.coalesce(parsed_id, F.xxhash64(file_name))
    body = F.col("content").cast("string")
    return files_df.filter(file_name.endswith(_FILE_SUFFIX)).select(
        response_id.alias("response_id"), "path", body.alias("body")
    )
