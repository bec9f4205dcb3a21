"""Helpers for reading and writing plain Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources import files


class NoInputError(FileNotFoundError):
    """Raised when a job's input is missing or contains no files."""


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all Parquet files at or under ``path``, inferring the schema unless one is provided."""
    if not files.has_data_files(spark, path):
        raise NoInputError(f"No data files found at {path}.")
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(schema) if schema else reader).parquet(str(path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with partition discovery, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(str(path)).select(*schema.names)


def store(
    df: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads the written files."""
    files.require_replaceable(df.sparkSession, path)
    df.write.options(**options or {}).parquet(
        str(path), mode="overwrite", compression="snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Arrow transfers them to the JVM without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
