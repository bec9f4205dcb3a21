"""Read row counts and column types from Parquet footers on the executors, without scanning data pages."""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.schemas import LONG, STRING
from wakeline.sources import files
from wakeline.sources.whole_files import is_pyarrow_accessible, locate, scan_files

NO_SCHEMA_MISMATCHES = "{}"

_FOOTER_SCHEMA = schemas.struct(
    path=STRING, file_key=LONG, n_bytes=LONG, n_rows=LONG, deviations=STRING
)
_TASKS_PER_SLOT = 4


def file_key() -> Column:
    """Return a hash of each row's source file path. Filtering on it prunes files before they are opened."""
    return F.xxhash64("_metadata.file_path")


def read_footers(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_filter: Column | None = None,
) -> DataFrame:
    """Return ``path``, ``file_key``, ``n_bytes``, ``n_rows`` and ``deviations`` for each file at or below ``path``.

    The last two are null if the file is not readable as Parquet. ``file_filter`` is an optional predicate on
    ``_metadata``. If PyArrow cannot access the file system, Spark fetches entire files to read their footers.
    """
    declared_schema = to_arrow_schema(schema)
    all_files = scan_files(spark, path)
    content_columns = (
        [] if is_pyarrow_accessible(files.qualify_path(spark, path)) else ["content"]
    )

    def parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            footer_rows = [
                file_info | _footer(file_info, declared_schema)
                for file_info in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                footer_rows, to_arrow_schema(_FOOTER_SCHEMA)
            )

    listing = all_files if file_filter is None else all_files.where(file_filter)
    listing = listing.select(
        "path",
        file_key().alias("file_key"),
        F.col("length").alias("n_bytes"),
        *content_columns
    )
    return listing.coalesce(
        _TASKS_PER_SLOT * spark.sparkContext.defaultParallelism
    ).mapInArrow(parse_footers, _FOOTER_SCHEMA)


def deviations(file_schema: pa.Schema, declared_schema: pa.Schema) -> str:
    """Return a JSON object mapping columns with a null type or a numeric type mismatch to their stored Spark types."""

    def is_numeric(data_type: pa.DataType) -> bool:
        return pa.types.is_signed_integer(data_type) or data_type in (
            pa.float32(),
            pa.float64(),
        )

    column_types = (
        (field.name, file_schema.field(field.name).type, field.type)
        for field in declared_schema
        if field.name in file_schema.names
    )
    return json.dumps(
        {
            name: from_arrow_type(actual).simpleString()
            for name, actual, expected in column_types
            if actual == pa.null()
            or (actual != expected and is_numeric(actual) and is_numeric(expected))
        }
    )


def _footer(file_info: dict, declared_schema: pa.Schema) -> dict:
    if "content" in file_info:
        source = pa.BufferReader(file_info["content"])
    else:
        filesystem, file_path = locate(file_info["path"])
        source = filesystem.open_input_file(file_path)
    with source:
        try:
            parquet = pyarrow.parquet.ParquetFile(source)
        except pa.ArrowInvalid:
            return {}
        return {
            "n_rows": parquet.metadata.num_rows,
            "deviations": deviations(parquet.schema_arrow, declared_schema),
        }
