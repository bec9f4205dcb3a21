"""Read directories of Parquet files with inconsistent column types.

A collector that infers the schema per file writes an all-zero rate column as 64-bit integers (as in
its first file after each start), an integer column containing nulls as doubles, and an all-null
column as the null type. A single Spark scan cannot read such files together, so they are grouped
by the types in their footers and each group is read with a separate native scan.
"""

import contextlib
import functools
import json
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, IntegralType, NullType, StructField, StructType

from wakeline import schemas
from wakeline.functions.values import is_one_of
from wakeline.sources import files, whole_files
from wakeline.sources.footers import (
    NO_SCHEMA_MISMATCHES,
    deviations,
    file_key,
    read_footers,
)
from wakeline.sources.tables import read_table
from wakeline.workspace import materialize_with_metrics, scratch_space


def read_mixed_schemas(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.REPORT,
    only: Column | None = None,
) -> DataFrame:
    """Read the files at or below ``path``, casting mismatched numeric columns to the types in ``schema``.

    Columns are matched by name, and ``only`` is an optional predicate on ``_metadata`` that selects files. No data is
    copied, and predicate pushdown and column pruning apply to every scan. If all files share a schema, one plain scan
    is used. Otherwise each file outside the largest group adds one hash to the plan, on top of Spark's file listing.
    """
    default_df = read_table(spark, path, schema)
    dominant_mismatches, other_groups = _group_files_by_schema(
        spark, path, schema, only
    )

    def scan_group(mismatches: str, group_filter: Column) -> DataFrame:
        type_overrides = {
            name: DataType.fromDDL(type_ddl)
            for name, type_ddl in json.loads(mismatches).items()
        }
        stored_fields = [
            StructField(field.name, type_overrides.get(field.name, field.dataType))
            for field in schema
        ]
        read_schema = StructType(
            [field for field in stored_fields if field.dataType != NullType()]
        )
        df = read_table(spark, path, read_schema) if type_overrides else default_df
        df = df if only is None else df.where(only)
        df = (
            df.withColumn("file_key", file_key()).where(group_filter)
            if other_groups
            else df
        )
        return (
            df.select(*map(_cast_to_declared_type, stored_fields, schema))
            if type_overrides or other_groups
            else df
        )

    dominant_df = scan_group(
        dominant_mismatches,
        ~is_one_of("file_key", [key for keys in other_groups.values() for key in keys]),
    )
    other_dfs = (
        scan_group(mismatches, is_one_of("file_key", keys))
        for mismatches, keys in other_groups.items()
    )
    return functools.reduce(DataFrame.union, other_dfs, dominant_df)


def union_batches(
    batches: Mapping[str, DataFrame], label_column: str = "origin"
) -> DataFrame:
    """Union the batches by column name, recording each row's batch name in ``label_column``."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in batches.items()
    )
    return functools.reduce(DataFrame.unionByName, labelled_dfs)


def _group_files_by_schema(
    spark: SparkSession, path: str, schema: StructType, only: Column | None
) -> tuple[str, dict[str, list[int]]]:
    """Return the most common set of type mismatches, and a mapping from every other set to its file keys."""
    if only is None and (
        files.is_file(spark, path)
        or not whole_files.is_pyarrow_accessible(files.qualify_path(spark, path))
    ):
        # Spark can read the footers itself, but schema merging only succeeds if the types match across files.
        with contextlib.suppress(Py4JJavaError, PySparkException):
            merged_schema = spark.read.parquet(
                str(path), mergeSchema=True, recursiveFileLookup=True
            ).schema
            return (
                deviations(to_arrow_schema(merged_schema), to_arrow_schema(schema)),
                {},
            )

    with scratch_space(spark):
        # Unreadable files fall into the largest group, whose scan handles them according to the Spark configuration.
        readable_files = (
            read_footers(spark, path, schema, only)
            .select("file_key", "deviations")
            .dropna()
        )
        readable_files, _, distinct_mismatches = materialize_with_metrics(
            readable_files, F.collect_set("deviations")
        )
        if len(distinct_mismatches) <= 1:
            return next(iter(distinct_mismatches), NO_SCHEMA_MISMATCHES), {}
        (dominant_mismatches,) = readable_files.agg(
            F.mode("deviations", deterministic=True)
        ).first()
        other_files = readable_files.where(
            F.col("deviations") != dominant_mismatches
        ).toArrow()
    groups = other_files.group_by("deviations").aggregate([("file_key", "list")])
    return dominant_mismatches, dict(
        zip(
            groups["deviations"].to_pylist(),
            groups["file_key_list"].to_pylist(),
            strict=True,
        )
    )


def _cast_to_declared_type(stored: StructField, declared: StructField) -> Column:
    value = F.lit(None) if stored.dataType == NullType() else F.col(stored.name)
    cast_value = value.cast(declared.dataType)
    if stored.dataType != declared.dataType and isinstance(
        declared.dataType, IntegralType
    ):
        lossy_cast_error = F.raise_error(
            f"A file has a value of {stored.name} that is no {declared.dataType.simpleString()}."
        )
        cast_value = F.when(cast_value != value, lossy_cast_error).otherwise(cast_value)
    return cast_value.alias(stored.name)
