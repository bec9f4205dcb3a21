"""File-level lake jobs that use file paths and footers instead of scanning rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import limits, schemas
from wakeline.operators.sampling import sample_usable_values
from wakeline.sources import files, whole_files
from wakeline.sources.footers import NO_SCHEMA_MISMATCHES, read_footers
from wakeline.sources.mixed import read_mixed_schemas
from wakeline.sources.tables import create_small_df, store
from wakeline.workspace import materialize, scratch_space

log = logging.getLogger(__name__)

WHOLE_LAKE = "all"


def take_inventory(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Write file, report and byte counts per lake directory, plus an ``all`` total, using only file footers.

    ``n_files`` counts non-empty files, and ``n_other_types`` counts the subset with a column type that differs from
    the declared schema. Empty and unreadable files are counted separately.
    """
    files.require_disjoint_paths(spark, lake, output)
    folder = F.regexp_replace(_lake_relative_path(spark, lake), r"(^|/)[^/]*$", "")
    footers = read_footers(spark, lake, schemas.REPORT)
    has_rows = F.col("n_rows") > 0
    metrics = {
        "n_files": has_rows,
        "n_reports": F.col("n_rows"),
        "n_bytes": F.col("n_bytes"),
        "n_other_types": has_rows & (F.col("deviations") != NO_SCHEMA_MISMATCHES),
        "n_without_rows": ~has_rows,
        "n_unreadable": has_rows.isNull(),
    }
    folder_footers = footers.withColumn(
        "folder", F.explode(F.array(folder, F.lit(WHOLE_LAKE)))
    )
    totals = (
        F.zeroifnull(F.sum(value.cast("long"))).alias(name)
        for name, value in metrics.items()
    )
    return store(folder_footers.groupBy("folder").agg(*totals), output)


def sample_lake_files(
    spark: SparkSession,
    lake: str,
    output: str,
    n_files: int = 10,
    seed: int = limits.SEED,
) -> DataFrame:
    """Randomly sample ``n_files`` files by path and write their reports. Only sampled files are opened.

    An unreadable or empty file is replaced by the next candidate.
    """
    files.require_disjoint_paths(spark, lake, output)
    relative_path = _lake_relative_path(spark, lake).alias("name")
    with scratch_space(spark):
        listing = materialize(
            whole_files.scan_files(spark, lake).select(
                relative_path, "_metadata.file_path"
            )
        )

        def build_path_filter(paths: Sequence[str]) -> Column:
            uris = (
                listing.filter(F.col("name").isin(list(paths)))
                .select("file_path")
                .collect()
            )
            return F.col("_metadata.file_path").isin([uri for (uri,) in uris])

        def find_non_empty_files(paths: Sequence[str]) -> list[str]:
            footers = read_footers(
                spark, lake, schemas.REPORT, build_path_filter(paths)
            ).filter(F.col("n_rows") > 0)
            return [path for (path,) in footers.select(relative_path).collect()]

        sample = sample_usable_values(
            listing.select("name"), n_files, find_non_empty_files, seed
        )
        if sample.unusable:
            log.warning(
                "Passed over %d drawn files without readable rows.",
                len(sample.unusable),
            )
        if not sample.usable:
            return store(create_small_df(spark, [], schemas.REPORT), output)
        return store(
            read_mixed_schemas(spark, lake, only=build_path_filter(sample.usable)),
            output,
        )


def _lake_relative_path(spark: SparkSession, lake: str) -> Column:
    return whole_files.relative_path(whole_files.require_input(spark, lake))
