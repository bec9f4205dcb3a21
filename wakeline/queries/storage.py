"""Queries that partition, read and maintain the report lake."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import profile
from wakeline.plans import lake_files, maintenance
from wakeline.queries import inputs
from wakeline.sources import lake
from wakeline.sources.mixed import union_batches
from wakeline.sources.tables import NoInputError
from wakeline.workspace import new_temp_path

log = logging.getLogger(__name__)


def read_month(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 4
) -> DataFrame:
    """Write the reports to hourly partitions and read back those that arrived in the given month."""
    lake_path = new_temp_path(spark, "lake")
    lake.write_reports(inputs.reports(spark, data_dir), lake_path)
    try:
        return lake.read_period(spark, lake_path, year, month)
    except NoInputError as error:
        log.warning("%s", error)
        return lake.with_partition_columns(lake.read_partitions(spark, []))


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, reports and aircraft per hourly partition and in total."""
    return profile.lake_inventory(inputs.reports(spark, data_dir))


def footer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly partitions, then count the reports and problem files in each using only Parquet footers."""
    lake_path = new_temp_path(spark, "lake")
    lake.write_reports(inputs.reports(spark, data_dir), lake_path)
    # Drop file counts and sizes because they depend on the cluster that wrote the data.
    return lake_files.take_inventory(
        spark, lake_path, new_temp_path(spark, "inventory")
    ).drop("n_files", "n_bytes")


def sample_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly partitions, then return the reports from ten random files without opening the others."""
    lake_path = new_temp_path(spark, "lake")
    lake.write_reports(inputs.reports(spark, data_dir), lake_path)
    return lake_files.sample_lake_files(
        spark, lake_path, new_temp_path(spark, "sample")
    )


def union_report_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing and new reports, even if their files use different types for the rate columns."""
    existing_reports = inputs.reports(spark, data_dir)
    new_reports = inputs.new_reports(spark, data_dir)
    return union_batches({"reports": existing_reports, "new_reports": new_reports})


def sort_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into files ordered by aircraft and time."""
    return maintenance.compact_lake(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "tracks")
    )


def merge_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated lake, then upsert the new reports into it."""
    lake_path = new_temp_path(spark, "lake")
    maintenance.deduplicate_lake(spark, inputs.path(data_dir, "reports"), lake_path)
    return maintenance.merge_reports(
        spark, inputs.path(data_dir, "new_reports"), lake_path
    )


def repair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lake with incorrect motion rates recomputed, and return the corrections."""
    return maintenance.repair_rates(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "lake")
    )
