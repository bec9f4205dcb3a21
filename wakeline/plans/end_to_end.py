"""End-to-end pipeline that builds the report lake, windows and model data from archived responses."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.backfill import backfill_reports
from wakeline.plans.model_data import write_model_data, read_model_data
from wakeline.plans.preprocess import build_windows, read_stored_windows
from wakeline.sources import files

log = logging.getLogger(__name__)


def feed_to_model_data(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Build ``lake``, ``windows`` and ``model_data`` under ``output``, each from the previous stage's written output.

    Each stage writes a completion marker. After an interruption, completed stages are skipped and
    the unfinished one is rerun, so partial output is never read.
    """
    files.require_disjoint_paths(spark, archive, output)
    lake_path, windows_path, model_data_path = (
        files.join(output, name) for name in ("lake", "windows", "model_data")
    )

    def run_windows_stage() -> None:
        if files.has_data_files(spark, lake_path):
            build_windows(spark, lake_path, windows_path)

    stages = {
        "lake": lambda: backfill_reports(spark, archive, lake_path),
        "windows": run_windows_stage,
        "model_data": lambda: write_model_data(
            read_stored_windows(spark, windows_path).drop("new_steps"), model_data_path
        ),
    }
    expected_marker = {"archive": files.resolve_path(spark, archive)[1].toString()}
    for name, run_stage in stages.items():
        marker_path = files.join(output, "_finished", f"{name}.json")
        marker = files.read_json(spark, marker_path)
        if marker is None:
            run_stage()
            files.write_json(spark, marker_path, expected_marker)
        elif marker == expected_marker:
            log.info("Stage %s is finished already.", name)
        else:
            raise ValueError(
                f"{output} was built from {marker['archive']}; choose another output folder."
            )
    return read_model_data(spark, model_data_path)
