"""Read and write the parameter and metric files in a model folder."""

import logging
from typing import Any

from pyspark.sql import SparkSession

from wakeline.sources import files
from wakeline.sources.tables import NoInputError

log = logging.getLogger(__name__)

PARAMETERS = "parameters.json"
METRICS = "metrics.json"


def save_parameters(spark: SparkSession, folder: str, **parameters: Any) -> None:
    """Save the parameters needed to reload a model for inference."""
    files.write_json(spark, files.join(folder, PARAMETERS), parameters)


def load_parameters(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Load the parameters written by ``save_parameters``."""
    parameters = files.read_json(spark, files.join(folder, PARAMETERS))
    if parameters is None:
        raise NoInputError(f"No model found at {folder}.")
    return parameters


def report_metrics(spark: SparkSession, folder: str, **metrics: Any) -> None:
    """Log a model's metrics and save them in its folder."""
    log.info("Model %s: %s", folder, metrics)
    files.write_json(spark, files.join(folder, METRICS), metrics)
