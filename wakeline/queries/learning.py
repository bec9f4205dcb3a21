"""Training, scoring and evaluation queries for models of normal flight behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.models import forecast, regimes
from wakeline.operators.model_data import TEST
from wakeline.plans import learning
from wakeline.queries import inputs
from wakeline.schemas import REPORT_ID
from wakeline.workspace import new_temp_path


def window_reconstruction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on the training windows and return a baseline anomaly score for every window."""
    windows_path = inputs.path(data_dir, "track_windows")
    scores = learning.fit_reconstruction_detector(
        spark, windows_path, new_temp_path(spark, "model")
    )
    return scores.select("window_id", "split", "score", "is_anomaly")


def train_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the LSTM, then score the test windows by prediction error."""
    scores = learning.train_sequence_model(
        spark, inputs.path(data_dir, "track_windows"), new_temp_path(spark, "model")
    )
    test_scores = scores.filter(F.col("split") == TEST)
    return test_scores.select(
        "window_id", "icao24", "window_start", "window_end", "score", "is_anomaly"
    )


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window with the saved scaler and autoencoder, without training."""
    scores = learning.score_windows(
        spark, output=new_temp_path(spark, "scores"), **_saved_model_paths(data_dir)
    )
    return scores.select(
        "window_id", "icao24", "window_start", "window_end", "score", "is_anomaly"
    )


def score_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each windowed report with the saved scaler and autoencoder, and identify its top contributing feature."""
    lake_path, model_path, scaler_path = (
        inputs.path(data_dir, name)
        for name in ("reports", "saved_detector", "saved_scaler")
    )
    return learning.score_reports(
        spark, lake_path, model_path, scaler_path, new_temp_path(spark, "scores")
    )


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping windows flagged by the saved detector into incidents, each with its top contributing feature."""
    return learning.find_incidents(
        spark, output=new_temp_path(spark, "incidents"), **_saved_model_paths(data_dir)
    )


def evaluate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved detector's precision, recall and AUC for each type of injected fault."""
    return learning.evaluate_detector(
        spark, output=new_temp_path(spark, "evaluation"), **_saved_model_paths(data_dir)
    )


def next_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted altitude and speed for the last step of each test window."""
    predictions = learning.fit_forecaster(
        spark, inputs.path(data_dir, "track_windows"), new_temp_path(spark, "model")
    )
    return predictions.select(
        "window_id",
        *forecast.TARGETS,
        *(f"predicted_{name}" for name in forecast.TARGETS),
    )


def flight_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned report to the nearest of six flight regimes, clustered by altitude, speed and climb rate."""
    assignments = learning.fit_flight_regimes(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "model")
    )
    return assignments.select(
        *REPORT_ID,
        "icao24",
        "regime",
        *(f"centre_{name}" for name in regimes.FEATURES),
        "distance",
    )


def infer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and predicted category of every aircraft with enough airborne reports."""
    return learning.infer_categories(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "model")
    )


def _saved_model_paths(data_dir: str) -> dict[str, str]:
    table_by_param = {
        "windows": "track_windows",
        "model": "saved_detector",
        "scaler": "saved_scaler",
    }
    return {
        param: inputs.path(data_dir, table) for param, table in table_by_param.items()
    }
