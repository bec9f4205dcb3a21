"""Queries for the train and test sets and their feature scaler."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import scaling
from wakeline.operators.model_data import (
    count_feature_issues,
    flatten_matrices,
    split_windows,
)
from wakeline.plans import end_to_end, model_data
from wakeline.queries import inputs
from wakeline.schemas import MODEL_FEATURES, WINDOW_KEY
from wakeline.workspace import new_temp_path


def prepare_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the windows as scaled train and test sets, and return one row per step."""
    datasets = model_data.prepare_model_data(
        spark,
        inputs.path(data_dir, "track_windows"),
        new_temp_path(spark, "model-data"),
    )
    return flatten_matrices(datasets).select(
        "window_id", "step", "split", "row_pos", *MODEL_FEATURES
    )


def feed_to_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from archived responses to scaled train and test sets, and return one row per step."""
    datasets = end_to_end.feed_to_model_data(
        spark, inputs.path(data_dir, "feed_responses"), new_temp_path(spark, "stages")
    )
    return flatten_matrices(datasets).select(
        *WINDOW_KEY, "step", "window_start", "split", *MODEL_FEATURES
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on the training windows and save it."""
    return model_data.fit_scaler(
        spark, inputs.path(data_dir, "track_windows"), new_temp_path(spark, "scaler")
    )


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved scaler to all windows, write them as model input, and return one row per step."""
    windows_path = inputs.path(data_dir, "track_windows")
    scaler_path = inputs.path(data_dir, "saved_scaler")
    scaled_windows = model_data.apply_scaler(
        spark, windows_path, scaler_path, new_temp_path(spark, "model-input")
    )
    return flatten_matrices(scaled_windows.select("window_id", "x"))


def model_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's size and its counts of missing, infinite and clipped values per feature."""
    split = split_windows(
        model_data.read_windows(spark, inputs.path(data_dir, "track_windows"))
    )
    return count_feature_issues(split, scaling.Scaler.fit_windows(split.train))


def scaler_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift in the windows relative to the saved scaler."""
    scaler = model_data.load_scaler(spark, inputs.path(data_dir, "saved_scaler"))
    return scaling.scaler_drift_by_day(
        model_data.read_windows(spark, inputs.path(data_dir, "track_windows")), scaler
    )
