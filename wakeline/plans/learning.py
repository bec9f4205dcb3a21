"""Jobs that fit a model on training data, save it for reuse, and apply it."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.models import forecast, review
from wakeline.models.categories import CategoryModel, build_flight_profiles
from wakeline.models.detector import Detector, compute_threshold
from wakeline.models.reconstruction import fit_components
from wakeline.models.regimes import RegimeModel
from wakeline.models.sequence import TrainingConfig, train_lstm
from wakeline.models.storage import report_metrics
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.model_data import (
    TEST,
    TrainTestSplit,
    split_rows,
    split_windows,
)
from wakeline.operators.sampling import sampling_hash
from wakeline.operators.scaling import Scaler
from wakeline.plans.model_data import load_scaler, read_windows
from wakeline.schemas import MODEL_FEATURES
from wakeline.sources import files
from wakeline.sources.lake import read_reports
from wakeline.sources.tables import read_table, store
from wakeline.workspace import materialize, scratch_space

log = logging.getLogger(__name__)

UNLABELLED = "unlabelled"


def fit_reconstruction_detector(
    spark: SparkSession, windows: str, output: str, components: int = 10
) -> DataFrame:
    """Fit PCA on the training windows and score every window by its reconstruction error."""
    files.require_disjoint_paths(spark, windows, output)
    split = split_windows(read_windows(spark, windows))
    scaler = Scaler.fit_windows(split.train)
    (n_steps,) = split.rows.select(F.size("steps.alt")).first() or (limits.WINDOW_SIZE,)
    matrices = split.train.select(scaler.matrix().alias("x"))
    model = fit_components(matrices, n_steps * len(MODEL_FEATURES), components)
    return _calibrate(Detector(scaler, model), split, output)


def train_sequence_model(
    spark: SparkSession,
    windows: str,
    output: str,
    scaler: str | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train the LSTM on the training windows and score every window by its prediction error.

    Features are scaled with the saved ``scaler`` if given, otherwise with one fitted on the training windows.
    """
    files.require_disjoint_paths(spark, windows, output)
    split = split_windows(read_windows(spark, windows))
    fitted_scaler = (
        load_scaler(spark, scaler) if scaler else Scaler.fit_windows(split.train)
    )
    sample_key = sampling_hash(split.order, training.seed)
    matrices = split.train.select(
        sample_key.alias("draw"), fitted_scaler.matrix(cell_type="float").alias("x")
    )
    with scratch_space(spark):
        model = train_lstm(matrices, len(MODEL_FEATURES), split.n_train, training)
    return _calibrate(Detector(fitted_scaler, model), split, output)


def _calibrate(detector: Detector, split: TrainTestSplit, output: str) -> DataFrame:
    """Write all scores, calibrate the threshold on the training scores, and save the detector."""
    spark = split.rows.sparkSession
    scores = store(
        detector.score(split.rows.select("*", split.name)), files.join(output, "scores")
    )
    with scratch_space(spark):
        detector = replace(detector, threshold=compute_threshold(scores))
    detector.save(spark, output)
    return detector.flag(scores)


def load_detector(
    spark: SparkSession, model: str, scaler: str | None = None
) -> Detector:
    """Load a detector from a model directory or, if ``scaler`` is given, from a table of autoencoder weights."""
    if scaler:
        detector = Detector.from_table(
            read_table(spark, model), load_scaler(spark, scaler)
        )
    else:
        detector = Detector.load(spark, model)
    if missing_features := detector.scaler.lacking():
        log.warning(
            "The scaler lacks the features %s, which count as missing.",
            missing_features,
        )
    return detector


def score_windows(
    spark: SparkSession,
    windows: str,
    model: str,
    output: str,
    scaler: str | None = None,
) -> DataFrame:
    """Score and flag stored windows with a saved detector. ``scaler`` is required if ``model`` is a weights table."""
    windows_df, detector = _load_review_inputs(spark, windows, model, output, scaler)
    return store(detector.flag(detector.score(windows_df)), output)


def score_reports(
    spark: SparkSession, lake: str, model: str, scaler: str, output: str
) -> DataFrame:
    """Build windows from a lake and write a saved autoencoder's score for every report covered by a window."""
    for input_path in (lake, model, scaler):
        files.require_disjoint_paths(spark, input_path, output)
    return store(
        review.score_reports(
            read_reports(spark, lake), load_detector(spark, model, scaler)
        ),
        output,
    )


def find_incidents(
    spark: SparkSession, windows: str, model: str, scaler: str, output: str
) -> DataFrame:
    """Merge overlapping windows flagged by a saved autoencoder into incidents, each with its dominant feature."""
    with scratch_space(spark):
        return store(
            review.find_anomaly_incidents(
                *_load_review_inputs(spark, windows, model, output, scaler)
            ),
            output,
        )


def evaluate_detector(
    spark: SparkSession,
    windows: str,
    model: str,
    output: str,
    scaler: str | None = None,
) -> DataFrame:
    """Measure a saved detector's precision and recall by injecting dives, surges and spirals into all windows."""
    with scratch_space(spark):
        return store(
            review.evaluate_detector(
                *_load_review_inputs(spark, windows, model, output, scaler)
            ),
            output,
        )


def _load_review_inputs(
    spark: SparkSession, windows: str, model: str, output: str, scaler: str | None
) -> tuple[DataFrame, Detector]:
    for input_path in filter(None, (windows, model, scaler)):
        files.require_disjoint_paths(spark, input_path, output)
    return read_windows(spark, windows), load_detector(spark, model, scaler)


def fit_forecaster(spark: SparkSession, windows: str, output: str) -> DataFrame:
    """Fit a forecaster for a window's final altitude and speed, and write predictions for the test windows.

    The reported baseline is the error of a naive forecast that repeats the previous step.
    """
    files.require_disjoint_paths(spark, windows, output)
    split = split_windows(read_windows(spark, windows))
    with scratch_space(spark):
        examples = materialize(
            forecast.build_examples(split.rows.select(*split.order, "steps"))
        )
        model = forecast.Forecaster.fit(examples.filter(split.is_train))
        predictions = model.predict(examples.filter(~split.is_train)).drop("inputs")
        predictions = store(predictions, files.join(output, "predictions"))
    model.save(spark, output)
    mae_exprs = [
        F.avg(F.abs(F.col(target) - F.col(prediction_col))).alias(f"{target}_{suffix}")
        for target in forecast.TARGETS
        for prediction_col, suffix in (
            (f"predicted_{target}", "error"),
            (f"{target}_before", "baseline_error"),
        )
    ]
    report_metrics(
        spark,
        output,
        **predictions.agg(F.count("*").alias("n_test"), *mae_exprs).first().asDict(),
    )
    return predictions


def fit_flight_regimes(
    spark: SparkSession, lake: str, output: str, count: int = 6
) -> DataFrame:
    """Cluster the cleaned reports by altitude, speed and climb rate, and assign each a flight regime."""
    files.require_disjoint_paths(spark, lake, output)
    cleaned_reports = clean_reports(read_reports(spark, lake))
    model = RegimeModel.fit(cleaned_reports, count)
    model.save(spark, output)
    return model.assign(cleaned_reports)


def infer_categories(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Train a classifier on aircraft that report a category, and predict the category of every aircraft."""
    files.require_disjoint_paths(spark, lake, output)
    is_labelled = F.col("stated_category").isNotNull()
    with scratch_space(spark):
        profiles = materialize(
            build_flight_profiles(clean_reports(read_reports(spark, lake)))
        )
        split = split_rows(profiles.filter(is_labelled), ["icao24"])
        model = CategoryModel.fit(split.train)
        split_name = (
            F.when(is_labelled, split.name).otherwise(UNLABELLED).alias("split")
        )
        predictions = model.predict(profiles).select(
            "icao24", split_name, "stated_category", "predicted_category"
        )
        predictions = store(predictions, files.join(output, "predictions"))
    model.save(spark, output)
    is_correct = (F.col("predicted_category") == F.col("stated_category")).cast(
        "double"
    )
    metrics = predictions.filter(F.col("split") == TEST).agg(
        F.count("*").alias("n_test"), F.avg(is_correct).alias("accuracy")
    )
    report_metrics(spark, output, **metrics.first().asDict())
    return predictions
