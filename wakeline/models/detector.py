"""Anomaly detectors that combine a scaler, a model of normal windows and an anomaly score threshold."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.models.arrays import compute_row_scores, compute_row_vectors
from wakeline.models.autoencoder import Autoencoder
from wakeline.models.reconstruction import PrincipalComponents
from wakeline.models.sequence import Lstm
from wakeline.models.storage import load_parameters, save_parameters
from wakeline.operators.model_data import TRAIN
from wakeline.operators.quantiles import summarize
from wakeline.operators.scaling import Scaler, feature_series
from wakeline.schemas import MODEL_FEATURES

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (PrincipalComponents, Lstm, Autoencoder)
}
# A score must exceed the threshold by more than floating-point noise.
_THRESHOLD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Detector:
    """Scores windows and flags anomalies. Flags nothing if ``threshold`` is None, e.g. after fitting on empty data."""

    scaler: Scaler
    model: PrincipalComponents | Lstm | Autoencoder
    threshold: float | None = None

    def score(self, windows: DataFrame) -> DataFrame:
        """Replace the unscaled ``steps`` with the window's ``score``."""
        score = compute_row_scores(
            lambda series: self.model.score(self.scaler.scale_series(series)),
            feature_series(),
        )
        return windows.withColumn("score", score).drop("steps")

    def explain(self, windows: DataFrame) -> DataFrame:
        """Like ``score``, but also add each feature's sum of squared ``errors``. Requires an autoencoder."""
        explained = windows.withColumn(
            "errors",
            compute_row_vectors(
                self._autoencoder().feature_errors, self.scaler.matrix()
            ),
        )
        total = F.aggregate("errors", F.lit(0.0), lambda acc, error: acc + error)
        return explained.withColumn(
            "score", total / (F.size("errors") * F.size("steps"))
        ).drop("steps")

    def cell_errors(self) -> Column:
        """Scale ``steps`` and return the autoencoder's per-feature squared errors, concatenated in step order."""
        return compute_row_vectors(
            self._autoencoder().cell_errors, self.scaler.matrix()
        )

    def flag(self, scored: DataFrame) -> DataFrame:
        """Add ``is_anomaly`` to scored windows."""
        is_anomaly = (
            F.lit(False)
            if self.threshold is None
            else F.col("score") - self.threshold > _THRESHOLD_TOLERANCE
        )
        return scored.withColumn("is_anomaly", is_anomaly)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaler, model and threshold."""
        arrays = {name: values.tolist() for name, values in asdict(self.model).items()}
        kind = type(self.model).__name__
        save_parameters(
            spark,
            folder,
            scaler=self.scaler.scales,
            kind=kind,
            model=arrays,
            threshold=self.threshold,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Detector:
        """Load a detector written by ``save``."""
        params = load_parameters(spark, folder)
        model = _MODEL_CLASSES[params["kind"]](
            **{name: np.array(values) for name, values in params["model"].items()}
        )
        return cls(Scaler.from_lists(params["scaler"]), model, params["threshold"])

    @classmethod
    def from_table(cls, model_df: DataFrame, scaler: Scaler) -> Detector:
        """Build an autoencoder detector from a single row of ``hidden``, ``threshold`` and flattened weights."""
        rows = model_df.take(2)
        if len(rows) != 1:
            raise ValueError("A saved detector must have exactly one row.")
        params = rows[0].asDict()
        return cls(
            scaler,
            Autoencoder.from_flat(params, params["hidden"], len(MODEL_FEATURES)),
            params["threshold"],
        )

    def _autoencoder(self) -> Autoencoder:
        if not isinstance(self.model, Autoencoder):
            raise ValueError("Only an autoencoder's score can be split by feature.")
        return self.model


def compute_threshold(scored: DataFrame, quantile: float = 0.99) -> float | None:
    """Return the exact quantile of the scores in the training ``split``, or None if there are no scores."""
    train_df = scored.filter(F.col("split") == TRAIN).withColumnRenamed(
        "score", "value"
    )
    summary = summarize(train_df, ["split"], {"threshold": quantile}).first()
    return summary and summary.threshold
