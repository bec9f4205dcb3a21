"""Flight regimes: k-means clusters of altitude, speed and vertical rate.

Several initialisations run on a coarse histogram of the reports, whose size is bounded by its grid. The best
result is then refined on all reports, which takes only a pass or two because it starts close to convergence.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.values import clamp
from wakeline.limits import Range
from wakeline.models.storage import load_parameters, save_parameters
from wakeline.operators.scaling import Scaler

FEATURES = ("alt", "velocity", "vertical_rate")

# At most 49 ** 3 histogram cells.
_BINS_PER_STD = 4
_HISTOGRAM_RANGE = Range(-6.0, 6.0)
_N_INIT = 8
_MAX_ITER_PER_INIT = 100
_CONVERGENCE_TOLERANCE = 0.02
# Rounding removes floating-point differences caused by summation order, keeping initialisation reproducible.
_DECIMALS = 9

_SCALED_COLUMNS = [f"z_{name}" for name in FEATURES]


@dataclass(frozen=True)
class RegimeModel:
    """A k-means model with standardised ``centres``, one per row, sorted by ascending altitude."""

    scaler: Scaler
    centres: np.ndarray

    @classmethod
    def fit(
        cls, cleaned: DataFrame, k: int = 6, seed: int = limits.SEED
    ) -> RegimeModel:
        """Fit ``k`` clusters, capped at the number of distinct points."""
        scaler = Scaler.fit(cleaned, FEATURES)
        points, weights = _histogram(_standardize_features(cleaned, scaler), k)
        model = cls(
            scaler,
            (
                _fit_weighted_kmeans(points, weights, min(k, len(points)), seed)
                if len(points)
                else points
            ),
        )
        # The loop terminates because every update reduces the sum of squared distances by at least a fixed amount.
        while True:
            new_centres = model._cluster_means(cleaned)
            if np.all(
                np.linalg.norm(new_centres - model.centres, axis=1)
                <= _CONVERGENCE_TOLERANCE
            ):
                return model
            model = cls(
                scaler, _sort_by_altitude(model._fill_empty(new_centres, cleaned))
            )

    def assign(self, cleaned: DataFrame) -> DataFrame:
        """Add the nearest centre's index (``regime``), its coordinates in original units, and the ``distance``."""
        centre_cols = {}
        for name, values in zip(FEATURES, self.centres.T.tolist(), strict=True):
            _, mean, scale = self.scaler.scales[name]
            centre_cols[f"centre_{name}"] = F.get(
                F.lit([z * scale + mean for z in values]).cast("array<double>"),
                "regime",
            )
        return (
            self._nearest(cleaned)
            .withColumns(centre_cols)
            .select(*cleaned.columns, "regime", *centre_cols, "distance")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaler and the cluster centres."""
        save_parameters(
            spark, folder, scaler=self.scaler.scales, centres=self.centres.tolist()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RegimeModel:
        """Load a model written by ``save``."""
        params = load_parameters(spark, folder)
        return cls(
            Scaler.from_lists(params["scaler"]),
            np.reshape(params["centres"], (-1, len(FEATURES))),
        )

    def _nearest(self, cleaned: DataFrame) -> DataFrame:
        def squared_distance(centre: list[float]) -> Column:
            offsets = (
                F.col(axis) - value
                for axis, value in zip(_SCALED_COLUMNS, centre, strict=True)
            )
            return functools.reduce(
                operator.add, (offset * offset for offset in offsets)
            )

        sq_dists = F.array(*map(squared_distance, self.centres.tolist())).cast(
            "array<double>"
        )
        min_sq_dist = F.array_min("squares")
        columns = {
            "regime": (F.array_position("squares", min_sq_dist) - 1).cast("int"),
            "distance": F.sqrt(min_sq_dist),
        }
        return (
            _standardize_features(cleaned, self.scaler)
            .withColumn("squares", sq_dists)
            .withColumns(columns)
        )

    def _cluster_means(self, cleaned: DataFrame) -> np.ndarray:
        """Return the mean of each cluster's reports, with NaN for empty clusters."""
        means = np.full_like(self.centres, np.nan)
        for regime, *mean in (
            self._nearest(cleaned).groupBy("regime").avg(*_SCALED_COLUMNS).collect()
        ):
            means[regime] = mean
        return means.round(_DECIMALS)

    def _fill_empty(self, centres: np.ndarray, cleaned: DataFrame) -> np.ndarray:
        """Reinitialise empty clusters at the points farthest from their nearest centre."""
        is_empty = np.isnan(centres[:, 0])
        if is_empty.any():
            points = (
                self._nearest(cleaned).select(*_SCALED_COLUMNS, "distance").distinct()
            )
            centres[is_empty] = [
                row[:-1]
                for row in points.orderBy(F.desc("distance"), *_SCALED_COLUMNS).take(
                    int(is_empty.sum())
                )
            ]
        return centres


def _standardize_features(cleaned: DataFrame, scaler: Scaler) -> DataFrame:
    return cleaned.withColumns(
        {f"z_{name}": scaler.standardize(name, F.col(name)) for name in FEATURES}
    )


def _sort_by_altitude(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]


def _histogram(points: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's mean and count. With fewer than ``k`` cells, use each cell's ``k`` most frequent points."""
    cell = [
        F.floor(clamp(F.col(axis), _HISTOGRAM_RANGE) * _BINS_PER_STD)
        for axis in _SCALED_COLUMNS
    ]
    means = [F.round(F.avg(axis), _DECIMALS).alias(axis) for axis in _SCALED_COLUMNS]
    rows = (
        points.groupBy(*cell)
        .agg(*means, F.count("*").alias("count"))
        .select(*_SCALED_COLUMNS, "count")
        .collect()
    )
    if len(rows) < k:
        rank = F.row_number().over(
            Window.partitionBy(*cell).orderBy(F.desc("count"), *_SCALED_COLUMNS)
        )
        ranked = points.groupBy(*_SCALED_COLUMNS).count().withColumn("place", rank)
        rows = ranked.filter(F.col("place") <= k).drop("place").collect()
    table = np.array(sorted(rows), dtype=float).reshape(-1, len(_SCALED_COLUMNS) + 1)
    return table[:, :-1], table[:, -1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means from several k-means++ initialisations and return the centres with the lowest inertia."""
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.sum((points[:, None] - centres) ** 2, axis=2)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        while len(centres) < k:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_ITER_PER_INIT):
            membership = (
                np.eye(k)[squared_distances(centres).argmin(axis=1)].T * weights
            )
            sizes = membership.sum(axis=1, keepdims=True)
            centres, prev_centres = (
                np.divide(
                    membership @ points, sizes, out=centres.copy(), where=sizes > 0
                ),
                centres,
            )
            if np.array_equal(centres, prev_centres):
                break
        return centres

    return _sort_by_altitude(
        min(
            (run_kmeans() for _ in range(_N_INIT)),
            key=lambda c: weights @ squared_distances(c).min(axis=1),
        )
    )
