"""Forecast a window's final altitude and speed from the preceding steps.

The model is linear in trend and level-correction features that are robust to spikes. It minimises the
absolute error by iteratively reweighted least squares, so it is also robust to spikes in the targets.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.values import finite_or_null
from wakeline.models.arrays import sum_statistic, to_list_array, to_numpy
from wakeline.models.storage import load_parameters, save_parameters

# Per target: the rate of change per second above which a step is treated as a spike, and the
# measurement noise floor.
_SPIKE_RATE = {"alt": 30.0, "velocity": 1.5}
_NOISE = {"alt": 5.0, "velocity": 0.3}
TARGETS = tuple(_SPIKE_RATE)

_TREND_STEPS = (1, 2, 4, 8)
_LEVEL_STEPS = (3, 5)
_MIN_TREND_S = 20.0
_N_INPUTS = len(TARGETS) * (len(_TREND_STEPS) + len(_LEVEL_STEPS) + 2)
_RIDGE = 1e-6


def build_examples(windows: DataFrame) -> DataFrame:
    """Build examples from the windows whose last two steps have both targets.

    Replaces ``steps`` with the model's ``inputs`` and each target's actual and previous (``*_before``) values.
    """

    def featurize(time_diff: pa.Array, alt: pa.Array, velocity: pa.Array) -> pa.Array:
        histories = dict(zip(TARGETS, (alt, velocity), strict=True))
        seconds = to_numpy(time_diff)
        deltas = [
            _candidate_deltas(to_numpy(values)[:, :-1], seconds, _SPIKE_RATE[name])
            for name, values in histories.items()
        ]
        return to_list_array(np.nan_to_num(np.hstack(deltas), posinf=0.0, neginf=0.0))

    def get_value(name: str, from_end: int) -> Column:
        return finite_or_null(F.element_at(F.col("steps")[name], -from_end))

    actuals = {name: get_value(name, 1) for name in TARGETS} | {
        f"{name}_before": get_value(name, 2) for name in TARGETS
    }
    features = F.arrow_udf(featurize, "array<double>")(
        *(F.col("steps")[name] for name in ("time_diff", *TARGETS))
    )
    return (
        windows.withColumns(actuals)
        .dropna(subset=list(actuals))
        .withColumn("inputs", features)
        .drop("steps")
    )


def _candidate_deltas(
    history: np.ndarray, time_diff: np.ndarray, spike_rate: float
) -> np.ndarray:
    """Return candidate estimates of a target's next change, one per column."""
    gaps = time_diff[:, 1:-1]
    horizon = time_diff[:, -1]
    changes = np.diff(history, axis=1)
    rates = changes / np.maximum(gaps, 1)
    is_valid = (np.abs(rates) <= spike_rate) & (gaps > 0)

    def estimate_trend(steps: int) -> np.ndarray:
        change, seconds = (
            np.sum(values[:, -steps:], axis=1, where=is_valid[:, -steps:])
            for values in (changes, gaps)
        )
        return change / np.maximum(seconds, _MIN_TREND_S)

    trends = [
        *map(estimate_trend, _TREND_STEPS),
        np.median(rates[:, -3:], axis=1).clip(-spike_rate, spike_rate),
    ]
    # Extrapolate earlier values along the trend to estimate a correction to the last value.
    ages = np.cumsum(np.pad(gaps, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1]
    corrections = history + ages * estimate_trend(4)[:, None] - history[:, -1:]
    levels = [np.median(corrections[:, -steps:], axis=1) for steps in _LEVEL_STEPS]
    is_last_valid = is_valid[:, -1]
    return np.column_stack(
        [
            *(rate * horizon for rate in trends),
            *(level * is_last_valid for level in levels),
            levels[0] * ~is_last_valid,
        ]
    )


@dataclass(frozen=True)
class Forecaster:
    """A linear model that predicts each target's change from the inputs, with one row of ``weights`` per target."""

    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, n_iter: int = 5) -> Forecaster:
        """Fit on ``build_examples`` output. Each iteration sums the weighted normal equations across partitions."""
        changes = F.array(*(F.col(name) - F.col(f"{name}_before") for name in TARGETS))
        train_df = examples.select("inputs", changes.alias("changes"))
        # Initialise the weights to extrapolate each target's latest trend, which is its first feature.
        weights = np.eye(_N_INPUTS)[:: _N_INPUTS // len(TARGETS)]
        for _ in range(n_iter):
            statistic = functools.partial(_normal_equations, weights)
            equations = sum_statistic(
                train_df, statistic, (*weights.shape, _N_INPUTS + 1)
            )
            lhs = equations[..., :-1]
            rhs = equations[..., -1:]
            ridge = _RIDGE * np.eye(_N_INPUTS) * (lhs + 1)
            weights = np.linalg.solve(lhs + ridge, rhs)[..., 0]
        return cls(weights)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_alt`` and ``predicted_velocity`` to the output of ``build_examples``."""
        inputs = F.col("inputs")
        return examples.withColumns(
            {
                f"predicted_{name}": sum(
                    (inputs[i] * weight for i, weight in enumerate(row)),
                    F.col(f"{name}_before"),
                )
                for name, row in zip(TARGETS, self.weights.tolist(), strict=True)
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights."""
        save_parameters(spark, folder, weights=self.weights.tolist())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        """Load a model written by ``save``."""
        return cls(np.array(load_parameters(spark, folder)["weights"]))


def _normal_equations(
    weights: np.ndarray, inputs: np.ndarray, changes: np.ndarray
) -> np.ndarray:
    """Return both sides of each target's normal equations, weighting rows by their inverse absolute residual."""
    row_weights = 1 / np.maximum(
        np.abs(changes - inputs @ weights.T), list(_NOISE.values())
    )
    systems = [
        (inputs * row_weights[:, [i]]).T @ np.column_stack([inputs, changes[:, i]])
        for i in range(len(TARGETS))
    ]
    return np.stack(systems)
