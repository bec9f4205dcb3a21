"""Standardisation of window features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import limits, schemas
from wakeline.functions.times import utc_date
from wakeline.functions.values import finite_or_null, nan_to_null
from wakeline.limits import Range
from wakeline.schemas import MODEL_FEATURES, STEP_FEATURES
from wakeline.sources.tables import create_small_df


class FeatureScale(NamedTuple):
    """Standardisation parameters for one feature. ``mean`` and ``scale`` are None if it has no values."""

    n: int | None = 0
    mean: float | None = None
    scale: float | None = None


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale, small enough to embed in query plans as literals."""

    scales: Mapping[str, FeatureScale]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit the mean and population standard deviation on finite values. Constant features get a scale of 1."""

        def build_stats(name: str) -> Column:
            is_constant = F.min(name) == F.max(name)
            mean = F.when(is_constant, F.min(name)).otherwise(F.avg(name))
            return F.struct(
                F.count(name),
                mean,
                F.when(is_constant, 1.0).otherwise(F.stddev_pop(name)),
            )

        finite_df = df.select(
            *(finite_or_null(F.col(name)).alias(name) for name in features)
        )
        stats = finite_df.agg(*map(build_stats, features)).first()
        return cls(
            {
                name: FeatureScale(*values)
                for name, values in zip(features, stats, strict=True)
            }
        )

    @classmethod
    def fit_windows(
        cls, windows: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> Scaler:
        """Fit on all steps of all windows, so a report is counted once per window that contains it."""
        return cls.fit(windows.select(F.inline("steps")), features)

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Load a scaler from the step feature rows of a ``schemas.SCALER`` table."""
        rows = table.filter(F.col("feature").isin(*STEP_FEATURES)).collect()
        rows.sort(key=lambda row: row.feature_idx)
        return cls(
            {row.feature: FeatureScale(row.n, row.mean, row.scale) for row in rows}
        )

    @classmethod
    def from_lists(cls, scales: Mapping[str, Sequence]) -> Scaler:
        """Rebuild a scaler from JSON-deserialised ``scales``."""
        return cls({name: FeatureScale(*values) for name, values in scales.items()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, including its index in the model input."""
        rows = [
            (name, index, *scale)
            for index, (name, scale) in enumerate(self.scales.items())
        ]
        return create_small_df(spark, rows, schemas.SCALER)

    def lacking(self, features: Sequence[str] = MODEL_FEATURES) -> list[str]:
        """Return the features that have no fitted scale."""
        return [
            name
            for name in features
            if self.scales.get(name, FeatureScale()).scale is None
        ]

    def standardize(self, feature: str, value: Column) -> Column:
        """Return the z-score, or null if the value is null or NaN or the feature has no fitted scale."""
        _, mean, scale = self.scales.get(feature, FeatureScale())
        return (
            F.lit(None).cast("double")
            if scale is None
            else (nan_to_null(value) - mean) / scale
        )

    def matrix(
        self,
        features: Sequence[str] = MODEL_FEATURES,
        cell_type: str = "double",
        bounds: Range = limits.SCALED_VALUE,
    ) -> Column:
        """Convert a window's ``steps`` to a step-by-feature matrix of z-scores clipped to ``bounds``."""
        low, high = F.lit(bounds.low), F.lit(bounds.high)

        def scale_value(value: Column, feature: str) -> Column:
            _, mean, scale = self.scales.get(feature, FeatureScale())
            if scale is None:
                return F.lit(None).cast(cell_type)
            # Spark orders NaN above infinity, so this single comparison excludes both NaN and null.
            return F.when(
                value <= math.inf,
                F.least(F.greatest((value - mean) / scale, low), high).cast(cell_type),
            )

        return F.transform(
            "steps",
            lambda step: F.array(*(scale_value(step[name], name) for name in features)),
        )

    def scale_series(
        self,
        series: np.ndarray,
        features: Sequence[str] = MODEL_FEATURES,
        bounds: Range = limits.SCALED_VALUE,
    ) -> np.ndarray:
        """Compute ``matrix`` in NumPy for a batch of ``feature_series`` inside a task. NaN represents null."""
        scaled = np.full((len(series), series.shape[2], len(features)), np.nan)
        for index, name in enumerate(features):
            _, mean, scale = self.scales.get(name, FeatureScale())
            if scale is not None:
                values = series[:, index]
                with np.errstate(all="ignore", divide="raise"):
                    clipped = np.fmin(
                        np.maximum((values - mean) / scale, bounds.low), bounds.high
                    )
                scaled[:, :, index] = np.where(np.isnan(values), np.nan, clipped)
        return scaled


def feature_series(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Convert ``steps`` to one unscaled array per feature. This uses codegen, whereas ``matrix`` is interpreted."""
    return F.array(*(F.col("steps")[name].cast("array<double>") for name in features))


def scaler_drift_by_day(
    windows: DataFrame, scaler: Scaler, bounds: Range = limits.SCALED_VALUE
) -> DataFrame:
    """Compute z-score statistics per day and feature. Mean 0 and standard deviation 1 indicate no drift."""
    steps = windows.select(
        utc_date(F.unix_seconds("window_start")).alias("window_date"), F.inline("steps")
    )
    z_scores = F.array(
        *(scaler.standardize(name, F.col(name)) for name in scaler.scales)
    ).cast("array<double>")
    z = F.col("z")
    drift = (
        steps.select("window_date", F.posexplode(z_scores).alias("place", "z"))
        .groupBy("window_date", "place")
        .agg(
            F.count(z).alias("n"),
            F.avg(z).alias("z_mean"),
            F.stddev_pop(z).alias("z_std"),
            F.avg((~z.between(*bounds)).cast("double")).alias("clipped_share"),
        )
    )
    feature = F.get(F.lit(list(scaler.scales)).cast("array<string>"), "place")
    return drift.select(
        "window_date", feature.alias("feature"), "n", "z_mean", "z_std", "clipped_share"
    )
