"""Robust outlier thresholds computed by iterative sigma clipping."""

import functools
import math
import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.limits import Range
from wakeline.operators.statistics import unpivot_features
from wakeline.schemas import DOUBLE, INT, LONG, RATES, STRING
from wakeline.sources.tables import create_small_df
from wakeline.workspace import materialize

_LIMITS_SCHEMA = schemas.struct(
    feature=STRING,
    n_rounds=INT,
    n_kept=LONG,
    n_removed=LONG,
    mean=DOUBLE,
    std=DOUBLE,
    low_limit=DOUBLE,
    high_limit=DOUBLE,
)

# Central fraction of the current clipping range that later iterations are not expected to clip.
_CORE_FRACTION = 0.1


class _Moments(NamedTuple):
    n: int
    mean: float
    std: float
    smallest: float
    largest: float

    def around(self, sigmas: float) -> Range:
        return Range(self.mean - sigmas * self.std, self.mean + sigmas * self.std)

    def surviving(self, sigmas: float) -> Range:
        """Return the observed range, clipped to ``sigmas`` standard deviations around the mean."""
        low, high = self.around(sigmas)
        return Range(max(low, self.smallest), min(high, self.largest))

    def has_outliers(self, sigmas: float) -> bool:
        return self.smallest < self.largest and self.surviving(sigmas) != (
            self.smallest,
            self.largest,
        )


def sigma_clipped_limits(
    df: DataFrame, features: Sequence[str] = RATES, sigmas: float = 5.0
) -> DataFrame:
    """Compute limits by removing values over ``sigmas`` standard deviations from the mean until convergence.

    Most values lie near the mean and are pre-aggregated to one row per feature. Later iterations
    then scan only the tails; the input is rescanned only if a clipping bound falls inside that core.
    """
    if sigmas < 1:
        raise ValueError("A cut below one deviation could remove every value.")
    values = unpivot_features(df, features).dropna()
    moment_rows = values.groupBy("feature").agg(*_moment_aggregates()).collect()
    initial = {row.feature: _Moments(*row[1:]) for row in moment_rows}
    current, n_rounds = dict(initial), dict.fromkeys(initial, 0)
    partials, core_ranges = None, {}

    while bounds := {
        name: m.surviving(sigmas)
        for name, m in current.items()
        if m.has_outliers(sigmas)
    }:
        if partials is None or not all(
            bounds[name].covers(core_ranges[name]) for name in bounds
        ):
            core_ranges = {
                name: current[name].surviving(sigmas * _CORE_FRACTION)
                for name in bounds
            }
            tail_value = F.when(
                ~_in_ranges(F.col("value"), core_ranges), F.col("value")
            ).alias("tail_value")
            inliers = values.filter(_in_ranges(F.col("value"), bounds))
            partials = materialize(
                inliers.groupBy("feature", tail_value).agg(*_moment_aggregates())
            )
        current |= _merge_moments(
            partials.filter(_in_ranges(F.col("smallest"), bounds)), current
        )
        n_rounds |= {name: n_rounds[name] + 1 for name in bounds}

    def build_row(name: str) -> tuple:
        if name not in current:
            return name, 0, 0, 0, None, None, None, None
        final = current[name]
        return (
            name,
            n_rounds[name],
            final.n,
            initial[name].n - final.n,
            final.mean,
            final.std,
            *final.around(sigmas),
        )

    return create_small_df(df.sparkSession, map(build_row, features), _LIMITS_SCHEMA)


def _moment_aggregates() -> list[Column]:
    aggregates = (F.count, F.avg, F.stddev_pop, F.min, F.max)
    return [
        aggregate("value").alias(name)
        for aggregate, name in zip(aggregates, _Moments._fields, strict=True)
    ]


def _in_ranges(value: Column, ranges: Mapping[str, Range]) -> Column:
    predicates = (
        (F.col("feature") == name) & value.between(*bounds)
        for name, bounds in ranges.items()
    )
    return functools.reduce(operator.or_, predicates)


def _merge_moments(
    partials: DataFrame, previous: Mapping[str, _Moments]
) -> dict[str, _Moments]:
    """Merge partial moments per feature. Centring on the previous mean avoids catastrophic cancellation."""
    previous_means = F.create_map(
        *(F.lit(item) for name, m in previous.items() for item in (name, m.mean))
    )
    n = F.col("n")
    offset = F.col("mean") - previous_means[F.col("feature")]
    sums = partials.groupBy("feature").agg(
        F.sum(n),
        F.sum(n * offset),
        F.sum(n * (F.col("std") ** 2 + offset**2)),
        F.min("smallest"),
        F.max("largest"),
    )
    merged = {}
    for name, count, sum_offsets, sum_squares, min_value, max_value in sums.collect():
        shift = sum_offsets / count
        std = (
            math.sqrt(max(sum_squares / count - shift**2, 0.0))
            if min_value < max_value
            else 0.0
        )
        mean = min(max(previous[name].mean + shift, min_value), max_value)
        merged[name] = _Moments(count, mean, std, min_value, max_value)
    return merged
