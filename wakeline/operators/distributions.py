"""Summary statistics, histograms and density estimates for lengths and intervals."""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.folds import running_sum
from wakeline.operators.quantiles import QUARTILES, interpolate
from wakeline.operators.slices import Slices
from wakeline.workspace import materialize_with_metrics

_NEGLIGIBLE_DENSITY = 1e-15


class Distribution:
    """The frequency distribution of an integer-valued column, excluding nulls. Value counts are computed once and reused.

    The optional ``weight_col`` gives the frequency of each row's value.
    """

    def __init__(self, df: DataFrame, value_col: str, weight_col: str | None = None):
        value, count = F.col("value"), F.col("count")
        counts = df.groupBy(F.col(value_col).cast("double").alias("value")).agg(
            F.sum(weight_col or F.lit(1)).alias("count")
        )
        metrics = (
            F.sum(count),
            F.sum(count * value.cast("long")),
            F.min(value),
            F.max(value),
        )
        self.counts, self._n_values, size, total, self.low, self.high = (
            materialize_with_metrics(counts.dropna(), *metrics)
        )
        self.n, self.total = size or 0, total or 0
        self.mean = total / size if size else None

    @cached_property
    def std(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        if self.n < 2:
            return None
        sum_of_squares = self.counts.agg(
            F.sum(F.col("count") * (F.col("value") - self.mean) ** 2)
        ).first()[0]
        return math.sqrt(sum_of_squares / (self.n - 1))

    def describe(self) -> DataFrame:
        """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles."""
        slices = Slices.of(self.counts, [], ["value"], n_rows=self._n_values)
        ranked = slices.accumulate({"so_far": running_sum(F.col("count"))}).rows()
        return ranked.agg(
            F.lit(self.n).cast("long").alias("n"),
            F.lit(self.mean).cast("double").alias("mean"),
            F.lit(self.std).cast("double").alias("std"),
            F.min("value").alias("min_value"),
            *(
                interpolate(F.lit(p * (self.n - 1)), F.col("so_far")).alias(name)
                for name, p in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )

    def histogram(self, bins: int, count_col: str = "n") -> DataFrame:
        """Count values in equal-width bins from min to max. The last bin includes its upper edge.

        Empty bins are included. A single distinct value gets a range of width 1 around it.
        """
        low, high = (self.low, self.high) if self.n else (0.0, 0.0)
        if low == high:
            low, high = low - 0.5, high + 0.5
        # Multiply before dividing so that integers on a bin edge fall into the correct bin.
        bin_idx = F.least(
            F.floor((F.col("value") - low) * bins / (high - low)), F.lit(bins - 1)
        )
        bin_counts = self.counts.groupBy(bin_idx.alias("id")).agg(
            F.sum("count").alias(count_col)
        )
        index = F.col("id")
        all_bins = self.counts.sparkSession.range(
            0, bins if self.n else 0, numPartitions=1
        )
        return all_bins.join(bin_counts, "id", "left").select(
            index.cast("int").alias("bin_idx"),
            (low + index * (high - low) / bins).alias("bin_low"),
            (low + (index + 1) * (high - low) / bins).alias("bin_high"),
            F.coalesce(count_col, F.lit(0)).alias(count_col),
        )

    def density_curve(self, n_points: int = 200) -> DataFrame:
        """Return a Gaussian kernel density estimate with Scott's bandwidth; empty for fewer than two distinct values."""
        has_variance = self.low != self.high
        low, high, bandwidth = (
            (self.low, self.high, self.std * self.n ** (-1 / 5))
            if has_variance
            else (0.0, 1.0, 1.0)
        )
        x = low + F.col("point_idx") * (high - low) / (n_points - 1)
        kernel = F.col("count") * F.exp(-0.5 * ((x - F.col("value")) / bandwidth) ** 2)
        density = F.sum(kernel) / (F.sum("count") * bandwidth * math.sqrt(2 * math.pi))
        point_idx = F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        return (
            self.counts.filter(F.lit(has_variance))
            .withColumn("point_idx", point_idx)
            .groupBy("point_idx")
            .agg(
                x.alias("x"),
                F.when(density >= _NEGLIGIBLE_DENSITY, density)
                .otherwise(0.0)
                .alias("density"),
                F.lit(bandwidth).alias("bandwidth"),
            )
        )
