"""Exact statistics of report columns."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.quantiles import QUARTILES, summarize
from wakeline.schemas import MEASUREMENTS, RATES, REPORT_ID
from wakeline.sources.tables import create_small_df
from wakeline.workspace import materialize

SPEED_AND_RATES = ("velocity", *RATES)
CORRELATION_FEATURES = (
    "acceleration",
    "alt",
    "true_track",
    "turn_rate",
    "velocity",
    "vertical_rate",
)
TAIL_PER_MILLE = (1, 10, 990, 999)
TAIL_QUANTILES = {str(per_mille): per_mille / 1000 for per_mille in TAIL_PER_MILLE}
DESCRIBE_STATS = ("n", "mean", "std", "min_value", *QUARTILES, "max_value")

# Margin on computed bounds so that floating-point error does not produce false outliers.
_TOLERANCE = 1e-9


def unpivot_features(
    df: DataFrame, features: Sequence[str], ids: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot features to long format: the ``ids`` columns followed by ``feature`` and ``value``."""
    return df.unpivot(
        list(ids),
        [F.col(name).cast("double").alias(name) for name in features],
        "feature",
        "value",
    )


def summarize_features(
    df: DataFrame, features: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one ``quantiles.summarize`` row per feature, including features with no values."""
    feature_names = create_small_df(
        df.sparkSession,
        [(name,) for name in features],
        schemas.struct(feature=schemas.STRING),
    )
    summary = summarize(unpivot_features(df, features), ["feature"], quantiles)
    return feature_names.join(summary, "feature", "left").fillna(0, ["n"])


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's index, data type, and non-null and null counts."""
    return df.agg(overview_entries(df).alias("entries")).select(F.inline("entries"))


def overview_entries(df: DataFrame) -> Column:
    """Build the ``column_overview`` rows as one aggregate expression that can be computed alongside others."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(index).alias("column_idx"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_present"),
            (F.count("*") - F.count(name)).alias("n_null"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return F.array(*entries)


def describe_columns(df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    return describe_from_summary(summarize_features(df, columns, QUARTILES))


def describe_from_summary(summary: DataFrame) -> DataFrame:
    """Build the ``describe_columns`` output from a feature summary that includes the quartiles."""
    return summary.select(F.col("feature").alias("column_name"), *DESCRIBE_STATS)


def tail_quantiles(df: DataFrame, features: Sequence[str] = RATES) -> DataFrame:
    """Compute exact tail quantiles, used to distinguish sensor noise from manoeuvres."""
    return tail_quantiles_from_summary(summarize_features(df, features, TAIL_QUANTILES))


def tail_quantiles_from_summary(summary: DataFrame) -> DataFrame:
    """Build the ``tail_quantiles`` output from a feature summary that includes ``TAIL_QUANTILES``."""
    quantiles = summary.unpivot(
        "feature", list(TAIL_QUANTILES), "per_mille", "quantile_value"
    )
    return quantiles.withColumn("per_mille", F.col("per_mille").cast("int"))


def box_stats(
    df: DataFrame,
    features: Sequence[str] = SPEED_AND_RATES,
    iqr_factor: float = 1.5,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers within ``iqr_factor`` IQRs, and outlier counts.

    Pass a feature ``summary`` that includes the quartiles to avoid recomputing them.
    """
    summary = (
        summarize_features(df, features, QUARTILES) if summary is None else summary
    )
    quartiles = materialize(
        summary.filter(F.col("feature").isin(*features)).select(
            "feature", "n", *QUARTILES
        )
    )
    value = F.col("value")
    q25 = F.col("q25")
    q75 = F.col("q75")
    is_low_outlier = q25 - iqr_factor * (q75 - q25) - value > _TOLERANCE
    is_high_outlier = value - (q75 + iqr_factor * (q75 - q25)) > _TOLERANCE
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)
    values = unpivot_features(df, features).join(
        broadcast_if_small(quartiles, len(features)), "feature"
    )
    whiskers = values.groupBy("feature").agg(
        F.min(F.least(inlier_value, q25)).alias("whisker_low"),
        F.max(F.greatest(inlier_value, q75)).alias("whisker_high"),
        F.count_if(is_low_outlier).alias("n_low"),
        F.count_if(is_high_outlier).alias("n_high"),
    )
    return quartiles.join(whiskers, "feature", "left").fillna(0, ["n_low", "n_high"])


def category_outliers(
    reports: DataFrame,
    features: Sequence[str] = SPEED_AND_RATES,
    tail_prob: float = 0.001,
) -> DataFrame:
    """Return one row per report and feature whose value is beyond the tail quantiles of its aircraft category."""
    values = unpivot_features(
        reports.fillna(0, ["category"]),
        features,
        [*REPORT_ID, "icao24", "ts", "category"],
    )
    group_keys = ["category", "feature"]
    bounds = summarize(
        values, group_keys, {"low_limit": tail_prob, "high_limit": 1 - tail_prob}
    )
    bounds = materialize(bounds.select(*group_keys, "low_limit", "high_limit"))
    value = F.col("value")
    outliers = values.join(broadcast_if_small(bounds), group_keys).filter(
        (F.col("low_limit") - value > _TOLERANCE)
        | (value - F.col("high_limit") > _TOLERANCE)
    )
    return outliers.select(
        *REPORT_ID,
        "feature",
        "icao24",
        "ts",
        "category",
        value.alias("feature_value"),
        "low_limit",
        "high_limit"
    )


def altitude_velocity_bands(cleaned_reports: DataFrame, band_m: int = 500) -> DataFrame:
    """Compute the typical velocity range per aircraft category and altitude band."""
    speeds = cleaned_reports.select(
        F.coalesce("category", F.lit(0)).alias("category"),
        (F.floor(F.col("alt") / band_m) * band_m).cast("int").alias("band_low"),
        F.col("velocity").alias("value"),
    )
    quantiles = {"p05_velocity": 0.05, "median_velocity": 0.5, "p95_velocity": 0.95}
    return summarize(speeds, ["category", "band_low"], quantiles).select(
        "category",
        "band_low",
        F.col("n").alias("n_reports"),
        F.col("mean").alias("mean_velocity"),
        *quantiles
    )


def correlations(
    df: DataFrame, features: Sequence[str] = CORRELATION_FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows that have both features; null if either is constant."""
    pairs = list(itertools.combinations(features, 2))
    readings = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)
    )
    pair_values = (
        df.select(F.posexplode(readings).alias("pair", "reading"))
        .select("pair", "reading.*")
        .dropna()
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    pair_stats = pair_values.groupBy("pair").agg(
        F.count("*").alias("n"), F.when(has_variance, correlation).alias("correlation")
    )
    pair_names = create_small_df(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        schemas.struct(
            pair=schemas.INT, feature_a=schemas.STRING, feature_b=schemas.STRING
        ),
    )
    return pair_names.join(pair_stats, "pair", "left").drop("pair").fillna(0, ["n"])
