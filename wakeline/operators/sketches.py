"""Single-pass approximations using bounded-size sketches, for data lakes where exact aggregates are too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import HOUR_S, format_hour, period_start, utc_date
from wakeline.operators.cuts import limit_partitions
from wakeline.operators.statistics import TAIL_PER_MILLE
from wakeline.schemas import RATES

DAILY_FEATURES = ("alt", "velocity", *RATES)

# 2**14 registers: at most 8 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# Prefix length that identifies each period in an hour label such as 2026-04-01T07.
_PERIOD_NAME_LENGTHS = {"hour": 13, "day": 10, "month": 7}


def approx_tail_quantiles(
    df: DataFrame, features: Sequence[str] = RATES, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate tail quantiles, each within ``rank_error * n`` ranks of the exact value."""
    levels = {per_mille: per_mille / 1000 for per_mille in TAIL_PER_MILLE}
    return _approx_quantiles(df, [], features, "per_mille", levels, rank_error)


def approx_daily_quartiles(
    reports: DataFrame,
    features: Sequence[str] = DAILY_FEATURES,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate daily quartiles, each within ``rank_error * n`` ranks of the exact value."""
    dated = reports.withColumn("report_date", utc_date(F.unix_seconds("ts")))
    levels = {quartile: quartile / 4 for quartile in (1, 2, 3)}
    return _approx_quantiles(
        dated, ["report_date"], features, "quartile", levels, rank_error
    ).filter(F.col("n") > 0)


def hourly_summaries(reports: DataFrame) -> DataFrame:
    """Compute the report count and a HyperLogLog sketch of ICAO addresses for each snapshot hour."""
    by_hour = reports.groupBy(
        period_start(F.col("snapshot_time"), HOUR_S).alias("hour_start")
    )
    # Hash first so that an empty address is counted; the sketch skips empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), _HLL_PRECISION)
    return by_hour.agg(F.count("*").alias("n_reports"), sketch.alias("aircraft_sketch"))


def approx_aircraft_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per hour, day, month and overall by rolling up ``hourly_summaries``."""
    hour = format_hour("%s-%s-%sT%s", F.unix_seconds("hour_start"))
    period_names = {
        grain: F.substring(hour, 1, length)
        for grain, length in _PERIOD_NAME_LENGTHS.items()
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), name.alias("period_name"))
        for grain, name in (period_names | {"all": F.lit("all")}).items()
    ]
    return (
        summaries.select(F.inline(F.array(*periods)), "n_reports", "aircraft_sketch")
        .groupBy("grain", "period_name")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.hll_sketch_estimate(F.hll_union_agg("aircraft_sketch")).alias(
                "aircraft_estimate"
            ),
        )
    )


def approx_frequent_aircraft(reports: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every address with at least ``min_share`` of all reports, and none below half that share.

    The frequent-items sketch's error is at most ``3.5 * n_total / n_counters``, here under a fifth of the threshold.
    """
    n_candidates = int(2 / min_share)
    n_counters = int(20 / min_share)
    top_k = F.expr(f"approx_top_k(icao24, {n_candidates}, {n_counters})")
    sketch = limit_partitions(reports).agg(
        top_k.alias("top"), F.count("*").alias("n_total")
    )
    estimates = sketch.select(
        F.inline("top").alias("icao24", "reports_estimate"), "n_total"
    )
    return estimates.filter(
        F.col("reports_estimate") >= 0.75 * min_share * F.col("n_total")
    )


def _approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    level_col: str,
    levels: Mapping[int, float],
    rank_error: float,
) -> DataFrame:
    accuracy = int(2 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n"),
            F.percentile_approx(name, list(levels.values()), accuracy).alias(
                "estimates"
            ),
        )
        for name in features
    ]
    per_group = (
        limit_partitions(df)
        .groupBy(*group_cols)
        .agg(F.array(*summaries).alias("summaries"))
    )
    per_feature = per_group.select(*group_cols, F.inline("summaries"))
    per_level = per_feature.select(
        "*", F.posexplode(F.lit(list(levels))).alias("place", level_col)
    )
    return per_level.select(
        *group_cols,
        "feature",
        level_col,
        "n",
        F.get("estimates", "place").alias("estimate"),
    )
