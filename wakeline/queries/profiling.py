"""Profiling queries that compute statistics and distributions over the whole lake."""

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.operators import profile, sigma_clipping, sketches, statistics
from wakeline.operators.distributions import Distribution
from wakeline.operators.segments import segment_lengths
from wakeline.operators.tracks import count_reports_per_aircraft, sampling_intervals
from wakeline.plans import profile as profile_jobs
from wakeline.plans.profile import INTERVAL_BINS, LENGTH_BINS
from wakeline.queries import inputs
from wakeline.workspace import new_temp_path


def profile_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile of the lake and return its summary metrics."""
    return profile_jobs.profile_lake(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "profile")
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null and null counts of every report column."""
    return statistics.column_overview(
        inputs.reports(spark, data_dir).select(*schemas.OBSERVATION.names)
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every numeric report column."""
    return statistics.describe_columns(inputs.reports(spark, data_dir))


def tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tail quantiles of the motion rates."""
    return statistics.tail_quantiles(inputs.reports(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for speed and the motion rates."""
    return statistics.box_stats(inputs.reports(spark, data_dir))


def aircraft_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of reports per aircraft in a single row."""
    return profile.aircraft_density(inputs.reports(spark, data_dir))


def extreme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports with an extreme vertical rate and those with an extreme acceleration."""
    return profile.extreme_counts(inputs.reports(spark, data_dir))


def geo_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of the stored coordinates."""
    return profile.geo_bounds(inputs.reports(spark, data_dir))


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and aircraft per one-degree grid cell."""
    return profile.geo_density(inputs.reports(spark, data_dir))


def sequence_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the number of reports per aircraft."""
    return _sequence_length_distribution(spark, data_dir).describe()


def sequence_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the number of reports per aircraft."""
    return _sequence_length_distribution(spark, data_dir).histogram(
        LENGTH_BINS, "n_aircraft"
    )


def sequence_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of the number of reports per aircraft."""
    return _sequence_length_distribution(spark, data_dir).density_curve()


def segment_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for segment lengths using the strict 60-second gap threshold."""
    return _segment_length_distribution(spark, data_dir).describe()


def segment_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of segment lengths using the strict 60-second gap threshold."""
    return _segment_length_distribution(spark, data_dir).histogram(
        LENGTH_BINS, "n_segments"
    )


def interval_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the intervals between each aircraft's consecutive reports."""
    return _sampling_interval_distribution(spark, data_dir).histogram(
        INTERVAL_BINS, "n_intervals"
    )


def interval_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of the intervals between each aircraft's consecutive reports."""
    return _sampling_interval_distribution(spark, data_dir).density_curve()


def altitude_velocity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical speed range per aircraft category and altitude band."""
    return statistics.altitude_velocity_bands(inputs.cleaned(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between altitude, speed, heading and the motion rates after cleaning."""
    return statistics.correlations(inputs.cleaned(spark, data_dir))


def sigma_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier thresholds for the motion rates using iterative five-sigma clipping."""
    return sigma_clipping.sigma_clipped_limits(inputs.reports(spark, data_dir))


def approx_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles of the motion rates in a single pass."""
    return sketches.approx_tail_quantiles(inputs.reports(spark, data_dir))


def approx_daily_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quartiles of altitude, speed and the motion rates in a single pass."""
    return sketches.approx_daily_quartiles(inputs.reports(spark, data_dir))


def approx_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily, monthly and overall distinct aircraft counts from stored hourly sketches."""
    return profile_jobs.count_aircraft(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "summaries")
    )


def approx_frequent_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent ICAO addresses (heavy hitters) without counting reports for every aircraft."""
    return sketches.approx_frequent_aircraft(inputs.reports(spark, data_dir))


def _sequence_length_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution(
        count_reports_per_aircraft(inputs.reports(spark, data_dir)), "n_reports"
    )


def _segment_length_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution(segment_lengths(inputs.reports(spark, data_dir)), "n_reports")


def _sampling_interval_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution(
        sampling_intervals(inputs.reports(spark, data_dir)), "interval_s"
    )
