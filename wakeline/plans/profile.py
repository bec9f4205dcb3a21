"""Jobs that profile a whole lake and write tables for plotting in a notebook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import limits, schemas
from wakeline.operators import legs, profile, routes, sketches, statistics
from wakeline.operators.distributions import Distribution
from wakeline.operators.quantiles import QUARTILES
from wakeline.operators.segments import gaps_and_segment_lengths
from wakeline.operators.tracks import aircraft_track
from wakeline.sources import files
from wakeline.sources.lake import read_reports
from wakeline.sources.tables import read_table, store
from wakeline.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_space,
)

LENGTH_BINS = 50
INTERVAL_BINS = 100


def profile_lake(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Write a lake's column statistics, distributions and traffic map, and return its ``headline`` summary row."""
    files.require_disjoint_paths(spark, lake, output)
    with scratch_space(spark):
        return _write_profile(read_reports(spark, lake), output)


def _write_profile(reports: DataFrame, output: str) -> DataFrame:
    """Write the profile tables, sharing scans of the reports where possible and sorting the tracks only once."""
    spark = reports.sparkSession

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return store(df.coalesce(1), files.join(output, name))

    def write_statistics() -> None:
        quantiles = QUARTILES | statistics.TAIL_QUANTILES
        summary = materialize(
            statistics.summarize_features(reports, schemas.MEASUREMENTS, quantiles)
        )
        write_output("column_statistics", statistics.describe_from_summary(summary))
        write_output(
            "tail_quantiles",
            statistics.tail_quantiles_from_summary(
                summary.filter(F.col("feature").isin(*schemas.RATES))
            ),
        )
        write_output("box_stats", statistics.box_stats(reports, summary=summary))

    def write_distribution(name: str, distribution: Distribution, n_bins: int) -> None:
        run_concurrently(
            spark,
            lambda: write_output(f"{name}_summary", distribution.describe()),
            lambda: write_output(f"{name}_histogram", distribution.histogram(n_bins)),
            lambda: write_output(f"{name}_density", distribution.density_curve()),
        )

    def write_track_distributions(n_reports: int) -> None:
        counts = materialize(gaps_and_segment_lengths(reports, n_rows=n_reports))
        lengths = counts.filter(F.col("interval_s").isNull())
        run_concurrently(
            spark,
            lambda: write_distribution(
                "interval",
                Distribution(counts, "interval_s", "n_reports"),
                INTERVAL_BINS,
            ),
            lambda: write_distribution(
                "segment_length", Distribution(lengths, "n_reports"), LENGTH_BINS
            ),
        )

    def write_aircraft_tables() -> DataFrame:
        visits, _, n_reports = materialize_with_metrics(
            profile.cell_visits(reports), F.sum("n_reports")
        )
        per_aircraft = materialize(profile.mean_intervals_from_visits(visits))
        run_concurrently(
            spark,
            lambda: write_track_distributions(n_reports or 0),
            lambda: write_output(
                "geo_density", profile.geo_density_from_visits(visits)
            ),
            lambda: write_distribution(
                "sequence_length", Distribution(per_aircraft, "n_reports"), LENGTH_BINS
            ),
        )
        return per_aircraft

    def write_overview() -> DataFrame:
        entries = statistics.overview_entries(
            reports.select(*schemas.OBSERVATION.names)
        )
        totals = materialize(profile.report_totals(reports, entries.alias("entries")))
        write_output("column_overview", totals.select(F.inline("entries")))
        return totals.drop("entries")

    totals, per_aircraft, _ = run_concurrently(
        spark, write_overview, write_aircraft_tables, write_statistics
    )
    return write_output("headline", profile.headline(totals, per_aircraft))


def count_aircraft(spark: SparkSession, lake: str, summaries: str) -> DataFrame:
    """Write hourly sketches and use them to estimate the distinct aircraft count for all periods."""
    files.require_disjoint_paths(spark, lake, summaries)
    return sketches.approx_aircraft_counts(
        store(sketches.hourly_summaries(read_reports(spark, lake)), summaries)
    )


def export_track(
    spark: SparkSession, lake: str, output: str, icao24: str | None = None
) -> DataFrame:
    """Write one aircraft's numbered track with its sampling intervals. Defaults to the busiest aircraft."""
    files.require_disjoint_paths(spark, lake, output)
    return store(aircraft_track(read_reports(spark, lake), icao24), output)


def find_legs(
    spark: SparkSession, lake: str, output: str, max_silence_s: int = limits.STATE_TTL_S
) -> DataFrame:
    """Write a table of flight legs from take-off to landing, with their origin and destination airfields."""
    files.require_disjoint_paths(spark, lake, output)
    with scratch_space(spark):
        return store(
            legs.build_flight_legs(read_reports(spark, lake), max_silence_s), output
        )


def find_routes(spark: SparkSession, flights: str, output: str) -> DataFrame:
    """Write the traffic and typical flight time for each airfield pair, from a stored table of flight legs."""
    files.require_disjoint_paths(spark, flights, output)
    with scratch_space(spark):
        return store(routes.route_traffic(read_table(spark, flights)), output)
