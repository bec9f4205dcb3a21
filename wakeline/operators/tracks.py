"""Operators on tracks. A track is one aircraft's reports ordered by message time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.operators.folds import running_sum
from wakeline.operators.joins import KeySet
from wakeline.operators.ordering import sort_and_number, top_rows
from wakeline.operators.slices import Slices
from wakeline.schemas import TRACK_ORDER
from wakeline.workspace import materialize

_LAKE_ORDER = ("icao24", *TRACK_ORDER)


def as_tracks(
    reports: DataFrame,
    behind: int = 1,
    ahead: int = 0,
    bucket: str | None = None,
    n_rows: int | None = None,
) -> Slices:
    """Partition reports by aircraft in time order, with access to ``behind`` preceding and ``ahead`` following rows."""
    return Slices.of(reports, ["icao24"], TRACK_ORDER, behind, ahead, bucket, n_rows)


def gap_seconds(tracks: Slices) -> Column:
    """Return the seconds since the aircraft's previous report, or null for its first report."""
    return F.unix_seconds("ts") - F.unix_seconds(tracks.lag("ts"))


def with_intervals(tracks: Slices) -> Slices:
    """Add the previous report's timestamp, ``prev_ts``, and the elapsed seconds, ``interval_s``."""
    return tracks.with_columns(
        {"prev_ts": tracks.lag("ts"), "interval_s": gap_seconds(tracks)}
    )


def with_positions(tracks: Slices) -> Slices:
    """Add ``track_pos``, the 1-based row number within each track."""
    return tracks.accumulate({"track_pos": running_sum(F.lit(1))})


def sampling_intervals(reports: DataFrame) -> DataFrame:
    """Return all reports with ``prev_ts`` and ``interval_s``, both null for an aircraft's first report."""
    return with_intervals(as_tracks(reports)).rows()


def number_tracks(reports: DataFrame) -> DataFrame:
    """Return all reports with their ``track_pos``."""
    return with_positions(as_tracks(reports, behind=0)).rows()


def select_tracks(reports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return numbered tracks for the addresses in ``aircraft``, which may be any size and contain duplicates."""
    return number_tracks(KeySet(aircraft, "icao24").extract(reports))


def aircraft_track(reports: DataFrame, icao24: str | None = None) -> DataFrame:
    """Return one numbered track with sampling intervals. Defaults to the aircraft with the most reports."""
    addresses = busiest_addresses(reports, 1) if icao24 is None else [icao24]
    return with_positions(
        with_intervals(as_tracks(reports.filter(F.col("icao24").isin(addresses))))
    ).rows()


def altitude_profiles(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return altitude over time for the top aircraft by report count, with a 1-based ``aircraft_rank``."""
    top_addresses = busiest_addresses(reports, top_n)
    rank = F.array_position(
        F.lit(top_addresses).cast("array<string>"), F.col("icao24")
    ).cast("int")
    tracks = number_tracks(reports.filter(F.col("icao24").isin(top_addresses)))
    return tracks.select(
        rank.alias("aircraft_rank"), "icao24", "track_pos", "ts", "alt"
    )


def count_reports_per_aircraft(reports: DataFrame) -> DataFrame:
    """Return the report count for each aircraft."""
    return reports.groupBy("icao24").agg(F.count("*").alias("n_reports"))


def rich_aircraft(
    reports: DataFrame, threshold: int = limits.RICH_AIRCRAFT_ROWS
) -> DataFrame:
    """Return the aircraft with enough reports to model, with the number of such aircraft in ``n_rich``."""
    eligible_aircraft = materialize(
        count_reports_per_aircraft(reports).filter(F.col("n_reports") > threshold)
    )
    return eligible_aircraft.withColumn(
        "n_rich", F.lit(eligible_aircraft.count()).cast("long")
    )


def top_aircraft(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top aircraft by report count, ranked from 1. Ties are broken by ascending address."""
    counts = count_reports_per_aircraft(reports).withColumn(
        "fewest", -F.col("n_reports")
    )
    ranked = top_rows(counts, ["fewest", "icao24"], top_n, "place")
    return ranked.select(
        (F.col("place") + 1).alias("aircraft_rank"), "icao24", "n_reports"
    )


def busiest_addresses(reports: DataFrame, top_n: int) -> list[str]:
    """Collect the addresses from ``top_aircraft`` in rank order."""
    return [row.icao24 for row in sorted(top_aircraft(reports, top_n).collect())]


def sort_tracks(reports: DataFrame) -> DataFrame:
    """Sort all reports by aircraft and time and add a 0-based ``row_pos``."""
    return sort_and_number(reports, _LAKE_ORDER, "row_pos").select(
        "row_pos", *reports.columns
    )


def preview(reports: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of ``sort_tracks`` without a full sort."""
    return top_rows(reports, _LAKE_ORDER, limit, "row_pos").withColumn(
        "row_pos", F.col("row_pos").cast("long")
    )
