"""Exploratory queries on the lake: samples, individual tracks and the busiest aircraft."""

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.operators import profile, sampling, tracks
from wakeline.queries import inputs
from wakeline.schemas import MESSAGE_KEY, OBSERVATION, REPORT_ID
from wakeline.sources.tables import read_table

_NUMBERED_REPORT = (*REPORT_ID, "track_pos", *OBSERVATION.names)


def sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from ten randomly sampled poll files."""
    return sampling.sample_files(inputs.reports(spark, data_dir))


def sample_aircraft_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, numbered tracks of ten randomly sampled aircraft."""
    return tracks.number_tracks(
        sampling.sample_aircraft(inputs.reports(spark, data_dir))
    ).select(*_NUMBERED_REPORT)


def sample_altitude_velocity(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Return a random sample of reports for plotting speed against altitude."""
    points = inputs.reports(spark, data_dir).select(
        *REPORT_ID, *MESSAGE_KEY, "alt", "velocity"
    )
    return sampling.sample_rows(points, size)


def preview_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five reports, ordered by aircraft and time."""
    return tracks.preview(inputs.reports(spark, data_dir).drop("snapshot_time"))


def watchlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, numbered tracks of the aircraft on the watchlist."""
    watchlist = read_table(spark, inputs.path(data_dir, "watchlist"), schemas.WATCHLIST)
    return tracks.select_tracks(inputs.reports(spark, data_dir), watchlist).select(
        *_NUMBERED_REPORT
    )


def distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ICAO addresses in the lake."""
    return profile.distinct_aircraft(inputs.reports(spark, data_dir))


def records_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports for each aircraft."""
    return tracks.count_reports_per_aircraft(inputs.reports(spark, data_dir))


def rich_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft with more than 20 reports, along with the number of such aircraft."""
    return tracks.rich_aircraft(inputs.reports(spark, data_dir))


def top_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five aircraft with the most reports."""
    return tracks.top_aircraft(inputs.reports(spark, data_dir))


def busiest_aircraft_track(
    spark: SparkSession, data_dir: str, icao24: str | None = None
) -> DataFrame:
    """Return the track of ``icao24`` with its sampling intervals. Defaults to the busiest aircraft."""
    track = tracks.aircraft_track(inputs.reports(spark, data_dir), icao24)
    return track.select(
        "track_pos",
        *REPORT_ID,
        *MESSAGE_KEY,
        "interval_s",
        "velocity",
        "acceleration",
        "turn_rate",
    )


def altitude_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return altitude over time for the five busiest aircraft."""
    return tracks.altitude_profiles(inputs.reports(spark, data_dir))


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each report and the same aircraft's previous report."""
    intervals = tracks.sampling_intervals(inputs.reports(spark, data_dir))
    return intervals.select(*REPORT_ID, *MESSAGE_KEY, "prev_ts", "interval_s")


def mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time between reports for each aircraft."""
    return profile.mean_intervals(inputs.reports(spark, data_dir))
