"""Queries for anomaly detection, flight events and geospatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import despike, events, proximity, regions, statistics
from wakeline.plans import profile
from wakeline.queries import inputs
from wakeline.workspace import new_temp_path


def extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of extreme rates, distinguishing sensor spikes from manoeuvres."""
    return events.extreme_episodes(inputs.reports(spark, data_dir))


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speeds and rates that are outliers for the aircraft's category."""
    return statistics.category_outliers(inputs.reports(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible jumps between consecutive positions."""
    return events.position_jumps(inputs.reports(spark, data_dir))


def despike_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect altitude and speed spikes by comparing each report with the aircraft's last accepted report."""
    return despike.despike_tracks(inputs.reports(spark, data_dir))


def takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-off and landing events from changes in ground status."""
    return events.detect_takeoffs_landings(inputs.reports(spark, data_dir))


def circling_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect holding patterns and orbits."""
    return events.circling_episodes(inputs.reports(spark, data_dir))


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's callsigns, with the period in which each was used."""
    return events.callsign_history(inputs.reports(spark, data_dir))


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne aircraft within five nautical miles and 300 m of each other in the same 30 seconds."""
    return proximity.find_close_approaches(inputs.reports(spark, data_dir))


def coverage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the traffic map into connected regions of receiver coverage."""
    return regions.find_coverage_regions(inputs.reports(spark, data_dir))


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify airfields as connected clusters of on-ground reports and summarize their traffic."""
    return regions.discover_airfields(inputs.reports(spark, data_dir))


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight legs from take-off to landing, with their origin and destination airfields."""
    return profile.find_legs(
        spark, inputs.path(data_dir, "reports"), new_temp_path(spark, "legs")
    )


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight legs, then derive and write the traffic and typical flight time for each airfield pair."""
    legs_path = new_temp_path(spark, "legs")
    profile.find_legs(spark, inputs.path(data_dir, "reports"), legs_path)
    return profile.find_routes(spark, legs_path, new_temp_path(spark, "routes"))
