"""Data lake profiling: file and aircraft counts, extreme values and geographic traffic density."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.motion import extreme_acceleration, extreme_vertical_rate
from wakeline.functions.times import HOUR_S, format_hour, period_index, seconds_between
from wakeline.operators.tracks import count_reports_per_aircraft
from wakeline.sources.lake import PARTITION_PATH_PATTERN


def _density_aggregates(report_threshold: int) -> list[Column]:
    n_reports = F.col("n_reports")
    return [
        F.count("*").alias("n_aircraft"),
        F.avg(n_reports).alias("mean_reports"),
        F.max(n_reports).alias("max_reports"),
        F.count_if(n_reports == 1).alias("seen_once"),
        F.count_if(n_reports > report_threshold).alias("rich_aircraft"),
    ]


def _extreme_aggregates(
    max_vertical_rate: float, max_acceleration: float
) -> list[Column]:
    return [
        F.count_if(extreme_vertical_rate(max_vertical_rate)).alias(
            "extreme_vertical_rate"
        ),
        F.count_if(extreme_acceleration(max_acceleration)).alias(
            "extreme_acceleration"
        ),
    ]


def _bounds_aggregates() -> list[Column]:
    return [
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    ]


def distinct_aircraft(reports: DataFrame) -> DataFrame:
    """Return the distinct ICAO24 addresses."""
    return reports.select("icao24").distinct()


def aircraft_density(
    reports: DataFrame, report_threshold: int = limits.RICH_AIRCRAFT_ROWS
) -> DataFrame:
    """Return one row summarizing the distribution of reports per aircraft."""
    return count_reports_per_aircraft(reports).agg(
        *_density_aggregates(report_threshold)
    )


def extreme_counts(
    reports: DataFrame,
    max_vertical_rate: float = limits.EXTREME_VERTICAL_RATE,
    max_acceleration: float = limits.EXTREME_ACCELERATION,
) -> DataFrame:
    """Return one row counting the reports that strictly exceed each threshold in absolute value."""
    return reports.agg(*_extreme_aggregates(max_vertical_rate, max_acceleration))


def geo_bounds(reports: DataFrame) -> DataFrame:
    """Return one row with the bounding box of the stored coordinates, including invalid ones."""
    return reports.agg(*_bounds_aggregates())


def mean_intervals(reports: DataFrame) -> DataFrame:
    """Compute each aircraft's mean seconds between reports. Gaps sum to the time span, so no sort is needed."""
    time_bounds = {"first_ts": F.col("ts"), "last_ts": F.col("ts")}
    return mean_intervals_from_visits(
        reports.withColumns({"n_reports": F.lit(1), **time_bounds})
    )


def mean_intervals_from_visits(visits: DataFrame) -> DataFrame:
    """Compute ``mean_intervals`` from the output of ``cell_visits``."""
    mean = F.try_divide(
        seconds_between(F.min("first_ts"), F.max("last_ts")), F.sum("n_reports") - 1
    )
    return visits.groupBy("icao24").agg(
        F.sum("n_reports").alias("n_reports"), mean.alias("mean_interval_s")
    )


def report_totals(reports: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row with the summary metrics that need no grouping by aircraft, plus any extra aggregates."""
    return reports.agg(
        F.count_distinct("batch_id").alias("n_files"),
        F.count("*").alias("n_reports"),
        *_extreme_aggregates(limits.EXTREME_VERTICAL_RATE, limits.EXTREME_ACCELERATION),
        *_bounds_aggregates(),
        *extra_aggregates,
    )


def headline(totals: DataFrame, per_aircraft: DataFrame) -> DataFrame:
    """Combine the outputs of ``report_totals`` and ``mean_intervals`` into a one-row summary of the lake."""
    busiest_first = F.struct(-F.col("n_reports"), "icao24")
    aircraft = per_aircraft.agg(
        *_density_aggregates(limits.RICH_AIRCRAFT_ROWS),
        F.min_by("icao24", busiest_first).alias("busiest_icao24"),
        F.min_by("mean_interval_s", busiest_first).alias("busiest_mean_interval"),
    )
    columns = [
        *totals.columns[:2],
        *aircraft.columns[:-2],
        *totals.columns[2:],
        *aircraft.columns[-2:],
    ]
    # Merge two single-row DataFrames with disjoint columns into one row.
    return totals.unionByName(aircraft, allowMissingColumns=True).agg(
        *(F.max(name).alias(name) for name in columns)
    )


def lake_inventory(reports: DataFrame) -> DataFrame:
    """Count files, reports and aircraft per hourly partition, with a grand total under folder ``all``."""
    hourly = reports.withColumn("hour", period_index(F.col("snapshot_time"), HOUR_S))
    # Pre-aggregate by (hour, file) and (hour, aircraft) so that both aggregations below share this shuffle.
    partials = hourly.groupingSets(
        [["hour", "batch_id"], ["hour", "icao24"]], "hour", "batch_id", "icao24"
    ).agg(
        F.when(F.grouping("icao24") == 1, F.count("*")).alias("n_reports"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    metrics = [
        F.count_distinct("batch_id").alias("n_files"),
        F.zeroifnull(F.sum("n_reports")).alias("n_reports"),
        F.count_distinct("icao24").alias("n_aircraft"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    partition_path = format_hour(PARTITION_PATH_PATTERN, F.col("hour") * HOUR_S).alias(
        "folder"
    )
    per_partition = partials.groupBy("hour").agg(partition_path, *metrics).drop("hour")
    return per_partition.unionByName(
        partials.agg(F.lit("all").alias("folder"), *metrics)
    )


def grid_cell(cell_deg: float = 1.0) -> list[Column]:
    """Return the ``lon_cell`` and ``lat_cell`` indices of a report on a regular grid."""
    return [
        F.floor(F.col(axis) / cell_deg).alias(f"{axis}_cell") for axis in ("lon", "lat")
    ]


def cell_visits(reports: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Compute the report count and time span per grid cell and aircraft."""
    visits = reports.groupBy(*grid_cell(cell_deg), "icao24")
    return visits.agg(
        F.count("*").alias("n_reports"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def geo_density(reports: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Count reports and distinct aircraft per grid cell."""
    return geo_density_from_visits(cell_visits(reports, cell_deg))


def geo_density_from_visits(visits: DataFrame) -> DataFrame:
    """Compute ``geo_density`` from the output of ``cell_visits``."""
    cells = visits.groupBy("lon_cell", "lat_cell")
    return cells.agg(
        F.sum("n_reports").alias("n_reports"), F.count("icao24").alias("n_aircraft")
    )
