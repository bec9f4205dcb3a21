"""Traffic and duration statistics for flight legs, grouped by origin and destination airfield."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.quantiles import QUARTILES, summarize

ROUTE_KEY = (
    "origin_lon_cell",
    "origin_lat_cell",
    "destination_lon_cell",
    "destination_lat_cell",
)


def route_traffic(legs: DataFrame) -> DataFrame:
    """Aggregate stored ``build_flight_legs`` output to one row per directed origin-destination pair.

    Each row has leg and aircraft counts and the first and last movement times. ``n_timed`` counts legs with both a
    takeoff and a landing; their duration quartiles are exact, or null if there are none. Unknown airfields are null
    and grouped like any other key, so every leg is counted once. No single task holds all legs of a busy route.
    """
    keyed = legs.withColumn("route", F.to_json(F.struct(*ROUTE_KEY)))
    traffic = keyed.groupBy("route", *ROUTE_KEY).agg(
        F.count("*").alias("n_legs"),
        F.count_distinct("icao24").alias("n_aircraft"),
        F.min(F.coalesce("takeoff_ts", "landing_ts")).alias("first_ts"),
        F.max(F.coalesce("landing_ts", "takeoff_ts")).alias("last_ts"),
        F.count("duration_s").alias("n_timed"),
    )
    durations = summarize(
        keyed.select("route", F.col("duration_s").alias("value")), ["route"], QUARTILES
    )
    durations = durations.select(
        "route", *(F.col(name).alias(f"duration_{name}_s") for name in QUARTILES)
    )
    return traffic.join(durations, "route", "left").drop("route")
