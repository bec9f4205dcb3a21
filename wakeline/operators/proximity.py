"""Detect close approaches between aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.geo import to_ecef, great_circle_m, is_valid_coordinate
from wakeline.functions.times import period_start
from wakeline.operators.cleaning import is_plausible_altitude
from wakeline.operators.joins import salted_join
from wakeline.operators.ordering import top_n_per_key
from wakeline.schemas import TRACK_ORDER
from wakeline.workspace import materialize

FIVE_NAUTICAL_MILES_M = 9260.0
VERTICAL_SEPARATION_M = 300.0

# Grid cell width, in search radii. Wider cells mean less row replication but more candidate pairs.
_BOX_RADII = 4
# Cells with several times this many aircraft are salted across tasks.
_ROWS_PER_SALT = 200
# Pads the search radius to allow for rounding errors; the exact filter is applied after the join.
_TOLERANCE_M = 0.001


def find_close_approaches(
    reports: DataFrame,
    distance_m: float = FIVE_NAUTICAL_MILES_M,
    alt_diff_m: float = VERTICAL_SEPARATION_M,
    step_s: int = limits.GRID_STEP_S,
) -> DataFrame:
    """Find pairs of airborne aircraft whose first reports in a time bucket are within both separation limits.

    The spatial self-join uses a grid over altitude and ECEF coordinates, so the antimeridian and the
    poles need no special handling. Each aircraft is joined only with those in cells within its search
    radius, which keeps the cost proportional to the number of nearby pairs.
    """
    lat, lon = F.col("lat"), F.col("lon")
    airborne = reports.filter(
        ~F.col("on_ground") & is_plausible_altitude() & is_valid_coordinate(lat, lon)
    )
    airborne = airborne.withColumn(
        "bucket_start", period_start(F.unix_seconds("ts"), step_s)
    )
    first_reports = top_n_per_key(airborne, ["icao24", "bucket_start"], TRACK_ORDER)
    positions = materialize(
        first_reports.select("bucket_start", "icao24", "lat", "lon", "alt")
    )

    x, y, z = to_ecef(lat, lon)
    axes = {
        "x": (x, distance_m),
        "y": (y, distance_m),
        "z": (z, distance_m),
        "level": (F.col("alt"), alt_diff_m),
    }
    indexed = probes = positions
    for name, (coordinate, radius) in axes.items():
        padded_radius = radius + _TOLERANCE_M
        width = _BOX_RADII * radius
        indexed = indexed.withColumn(name, F.floor(coordinate / width))
        cells = F.sequence(
            F.floor((coordinate - padded_radius) / width),
            F.floor((coordinate + padded_radius) / width),
        )
        probes = probes.withColumn(name, F.explode_outer(cells))

    join_keys = ["bucket_start", *axes]
    aircraft = F.struct("icao24", "lat", "lon", "alt")
    probes = probes.select(*join_keys, aircraft.alias("a"))
    indexed = indexed.select(*join_keys, aircraft.alias("b"))
    candidates = salted_join(probes, indexed, join_keys, _ROWS_PER_SALT)
    a, b = F.col("a"), F.col("b")
    pairs = candidates.filter(a["icao24"] < b["icao24"]).select(
        "bucket_start",
        a["icao24"].alias("icao24_a"),
        b["icao24"].alias("icao24_b"),
        great_circle_m(a["lat"], a["lon"], b["lat"], b["lon"]).alias("distance_m"),
        F.abs(a["alt"] - b["alt"]).alias("alt_diff_m"),
    )
    return pairs.filter(
        (F.col("alt_diff_m") < alt_diff_m) & (F.col("distance_m") < distance_m)
    )
