"""Build flight legs by pairing confirmed take-offs with landings and looking up origin and destination airfields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.operators.events import with_movements
from wakeline.operators.folds import running_count
from wakeline.operators.joins import fits_broadcast, salted_lookup
from wakeline.operators.regions import AIRFIELD_GRID, find_airfield_cells, ground_visits
from wakeline.operators.tracks import as_tracks, gap_seconds
from wakeline.schemas import REPORT_ID, TRACK_ORDER
from wakeline.workspace import materialize, materialize_with_metrics, run_concurrently


def build_flight_legs(
    reports: DataFrame, max_gap_s: int = limits.STATE_TTL_S
) -> DataFrame:
    """Return one row per flight leg, keyed by the report ID of its first movement.

    A take-off is paired with the aircraft's next confirmed movement if that is a landing and no reporting gap in
    between exceeds ``max_gap_s``. An unpaired movement becomes its own leg, with nulls for the unobserved endpoint.
    The origin is the airfield of the last on-ground report and the destination is the airfield of the landing.
    Both are identified as in ``discover_airfields``, or are null if no airfield matches.
    """
    legs, (airfields, n_cells) = run_concurrently(
        reports.sparkSession,
        lambda: materialize(_pair_movements(reports, max_gap_s)),
        lambda: materialize_with_metrics(find_airfield_cells(ground_visits(reports))),
    )
    for endpoint in ("origin", "destination"):
        lookup = airfields.select(
            F.col("cell").alias(endpoint),
            *AIRFIELD_GRID.coordinates("patch", f"{endpoint}_"),
        )
        if fits_broadcast(lookup, n_cells):
            legs = legs.join(F.broadcast(lookup), endpoint, "left").drop(endpoint)
        else:
            legs = salted_lookup(legs, lookup, endpoint, REPORT_ID).drop(endpoint)
    return legs


def _pair_movements(reports: DataFrame, max_gap_s: int) -> DataFrame:
    """Pair take-offs and landings into legs, with ``origin`` and ``destination`` as grid cells."""
    tracks = with_movements(reports)
    on_ground = F.col("on_ground")
    cell = AIRFIELD_GRID.cell(F.col("lat"), F.col("lon"))
    tracks = tracks.with_columns(
        {"cell": F.when(on_ground, cell).otherwise(tracks.lag(cell))}
    )
    sessionized = tracks.accumulate(
        {"silences": running_count(gap_seconds(tracks) > max_gap_s)}
    ).rows()
    confirmed = sessionized.filter("confirmed").select(
        "icao24", *TRACK_ORDER, on_ground, "cell", "silences"
    )
    confirmed, n_movements = materialize_with_metrics(confirmed)

    movements = as_tracks(confirmed, behind=1, ahead=1, n_rows=n_movements)
    session_id = F.col("silences")
    movement = F.struct("ts", "cell")
    next_is_landing = movements.lead(on_ground) & (
        movements.lead(session_id) == session_id
    )
    leg_cols = {
        "takeoff": F.when(~on_ground, movement),
        "landing": F.when(on_ground, movement).when(
            next_is_landing, movements.lead(movement)
        ),
        "ends_a_leg": on_ground
        & ~movements.lag(on_ground)
        & (movements.lag(session_id) == session_id),
    }
    legs = (
        movements.with_columns(leg_cols)
        .rows()
        .filter(~F.col("ends_a_leg").eqNullSafe(True))
    )
    return legs.select(
        *REPORT_ID,
        "icao24",
        F.col("takeoff.ts").alias("takeoff_ts"),
        F.col("landing.ts").alias("landing_ts"),
        (F.unix_seconds("landing.ts") - F.unix_seconds("takeoff.ts")).alias(
            "duration_s"
        ),
        F.col("takeoff.cell").alias("origin"),
        F.col("landing.cell").alias("destination"),
    )
