"""Shared DuckDB SQL fragments. All SQL assumes the session time zone is UTC."""

TRACK_WINDOW_SPEC = "PARTITION BY icao24 ORDER BY ts, batch_id, seq"
ARRIVAL_WINDOW_SPEC = "PARTITION BY icao24 ORDER BY snapshot_time, batch_id, seq"
SEGMENT_WINDOW_SPEC = "PARTITION BY icao24, segment_id ORDER BY ts, batch_id, seq"
IS_FIRST_ARRIVAL = "row_number() OVER (PARTITION BY icao24, ts ORDER BY snapshot_time, batch_id, seq) = 1"

IS_PLAUSIBLE = "velocity BETWEEN 0 AND 400 AND alt BETWEEN -500 AND 15000"
HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
IS_EXTREME = "(abs(vertical_rate) > 100 OR abs(acceleration) > 10)"
MODEL_FEATURES = (
    "alt, velocity, true_track, acceleration, turn_rate, vertical_rate, category, "
    "delta_velocity, delta_alt, delta_heading"
)


def turn(heading_delta: str) -> str:
    """Build SQL that wraps a heading change into [-180, 180)."""
    return f"(fmod({heading_delta} + 180, 360) - 180)"


def period_start(epoch: str, period_seconds: int) -> str:
    """Build SQL for the start timestamp of the epoch-aligned period containing ``epoch``."""
    return f"to_timestamp(floor({epoch} / {period_seconds}) * {period_seconds})"


def distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build SQL for the great-circle (haversine) distance in metres."""
    return f"""(CASE WHEN {lat_a} IS NOT NULL THEN 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))) END)"""


def cleaned(source: str = "reports") -> str:
    """Build a subquery that filters out implausible reports and clips ``vertical_rate``."""
    return f"""(SELECT * REPLACE (greatest(-50, least(50, vertical_rate)) AS vertical_rate)
                FROM {source} WHERE {IS_PLAUSIBLE})"""


def segmented(
    source: str = cleaned(), max_gap: int = 300, on_ground: bool = True
) -> str:
    """Build a subquery that splits tracks into segments, adding ``time_diff`` and ``segment_id``."""
    return f"""(
        SELECT * EXCLUDE (gap, flips), coalesce(gap, 0) AS time_diff,
               count(*) FILTER (gap IS NULL OR gap > {max_gap} OR flips) OVER ({TRACK_WINDOW_SPEC}) AS segment_id
        FROM (SELECT *, epoch(ts) - epoch(lag(ts) OVER track) AS gap,
                     {on_ground} AND on_ground <> lag(on_ground) OVER track AS flips
              FROM {source} WINDOW track AS ({TRACK_WINDOW_SPEC})))"""


def features_sql(source: str = cleaned()) -> str:
    """Build a subquery that segments reports, forward- and backward-fills nulls, and adds step deltas."""
    fill_exprs = ", ".join(f"""coalesce(last_value({name} IGNORE NULLS) OVER segment,
                     first_value({name} IGNORE NULLS) OVER (segment ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
            AS {name}""" for name in ("true_track", "on_ground", "category"))
    return f"""(
        SELECT *, coalesce(velocity - lag(velocity) OVER segment, 0) AS delta_velocity,
               coalesce(alt - lag(alt) OVER segment, 0) AS delta_alt,
               coalesce({turn("true_track - lag(true_track) OVER segment")}, 0) AS delta_heading
        FROM (SELECT * REPLACE ({fill_exprs}) FROM {segmented(source)} WINDOW segment AS ({SEGMENT_WINDOW_SPEC}))
        WINDOW segment AS ({SEGMENT_WINDOW_SPEC}))"""


def unpivot_sql(source: str, features: str, id_columns: str = "") -> str:
    """Build a subquery that unpivots ``features`` into ``feature`` and ``value`` columns, keeping nulls."""
    selects = (
        f"SELECT {id_columns}'{name}' AS feature, {name}::DOUBLE AS value FROM {source}"
        for name in features.split(", ")
    )
    return f"({' UNION ALL '.join(selects)})"
