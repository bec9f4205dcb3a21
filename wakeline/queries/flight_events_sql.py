"""DuckDB SQL equivalents of the ``flight_events`` queries."""

from wakeline.queries.shared_sql import (
    IS_EXTREME,
    HAS_VALID_COORDINATES,
    TRACK_WINDOW_SPEC,
    distance,
    unpivot_sql,
    period_start,
    turn,
)

_GAP_SECONDS = "epoch(ts) - epoch(lag(ts) OVER track)"
_EPISODE_AGGREGATES = """first(batch_id ORDER BY ts, batch_id, seq) AS batch_id, first(seq ORDER BY ts, batch_id, seq) AS seq,
              icao24, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_reports"""


def _connected_cells_ctes(cells_per_degree: int, where: str, having: str) -> str:
    """Build CTEs that find the connected components of occupied grid cells.

    ``located`` assigns reports to cells, and ``patches`` labels each cell with the minimum cell of its component.
    """
    half_grid_width = 180 * cells_per_degree
    return f"""
        WITH RECURSIVE located AS (
            SELECT *, floor({cells_per_degree} * lon)::INTEGER AS x, floor({cells_per_degree} * lat)::INTEGER AS y
            FROM reports WHERE {HAS_VALID_COORDINATES} AND lon < 180 AND {where}),
        cells AS MATERIALIZED (SELECT x, y FROM located GROUP BY ALL HAVING {having}),
        links AS MATERIALIZED (
            SELECT a.x, a.y, b.x AS to_x, b.y AS to_y
            FROM cells AS a, range(-1, 2) AS east(step), range(-1, 2) AS north(step), cells AS b
            WHERE b.x = (a.x + east.step + 3 * {half_grid_width}) % (2 * {half_grid_width}) - {half_grid_width} AND b.y = a.y + north.step),
        reached AS (
            SELECT x, y, x AS from_x, y AS from_y FROM links GROUP BY ALL HAVING min((to_x, to_y)) = (x, y)
            UNION
            SELECT to_x, to_y, from_x, from_y FROM reached JOIN links USING (x, y)),
        patches AS (
            SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY from_x, from_y) = 1)"""


EXTREME_EPISODES = f"""
    SELECT {_EPISODE_AGGREGATES}, max(abs(vertical_rate)) AS peak_vertical_rate, max(abs(acceleration)) AS peak_acceleration,
           bool_or(vertical_rate > 100) AND bool_or(vertical_rate < -100)
               OR bool_or(acceleration > 10) AND bool_or(acceleration < -10) AS reverses
    FROM (SELECT *, count(*) FILTER (NOT {IS_EXTREME} OR gap > 300) OVER ({TRACK_WINDOW_SPEC}) AS breaks
          FROM (SELECT *, {_GAP_SECONDS} AS gap FROM reports WINDOW track AS ({TRACK_WINDOW_SPEC})))
    WHERE {IS_EXTREME} GROUP BY icao24, breaks"""

CATEGORY_OUTLIERS = f"""
    WITH vals AS {unpivot_sql("reports", "velocity, acceleration, turn_rate, vertical_rate",
                            "batch_id, seq, icao24, ts, coalesce(category, 0) AS category, ")}
    SELECT batch_id, seq, feature, icao24, ts, category, value AS feature_value, low_limit, high_limit
    FROM vals JOIN (
        SELECT category, feature, quantile_cont(value, 0.001) AS low_limit, quantile_cont(value, 0.999) AS high_limit
        FROM vals GROUP BY ALL) USING (category, feature)
    WHERE value < low_limit - 1e-9 OR value > high_limit + 1e-9"""

POSITION_JUMPS = f"""
    SELECT *, {distance("prev_lat", "prev_lon", "lat", "lon")} AS distance_m
    FROM (SELECT batch_id, seq, icao24, ts, lat, lon, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon,
                 ({_GAP_SECONDS})::BIGINT AS interval_s
          FROM reports WHERE {HAS_VALID_COORDINATES} WINDOW track AS ({TRACK_WINDOW_SPEC}))
    WHERE distance_m > 400 * greatest(interval_s, 1)"""

TAKEOFFS_LANDINGS = f"""
    SELECT batch_id, seq, icao24, ts, lat, lon, CASE WHEN on_ground THEN 'landing' ELSE 'takeoff' END AS movement,
           coalesce(lag(on_ground, 2) OVER track <> on_ground AND lead(on_ground) OVER track = on_ground
                    AND epoch(lag(ts) OVER track) - epoch(lag(ts, 2) OVER track) <= 300
                    AND epoch(lead(ts) OVER track) - epoch(ts) <= 300, false) AS confirmed
    FROM reports WHERE on_ground IS NOT NULL WINDOW track AS ({TRACK_WINDOW_SPEC})
    QUALIFY on_ground <> lag(on_ground) OVER track AND {_GAP_SECONDS} <= 300"""

CIRCLING_EPISODES = f"""
    WITH turns AS (
        SELECT *, row_number() OVER track AS place, {_GAP_SECONDS} AS gap,
               {turn("true_track - lag(true_track) OVER track")} AS turn
        FROM reports WHERE NOT on_ground AND true_track IS NOT NULL WINDOW track AS ({TRACK_WINDOW_SPEC})),
    circles AS (
        SELECT icao24, place AS last_place FROM turns WINDOW nine AS ({TRACK_WINDOW_SPEC} ROWS 8 PRECEDING)
        QUALIFY place >= 10 AND max(gap) OVER nine <= 300 AND round(abs(sum(turn) OVER nine), 6) >= 360),
    episodes AS (
        SELECT icao24, min(last_place) - 9 AS first_place, max(last_place) AS last_place
        FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY icao24 ORDER BY last_place) AS episode
              FROM (SELECT *, last_place - lag(last_place) OVER (PARTITION BY icao24 ORDER BY last_place) > 9 AS apart
                    FROM circles))
        GROUP BY icao24, episode)
    SELECT {_EPISODE_AGGREGATES}, round(sum(turn) FILTER (place > first_place), 6) AS total_turn
    FROM turns JOIN episodes USING (icao24) WHERE place BETWEEN first_place AND last_place
    GROUP BY icao24, first_place"""

CALLSIGN_HISTORY = f"""
    SELECT icao24, span_idx, callsign, min(ts) AS first_ts, max(ts) AS last_ts,
           lead(min(ts)) OVER (PARTITION BY icao24 ORDER BY span_idx) AS next_ts, count(*) AS n_reports
    FROM (SELECT *, count(*) FILTER (changed) OVER ({TRACK_WINDOW_SPEC}) AS span_idx
          FROM (SELECT *, callsign IS DISTINCT FROM lag(callsign) OVER ({TRACK_WINDOW_SPEC}) AS changed
                FROM reports WHERE callsign NOT IN ('', 'Unknown')))
    GROUP BY icao24, span_idx, callsign"""

CLOSE_APPROACHES = f"""
    WITH positions AS (
        SELECT *, {period_start("epoch(ts)", 30)} AS bucket_start
        FROM reports WHERE NOT on_ground AND alt BETWEEN -500 AND 15000 AND {HAS_VALID_COORDINATES}
        QUALIFY row_number() OVER (PARTITION BY icao24, bucket_start ORDER BY ts, batch_id, seq) = 1)
    SELECT bucket_start, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
           {distance("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_m, abs(a.alt - b.alt) AS alt_diff_m
    FROM positions AS a JOIN positions AS b USING (bucket_start)
    WHERE a.icao24 < b.icao24 AND distance_m < 9260 AND alt_diff_m < 300"""

COVERAGE_REGIONS = f"""{_connected_cells_ctes(4, where="true", having="true")}
    SELECT x AS lon_cell, y AS lat_cell, count(*) AS n_reports, from_x AS region_lon_cell, from_y AS region_lat_cell,
           count(*) OVER region AS region_cells, (sum(count(*)) OVER region)::BIGINT AS region_reports
    FROM located JOIN patches USING (x, y) GROUP BY x, y, from_x, from_y
    WINDOW region AS (PARTITION BY from_x, from_y)"""

_AIRFIELD_CTES = _connected_cells_ctes(
    64, where="on_ground", having="count(DISTINCT icao24) >= 2"
)

DISCOVER_AIRFIELDS = f"""{_AIRFIELD_CTES}
    SELECT from_x AS lon_cell, from_y AS lat_cell, count(DISTINCT (x, y)) AS n_cells, count(*) AS n_reports,
           count(DISTINCT icao24) AS n_aircraft, avg(alt) AS mean_alt
    FROM located JOIN patches USING (x, y) GROUP BY ALL"""

FLIGHT_LEGS = f"""{_AIRFIELD_CTES},
    placed AS (
        SELECT batch_id, seq, icao24, ts, [from_x, from_y] AS airfield, {_GAP_SECONDS} AS gap
        FROM reports LEFT JOIN (SELECT batch_id, seq, from_x, from_y FROM located JOIN patches USING (x, y))
                     USING (batch_id, seq)
        WHERE on_ground IS NOT NULL WINDOW track AS ({TRACK_WINDOW_SPEC})),
    movements AS (
        SELECT *, movement = 'takeoff' AS departs,
               departs AND lead(movement) OVER track = 'landing' AND lead(silences) OVER track = silences AS arrives,
               CASE WHEN NOT departs THEN ts WHEN arrives THEN lead(ts) OVER track END AS landing_ts,
               CASE WHEN NOT departs THEN airfield WHEN arrives THEN lead(airfield) OVER track END AS destination
        FROM ({TAKEOFFS_LANDINGS}) JOIN (
            SELECT batch_id, seq, airfield, lag(airfield) OVER track AS origin,
                   count(*) FILTER (gap > 3600) OVER track AS silences
            FROM placed WINDOW track AS ({TRACK_WINDOW_SPEC})) USING (batch_id, seq)
        WHERE confirmed WINDOW track AS ({TRACK_WINDOW_SPEC}))
    SELECT batch_id, seq, icao24, CASE WHEN departs THEN ts END AS takeoff_ts, landing_ts,
           (epoch(landing_ts) - epoch(takeoff_ts))::BIGINT AS duration_s,
           origin[1] AS origin_lon_cell, origin[2] AS origin_lat_cell,
           destination[1] AS destination_lon_cell, destination[2] AS destination_lat_cell
    FROM movements QUALIFY lag(arrives) OVER ({TRACK_WINDOW_SPEC}) IS NOT TRUE"""

ROUTE_TRAFFIC = f"""
    SELECT origin_lon_cell, origin_lat_cell, destination_lon_cell, destination_lat_cell,
           count(*) AS n_legs, count(DISTINCT icao24) AS n_aircraft,
           least(min(takeoff_ts), min(landing_ts)) AS first_ts, greatest(max(takeoff_ts), max(landing_ts)) AS last_ts,
           count(duration_s) AS n_timed, quantile_cont(duration_s, 0.25) AS duration_q25_s,
           quantile_cont(duration_s, 0.5) AS duration_q50_s, quantile_cont(duration_s, 0.75) AS duration_q75_s
    FROM ({FLIGHT_LEGS}) GROUP BY ALL"""
