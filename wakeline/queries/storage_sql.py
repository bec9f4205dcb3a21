"""DuckDB SQL equivalents of the ``storage`` queries."""

from wakeline.queries.shared_sql import IS_FIRST_ARRIVAL, TRACK_WINDOW_SPEC, turn

_ARRIVAL_TS = "make_timestamp(snapshot_time * 1000000)"

READ_MONTH = f"""
    SELECT *, strftime({_ARRIVAL_TS}, '%Y') AS y, strftime({_ARRIVAL_TS}, '%m') AS m,
           strftime({_ARRIVAL_TS}, '%d') AS d, strftime({_ARRIVAL_TS}, '%H') AS h
    FROM reports WHERE y = '2026' AND m = '04'"""

LAKE_INVENTORY = f"""
    SELECT folder, count(DISTINCT batch_id) AS n_files, count(*) AS n_reports, count(DISTINCT icao24) AS n_aircraft,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT *, strftime({_ARRIVAL_TS}, 'y=%Y/m=%m/d=%d/h=%H') AS folder FROM reports) GROUP BY folder
    UNION ALL
    SELECT 'all', count(DISTINCT batch_id), count(*), count(DISTINCT icao24), min(ts), max(ts) FROM reports"""

UNION_REPORT_BATCHES = """
    SELECT 'reports' AS origin, * FROM reports UNION ALL BY NAME SELECT 'new_reports' AS origin, * FROM new_reports"""

SORT_TRACKS = "SELECT row_number() OVER (ORDER BY icao24, ts, batch_id, seq) - 1 AS row_pos, * FROM reports"

MERGE_NEW_REPORTS = """
    SELECT * EXCLUDE (waiting),
           CASE WHEN NOT waiting THEN 'unchanged'
                WHEN bool_and(waiting) OVER (PARTITION BY icao24, ts) THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM (SELECT *, false AS waiting FROM reports UNION ALL BY NAME SELECT *, true AS waiting FROM new_reports)
    QUALIFY row_number() OVER (PARTITION BY icao24, ts ORDER BY snapshot_time, batch_id, seq, waiting) = 1"""

REPAIR_RATES = f"""
    SELECT * FROM (
        SELECT batch_id, seq, icao24, ts, coalesce(faster / seconds, 0) AS acceleration,
               coalesce(turned / seconds, 0) AS turn_rate, coalesce(higher / seconds, 0) AS vertical_rate,
               old.acceleration AS old_acceleration, old.turn_rate AS old_turn_rate,
               old.vertical_rate AS old_vertical_rate
        FROM (SELECT *, velocity - lag(velocity) OVER track AS faster, alt - lag(alt) OVER track AS higher,
                     {turn("true_track - lag(true_track) OVER track")} AS turned,
                     epoch(ts) - epoch(lag(ts) OVER track) AS gap, CASE WHEN gap <= 3600 THEN gap END AS seconds
              FROM (SELECT * FROM reports QUALIFY {IS_FIRST_ARRIVAL}) WINDOW track AS ({TRACK_WINDOW_SPEC})) AS old)
    WHERE greatest(abs(acceleration - old_acceleration), abs(turn_rate - old_turn_rate),
                   abs(vertical_rate - old_vertical_rate)) > 1e-6"""

FOOTER_INVENTORY = f"""
    SELECT folder, n_reports, 0::BIGINT AS n_other_types, 0::BIGINT AS n_without_rows, 0::BIGINT AS n_unreadable
    FROM ({LAKE_INVENTORY}) WHERE n_reports > 0"""
