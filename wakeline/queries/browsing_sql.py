"""DuckDB SQL reference queries for ``browsing``."""

from wakeline.queries.shared_sql import TRACK_WINDOW_SPEC

_OBSERVATION_COLUMNS = "* EXCLUDE (batch_id, seq, snapshot_time)"
_INTERVAL = f"(epoch(ts) - epoch(lag(ts) OVER ({TRACK_WINDOW_SPEC})))::BIGINT"

PREVIEW_REPORTS = f"""
    SELECT row_number() OVER (ORDER BY icao24, ts, batch_id, seq) - 1 AS row_pos, batch_id, seq, {_OBSERVATION_COLUMNS}
    FROM reports QUALIFY row_pos < 5"""

WATCHLIST_TRACKS = f"""
    SELECT batch_id, seq, row_number() OVER ({TRACK_WINDOW_SPEC}) AS track_pos, {_OBSERVATION_COLUMNS}
    FROM reports WHERE icao24 IN (SELECT icao24 FROM watchlist)"""

DISTINCT_AIRCRAFT = "SELECT DISTINCT icao24 FROM reports"

RECORDS_PER_AIRCRAFT = (
    "SELECT icao24, count(*) AS n_reports FROM reports GROUP BY icao24"
)

RICH_AIRCRAFT = f"SELECT *, count(*) OVER () AS n_rich FROM ({RECORDS_PER_AIRCRAFT}) WHERE n_reports > 20"

TOP_AIRCRAFT = f"""
    SELECT (row_number() OVER (ORDER BY n_reports DESC, icao24))::INTEGER AS aircraft_rank, *
    FROM ({RECORDS_PER_AIRCRAFT}) QUALIFY aircraft_rank <= 5"""

BUSIEST_AIRCRAFT_TRACK = f"""
    SELECT row_number() OVER ({TRACK_WINDOW_SPEC}) AS track_pos, batch_id, seq, icao24, ts, {_INTERVAL} AS interval_s,
           velocity, acceleration, turn_rate
    FROM reports JOIN ({TOP_AIRCRAFT}) USING (icao24) WHERE aircraft_rank = 1"""

ALTITUDE_PROFILES = f"""
    SELECT aircraft_rank, icao24, row_number() OVER ({TRACK_WINDOW_SPEC}) AS track_pos, ts, alt
    FROM reports JOIN ({TOP_AIRCRAFT}) USING (icao24)"""

SAMPLING_INTERVALS = f"""
    SELECT batch_id, seq, icao24, ts, lag(ts) OVER ({TRACK_WINDOW_SPEC}) AS prev_ts, {_INTERVAL} AS interval_s FROM reports"""

MEAN_INTERVALS = f"""
    SELECT icao24, count(*) AS n_reports, avg(interval_s) AS mean_interval_s
    FROM ({SAMPLING_INTERVALS}) GROUP BY icao24"""
