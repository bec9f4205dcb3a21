"""DuckDB SQL that reproduces the final results of the ``live`` queries."""

from wakeline.queries.collection_sql import (
    ACCEPTED_RESPONSE_VECTORS_CTE,
    ACCEPTED_VECTORS_CTE,
    hourly_responses_sql,
    with_rates_sql,
)
from wakeline.queries.shared_sql import (
    ARRIVAL_WINDOW_SPEC,
    IS_EXTREME,
    SEGMENT_WINDOW_SPEC,
    cleaned,
    period_start,
    segmented,
)

_IN_TIME = "(SELECT * FROM reports WHERE snapshot_time - epoch(ts) <= 3600)"
_ADVANCING = f"""(
    SELECT * FROM {cleaned()}
    QUALIFY coalesce(ts > max(ts) OVER ({ARRIVAL_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""

COLLECT_REPORTS_STREAM = f"{ACCEPTED_VECTORS_CTE} SELECT * RENAME (batch_id AS poll_id) FROM {with_rates_sql('kept')}"

# Switching checkpoints must not affect the lake's contents.
CONTINUE_LAKE = COLLECT_REPORTS_STREAM

COLLECT_RESPONSE_FILES = f"""{ACCEPTED_RESPONSE_VECTORS_CTE}
    SELECT * RENAME (batch_id AS response_id) FROM {with_rates_sql("kept")}"""

STREAM_FEED_HEALTH = hourly_responses_sql(
    """count(*) FILTER (size > 0 AND wait > 60) AS n_outages,
       max(wait) FILTER (size > 0 AND wait > 60) AS longest_outage_s"""
)

STREAM_AIRCRAFT_STATE = f"""{ACCEPTED_VECTORS_CTE}
    SELECT icao24, snapshot_time, ts, lat, lon, alt, velocity, true_track, on_ground,
           (SELECT max(snapshot_time) FROM snapshots) - epoch(ts) > 3600 AS expired
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY snapshot_time DESC, batch_id DESC, seq DESC) = 1"""

STREAM_INGEST_TOTALS = """
    SELECT snapshot_time, batch_id, count(*) AS rows_saved,
           (sum(count(*)) OVER (ORDER BY snapshot_time, batch_id))::BIGINT AS total_saved
    FROM reports GROUP BY snapshot_time, batch_id"""

STREAM_HOURLY_TRAFFIC = f"""
    SELECT {period_start("epoch(ts)", 3600)} AS hour_start, floor(lon)::BIGINT AS lon_cell,
           floor(lat)::BIGINT AS lat_cell, count(*) AS n_reports, count(DISTINCT icao24) AS n_aircraft,
           avg(alt) AS mean_alt, avg(velocity) AS mean_velocity
    FROM reports GROUP BY ALL"""

STREAM_EXTREME_ALERTS = f"""
    SELECT icao24, min(snapshot_time) AS opened_at, max(snapshot_time) AS last_at, count(*) AS n_reports,
           max(abs(vertical_rate)) AS peak_vertical_rate, max(abs(acceleration)) AS peak_acceleration
    FROM (SELECT *, count(*) FILTER (pause > 300) OVER ({ARRIVAL_WINDOW_SPEC}) AS alert
          FROM (SELECT *, snapshot_time - lag(snapshot_time) OVER ({ARRIVAL_WINDOW_SPEC}) AS pause FROM reports WHERE {IS_EXTREME}))
    GROUP BY icao24, alert"""

STREAM_SEGMENTS = f"""
    SELECT icao24, segment_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_reports,
           count(*) >= 8 AS trainable
    FROM {segmented(cleaned(_IN_TIME))} GROUP BY icao24, segment_id"""

STREAM_WINDOWS = f"""
    SELECT icao24, lag(ts, 9) OVER segment AS window_start, ts AS window_end,
           alt - lag(alt, 9) OVER segment AS alt_change, velocity - lag(velocity, 9) OVER segment AS velocity_change,
           max(abs(vertical_rate)) OVER (segment ROWS 9 PRECEDING) AS peak_vertical_rate
    FROM {segmented(_ADVANCING)} WINDOW segment AS ({SEGMENT_WINDOW_SPEC}) QUALIFY window_start IS NOT NULL"""
