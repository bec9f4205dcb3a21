"""DuckDB SQL reference queries for ``collection``."""

from wakeline.queries.shared_sql import (
    ARRIVAL_WINDOW_SPEC,
    IS_FIRST_ARRIVAL,
    period_start,
    turn,
)

_STATES_SCHEMA = """[{"icao24": "VARCHAR", "callsign": "VARCHAR", "time_position": "BIGINT", "longitude": "DOUBLE",
    "latitude": "DOUBLE", "baro_altitude": "DOUBLE", "velocity": "DOUBLE", "true_track": "DOUBLE",
    "on_ground": "BOOLEAN", "category": "INTEGER"}]"""

_DECODED_RESPONSES = f"""(
    SELECT response_id, received_at, (document ->> '$.time')::BIGINT AS snapshot_time,
           CASE WHEN snapshot_time IS NOT NULL THEN from_json(document -> '$.states', '{_STATES_SCHEMA}') END AS states
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_responses))"""

_MESSAGE_TIME = "to_timestamp(coalesce(nullif(time_position, 0), snapshot_time))"
_INVALID_REASON = """CASE WHEN icao24 IS NULL THEN 'no_address'
                   WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
                   WHEN velocity NOT BETWEEN 0 AND 400 THEN 'velocity'
                   WHEN baro_altitude NOT BETWEEN -500 AND 18000 THEN 'altitude' END"""


def _vectors_sql(polls: str, id_column: str) -> str:
    return f"""(
        SELECT batch_id, seq::INTEGER AS seq, snapshot_time, state.*
        FROM (SELECT {id_column} AS batch_id, snapshot_time, unnest(states) AS state,
                     generate_subscripts(states, 1) - 1 AS seq FROM {polls}))"""


def _valid_reports_sql(vectors: str) -> str:
    return rf"""(
        SELECT batch_id, seq, snapshot_time, {_MESSAGE_TIME} AS ts, icao24,
               CASE WHEN coalesce(callsign, '') = '' THEN 'Unknown'
                    ELSE regexp_replace(callsign, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') END AS callsign,
               latitude AS lat, longitude AS lon, baro_altitude AS alt, velocity, true_track, on_ground, category
        FROM {vectors} WHERE {_INVALID_REASON} IS NULL)"""


def with_rates_sql(accepted_vectors: str) -> str:
    """Build SQL that converts accepted vectors to reports, with rates computed in arrival order."""
    return f"""(
        SELECT batch_id, seq, snapshot_time, ts, icao24, callsign, lat, lon, alt, velocity, true_track,
               coalesce(faster / seconds, 0) AS acceleration, coalesce(turned / seconds, 0) AS turn_rate,
               coalesce(higher / seconds, 0) AS vertical_rate, on_ground, category
        FROM (SELECT *, velocity - lag(velocity) OVER arrival AS faster, alt - lag(alt) OVER arrival AS higher,
                     {turn("true_track - lag(true_track) OVER arrival")} AS turned,
                     epoch(lag(ts) OVER arrival) AS earlier,
                     CASE WHEN epoch(ts) > earlier AND snapshot_time - earlier <= 3600
                          THEN epoch(ts) - earlier END AS seconds
              FROM {accepted_vectors} WINDOW arrival AS ({ARRIVAL_WINDOW_SPEC})))"""


def hourly_responses_sql(extra_aggregations: str) -> str:
    """Build SQL for hourly response counts, plus ``extra_aggregations`` over response ``size`` and ``wait``."""
    return f"""
        SELECT {period_start("epoch(received_at)", 3600)} AS hour_start, count(*) AS n_responses,
               count(*) FILTER (snapshot_time IS NULL) AS n_failed,
               count(*) FILTER (snapshot_time IS NOT NULL AND size = 0) AS n_empty,
               count(*) FILTER (size > 0) AS n_good, sum(size)::BIGINT AS n_vectors, {extra_aggregations}
        FROM (SELECT *, coalesce(len(states), 0) AS size,
                     (epoch_us(received_at) - lag(epoch_us(received_at))
                         OVER (PARTITION BY size > 0 ORDER BY received_at, response_id)) / 1e6 AS wait
              FROM {_DECODED_RESPONSES})
        GROUP BY ALL"""


def _accepted_vectors_cte(vectors: str) -> str:
    """Build the CTEs ``vectors`` (all input vectors) and ``kept`` (those accepted by the collector)."""
    return f"""
        WITH RECURSIVE vectors AS MATERIALIZED {vectors},
        valid AS MATERIALIZED {_valid_reports_sql("vectors")},
        chain AS (
            SELECT icao24, ts, min(snapshot_time) AS snapshot_time FROM valid GROUP BY ALL
            UNION ALL
            SELECT icao24, ts, min(valid.snapshot_time) FROM chain JOIN valid USING (icao24, ts)
            WHERE valid.snapshot_time >= chain.snapshot_time + 600 GROUP BY ALL),
        kept AS (
            SELECT * FROM valid SEMI JOIN chain USING (icao24, ts, snapshot_time)
            QUALIFY row_number() OVER (PARTITION BY icao24, ts, snapshot_time ORDER BY batch_id, seq) = 1)"""


ACCEPTED_VECTORS_CTE = _accepted_vectors_cte(
    _vectors_sql("(SELECT DISTINCT * FROM snapshots)", "poll_id")
)
ACCEPTED_RESPONSE_VECTORS_CTE = _accepted_vectors_cte(
    _vectors_sql(_DECODED_RESPONSES, "response_id")
)

BACKFILLED = with_rates_sql(
    f"(SELECT * FROM {_valid_reports_sql(_vectors_sql(_DECODED_RESPONSES, 'response_id'))} QUALIFY {IS_FIRST_ARRIVAL})"
)

BACKFILL_REPORTS = f"SELECT * RENAME (batch_id AS response_id) FROM {BACKFILLED}"

PARSE_FEED_RESPONSES = f"SELECT * RENAME (batch_id AS response_id) FROM {_vectors_sql(_DECODED_RESPONSES, 'response_id')}"

READ_RESPONSE_FILES = f"""
    SELECT response_id, -1 AS seq, CASE WHEN snapshot_time IS NULL THEN 'failed' ELSE 'empty' END AS status,
           snapshot_time
    FROM {_DECODED_RESPONSES} WHERE coalesce(len(states), 0) = 0
    UNION ALL BY NAME
    SELECT *, 'good' AS status FROM ({PARSE_FEED_RESPONSES})"""

REJECTED_VECTORS = f"""{ACCEPTED_VECTORS_CTE}
    SELECT batch_id AS poll_id, seq, snapshot_time, {_MESSAGE_TIME} AS ts, icao24, latitude, longitude, velocity,
           baro_altitude, coalesce({_INVALID_REASON}, 'duplicate') AS reason
    FROM vectors ANTI JOIN kept USING (batch_id, seq)"""

FEED_HEALTH_BY_HOUR = hourly_responses_sql(
    "max(wait) FILTER (size > 0) AS longest_wait_s"
)

MESSAGE_DELAY_BY_HOUR = f"""
    SELECT hour_start, count(*) AS n_reports,
           count(*) FILTER ({period_start("epoch(ts)", 3600)} <> hour_start) AS other_hour,
           min(delay)::BIGINT AS min_delay, max(delay)::BIGINT AS max_delay, avg(delay) AS mean_delay,
           quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay
    FROM (SELECT ts, {period_start("snapshot_time", 3600)} AS hour_start, snapshot_time - epoch(ts) AS delay
          FROM reports)
    GROUP BY ALL"""

LATE_REPORTS = f"""
    SELECT batch_id, seq, icao24, ts,
           max(ts) OVER ({ARRIVAL_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts,
           (epoch(newest_ts) - epoch(ts))::BIGINT AS behind_s, (snapshot_time - epoch(ts))::BIGINT AS delay_s
    FROM reports QUALIFY ts < newest_ts"""

DUPLICATE_REPORTS = """
    SELECT icao24, ts, count(*) AS n_copies, count(DISTINCT batch_id) AS n_files,
           count(DISTINCT (lat, lon, alt, velocity, true_track, on_ground)) AS n_versions,
           min(snapshot_time) AS first_snapshot_time, max(snapshot_time) AS last_snapshot_time
    FROM reports GROUP BY ALL HAVING count(*) > 1"""
