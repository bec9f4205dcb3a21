"""DuckDB SQL equivalents of the ``preprocessing`` queries."""

from wakeline.queries.shared_sql import (
    HAS_VALID_COORDINATES,
    IS_PLAUSIBLE,
    SEGMENT_WINDOW_SPEC,
    cleaned,
    distance,
    features_sql,
    period_start,
    segmented,
)

_GRID_COLUMNS = (
    "lat",
    "lon",
    "alt",
    "velocity",
    "true_track",
    "acceleration",
    "turn_rate",
    "vertical_rate",
    "category",
    "time_diff",
)
_MIN_SEGMENT_LENGTH_FILTER = "count(*) OVER (PARTITION BY icao24, segment_id) >= 8"


def window_steps_sql(reports: str) -> str:
    """Build a query that returns one row per step of each ten-report sliding window over ``reports``."""
    return f"""
        WITH numbered AS (
            SELECT *, row_number() OVER segment - 1 AS place, lead(ts, 9) OVER segment AS tenth_ts
            FROM {features_sql(cleaned(reports))} WINDOW segment AS ({SEGMENT_WINDOW_SPEC}))
        SELECT icao24, segment_id, window_idx, step::INTEGER AS step, window_start, window_end, lat, lon, alt, velocity,
               true_track, acceleration, turn_rate, vertical_rate, category::DOUBLE AS category, time_diff,
               delta_velocity, delta_alt, delta_heading
        FROM (SELECT icao24, segment_id, place AS window_idx, ts AS window_start, tenth_ts AS window_end,
                     unnest(range(10)) AS step, unnest(range(place, place + 10)) AS place
              FROM numbered WHERE tenth_ts IS NOT NULL)
        JOIN numbered USING (icao24, segment_id, place)"""


def _resample_sql(segments: str) -> str:
    def interpolate_sql(column: str) -> str:
        non_null_bucket = f"CASE WHEN {column} IS NOT NULL THEN bucket END"
        prev_value, prev_bucket = (
            f"last_value({expr} IGNORE NULLS) OVER so_far"
            for expr in (column, non_null_bucket)
        )
        next_value, next_bucket = (
            f"first_value({expr} IGNORE NULLS) OVER from_here"
            for expr in (column, non_null_bucket)
        )
        delta = f"({next_value} - {prev_value}) * (bucket - {prev_bucket}) / ({next_bucket} - {prev_bucket})"
        return f"coalesce({column}, CASE WHEN bucket - {prev_bucket} <= 2 THEN {prev_value} + coalesce({delta}, 0) END) AS {column}"

    return f"""
        WITH means AS (
            SELECT icao24, segment_id, floor(epoch(ts) / 30)::BIGINT AS bucket,
                   {", ".join(f"avg({column}) AS {column}" for column in _GRID_COLUMNS)}
            FROM (SELECT * FROM {segments}
                  QUALIFY row_number() OVER (PARTITION BY icao24, segment_id, ts ORDER BY batch_id, seq) = 1)
            GROUP BY ALL),
        grid AS (
            SELECT icao24, segment_id, unnest(generate_series(min(bucket), max(bucket))) AS bucket
            FROM means GROUP BY icao24, segment_id)
        SELECT icao24, segment_id, to_timestamp(bucket * 30) AS bucket_start, {", ".join(map(interpolate_sql, _GRID_COLUMNS))}
        FROM grid LEFT JOIN means USING (icao24, segment_id, bucket)
        WINDOW so_far AS (PARTITION BY icao24, segment_id ORDER BY bucket),
               from_here AS (so_far ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def _sweep_sql(max_gap: int, window_size: int) -> str:
    return f"""
        SELECT {max_gap} AS max_gap, {window_size} AS window_size, count(*) AS n_segments,
               count(*) FILTER (n >= {window_size}) AS usable_segments,
               coalesce(sum(n) FILTER (n >= {window_size}), 0)::BIGINT AS usable_reports,
               count(DISTINCT icao24) FILTER (n >= {window_size}) AS usable_aircraft,
               coalesce(sum(n - {window_size} + 1) FILTER (n >= {window_size}), 0)::BIGINT AS n_windows
        FROM (SELECT icao24, count(*) AS n FROM {segmented(max_gap=max_gap)} GROUP BY icao24, segment_id)"""


CLEAN_REPORTS = f"SELECT * FROM {cleaned()}"

SEGMENT_REPORTS = f"""
    SELECT batch_id, seq, ts, icao24, callsign, lat, lon, alt, velocity, true_track, acceleration, turn_rate,
           vertical_rate, on_ground, category, segment_id, time_diff, delta_velocity, delta_alt, delta_heading
    FROM {features_sql()} QUALIFY {_MIN_SEGMENT_LENGTH_FILTER}"""

RESAMPLE_SEGMENTS = _resample_sql(segmented())

BUILD_WINDOWS = window_steps_sql("reports")

REFRESH_WINDOWS = f"""
    WITH complete AS (
        SELECT *, false AS is_new FROM reports
        UNION ALL BY NAME
        SELECT DISTINCT *, true AS is_new FROM new_reports ANTI JOIN reports USING (batch_id, seq))
    SELECT icao24, segment_id, row_number() OVER ({SEGMENT_WINDOW_SPEC}) - 1 AS window_idx, ts AS window_start,
           max(ts) OVER ten AS window_end, avg(alt) OVER ten AS mean_alt, avg(velocity) OVER ten AS mean_velocity,
           (count(*) FILTER (is_new) OVER ten)::INTEGER AS new_steps
    FROM {segmented(cleaned("complete"))}
    WINDOW ten AS ({SEGMENT_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    QUALIFY count(*) OVER ten = 10"""

COMPACT_WINDOWS = window_steps_sql(
    "(FROM reports UNION ALL BY NAME SELECT DISTINCT * FROM new_reports ANTI JOIN reports USING (batch_id, seq))"
)

RESAMPLED_WINDOWS = f"""
    SELECT icao24, segment_id, row_number() OVER along - 1 AS window_idx, bucket_start AS window_start,
           (30 - count(alt) OVER thirty)::INTEGER AS empty_steps,
           avg(alt) OVER thirty AS mean_alt, avg(velocity) OVER thirty AS mean_velocity
    FROM ({_resample_sql(f"(SELECT * FROM {segmented()} QUALIFY {_MIN_SEGMENT_LENGTH_FILTER})")})
    WINDOW along AS (PARTITION BY icao24, segment_id ORDER BY bucket_start),
           thirty AS (along ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)
    QUALIFY count(*) OVER thirty = 30"""

TRAINABLE_SEGMENTS = f"""
    SELECT icao24, segment_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_reports,
           count(*) FILTER (on_ground) AS n_on_ground, count(*) FILTER (true_track IS NULL) AS n_no_heading,
           greatest(count(*) - 9, 0) AS n_windows
    FROM {segmented()} GROUP BY ALL HAVING count(*) >= 8"""

SEGMENT_SUMMARIES = f"""
    SELECT icao24, segment_id, min(ts) AS start_ts, count(*) AS n_reports,
           (epoch(max(ts)) - epoch(min(ts)))::BIGINT AS duration_s,
           coalesce(sum({distance("prev_lat", "prev_lon", "lat", "lon")}) FILTER (real_hop), 0) AS path_m,
           coalesce(sum(rise) FILTER (rise > 0), 0) AS climb_m, coalesce(sum(-rise) FILTER (rise < 0), 0) AS descent_m,
           max(alt) AS max_alt, avg(velocity) AS mean_velocity
    FROM (SELECT *, lag(lat) OVER segment AS prev_lat, lag(lon) OVER segment AS prev_lon,
                 {HAS_VALID_COORDINATES} AND lag({HAS_VALID_COORDINATES}) OVER segment AS real_hop, alt - lag(alt) OVER segment AS rise
          FROM {segmented()} WINDOW segment AS ({SEGMENT_WINDOW_SPEC}))
    GROUP BY icao24, segment_id HAVING count(*) >= 8"""

PREPROCESS_YIELD_BY_DAY = f"""
    SELECT {period_start("epoch(ts)", 86400)}::DATE AS report_date, count(*) AS n_reports,
           count(*) FILTER ((velocity BETWEEN 0 AND 400) IS NOT TRUE) AS bad_velocity,
           count(*) FILTER (velocity BETWEEN 0 AND 400 AND ({IS_PLAUSIBLE}) IS NOT TRUE) AS bad_altitude,
           count(*) FILTER (length < 8) AS in_short_segments,
           count(*) FILTER (length IN (8, 9)) AS in_windowless_segments,
           count(*) FILTER (length >= 10) AS in_windows, count(tenth_ts) AS n_windows
    FROM reports LEFT JOIN (
        SELECT batch_id, seq, count(*) OVER (PARTITION BY icao24, segment_id) AS length,
               lead(ts, 9) OVER ({SEGMENT_WINDOW_SPEC}) AS tenth_ts
        FROM {segmented()}) USING (batch_id, seq)
    GROUP BY ALL"""

SEGMENTATION_SWEEP = " UNION ALL ".join(
    _sweep_sql(gap, size) for gap in (60, 120, 300, 600) for size in (10, 30)
)
