"""DuckDB SQL equivalents of the ``profiling`` queries."""

import itertools

from wakeline.queries.browsing_sql import (
    MEAN_INTERVALS,
    RECORDS_PER_AIRCRAFT,
    SAMPLING_INTERVALS,
)
from wakeline.queries.shared_sql import cleaned, segmented

_RATES = ("acceleration", "turn_rate", "vertical_rate")
_DOUBLES = ("lat", "lon", "alt", "velocity", "true_track", *_RATES)
_COLUMN_TYPES = {
    "ts": "timestamp",
    "icao24": "string",
    "callsign": "string",
    **dict.fromkeys(_DOUBLES, "double"),
    "on_ground": "boolean",
    "category": "int",
}

_QUARTILES = "quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75"
_DESCRIPTION = f"""count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
                   {_QUARTILES}, max(value) AS max_value"""

_SEQUENCE_LENGTHS = f"SELECT n_reports::DOUBLE AS value FROM ({RECORDS_PER_AIRCRAFT})"
_SEGMENT_LENGTHS = f"""
    SELECT count(*)::DOUBLE AS value FROM {segmented("reports", 60, on_ground=False)} GROUP BY icao24, segment_id"""
_INTERVALS = f"SELECT interval_s::DOUBLE AS value FROM ({SAMPLING_INTERVALS}) WHERE interval_s IS NOT NULL"


def _histogram(values: str, num_bins: int, count_column: str) -> str:
    return f"""
        WITH vals AS MATERIALIZED ({values}),
        edges AS (
            SELECT min(value) - pad AS lo, max(value) + pad AS hi
            FROM vals, (SELECT CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS pad FROM vals) GROUP BY pad)
        SELECT bin::INTEGER AS bin_idx, lo + bin * (hi - lo) / {num_bins} AS bin_low,
               lo + (bin + 1) * (hi - lo) / {num_bins} AS bin_high, count(value) AS {count_column}
        FROM (SELECT *, unnest(range({num_bins})) AS bin FROM edges)
        LEFT JOIN (SELECT value, least(({num_bins} * (value - lo))::BIGINT // (hi - lo)::BIGINT, {num_bins - 1}) AS bin
                   FROM vals, edges) USING (bin)
        GROUP BY ALL"""


def _density(values: str) -> str:
    return f"""
        WITH vals AS MATERIALIZED ({values}),
        points AS (
            SELECT point::INTEGER AS point_idx, lo + point * (hi - lo) / 199 AS x, bandwidth
            FROM range(200) AS points(point),
                 (SELECT min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
                  FROM vals HAVING min(value) < max(value)))
        SELECT point_idx, x, CASE WHEN height < 1e-15 THEN 0 ELSE height END AS density, bandwidth
        FROM (SELECT points.*, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS height
              FROM points, vals GROUP BY ALL)"""


def _box_plot_sql(feature: str) -> str:
    return f"""
        SELECT '{feature}' AS feature, count(value) AS n, min(q25) AS q25, min(q50) AS q50, min(q75) AS q75,
               least(min(value) FILTER (NOT low AND NOT high), min(q25)) AS whisker_low,
               greatest(max(value) FILTER (NOT low AND NOT high), min(q75)) AS whisker_high,
               count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high
        FROM (SELECT box.*, {feature} AS value, value < q25 - 1.5 * (q75 - q25) - 1e-9 AS low,
                     value > q75 + 1.5 * (q75 - q25) + 1e-9 AS high
              FROM reports, (SELECT {_QUARTILES} FROM (SELECT {feature} AS value FROM reports)) AS box)"""


AIRCRAFT_DENSITY = f"""
    SELECT count(*) AS n_aircraft, avg(n_reports) AS mean_reports, max(n_reports) AS max_reports,
           count(*) FILTER (n_reports = 1) AS seen_once, count(*) FILTER (n_reports > 20) AS rich_aircraft
    FROM ({RECORDS_PER_AIRCRAFT})"""

EXTREME_COUNTS = """
    SELECT count(*) FILTER (abs(vertical_rate) > 100) AS extreme_vertical_rate,
           count(*) FILTER (abs(acceleration) > 10) AS extreme_acceleration
    FROM reports"""

GEO_BOUNDS = "SELECT min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat FROM reports"

PROFILE_LAKE = f"""
    SELECT * FROM (SELECT count(DISTINCT batch_id) AS n_files, count(*) AS n_reports FROM reports),
        ({AIRCRAFT_DENSITY}), ({EXTREME_COUNTS}), ({GEO_BOUNDS}),
        (SELECT first(icao24 ORDER BY n_reports DESC, icao24) AS busiest_icao24,
                first(mean_interval_s ORDER BY n_reports DESC, icao24) AS busiest_mean_interval
         FROM ({MEAN_INTERVALS}))"""

COLUMN_OVERVIEW = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {index} AS column_idx, '{data_type}' AS data_type, count(*) AS n_rows,
               count({name}) AS n_present, count(*) FILTER ({name} IS NULL) AS n_null FROM reports"""
    for index, (name, data_type) in enumerate(_COLUMN_TYPES.items())
)

DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {_DESCRIPTION} FROM (SELECT {name}::DOUBLE AS value FROM reports)"
    for name in (*_DOUBLES, "category")
)

TAIL_QUANTILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {per_mille} AS per_mille, quantile_cont({name}, {per_mille / 1000}) AS quantile_value
        FROM reports"""
    for name in _RATES
    for per_mille in (1, 10, 990, 999)
)

BOX_STATS = " UNION ALL ".join(map(_box_plot_sql, ("velocity", *_RATES)))

GEO_DENSITY = """
    SELECT floor(lon)::BIGINT AS lon_cell, floor(lat)::BIGINT AS lat_cell, count(*) AS n_reports,
           count(DISTINCT icao24) AS n_aircraft
    FROM reports GROUP BY ALL"""

SEQUENCE_LENGTH_STATS = f"SELECT {_DESCRIPTION} FROM ({_SEQUENCE_LENGTHS})"
SEQUENCE_LENGTH_HISTOGRAM = _histogram(_SEQUENCE_LENGTHS, 50, "n_aircraft")
SEQUENCE_LENGTH_DENSITY = _density(_SEQUENCE_LENGTHS)

SEGMENT_LENGTH_STATS = f"SELECT {_DESCRIPTION} FROM ({_SEGMENT_LENGTHS})"
SEGMENT_LENGTH_HISTOGRAM = _histogram(_SEGMENT_LENGTHS, 50, "n_segments")

INTERVAL_HISTOGRAM = _histogram(_INTERVALS, 100, "n_intervals")
INTERVAL_DENSITY = _density(_INTERVALS)

ALTITUDE_VELOCITY_BANDS = f"""
    SELECT coalesce(category, 0) AS category, (500 * floor(alt / 500))::INTEGER AS band_low, count(*) AS n_reports,
           avg(velocity) AS mean_velocity, quantile_cont(velocity, 0.05) AS p05_velocity,
           quantile_cont(velocity, 0.5) AS median_velocity, quantile_cont(velocity, 0.95) AS p95_velocity
    FROM {cleaned()} GROUP BY ALL"""

FEATURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
               CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
        FROM {cleaned()} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in itertools.combinations(
        sorted(("alt", "velocity", "true_track", *_RATES)), 2
    )
)
