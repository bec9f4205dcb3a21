"""DuckDB SQL equivalents of the ``training_sets`` queries."""

from wakeline.queries.collection_sql import BACKFILLED
from wakeline.queries.preprocessing_sql import window_steps_sql
from wakeline.queries.shared_sql import MODEL_FEATURES, unpivot_sql

_FEATURES = MODEL_FEATURES.split(", ")


def _train_test_split_sql(order_by: str) -> str:
    return f"CASE WHEN row_number() OVER (ORDER BY {order_by}) <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END"


def _scale_features_sql(id_columns: str, scaler_table: str) -> str:
    def scale_feature(name: str) -> str:
        mean, scale = (
            f"(SELECT {stat} FROM {scaler_table} WHERE feature = '{name}')"
            for stat in ("mean", "scale")
        )
        z_score = f"(({name} - {mean}) / {scale})"
        return f"(CASE WHEN NOT isnan({z_score}) THEN greatest(-5, least(5, {z_score})) END)::FLOAT AS {name}"

    return f"SELECT {id_columns}, {', '.join(map(scale_feature, _FEATURES))} FROM steps"


_STORED_STEPS_CTE = f"""steps AS MATERIALIZED (
    SELECT window_id, window_start, split, step::INTEGER AS step, fields.*
    FROM (SELECT *, unnest(steps) AS fields, generate_subscripts(steps, 1) - 1 AS step
          FROM (SELECT *, {_train_test_split_sql("window_id")} AS split FROM track_windows)))"""

_FITTED_SCALER_CTE = f"""fitted AS MATERIALIZED (
    SELECT feature, count(*) AS n, avg(value) AS mean,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
    FROM {unpivot_sql("steps", MODEL_FEATURES, "split, ")} WHERE split = 'train' AND isfinite(value) GROUP BY feature)"""

# Equivalent to ``prepare_model_data`` without ``row_pos``, whose random order cannot be reproduced in SQL.
SCALED_SETS = f"WITH {_STORED_STEPS_CTE}, {_FITTED_SCALER_CTE} {_scale_features_sql('window_id, step, split', 'fitted')}"

FEED_TO_MODEL_DATA = f"""
    WITH unsplit AS MATERIALIZED ({window_steps_sql(BACKFILLED)}),
    steps AS MATERIALIZED (
        SELECT * FROM unsplit JOIN (
            SELECT icao24, segment_id, window_idx, {_train_test_split_sql("window_start, icao24, segment_id, window_idx")} AS split
            FROM unsplit WHERE step = 0) USING (icao24, segment_id, window_idx)),
    {_FITTED_SCALER_CTE}
    {_scale_features_sql("icao24, segment_id, window_idx, step, window_start, split", "fitted")}"""

FIT_SCALER = f"""
    WITH {_STORED_STEPS_CTE}, {_FITTED_SCALER_CTE}
    SELECT feature, feature_idx::INTEGER AS feature_idx, coalesce(n, 0) AS n, mean, scale
    FROM (SELECT unnest({_FEATURES}) AS feature, unnest(range(10)) AS feature_idx) LEFT JOIN fitted USING (feature)"""

APPLY_SAVED_SCALER = (
    f"WITH {_STORED_STEPS_CTE} {_scale_features_sql('window_id, step', 'saved_scaler')}"
)

MODEL_DATA_CHECKS = f"""
    WITH {_STORED_STEPS_CTE}, {_FITTED_SCALER_CTE}
    SELECT split, feature, count(DISTINCT window_id) AS n_windows, count(*) AS n_cells,
           count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing, count(*) FILTER (isinf(value)) AS n_infinite,
           count(*) FILTER (isfinite(value) AND (value - mean) / scale < -5) AS n_clipped_low,
           count(*) FILTER (isfinite(value) AND (value - mean) / scale > 5) AS n_clipped_high
    FROM {unpivot_sql("steps", MODEL_FEATURES, "split, window_id, ")} LEFT JOIN fitted USING (feature) GROUP BY ALL"""

SCALER_DRIFT_BY_DAY = f"""
    WITH {_STORED_STEPS_CTE}
    SELECT window_start::DATE AS window_date, feature, count(z) AS n, avg(z) AS z_mean, stddev_pop(z) AS z_std,
           avg((abs(z) > 5)::INTEGER) AS clipped_share
    FROM (SELECT *, CASE WHEN NOT isnan(value) THEN (value - mean) / scale END AS z
          FROM {unpivot_sql("steps", f"lat, lon, time_diff, {MODEL_FEATURES}", "window_start, ")}
          JOIN saved_scaler USING (feature))
    GROUP BY ALL"""
