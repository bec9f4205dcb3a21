"""Test that batch scoring bounds memory use and avoids interpreted expressions without changing results."""

import math
import tracemalloc

import numpy as np

from tests.builders import STORED_WINDOW_SCHEMA, frame, make_window, write_file
from wakeline.models.arrays import to_numpy
from wakeline.models.detector import Detector
from wakeline.models.sequence import Lstm
from wakeline.operators import scaling
from wakeline.operators.scaling import FeatureScale, Scaler

SCALER = Scaler(
    {"alt": FeatureScale(1, 100.0, 7.0), "velocity": FeatureScale(1, math.nan, 1.0)}
)


def make_random_lstm():
    rng = np.random.default_rng(0)
    return Lstm(rng.normal(size=(10 + 32 + 1, 128)), rng.normal(size=(33, 10)))


def test_scoring_large_batch_does_not_retain_all_activations():
    model = make_random_lstm()
    x = np.random.default_rng(1).normal(size=(10_000, 10, 10))
    tracemalloc.start()
    try:
        scores = model.score(x)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * x.nbytes
    np.testing.assert_allclose(
        scores[::101], [model.score(window[None])[0] for window in x[::101]], rtol=1e-9
    )


def test_scoring_plan_has_no_lambda_functions(spark, tmp_path, capsys):
    path = write_file(
        tmp_path / "windows.parquet",
        [make_window(0, [{"alt": 1.0}] * 10)],
        STORED_WINDOW_SCHEMA,
    )
    Detector(SCALER, make_random_lstm()).score(spark.read.parquet(path)).explain(
        "formatted"
    )
    assert "lambdafunction" not in capsys.readouterr().out


def test_numpy_scaling_matches_spark_scaling(spark):
    values = [101.5, 1e9, -1e9, math.inf, -math.inf, math.nan, None]
    steps = [*({"alt": value, "velocity": value} for value in values), None]
    windows = frame(spark, [make_window(0, steps)], STORED_WINDOW_SCHEMA)
    series, expected = map(
        to_numpy,
        windows.select(scaling.feature_series(), SCALER.matrix()).toArrow().columns,
    )
    np.testing.assert_array_equal(SCALER.scale_series(series), expected)
