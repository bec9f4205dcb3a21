"""Model tests covering NumPy reference results, held-out accuracy and exact save/load round trips."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.builders import STORED_WINDOW_SCHEMA, frame, report, make_window, write_file
from tests.support import assert_same_rows, column, records
from wakeline.models import forecast, sequence
from wakeline.models.categories import CategoryModel, build_flight_profiles
from wakeline.models.regimes import FEATURES, RegimeModel
from wakeline.models.sequence import Lstm, TrainingConfig
from wakeline.models.storage import METRICS
from wakeline.operators.cleaning import clean_reports
from wakeline.plans import learning
from wakeline.schemas import MODEL_FEATURES
from wakeline.sources import files
from wakeline.sources.lake import read_reports


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_reconstruction_scores_match_numpy_svd(spark, folder, tmp_path):
    windows_path = f"{folder}/track_windows.parquet"
    steps = pq.read_table(windows_path).sort_by("window_id")["steps"].to_pylist()
    x = np.array(
        [
            [[(step or {}).get(name) for name in MODEL_FEATURES] for step in row]
            for row in steps
        ],
        float,
    )
    n_train = len(x) * 4 // 5
    train_steps = pd.DataFrame(x[:n_train].reshape(-1, 10))
    scale = train_steps.std(ddof=0).where(train_steps.nunique() > 1, 1.0)
    vectors = np.nan_to_num(
        ((x - train_steps.mean().values) / scale.values).clip(-5, 5)
    ).reshape(len(x), -1)
    centred = vectors - vectors[:n_train].mean(axis=0)
    components = np.linalg.svd(centred[:n_train], full_matrices=False).Vh[:10]
    expected_scores = np.mean(
        (centred - centred @ components.T @ components) ** 2, axis=1
    )

    scored_df = learning.fit_reconstruction_detector(
        spark, windows_path, tmp_path / "model"
    )
    assert column(scored_df, "score", "window_id") == pytest.approx(
        expected_scores, abs=1e-9
    )
    assert column(scored_df, "is_anomaly", "window_id") == list(
        expected_scores > np.quantile(expected_scores[:n_train], 0.99) + 1e-9
    )
    rescored_df = learning.score_windows(
        spark, windows_path, tmp_path / "model", tmp_path / "again"
    )
    assert_same_rows(rescored_df, scored_df.drop("split"))


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = Lstm(rng.normal(size=(3 + 4 + 1, 16)), rng.normal(size=(5, 3)))
    x = np.where(rng.random((6, 5, 3)) < 0.2, np.nan, rng.normal(size=(6, 5, 3)))

    def compute_loss(weights):
        return model.with_weights(weights).loss_and_gradient(x)[0]

    perturbations = 1e-6 * np.eye(len(model.weights))
    numerical_gradient = [
        (compute_loss(model.weights + delta) - compute_loss(model.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert model.loss_and_gradient(x)[1] == pytest.approx(numerical_gradient, abs=1e-7)


def test_lstm_learns_steady_climbs_and_flags_held_out_altitude_spikes(spark, tmp_path):
    rng = np.random.default_rng(1)
    altitudes = rng.uniform(2000, 9000, (1000, 1)) + rng.uniform(
        -300, 300, (1000, 1)
    ) * np.arange(10)
    anomaly_ids = [850, 900, 950]
    altitudes[anomaly_ids, 6] += 5000
    rows = [
        make_window(window_id, [{"alt": alt, "category": math.nan} for alt in row])
        for window_id, row in enumerate(altitudes)
    ]
    windows_path = write_file(tmp_path / "windows.parquet", rows, STORED_WINDOW_SCHEMA)

    scored_df = learning.train_sequence_model(
        spark, windows_path, tmp_path / "model", training=TrainingConfig(syncs=3)
    )
    held_out = scored_df.toPandas().set_index("window_id").sort_index()[800:]
    persistence_baseline_error = (
        np.mean(np.diff(altitudes[:800] / altitudes[:800].std()) ** 2) / 9
    )
    assert held_out.score.drop(anomaly_ids).mean() < 0.6 * persistence_baseline_error
    assert sorted(held_out.score.nlargest(3).index) == anomaly_ids
    assert held_out.is_anomaly[anomaly_ids].all()
    assert held_out.is_anomaly.mean() < 0.05
    rescored_df = learning.score_windows(
        spark, windows_path, tmp_path / "model", tmp_path / "again"
    )
    assert_same_rows(rescored_df, scored_df.drop("split"))


def test_each_round_trains_on_all_windows_regardless_of_shard_count(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(sequence, "_MAX_SHARD_WINDOWS", 10)
    matrices_df = spark.range(410).selectExpr(
        "id AS draw", "array_repeat(array(float(id / 410)), 3) AS x"
    )
    with caplog.at_level("INFO", sequence.log.name):
        sequence.train_lstm(
            matrices_df, 1, 410, TrainingConfig(hidden_units=2, syncs=3, local_epochs=1)
        )
    assert caplog.text.count("Trained on 410 windows") == 3


def test_forecast_beats_persistence_baseline(spark, data_root, tmp_path):
    learning.fit_forecaster(
        spark, data_root / "sf0.1" / "track_windows.parquet", tmp_path
    )
    metrics = files.read_json(spark, tmp_path / METRICS)
    assert metrics["alt_error"] < 0.5 * metrics["alt_baseline_error"]
    assert metrics["velocity_error"] < 0.7 * metrics["velocity_baseline_error"]

    climb_steps = [
        {"alt": 3000.0 + 300 * step, "velocity": 150.0, "time_diff": 30.0}
        for step in range(9)
    ]
    target_steps = [
        {"alt": 6000.0, "time_diff": 60.0},
        {"alt": 1.0, "velocity": 2.0, "delta_alt": 9e3, "time_diff": 60.0},
    ]
    same_history_df = frame(
        spark,
        [
            make_window(i, [*climb_steps, target])
            for i, target in enumerate(target_steps)
        ],
        STORED_WINDOW_SCHEMA,
    )
    predictions_df = forecast.Forecaster.load(spark, tmp_path).predict(
        forecast.build_examples(same_history_df)
    )
    first, second = column(predictions_df, "predicted_alt", "window_id")
    assert first == second == pytest.approx(6000, abs=30)


def test_forecasts_are_finite_despite_missing_inputs(spark, awkward_dir, tmp_path):
    windows_path = f"{awkward_dir}/track_windows.parquet"
    held_out = pq.read_table(windows_path).sort_by("window_id").to_pylist()[96:]

    def has_target_values(row):
        return all(
            step and not pd.isna(step[name])
            for step in row["steps"][-2:]
            for name in forecast.TARGETS
        )

    predictions = records(
        learning.fit_forecaster(spark, windows_path, tmp_path), "window_id"
    )
    assert [row["window_id"] for row in predictions] == [
        row["window_id"] for row in held_out if has_target_values(row)
    ]
    assert all(
        math.isfinite(row["predicted_alt"] + row["predicted_velocity"])
        for row in predictions
    )


def test_regime_clustering_assigns_nearest_centroid_and_converges_reproducibly(
    spark, folder, tmp_path
):
    assignments = (
        learning.fit_flight_regimes(spark, f"{folder}/reports.parquet", tmp_path)
        .drop("ts")
        .toPandas()
    )
    values = assignments[list(FEATURES)].to_numpy()
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    centroids = assignments.groupby("regime")[
        [f"centre_{name}" for name in FEATURES]
    ].first()
    assert list(centroids.index) == list(range(6))
    assert centroids.centre_alt.is_monotonic_increasing
    centroids = (centroids.to_numpy() - values.mean(axis=0)) / values.std(axis=0)
    assert assignments.distance.to_numpy() == pytest.approx(
        np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    )
    assert (
        np.linalg.norm(
            pd.DataFrame(points).groupby(assignments.regime).mean() - centroids, axis=1
        ).max()
        < 0.05
    )
    assert (assignments.distance**2).mean() < 0.9

    repartitioned_df = clean_reports(
        read_reports(spark, f"{folder}/reports.parquet")
    ).repartition(5)
    assert RegimeModel.fit(repartitioned_df).centres == pytest.approx(
        RegimeModel.load(spark, tmp_path).centres
    )


@pytest.mark.parametrize(
    ("altitudes", "expected"), [([5], 1), ([5, 5, 6, 9000], 3), ([*range(8), 9000], 6)]
)
def test_regime_count_is_capped_by_distinct_points(spark, altitudes, expected):
    reports_df = frame(spark, [report(0, alt=float(alt)) for alt in altitudes])
    assert set(column(RegimeModel.fit(reports_df).assign(reports_df), "regime")) == set(
        range(expected)
    )


def test_category_model_beats_majority_class_baseline(spark, data_root, tmp_path):
    lake_path = data_root / "sf0.1" / "reports.parquet"
    aircraft = (
        learning.infer_categories(spark, lake_path, tmp_path)
        .toPandas()
        .sort_values("icao24")
    )
    labelled = aircraft.dropna()
    n_train = len(labelled) * 4 // 5
    train = labelled[:n_train]
    test = labelled[n_train:]
    unlabelled = aircraft.drop(labelled.index)
    assert [set(subset.split) for subset in (train, test, unlabelled)] == [
        {"train"},
        {"test"},
        {"unlabelled"},
    ]
    assert set(aircraft.predicted_category) <= set(train.stated_category)
    accuracy = (test.predicted_category == test.stated_category).mean()
    assert (
        accuracy
        > (test.stated_category == train.stated_category.mode()[0]).mean() + 0.2
    )
    assert files.read_json(spark, tmp_path / METRICS)["accuracy"] == pytest.approx(
        accuracy
    )

    rescored_df = CategoryModel.load(spark, tmp_path).predict(
        build_flight_profiles(clean_reports(read_reports(spark, lake_path)))
    )
    assert column(rescored_df, "predicted_category", "icao24") == list(
        aircraft.predicted_category
    )


def test_stated_category_is_most_frequent_positive_value(spark, tmp_path):
    stated_categories = {
        "a": [0] * 15 + [6, 6, 6, 4, 4, 4],
        "b": [7] * 21,
        "c": [None] * 20 + [0],
        "too short": [2] * 20,
    }
    rows = [
        report(0, icao24=icao24, category=category)
        for icao24, categories in stated_categories.items()
        for category in categories
    ]
    result_df = learning.infer_categories(
        spark, write_file(tmp_path / "lake.parquet", rows), tmp_path / "model"
    )
    assert [tuple(row.values()) for row in records(result_df, "icao24")] == [
        ("a", "train", 4, 4),
        ("b", "test", 7, 4),
        ("c", "unlabelled", None, 4),
    ]
