"""Test a saved autoencoder's scores, incidents and metrics against a per-window NumPy reference."""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import at, saved_detector, make_window, write_tables
from tests.support import records, run_sql
from wakeline.models.detector import Detector
from wakeline.operators.scaling import Scaler
from wakeline.queries import learning
from wakeline.queries.shared_sql import features_sql
from wakeline.schemas import MODEL_FEATURES


class ReferenceDetector:
    def __init__(self, folder):
        table_names = "track_windows", "saved_scaler", "saved_detector"
        windows, scaler, (self.saved,) = (
            pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in table_names
        )
        self.windows = sorted(windows, key=lambda row: row["window_id"])
        scales = {row["feature"]: (row["mean"], row["scale"]) for row in scaler}
        self.mean, self.scale = np.array(
            [scales.get(name, (np.nan, 1)) for name in MODEL_FEATURES]
        ).T
        features = [
            [[(step or {}).get(name) for name in MODEL_FEATURES] for step in w["steps"]]
            for w in self.windows
        ]
        self.values = np.array(features, float)

    def layer(self, name, inputs):
        w, u, b = (
            np.reshape(self.saved[f"{name}_{suffix}"], (4 * self.saved["hidden"], -1))
            for suffix in "wub"
        )
        h = c = np.zeros(self.saved["hidden"])
        for x in inputs:
            i, f, g, o = np.split(w @ x + u @ h + b[:, 0], 4)
            c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            yield (h := np.tanh(c) / (1 + np.exp(-o)))

    def errors(self, values):
        x = np.nan_to_num(np.clip((values - self.mean) / self.scale, -5, 5))
        states = np.array(
            list(self.layer("decoder", list(self.layer("encoder", x))[-1:] * 10))
        )
        return (
            states @ np.reshape(self.saved["output_w"], (10, -1)).T
            + self.saved["output_b"]
            - x
        ) ** 2

    def scores(self, values=None):
        return np.array(
            [
                self.errors(window).mean()
                for window in (self.values if values is None else values)
            ]
        )


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


def test_window_scores_match_reference(spark, folder):
    reference = ReferenceDetector(folder)
    actual = records(learning.score_windows(spark, folder), "window_id")
    assert [row["score"] for row in actual] == pytest.approx(reference.scores())
    assert [row["is_anomaly"] for row in actual] == list(
        reference.scores() > reference.saved["threshold"]
    )


def test_report_scores_average_step_errors_across_windows(spark, folder, as_if_huge):
    reference = ReferenceDetector(folder)
    report_errors = defaultdict(list)
    window_scores = defaultdict(list)
    reports = run_sql(
        f"FROM {features_sql()} ORDER BY icao24, ts, batch_id, seq", folder
    ).to_pylist()
    for window in zip(*(reports[step:] for step in range(10))):
        if len({(row["icao24"], row["segment_id"]) for row in window}) == 1:
            errors = reference.errors(
                np.array(
                    [[row[name] for name in MODEL_FEATURES] for row in window], float
                )
            )
            for row, step_errors in zip(window, errors):
                key = tuple(
                    row[name]
                    for name in ("batch_id", "seq", "icao24", "ts", "lat", "lon", "alt")
                )
                report_errors[key].append(step_errors)
                window_scores[key].append(errors.mean())

    actual = [
        tuple(row.values()) for row in records(learning.score_reports(spark, folder))
    ]
    assert actual and sorted(row[:7] for row in actual) == sorted(report_errors)
    for *key, n_windows, peak, score, main_error, main_feature in actual:
        mean = np.mean(report_errors[*key], axis=0)
        scores = window_scores[*key]
        assert (n_windows, peak, score) == pytest.approx(
            (len(scores), max(scores), mean.mean())
        )
        assert (main_error, mean[MODEL_FEATURES.index(main_feature)]) == pytest.approx(
            (mean.max(), mean.max())
        )


def test_precision_recall_and_auc_match_reference(spark, folder, as_if_huge):
    reference = ReferenceDetector(folder)
    baseline_scores = reference.scores()
    threshold = reference.saved["threshold"]
    faults = {"dive": (0, 8, 5, -900), "spiral": (2, 9, 4, 90), "surge": (1, 7, 3, 45)}
    for row in records(learning.evaluate_detector(spark, folder)):
        (value_idx, delta_idx, rate_idx, change), perturbed = (
            faults.pop(row["fault"]),
            reference.values.copy(),
        )
        perturbed[:, 5:, value_idx] += change * np.arange(1, 6)
        perturbed[:, 5:, [delta_idx, rate_idx]] += change, change / 30
        if row["fault"] == "spiral":
            perturbed[:, 5:, value_idx] %= 360
        scores = reference.scores(perturbed)
        tp = np.sum(scores > threshold)
        fp = np.sum(baseline_scores > threshold)
        auc = np.mean(np.sign(scores[:, None] - baseline_scores)) / 2 + 0.5
        expected = [len(scores), tp, fp, tp / (tp + fp), tp / len(scores), auc]
        assert list(row.values())[1:] == pytest.approx(expected)
    assert not faults


def test_incidents_merge_overlapping_or_adjacent_windows_and_report_top_feature(
    spark, tmp_path, either_size
):
    ids = itertools.count()

    def window(start, end, icao24="abc123", **features):
        return make_window(
            next(ids),
            [{"lat": 0.0} | features] * 10,
            icao24=icao24,
            window_start=at(start),
            window_end=at(end),
        )

    rows = [
        window(0, 1000, alt=99.0),
        window(10, 20, velocity=99.0),
        window(1000, 1100, alt=99.0),
        window(1050, 1200),
    ]
    rows += [
        window(1101, 1300, velocity=99.0),
        *(window(n, n + 1, "00beac", alt=99.0) for n in range(200)),
    ]
    scaler = [
        {"feature": name, "feature_idx": 0, "mean": 0.0, "scale": 1.0}
        for name in ("alt", "velocity")
    ]
    folder = write_tables(tmp_path, track_windows=rows, saved_scaler=scaler)
    pq.write_table(saved_detector(threshold=1.0), tmp_path / "saved_detector.parquet")
    incidents = records(learning.anomaly_incidents(spark, folder), "icao24", "start_ts")
    assert [
        (row["start_ts"], row["end_ts"], row["n_windows"], row["main_feature"])
        for row in incidents
    ] == [
        (at(0), at(200), 200, "alt"),
        (at(0), at(1100), 3, "alt"),
        (at(1101), at(1300), 1, "velocity"),
    ]
    assert incidents[1]["peak_score"] == pytest.approx(
        ReferenceDetector(folder).scores()[:3].max()
    )
    assert 0.5 < incidents[1]["main_share"] < incidents[0]["main_share"] < 1


def test_rejects_weights_with_wrong_size(spark):
    invalid_table = saved_detector().set_column(0, "hidden", [[4]])
    with pytest.raises(ValueError, match="encoder_w has 120 weights"):
        Detector.from_table(spark.createDataFrame(invalid_table), Scaler({}))
