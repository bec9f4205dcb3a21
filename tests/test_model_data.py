import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    SAVED_SCALER_SCHEMA,
    STORED_WINDOW_SCHEMA,
    make_edge_case_windows,
    frame,
    make_window,
    write_file,
)
from tests.support import assert_same_rows, column, records, run_sql
from wakeline.operators import model_data
from wakeline.operators.scaling import Scaler
from wakeline.plans import end_to_end
from wakeline.plans import model_data as jobs
from wakeline.queries import training_sets, training_sets_sql


class SimulatedCrash(Exception):
    pass


def stop(*_):
    raise SimulatedCrash


def make_windows_df(spark, *altitudes):
    rows = [
        make_window(window_id, [{"alt": alt} for alt in steps])
        for window_id, steps in enumerate(altitudes)
    ]
    return frame(spark, rows, STORED_WINDOW_SCHEMA)


def read_in_file_order(directory):
    return pa.concat_tables(
        pq.read_table(file) for file in sorted(directory.glob("*.parquet"))
    )


@pytest.mark.parametrize(("total", "n_train"), [(1, 0), (5, 4), (9, 7), (10, 8)])
def test_train_split_size_is_rounded_down(spark, total, n_train):
    split = model_data.split_windows(make_windows_df(spark, *[[0.0]] * total))
    assert column(split.train, "window_id", "window_id") == list(range(n_train))
    assert column(split.test, "window_id", "window_id") == list(range(n_train, total))


def test_scaler_counts_report_once_per_containing_window(spark):
    scaler = Scaler.fit_windows(
        make_windows_df(spark, [0.0, 2.0], [2.0, 10.0], [math.nan, None]), ["alt"]
    )
    assert scaler.scales["alt"] == pytest.approx((4, 3.5, math.sqrt(14.75)))
    assert Scaler.from_table(scaler.to_table(spark)) == scaler


def test_scales_test_split_with_training_stats_and_clips_outliers(spark, tmp_path):
    windows_df = make_windows_df(
        spark, *[[7.0] * 5] * 4, [7.0, 9.0, 100.0, -math.inf, math.nan]
    )
    scaled_rows = records(
        jobs.write_model_data(windows_df, tmp_path, features=["alt", "time_diff"]),
        "window_id",
    )
    assert scaled_rows[-1]["x"] == [[0, 0], [2, 0], [5, 0], [-5, 0], [None, 0]]
    summary = records(spark.read.parquet(str(tmp_path / jobs.SUMMARY)), "split")
    assert [tuple(row.values()) for row in summary] == [
        ("test", 1, 5, 2, 1, 0),
        ("train", 4, 5, 2, 0, 0),
    ]
    assert jobs.load_scaler(spark, tmp_path / jobs.SCALER).scales["alt"] == (20, 7, 1)

    split = model_data.split_windows(windows_df)
    test_issues, _ = records(
        model_data.count_feature_issues(
            split, Scaler.fit_windows(split.train, ["alt"])
        ),
        "split",
    )
    assert (
        test_issues["n_missing"],
        test_issues["n_infinite"],
        test_issues["n_clipped_low"],
        test_issues["n_clipped_high"],
    ) == (1, 1, 0, 1)


def test_scaled_sets_match_sql(spark, data_root, awkward_dir, either_size):
    for data_dir in (str(data_root / "sf0.001"), awkward_dir):
        steps_df = training_sets.prepare_model_data(spark, data_dir)
        assert_same_rows(
            steps_df.drop("row_pos"), run_sql(training_sets_sql.SCALED_SETS, data_dir)
        )


def test_stored_row_order_depends_only_on_seed(spark, tmp_path, as_if_huge):
    windows_df = frame(spark, make_edge_case_windows(3), STORED_WINDOW_SCHEMA)
    row_orders = {}
    for name, df, seed in [
        ("first", windows_df, 42),
        ("relaid", windows_df.repartition(5), 42),
        ("reseeded", windows_df, 43),
    ]:
        jobs.write_model_data(df, tmp_path / name, seed=seed)
        train, test = (
            read_in_file_order(tmp_path / name / split) for split in ("train", "test")
        )
        assert (train["row_pos"].to_pylist(), test["row_pos"].to_pylist()) == (
            list(range(96)),
            list(range(24)),
        )
        assert test["window_id"].to_pylist() == sorted(test["window_id"].to_pylist())
        row_orders[name] = train["window_id"].to_pylist()
    assert row_orders["first"] == row_orders["relaid"] != row_orders["reseeded"]
    assert (
        row_orders["first"]
        != sorted(row_orders["first"])
        == sorted(row_orders["reseeded"])
    )


def test_unexpected_and_missing_features_are_reported(spark, tmp_path, caplog):
    windows_df = make_windows_df(spark, [1.0])

    def drop_feature(name):
        return windows_df.withColumn(
            "steps", F.transform("steps", lambda step: step.dropFields(name))
        )

    model_data.check_features(drop_feature("time_diff"))
    assert "differ from the expected" in caplog.text
    with pytest.raises(ValueError, match="delta_heading"):
        model_data.check_features(drop_feature("delta_heading"))

    windows_df.write.parquet(str(tmp_path / "windows"))
    alt_only = [{"feature": "alt", "feature_idx": 0, "mean": 0.0, "scale": 2.0}]
    scaler_path = write_file(tmp_path / "scaler.parquet", alt_only, SAVED_SCALER_SCHEMA)
    (row,) = records(
        jobs.apply_scaler(spark, tmp_path / "windows", scaler_path, tmp_path / "input")
    )
    assert row["x"] == [[0.5] + [None] * 9]
    assert "lacks the features ['velocity'" in caplog.text


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    archive_path = f"{awkward_dir}/feed_responses.parquet"

    def crash_after_partial_write(_spark, _lake, output):
        write_file(
            f"{output}/aircraft_bucket=0/half.parquet",
            make_edge_case_windows(1, 3),
            STORED_WINDOW_SCHEMA,
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(end_to_end, "build_windows", crash_after_partial_write)
        end_to_end.feed_to_model_data(spark, archive_path, tmp_path)
    monkeypatch.setattr(end_to_end, "backfill_reports", stop)
    model_data_df = end_to_end.feed_to_model_data(spark, archive_path, tmp_path)

    expected = run_sql(training_sets_sql.FEED_TO_MODEL_DATA, awkward_dir)
    assert_same_rows(
        model_data.flatten_matrices(model_data_df).select(expected.column_names),
        expected,
    )
    with pytest.raises(ValueError, match="was built from"):
        end_to_end.feed_to_model_data(spark, f"{awkward_dir}/another.parquet", tmp_path)
