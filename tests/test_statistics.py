"""Test exact statistics against NumPy, approximate statistics against their error bounds, and sampling."""

import collections

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_edge_case_reports, frame, report
from tests.support import column, records
from wakeline.operators import sampling, sketches, statistics
from wakeline.operators.distributions import Distribution
from wakeline.operators.quantiles import summarize
from wakeline.operators.sigma_clipping import sigma_clipped_limits
from wakeline.queries import browsing, profiling

RNG = np.random.default_rng(5)
DISTRIBUTIONS = {
    "both signs": RNG.standard_cauchy(500),
    "all in one bucket": 1e6 + RNG.random(500),
    "mostly zero": np.r_[np.zeros(470), -0.0, 5e-324, RNG.normal(size=28) ** 7],
    "a tight core": np.r_[RNG.normal(3, 0.01, 495), -1e9, 1e6, 1e4, 100, 4],
    "constant": np.full(500, 0.1),
}


@pytest.fixture(params=["sample", "awkward"])
def lake(request, data_root, awkward_dir):
    folder = awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")
    return folder, pd.read_parquet(f"{folder}/reports.parquet")


def test_quantiles_and_moments_are_exact_for_any_distribution(spark, either_size):
    levels = {f"q{i}": p for i, p in enumerate([0, 0.001, 0.25, 0.5, 0.999, 1])}
    df = spark.createDataFrame(pd.DataFrame(DISTRIBUTIONS).melt(var_name="shape"))
    summaries = records(summarize(df, ["shape"], levels))
    assert len(summaries) == len(DISTRIBUTIONS)
    for row in summaries:
        values = DISTRIBUTIONS[row["shape"]]
        assert [row[name] for name in levels] == pytest.approx(
            np.quantile(values, list(levels.values())), rel=1e-12
        )
        assert (row["n"], row["mean"], row["std"]) == pytest.approx(
            (500, values.mean(), values.std(ddof=1))
        )


def test_sigma_clipping_matches_numpy_reference(spark):
    for row in records(
        sigma_clipped_limits(
            spark.createDataFrame(pd.DataFrame(DISTRIBUTIONS)), list(DISTRIBUTIONS)
        )
    ):
        inliers = DISTRIBUTIONS[row["feature"]]
        n_rounds = 0
        while not (
            is_inlier := np.abs(inliers - inliers.mean()) <= 5 * inliers.std()
        ).all():
            inliers = inliers[is_inlier]
            n_rounds = n_rounds + 1
        assert (row["n_rounds"], row["n_kept"], row["n_removed"]) == (
            n_rounds,
            len(inliers),
            500 - len(inliers),
        )
        assert (row["mean"], row["high_limit"]) == pytest.approx(
            (inliers.mean(), inliers.mean() + 5 * inliers.std())
        )


def test_statistics_handle_constant_and_all_null_columns(spark):
    reports = frame(
        spark,
        [
            report(second, alt=0.1, velocity=float(second), true_track=None)
            for second in range(30)
        ],
    )
    assert (
        column(
            statistics.correlations(reports, ["alt", "true_track", "velocity"]),
            "correlation",
            "n",
        )
        == [None] * 3
    )
    (null_summary,) = records(statistics.describe_columns(reports, ["true_track"]))
    assert list(null_summary.values()) == ["true_track", 0] + [None] * 7
    constant_distribution = Distribution(reports, "category")
    assert sorted(constant_distribution.histogram(2).collect()) == [
        (0, 2.5, 3, 0),
        (1, 3, 3.5, 30),
    ]
    assert constant_distribution.density_curve().isEmpty()


def assert_rank(values, row, p, rank_error):
    assert row["n"] == len(values)
    assert values.min() <= row["estimate"] <= values.max()
    assert (values < row["estimate"]).sum() <= (p + rank_error) * len(values) + 1
    assert (values <= row["estimate"]).sum() >= (p - rank_error) * len(values) - 1


def test_approx_quantiles_are_within_rank_error_bounds(spark, lake):
    folder, reports = lake
    tail_quantiles = records(profiling.approx_tail_quantiles(spark, folder))
    assert len(tail_quantiles) == 12
    for row in tail_quantiles:
        assert_rank(reports[row["feature"]], row, row["per_mille"] / 1000, 0.0001)

    by_date = dict(list(reports.groupby(reports.ts.dt.date)))
    quartiles = records(profiling.approx_daily_quartiles(spark, folder))
    assert len(quartiles) == 3 * sum(
        day[list(sketches.DAILY_FEATURES)].notna().any().sum()
        for day in by_date.values()
    )
    for row in quartiles:
        assert_rank(
            by_date[row["report_date"]][row["feature"]].dropna(),
            row,
            row["quartile"] / 4,
            0.005,
        )


def test_approx_aircraft_counts_are_within_five_percent(spark, lake):
    folder, reports = lake
    hour = pd.to_datetime(reports.snapshot_time, unit="s").dt.strftime("%Y-%m-%dT%H")
    keys = {
        "hour": hour,
        "day": hour.str[:10],
        "month": hour.str[:7],
        "all": hour.map(lambda _: "all"),
    }
    expected = pd.concat(
        {
            grain: reports.groupby(key).icao24.agg(["size", "nunique"])
            for grain, key in keys.items()
        }
    )
    estimates = records(profiling.approx_aircraft_counts(spark, folder))
    assert len(estimates) == len(expected)
    for row in estimates:
        n_reports, n_aircraft = expected.loc[row["grain"], row["period_name"]]
        assert (row["n_reports"], row["aircraft_estimate"]) == (
            n_reports,
            pytest.approx(n_aircraft, rel=0.05),
        )


def test_finds_frequent_aircraft_when_cardinality_exceeds_sketch_capacity(spark):
    pos = F.col("id") % 10_000
    address = (
        F.when(pos < 3000, "")
        .when(pos < 3020, "at the limit")
        .when(pos < 3029, "too rare")
    )
    reports = spark.range(500_000).select(
        address.otherwise(F.col("id").cast("string")).alias("icao24")
    )
    actual = records(sketches.approx_frequent_aircraft(reports), "icao24")
    assert [tuple(row.values()) for row in actual] == [
        ("", pytest.approx(150_000, abs=500), 500_000),
        ("at the limit", pytest.approx(1000, abs=500), 500_000),
    ]


def test_sampled_files_and_tracks_are_complete(spark, lake):
    folder, reports = lake
    for query, key in [
        (browsing.sample_files, "batch_id"),
        (browsing.sample_aircraft_tracks, "icao24"),
    ]:
        sample = query(spark, folder).toArrow().to_pandas()
        assert sample[key].nunique() == min(10, reports[key].nunique())
        expected = reports[reports[key].isin(sample[key])]
        assert sorted(sample[["batch_id", "seq"]].values.tolist()) == sorted(
            expected[["batch_id", "seq"]].values.tolist()
        )
    sorted_sample = sample.sort_values(["ts", "batch_id", "seq"])
    assert list(sorted_sample.track_pos) == list(
        sorted_sample.groupby("icao24").cumcount() + 1
    )


def test_row_sample_has_exact_size_and_matches_source_distribution(spark, lake):
    folder, reports = lake
    sample = browsing.sample_altitude_velocity(spark, folder).toArrow().to_pandas()
    assert (
        len(sample)
        == len(sample.drop_duplicates(["batch_id", "seq"]))
        == min(10_000, len(reports))
    )
    for name in ("alt", "velocity", "ts"):
        for quantile in reports[name].quantile(np.linspace(0, 1, 21)):
            assert (sample[name] < quantile).mean() == pytest.approx(
                (reports[name] < quantile).mean(), abs=0.03
            )


def test_sampling_depends_on_seed_but_not_partitioning_or_group_size(spark):
    reports = frame(spark, make_edge_case_reports(3))
    sampled_seqs = column(sampling.sample_rows(reports, 20), "seq")
    assert sampled_seqs == column(
        sampling.sample_rows(reports.repartition(7), 20), "seq"
    )
    assert sampled_seqs != column(sampling.sample_rows(reports, 20, seed=1), "seq")

    min_hash_keys = [
        F.min_by("icao24", sampling.sampling_hash(["icao24"], seed))
        for seed in range(180)
    ]
    selection_counts = collections.Counter(
        reports.select("icao24").distinct().agg(*min_hash_keys).first()
    )
    assert len(selection_counts) == 9
    assert all(8 <= count <= 34 for count in selection_counts.values())
