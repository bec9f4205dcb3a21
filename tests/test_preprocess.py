import pyarrow.parquet as pq
import pytest

from tests.builders import at, frame, report, write_file
from tests.support import assert_same_rows, column, records
from wakeline import schemas
from wakeline.operators import resample, segments, windows
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.tracks import aircraft_track, as_tracks
from wakeline.plans import preprocess
from wakeline.plans.model_data import read_windows
from wakeline.sources.lake import read_reports
from wakeline.sources.tables import NoInputError


def make_flight(n_reports, start=0, **overrides):
    return [
        report(start + 30 * step, alt=1000.0 + step, **overrides)
        for step in range(n_reports)
    ]


def test_cleaning_drops_nulls_and_applies_stricter_altitude_limit(spark):
    rows = [
        report(0, velocity=velocity) for velocity in (-1.0, 0.0, 400.0, 401.0, None)
    ]
    rows += [report(0, alt=alt) for alt in (-501.0, -500.0, 15000.0, 18000.0, None)]
    assert column(clean_reports(frame(spark, rows)), "seq") == [1, 2, 6, 7]


def test_segments_split_on_long_gaps_and_non_null_ground_status_changes(spark):
    observations = [
        (0, False),
        (300, False),
        (601, False),
        (631, True),
        (661, False),
        (691, None),
        (721, True),
    ]
    reports_df = frame(
        spark, [report(second, on_ground=status) for second, status in observations]
    )
    segmented_df = segments.sessionize_tracks(as_tracks(reports_df)).rows()
    assert column(segmented_df, "time_diff") == [0, 300, 301, 30, 30, 30, 30]
    assert column(segmented_df, "segment_id") == [1, 1, 2, 3, 4, 4, 4]
    assert column(segments.segment_lengths(reports_df), "n_reports", "segment_id") == [
        1,
        1,
        5,
    ]


def test_nulls_are_forward_then_backward_filled_within_segments(spark):
    headings = [[None, 10.0, None, 350.0, None], [None, None], [None, 5.0]]
    rows = [
        report(1000 * s + i, true_track=value)
        for s, segment in enumerate(headings)
        for i, value in enumerate(segment)
    ]
    filled_df = segments.segment_reports(frame(spark, rows), min_rows=1)
    assert column(filled_df, "true_track") == [10, 10, 10, 350, 350, None, None, 5, 5]
    assert column(filled_df, "delta_heading") == [0, 0, 0, -20, 0, 0, 0, 0, 0]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (windows.WindowConfig(), {4: 1, 5: 3}),
        (windows.WindowConfig(size=3), {2: 6, 3: 7, 4: 8, 5: 10}),
        (windows.WindowConfig(min_rows=11), {5: 3}),
        (windows.WindowConfig(max_gap=1000, min_rows=1, size=1), {1: 46}),
    ],
)
def test_windows_require_minimum_segment_length(spark, rules, expected):
    rows = [
        row
        for i, length in enumerate([7, 8, 9, 10, 12])
        for row in make_flight(length, 1000 * i)
    ]
    assert (
        dict(
            windows.build_windows(frame(spark, rows), rules)
            .groupBy("segment_id")
            .count()
            .collect()
        )
        == expected
    )


def test_resampling_averages_first_report_per_timestamp_and_keeps_empty_buckets(spark):
    rows = [
        report(second, alt=alt)
        for second, alt in [(5, 10.0), (5, 99.0), (20, 20.0), (95, 60.0)]
    ]
    buckets = records(
        resample.resample_segments(frame(spark, rows), limit=0), "bucket_start"
    )
    assert [row["bucket_start"] for row in buckets] == [at(0), at(30), at(60), at(90)]
    assert [row["alt"] for row in buckets] == [15, None, None, 60]


def test_interpolation_is_linear_over_full_gap_and_fills_at_most_two_steps(spark):
    values = [None, 0.0, None, None, None, 40.0, None, None, None]
    resampled_df = resample.resample_segments(
        frame(spark, [report(30 * i, true_track=v) for i, v in enumerate(values)])
    )
    assert column(resampled_df, "true_track", "bucket_start") == [
        None,
        0,
        10,
        20,
        None,
        40,
        40,
        40,
        None,
    ]


def test_aircraft_track_defaults_to_most_reported_aircraft_unless_specified(spark):
    reports_df = frame(spark, make_flight(5) + make_flight(2, icao24=""))
    assert column(aircraft_track(reports_df), "icao24") == ["abc123"] * 5
    assert column(aircraft_track(reports_df, ""), "interval_s") == [None, 30]


def test_build_windows_raises_on_missing_input(spark, tmp_path):
    (tmp_path / "hollow" / "y=2026").mkdir(parents=True)
    for name in ("missing", "hollow"):
        with pytest.raises(NoInputError, match=name):
            preprocess.build_windows(spark, tmp_path / name, tmp_path / "windows")


def test_rerun_overwrites_windows_and_writes_no_files_for_empty_result(
    spark, tmp_path, caplog
):
    lake_path = write_file(tmp_path / "lake.parquet", make_flight(12))
    output_dir = tmp_path / "windows"
    assert preprocess.build_windows(spark, lake_path, output_dir).count() == 3
    (stored,) = records(
        preprocess.build_windows(spark, lake_path, output_dir, window_size=12)
    )
    assert [step["alt"] for step in stored["steps"]] == [
        1000 + step for step in range(12)
    ]
    assert preprocess.build_windows(
        spark, lake_path, output_dir, window_size=13
    ).isEmpty()
    assert not list(output_dir.iterdir())
    assert "nothing was written" in caplog.text


def test_refresh_matches_full_rebuild_and_preserves_unaffected_aircraft(
    spark, tmp_path
):
    existing_rows = (
        make_flight(6)
        + make_flight(6, 600)
        + [row for icao24 in "pqrstu" for row in make_flight(8, icao24=icao24)]
    )
    late_rows = [report(400, batch_id=9000, seq=0, true_track=None)]
    lake_path = write_file(tmp_path / "lake.parquet", existing_rows)
    output_dir = tmp_path / "windows"
    late_path = write_file(
        tmp_path / "late.parquet", [existing_rows[0], *late_rows, *late_rows]
    )
    config = windows.WindowConfig(min_rows=4, size=4)
    preprocess.build_windows(
        spark, lake_path, output_dir, min_rows=config.min_rows, window_size=config.size
    )
    files_before = set(output_dir.glob("*/*.parquet"))

    rebuilt_df = windows.flatten_windows(
        windows.build_windows(frame(spark, existing_rows + late_rows), config)
    )
    for _ in range(2):
        refreshed_df = preprocess.refresh_windows(
            spark, lake_path, late_path, output_dir
        )
        assert_same_rows(
            windows.flatten_windows(refreshed_df.select(*schemas.WINDOW.names)),
            rebuilt_df,
        )
        assert sum(column(refreshed_df, "new_steps", "window_idx")) == config.size
    assert files_before == set(output_dir.glob("*/*.parquet"))


def test_refresh_writes_only_affected_aircraft_and_is_idempotent(
    spark, data_root, tmp_path
):
    lake_path, late_path = (
        data_root / "sf0.01" / f"{name}.parquet" for name in ("reports", "new_reports")
    )
    preprocess.build_windows(spark, lake_path, tmp_path)
    files_before = set(tmp_path.rglob("*.parquet"))
    preprocess.refresh_windows(spark, lake_path, late_path, tmp_path)
    files_after = set(tmp_path.rglob("*.parquet"))
    new_reports_df = read_reports(spark, late_path).join(
        read_reports(spark, lake_path), list(schemas.REPORT_ID), "left_anti"
    )
    written_aircraft = {
        icao24
        for file in files_after - files_before
        for icao24 in pq.ParquetFile(file).read()["icao24"].to_pylist()
    }
    assert files_before < files_after
    assert written_aircraft == set(column(clean_reports(new_reports_df), "icao24"))
    preprocess.refresh_windows(spark, lake_path, late_path, tmp_path)
    assert set(tmp_path.rglob("*.parquet")) == files_after


def test_later_refreshes_supersede_earlier_ones_before_and_after_compaction(
    spark, tmp_path
):
    lake_path = write_file(
        tmp_path / "lake.parquet",
        [row for name in "pqr" for row in make_flight(10, icao24=name)],
    )
    preprocess.build_windows(spark, lake_path, tmp_path / "windows")
    appended_rows = [report(300, icao24=name, batch_id=9000) for name in "pq"]
    for i, rows in enumerate(
        [appended_rows, [report(135, icao24="p", batch_id=9001, on_ground=True)]]
    ):
        write_file(tmp_path / "late" / f"{i}.parquet", rows)
        preprocess.refresh_windows(
            spark, lake_path, tmp_path / "late", tmp_path / "windows"
        )
    preprocess.compact_windows(spark, tmp_path / "windows", tmp_path / "compact")
    for name in ("windows", "compact"):
        assert column(read_windows(spark, tmp_path / name), "icao24", "icao24") == [
            "q",
            "q",
            "r",
        ]


def test_compaction_writes_plain_parquet_without_reading_reports(spark, tmp_path):
    lake_path = write_file(
        tmp_path / "lake.parquet", make_flight(10) + make_flight(10, 800)
    )
    preprocess.build_windows(spark, lake_path, tmp_path / "windows")
    late_path = write_file(tmp_path / "late.parquet", [report(550)])
    preprocess.refresh_windows(spark, lake_path, late_path, tmp_path / "windows")
    (tmp_path / "lake.parquet").write_bytes(
        b"deliberately corrupted, so that reading it would fail"
    )
    for _ in range(2):
        preprocess.compact_windows(spark, tmp_path / "windows", tmp_path / "compact")
        stored = pq.read_table(tmp_path / "compact").sort_by("window_idx")
        assert (stored["segment_id"].to_pylist(), stored["window_idx"].to_pylist()) == (
            [1] * 12,
            list(range(12)),
        )
