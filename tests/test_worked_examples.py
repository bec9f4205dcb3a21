"""Boundary cases for each query, with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.builders import BASE_EPOCH, at, report, make_window, write_tables
from tests.support import records
from wakeline.queries.catalog import QUERIES

METRES_PER_DEGREE = 6_371_000 * math.pi / 180
# Offset in seconds from BASE_EPOCH to 00:00 UTC on 1 April.
MIDNIGHT = 1200


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given rows and collects the selected columns as sorted tuples."""

    def run_query(name, columns, reports=(), **tables):
        result = QUERIES[name](
            spark, write_tables(tmp_path, reports=reports, **tables)
        ).select(columns.split())
        return [tuple(row.values()) for row in records(result, *columns.split())]

    return run_query


def make_flight(length, start=0, step=30, **overrides):
    return [report(start + step * i, **overrides) for i in range(length)]


def test_circling_requires_full_turn_within_ten_reports_without_long_gap(run):
    def make_turn(icao24, degrees, length=10, step=30):
        return [
            report(step * n, icao24=icao24, true_track=n * degrees % 360)
            for n in range(length)
        ]

    rows = make_turn("exact", 40.0, step=300) + make_turn("left", -45.0, 12)
    rows += make_turn("short", 39.9) + make_turn("slow", 40.0, step=301)
    assert run("circling_episodes", "icao24 n_reports total_turn", rows) == [
        ("exact", 10, 360),
        ("left", 12, -495),
    ]


def test_extreme_episodes_end_at_normal_report_or_gap_over_300_seconds(run):
    rates = [(0, 101.0), (300, -150.0), (601, 101.0), (630, 100.0)]
    rows = [report(second, vertical_rate=rate) for second, rate in rates] + [
        report(660, acceleration=-10.5)
    ]
    expected = [(at(0), 2, 150, True), (at(601), 1, 101, False), (at(660), 1, 0, False)]
    assert (
        run("extreme_episodes", "start_ts n_reports peak_vertical_rate reverses", rows)
        == expected
    )


def test_callsign_history_ignores_unknown_and_starts_new_span_on_each_change(run):
    rows = [
        report(second, callsign=name)
        for second, name in enumerate(["A1", "Unknown", "", "A1", "a1", "A1"])
    ]
    expected = [(1, "A1", 2, at(4)), (2, "a1", 1, at(5)), (3, "A1", 1, None)]
    assert (
        run("callsign_history", "span_idx callsign n_reports next_ts", rows) == expected
    )


def test_position_jumps_flags_one_degree_at_equator_in_277_seconds_but_not_278(run):
    positions = [(0, 178.5), (278, 179.5), (300, 200.0), (556, -179.5), (833, -178.5)]
    rows = [report(second, lat=0.0, lon=lon) for second, lon in positions]
    expected = [(-179.5, 277, pytest.approx(METRES_PER_DEGREE))]
    assert run("position_jumps", "prev_lon interval_s distance_m", rows) == expected


def test_outliers_are_computed_per_category_and_null_category_defaults_to_0(run):
    values = [(None, 0.0), (0, 100.0), (0, 300.0), (0, None), (3, 399.0), (3, 399.0)]
    rows = [
        report(0, category=category, velocity=velocity) for category, velocity in values
    ]
    actual = run(
        "category_outliers", "category feature_value low_limit high_limit", rows
    )
    assert actual == [pytest.approx((0, value, 0.2, 299.6)) for value in (0, 300)]


def test_box_stats_uses_value_on_fence_as_whisker(run):
    rows = [
        report(0, velocity=velocity)
        for velocity in (-5.1, 10.0, 12.0, 20.0, 35.0, None)
    ]
    actual = run(
        "box_stats", "feature n q25 q50 q75 whisker_low whisker_high n_low n_high", rows
    )
    assert ("velocity", 5, 10, 12, 20, 10, 35, 1, 0) in actual


def test_discover_airfields_merges_diagonal_busy_cells_across_date_line(run):
    visits = [
        ("p", 179.99, 0.0),
        ("q", 179.99, 0.01),
        ("q", -180.0, -0.01),
        ("r", -180.0, -0.01),
    ]
    visits += [("alone", 179.99, 0.02)] * 2 + [("off the grid", 180.0, 0.0)]
    rows = [
        report(0, icao24=name, lon=lon, lat=lat, alt=100 * lat, on_ground=True)
        for name, lon, lat in visits
    ]
    actual = run(
        "discover_airfields",
        "lon_cell lat_cell n_cells n_reports n_aircraft mean_alt",
        rows,
    )
    assert actual == [(-11520, -1, 2, 4, 3, -0.25)]


def test_feed_health_deduplicates_responses_and_measures_waits_across_hours(run):
    good = '{"time": 1, "states": [{}, {}]}'
    bodies = [
        (0, good),
        (10, good[:-1]),
        (20, '{"time": 1}'),
        (MIDNIGHT, '{"Time": 1}'),
        (MIDNIGHT + 0.5, good),
    ]
    rows = [
        {"response_id": n, "received_at": at(second), "body": body}
        for n, (second, body) in enumerate(bodies)
    ]
    columns = "hour_start n_failed n_empty n_good n_vectors longest_wait_s"
    actual = run("feed_health_by_hour", columns, feed_responses=rows * 2)
    assert actual == [
        (at(MIDNIGHT - 3600), 1, 1, 1, 2, None),
        (at(MIDNIGHT), 1, 0, 1, 2, 1200.5),
    ]


def test_delays_are_grouped_by_arrival_hour_and_can_be_negative(run):
    rows = [
        report(MIDNIGHT - delay, snapshot_time=BASE_EPOCH + MIDNIGHT)
        for delay in (-10, 0, 100)
    ]
    actual = run(
        "message_delay_by_hour",
        "n_reports other_hour min_delay mean_delay median_delay p99_delay",
        rows,
    )
    assert actual == [pytest.approx((3, 1, -10, 30, 0, 98))]


def test_report_is_late_only_if_strictly_newer_report_arrived_first(run):
    rows = [
        report(sent, snapshot_time=BASE_EPOCH + arrived)
        for sent, arrived in [(100, 0), (100, 1), (40, 2), (99, 200)]
    ]
    assert run("late_reports", "seq behind_s delay_s", rows) == [
        (2, 60, -38),
        (3, 1, 101),
    ]


def test_duplicate_version_count_ignores_callsign_and_sign_of_zero(run):
    rows = [
        report(0, alt=0.0),
        report(0, alt=-0.0, callsign="X"),
        report(0, alt=None, batch_id=7),
    ]
    rows += [report(0, icao24="ABC123")]
    assert run("duplicate_reports", "icao24 n_copies n_files n_versions", rows) == [
        ("abc123", 3, 2, 2)
    ]


def test_segment_summaries_skip_short_segments_and_invalid_coordinates(run):
    steps = zip(
        (0, 1, 2, 200, 4, 5, 6, 7),
        (100, 300, 250, 250, 250, 250, 250, 400),
        strict=True,
    )
    rows = [
        report(481 + 300 * n, lat=0.0, lon=float(lon), alt=float(alt))
        for n, (lon, alt) in enumerate(steps)
    ]
    actual = run(
        "segment_summaries",
        "segment_id n_reports duration_s path_m climb_m descent_m",
        make_flight(7) + rows,
    )
    assert actual == [pytest.approx((2, 8, 2100, 5 * METRES_PER_DEGREE, 350, 50))]


def test_preprocess_yield_counts_each_report_under_exactly_one_outcome(run):
    rows = (
        make_flight(11, MIDNIGHT - 30)
        + make_flight(7, icao24="short")
        + make_flight(9, icao24="windowless")
    )
    rows += [
        report(0, velocity=400.1, alt=None),
        report(0, velocity=400.0, alt=15_000.1),
    ]
    columns = "report_date bad_velocity bad_altitude in_short_segments in_windowless_segments in_windows n_windows"
    expected = [
        (date(2026, 3, 31), 1, 1, 7, 9, 1, 1),
        (date(2026, 4, 1), 0, 0, 0, 0, 10, 1),
    ]
    assert run("preprocess_yield_by_day", columns, rows) == expected


def test_segmentation_sweep_merges_segments_when_gap_is_at_most_max_gap(run):
    rows = make_flight(15, step=60) + make_flight(15, 840 + 300)
    split = [(10, 2, 2, 12), (30, 2, 0, 0)]
    merged = [(10, 1, 1, 21), (30, 1, 1, 1)]
    expected = [
        (gap, *row)
        for gap in (60, 120, 300, 600)
        for row in (split if gap < 300 else merged)
    ]
    assert (
        run(
            "segmentation_sweep",
            "max_gap window_size n_segments usable_segments n_windows",
            rows,
        )
        == expected
    )


def test_resampled_windows_fill_at_most_two_steps_per_gap(run):
    rows = [
        report(30 * step + 29, alt=float(step))
        for step in range(30)
        if not 10 <= step < 15
    ]
    expected = [(0, at(0), 3, pytest.approx((sum(range(30)) - 12 - 13 - 14) / 27))]
    assert (
        run("resampled_windows", "window_idx window_start empty_steps mean_alt", rows)
        == expected
    )


def test_scaler_drift_skips_missing_values_and_does_not_clip_z_score_of_5(run):
    steps = [{"alt": alt} for alt in [110.0, 86.0, None] + [math.nan] * 7]
    scaler = [
        {"feature": name, "feature_idx": 0, "mean": 100.0, "scale": 2.0}
        for name in ("alt", "Alt")
    ]
    tables = {"track_windows": [make_window(1, steps)], "saved_scaler": scaler}
    assert run(
        "scaler_drift_by_day", "feature n z_mean z_std clipped_share", **tables
    ) == [("alt", 2, -1, 6, 0.5)]


def test_lake_inventory_counts_distinct_files_and_aircraft_per_partition_and_overall(
    run,
):
    rows = [
        report(0, snapshot_time=BASE_EPOCH + second)
        for second in (MIDNIGHT - 1, MIDNIGHT)
    ] + [report(5, icao24="ABC123")]
    expected = [
        ("all", 2, 3, 2),
        ("y=2026/m=03/d=31/h=23", 2, 2, 2),
        ("y=2026/m=04/d=01/h=00", 1, 1, 1),
    ]
    assert (
        run("lake_inventory", "folder n_files n_reports n_aircraft", rows) == expected
    )
