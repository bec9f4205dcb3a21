"""Tests that streaming windows sort each micro-batch twice and are unaffected by skipped late reports."""

from tests.builders import BASE_EPOCH, frame, report
from tests.support import records
from wakeline.operators.slices import Slices
from wakeline.streaming.windows import completed_windows


def test_completed_windows_skips_late_reports_and_fills_headings_in_two_sorts(
    spark, tmp_path, monkeypatch, either_size
):
    original_of, sort_calls = Slices.of, []
    monkeypatch.setattr(
        Slices,
        "of",
        lambda *args, **kwargs: sort_calls.append(args) or original_of(*args, **kwargs),
    )
    headings = [None, None, None, 10.0, *[None] * 55, 20.0]
    rows = [
        report(30 * step, true_track=heading) for step, heading in enumerate(headings)
    ]
    rows += [
        report(
            -5,
            snapshot_time=BASE_EPOCH + 30 * step + 1,
            true_track=99.0,
            on_ground=True,
        )
        for step in range(60)
    ]
    windows = records(
        completed_windows(frame(spark, rows), 0, str(tmp_path), size=3), "window_end"
    )
    filled_headings = [
        [step["true_track"] for step in window["steps"]] for window in windows
    ]
    assert filled_headings == [[None] * 3, *[[10] * 3] * 56, [10, 10, 20]]
    assert len(sort_calls) == 2
