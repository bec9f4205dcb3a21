"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from wakeline.operators import segments, windows
from wakeline.operators.ingest import dedup_reports
from wakeline.operators.joins import KeySet
from wakeline.operators.model_data import split_windows
from wakeline.plans import preprocess, profile
from wakeline.plans.model_data import read_windows
from wakeline.queries import browsing, flight_events, inputs
from wakeline.sources import mixed


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_count_per_aircraft_prunes_scan_to_one_column(spark, awkward_dir, plan):
    assert "ReadSchema: struct<icao24:string>" in plan(
        browsing.records_per_aircraft(spark, awkward_dir)
    )


def test_windows_and_segments_use_one_scan_one_shuffle_and_one_sort(
    spark, awkward_dir, plan, either_size
):
    reports_df = inputs.cleaned(spark, awkward_dir)
    for result_df in (
        windows.build_windows(reports_df),
        segments.segment_reports(reports_df),
    ):
        plan_text = plan(result_df)
        assert [
            parse_operators(plan_text).count(name)
            for name in ("Scan", "Exchange", "Sort")
        ] == [1, 1, 1]
        assert "LessThanOrEqual(velocity,400.0)" in plan_text
        assert "Python" not in plan_text


@pytest.mark.parametrize(
    ("job", "most_scans"), [(profile.profile_lake, 8), (preprocess.build_windows, 4)]
)
def test_job_scan_count_is_bounded_with_sliced_tracks(
    spark, awkward_dir, tmp_path, monkeypatch, as_if_huge, job, most_scans
):
    reports_df = inputs.reports(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        mixed, "read_table", lambda *_: reports_df.filter(count_rows_udf())
    )
    job(spark, inputs.path(awkward_dir, "reports"), tmp_path)
    assert 0 < rows_read.value <= most_scans * reports_df.count()


def test_duplicates_are_dropped_before_shuffle(spark, awkward_dir, plan):
    operators = parse_operators(plan(dedup_reports(inputs.reports(spark, awkward_dir))))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_split_filter_is_pushed_down_to_scan(spark, awkward_dir, plan):
    plan_text = plan(
        split_windows(
            read_windows(spark, inputs.path(awkward_dir, "track_windows"))
        ).train
    )
    assert "LessThan(window_id," in plan_text
    assert "Exchange" not in parse_operators(plan_text)


def test_close_approaches_uses_equi_join(spark, awkward_dir, plan):
    operators = parse_operators(
        plan(flight_events.close_approaches(spark, awkward_dir))
    )
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_hot_keys_bypass_shuffle_when_key_set_is_too_large_to_broadcast(
    spark, awkward_dir, plan, as_if_huge
):
    reports_df = inputs.reports(spark, awkward_dir)
    plan_text = plan(KeySet(reports_df, "icao24").keep(reports_df))
    assert "Union" in parse_operators(plan_text)
    assert "00beac" in plan_text
