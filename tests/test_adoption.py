"""A collector that adopts an existing lake resumes as if it had written that lake itself. All polls are synthetic."""

import json

import pytest

from tests.builders import BASE_EPOCH, report, make_snapshot, vector, write_file
from tests.support import assert_same_rows, column, records, run_sql
from tests.test_streaming import fail_once, make_replay
from wakeline import cli, schemas
from wakeline.queries import live, live_sql
from wakeline.session import session_settings
from wakeline.sources.lake import read_reports
from wakeline.sources.tables import NoInputError
from wakeline.streaming import collector
from wakeline.streaming.tables import HourlyTable

pytestmark = pytest.mark.usefixtures("few_state_stores")


@pytest.fixture
def collect(spark, tmp_path):
    """Return a function that adds a file of polls to the feed and runs the collector from the named checkpoint."""

    def run(checkpoint, *polls):
        write_file(
            tmp_path / "feed" / f"{len(list(tmp_path.glob('feed/*')))}.parquet",
            polls,
            schemas.SNAPSHOT,
        )
        collector.start_collector(
            spark, tmp_path / "feed", tmp_path / "lake", tmp_path / checkpoint
        ).awaitTermination()

    return run


def make_climbing_vector(second):
    return vector(second, baro_altitude=second / 2)


def test_new_checkpoints_and_crash_do_not_affect_lake_contents(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(live, "replay", make_replay(3, stops=1))
    fail_once(monkeypatch, HourlyTable, "write", 1)
    assert_same_rows(
        live.continue_lake(spark, awkward_dir),
        run_sql(live_sql.CONTINUE_LAKE, awkward_dir),
    )


def test_rates_dedup_state_and_total_carry_over_to_more_state_partitions(
    spark, tmp_path, collect
):
    stale = vector(8000, icao24="stale")
    collect(
        "old",
        make_snapshot(0, [make_climbing_vector(0)]),
        make_snapshot(9000, [stale]),
        make_snapshot(9060, [make_climbing_vector(9025), stale]),
    )
    collector.adopt_lake(spark, tmp_path / "lake", tmp_path / "new")
    assert collector.totals(spark, tmp_path / "new").total_saved == 3

    late_snapshot = make_snapshot(
        9030, [make_climbing_vector(9025), vector(9030, icao24="missed")]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        collect("new", late_snapshot, make_snapshot(9599, [stale]))
    collect("new", make_snapshot(9600, [stale, make_climbing_vector(9600)]))
    stored = sorted(
        records(read_reports(spark, tmp_path / "lake")),
        key=lambda row: (row["batch_id"], row["seq"]),
    )
    assert [
        (row["batch_id"], row["icao24"], row["vertical_rate"]) for row in stored[3:]
    ] == [
        (9060, "abc123", 0),
        (9600, "stale", 0),
        (9600, "abc123", 0.5),
    ]
    assert [row["icao24"] for row in stored[:3]] == ["abc123", "stale", "missed"]
    assert collector.totals(spark, tmp_path / "new") == (6, 0, BASE_EPOCH + 9600)
    assert [
        len(list(tmp_path.glob(f"{name}/state/0/[0-9]"))) for name in ("old", "new")
    ] == [2, 3]
    with pytest.raises(ValueError, match="choose a new folder"):
        collector.adopt_lake(spark, tmp_path / "lake", tmp_path / "old")


def test_collect_responses_appends_to_lake_written_by_batch_job(spark, tmp_path):
    responses_dir, lake, checkpoint = (
        tmp_path / name for name in ("responses", "lake", "checkpoint")
    )
    write_file(
        lake / "y=2026/m=03/d=31/h=23/loaded.parquet",
        [report(0, alt=0.0)],
        schemas.REPORT,
    )
    bodies = [
        json.dumps(
            {
                "time": BASE_EPOCH + second,
                "states": [make_climbing_vector(0), make_climbing_vector(second)],
            }
        )
        for second in (0, 30)
    ]
    responses_dir.mkdir()
    for response_id, body in enumerate([*bodies, bodies[1][:-9]]):
        (responses_dir / f"{response_id}.json").write_text(body)
    assert cli.main(["adopt-lake", str(lake), str(checkpoint)], spark) == 0
    assert (
        cli.main(
            ["collect-responses", str(responses_dir), str(lake), str(checkpoint)], spark
        )
        == 0
    )
    assert column(read_reports(spark, lake), "vertical_rate", "ts") == [0, 0.5]
    assert column(collector.skipped_files(spark, lake), "response_id", "path") == [2]


def test_incomplete_adoption_blocks_collector_until_retried(
    spark, tmp_path, collect, monkeypatch
):
    write_file(
        tmp_path / "lake/y=2026/m=03/d=31/h=23/loaded.parquet",
        [report(0)],
        schemas.REPORT,
    )
    fail_once(monkeypatch, collector, "store", 2)
    with pytest.raises(RuntimeError, match="on purpose"):
        collector.adopt_lake(spark, tmp_path / "lake", tmp_path / "new")
    with pytest.raises(NoInputError, match="half way"):
        collect("new")
    collector.adopt_lake(spark, tmp_path / "lake", tmp_path / "new")
    collect("new", make_snapshot(30, [vector(0)]))
    assert collector.totals(spark, tmp_path / "new").total_saved == 1


def test_adopting_empty_lake_raises(spark, tmp_path):
    write_file(tmp_path / "lake/rowless.parquet", [], schemas.REPORT)
    with pytest.raises(NoInputError, match="no report"):
        collector.adopt_lake(spark, tmp_path / "lake", tmp_path / "new")
