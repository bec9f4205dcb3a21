"""Test that streaming jobs match batch results under any micro-batching or replay and do only incremental work."""

import functools
import itertools
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import BASE_EPOCH, at, report, make_snapshot, vector, write_file
from tests.support import assert_same_rows, column, records, run_sql
from wakeline import schemas
from wakeline.models.detector import Detector
from wakeline.models.reconstruction import fit_components
from wakeline.operators.scaling import FeatureScale, Scaler
from wakeline.plans import learning, preprocess
from wakeline.queries import live, live_sql
from wakeline.queries.catalog import QUERIES
from wakeline.sources import partitions
from wakeline.sources.lake import read_reports
from wakeline.streaming import (
    aircraft_state,
    alerts,
    collector,
    duplicates,
    health,
    runner,
    scoring,
    segments,
    totals,
    traffic,
    windows,
)
from wakeline.streaming.replay import as_parquet, replay
from wakeline.streaming.tables import BatchTable, HourlyTable, compact_history

pytestmark = pytest.mark.usefixtures("few_state_stores")

CORRUPT_BYTES = b"deliberately corrupted, so that reading it would fail"
# continue_lake never resumes from a checkpoint, so test_adoption covers its micro-batching and crash recovery.
RESUMABLE_QUERIES = [
    name for name in dir(live) if name in QUERIES and name != "continue_lake"
]
QUERIES_WITH_SQL = [
    name for name in RESUMABLE_QUERIES if hasattr(live_sql, name.upper())
]


def fail_once(monkeypatch, target, name, fail_on_call):
    """Simulate a crash by patching a function to raise instead of running on the given call (1-based)."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == fail_on_call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def make_replay(n_deliveries, stops=0):
    """Build a replay function that delivers data out of order and restarts the job after a failure.

    Each delivery is shuffled across files whose modification times are in reverse filename order.
    """

    def run(history, feed, start, write_files=as_parquet):
        failures = []

        def write_out_of_order(df, folder):
            write_files(df.repartition(5), folder)
            for i, file in enumerate(sorted(Path(folder).iterdir())):
                os.utime(file, (BASE_EPOCH - i, BASE_EPOCH - i))

        def start_with_retry():
            try:
                (query := start()).awaitTermination()
            except StreamingQueryException as error:
                failures.append("stopped on purpose" in str(error))
                query = start()
            return query

        replay(history, feed, start_with_retry, n_deliveries, write_out_of_order)
        assert failures == [True] * stops

    return run


def run_queries_concurrently(spark, data_dir, names):
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(
            zip(
                names,
                pool.map(lambda name: QUERIES[name](spark, data_dir).toArrow(), names),
                strict=True,
            )
        )


@pytest.fixture(scope="module")
def expected(spark, awkward_dir):
    """Compute each streaming query's expected result from its SQL, or from a single micro-batch if it has none."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(live, "replay", make_replay(1))
        results = {
            "stream_anomaly_scores": live.stream_anomaly_scores(
                spark, awkward_dir
            ).toArrow()
        }
    results |= {
        name: run_sql(getattr(live_sql, name.upper()), awkward_dir)
        for name in QUERIES_WITH_SQL
    }
    assert len(results) == 10
    return results


def test_results_are_independent_of_micro_batch_size(
    spark, awkward_dir, monkeypatch, expected
):
    """The SQL comparison and crash recovery tests cover two other micro-batch sizes."""
    monkeypatch.setattr(live, "replay", make_replay(6))
    for name, result in run_queries_concurrently(spark, awkward_dir, expected).items():
        assert_same_rows(result, expected[name])


def test_output_is_exactly_once_with_crash_after_micro_batch_writes(
    spark, awkward_dir, monkeypatch, expected
):
    failed_batches = set()

    def start_steps(stream, checkpoint, interval, step, **options):
        def write_then_fail(batch_df, batch_id):
            step(batch_df, batch_id)
            if batch_id < 2 and (checkpoint, batch_id) not in failed_batches:
                failed_batches.add((checkpoint, batch_id))
                raise RuntimeError("stopped on purpose")

        return runner.start_steps(
            stream, checkpoint, interval, write_then_fail, **options
        )

    for job in (
        aircraft_state,
        alerts,
        collector,
        health,
        scoring,
        segments,
        totals,
        traffic,
        windows,
    ):
        monkeypatch.setattr(job, "start_steps", start_steps)
    monkeypatch.setattr(live, "replay", make_replay(3, stops=2))
    for name, result in run_queries_concurrently(spark, awkward_dir, expected).items():
        assert_same_rows(result, expected[name])


@pytest.mark.parametrize(
    ("name", "owner", "write", "call"),
    [
        ("collect_reports_stream", collector, "append_reports", 1),
        ("collect_response_files", HourlyTable, "write", 1),
        ("stream_aircraft_state", partitions, "_publish", 3),
        ("stream_hourly_traffic", partitions, "_publish", 2),
        ("stream_segments", HourlyTable, "write", 2),
        ("stream_windows", BatchTable, "write", 4),
    ],
)
def test_output_is_exactly_once_with_crash_between_micro_batch_writes(
    spark, awkward_dir, monkeypatch, expected, name, owner, write, call
):
    monkeypatch.setattr(live, "replay", make_replay(3, stops=1))
    fail_once(monkeypatch, owner, write, call)
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected[name])


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds an input file and runs a job from its checkpoint until it catches up."""

    def run(start, rows, schema=schemas.REPORT):
        write_file(
            tmp_path / "feed" / f"{len(list(tmp_path.glob('feed/*')))}.parquet",
            rows,
            schema,
        )
        (
            query := start(
                spark, tmp_path / "feed", tmp_path / "output", tmp_path / "checkpoint"
            )
        ).awaitTermination()
        return query.lastProgress

    return run


def test_collector_total_is_correct_after_empty_and_redelivered_polls(
    spark, tmp_path, deliver
):
    ingest = functools.partial(
        deliver, collector.start_collector, schema=schemas.SNAPSHOT
    )
    polls = [
        make_snapshot(second, [vector(second, baro_altitude=2.0 * second)])
        for second in (0, 2000, 2030)
    ]
    ingest(polls[:2])
    ingest([make_snapshot(2010, None), make_snapshot(2020, [])])
    ingest([polls[0], polls[2]])
    assert column(read_reports(spark, tmp_path / "output"), "vertical_rate", "ts") == [
        0,
        2,
        2,
    ]
    assert collector.totals(spark, tmp_path / "checkpoint").total_saved == 3
    assert {
        file.parent.name
        for file in tmp_path.glob("output/y=*/m=*/d=*/h=*/*.snappy.parquet")
    } == {"h=23", "h=00"}


def test_late_poll_adds_only_new_messages(spark, tmp_path, deliver):
    ingest = functools.partial(
        deliver, collector.start_collector, schema=schemas.SNAPSHOT
    )
    ingest([make_snapshot(60, [vector(25)])])
    ingest([make_snapshot(30, [vector(25), vector(28, icao24="other")])])
    stored = records(read_reports(spark, tmp_path / "output"), "ts")
    assert [(row["icao24"], row["batch_id"]) for row in stored] == [
        ("abc123", 60),
        ("other", 30),
    ]
    assert collector.totals(spark, tmp_path / "checkpoint") == (2, 1, BASE_EPOCH + 60)


def test_poll_far_behind_watermark_is_still_stored(spark, tmp_path, deliver):
    ingest = functools.partial(
        deliver, collector.start_collector, schema=schemas.SNAPSHOT
    )
    ingest([make_snapshot(90_000, [vector(90_000)])])
    ingest([make_snapshot(90_030, [vector(90_030)])])
    ingest([make_snapshot(0, [vector(0, icao24="other")])])
    assert column(read_reports(spark, tmp_path / "output"), "batch_id", "ts") == [
        0,
        90_000,
        90_030,
    ]


def test_stale_message_is_emitted_every_600_seconds_using_only_state_store(
    spark, tmp_path, deliver
):
    stored = []
    for seconds in ([0, 300], [599, 600], [1199, 1300, 1899]):
        deliver(
            collector.start_collector,
            [make_snapshot(second, [vector(-5)] * 2) for second in seconds],
            schemas.SNAPSHOT,
        )
        (file,) = (
            file
            for file in tmp_path.glob("output/y=*/**/*.parquet")
            if file.read_bytes() != CORRUPT_BYTES
        )
        stored += pq.ParquetFile(file).read().to_pylist()
        file.write_bytes(CORRUPT_BYTES)
    assert [(row["batch_id"], row["seq"]) for row in stored] == [
        (0, 0),
        (600, 0),
        (1300, 0),
    ]


def test_message_state_times_out_and_expired_aircraft_are_not_read(
    spark, tmp_path, deliver
):
    ingest = functools.partial(
        deliver, collector.start_collector, schema=schemas.SNAPSHOT
    )

    def count_state_rows(progress):
        return progress.stateOperators[0].numRowsTotal

    assert (
        count_state_rows(
            ingest([make_snapshot(0, [vector(0, icao24=str(i)) for i in range(50)])])
        )
        == 50
    )
    (last_reports_file,) = tmp_path.glob("checkpoint/last_reports/**/*.parquet")
    last_reports_file.write_bytes(CORRUPT_BYTES)
    ingest([make_snapshot(9000, [vector(9000, icao24="7")])])
    assert (
        count_state_rows(
            ingest(
                [make_snapshot(9030, [vector(9030, icao24="7", baro_altitude=1060.0)])]
            )
        )
        == 1
    )
    assert column(
        read_reports(spark, tmp_path / "output").filter("icao24 = '7'"),
        "vertical_rate",
        "ts",
    ) == [0, 0, 2]


def test_early_and_late_predecessors_expire_by_event_time(spark, tmp_path, deliver):
    def ingest_poll(second, **event_times):
        states = [
            vector(time, icao24=name, baro_altitude=time / 2 + 5000)
            for name, time in event_times.items()
        ]
        deliver(
            collector.start_collector, [make_snapshot(second, states)], schemas.SNAPSHOT
        )

    ingest_poll(0, early=9000, hidden=9000, on_time=6400, expired=6399)
    ingest_poll(30, hidden=-9000)
    ingest_poll(10_000, early=10_000, hidden=10_000, on_time=10_000, expired=10_000)
    latest = records(
        read_reports(spark, tmp_path / "output").filter("batch_id = 10000")
    )
    assert {row["icao24"]: row["vertical_rate"] for row in latest} == dict(
        early=0.5, hidden=0, on_time=0.5, expired=0
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path, deliver):
    hot_key_vectors = [
        vector(i % 3, icao24="00beac", velocity=i / 100) for i in range(3000)
    ]
    deliver(
        collector.start_collector,
        [make_snapshot(5, hot_key_vectors, poll_id) for poll_id in (2, 1)],
        schemas.SNAPSHOT,
    )
    stored = records(read_reports(spark, tmp_path / "output"), "ts")
    assert [(row["batch_id"], row["seq"]) for row in stored] == [(1, 0), (1, 1), (1, 2)]
    occurrences = {
        "icao24": ["00beac"] * 4,
        "second": [1, 1, 1, 2],
        "snapshot_time": [5] * 4,
    }
    batch = pa.record_batch(
        occurrences | {"batch_id": [2, 1, 1, 2], "seq": [0, 9, 3, 1]}
    )
    assert sorted(
        next(duplicates._keep_first_occurrences([batch]))["seq"].to_pylist()
    ) == [1, 3]


def test_running_total_resumes_from_stored_log_after_empty_file(
    spark, tmp_path, deliver
):
    for rows in ([report(0), report(0), report(30)], [], [report(60)]):
        deliver(totals.start_ingest_totals, rows)
    assert column(
        totals.read_ingest_totals(spark, tmp_path / "output"), "total_saved", "batch_id"
    ) == [2, 3, 4]
    assert not list(tmp_path.rglob("*.json"))


def test_late_response_shortens_outage_and_rewrites_only_its_day_partition(
    spark, tmp_path, deliver
):
    def ingest_responses(bodies):
        rows = [
            {"response_id": second, "received_at": at(second), "body": body}
            for second, body in bodies.items()
        ]
        deliver(health.start_feed_health, rows, schemas.FEED_RESPONSE)
        return set(tmp_path.glob("output/day=*/*.parquet"))

    def read_durations(**options):
        return column(
            health.read_outages(spark, tmp_path / "output", **options),
            "wait_s",
            "began",
        )

    # Synthetic responses; one is deliberately truncated.
    valid = '{"time": 1, "states": [{}, {}]}'
    before = ingest_responses(
        {
            0: valid,
            60: valid,
            100: valid[:-1],
            110: '{"time": 1}',
            181: valid,
            90_181: valid,
        }
    )
    assert read_durations() == [121, 90_000]
    after = ingest_responses({0: valid, 119: valid})
    assert (
        read_durations(),
        read_durations(longer_than_s=62),
        len(after - before),
    ) == ([62, 90_000], [90_000], 1)
    first_hour, _ = records(
        health.read_feed_health(spark, tmp_path / "output"), "hour_start"
    )
    assert list(first_hour.values())[1:] == [6, 1, 1, 4, 8, 1, 62]
    with pytest.raises(ValueError, match="by minute"):
        read_durations(longer_than_s=59)


def test_late_reports_merge_and_split_segments_until_finalized(
    spark, tmp_path, deliver
):
    def read_segment_lengths():
        segments_df = segments.read_segments(
            spark, tmp_path / "output", tmp_path / "checkpoint"
        )
        return column(segments_df, "n_reports", "segment_id")

    deliver(segments.start_segments, [report(0), report(30), report(600)])
    assert read_segment_lengths() == [2, 1]
    gap_report = report(300, snapshot_time=BASE_EPOCH + 700)
    ground_report = report(10, snapshot_time=BASE_EPOCH + 3610, on_ground=True)
    deliver(segments.start_segments, [gap_report, ground_report])
    assert read_segment_lengths() == [1, 1, 3]
    deliver(
        segments.start_segments,
        [report(20, snapshot_time=BASE_EPOCH + 3621), report(9000)],
    )
    assert read_segment_lengths() == [1, 1, 3, 1]
    assert spark.read.parquet(str(tmp_path / "output" / segments.FINISHED)).count() == 3
    assert column(
        spark.read.parquet(str(tmp_path / "output" / segments.TOO_LATE)), "ts"
    ) == [at(20)]


def test_alert_opens_immediately_and_extends_only_within_quiet_period(
    spark, tmp_path, deliver
):
    def read_alert_intervals():
        rows = records(
            alerts.read_extreme_alerts(
                spark, tmp_path / "output", tmp_path / "checkpoint"
            ),
            "opened_at",
        )
        return [
            (row["opened_at"] - BASE_EPOCH, row["last_at"] - BASE_EPOCH) for row in rows
        ]

    deliver(alerts.start_extreme_alerts, [report(0, acceleration=11.0)])
    assert read_alert_intervals() == [(0, 0)]
    deliver(
        alerts.start_extreme_alerts,
        [report(second, vertical_rate=-101.0) for second in (300, 601)],
    )
    assert read_alert_intervals() == [(0, 300), (601, 601)]


def test_streaming_windows_keep_reports_in_order(spark, tmp_path, deliver):
    track = [report(30 * step, alt=float(step**2)) for step in range(12)]
    deliver(windows.start_windows, track[:11])
    deliver(
        windows.start_windows, [report(15, snapshot_time=BASE_EPOCH + 310), track[11]]
    )
    *earlier, last = records(
        windows.read_streaming_windows(spark, tmp_path / "output"), "window_end"
    )
    assert len(earlier) == 2
    assert [step["ts"] for step in last["steps"]] == [row["ts"] for row in track[2:]]
    assert [step["delta_alt"] for step in last["steps"]] == list(range(3, 23, 2))


def test_state_table_is_plain_parquet_and_rewrites_only_affected_buckets(
    tmp_path, deliver
):
    def upsert(second, addresses):
        poll = make_snapshot(
            second, [vector(second, icao24=address) for address in addresses]
        )
        deliver(aircraft_state.start_aircraft_state, [poll], schemas.SNAPSHOT)
        return set(tmp_path.glob("output/bucket=*/*.parquet"))

    before = upsert(0, map(str, range(500)))
    after = upsert(1500, ["7"])
    assert (len(before), len(after), len(after - before)) == (
        aircraft_state.N_BUCKETS,
        aircraft_state.N_BUCKETS,
        1,
    )
    stored = pq.read_table(tmp_path / "output").sort_by("ts")["icao24"].to_pylist()
    assert (len(stored), len(set(stored)), stored[-1]) == (500, 500, "7")


def test_redelivered_poll_leaves_state_unchanged_and_counts_as_duplicate(
    spark, tmp_path, deliver
):
    upsert = functools.partial(
        deliver, aircraft_state.start_aircraft_state, schema=schemas.SNAPSHOT
    )
    duplicate = make_snapshot(300, [vector(0, baro_altitude=200.0)])
    upsert(
        [
            make_snapshot(0, [vector(0, baro_altitude=100.0)]),
            duplicate,
            make_snapshot(2000, [vector(2000, icao24="other")]),
        ]
    )
    progress = upsert([duplicate])
    assert column(
        aircraft_state.read_aircraft_state(spark, tmp_path / "output"), "alt", "icao24"
    ) == [100, 1000]
    assert progress.stateOperators[-1].customMetrics["numDroppedDuplicateRows"] == 1


@pytest.mark.parametrize(
    "start",
    [
        collector.start_collector,
        segments.start_segments,
        windows.start_windows,
        traffic.start_hourly_traffic,
    ],
)
def test_single_aircraft_micro_batch_does_not_rewrite_other_aircraft(
    tmp_path, deliver, start
):
    def ingest(second, addresses):
        if start is collector.start_collector:
            deliver(
                start,
                [make_snapshot(second, [vector(second, icao24=a) for a in addresses])],
                schemas.SNAPSHOT,
            )
        else:
            deliver(start, [report(second, icao24=address) for address in addresses])
        return {
            file
            for name in ("output", "checkpoint")
            for file in (tmp_path / name).rglob("*.parquet")
        }

    existing_files = ingest(0, map(str, range(500)))
    new_files = ingest(1500, ["7"]) - existing_files
    aircraft_files = [
        file
        for file in new_files
        if {"icao24", "aircraft"} & set(pq.read_schema(file).names)
    ]
    assert 0 < sum(pq.read_metadata(file).num_rows for file in aircraft_files) <= 2


def test_poll_redelivered_days_later_is_deduplicated(spark, tmp_path, deliver):
    ingest = functools.partial(
        deliver, collector.start_collector, schema=schemas.SNAPSHOT
    )
    polls = [make_snapshot(day * 86_400, [vector(day * 86_400)]) for day in (0, 3, 7)]
    ingest(polls[:2])
    (unrelated_file,) = tmp_path.glob("output/y=2026/m=04/d=03/*/*.parquet")
    unrelated_file.write_bytes(CORRUPT_BYTES)
    ingest([polls[0], polls[2]])
    assert collector.totals(spark, tmp_path / "checkpoint").total_saved == 3


def test_window_state_is_retained_for_long_inactive_aircraft(spark, tmp_path, deliver):
    start = functools.partial(windows.start_windows, window_size=2)
    deliver(start, [report(0, icao24="silent"), report(90_000)])
    deliver(start, [report(30, icao24="silent", snapshot_time=BASE_EPOCH + 100_000)])
    assert column(
        windows.read_streaming_windows(spark, tmp_path / "output"), "icao24", "icao24"
    ) == ["silent"]


def test_job_resumes_from_compacted_history_and_rejects_stale_history(
    spark, tmp_path, deliver
):
    start = functools.partial(windows.start_windows, window_size=2)
    deliver(start, [report(0), report(0, icao24="silent")])
    deliver(start, [report(30), report(60)])
    compact_history(spark, tmp_path / "checkpoint", tmp_path / "compact")
    assert pq.read_table(tmp_path / "compact" / "tails").sort_by("ts")[
        "ts"
    ].to_pylist() == [at(0), at(30), at(60)]
    deliver(
        functools.partial(start, history=tmp_path / "compact"),
        [report(90), report(91, icao24="silent")],
    )
    window_starts = column(
        windows.read_streaming_windows(spark, tmp_path / "output"),
        "window_start",
        "window_end",
    )
    assert window_starts == [at(0), at(30), at(60), at(0)]
    with pytest.raises(StreamingQueryException, match="lacks micro-batch 2"):
        deliver(start, [report(120)])


def test_hourly_traffic_counts_late_reports_and_distinct_aircraft(
    spark, tmp_path, deliver
):
    deliver(traffic.start_hourly_traffic, [report(0), report(90_000)])
    deliver(
        traffic.start_hourly_traffic,
        [report(30, alt=2000.0), report(30, icao24="late", alt=None)],
    )
    cells = records(
        traffic.read_hourly_traffic(spark, tmp_path / "output"), "hour_start"
    )
    assert [
        (cell["n_reports"], cell["n_aircraft"], cell["mean_alt"]) for cell in cells
    ] == [(3, 2, 1500), (1, 1, 1000)]


def test_streaming_scores_match_batch_for_windows_with_missing_headings(
    spark, tmp_path, deliver
):
    level_flight = spark.range(1).select(
        F.array_repeat(F.array_repeat(F.lit(0.0), 10), 10).alias("x")
    )
    scaler = Scaler(
        dict.fromkeys(
            ("true_track", "delta_heading", "category"),
            FeatureScale(1, mean=1.0, scale=50.0),
        )
    )
    Detector(scaler, fit_components(level_flight, 100, count=0)).save(
        spark, tmp_path / "model"
    )

    def start(session, feed, output, checkpoint):
        return scoring.start_scoring(
            session, feed, tmp_path / "model", output, checkpoint
        )

    headings = [None, None, 10.0, 40.0, None, 100.0, *[None] * 11, 130.0]
    vectors = [
        vector(30 * step, true_track=heading, category=heading and 4)
        for step, heading in enumerate(headings)
    ]
    polls = [
        make_snapshot(30 * step, [state_vector])
        for step, state_vector in enumerate(vectors)
    ]
    deliver(start, polls[:16], schemas.SNAPSHOT)
    deliver(start, polls[16:], schemas.SNAPSHOT)
    preprocess.build_windows(
        spark, tmp_path / "output" / scoring.LAKE, tmp_path / "windows"
    )
    batch_scores = learning.score_windows(
        spark, tmp_path / "windows", tmp_path / "model", tmp_path / "scores"
    )
    columns = ["window_end", "score"]
    assert_same_rows(
        scoring.read_scores(spark, tmp_path / "output").select(columns),
        batch_scores.select(columns),
    )


def test_every_window_of_collected_feed_has_finite_score(spark, awkward_dir, tmp_path):
    reports_sql = f"SELECT * RENAME (poll_id AS batch_id) FROM ({live_sql.COLLECT_REPORTS_STREAM})"
    pq.write_table(run_sql(reports_sql, awkward_dir), tmp_path / "reports.parquet")
    keys = ["icao24", "window_start", "window_end"]
    scores = live.stream_anomaly_scores(spark, awkward_dir)
    finite_scores = scores.filter(F.col("score").between(0, 100))
    assert_same_rows(
        finite_scores.select(keys),
        run_sql(live_sql.STREAM_WINDOWS, tmp_path).select(keys),
    )


def test_each_altitude_jump_raises_one_alert_across_restarts(spark, tmp_path, deliver):
    level_flight = spark.range(1).select(
        F.array_repeat(F.array_repeat(F.lit(0.0), 10), 10).alias("x")
    )
    scaler = Scaler({"delta_alt": FeatureScale(1, mean=0.0, scale=100.0)})
    Detector(scaler, fit_components(level_flight, 100, count=0), threshold=0.1).save(
        spark, tmp_path / "model"
    )

    def start(session, feed, output, checkpoint):
        return scoring.start_scoring(
            session, feed, tmp_path / "model", output, checkpoint
        )

    altitudes = [1000.0] * 12 + [3000.0] * 25 + [1000.0] * 3
    polls = [
        make_snapshot(30 * step, [vector(30 * step, baro_altitude=alt)])
        for step, alt in enumerate(altitudes)
    ]
    deliver(start, polls[:15], schemas.SNAPSHOT)
    deliver(start, polls[15:], schemas.SNAPSHOT)
    anomaly_flags = column(
        scoring.read_scores(spark, tmp_path / "output"), "is_anomaly", "window_end"
    )
    assert anomaly_flags == [False] * 3 + [True] * 10 + [False] * 15 + [True] * 3
    assert column(
        scoring.read_alerts(spark, tmp_path / "output"), "window_end", "window_end"
    ) == [at(360), at(1110)]
