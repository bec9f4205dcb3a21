import json

import pytest

from tests.builders import BASE_EPOCH, at, frame, make_snapshot, vector, write_file
from tests.support import column, records
from wakeline import schemas
from wakeline.operators import ingest
from wakeline.plans import backfill
from wakeline.sources import feed, files


def vectors(spark, snapshots):
    return feed.flatten_snapshots(frame(spark, snapshots, schemas.SNAPSHOT))


def make_response(response_id, body):
    return {
        "response_id": response_id,
        "received_at": at(response_id),
        "http_status": 200,
        "body": body,
    }


def test_range_checks_are_inclusive_and_allow_nulls(spark):
    states = [vector(velocity=speed) for speed in (-1.0, 0.0, 400.0, 401.0, None)]
    states += [
        vector(baro_altitude=altitude)
        for altitude in (-501.0, -500.0, 18000.0, 18001.0, None)
    ]
    states += [
        None,
        vector(icao24=""),
        vector(longitude=None, velocity=-1.0),
        vector(time_position=2**62),
    ]
    reasons = column(
        vectors(spark, [make_snapshot(0, states)]).withColumn(
            "why", ingest.invalid_reason()
        ),
        "why",
    )
    assert reasons[:5] == ["velocity", None, None, "velocity", None]
    assert reasons[5:10] == ["altitude", None, None, "altitude", None]
    assert reasons[10:] == ["no_address", None, "no_position", "time"]


def test_rates_use_arrival_order_and_skip_dropped_vectors(spark):
    # (arrival, message time, speed, altitude, heading) -> (acceleration, vertical rate, turn rate), or None if dropped.
    cases = [
        ((1000, 1000, 100, 1000, 350), (0, 0, 0)),
        ((1030, 1030, 130, 1300, 20), (1, 10, 1)),
        ((1060, 1030, 131, 1300, 20), None),
        ((1090, 1020, 110, 1100, 0), (0, 0, 0)),
        ((1120, 1120, 210, 2100, 50), (1, 10, 0.5)),
        ((1150, 1150, 401, 2200, 50), None),
        ((1180, 1180, None, 2700, 80), (0, 10, 0.5)),
        ((1210, 1210, 240, 2700, 80), (0, 0, 0)),
        ((4810, 4810, 276, 6300, 80), (0.01, 1, 0)),
        ((8411, 8000, 300, 7500, 90), (0, 0, 0)),
    ]
    snapshots = [
        make_snapshot(
            arrival_time,
            [
                vector(
                    event_time,
                    velocity=speed,
                    baro_altitude=altitude,
                    true_track=heading,
                )
            ],
        )
        for (arrival_time, event_time, speed, altitude, heading), _ in cases
    ]
    reports = ingest.derive_rates(
        ingest.dedup_reports(ingest.to_valid_reports(vectors(spark, snapshots)))
    )
    rates = [
        (row["acceleration"], row["vertical_rate"], row["turn_rate"])
        for row in records(reports, "snapshot_time")
    ]
    assert rates == [expected for _, expected in cases if expected]


def test_duplicate_is_kept_after_dedup_window_expires(spark):
    def make_duplicates(*seconds):
        return ingest.to_valid_reports(
            vectors(
                spark, [make_snapshot(second, [vector(-1)] * 2) for second in seconds]
            )
        )

    def get_keys(reports):
        return [
            (row["snapshot_time"] - BASE_EPOCH, row["seq"])
            for row in records(reports, "snapshot_time")
        ]

    assert get_keys(
        ingest.dedup_recent(make_duplicates(0, 300, 599, 600, 1199, 1300, 1899))
    ) == [(0, 0), (600, 0), (1300, 0)]
    assert get_keys(
        ingest.dedup_recent(
            make_duplicates(100, 650, 700), kept_before=make_duplicates(100)
        )
    ) == [(700, 0)]


@pytest.mark.parametrize(
    ("outcome", "bodies"),
    [
        (feed.GOOD, [' {"states": [null], "extra": {}, "t\\u0069me": 1}\n']),
        (
            feed.EMPTY,
            [
                '{"time": 1}',
                '{"time": 1, "states": null}',
                '{"time": 1, "states": [], "States": [{}]}',
            ],
        ),
        (feed.FAILED, [None, "", '{"error": "busy"}', '{"Time": 1, "states": [{}]}']),
        # Synthetic payloads, deliberately malformed.
        (
            feed.UNREADABLE,
            [
                '{"time": 1, "states": [{}]',
                '{"time": 1} x',
                '{"time": 1}]',
                '{"time": 1},{"time": 2}',
            ],
        ),
        (
            feed.UNREADABLE,
            [
                "<html>",
                '[{"time": 1}]',
                "{'time': 1}",
                '{"time": 1, "x": NaN}',
                '{"time": 1,}',
            ],
        ),
    ],
)
def test_response_body_must_be_single_complete_json_object(spark, outcome, bodies):
    responses = frame(
        spark,
        [make_response(i, body) for i, body in enumerate(bodies)],
        schemas.FEED_RESPONSE,
    )
    assert column(feed.decode_responses(responses), "outcome", "response_id") == [
        outcome
    ] * len(bodies)


def test_backfill_writes_log_and_rerun_adds_only_missing_reports(spark, tmp_path):
    bodies = [
        json.dumps({"time": BASE_EPOCH + s, "states": [vector(s, baro_altitude=s)]})
        for s in (0, 1200, 1230)
    ]
    responses = [
        make_response(i, body)
        for i, body in enumerate([*bodies, None, "{", '{"time": 1}'])
    ]
    archive = write_file(
        tmp_path / "archive.parquet", responses * 2, schemas.FEED_RESPONSE
    )
    lake = tmp_path / "lake"
    # Simulate a run that was interrupted after writing its first partition.
    backfill.backfill_reports(
        spark,
        write_file(tmp_path / "part.parquet", responses[:1], schemas.FEED_RESPONSE),
        lake,
    )

    for _ in range(2):
        assert column(
            backfill.backfill_reports(spark, archive, lake), "vertical_rate", "batch_id"
        ) == [0, 1, 1]
    partition_dirs = sorted(
        str(file.parent.relative_to(lake))
        for file in lake.glob("y=*/**/*.snappy.parquet")
    )
    assert partition_dirs == ["y=2026/m=03/d=31/h=23", "y=2026/m=04/d=01/h=00"]
    log_path = backfill.backfill_log_path(archive, lake)
    assert (
        files.read_json(spark, files.join(log_path, backfill.TOTALS_FILE))[
            "total_saved"
        ]
        == 3
    )
    skipped = spark.read.parquet(files.join(log_path, backfill.SKIPPED_RESPONSES))
    assert column(skipped, "outcome", "response_id") == [
        feed.FAILED,
        feed.UNREADABLE,
        feed.EMPTY,
    ]
