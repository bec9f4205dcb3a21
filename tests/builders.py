"""Test data builders. All aircraft, callsigns and feed responses are synthetic."""

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from wakeline import schemas

# 2026-03-31 23:40 UTC, twenty minutes before a month boundary.
BASE_EPOCH = 1_775_001_600 - 1200

STORED_WINDOW_SCHEMA = schemas.struct(
    schemas.struct(window_id=schemas.LONG), schemas.WINDOW
)
SAVED_SCALER_SCHEMA = StructType(
    [field for field in schemas.SCALER if field.name != "n"]
)
TABLE_SCHEMAS = {
    "reports": schemas.REPORT,
    "new_reports": schemas.REPORT,
    "snapshots": schemas.SNAPSHOT,
    "feed_responses": schemas.FEED_RESPONSE,
    "track_windows": STORED_WINDOW_SCHEMA,
    "saved_scaler": SAVED_SCALER_SCHEMA,
    "watchlist": schemas.WATCHLIST,
    "poll_files": schemas.struct(path=schemas.STRING, content=BinaryType()),
}


def at(second):
    return datetime.fromtimestamp(BASE_EPOCH + second, UTC)


def report(second, **overrides):
    """Build a default report ``second`` seconds after ``BASE_EPOCH``, with no arrival delay."""
    position = {
        "lat": 10.0,
        "lon": 20.0,
        "alt": 1000.0,
        "velocity": 100.0,
        "true_track": 90.0,
    }
    times = {"ts": at(second), "snapshot_time": BASE_EPOCH + second, "batch_id": second}
    aircraft = {
        "icao24": "abc123",
        "callsign": "TST1",
        "on_ground": False,
        "category": 3,
    }
    return times | aircraft | position | dict.fromkeys(schemas.RATES, 0.0) | overrides


def vector(second=None, **overrides):
    """Build a default state vector. ``time_position`` is null if ``second`` is omitted."""
    position = {
        "latitude": 10.0,
        "longitude": 20.0,
        "baro_altitude": 1000.0,
        "velocity": 100.0,
        "true_track": 90.0,
    }
    event_time = None if second is None else BASE_EPOCH + second
    return (
        {
            "icao24": "abc123",
            "callsign": "TST1",
            "time_position": event_time,
            "on_ground": False,
        }
        | position
        | overrides
    )


def make_snapshot(second, states, poll_id=None):
    return {
        "poll_id": second if poll_id is None else poll_id,
        "snapshot_time": BASE_EPOCH + second,
        "states": states,
    }


def make_window(window_id, steps, **overrides):
    """Build a stored window row. Features omitted from a step default to 0."""
    filled_steps = [
        step and dict.fromkeys(schemas.STEP_FEATURES, 0.0) | step for step in steps
    ]
    keys = {
        "window_id": window_id,
        "icao24": "abc123",
        "segment_id": 1,
        "window_idx": window_id,
    }
    return (
        keys
        | {"window_start": at(0), "window_end": at(270), "steps": filled_steps}
        | overrides
    )


def make_arrow_table(rows, schema):
    """Convert rows to an Arrow table. A missing ``seq`` defaults to the row index."""
    return pa.Table.from_pylist(
        [{"seq": seq} | row for seq, row in enumerate(rows)], to_arrow_schema(schema)
    )


def frame(spark, rows, schema=schemas.REPORT):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_file(path, rows, schema=schemas.REPORT):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def saved_detector(hidden=3, threshold=2.0):
    """Build a single-row Arrow table holding a randomly initialized autoencoder."""
    rng, gates = random.Random(0), 4 * hidden
    sizes = {
        "encoder_w": gates * 10,
        "encoder_u": gates * hidden,
        "encoder_b": gates,
        "output_b": 10,
    }
    sizes |= {
        "decoder_w": gates * hidden,
        "decoder_u": gates * hidden,
        "decoder_b": gates,
        "output_w": 10 * hidden,
    }
    weights = {
        name: [rng.gauss(0, 0.5) for _ in range(size)] for name, size in sizes.items()
    }
    return pa.Table.from_pylist([{"hidden": hidden, "threshold": threshold} | weights])


def write_tables(folder, **rows):
    """Write all input tables to ``folder``. Unspecified tables are empty, except for ``saved_detector``."""
    for name, schema in TABLE_SCHEMAS.items():
        write_file(Path(folder) / f"{name}.parquet", rows.get(name, []), schema)
    pq.write_table(saved_detector(), Path(folder) / "saved_detector.parquet")
    return str(folder)


def make_edge_case_reports(seed, beacon_rows=260):
    """Generate edge-case tracks, including a hot key: a beacon with a third of the rows and many tied timestamps."""
    rng = random.Random(seed)
    coordinates = [
        (10.0, 20.0),
        (10.02, 20.03),
        (-0.01, 179.99),
        (0.0, -179.995),
        (89.99, 0.0),
        (89.99, 170.0),
    ]
    addresses = [
        "00beac",
        "",
        "ABC123",
        "abc123",
        " abc123",
        "é1",
        "\U0001f6e9",
        "ｚ",
        "once",
    ]
    rows = []
    for i, icao24 in enumerate(addresses):
        (lat, lon), second, alt, heading = (
            coordinates[i % len(coordinates)],
            rng.randrange(60),
            3000.0,
            350.0,
        )
        on_ground = False
        callsign = "TST1"
        heading_missing = True
        gaps = (
            [0] * 30 + [1, 7] * 10 + [30] * 9
            if icao24 == "00beac"
            else [30] * 50 + [0, 29, 60, 61, 125, 300]
        )
        for _ in range({"00beac": beacon_rows, "once": 1}.get(icao24, 70)):
            second += rng.choice([*gaps, rng.choice([301, 301, 3600, 3601])])
            alt = alt + rng.uniform(-40, 40)
            heading = (heading + rng.choice([0, 45, 50, 75, 180])) % 360
            on_ground ^= rng.random() < 0.03
            heading_missing ^= rng.random() < 0.06
            callsign = rng.choice([callsign] * 20 + ["TST2", "tst2", "", "Unknown"])
            rows.append(
                report(
                    second,
                    icao24=icao24,
                    callsign=callsign,
                    snapshot_time=BASE_EPOCH
                    + second // 30 * 30
                    + rng.choice([30] * 40 + [0, 90, 600, 3630, 7200]),
                    lat=rng.choice(
                        [lat + rng.uniform(-0.01, 0.01)] * 40 + [90.0, 97.3, -0.0]
                    ),
                    lon=rng.choice(
                        [lon + rng.uniform(-0.004, 0.004)] * 40
                        + [180.0, -180.0, -203.75]
                    ),
                    alt=rng.choice(
                        [alt] * 60 + [None, -500.0, -501.0, 15000.0, 15001.0]
                    ),
                    velocity=rng.choice(
                        [rng.uniform(95, 105)] * 60 + [None, 0.0, 400.0, 401.0]
                    ),
                    true_track=None if heading_missing else heading,
                    acceleration=rng.choice(
                        [rng.gauss(0, 0.2)] * 25 + [0.0, -0.0, 10.0, 10.5, -30.0]
                    ),
                    turn_rate=rng.choice([0.0] * 4 + [rng.gauss(0, 1) ** 5]),
                    vertical_rate=rng.choice(
                        [rng.gauss(0, 5)] * 30 + [100.0, 1257.0, -100.5]
                    ),
                    on_ground=rng.choice([on_ground] * 15 + [None]),
                    category=(
                        None if icao24 == "é1" else rng.choice([i % 4] * 8 + [None])
                    ),
                )
            )
    rng.shuffle(rows)
    return [
        row | {"batch_id": row["snapshot_time"] % 1009, "seq": seq}
        for seq, row in enumerate(rows)
    ]


def make_edge_case_snapshots(seed):
    """Generate empty, duplicate and same-timestamp snapshots with invalid, whitespace-padded and stale vectors."""
    rng = random.Random(seed)
    polls = {}
    for row in make_edge_case_reports(seed):
        state = {name: row.get(name) for name in schemas.STATE_VECTOR.names} | {
            "latitude": row["lat"],
            "longitude": row["lon"],
            "baro_altitude": rng.choice([row["alt"]] * 40 + [18000.0, 18001.0]),
            "time_position": rng.choice([int(row["ts"].timestamp())] * 30 + [None, 0]),
            "callsign": rng.choice([None, "", "   ", "\tTST 1\r\n", " TST2 ", "TST3"]),
        }
        invalid_states = [None, state | {"icao24": None}, state | {"latitude": None}]
        polls.setdefault(
            (row["snapshot_time"] - BASE_EPOCH, rng.randrange(2)), []
        ).append(rng.choice([state] * 80 + invalid_states))
    for second in range(0, 2000, 100):
        polls.setdefault((second, 0), []).append(vector(-5, icao24="stale"))
    polls |= {(15, 0): None, (45, 0): [], (40_000, 0): []}
    snapshots = [
        make_snapshot(second, states, poll_id=2 * second + area)
        for (second, area), states in polls.items()
    ]
    return snapshots + rng.sample(snapshots, 5)


def make_edge_case_responses(seed):
    """Generate feed responses that mix JSON-serialized edge-case snapshots with deliberately malformed bodies."""
    bodies = [
        json.dumps(
            {"states": poll["states"], "Time": 1, "time": poll["snapshot_time"]},
            indent=i % 2 or None,
        )
        for i, poll in enumerate(make_edge_case_snapshots(seed))
    ]
    valid = bodies[0]
    bodies += [
        None,
        "",
        "null",
        "busy",
        "<html/>",
        '{"error": 1}',
        '{"time": null, "states": [{}]}',
        '{"time": 5}',
    ]
    bodies += [
        valid[:-1],
        valid[: len(valid) // 2],
        valid + "x",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    random.Random(seed).shuffle(bodies)
    rows = [
        {
            "response_id": i,
            "received_at": at(i // 2 * 90.25),
            "http_status": 200,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return rows + rows[:7]


def make_edge_case_windows(seed, count=120):
    """Generate windows with null steps, NaNs, outliers, a constant feature and a feature only in the test split."""
    rng = random.Random(seed)

    def make_step(in_test_split):
        values = {
            name: rng.choice([rng.gauss(50, 5)] * 200 + [None, math.nan, 9e3])
            for name in schemas.STEP_FEATURES
        }
        return rng.choice(
            [
                values
                | {"category": 0.1, "turn_rate": 1.0 if in_test_split else math.nan}
            ]
            * 60
            + [None]
        )

    return [
        make_window(
            i**3 - 50,
            [make_step(i > 0.9 * count) for _ in range(10)],
            window_start=at(i * 2000),
        )
        for i in rng.sample(range(count), count)
    ]


def write_edge_case_tables(folder, seed=7):
    reports = make_edge_case_reports(seed)
    extra_reports = make_edge_case_reports(seed + 1, beacon_rows=40)
    late_reports = [
        row | {"batch_id": row["batch_id"] + 2000}
        for row in extra_reports
        if row["icao24"] in ("00beac", "", "é1")
    ]
    conflicting_reports = [
        row
        | {
            "batch_id": 5000,
            "snapshot_time": row["snapshot_time"] + offset,
            "true_track": None,
        }
        for row, offset in zip(reports, [-7200, -1, 0, 1] * 10, strict=False)
    ]
    features = ["alt", "velocity", "lat", "Category", "delta_alt"]
    scaler = [
        {"feature": name, "feature_idx": 9 - i, "mean": 49.0, "scale": 2.5}
        for i, name in enumerate(features)
    ]
    return write_tables(
        folder,
        reports=reports,
        new_reports=late_reports
        + late_reports[:9]
        + conflicting_reports
        + reports[-15:],
        snapshots=make_edge_case_snapshots(seed),
        feed_responses=make_edge_case_responses(seed),
        track_windows=make_edge_case_windows(seed),
        saved_scaler=scaler,
        watchlist=[
            {"icao24": icao24}
            for icao24 in ("00beac", "00beac", None, "", "ABC123", "never", "abc123 ")
        ],
    )
