"""Tests for batch and streaming ingestion of JSON response files. All are synthetic; some are deliberately malformed."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import BASE_EPOCH, make_edge_case_responses, vector
from tests.support import assert_same_rows, column, records
from wakeline import cli
from wakeline.plans import responses
from wakeline.queries import collection
from wakeline.sources.lake import read_reports
from wakeline.sources.tables import NoInputError
from wakeline.streaming import collector

pytestmark = pytest.mark.usefixtures("few_state_stores")


def body(second, *states):
    return json.dumps(
        {"time": BASE_EPOCH + second, "states": states}, indent=1, ensure_ascii=False
    ).encode()


def make_climbing_body(second):
    return body(second, vector(second, baro_altitude=2.0 * second, callsign="é1 "))


def save(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)


def test_export_preserves_bytes_and_rejects_existing_directory(
    spark, awkward_dir, tmp_path
):
    archive_path = f"{awkward_dir}/feed_responses.parquet"
    responses.export_responses(spark, archive_path, tmp_path / "saved")
    expected = {
        f"{row['response_id']}.json": (row["body"] or "").encode()
        for row in make_edge_case_responses(7)
    }
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "saved").iterdir()
    } == expected
    with pytest.raises(ValueError, match="exists already"):
        responses.export_responses(spark, archive_path, tmp_path / "saved")


def test_exported_files_yield_same_state_vectors_as_archive(spark, awkward_dir):
    actual_df = (
        collection.read_response_files(spark, awkward_dir)
        .filter("status = 'good'")
        .drop("status")
    )
    assert_same_rows(actual_df, collection.parse_feed_responses(spark, awkward_dir))


def test_load_responses_records_every_json_file(spark, tmp_path, any_store):
    truncated_utf8 = make_climbing_body(0)[
        : make_climbing_body(0).index("é".encode()) + 1
    ]
    contents = {
        "1.json": body(0, vector(0), None),
        "again/1.json": body(0, vector(0), None),
        "2.json": body(30),
    }
    contents |= {
        "3.json": b"",
        "again/3.json": b"",
        "4.json": make_climbing_body(0)[:-1],
        "5.json": truncated_utf8,
    }
    contents |= {
        "6.json": b'{"error": "busy"}',
        "7.json.tmp": make_climbing_body(0),
        "notes.txt": b"",
    }
    save(tmp_path / "a folder", contents)
    loaded = records(
        responses.load_responses(
            spark, any_store(tmp_path / "a folder"), tmp_path / "out"
        )
    )
    assert sorted(tuple(row.values())[:5] for row in loaded) == [
        (1, 0, "good", BASE_EPOCH, "abc123"),
        (1, 1, "good", BASE_EPOCH, None),
        (2, -1, "empty", BASE_EPOCH + 30, None),
        *((response_id, -1, "failed", None, None) for response_id in (3, 4, 5, 6)),
    ]
    manifest = pq.read_table(tmp_path / "out" / responses.FILES).to_pylist()
    sizes = {row["path"].split("a folder/")[1]: row["n_bytes"] for row in manifest}
    assert sizes == {
        name: len(content)
        for name, content in contents.items()
        if name.endswith(".json")
    }
    assert pq.read_table(tmp_path / "out" / responses.STATE_VECTORS).num_rows == 2


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(NoInputError, match="absent"):
        responses.load_responses(spark, tmp_path / "absent", tmp_path / "out")


def test_collector_skips_malformed_and_duplicate_files_across_restarts(spark, tmp_path):
    responses_dir, lake_path, checkpoint = (
        tmp_path / name for name in ("responses", "lake", "checkpoint")
    )

    def run_collector(contents):
        save(responses_dir, contents)
        assert (
            cli.main(
                [
                    "collect-responses",
                    str(responses_dir),
                    str(lake_path),
                    str(checkpoint),
                ],
                spark,
            )
            == 0
        )

    run_collector(
        {
            "1.json": make_climbing_body(0),
            "2.json": make_climbing_body(30)[:-20],
            "3.json": body(40),
            "4.json.tmp": make_climbing_body(50),
        }
    )
    run_collector({"5.json": b""})
    run_collector(
        {
            "retry/1.json": make_climbing_body(0),
            "retry/2.json": make_climbing_body(30),
            "at 10 o'clock.json": make_climbing_body(60),
        }
    )
    stored = records(read_reports(spark, lake_path), "ts")
    assert [(row["callsign"], row["vertical_rate"]) for row in stored] == [
        ("é1", 0),
        ("é1", 2),
        ("é1", 2),
    ]
    assert [row["batch_id"] for row in stored[:2]] == [1, 2]
    assert collector.totals(spark, checkpoint) == (3, 1, BASE_EPOCH + 60)
    assert column(
        collector.skipped_files(spark, lake_path), "outcome", "response_id"
    ) == ["unreadable", "failed"]
