"""Tests for jobs on a single-node collector's poll files, using per-file pandas reads as the reference."""

import io
import json
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import BASE_EPOCH, make_arrow_table, frame, report
from tests.support import assert_same_rows, column, records, run_sql
from tests.test_streaming import fail_once
from wakeline import schemas
from wakeline.plans import poll_files as jobs
from wakeline.queries import live, poll_files, preprocessing_sql, profiling_sql
from wakeline.sources import lake
from wakeline.sources.poll_files import unpack_archive
from wakeline.sources.tables import NoInputError
from wakeline.streaming import imports
from wakeline.streaming.tables import BatchTable


@pytest.fixture
def collected(tmp_path):
    """Write three valid and four deliberately corrupt or misnamed files; return the directory and valid reports."""
    partition_dir = tmp_path / "a+b 100%" / "y=2026/m=04/d=01/h=02"
    partition_dir.mkdir(parents=True)
    # pandas infers a different schema for each of these polls.
    polls = {
        (0, "ns"): report(0, **dict.fromkeys(schemas.RATES, 0)),
        (30, "us"): report(30, turn_rate=0.5, alt=None, on_ground=None),
        (59, "s"): report(59, category=None),
    }
    expected = []
    for (second, unit), base_report in polls.items():
        rows = [base_report | {"seq": 0}, base_report | {"seq": 1, "category": 4}]
        expected += [
            row | {"batch_id": (BASE_EPOCH + second) * 10**6 + 123} for row in rows
        ]
        poll = pd.DataFrame(rows, columns=schemas.OBSERVATION.names[1:])
        poll["timestamp"] = pd.to_datetime([BASE_EPOCH + second] * 2, unit="s").as_unit(
            unit
        )
        poll.to_parquet(
            partition_dir / f"batch_40{second:02}_000123.parquet", index=False
        )
    valid_bytes = (partition_dir / "batch_4000_000123.parquet").read_bytes()
    invalid_files = {
        "batch_0000_000000.parquet": b"",
        "batch_0001_000000.parquet": valid_bytes[:-9],
    }
    invalid_files |= {"x.parquet": valid_bytes, "x.bak": valid_bytes}
    for name, content in invalid_files.items():
        (partition_dir / name).write_bytes(content)
    return tmp_path / "a+b 100%", expected


@pytest.fixture(scope="module")
def sample(data_root, tmp_path_factory):
    """Return the sample directory and a directory with a reports table decoded from its poll file archive."""
    archive = (
        pq.read_table(data_root / "sf0.01" / "poll_files.parquet")
        .sort_by("path")
        .to_pylist()
    )
    polls = []
    for batch_id, file in enumerate(archive):
        if file["path"].endswith(".parquet") and (file["content"] or b"")[4:].endswith(
            b"PAR1"
        ):
            poll = pd.read_parquet(io.BytesIO(file["content"]))
            written_at = pd.to_datetime(
                file["path"], format="y=%Y/m=%m/d=%d/h=%H/batch_%M%S_%f.parquet"
            )
            keys = {
                "batch_id": batch_id,
                "seq": range(len(poll)),
                "snapshot_time": written_at.value // 10**9,
            }
            poll = poll.assign(ts=poll["timestamp"].dt.tz_localize("UTC"), **keys)
            polls.append(pa.Table.from_pandas(poll, to_arrow_schema(schemas.REPORT)))
    decoded_dir = tmp_path_factory.mktemp("decoded")
    pq.write_table(pa.concat_tables(polls), decoded_dir / "reports.parquet")
    return str(data_root / "sf0.01"), decoded_dir


def test_import_of_pandas_poll_files_is_idempotent(spark, tmp_path, collected):
    source, expected = collected
    for rows_added in (6, 0):
        imported_df = jobs.import_poll_files(
            spark, source, tmp_path / "lake", "Europe/Istanbul"
        )
        assert_same_rows(
            imported_df.select(*schemas.REPORT.names),
            make_arrow_table(expected, schemas.REPORT),
        )
        log_dir = jobs.import_log_path(source, tmp_path / "lake")
        with open(f"{log_dir}/{jobs.TOTALS_NOTE}") as totals_file:
            assert json.load(totals_file) == {
                "files_found": 6,
                "files_read": 3,
                "rows_read": 6,
                "rows_added": rows_added,
            }
    assert lake.read_reports(spark, tmp_path / "lake").count() == 6
    assert spark.read.parquet(f"{log_dir}/{jobs.UNREADABLE}").count() == 3


def test_import_avoids_collisions_with_existing_batch_ids(spark, tmp_path, collected):
    source, expected = collected
    lake.write_reports(frame(spark, expected[:1]), tmp_path / "lake")
    batch_ids = column(
        jobs.import_poll_files(spark, source, tmp_path / "lake", "Europe/Istanbul"),
        "batch_id",
    )
    assert (len(batch_ids), len(set(batch_ids) - {expected[0]["batch_id"]})) == (6, 3)
    assert lake.read_reports(spark, tmp_path / "lake").count() == 7


def test_streaming_and_batch_imports_load_each_file_once_across_crash(
    spark, tmp_path, collected, monkeypatch
):
    (source, expected), target, checkpoint = (
        collected,
        tmp_path / "lake",
        tmp_path / "checkpoint",
    )

    def run_streaming_import():
        imports.start_poll_import(
            spark, source, target, checkpoint, time_zone="Europe/Istanbul"
        ).awaitTermination()

    last_file = source / "y=2026/m=04/d=01/h=02/batch_4059_000123.parquet"
    valid_bytes = last_file.read_bytes()
    last_file.write_bytes(valid_bytes[:100])
    fail_once(monkeypatch, BatchTable, "write", 1)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_streaming_import()
    run_streaming_import()
    assert_same_rows(
        lake.read_stored_reports(spark, target),
        make_arrow_table(expected[:4], schemas.REPORT),
    )
    skipped = [
        path.rpartition("/")[2]
        for path in column(imports.unreadable_files(spark, checkpoint), "path", "path")
    ]
    assert skipped == ["batch_0001_000000.parquet", last_file.name, "x.parquet"]

    for name in (last_file.name, "batch_4100_000000.parquet"):
        last_file.with_name(name).write_bytes(valid_bytes)
    assert jobs.import_poll_files(spark, source, target, "Europe/Istanbul").count() == 8
    last_file.with_name("batch_4130_000000.parquet").write_bytes(valid_bytes)
    run_streaming_import()
    assert lake.read_stored_reports(spark, target).count() == 10


def test_streaming_import_loads_entire_sample_archive(spark, sample):
    expected = pq.read_table(sample[1] / "reports.parquet").drop_columns("batch_id")
    assert_same_rows(
        live.stream_poll_import(spark, sample[0]).select(expected.column_names),
        expected,
    )


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("a/../../escaped", b"made up")], "path string, content binary"
    )
    with pytest.raises(SparkRuntimeException, match="out of the folder"):
        unpack_archive(archive_df, tmp_path / "unpacked")
    assert not (tmp_path / "escaped").exists()


def test_profile_counts_corrupt_files_and_lists_stored_types(
    spark, tmp_path, collected
):
    summaries = records(
        jobs.profile_poll_files(spark, collected[0], tmp_path / "profile"), "measure"
    )
    assert [(row["n"], row["min_value"]) for row in summaries] == [
        (6, 0),
        (3, 2),
        (1, 6),
        (1, 6),
    ]
    types_df = spark.read.parquet(str(tmp_path / "profile" / "column_types")).where(
        "column_name = 'alt'"
    )
    assert [
        (row["stored_type"], row["n_files"]) for row in records(types_df, "n_files")
    ] == [("null", 1), ("double", 2)]


def test_preprocess_handles_subdirectory_empty_result_and_missing_input(
    spark, tmp_path, collected
):
    month_dir = collected[0] / "y=2026" / "m=04"
    output_dir = tmp_path / "windows"
    assert (
        jobs.preprocess_poll_files(
            spark, month_dir, output_dir, min_rows=3, window_size=3
        ).count()
        == 2
    )
    assert jobs.preprocess_poll_files(spark, month_dir, output_dir).isEmpty()
    assert not list(output_dir.iterdir())
    with pytest.raises(NoInputError, match="m=05"):
        jobs.preprocess_poll_files(spark, month_dir.with_name("m=05"), output_dir)


def test_batch_import_loads_entire_sample_archive(spark, sample):
    expected = pq.read_table(sample[1] / "reports.parquet").drop_columns("batch_id")
    assert_same_rows(
        poll_files.import_poll_files(spark, sample[0]).select(expected.column_names),
        expected,
    )


def test_sample_archive_windows_and_length_stats_match_sql(spark, sample):
    sample_dir, decoded_dir = sample
    assert_same_rows(
        poll_files.preprocess_poll_files(spark, sample_dir),
        run_sql(preprocessing_sql.BUILD_WINDOWS, decoded_dir),
    )
    summaries_df = poll_files.profile_poll_files(spark, sample_dir)
    for measure in ("sequence_length", "segment_length"):
        expected = run_sql(
            getattr(profiling_sql, f"{measure.upper()}_STATS"), decoded_dir
        )
        actual_df = summaries_df.where(summaries_df.measure == measure).drop(
            "measure", "total"
        )
        assert_same_rows(actual_df.toDF(*expected.column_names), expected)


def test_quick_look_skips_and_records_unusable_files(
    spark, tmp_path, collected, any_store
):
    hour_dir = collected[0] / "y=2026/m=04/d=01/h=02"
    pq.write_table(
        pq.ParquetFile(hour_dir / "x.parquet").read()[:0],
        hour_dir / "no [rows].parquet",
    )
    sampled_rows = records(
        jobs.quick_look(spark, any_store(collected[0]), tmp_path / "look"),
        "path",
        "seq",
    )
    assert [(row["n_files"], row["selected"]) for row in sampled_rows] == [
        (7, True)
    ] * 8
    assert [row["ts"] for row in sampled_rows[:6]] == [
        row["ts"] for row in collected[1]
    ]
    assert sampled_rows[0]["path"] == "y=2026/m=04/d=01/h=02/batch_4000_000123.parquet"
    assert pq.read_table(tmp_path / "look" / jobs.UNUSABLE).num_rows == 3
    totals = json.loads((tmp_path / "look" / jobs.TOTALS_NOTE).read_text())
    assert totals == {
        "files_found": 7,
        "files_read": 4,
        "files_unusable": 3,
        "rows": 8,
        "columns": 13,
    }


def test_quick_look_reads_only_sampled_files_and_matches_archive_sample(
    spark, tmp_path, sample
):
    sampled = poll_files.quick_look(spark, sample[0]).toArrow()
    row_counts = Counter(sampled["path"].to_pylist())
    n_data_files = 0
    for file in pq.read_table(f"{sample[0]}/poll_files.parquet").to_pylist():
        n_data_files += file["path"].endswith(".parquet")
        (path := tmp_path / "polls" / file["path"]).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(
            file["content"] if file["path"] in row_counts else b"deliberately corrupted"
        )
        assert (
            file["path"] not in row_counts
            or pq.read_metadata(path).num_rows == row_counts[file["path"]]
        )
    assert (len(row_counts), set(sampled["n_files"].to_pylist())) == (
        10,
        {n_data_files},
    )
    selection_flags = set(
        zip(sampled["icao24"].to_pylist(), sampled["selected"].to_pylist())
    )
    assert len(selection_flags) == len(dict(selection_flags)) and sum(
        dict(selection_flags).values()
    ) == min(10, len(selection_flags))
    assert_same_rows(
        jobs.quick_look(spark, tmp_path / "polls", tmp_path / "look"), sampled
    )
    assert pq.read_table(tmp_path / "look" / jobs.UNUSABLE).num_rows < 5
