import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import (
    BASE_EPOCH,
    make_arrow_table,
    make_edge_case_reports,
    frame,
    report,
    write_file,
)
from tests.support import assert_same_rows, column, records
from wakeline import schemas
from wakeline.plans import maintenance, preprocess, profile
from wakeline.sources import lake, partitions
from wakeline.sources.mixed import read_mixed_schemas
from wakeline.sources.tables import NoInputError

HOUR, DAY = 3600, 86400


class SimulatedCrash(Exception):
    pass


def list_data_files(lake_dir):
    return set(lake_dir.glob("y=*/**/*.parquet"))


def test_period_and_time_range_reads_prune_partitions(spark, tmp_path):
    offsets = [0, HOUR, 2 * HOUR, 3 * DAY, 40 * DAY]
    lake.write_reports(
        frame(
            spark, [report(0, snapshot_time=BASE_EPOCH + offset) for offset in offsets]
        ),
        tmp_path,
    )
    assert lake.count_files(spark, tmp_path) == 5
    for reports, expected in [
        (lake.read_period(spark, tmp_path, 2026, 4), [1, 2, 3]),
        (lake.read_period(spark, tmp_path, 2026, 4, 1), [1, 2]),
        (lake.read_period(spark, tmp_path, 2026, 4, 1, 0), [1]),
        (
            lake.read_time_ranges(
                spark, tmp_path, [(BASE_EPOCH + 2 * HOUR, BASE_EPOCH + 39 * DAY)]
            ),
            [2, 3],
        ),
    ]:
        assert column(reports, "seq") == expected
        assert len(reports.inputFiles()) == len(expected)
    with pytest.raises(NoInputError, match="m=06"):
        lake.read_period(spark, tmp_path, 2026, 6)
    with pytest.raises(ValueError, match="needs a day"):
        lake.read_period(spark, tmp_path, 2026, 4, hour=3)


def test_reads_files_with_mixed_rate_types_and_reordered_columns(spark, tmp_path):
    table = make_arrow_table(
        [report(0), report(30, acceleration=0.5), report(60, turn_rate=0.25)],
        schemas.REPORT,
    )
    data_dir = tmp_path / "with space" / "100%"
    data_dir.mkdir(parents=True)
    for i, int_columns in enumerate([schemas.RATES, ["turn_rate"], []]):
        schema = pa.schema(
            [
                f.with_type(pa.int64()) if f.name in int_columns else f
                for f in table.schema
            ]
        )
        pq.write_table(
            table.slice(i, 1).cast(schema).select(schema.names[::-1]),
            data_dir / f"{i}.parquet",
        )
    assert_same_rows(read_mixed_schemas(spark, tmp_path), table)


def test_jobs_read_many_mixed_schema_files_without_listing_them_in_plan(
    spark, tmp_path, capsys
):
    table = make_arrow_table(
        [report(30 * i, turn_rate=i % 2 / 4) for i in range(120)], schemas.REPORT
    )
    int_schema = pa.schema(
        [
            f.with_type(pa.int64()) if f.name in schemas.RATES else f
            for f in table.schema
        ]
    )
    (lake_dir := tmp_path / "lake").mkdir()
    for i in range(120):
        pq.write_table(
            table.slice(i, 1).cast(table.schema if i % 2 else int_schema),
            lake_dir / f"poll{i}.parquet",
        )
    read_mixed_schemas(spark, lake_dir).explain("formatted")
    assert "poll" not in capsys.readouterr().out
    assert (
        preprocess.build_windows(spark, lake_dir, tmp_path / "windows").count() == 111
    )
    assert (
        profile.profile_lake(spark, lake_dir, tmp_path / "profile").first().n_reports
        == 120
    )
    assert_same_rows(
        maintenance.compact_lake(spark, lake_dir, tmp_path / "tracks").select(
            table.column_names
        ),
        table,
    )


def write_with_types(path, rows, **types):
    table = make_arrow_table(rows, schemas.REPORT)
    for name, data_type in types.items():
        values = (
            pa.nulls(len(table))
            if data_type == pa.null()
            else table[name].cast(data_type)
        )
        table = table.set_column(table.schema.get_field_index(name), name, values)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def test_uses_one_native_scan_per_schema_without_failed_jobs(
    spark, tmp_path, capsys, any_store
):
    rows = [
        report(0),
        report(30),
        report(60, alt=None, on_ground=None),
        report(90, turn_rate=0.5),
        report(120),
    ]
    type_overrides = [
        {},
        dict.fromkeys(schemas.RATES, pa.int64()),
        {"alt": pa.null(), "on_ground": pa.null()},
        {},
    ]
    for i, types in enumerate([*type_overrides, {"category": pa.float64()}]):
        write_with_types(tmp_path / "lake" / f"{i}.parquet", rows[i : i + 1], **types)

    spark.sparkContext.setJobGroup(str(tmp_path), "")
    reports = lake.read_reports(spark, any_store(tmp_path / "lake"))
    assert_same_rows(
        reports, make_arrow_table([row | {"seq": 0} for row in rows], schemas.REPORT)
    )
    tracker = spark.sparkContext.statusTracker()
    n_failed = [
        tracker.getJobInfo(job).status
        for job in tracker.getJobIdsForGroup(str(tmp_path))
    ].count("FAILED")
    assert n_failed == 0 or any_store is not str

    reports.filter("velocity > 5").select("velocity").explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<velocity:double>"] * 4
    assert plan.count("GreaterThan(velocity,5.0)") == 4 and "Arrow" not in plan
    assert {uri.split("/")[-2] for uri in reports.inputFiles()} == {"lake"}


def test_clean_stage_reads_single_file_with_integer_rates(spark, tmp_path):
    write_with_types(
        tmp_path / "first.parquet",
        [report(0)],
        **dict.fromkeys(schemas.RATES, pa.int64()),
    )
    cleaned = preprocess.clean_stage(
        spark, tmp_path / "first.parquet", tmp_path / "cleaned"
    )
    assert_same_rows(cleaned, make_arrow_table([report(0)], schemas.REPORT))


def test_fractional_value_in_integer_column_raises(spark, tmp_path):
    pq.write_table(pa.table({"category": [3.5]}), tmp_path / "odd.parquet")
    with pytest.raises(SparkRuntimeException, match="category that is no int"):
        lake.read_reports(spark, tmp_path).collect()


def test_compacted_files_are_sorted_and_do_not_overlap(spark, tmp_path, as_if_huge):
    source = write_file(
        tmp_path / "lake" / "reports.parquet", make_edge_case_reports(1)
    )
    n_rows = maintenance.compact_lake(spark, source, tmp_path / "tracks").count()
    parts = [
        pq.read_table(file) for file in sorted((tmp_path / "tracks").glob("*.parquet"))
    ]
    assert len(parts) > 10
    assert pa.concat_tables(parts)["row_pos"].to_pylist() == list(range(n_rows))


def test_job_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    write_file(tmp_path / "lake" / "reports.parquet", [report(0)])
    for output in (tmp_path, tmp_path / "lake", tmp_path / "lake" / "tracks"):
        with pytest.raises(ValueError, match="must not contain"):
            maintenance.compact_lake(spark, tmp_path / "lake", output)


def test_jobs_refuse_to_overwrite_unrelated_data(spark, tmp_path):
    source, unrelated = (
        write_file(tmp_path / name / "reports.parquet", [report(0)])
        for name in ("lake", "other")
    )
    for job in (maintenance.compact_lake, maintenance.deduplicate_lake):
        for output in (unrelated, tmp_path / "other"):
            with pytest.raises(ValueError, match="is not replaced"):
                job(spark, source, output)
    assert pq.read_table(unrelated).num_rows == 1


def test_repair_rates_is_idempotent(spark, tmp_path):
    rows = make_edge_case_reports(2)
    repairs = records(
        maintenance.repair_rates(
            spark, write_file(tmp_path / "in.parquet", rows), tmp_path / "once"
        )
    )
    corrected = {
        repair["seq"]: {name: repair[name] for name in schemas.RATES}
        for repair in repairs
    }
    assert 0 < len(corrected) < len(rows)
    expected = make_arrow_table(
        [row | corrected.get(row["seq"], {}) for row in rows], schemas.REPORT
    )
    assert_same_rows(lake.read_reports(spark, tmp_path / "once"), expected)
    assert maintenance.repair_rates(
        spark, tmp_path / "once", tmp_path / "twice"
    ).isEmpty()


class TestMerge:
    @pytest.fixture
    def paths(self, spark, tmp_path):
        """Return the paths of a merge source and a target lake with three partitions.

        Merging adds rows to the first partition, removes the second's only report and leaves the third unchanged.
        """
        existing = [
            report(0),
            report(10, snapshot_time=BASE_EPOCH + HOUR),
            report(5 * HOUR),
        ]
        lake.write_reports(frame(spark, existing), tmp_path / "lake")
        incoming = [
            report(10, alt=None),
            report(20),
            report(5 * HOUR, snapshot_time=BASE_EPOCH + 6 * HOUR),
        ]
        return (
            write_file(tmp_path / "new" / "reports.parquet", incoming),
            tmp_path / "lake",
        )

    def test_rewrites_only_affected_partitions_and_is_idempotent(self, spark, paths):
        files_before = list_data_files(paths[1])
        merged = records(maintenance.merge_reports(spark, *paths), "ts")
        assert [row["outcome"] for row in merged] == [
            "unchanged",
            "replaced",
            "inserted",
            "unchanged",
        ]
        assert (merged[1]["alt"], merged[1]["snapshot_time"]) == (None, BASE_EPOCH + 10)
        assert lake.read_period(spark, paths[1], 2026, 4, 1, 0).isEmpty()
        files_after = list_data_files(paths[1])
        assert [file.parent.name for file in files_before & files_after] == ["h=04"]

        assert (
            column(maintenance.merge_reports(spark, *paths), "outcome")
            == ["unchanged"] * 4
        )
        assert list_data_files(paths[1]) == files_after

    def test_rerun_recovers_from_crash_during_partition_overwrite(
        self, spark, paths, monkeypatch
    ):
        def truncate_partition_and_crash(*_):
            frame(spark, []).write.parquet(
                lake.period_partition_path(paths[1], 2026, 3, 31, 23), mode="overwrite"
            )
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(partitions, "_publish", truncate_partition_and_crash)
            maintenance.merge_reports(spark, *paths)
        snapshot_times = column(
            maintenance.merge_reports(spark, *paths), "snapshot_time", "ts"
        )
        assert snapshot_times == [
            BASE_EPOCH,
            BASE_EPOCH + 10,
            BASE_EPOCH + 20,
            BASE_EPOCH + 5 * HOUR,
        ]
