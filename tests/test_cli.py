import pyarrow.parquet as pq

from tests.builders import make_snapshot, vector, write_file
from tests.support import assert_same_rows, run_sql
from wakeline import cli, schemas
from wakeline.queries import profiling_sql


def test_pipeline_commands_run_end_to_end(spark, tmp_path):
    polls = [
        make_snapshot(30 * step, [vector(30 * step, baro_altitude=100.0 * step)])
        for step in range(9)
    ]
    write_file(tmp_path / "feed" / "polls.parquet", polls, schemas.SNAPSHOT)
    for command in (
        "collect {0}/feed {0}/lake {0}/checkpoint --lateness-s 7200",
        "windows {0}/lake/y=2026/m=03 {0}/windows --window-size 5",
        "model-data {0}/windows {0}/sets --train-share 0.6 --features alt time_diff",
    ):
        assert cli.main(command.format(tmp_path).split(), spark) == 0
    train = pq.read_table(tmp_path / "sets" / "train")["x"].to_pylist()
    assert (len(train), len(train[0]), len(train[0][0])) == (3, 5, 2)


def test_track_and_profile_commands_write_expected_output(spark, awkward_dir, tmp_path):
    lake = f"{awkward_dir}/reports.parquet"
    assert (
        cli.main(["track", lake, f"{tmp_path}/track", "--icao24", "once"], spark) == 0
    )
    assert pq.read_table(tmp_path / "track")["track_pos"].to_pylist() == [1]

    assert cli.main(["profile", lake, f"{tmp_path}/profile"], spark) == 0
    sql_by_table = {
        "column_overview": profiling_sql.COLUMN_OVERVIEW,
        "column_statistics": profiling_sql.DESCRIBE_COLUMNS,
        "tail_quantiles": profiling_sql.TAIL_QUANTILES,
        "box_stats": profiling_sql.BOX_STATS,
        "sequence_length_histogram": profiling_sql.SEQUENCE_LENGTH_HISTOGRAM,
        "segment_length_histogram": profiling_sql.SEGMENT_LENGTH_HISTOGRAM,
        "sequence_length_summary": profiling_sql.SEQUENCE_LENGTH_STATS,
        "segment_length_summary": profiling_sql.SEGMENT_LENGTH_STATS,
        "geo_density": profiling_sql.GEO_DENSITY,
        "interval_histogram": profiling_sql.INTERVAL_HISTOGRAM,
        "interval_density": profiling_sql.INTERVAL_DENSITY,
    }
    for name, sql in sql_by_table.items():
        expected = run_sql(sql, awkward_dir)
        assert_same_rows(
            pq.read_table(tmp_path / "profile" / name).rename_columns(
                expected.column_names
            ),
            expected,
        )


def test_query_command_prints_result(spark, awkward_dir, capsys):
    assert cli.main(["query", "top_aircraft", awkward_dir], spark) == 0
    assert "00beac" in capsys.readouterr().out


def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert (
        cli.main(["windows", f"{tmp_path}/absent", f"{tmp_path}/windows"], spark) == 1
    )
    assert "No data files found" in caplog.text


def test_help_lists_all_commands():
    assert all(name in cli.build_parser().format_help() for name in cli.JOBS)
