"""Windows are ten times the size of their source reports, so compaction must avoid shuffling them."""

import pyarrow.parquet as pq
import pytest

from tests.builders import report, write_file
from tests.support import assert_same_rows
from wakeline.operators import cuts
from wakeline.operators.windows import window_steps
from wakeline.plans import preprocess
from wakeline.sources.window_table import BUCKET, WindowTable


@pytest.mark.parametrize("outgrown", [False, True])
def test_compaction_shuffles_only_when_rebucketing_is_needed(
    spark, tmp_path, monkeypatch, capsys, outgrown
):
    rows = [
        report(30 * step, icao24=icao24) for icao24 in "pqrstuvw" for step in range(12)
    ]
    lake = write_file(tmp_path / "lake.parquet", rows)
    late_files = write_file(
        tmp_path / "late.parquet", [report(360, icao24=icao24) for icao24 in "pq"]
    )
    monkeypatch.setattr(cuts, "_MIN_TASK_ROWS", 1000 if outgrown else 5)
    preprocess.build_windows(spark, lake, tmp_path / "windows")
    monkeypatch.setattr(cuts, "_MIN_TASK_ROWS", 5)
    refreshed = preprocess.refresh_windows(
        spark, lake, late_files, tmp_path / "windows"
    )
    original_write = WindowTable.write

    def explain_and_write(table, windows, *layout):
        windows.explain()
        return original_write(table, windows, *layout)

    def read_bucket_assignments(table_name):
        stored = pq.read_table(
            tmp_path / table_name, columns=["icao24", BUCKET]
        ).to_pylist()
        return {(row["icao24"], row[BUCKET]) for row in stored}

    monkeypatch.setattr(WindowTable, "write", explain_and_write)
    compacted = preprocess.compact_windows(
        spark, tmp_path / "windows", tmp_path / "compact"
    )
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == outgrown
    assert (
        read_bucket_assignments("compact") != read_bucket_assignments("windows")
    ) == outgrown
    assert_same_rows(window_steps(compacted), window_steps(refreshed))
