import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import report, write_file
from wakeline import workspace


def test_materialize_uses_checkpoint_dir_and_only_scratch_tables_are_removed(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = workspace.materialize(spark.range(3))
    paths_before = set(shared_dir.glob("*/*"))
    with workspace.scratch_space(spark):
        (scratch_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(5))
        )
        assert scratch_df.count() == 5
        assert all(
            str(shared_dir) in file
            for file in scratch_df.inputFiles() + retained_df.inputFiles()
        )
    assert set(shared_dir.glob("*/*")) == paths_before
    assert retained_df.count() == 3


def test_application_cleans_up_only_its_own_files_on_exit(tmp_path):
    (tmp_path / "not ours").touch()
    program = f"""
from wakeline import session, workspace
spark = session.build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
assert workspace.materialize(spark.range(3)).inputFiles()
"""
    # Capturing the output also waits for the JVM to exit, since it inherits the pipes.
    subprocess.run(
        [sys.executable, "-c", program],
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["not ours"]
    assert not list(tmp_path.glob("wakeline*"))


def test_workers_list_and_inspect_files_without_the_package_installed(tmp_path):
    write_file(tmp_path / "lake" / "reports.parquet", [report(0)])
    program = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from wakeline import session
from wakeline.sources import lake, whole_files
spark = session.build_session("local[1]")
assert lake.read_reports(spark, "lake").count() == whole_files.list_files(spark, "lake").count() == 1
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", program],
        cwd=tmp_path,
        env=env,
        check=True,
        capture_output=True,
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)
