"""Test reading directories of many small files with synthetic contents."""

from wakeline.operators.cuts import target_parallelism
from wakeline.session import session_settings
from wakeline.sources import whole_files


def test_task_count_does_not_grow_with_file_count(spark, tmp_path, any_store):
    contents = {
        f"{i}.json": b"x" * (i % 5) for i in range(20 * target_parallelism(spark))
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    root = whole_files.require_input(spark, any_store(tmp_path))
    # Lower the partition size so a scan launches as many tasks as it would for 32 times as many files.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        files_df = whole_files.read_files(spark, root).select(
            whole_files.relative_path(root), "content"
        )
        assert files_df.rdd.getNumPartitions() <= 6 * target_parallelism(spark)
        assert sorted(map(tuple, files_df.collect())) == sorted(contents.items())


def test_files_matching_suffix_are_read_in_full_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(whole_files, "_BATCH_BYTES", 10)
    monkeypatch.setattr(whole_files, "_BATCH_ENTRIES", 7)
    contents = {f"{i}.gz": bytes(range(i)) for i in range(40)}
    for name, content in (contents | {"other.tmp": b"x"}).items():
        (tmp_path / name).write_bytes(content)
    root = whole_files.require_input(spark, tmp_path)
    files_df = whole_files.read_files(spark, root, ".gz").select(
        whole_files.relative_path(root), "content"
    )
    assert sorted(map(tuple, files_df.collect())) == sorted(contents.items())
