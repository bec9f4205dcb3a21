"""Tests for counting, inventorying and sampling a lake's data files without scanning their rows."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, report, write_file
from tests.support import assert_same_rows, column, records
from wakeline import schemas
from wakeline.operators.sampling import sample_usable_values
from wakeline.plans import lake_files
from wakeline.queries import inputs, storage
from wakeline.sources import lake, whole_files
from wakeline.sources.tables import NoInputError

CORRUPT_BYTES = b"deliberately corrupted, so that reading it would fail"


def corrupt_data_pages(path):
    """Overwrite the data pages of a Parquet file, leaving its footer intact."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        b"PAR1".ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )


@pytest.fixture
def uneven_lake(tmp_path):
    """Create a lake with three non-empty files (one with integer rates), two empty files and a hidden file."""
    lake_dir = tmp_path / "a lake, 100%"
    for name, n_rows in {
        "h=00/a": 2,
        "h=00/b": 0,
        "h=01/c": 5000,
        "h=02/d": 0,
        "_hidden/e": 1,
    }.items():
        write_file(lake_dir / f"{name}.parquet", [report(0)] * n_rows)
    table = make_arrow_table([report(0)], schemas.REPORT)
    int_schema = pa.schema(
        [
            f.with_type(pa.int64()) if f.name in schemas.RATES else f
            for f in table.schema
        ]
    )
    pq.write_table(table.cast(int_schema), lake_dir / "h=01" / "first.parquet")
    return lake_dir


def test_count_files_reads_only_footers_and_skips_empty_files(spark, uneven_lake):
    for file in uneven_lake.rglob("*.parquet"):
        corrupt_data_pages(file)
    assert lake.count_files(spark, uneven_lake) == 3


def test_inventory_reads_only_footers_and_counts_bad_files_separately(
    spark, tmp_path, uneven_lake, any_store
):
    for file in uneven_lake.rglob("*.parquet"):
        corrupt_data_pages(file)
    (uneven_lake / "h=02" / "broken.parquet").write_bytes(CORRUPT_BYTES)
    inventory = lake_files.take_inventory(
        spark, any_store(uneven_lake), tmp_path / "inventory"
    )
    assert [
        tuple(row.values()) for row in records(inventory.drop("n_bytes"), "folder")
    ] == [
        ("all", 3, 5003, 1, 2, 1),
        ("h=00", 1, 2, 0, 1, 0),
        ("h=01", 2, 5001, 1, 0, 0),
        ("h=02", 0, 0, 0, 1, 1),
    ]
    assert column(inventory, "n_bytes", "folder")[0] == sum(
        file.stat().st_size for file in uneven_lake.glob("h=*/*")
    )


def test_sampling_skips_empty_and_corrupt_files(spark, tmp_path, uneven_lake):
    (uneven_lake / "h=02" / "broken.parquet").write_bytes(CORRUPT_BYTES)
    assert (
        lake_files.sample_lake_files(
            spark, uneven_lake, tmp_path / "sample", n_files=3
        ).count()
        == 5003
    )


def test_sampling_opens_only_selected_files(spark, tmp_path, any_store):
    for file_id in range(30):
        write_file(
            tmp_path / "lake" / f"h={file_id % 3}" / f"{file_id}.parquet",
            [report(file_id)] * (file_id + 1),
        )
    sample = lake_files.sample_lake_files(
        spark, tmp_path / "lake", tmp_path / "sample", n_files=4
    ).toArrow()
    sampled_counts = Counter(sample["batch_id"].to_pylist())
    assert len(sampled_counts) == 4 and all(
        count == file_id + 1 for file_id, count in sampled_counts.items()
    )
    for file in (tmp_path / "lake").rglob("*.parquet"):
        if int(file.stem) not in sampled_counts:
            file.write_bytes(CORRUPT_BYTES)
    assert_same_rows(
        lake_files.sample_lake_files(
            spark, any_store(tmp_path / "lake"), tmp_path / "again", 4
        ),
        sample,
    )


def test_hourly_lake_sample_contains_ten_complete_hours(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    hour_expr = F.floor(F.col("snapshot_time") / 3600)
    sample = storage.sample_lake_files(spark, data_dir)
    hours = [hour for (hour,) in sample.select(hour_expr).distinct().collect()]
    assert len(hours) == 10
    assert_same_rows(
        sample, inputs.reports(spark, data_dir).filter(hour_expr.isin(hours))
    )


def test_sampling_is_uniform_and_checks_only_sampled_values(spark):
    values = spark.range(12, numPartitions=1)
    sampled_counts = Counter()
    for seed in range(40):
        checked = []
        sample = sample_usable_values(
            values,
            5,
            lambda batch: checked.extend(batch) or [n for n in batch if n > 1],
            seed,
        )
        assert len(sample.usable) == 5 and sorted(checked) == sorted(
            sample.usable + sample.unusable
        )
        sampled_counts.update(sample.usable)
    assert sorted(sampled_counts) == list(range(2, 12)) and all(
        10 <= count <= 30 for count in sampled_counts.values()
    )


def test_sampling_mostly_unusable_values_takes_few_iterations(spark):
    batches = []
    sample = sample_usable_values(
        spark.range(400, numPartitions=1),
        4,
        lambda batch: batches.append(batch) or {7, 8} & set(batch),
    )
    assert (sorted(sample.usable), len(sample.unusable)) == ([7, 8], 398)
    assert len(batches) < 70


def test_list_files_includes_empty_and_nested_files_but_skips_hidden(
    spark, tmp_path, any_store
):
    visible = {"empty": 0, "a b/100%+é": 3, "1/2/3/4/5/deep": 1, "only/empty": 0}
    for name, length in (visible | {"_log/x": 1, "1/2/3/4/.x.crc": 1}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * length)
    root = whole_files.require_input(spark, any_store(tmp_path))
    listing = whole_files.list_files(spark, root).select(
        whole_files.relative_path(root), "length"
    )
    assert dict(listing.collect()) == visible


@pytest.mark.parametrize(
    "job", [lake_files.take_inventory, lake_files.sample_lake_files]
)
def test_missing_lake_error_includes_path(spark, tmp_path, job):
    with pytest.raises(NoInputError, match="absent"):
        job(spark, tmp_path / "absent", tmp_path / "output")
