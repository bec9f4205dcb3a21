"""Test sliced window functions and global row numbering against a sequential reference over sorted rows."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import frame, report
from tests.support import assert_same_rows, column, records
from wakeline import schemas
from wakeline.operators import folds
from wakeline.operators.cuts import (
    MAX_SLICE_ROWS,
    MAX_SLICES,
    SLICE_ROWS_SETTING,
    target_slice_rows,
    task_count,
)
from wakeline.operators.joins import KeySet, salted_join
from wakeline.operators.ordering import is_in_first_n, sort_and_number
from wakeline.operators.slices import Slices
from wakeline.operators.tracks import number_tracks
from wakeline.session import session_settings

ROWS = schemas.struct(key=schemas.STRING, seq=schemas.INT, value=schemas.LONG)


def compute_expected_results(values):
    """Yield the expected result of every sliced operation for each value in one group."""
    for pos, value in enumerate(values):
        preceding, following = (
            [v for v in part if v is not None]
            for part in (values[:pos], values[pos + 1 :])
        )
        reset_positions = [
            index for index in range(pos + 1) if index == 0 or values[index] is not None
        ]
        yield {
            "value": value,
            "lagged": values[pos - 3] if pos >= 3 else None,
            "led": values[pos + 2] if pos + 2 < len(values) else None,
            "count": len(preceding) + (value is not None),
            "since": pos - reset_positions[-1],
            "largest": max(preceding, default=None),
            "last": preceding[-1] if preceding else None,
            "next": following[0] if following else None,
        }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 999),
    size=st.sampled_from([1, 7, 90]),
    density=st.sampled_from([0.01, 0.2, 1.0]),
)
def test_window_functions_match_reference_for_any_slice_boundaries(
    spark, seed, size, density
):
    rng = random.Random(seed)
    keys = rng.choices(["hot", None, "", "rare"], [40, 30, 5, 1], k=600)
    rows = [
        {"key": key, "value": rng.randrange(99) if rng.random() < density else None}
        for key in keys
    ]
    value = F.col("value")
    with session_settings(spark, {SLICE_ROWS_SETTING: size}):
        slices = Slices.of(
            frame(spark, rows, ROWS), ["key"], ["seq"], behind=3, ahead=2
        )
    assert slices.cuts
    result = slices.with_columns(
        {"lagged": slices.lag(value, 3), "led": slices.lead(value, 2)}
    ).accumulate(
        {
            "count": folds.running_count(value.isNotNull()),
            "since": folds.rows_since(value.isNotNull() | slices.lag("seq").isNull()),
            "largest": folds.max_before(value),
            "last": folds.last_before(value),
            "next": folds.first_after(value),
        }
    )
    actual = records(result.rows(), "seq")
    for key in set(keys):
        group_rows = [
            {name: row[name] for name in row.keys() - {"key", "seq"}}
            for row in actual
            if row["key"] == key
        ]
        assert group_rows == list(
            compute_expected_results(
                [row["value"] for row in rows if row["key"] == key]
            )
        )


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(spark):
    ids = spark.range(600_000)
    skewed_df = ids.select(
        F.when(F.col("id") % 3 == 0, "00beac")
        .otherwise((F.col("id") % 5000).cast("string"))
        .alias("icao24"),
        F.timestamp_seconds(F.lit(0)).alias("ts"),
        F.col("id").alias("batch_id"),
        F.lit(0).alias("seq"),
    )
    is_hot_key = F.col("icao24") == "00beac"
    mismatch_count = F.count_if(
        is_hot_key & (F.col("track_pos") != F.col("batch_id") / 3 + 1)
    )
    partition_stats = (
        number_tracks(skewed_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), mismatch_count)
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 600_000
    assert max(row[1] for row in partition_stats) < 0.2 * 600_000
    assert not any(row[2] for row in partition_stats)


@pytest.mark.parametrize("total", [10**9, 10**11, 10**13])
def test_slice_count_is_bounded_and_task_count_scales_with_input(spark, total):
    assert total / target_slice_rows(spark, total) <= MAX_SLICES
    assert task_count(spark, total) == min(total // MAX_SLICE_ROWS, MAX_SLICES)


def test_lag_and_lead_reject_offsets_beyond_declared_context(spark):
    slices = Slices.of(frame(spark, [report(0)]), ["icao24"], ["seq"], behind=1)
    with pytest.raises(ValueError, match="2 rows behind"):
        slices.lag("alt", 2)
    with pytest.raises(ValueError, match="1 ahead"):
        slices.lead("alt")


def test_sort_and_number_orders_by_code_point_across_partitions(spark, either_size):
    keys = ["", "Z", "a", "é", "ｚ", "\U0001f6e9"]
    rows = [{"key": key} for key in random.Random(1).choices(keys, k=200)]
    numbered = records(
        sort_and_number(frame(spark, rows, ROWS), ["key", "seq"], "place")
    )
    assert [row["place"] for row in numbered] == list(range(200))
    assert [key for key, _ in itertools.groupby(row["key"] for row in numbered)] == keys


@pytest.mark.parametrize("count", [0, 61, 100])
def test_is_in_first_n_selects_exactly_n_rows(spark, as_if_huge, count):
    df = frame(spark, [{"key": "same", "value": -(i**4)} for i in range(100)], ROWS)
    assert column(df.filter(is_in_first_n(df, ["key", "value"], count)), "seq") == list(
        range(100 - count, 100)
    )


def test_key_set_keep_and_drop_are_complementary(spark, either_size):
    keys = ["hot"] * 80 + ["warm"] * 60 + ["listed", "other", None]
    df = frame(spark, [{"key": key} for key in keys], ROWS)
    key_set = KeySet(
        frame(
            spark,
            [{"key": key} for key in ("hot", "hot", "listed", "absent", None)],
            ROWS,
        ),
        "key",
    )
    assert column(key_set.keep(df), "key") == ["hot"] * 80 + ["listed"]
    assert column(key_set.drop(df), "key") == ["warm"] * 60 + ["other", None]


def test_salted_join_matches_inner_join_and_distributes_hot_key(spark):
    df = frame(
        spark,
        [{"key": key} for key in ["crowded"] * 100 + ["pair", "pair", "alone", None]],
        ROWS,
    )
    left = df.select("key", "seq")
    right = df.select("key", F.col("seq").alias("other"))
    joined = salted_join(left, right, ["key"], rows_per_part=4)
    assert_same_rows(joined, left.join(right, "key"))
    assert (
        joined.filter(F.col("key") == "crowded")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )
