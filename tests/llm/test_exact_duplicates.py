import hashlib
import random
import re

import pytest

from tests.llm.corpus import documents, make_text, collect_sorted_rows
from tests.support import assert_same_rows, run_sql
from wakeline.llm import exact_duplicates, queries, queries_sql
from wakeline.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates

GROUP = ("doc_id", "keep_id", "group_size", "kept")


def test_sample_corpus_groups_match_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.exact_duplicate_groups(spark, sf_dir),
        run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, sf_dir),
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        rng.choice(["", "x" * 30])
        + "".join(rng.choices("aé \t\n\0", k=rng.randrange(5)))
        for _ in range(600)
    ]
    normalised = [re.sub(r"[ \t-\r]+", " ", text) for text in texts]
    expected = [
        (i, normalised.index(text), normalised.count(text), normalised.index(text) == i)
        for i, text in enumerate(normalised)
    ]
    assert (
        collect_sorted_rows(find_exact_duplicates(documents(spark, texts)), *GROUP)
        == expected
    )


def test_handles_whitespace_nulls_duplicate_rows_and_long_texts(spark):
    long_text = make_text(0, 100_000)
    rows = [
        (5, "a b"),
        (-3, "a\t\r\n\v\f b"),
        (None, "a b"),
        (6, "a b "),
        (7, "a\xa0b"),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    docs = documents(
        spark,
        [*rows, (10, long_text + "x"), (11, long_text + "y"), (12, "z"), (12, "z")],
    )
    groups = find_exact_duplicates(docs)
    assert collect_sorted_rows(groups, *GROUP) == [
        *[(-3, -3, 3, True), (5, -3, 3, False), (6, 6, 1, True), (7, 7, 1, True)],
        *[
            (8, 8, 3, True),
            (9, 8, 3, False),
            (9, 8, 3, False),
            (10, 10, 1, True),
            (11, 11, 1, True),
        ],
        *[(12, 12, 2, False), (12, 12, 2, True), (None, -3, 3, False)],
    ]
    assert (
        groups.filter("doc_id = -3").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text")[:4] == [
        rows[1],
        *rows[3:6],
    ]
    assert deduplicated.count() == 7


def test_skewed_text_is_split_across_range_partitions_but_forms_one_group(
    spark, monkeypatch
):
    captured_runs = []
    original_join = exact_duplicates._join_cut_runs
    monkeypatch.setattr(
        exact_duplicates,
        "_join_cut_runs",
        lambda runs: captured_runs.append(runs) or original_join(runs),
    )
    docs = documents(spark, ["same" if i % 2 else f"same {i}" for i in range(3000)])
    expected = [(i, 1, 1500, i == 1) if i % 2 else (i, i, 1, True) for i in range(3000)]
    assert collect_sorted_rows(find_exact_duplicates(docs), *GROUP) == expected
    assert (
        max(collect_sorted_rows(captured_runs[0].groupBy("range").count(), "count"))[0]
        < 800
    )


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
