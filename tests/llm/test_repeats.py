import hashlib
import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_text,
    collect_sorted_rows,
)
from wakeline.llm import queries, repeats
from wakeline.llm.repeats import remove_repeats
from wakeline.llm.run_index import RunIndex


def brute_force_remove_repeats(texts, min_length):
    """Yield the byte length, removed spans and remaining bytes of each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in itertools.batched(boundaries, 2)
        ]
        yield len(data), spans, bytes(itertools.compress(data, ~removed_mask))


@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abaababaabaab"]), min_size=1
    ),
    st.integers(1, 20),
)
def test_run_index_matches_naive_suffix_array(fragments, length):
    text = b"".join(fragments)
    index = RunIndex.build(np.frombuffer(text, np.uint8))
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        start and text[start - 1] + 1 for start in suffix_array
    ]
    (matches,) = index.matching_statistics(length)
    assert matches.sources[suffix_array[1:]].tolist() == suffix_array[:-1]
    full_window_mask = np.arange(len(text)) <= len(text) - length
    expected = [
        is_full and text.find(text[start : start + length]) == start
        for start, is_full in enumerate(full_window_mask)
    ]
    assert index.first_occurrences(length, full_window_mask).tolist() == expected


def test_repeated_text_adds_few_bwt_runs():
    text = make_text(0, 500).encode()
    n_runs_single, n_runs_repeated = (
        len(RunIndex.build(np.frombuffer(text * copies, np.uint8)).symbols)
        for copies in (1, 50)
    )
    assert n_runs_repeated < n_runs_single + 10


def test_sample_corpus_results_match_brute_force(spark, data_root):
    doc_ids, texts = (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .columns[:2]
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in zip(
            doc_ids.to_pylist(), brute_force_remove_repeats(texts.to_pylist(), 100)
        )
    ]
    result = queries.repeated_strings(spark, str(data_root / "sf0.001"))
    assert collect_sorted_rows(result, *result.columns) == expected


@pytest.mark.parametrize(("length", "shard_bytes"), [(100, 1 << 19), (30, 300)])
def test_boilerplate_near_duplicate_periodic_and_long_texts_match_brute_force(
    spark, length, shard_bytes
):
    rng = random.Random(2)
    boilerplate = make_text(0, 40)
    long_text = make_text(1, 30_000)
    texts = [
        f"{make_text(seed, 20)} {boilerplate} {make_text(-seed, 20)}"
        for seed in range(2, 300)
    ]
    texts += [
        replace_random_words(rng, make_text(900, 200), 0.03) for _ in range(80)
    ] + [long_text, long_text[9000:30_000]]
    texts += [None, "", "a" * length, "b" * (length + 1), "é" * 9000, "abc" * 70] + [
        "#" * (length - 1)
    ] * 2
    rng.shuffle(texts)
    result = (
        remove_repeats(documents(spark, texts), length, shard_bytes)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    expected = list(brute_force_remove_repeats(texts, length))
    assert [
        (row["n_bytes"], row["removed"], row["kept_bytes"]) for row in result
    ] == expected


@pytest.mark.parametrize(("edited_share", "rows_per_copy"), [(0, 2), (0.003, 8)])
def test_heavily_duplicated_text_produces_few_segments_per_copy(
    spark, monkeypatch, edited_share, rows_per_copy
):
    rng = random.Random(4)
    find_segments = repeats._stretches
    counts = []

    def segments_spy(*args):
        counts.append((segments := find_segments(*args)).count())
        return segments

    monkeypatch.setattr(repeats, "_stretches", segments_spy)
    texts = [
        replace_random_words(rng, make_text(5, 300), edited_share) for _ in range(2000)
    ]
    result = (
        remove_repeats(documents(spark, texts)).toArrow().sort_by("doc_id").to_pylist()
    )
    expected = list(brute_force_remove_repeats(texts, 100))
    assert [
        (row["n_bytes"], row["removed"], row["kept_bytes"]) for row in result
    ] == expected
    assert 0 < sum(counts) <= rows_per_copy * len(texts)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "".join(map(str, range(100)))
    other_text = "".join(map(str, range(100, 150)))
    result = remove_repeats(
        documents(
            spark,
            [(None, text), (7, text), (7, text), (7, other_text), (8, other_text)],
        )
    )
    assert collect_sorted_rows(result, "doc_id", "n_removed") == [
        (7, 0),
        (7, 0),
        (7, 0),
        (8, 150),
        (None, 190),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
