import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_text, collect_sorted_rows
from wakeline.llm import fingerprints, queries
from wakeline.llm.prefix_hashes import BASES, PRIME_BITS, PRIMES, PrefixHasher

TEXTS = st.lists(st.text("ab\0é\U0001f6e9", max_size=12), min_size=1, max_size=3)
SEED_SCHEMA = "doc_id long, start long, other_id long, other_start long"
SPAN_PAIR_SCHEMA = (
    "doc_id long, start long, end long, other_id long, other_start long, other_end long"
)


def horner_hash(text):
    high, low = (
        sum((ord(c) + 1) * pow(b, i, p) for i, c in enumerate(text)) % p
        for b, p in zip(BASES, PRIMES)
    )
    return high << PRIME_BITS | low


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


def exact_similarity(left, right):
    overlap = min(
        common_prefix_length(left, right)
        + common_prefix_length(left[::-1], right[::-1]),
        len(left),
        len(right),
    )
    return 1.0 if left == right else overlap / max(len(left), len(right))


@settings(deadline=None)
@given(TEXTS)
def test_span_hashes_match_reference_polynomial_hash(texts):
    joined = "".join(texts)
    starts, ends = np.triu_indices(len(joined) + 1)
    expected = [horner_hash(joined[start:end]) for start, end in zip(starts, ends)]
    assert (
        PrefixHasher().build(pa.array(texts)).spans(starts, ends).tolist() == expected
    )


@settings(deadline=None)
@given(TEXTS)
def test_binary_search_finds_every_longest_common_extension(texts):
    joined = "".join(texts)
    left_starts, right_starts = np.triu_indices(len(joined) + 1)
    result = (
        PrefixHasher()
        .build(pa.array(texts))
        .common_extensions(left_starts, right_starts, len(joined) - right_starts)
    )
    assert result.tolist() == [
        common_prefix_length(joined[i:], joined[j:])
        for i, j in zip(left_starts, right_starts)
    ]


def test_long_text_of_high_code_points_does_not_overflow():
    text = "\U0010ffff" * 20_000
    assert PrefixHasher().build(pa.array([text])).spans(
        np.array([0]), np.array([len(text)])
    )[0] == horner_hash(text)


def test_thue_morse_strings_do_not_collide():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    hashes = (
        PrefixHasher()
        .build(pa.array([thue_morse]))
        .spans(np.array([0, 2048]), np.array([2048, 4096]))
    )
    assert hashes[0] != hashes[1]


def test_sample_corpus_fingerprints_are_equal_iff_texts_are_equal(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").sort_by("doc_id")
    result = collect_sorted_rows(
        queries.document_fingerprints(spark, str(data_root / "sf0.01")),
        "doc_id",
        "n_chars",
        "fingerprint",
    )
    texts = [text or "" for text in docs["text"].to_pylist()]
    doc_fingerprints = [fingerprint for *_, fingerprint in result]
    assert [n_chars for _, n_chars, _ in result] == list(map(len, texts))
    assert (
        len(set(texts))
        == len(set(doc_fingerprints))
        == len(set(zip(texts, doc_fingerprints)))
        < len(texts)
    )


def test_similarity_approximates_common_prefix_and_suffix_ratio(spark):
    rng = random.Random(0)
    long_text = make_text(1, 200_000)
    pairs = [
        ("", ""),
        (None, ""),
        ("", "a"),
        ("a", "a\0"),
        ("aaaa", "aaaaaaaa"),
        (long_text, long_text),
        (long_text, long_text[:-1] + "#"),
    ]
    for seed in range(200):
        text = make_text(seed, rng.choice([1, 5, 50, 500]))
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        pairs += [
            (text, text[:start] + make_text(-seed, 3) + text[end:]),
            (text, text[start:]),
            (text, make_text(~seed, 50)),
        ]
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    fingerprint_cols = (fingerprints.fingerprint(name) for name in pairs_df.columns)
    for left, right, similarity in collect_sorted_rows(
        pairs_df.withColumn("found", fingerprints.likeness(*fingerprint_cols)), "*"
    ):
        expected = exact_similarity(left or "", right)
        assert expected * 8 / 9 <= similarity <= expected
        assert (similarity == 1) == ((left or "") == right)


def test_similarity_to_null_fingerprint_is_null(spark):
    fingerprinted = fingerprints.fingerprint_documents(documents(spark, ["some text"]))
    assert (
        fingerprinted.select(
            fingerprints.likeness("fingerprint", F.lit(None).cast("string"))
        ).first()[0]
        is None
    )


def test_common_extension_at_arbitrary_offsets(spark):
    long_text = make_text(2, 100_000)
    rows = [
        ("xxabcé\U0001f6e9d", "abcé\U0001f6e9e", 2, 0, 5),
        (long_text, f"#{long_text[:400_000]}#", 0, 1, 400_000),
    ]
    rows += [
        ("abc", "abc", *offsets, 0) for offsets in ((3, 3), (9, 0), (-1, -1), (None, 0))
    ]
    rows += [(None, "abc", 0, 0, 0), ("abc", "abc", 0, 0, 3), ("abc", "abc", 0, 0, 3)]
    df = spark.createDataFrame(
        rows, "first string, second string, here int, there int, expected long"
    ).coalesce(1)
    extension_col = fingerprints.common_extension(
        "first", "second", F.col("here"), F.col("there")
    )
    assert all(
        row.expected == row.found
        for row in df.select("expected", extension_col.alias("found")).collect()
    )


def test_compare_spans_matches_substring_equality(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aé", k=30)) for _ in range(5)] + ["", None]

    def make_random_span():
        start = rng.randrange(-1, 30)
        return (
            rng.choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 99, None]),
            start,
            start + rng.choice([-1, 0, 2, 2, 2, 2]),
        )

    def get_substring(doc_id, start, end):
        if doc_id in range(len(texts)) and 0 <= start <= end <= len(
            text := texts[doc_id] or ""
        ):
            return text[start:end]

    pairs = [(*make_random_span(), *make_random_span()) for _ in range(400)] * 2
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    result = collect_sorted_rows(
        fingerprints.compare_spans(
            docs, spark.createDataFrame(pairs, SPAN_PAIR_SCHEMA)
        ),
        "*",
    )
    assert len(result) == len(pairs) and {row[-1] for row in result} == {
        True,
        False,
        None,
    }
    for *pair, is_equal in result:
        left = get_substring(*pair[:3])
        right = get_substring(*pair[3:])
        assert is_equal == (None if None in (left, right) else left == right)


def test_hash_spans_keeps_all_spans_of_document_split_across_batches(spark):
    text = make_text(4, 100)
    spans = spark.range(300).select(
        F.lit(0).alias("doc_id"), F.col("id").alias("start"), F.lit(300).alias("end")
    )
    result = collect_sorted_rows(
        fingerprints.hash_spans(documents(spark, [text]), spans, spans_per_visit=16),
        "start",
        "span_hash",
    )
    assert result == [(start, horner_hash(text[start:300])) for start in range(300)]


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    result = fingerprints.fingerprint_documents(
        documents(spark, [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "é")])
    )
    doc_ids, lengths, doc_fingerprints = zip(
        *collect_sorted_rows(result, *result.columns)
    )
    assert (doc_ids, lengths) == ((1, 2, 3, 3, None), (0, 0, 1, 1, 1))
    assert (
        doc_fingerprints[0]
        == doc_fingerprints[1]
        != doc_fingerprints[2]
        == doc_fingerprints[3]
        == doc_fingerprints[4]
    )
    assert fingerprints.fingerprint_documents(documents(spark, [])).isEmpty()


def test_cross_document_match_lengths_equal_brute_force(spark):
    rng = random.Random(3)
    passage = make_text(3, 3000)
    split_offsets = [
        0,
        1,
        31,
        32,
        33,
        len(passage),
        *rng.sample(range(len(passage)), 20),
    ]
    texts = [
        passage,
        *(
            "é" * i + passage[:offset] + "#" + passage[offset:]
            for i, offset in enumerate(split_offsets)
        ),
    ]
    seeds = {(0, 0, i + 1, i) for i in range(len(split_offsets))} | {
        (0, 5, 0, 5),
        (0, len(passage), 1, 0),
    }
    seeds |= {
        (rng.randrange(9), rng.randrange(99), rng.randrange(9), rng.randrange(99))
        for _ in range(100)
    }
    expected = {
        (a, i, b, j): common_prefix_length(texts[a][i:], texts[b][j:])
        for a, i, b, j in seeds
    }
    expected |= dict.fromkeys(
        [(0, -1, 1, 0), (0, 0, 50, 1), (0, 0, 99, 0), (None, 0, 1, 0), (0, None, 1, 0)]
    )
    expected[0, 0, 50, 0] = 0

    docs = documents(
        spark,
        [*texts, (0, passage), (0, "~ a larger text"), (50, None), (None, passage)],
    )
    seeds_df = spark.createDataFrame(list(expected) * 2, SEED_SCHEMA).withColumns(
        {"low": F.lit(7), "length": F.lit("x")}
    )
    result = collect_sorted_rows(fingerprints.measure_matches(docs, seeds_df), "*")
    assert len(result) == len(expected)
    assert {row[:4]: row[4] for row in result} == expected


def test_empty_seeds_return_no_matches(spark):
    result = fingerprints.measure_matches(
        documents(spark, []), spark.createDataFrame([], SEED_SCHEMA)
    )
    assert (result.count(), result.dtypes[-1]) == (0, ("length", "bigint"))
