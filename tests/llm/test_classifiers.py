"""Tests for the toxicity, quality and language classifiers: reference checks, held-out accuracy and edge cases."""

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_text, collect_sorted_rows
from wakeline.llm import language, quality, queries, toxicity
from wakeline.llm.arrays import GOLDEN_RATIO_64, mix64
from wakeline.llm.texts import Texts
from wakeline.llm.weak_labels import LabelModel

LABEL_SCHEMA = "doc_id long, toxic int"


def share(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("double"))).first()[0]


def test_toxicity_accuracy_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, sf_dir).filter("held_out")
    scores = spark.createDataFrame(
        scores.join(queries.table(spark, sf_dir, "labels"), "doc_id").toArrow()
    )
    assert share(scores.filter("toxic = 1"), "predicted = 1") > 0.85
    assert share(scores.filter("toxic = 0"), "predicted = 0") > 0.99


def test_toxicity_accuracy_with_small_training_set(spark, data_root):
    docs, labels = (
        queries.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, labels.filter("doc_id % 2 = 0"), max_rows=400)
    test_labels = labels.filter("doc_id % 2 = 1")
    scores = toxicity.score_toxicity(
        docs.join(test_labels, "doc_id", "left_semi"), model
    ).join(test_labels, "doc_id")
    scores = spark.createDataFrame(scores.toArrow())
    assert share(scores.filter("toxic = 1"), "predicted = 1") > 0.8
    assert share(scores.filter("toxic = 0"), "predicted = 0") > 0.99


def reference_buckets(text):
    padded = [max(ord(character), 32) for character in f" {text.lower()} "]
    buckets = Counter()
    for length in toxicity.NGRAM_LENGTHS:
        for start in range(len(padded) - length + 1):
            ngram_hash = 0
            for code_point in padded[start : start + length]:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 32) + code_point)
                    * int(GOLDEN_RATIO_64)
                    % 2**64
                )
            buckets[ngram_hash >> 42] += 1
    return buckets


def test_toxicity_log_ratios_and_scores_match_ngram_reference(spark):
    # "Zzyzx" is a synthetic toxic term.
    texts = [
        make_text(seed, 20).upper() + "\nzzyzx" * 6 * (seed % 3 == 0)
        for seed in range(30)
    ] + ["", "ab"]
    docs = documents(spark, texts)
    counts = [Counter(), Counter()]
    labelled = docs.withColumn("toxic", F.col("text").contains("zzyzx"))
    for text in texts:
        counts["zzyzx" in text].update(
            {bucket: min(count, 4) for bucket, count in reference_buckets(text).items()}
        )
    seen_buckets = sorted(counts[0] | counts[1])
    clean, toxic = np.array(
        [[class_counts[bucket] for bucket in seen_buckets] for class_counts in counts]
    )
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    actual = toxicity._ClassCounts.of(labelled.select("text", "toxic"))
    assert actual.seen().tolist() == seen_buckets
    expected = np.log((toxic / prior + 10) / (clean / (1 - prior) + 10))
    assert actual.judge(actual.counts[seen_buckets])[0] == pytest.approx(
        expected, abs=1e-5
    )

    model = toxicity.fit_toxicity(docs, labelled)
    for text, (_, score) in zip(
        texts,
        collect_sorted_rows(toxicity.score_toxicity(docs, model), "doc_id", "score"),
        strict=True,
    ):
        logit_terms = (
            model.weights[b] * np.log1p(n * 2000 / (len(text) + 302))
            for b, n in reference_buckets(text).items()
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-model.bias - sum(logit_terms))), abs=1e-5
        )


def test_toxicity_learns_hundreds_of_distinct_terms(spark):
    # The toxic terms are random strings.
    rng = random.Random(0)
    toxic_terms = [
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(300)
    ]
    texts = [
        f"{make_text(n, 30)} {rng.choice(toxic_terms) if n % 5 == 0 else 'ka'} {make_text(~n, 30)}"
        for n in range(12_000)
    ]
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity(
        docs, spark.range(10_000).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    )
    scores = toxicity.score_toxicity(docs.filter("doc_id >= 10000"), model)
    assert share(scores.filter("doc_id % 5 = 0"), "predicted = 1") >= 0.9
    assert share(scores.filter("doc_id % 5 > 0"), "predicted = 0") > 0.99


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root, tmp_path):
    sf_dir = str(data_root / "sf0.001")
    fold_hash = "crc32(binary(string(doc_id)))"
    overrides = {
        "labels": ("toxic", f"if({fold_hash} % 5 = 0, 1 - toxic, toxic)"),
        "documents": ("lang", f"if({fold_hash} % 4 = 2, 'xx', lang)"),
    }
    for name, (column, expr) in overrides.items():
        queries.table(spark, sf_dir, name).withColumn(
            column, F.expr(expr)
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.toxicity_scores, queries.document_languages):
        assert collect_sorted_rows(query(spark, sf_dir), "*") == collect_sorted_rows(
            query(spark, str(tmp_path)), "*"
        )


def test_toxicity_handles_edge_case_labels_and_texts(spark):
    # "Zzyzx" is a synthetic toxic term.
    texts = [
        make_text(seed, 60) + " zzyzx" * 2 * (seed % 4 == 0) for seed in range(200)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = toxicity.fit_toxicity(
        documents(spark, [*texts, (0, texts[0])]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        150,
    )
    long_text = make_text(7, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "ZZYZX\nZzyzx"),
        (3, "ZZYZX\nZzyzx"),
        (4, long_text),
        (None, long_text + " zzyzx" * 2000),
    ]
    docs = documents(spark, rows)
    expected = [(1, 0), (2, 0), (3, 1), (3, 1), (4, 0), (None, 1)]
    assert (
        collect_sorted_rows(toxicity.score_toxicity(docs, model), "doc_id", "predicted")
        == expected
    )
    clean_docs = toxicity.drop_toxic(docs, model)
    assert (clean_docs.columns, clean_docs.count()) == (docs.columns, 3)


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "one class"])
def test_toxicity_flags_nothing_without_positive_labels(spark, labels):
    docs = documents(spark, ["some text", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert toxicity.drop_toxic(docs, model).count() == 2
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_label_model_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    y_true = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 5)) < 0.7
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [*model.accuracies, model.good_share] == pytest.approx(
        [*accuracies, 0.7], abs=0.02
    )
    is_positive = y_true[:, 0] > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_positive)
        > np.mean((votes.sum(axis=1) >= 0) == is_positive) + 0.03
    )


def test_quality_predictions_match_unseen_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    scores = queries.quality_scores(spark, sf_dir).join(
        queries.table(spark, sf_dir, "labels"), "doc_id"
    )
    assert share(scores.filter("quality = 1"), "keep") > 0.98
    assert share(scores.filter("quality = 0"), "keep") < 0.05


def test_text_ratios_match_reference_counts():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "BIG! ", "it, ", "#", " \n"], k=n % 25))
        for n in range(300)
    ]
    ratios = quality._compute_text_ratios(
        batch := Texts.of(pa.array(texts)), batch.words()
    )
    for i, text in enumerate(texts):
        words, distinct_lines = text.split(), {
            tuple(sorted(line.split())) for line in text.split("\n")
        }
        trigrams = list(zip(words, words[1:], words[2:]))
        non_whitespace = "".join(words)
        word_counts = {
            "exclamations": sum(word.endswith("!") for word in words),
            "punctuated": sum(word.endswith(",") for word in words),
            "echoes": sum(first == second for first, second in zip(words, words[1:])),
            "commonest_word": max(Counter(words).values(), default=0),
            "distinct_words": len(set(words)),
            "repeated_phrases": len(trigrams) - len(set(trigrams)),
            "repeated_lines": len(words) - sum(map(len, distinct_lines)),
        }
        byte_counts = {
            "symbols": non_whitespace.count("#"),
            "capitals": sum(map(str.isupper, non_whitespace)),
        }
        for counts, total in (
            (word_counts, len(words)),
            (byte_counts, len(non_whitespace)),
        ):
            assert {
                name: round(getattr(ratios, name)[i] * total) for name in counts
            } == counts


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_quality_rejects_repeated_sentences(spark, data_root, scale):
    model = quality.fit_quality(
        queries.table(spark, str(data_root / scale), "documents")
    )
    sentence = "It is one of the plain things, and so we say it to them."
    docs = documents(
        spark,
        [sentence, f"{sentence} " * 200, f"{sentence}\n" * 200, f"{sentence} " * 10],
    )
    assert collect_sorted_rows(
        quality.score_quality(docs, model), "doc_id", "keep"
    ) == [(n, n == 0) for n in range(4)]


def test_quality_handles_edge_case_rows(spark, data_root):
    train_docs = queries.table(spark, str(data_root / "sf0.001"), "documents")
    text = "It is one of the plain things, and so we say it. Then the day went by as it had to. "
    rows = [
        (1, None),
        (2, " \n"),
        (3, text),
        (3, text),
        (4, "BUY!! NOW!! " * 50_000),
        (None, "spam " * 99),
    ]
    scores = quality.score_quality(
        documents(spark, rows), quality.fit_quality(train_docs)
    )
    expected = [(1, False), (2, False), (3, True), (3, True), (4, False), (None, False)]
    assert collect_sorted_rows(scores, "doc_id", "keep") == expected
    empty_docs = documents(spark, [])
    assert quality.score_quality(empty_docs, quality.fit_quality(empty_docs)).isEmpty()


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions = queries.document_languages(spark, sf_dir).join(
        queries.table(spark, sf_dir, "documents"), "doc_id"
    )
    assert (
        share(
            predictions.filter("held_out"), "lang = lang_pred AND score BETWEEN 0 AND 1"
        )
        > 0.98
    )


def reference_profile(text, dimensions=128):
    """Return the weighted sum of a text's trigram vectors, each the product of its letters' rotated bipolar vectors."""
    lanes = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_RATIO_64

    def encode_letter(letter, position):
        bits = np.unpackbits(
            mix64(mix64(np.array([ord(letter)], np.uint64)) + lanes).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * position)

    letters = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    trigrams = Counter(zip(letters, letters[1:], letters[2:]))
    return sum(
        round(count**0.5) * np.prod([*map(encode_letter, trigram, range(3))], axis=0)
        for trigram, count in trigrams.items()
    )


def test_language_id_matches_reference_and_breaks_ties_alphabetically(spark):
    train_rows = [
        ("zz", make_text(0, 40)),
        ("aa", make_text(0, 40)),
        ("mm", "Xy, xyz; 12 zyx!"),
        ("mm", "yxx xxxxxx"),
    ]
    profiles = language.fit_languages(
        spark.createDataFrame(train_rows, "lang string, text string"), dimensions=128
    )
    texts = [make_text(1, 30), "xyz... XYZ"]
    predictions = collect_sorted_rows(
        language.identify_languages(documents(spark, texts), profiles), "*"
    )
    assert [lang for _, lang, _ in predictions] == ["aa", "mm"]
    for text, (_, lang, score) in zip(texts, predictions, strict=True):
        doc_profile = reference_profile(text)
        prototype = sum(
            reference_profile(sample) for label, sample in train_rows if label == lang
        )
        assert score == pytest.approx(
            doc_profile
            @ prototype
            / np.linalg.norm(doc_profile)
            / np.linalg.norm(prototype)
        )


def test_fit_languages_rejects_high_cardinality_label_column(spark):
    docs = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "string(id) AS lang", "'some text' AS text"
    )
    with pytest.raises(ValueError, match="does not name languages"):
        language.fit_languages(docs, dimensions=64)


def test_language_id_handles_edge_case_rows(spark):
    greek = {"syllables": ["κα", "λο", "μη", "ρε"]}
    train_docs = documents(
        spark,
        [
            make_text(0, 500),
            make_text(1, 500, **greek),
            make_text(2, 500, **greek),
            "12",
        ],
    )
    train_docs = train_docs.withColumn(
        "lang", F.get(F.lit(["la", "el", None, "digits"]), F.col("doc_id").cast("int"))
    )
    rows = [
        (1, None),
        (2, "12 ?!"),
        (3, "ΚΑΛΟ"),
        (3, "ΚΑΛΟ"),
        (None, "καλο " * 9 + make_text(3, 200_000)),
    ]
    predictions = language.identify_languages(
        documents(spark, rows), language.fit_languages(train_docs)
    )
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == [
        (1, "und"),
        (2, "und"),
        (3, "el"),
        (3, "el"),
        (None, "la"),
    ]
    empty_profiles = language.fit_languages(train_docs.limit(0))
    assert (
        collect_sorted_rows(
            language.identify_languages(train_docs, empty_profiles).distinct(),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 4
    )
    assert language.identify_languages(documents(spark, []), empty_profiles).isEmpty()
