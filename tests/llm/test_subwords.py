import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_text, collect_sorted_rows
from wakeline.llm.gumbel_search import GumbelSearch
from wakeline.llm.lattice import LatticeBuilder
from wakeline.llm.subwords import decode, load_vocabulary, sample_segmentations
from wakeline.llm.texts import Texts

ALPHA = 0.1


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(spark, model_path):
    return load_vocabulary(spark, model_path)


def all_segmentations(text, vocabulary):
    """Return the exact probability of every segmentation of a short text."""
    ids = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings.to_arrow().to_pylist())
    }

    def segment(suffix):
        prefix_ends = [end for end in range(1, len(suffix) + 1) if suffix[:end] in ids]
        return (
            [
                (ids[suffix[:end]], *tail)
                for end in prefix_ends
                for tail in segment(suffix[end:])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: np.exp(ALPHA * vocabulary.scores[list(path)].sum())
        for path in segment(text.encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def draw(text, vocabulary, n_rows, n_samples):
    """Yield the per-row paths, log probabilities and log inclusion probabilities of each sample."""
    texts = Texts.of(pa.array([text] * n_rows))
    lattice = LatticeBuilder(vocabulary, ALPHA).build(texts)
    search = GumbelSearch(lattice, texts.offsets, np.arange(n_rows, dtype=np.uint64))
    for paths in list(search.best_paths(n_samples)):
        ids = np.split(lattice.piece[paths.edges], paths.offsets[1:-1])
        yield [
            tuple(ids[row].tolist()) for row in paths.rows
        ], paths.log_probs, search.log_inclusion(paths)


def test_distribution_matches_sampling_without_replacement(vocabulary):
    exact = all_segmentations(" the cat", vocabulary)
    n_rows = 30_000
    samples = list(draw(" the cat", vocabulary, n_rows, 3))
    first = Counter(samples[0][0])
    second = Counter(samples[1][0])
    for path, p in exact.items():
        p_second = sum(q * p / (1 - q) for other, q in exact.items() if other != path)
        assert (first[path] / n_rows, second[path] / n_rows) == pytest.approx(
            (p, p_second), abs=0.008
        )
    assert all(
        len(set(paths)) == 3
        for paths in zip(*(paths for paths, _, _ in samples), strict=True)
    )
    assert np.exp(samples[2][1]) == pytest.approx(
        [exact[path] for path in samples[2][0]], rel=1e-5
    )
    # Weighting by inverse inclusion probability gives an unbiased estimate of the mean token count.
    estimates = sum(
        np.exp(log_p - log_q) * [len(path) for path in paths]
        for paths, log_p, log_q in samples
    )
    assert estimates.mean() == pytest.approx(
        sum(p * len(path) for path, p in exact.items()), rel=0.02
    )


def test_requesting_too_many_samples_returns_each_segmentation_once(vocabulary):
    exact = all_segmentations(" cat", vocabulary)
    samples = list(draw(" cat", vocabulary, 1, len(exact) + 3))
    assert sorted(path for paths, _, _ in samples for path in paths) == sorted(exact)
    assert not np.concatenate([log_inclusion for _, _, log_inclusion in samples]).any()


def test_long_character_run_matches_reference_backward_pass(vocabulary):
    pieces = vocabulary.spellings.to_arrow().to_pylist()
    size = 10_000
    scores = {
        len(piece): ALPHA * score
        for piece, score in zip(pieces, vocabulary.scores)
        if set(piece) == {ord("-")}
    }
    log_beta = [0.0]
    for length in range(1, size + 1):
        log_beta.append(
            np.logaddexp.reduce(
                [
                    score + log_beta[length - n]
                    for n, score in scores.items()
                    if n <= length
                ]
            )
        )
    for (path,), log_probs, _ in draw("-" * size, vocabulary, 1, 2):
        assert log_probs[0] == pytest.approx(
            ALPHA * vocabulary.scores[list(path)].sum() - log_beta[size], abs=1e-4
        )


def test_unset_tokenizer_dir_raises_clear_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        load_vocabulary(spark)


def test_edge_case_texts_round_trip_exactly(spark, vocabulary, model_path):
    texts = [
        "",
        None,
        "  a\tb\n\0 ",
        " " * 500_000,
        "漢字𠀀\U0001f600é",
        "<s> <0x41> ▁x",
        "ré" * 9000,
        make_text(0, 60_000),
    ]
    samples = sample_segmentations(documents(spark, texts), vocabulary, samples=3)
    rows = (
        samples.withColumn("decoded", decode("ids", vocabulary)).toArrow().to_pylist()
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for row in rows:
        assert (
            row["decoded"]
            == reference_tokenizer.decode(row["ids"])
            == (texts[row["doc_id"]] or "")
        )
        assert (
            row["round_trip"]
            and row["log_prob"] <= 0
            and -np.inf < row["log_inclusion"] <= 0
        )
    # The empty text, the null text and the text of single-character tokens each have only one segmentation.
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == len(rows) == 3 + 3 * 5


def test_samples_depend_on_row_key_not_partitioning(spark, vocabulary):
    rows = [(doc_id, make_text(doc_id % 10, 60)) for doc_id in range(40)] + [
        (0, make_text(0, 60)),
        (None, make_text(0, 60)),
    ]
    columns = ("doc_id", "sample", "ids", "log_prob", "log_inclusion")
    baseline, partitioned = (
        collect_sorted_rows(
            sample_segmentations(documents(spark, rows, n), vocabulary), *columns
        )
        for n in (1, 5)
    )
    assert baseline == partitioned
    assert len({tuple(row[2]) for row in baseline}) == len(baseline) - 2


def test_handles_invalid_ids_and_empty_input(spark, vocabulary):
    lead_byte_id, letter_id = (
        int(vocabulary.byte_ids[value]) for value in (0xC3, ord("A"))
    )
    rows = [(0, None), (1, []), (2, [1, None, -5, 10**6, lead_byte_id, letter_id])]
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>")
    decoded = ids_df.select("n", decode(F.col("ids"), vocabulary).alias("text"))
    assert collect_sorted_rows(decoded, "n", "text") == [(0, None), (1, ""), (2, "�A")]
    assert sample_segmentations(documents(spark, []), vocabulary).isEmpty()
