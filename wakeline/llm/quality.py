"""Document quality scoring with weak supervision, requiring no labelled data.

Heuristic rules vote on each document. A label model (``weak_labels``) estimates each rule's accuracy from the votes,
and its posterior probabilities are used to train a linear scorer on hashed words, word shapes, text length and
repetition. The scorer also handles texts on which the rules abstain or disagree. The rules assume
whitespace-delimited words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    GOLDEN_RATIO_64,
    count_distinct,
    from_lists,
    mix64,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    to_list_array,
)
from wakeline.llm.columns import text_or_empty
from wakeline.llm.linear import fit_logistic, sigmoid
from wakeline.llm.texts import Texts, Words, chunk_bounds, iter_chunks
from wakeline.llm.weak_labels import LabelModel

THRESHOLD = 0.5
_WORD_FEATURES, _SHAPE_FEATURES = 1024, 1024
_HASHED_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES
# Each threshold defines a binary feature: word count at or below it, or repetition ratio above it.
_SHORT_STEPS = np.array([2, 5, 10, 20])
_REPEAT_STEPS = np.arange(6, 20) / 20
_FEATURES = _HASHED_FEATURES + len(_SHORT_STEPS) + 2 * len(_REPEAT_STEPS)
_PHRASE_WORDS = 3

_SYMBOL, _LOWER, _UPPER, _DIGIT, _STOP, _SHOUT, _PAUSE, _SPACE = range(8)
# Lookup table from byte to character class. Non-ASCII bytes are treated as lowercase letters.
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".?")] = _STOP
_BYTE_CLASSES[ord("!")] = _SHOUT
_BYTE_CLASSES[list(b",;:-'\"()")] = _PAUSE
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE


class TextRatios(NamedTuple):
    """Per-text rule inputs: fractions of non-whitespace bytes, then fractions of words, then the word count."""

    symbols: np.ndarray
    capitals: np.ndarray
    small_letters: np.ndarray
    plain_words: np.ndarray
    short_words: np.ndarray
    odd_endings: np.ndarray
    exclamations: np.ndarray
    punctuated: np.ndarray
    echoes: np.ndarray
    commonest_word: np.ndarray
    distinct_words: np.ndarray
    repeated_phrases: np.ndarray
    repeated_lines: np.ndarray
    n_words: np.ndarray


# Maps each rule name to (vote, predicate). A rule abstains when its predicate is false.
RULES = {
    "many symbols": (-1, lambda r: r.symbols > 0.08),
    "shouting": (-1, lambda r: r.capitals > 0.35),
    "exclamations": (-1, lambda r: r.exclamations > 0.25),
    "few small letters": (-1, lambda r: r.small_letters < 0.7),
    "odd word endings": (-1, lambda r: r.odd_endings > 0.2),
    "few plain words": (-1, lambda r: r.plain_words < 0.5),
    "stuttering": (-1, lambda r: r.echoes > 0.3),
    "one word dominates": (-1, lambda r: (r.n_words >= 20) & (r.commonest_word > 0.3)),
    "tiny vocabulary": (-1, lambda r: (r.n_words >= 20) & (r.distinct_words < 0.15)),
    "repeated phrases": (-1, lambda r: r.repeated_phrases > 0.45),
    "repeated lines": (-1, lambda r: r.repeated_lines > 0.45),
    "no function words": (-1, lambda r: (r.n_words >= 30) & (r.short_words < 0.08)),
    "plain words": (1, lambda r: r.plain_words > 0.7),
    "function words": (1, lambda r: (r.short_words > 0.15) & (r.odd_endings < 0.15)),
    "sentences": (
        1,
        lambda r: (r.punctuated > 0.07) & (r.small_letters > 0.8) & (r.symbols < 0.04),
    ),
    "varied prose": (
        1,
        lambda r: (r.distinct_words > 0.3)
        & (r.echoes < 0.15)
        & (r.small_letters > 0.88),
    ),
}


@dataclass(frozen=True)
class QualityModel:
    """A linear quality scorer, with the estimated accuracy of each rule used to train it."""

    weights: np.ndarray
    bias: float
    rule_accuracies: dict[str, float]

    def score(self) -> Column:
        """Return the probability that the ``text`` column is high quality. Nulls and texts with no words score 0."""

        @F.arrow_udf("double")
        def quality(column: pa.Array) -> pa.Array:
            scores = np.zeros(len(column))
            for rows in chunk_bounds(column):
                texts = Texts.of(column[rows])
                features = _extract_features(texts, texts.words())
                scores[rows] = sigmoid(
                    (features * self.weights).sum(axis=1) + self.bias
                ) * features.any(axis=1)
            return pa.array(scores)

        return quality(text_or_empty())


def fit_quality(
    docs: DataFrame, max_rows: int = 8000, penalty: float = 0.2
) -> QualityModel:
    """Fit the label model on the votes for all rows, then train the scorer on at most ``max_rows`` distinct texts.

    Training texts are sampled by hash. Empty texts are excluded; if no texts remain, the model scores 0.5 for any
    text with at least one word.
    """
    texts = docs.select(text_or_empty().alias("text")).filter(F.col("text") != "")

    def apply_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            batch = Texts.of(chunk["text"])
            yield pa.record_batch({"fired": _evaluate_rules(batch, batch.words())})

    vote_patterns = (
        texts.mapInArrow(apply_rules, "fired long")
        .groupBy("fired")
        .count()
        .toArrow()
        .sort_by("fired")
    )
    counts = vote_patterns["count"].to_numpy()
    label_model = LabelModel.fit(
        _decode_votes(vote_patterns["fired"].to_numpy()), counts
    )

    sample = _sample_training_rows(texts, max_rows, int(counts.sum()))
    (indices, offsets), (values, _) = (
        from_lists(sample[name].combine_chunks()) for name in ("places", "values")
    )
    targets = label_model.posterior(_decode_votes(sample["fired"].to_numpy()))
    weights, bias = fit_logistic(indices, values, offsets, targets, _FEATURES, penalty)
    return QualityModel(
        weights, bias, dict(zip(RULES, label_model.accuracies.tolist(), strict=True))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and a ``keep`` flag (score >= 0.5) for each row.

    Texts are never truncated, and duplicate rows are each scored. No shuffle is required.
    """
    return docs.select("doc_id", model.score().alias("score")).withColumn(
        "keep", F.col("score") >= THRESHOLD
    )


def _sample_training_rows(texts: DataFrame, max_rows: int, n_rows: int) -> pa.Table:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            batch = Texts.of(chunk["text"])
            words = batch.words()
            features = _extract_features(batch, words)
            rows, feature_indices = np.nonzero(features)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            columns = {
                "draw": chunk["draw"],
                "fired": _evaluate_rules(batch, words),
                "places": to_list_array(feature_indices.astype(np.int16), offsets),
                "values": to_list_array(features[rows, feature_indices], offsets),
            }
            yield pa.record_batch(columns)

    # Oversample by a factor of two to allow for rows dropped by deduplication.
    sampled = texts.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    sampled = sampled.filter(F.col("draw") <= 2.0**64 * max_rows / max(n_rows, 1))
    featurised = sampled.mapInArrow(
        featurise, "draw long, fired long, places array<short>, values array<float>"
    )
    return featurised.dropDuplicates(["draw"]).orderBy("draw").limit(max_rows).toArrow()


def _decode_votes(rule_masks: np.ndarray) -> np.ndarray:
    return (rule_masks[:, None] >> np.arange(len(RULES)) & 1) * np.array(
        [vote for vote, _ in RULES.values()]
    )


def _evaluate_rules(texts: Texts, words: Words) -> np.ndarray:
    """Return a bitmask of the rules that fire for each text."""
    ratios = _compute_text_ratios(texts, words)
    return sum(
        predicate(ratios).astype(np.int64) << bit
        for bit, (_, predicate) in enumerate(RULES.values())
    )


def _repeats_previous_word(words: Words) -> np.ndarray:
    """Return a mask of the words that equal the preceding word in the same text."""
    is_repeat = np.append(words.hashes == np.roll(words.hashes, 1), False)
    is_repeat[words.offsets] = False
    return is_repeat[:-1]


def _compute_repetition_ratios(
    texts: Texts, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's words that start a duplicate n-gram and that belong to a duplicate line.

    The first occurrence within a text does not count as a duplicate.
    """
    rows = offsets_to_row_indices(words.offsets)
    word_totals = np.maximum(np.diff(words.offsets), 1)

    def pack_keys(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return row_indices << 48 | (mix64(hashes) >> 16).view(np.int64)

    ngram_hashes = words.hashes
    for shift in range(1, _PHRASE_WORDS):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[shift:]
    ngram_rows = rows[: len(ngram_hashes)]
    keys, counts = count_distinct(
        pack_keys(ngram_rows, ngram_hashes)[ngram_rows == rows[_PHRASE_WORDS - 1 :]]
    )
    n_duplicate_ngrams = np.bincount(keys >> 48, counts - 1, len(texts))

    line_offsets = np.union1d(
        words.offsets,
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n"))),
    )
    line_hashes = row_sums(words.hashes, line_offsets, np.uint64)
    keys, first_indices, counts = np.unique(
        pack_keys(rows[line_offsets[:-1]], line_hashes),
        return_index=True,
        return_counts=True,
    )
    n_duplicate_line_words = np.bincount(
        keys >> 48, (counts - 1) * np.diff(line_offsets)[first_indices], len(texts)
    )
    return n_duplicate_ngrams / word_totals, n_duplicate_line_words / word_totals


def _compute_text_ratios(texts: Texts, words: Words) -> TextRatios:
    classes = _BYTE_CLASSES.take(texts.data)
    n_words = np.diff(words.offsets)
    first = classes.take(words.starts)
    last = classes.take(words.ends - 1)
    lengths = words.ends - words.starts
    byte_totals = np.maximum(row_sums(lengths, words.offsets), 1)
    word_totals = np.maximum(n_words, 1)
    is_repeat = _repeats_previous_word(words)
    is_punctuated = (last == _STOP) | (last == _PAUSE)
    is_plain = (
        ((first == _LOWER) | (first == _UPPER))
        & ((last == _LOWER) | is_punctuated)
        & ~is_repeat
    )

    keys, term_freqs = count_distinct(
        offsets_to_row_indices(words.offsets) << 48
        | (words.hashes >> 16).view(np.int64)
    )
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, keys >> 48, term_freqs)

    byte_masks = (classes == byte_class for byte_class in (_SYMBOL, _UPPER, _LOWER))
    word_masks = (
        is_plain,
        is_plain & (lengths <= 3),
        (last == _SYMBOL) | (last == _SHOUT),
        last == _SHOUT,
        is_punctuated,
        is_repeat,
    )
    return TextRatios(
        *(row_sums(mask, texts.offsets, np.int32) / byte_totals for mask in byte_masks),
        *(row_sums(mask, words.offsets, np.int32) / word_totals for mask in word_masks),
        max_term_freq / word_totals,
        np.bincount(keys >> 48, minlength=len(texts)) / word_totals,
        *_compute_repetition_ratios(texts, words),
        n_words,
    )


def _extract_features(texts: Texts, words: Words) -> np.ndarray:
    """Build a dense row per text: square-rooted relative frequencies of hashed words and shapes, plus threshold flags.

    A word's shape encodes the classes of its first two bytes and last byte, its bucketed length, and whether it
    repeats the previous word.
    """
    shapes = np.minimum(
        (words.ends - words.starts) // 4, 3
    ) << 1 | _repeats_previous_word(words)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 3 | _BYTE_CLASSES.take(texts.data.take(positions))
    base = offsets_to_row_indices(words.offsets) * _HASHED_FEATURES
    word_buckets = base + (words.hashes.view(np.int64) & (_WORD_FEATURES - 1))
    shape_buckets = (
        base
        + _WORD_FEATURES
        + (mix64(shapes.view(np.uint64)).view(np.int64) & (_SHAPE_FEATURES - 1))
    )
    counts = np.bincount(
        np.concatenate([word_buckets, shape_buckets]),
        minlength=len(texts) * _HASHED_FEATURES,
    )
    n_words = np.diff(words.offsets)[:, None]
    hashed_features = np.sqrt(
        counts.reshape(-1, _HASHED_FEATURES) / np.maximum(n_words, 1), dtype=np.float32
    )
    repetition_flags = (
        ratios[:, None] > _REPEAT_STEPS
        for ratios in _compute_repetition_ratios(texts, words)
    )
    return np.hstack(
        [hashed_features, (n_words > 0) & (n_words <= _SHORT_STEPS), *repetition_flags],
        dtype=np.float32,
    )
