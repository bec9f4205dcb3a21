"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016). Each letter maps to a random
bipolar vector. An n-gram is encoded by rotating its letter vectors by position and multiplying them (binding).
N-gram vectors are summed into text vectors, and text vectors into language profiles (bundling). The predicted
language is the one with the highest cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    GOLDEN_RATIO_64,
    count_distinct,
    mix64,
    offsets_to_row_indices,
)
from wakeline.llm.columns import valid_text
from wakeline.llm.texts import Texts, iter_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_NGRAM = 3
_CODE_POINT_BITS = 21
_TILE_NGRAMS = 512
_CHUNK_LIMITS = {"max_bytes": 1 << 20, "max_rows": 256}


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalised prototype vector per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_languages(docs_df: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit profiles on all rows with a non-null ``lang`` and a letter in ``text``. Rows are not deduplicated.

    Each task emits one partial sum per language. The sums are integers, so they do not depend on partitioning.
    Raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64.")

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter, sums = _build_letter_table(), {}
        for chunk in iter_chunks(batches, **_CHUNK_LIMITS):
            ngrams, ngram_idx, row_idx, weights = _weighted_ngrams(
                chunk["text"], is_letter
            )
            langs = chunk["lang"].dictionary_encode()
            lang_idx = langs.indices.to_numpy()[row_idx]
            vectors = _sum_ngram_vectors(
                ngrams, ngram_idx, lang_idx, weights, len(langs.dictionary), dimensions
            )
            for lang, vector in zip(
                langs.dictionary.to_pylist(), vectors.astype(np.int64), strict=True
            ):
                sums[lang] = sums.get(lang, 0) + vector
        for lang, vector in sums.items():
            if vector.any():
                yield pa.record_batch(
                    {
                        "lang": [lang] * dimensions,
                        "place": np.arange(dimensions),
                        "value": vector,
                    }
                )

    labelled_df = docs_df.select(
        F.col("lang").cast("string"), valid_text().alias("text")
    ).filter(F.col("lang").isNotNull())
    partial_sums_df = labelled_df.mapInArrow(
        sum_by_language, "lang string, place long, value long"
    )
    sums_df = partial_sums_df.groupBy("lang", "place").agg(
        F.sum("value").alias("value")
    )
    table = (
        sums_df.orderBy("lang", "place").limit(MAX_LANGUAGES * dimensions + 1).toArrow()
    )
    if table.num_rows > MAX_LANGUAGES * dimensions:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it does not name languages."
        )
    prototypes = table["value"].to_numpy().reshape(-1, dimensions).astype(float)
    return LanguageProfiles(
        table["lang"][::dimensions].to_pylist(), _l2_normalise(prototypes)
    )


def identify_languages(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, the predicted ``lang_pred`` and its ``score`` (cosine similarity, floored at 0) per row.

    Texts with no letters get ``und`` and a score of 0, as do all texts if ``profiles`` is empty. Ties are broken
    alphabetically. Texts are never truncated, and no shuffle is required.
    """
    dimensions = profiles.prototypes.shape[1]
    labels = np.array([*profiles.languages, UNDETERMINED])

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_letter = _build_letter_table()
        for chunk in iter_chunks(batches, **_CHUNK_LIMITS):
            vectors = _sum_ngram_vectors(
                *_weighted_ngrams(chunk["text"], is_letter), len(chunk), dimensions
            )
            undetermined_scores = np.where(vectors.any(axis=1), -np.inf, np.inf)
            similarities = (_l2_normalise(vectors) @ profiles.prototypes.T).round(9)
            predictions = labels[
                np.column_stack([similarities, undetermined_scores]).argmax(axis=1)
            ]
            score = similarities.max(axis=1, initial=0)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": predictions, "score": score}
            )

    texts_df = docs_df.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    return texts_df.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _weighted_ngrams(column: pa.Array, is_letter: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams and sparse (n-gram index, row index, weight) entries, sorted by n-gram index.

    Runs of non-letters collapse to one space. The weight is the rounded square root of the count, so that a
    repeated word does not dominate.
    """
    code_points, offsets = Texts.lowered(column).padded().code_points()
    letter_mask = is_letter.take(code_points)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[offsets[:-1]] = True
    symbols = np.where(letter_mask, code_points, ord(" "))[keep_mask].astype(np.int64)
    row_idx = offsets_to_row_indices(offsets)[keep_mask]
    packed = symbols
    for position in range(1, _NGRAM):
        packed = packed[:-1] << _CODE_POINT_BITS | symbols[position:]
    is_same_row = row_idx[: len(packed)] == row_idx[_NGRAM - 1 :]
    ngrams = pa.array(packed[is_same_row]).dictionary_encode()
    keys = ngrams.indices.to_numpy().astype(np.uint32) * len(column) + row_idx[
        : len(packed)
    ][is_same_row].astype(np.uint32)
    keys, counts = count_distinct(keys)
    return (
        ngrams.dictionary.to_numpy(),
        *np.divmod(keys.astype(np.int64), len(column)),
        np.rint(np.sqrt(counts)),
    )


def _encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode n-grams as bit vectors. A set bit represents -1, so multiplication becomes XOR."""
    lane_seeds = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    packed_vectors = np.zeros((len(ngrams), len(lane_seeds)), np.uint64)
    for position in range(_NGRAM):
        code_points = (
            ngrams >> (position * _CODE_POINT_BITS) & ((1 << _CODE_POINT_BITS) - 1)
        ).astype(np.uint64)
        packed_vectors ^= np.roll(
            mix64(mix64(code_points)[:, None] + lane_seeds), position, axis=1
        )
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _sum_ngram_vectors(
    ngrams: np.ndarray,
    ngram_idx: np.ndarray,
    group_idx: np.ndarray,
    weights: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of n-gram vectors for each of ``n_groups`` groups."""
    negative_weights = np.zeros((n_groups, dimensions))
    for start in range(0, len(ngrams), _TILE_NGRAMS):
        tile = ngrams[start : start + _TILE_NGRAMS]
        entries = slice(*np.searchsorted(ngram_idx, [start, start + _TILE_NGRAMS]))
        tile_weights = np.bincount(
            group_idx[entries] * len(tile) + ngram_idx[entries] - start,
            weights[entries],
            n_groups * len(tile),
        )
        negative_weights += tile_weights.reshape(n_groups, -1).astype(
            np.float32
        ) @ _encode_ngrams(tile, dimensions).astype(np.float32)
    return np.bincount(group_idx, weights, n_groups)[:, None] - 2 * negative_weights
