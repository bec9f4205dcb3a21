"""Toxicity scores from a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012). Each hashed n-gram is scaled by the log ratio
of its frequency in toxic and clean texts, and logistic regression on the scaled features corrects for correlated
n-grams. Features use the n-gram's log-scaled density rather than binary presence, because a very long clean text
contains almost any n-gram at least once.

The vocabulary size is not capped. All n-grams use a shared weight, a learned function of their *evidence*: the
z-score of their toxic count against chance. The top-ranked n-grams also get an individual weight. A rare insult
therefore benefits from all n-grams with similar evidence, however many there are. The shared function is trained on
leave-one-out ratios, which exclude each text's own counts; otherwise any rare n-gram would leak the label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    GOLDEN_RATIO_64,
    count_distinct,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from wakeline.llm.columns import valid_text
from wakeline.llm.linear import fit_logistic, sigmoid
from wakeline.llm.stages import PortableBroadcast, checkpoint
from wakeline.llm.texts import Texts, chunk_bounds, iter_chunks

NGRAM_LENGTHS = (4, 5, 6)
THRESHOLD = 0.5
# Sized so that a bucket index and a row index within a chunk pack into 32 bits.
_BUCKET_BITS = 22
_CHUNK = {"max_bytes": 1 << 16, "max_rows": 512}
_BUCKETS = 1 << _BUCKET_BITS
# Pseudo-count added to every n-gram, split between the classes in proportion to their total n-gram counts.
_SMOOTHING = 10
# Per-text count cap. Repeats help when examples are few, but one long or repetitive text must not dominate a ratio.
_MAX_NGRAM_COUNT = 4
# Densities are per _DENSITY_CHARS characters, with _EXTRA_CHARS added to the text length for smoothing.
_DENSITY_CHARS, _EXTRA_CHARS = 2000, 300
# Knots of the piecewise-linear shared weight, as z-scores. The weight is 0 up to the first knot.
EVIDENCE_LEVELS = (1, 2, 3, 4, 6)
_N_SHARED_WEIGHTS = len(EVIDENCE_LEVELS) - 1
_UNTRAINED_BIAS = -10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per n-gram hash bucket, premultiplied by its log-count ratio. Uses 16 MB."""

    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that column ``text`` is toxic. Empty or null text is scored by the bias alone."""

        @F.arrow_udf("double")
        def toxicity(column: pa.Array) -> pa.Array:
            margins = np.full(len(column), self.bias)
            has_weight = self.weights != 0
            for bounds in chunk_bounds(column, **_CHUNK):
                ngrams = _count_ngrams(column[bounds], has_weight)
                contributions = self.weights.take(ngrams.buckets) * ngrams.densities
                margins[bounds] += np.bincount(
                    ngrams.rows, contributions, bounds.stop - bounds.start
                )
            return pa.array(sigmoid(margins))

        return toxicity(valid_text())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    top_k: int = 1024,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Fit a model on the full text of the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_rows`` labelled documents are used, sampled by a hash of their id. The ``top_k`` n-grams with the
    highest z-scores get an individual weight in addition to the shared one. Null labels and ids are ignored,
    conflicting labels resolve to toxic, and duplicate rows count once. If there are no labelled documents, every text
    scores close to 0.
    """
    texts = docs.select("doc_id", valid_text().alias("text"))
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = checkpoint(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = checkpoint(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    counts = _ClassCounts.of(sample)
    top_buckets = counts.most_telling(top_k)
    broadcast_counts = PortableBroadcast(docs.sparkSession, counts)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _build_training_rows(batches, broadcast_counts.load(), top_buckets)

    schema = "doc_id long, toxic boolean, places array<int>, values array<float>"
    rows = (
        sample.withColumn("doc_id", F.xxhash64("doc_id"))
        .mapInArrow(featurize, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    broadcast_counts.release()
    if not rows.num_rows:
        return ToxicityModel(np.zeros(_BUCKETS, np.float32), _UNTRAINED_BIAS)
    return _fit_weights(rows, counts, top_buckets, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 for toxic) for every row, without a shuffle."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that the model classifies as toxic."""
    return docs.filter(model.score() < THRESHOLD)


class _Ngrams(NamedTuple):
    """Sparse n-gram statistics with one entry per (row, bucket) pair, sorted by row and bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    counted: np.ndarray
    densities: np.ndarray


@dataclass(frozen=True)
class _ClassCounts:
    """Per-bucket n-gram counts for the clean and toxic classes, and the toxic share of the total count."""

    counts: np.ndarray
    share: float

    @classmethod
    def of(cls, sample: DataFrame) -> Self:
        partition_counts = sample.mapInArrow(
            _count_by_class, "bucket long, clean int, toxic int"
        )
        sums = (
            partition_counts.groupBy("bucket")
            .agg(F.sum("clean"), F.sum("toxic"))
            .toArrow()
        )
        buckets, clean, toxic = (column.to_numpy() for column in sums.columns)
        counts = np.zeros(
            (_BUCKETS, 2),
            np.min_scalar_type(max(clean.max(initial=0), toxic.max(initial=0))),
        )
        counts[buckets, 0], counts[buckets, 1] = clean, toxic
        return cls(counts, float((toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)))

    def judge(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-count ratio and the z-score of the toxic count for each row of ``counts``."""
        (clean, toxic), share = counts.T.astype(np.float32), self.share
        ratios = np.log(
            (toxic / share + _SMOOTHING) / (clean / (1 - share) + _SMOOTHING)
        )
        return ratios, (toxic - share * (toxic + clean)) / np.sqrt(
            share * (1 - share) * (toxic + clean + _SMOOTHING)
        )

    def seen(self) -> np.ndarray:
        return np.flatnonzero(self.counts[:, 0] | self.counts[:, 1])

    def most_telling(self, top_k: int) -> np.ndarray:
        observed = self.seen()
        return np.sort(
            observed[
                np.argsort(-self.judge(self.counts[observed])[1], kind="stable")[:top_k]
            ]
        )


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _BUCKETS, np.int32)
    for chunk in iter_chunks(batches, **_CHUNK):
        ngrams = _count_ngrams(chunk["text"])
        np.add.at(
            counts,
            2 * ngrams.buckets + np.asarray(chunk["toxic"])[ngrams.rows],
            ngrams.counted,
        )
    observed = np.flatnonzero(counts.view(np.int64))
    yield pa.record_batch(
        {
            "bucket": observed,
            "clean": counts[2 * observed],
            "toxic": counts[2 * observed + 1],
        }
    )


def _build_training_rows(
    batches: Iterator[pa.RecordBatch], counts: _ClassCounts, top_buckets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield sparse rows of scaled densities: one sum per evidence level, then one feature per top bucket."""
    is_top = np.zeros(_BUCKETS, bool)
    n_features = _N_SHARED_WEIGHTS + len(top_buckets)
    is_top[top_buckets] = True
    top_ratios, _ = counts.judge(counts.counts[top_buckets])
    for chunk in iter_chunks(batches, **_CHUNK):
        ngrams = _count_ngrams(chunk["text"])
        leave_one_out = counts.counts.take(ngrams.buckets, axis=0).astype(np.int32)
        leave_one_out[
            np.arange(len(leave_one_out)),
            np.asarray(chunk["toxic"], np.int8)[ngrams.rows],
        ] -= ngrams.counted
        ratios, z_scores = counts.judge(leave_one_out)
        features = np.zeros((len(chunk), n_features), np.float32)
        active = np.flatnonzero(z_scores > EVIDENCE_LEVELS[0])
        rows = ngrams.rows[active]
        scaled = (ratios * ngrams.densities)[active]
        z_scores = z_scores[active]
        for level, one_hot in enumerate(np.eye(_N_SHARED_WEIGHTS)):
            features[:, level] = np.bincount(
                rows,
                _interpolate_shared_weights(z_scores, one_hot) * scaled,
                len(chunk),
            )
        matches = np.flatnonzero(is_top.take(ngrams.buckets))
        indices = np.searchsorted(top_buckets, ngrams.buckets[matches])
        features[ngrams.rows[matches], _N_SHARED_WEIGHTS + indices] = (
            top_ratios[indices] * ngrams.densities[matches]
        )
        rows, indices = np.nonzero(features)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(chunk)))
        sparse_cols = to_list_array(indices.astype(np.int32), offsets), to_list_array(
            features[rows, indices], offsets
        )
        yield pa.record_batch(
            [chunk["doc_id"], chunk["toxic"], *sparse_cols],
            ["doc_id", "toxic", "places", "values"],
        )


def _fit_weights(
    rows: pa.Table, counts: _ClassCounts, top_buckets: np.ndarray, penalty: float
) -> ToxicityModel:
    (indices, offsets), (values, _) = (
        from_lists(rows[name].combine_chunks()) for name in ("places", "values")
    )
    n_features = _N_SHARED_WEIGHTS + len(top_buckets)
    targets = rows["toxic"].to_numpy().astype(float)
    # Each level feature sums many n-grams. Rescale it to the size of one so that all features are regularised alike.
    scales = np.ones(n_features)
    scales[:_N_SHARED_WEIGHTS] += np.sqrt(
        np.bincount(indices, values**2, n_features) / len(targets)
    )[:_N_SHARED_WEIGHTS]
    coefficients, bias = fit_logistic(
        indices, values / scales[indices], offsets, targets, n_features, penalty
    )
    coefficients /= scales

    observed = counts.seen()
    weights = np.zeros(_BUCKETS, np.float32)
    ratios, z_scores = counts.judge(counts.counts[observed])
    weights[observed] = _interpolate_shared_weights(
        z_scores, coefficients[:_N_SHARED_WEIGHTS]
    )
    weights[top_buckets] += coefficients[_N_SHARED_WEIGHTS:]
    weights[observed] *= ratios
    return ToxicityModel(weights, bias)


def _interpolate_shared_weights(
    z_scores: np.ndarray, knot_weights: np.ndarray
) -> np.ndarray:
    return np.interp(z_scores, EVIDENCE_LEVELS, [0, *knot_weights])


def _count_ngrams(column: pa.Array, bucket_mask: np.ndarray | None = None) -> _Ngrams:
    """Count hashed n-grams per text (lowercased, line breaks as spaces), optionally filtered by ``bucket_mask``."""
    characters, offsets = Texts.lowered(column).padded().code_points()
    characters = np.maximum(characters, ord(" ")).astype(np.uint64)
    rows = offsets_to_row_indices(offsets).astype(np.uint32)
    hashes = characters * GOLDEN_RATIO_64
    packed_keys = []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (
            (hashes ^ (hashes >> 32))[:-1] + characters[length - 1 :]
        ) * GOLDEN_RATIO_64
        if length in NGRAM_LENGTHS:
            start_rows = rows[: len(hashes)]
            buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
            same_row = start_rows == rows[length - 1 :]
            starts = np.flatnonzero(
                same_row
                if bucket_mask is None
                else same_row & bucket_mask.take(buckets)
            )
            packed_keys.append(
                start_rows.take(starts) << _BUCKET_BITS
                | buckets.take(starts).astype(np.uint32)
            )
    keys, counts = count_distinct(np.concatenate(packed_keys))
    rows = (keys >> _BUCKET_BITS).astype(np.intp)
    buckets = (keys & (_BUCKETS - 1)).astype(np.intp)
    length_norms = (_DENSITY_CHARS / (np.diff(offsets) + _EXTRA_CHARS)).astype(
        np.float32
    )
    densities = np.log1p(counts.astype(np.float32) * length_norms.take(rows))
    return _Ngrams(
        rows, buckets, np.minimum(counts, _MAX_NGRAM_COUNT).astype(np.int32), densities
    )
