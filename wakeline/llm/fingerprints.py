"""Document fingerprints, span equality and longest common extensions, based on prefix hashes (``prefix_hashes``).

A fingerprint has the format ``<length>:<full-text hash>:<affix hashes>``. The affix hashes cover the prefixes and
suffixes of 1, 2, ..., 16, 18, 20, ..., 32, 36, ... characters. With eight lengths per doubling, they take 1.5 kB
for a million characters. A binary search over two fingerprints estimates the common prefix and suffix lengths
without reading the texts. This detects versions of a document that were truncated, appended to, or edited in one place.

Lengths and positions are in code points, and invalid UTF-8 bytes count as U+FFFD. Texts are hashed in full regardless
of length; a task needs about 100 bytes per character of its longest text.
"""

import base64
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from wakeline.llm.columns import valid_text
from wakeline.llm.prefix_hashes import PrefixHasher, PrefixHashes, longest_match_lengths
from wakeline.llm.stages import checkpoint, salted_left_join
from wakeline.llm.texts import chunk_bounds, iter_chunks
from wakeline.operators.joins import broadcast_if_small

PREFIX_LENGTHS = np.array(
    [
        *range(1, 8),
        *(step << exponent for exponent in range(29) for step in range(8, 16)),
    ]
)

_SPAN_COLUMNS = ("doc_id", "start", "end")
_OTHER_SPAN_COLUMNS = ("other_id", "other_start", "other_end")
_SEED_COLUMNS = ("doc_id", "start", "other_id", "other_start")
_LOW_32_MASK = (1 << 32) - 1


def fingerprint(col_name: str = "text") -> Column:
    """Compute the fingerprint of a text column. Equal texts have equal fingerprints, and null is treated as empty."""

    @F.arrow_udf("string")
    def compute_fingerprints(column: pa.Array) -> pa.Array:
        hasher = PrefixHasher()
        fingerprints = [
            fp
            for rows in chunk_bounds(column)
            for fp in _encode_fingerprints(hasher.build(column[rows]))
        ]
        return pa.array(fingerprints, pa.string())

    return compute_fingerprints(valid_text(col_name))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and ``fingerprint`` for every row, including duplicates, without a shuffle."""
    n_chars = F.char_length(valid_text()).cast("long")
    return docs.select(
        "doc_id", n_chars.alias("n_chars"), fingerprint().alias("fingerprint")
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by a common prefix or suffix.

    The result is null if either input is null, and 1 only for equal texts, including two empty ones. Otherwise it may
    underestimate the true fraction, with a relative error below 1/9.
    """

    @F.arrow_udf("double")
    def compare_fingerprints(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        null_mask = np.asarray(lhs.is_null()) | np.asarray(rhs.is_null())
        return pa.array(
            _ParsedFingerprints.parse(lhs).likeness(_ParsedFingerprints.parse(rhs)),
            mask=null_mask,
        )

    return compare_fingerprints(left, right)


def common_extension(
    left: str, right: str, left_start: Column | int = 0, right_start: Column | int = 0
) -> Column:
    """Return the length of the longest common extension of two text columns from the given zero-based positions.

    The result is 0 if either position is null or out of bounds.
    """

    @F.arrow_udf("long")
    def extend_matches(
        left_texts: pa.Array, right_texts: pa.Array, *positions: pa.Array
    ) -> pa.Array:
        hasher = PrefixHasher()
        lengths = np.zeros(len(left_texts), np.int64)
        raw_starts = np.stack([column.fill_null(-1).to_numpy() for column in positions])
        for outer in chunk_bounds(left_texts, max_bytes=1 << 17):
            for inner in chunk_bounds(right_texts[outer]):
                rows = slice(outer.start + inner.start, outer.start + inner.stop)
                hashes = hasher.build(left_texts[rows], right_texts[rows])
                sizes = np.diff(hashes.offsets).reshape(2, -1)
                starts = np.where(
                    raw_starts[:, rows] < 0,
                    sizes,
                    np.minimum(raw_starts[:, rows], sizes),
                )
                left_offsets, right_offsets = (
                    hashes.offsets[:-1].reshape(2, -1) + starts
                )
                lengths[rows] = hashes.common_extensions(
                    left_offsets, right_offsets, (sizes - starts).min(axis=0)
                )
        return pa.array(lengths)

    starts = (F.lit(start).cast("long") for start in (left_start, right_start))
    return extend_matches(valid_text(left), valid_text(right), *starts)


def hash_spans(
    docs: DataFrame, spans: DataFrame, spans_per_visit: int = 1 << 16
) -> DataFrame:
    """Return each distinct span (``doc_id``, ``start``, ``end``) with its ``span_hash``. ``end`` is exclusive.

    Spans that contain a null or do not lie within a document are dropped. If an id has several texts, each span gets
    its minimum hash. A document's spans are split into buckets of about ``spans_per_visit`` and the document is hashed
    once per bucket, so that heavily referenced documents are spread across tasks.
    """
    start, end = F.col("start"), F.col("end")
    queries = spans.select(
        *(F.col(name).cast("long") for name in _SPAN_COLUMNS)
    ).dropna()
    queries = checkpoint(queries.filter(start.between(0, end)).distinct())
    bucket_counts = checkpoint(
        queries.groupBy("doc_id").agg(
            F.ceil(F.count("*") / spans_per_visit).alias("n_visits")
        )
    )
    bucketed = salted_left_join(queries, bucket_counts, "doc_id").withColumn(
        "visit", F.pmod(F.xxhash64(start, end), F.col("n_visits"))
    )
    buckets = bucketed.groupBy("doc_id", "visit").agg(
        F.collect_list(F.struct(start, end)).alias("spans")
    )
    texts = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text")).join(
        bucket_counts, "doc_id"
    )
    texts = texts.withColumn(
        "visit", F.explode(F.sequence(F.lit(0), F.col("n_visits") - 1))
    )

    def compute_span_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = PrefixHasher()
        for chunk in iter_chunks(batches):
            hashes = hasher.build(chunk["text"])
            rows = chunk["spans"].value_parent_indices().to_numpy()
            bounds = np.stack(chunk["spans"].flatten().flatten())
            in_bounds = bounds[1] <= np.diff(hashes.offsets)[rows]
            rows = rows[in_bounds]
            bounds = bounds[:, in_bounds]
            span_hashes = hashes.spans(*(bounds + hashes.offsets[rows]))
            yield pa.record_batch(
                [chunk["doc_id"].take(rows), *bounds, span_hashes],
                [*_SPAN_COLUMNS, "span_hash"],
            )

    texts_with_spans = texts.join(buckets, ["doc_id", "visit"]).select(
        "doc_id", "text", "spans"
    )
    hashed = texts_with_spans.mapInArrow(
        compute_span_hashes, "doc_id long, start long, end long, span_hash long"
    )
    return hashed.groupBy(*_SPAN_COLUMNS).agg(F.min("span_hash").alias("span_hash"))


def compare_spans(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each span pair (doc_id, start, end, other_id, other_start, other_end) with an ``equal`` flag.

    The flag is null if either span is not in ``docs``. Only the hashes are joined, never the two documents.
    """
    pairs = pairs.select(
        *(F.col(name).cast("long") for name in (*_SPAN_COLUMNS, *_OTHER_SPAN_COLUMNS))
    )
    hashed = checkpoint(
        hash_spans(
            docs, pairs.select(*_SPAN_COLUMNS).union(pairs.select(*_OTHER_SPAN_COLUMNS))
        )
    )
    joined = salted_left_join(
        salted_left_join(pairs, hashed, *_SPAN_COLUMNS),
        hashed.toDF(*_OTHER_SPAN_COLUMNS, "other_hash"),
        *_OTHER_SPAN_COLUMNS,
    )
    return joined.select(
        *pairs.columns, (F.col("span_hash") == F.col("other_hash")).alias("equal")
    )


def measure_matches(
    docs: DataFrame, seeds: DataFrame, steps_per_pass: int = 5
) -> DataFrame:
    """Return the match ``length`` for each distinct seed (doc_id, start, other_id, other_start).

    This is ``common_extension`` for positions anywhere in a corpus. Only hashes are compared, which avoids shuffling a
    text once per seed. Each pass over the referenced documents advances every binary search by ``steps_per_pass``
    steps, using up to ``2 ** steps_per_pass`` hashes per side. The length is 0 at the end of a text, and null if the
    seed has a null or an out-of-bounds position. If an id has several texts, the lexicographically smallest is used.
    """
    if steps_per_pass < 1:
        raise ValueError(f"A pass must take at least one step, not {steps_per_pass}.")
    start, other_start, low, high, equal = map(
        F.col, ("start", "other_start", "low", "high", "equal")
    )
    seeds = checkpoint(
        seeds.select(*(F.col(name).cast("long") for name in _SEED_COLUMNS)).distinct()
    )
    referenced_ids = checkpoint(
        seeds.select(
            F.explode(F.array("doc_id", "other_id")).alias("doc_id")
        ).distinct()
    )
    texts = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    texts = texts.join(broadcast_if_small(referenced_ids), "doc_id", "left_semi")
    texts = checkpoint(
        texts.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .withColumn("size", F.length("text"))
    )

    sizes = texts.select("doc_id", "size")
    with_sizes = salted_left_join(
        salted_left_join(seeds, sizes, "doc_id"),
        sizes.toDF("other_id", "other_size"),
        "other_id",
    )
    in_bounds = start.between(0, F.col("size")) & other_start.between(
        0, F.col("other_size")
    )
    max_length = F.least(F.col("size") - start, F.col("other_size") - other_start)
    bounds = checkpoint(
        with_sizes.select(
            *_SEED_COLUMNS,
            F.when(in_bounds, 0).alias("low"),
            F.when(in_bounds, max_length).alias("high"),
        )
    )
    while not (unresolved := bounds.filter(low < high)).isEmpty():
        stride = F.ceil((high - low + 1) / 2**steps_per_pass)
        probes = unresolved.withColumn(
            "end", F.explode(F.sequence(start + low + stride, start + high, stride))
        )
        length = F.col("end") - start
        comparisons = compare_spans(
            texts, probes.withColumn("other_end", other_start + length)
        )
        all_bounds = bounds.union(
            comparisons.select(
                *_SEED_COLUMNS, F.when(equal, length), F.when(~equal, length - 1)
            )
        )
        bounds = checkpoint(
            all_bounds.groupBy(*_SEED_COLUMNS).agg(
                F.max(low).alias("low"), F.min(high).alias("high")
            )
        )
    return bounds.select(*_SEED_COLUMNS, low.cast("long").alias("length"))


def _encode_fingerprints(hashes: PrefixHashes) -> Iterator[str]:
    starts = hashes.offsets[:-1]
    ends = hashes.offsets[1:]
    n_prefixes = np.searchsorted(PREFIX_LENGTHS, ends - starts, "right")
    offsets = lengths_to_offsets(n_prefixes)
    rows = offsets_to_row_indices(offsets)
    lengths = PREFIX_LENGTHS[concat_ranges(np.zeros_like(n_prefixes), n_prefixes)]
    prefixes = hashes.spans(starts[rows], starts[rows] + lengths)
    suffixes = hashes.spans(ends[rows] - lengths, ends[rows])
    affix_hashes = (np.stack([prefixes, suffixes], axis=1) & _LOW_32_MASK).astype("<u4")
    for size, full_hash, affixes in zip(
        ends - starts, hashes.spans(starts, ends), np.split(affix_hashes, offsets[1:-1])
    ):
        yield f"{size}:{full_hash:016x}:{base64.b64encode(affixes.tobytes()).decode()}"


class _ParsedFingerprints(NamedTuple):
    """Parsed fingerprints. ``rungs`` holds (prefix hash, suffix hash) rows; ``offsets`` delimits each text's rows."""

    sizes: np.ndarray
    wholes: np.ndarray
    rungs: np.ndarray
    offsets: np.ndarray

    @classmethod
    def parse(cls, column: pa.Array) -> Self:
        sizes, full_hashes, encoded = zip(
            *(fp.split(":") for fp in column.fill_null("0::").to_pylist()), strict=True
        )
        sizes = np.array(sizes, np.int64)
        affix_hashes = np.frombuffer(
            b"".join(map(base64.b64decode, encoded)), "<u4"
        ).reshape(-1, 2)
        return cls(
            sizes,
            np.array(full_hashes),
            affix_hashes,
            lengths_to_offsets(np.searchsorted(PREFIX_LENGTHS, sizes, "right")),
        )

    def likeness(self, other: Self) -> np.ndarray:
        shorter = np.minimum(self.sizes, other.sizes)
        longer = np.maximum(self.sizes, other.sizes)
        overlap = np.minimum(
            self._common_length(other, 0) + self._common_length(other, 1), shorter
        )
        return np.where(
            (self.wholes == other.wholes) & (shorter == longer),
            1.0,
            overlap / np.maximum(longer, 1),
        )

    def _common_length(self, other: Self, side: int) -> np.ndarray:
        def hashes_match(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
            left, right = (
                parsed.rungs[parsed.offsets[pairs] + counts - 1, side]
                for parsed in (self, other)
            )
            return left == right

        return np.append(0, PREFIX_LENGTHS)[
            longest_match_lengths(
                hashes_match, np.minimum(np.diff(self.offsets), np.diff(other.offsets))
            )
        ]
