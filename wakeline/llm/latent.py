"""Latent semantic analysis of overlapping passages, using a randomised SVD of their TF-IDF matrix.

A document is a sequence of term IDs, zero-padded to a multiple of ``STRIDE``. A passage is two consecutive
strides. The passage-term matrix is never materialised: tasks multiply their rows by thin dense matrices.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from wakeline.llm.texts import Texts, chunk_bounds

STRIDE = 16
# Terms beyond this limit share matrix columns, so each task's sketch stays small for any vocabulary size.
MAX_COLUMNS = 8192
_TILE_ROWS = 256
_SIDE_BY_SIDE = 48
_PARTIAL_SUM_CELLS = 1 << 12


@dataclass(frozen=True)
class Passages:
    """Overlapping passages. ``strides`` has one row of term IDs per stride; ``offsets`` marks document boundaries."""

    strides: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, terms: np.ndarray, word_offsets: np.ndarray) -> Self:
        """Split each document's terms into zero-padded strides. Every document has at least one passage."""
        doc_lengths = np.diff(word_offsets)
        offsets = lengths_to_offsets(np.maximum(-(-doc_lengths // STRIDE), 2))
        padded = np.zeros(offsets[-1] * STRIDE, terms.dtype)
        padded[concat_ranges(offsets[:-1] * STRIDE, doc_lengths)] = terms
        return cls(padded.reshape(-1, STRIDE), offsets)

    @classmethod
    def from_arrow(cls, column: pa.Array, n_terms: int) -> Self:
        """Deserialise a column written by ``to_arrow``."""
        encoded = Texts.of(column)
        dtype = np.min_scalar_type(n_terms)
        return cls(
            encoded.data.view(dtype).reshape(-1, STRIDE),
            encoded.offsets // (STRIDE * dtype.itemsize),
        )

    def to_arrow(self) -> pa.Array:
        """Serialise to one binary value per document."""
        return Texts(
            self.strides.ravel().view(np.uint8),
            self.offsets * STRIDE * self.strides.itemsize,
        ).to_arrow()

    def renumbered(self, id_map: np.ndarray) -> Self:
        """Return the same passages with each term ID remapped to ``id_map[term]``."""
        return type(self)(id_map.take(self.strides), self.offsets)

    def first_strides(self) -> np.ndarray:
        """Return the index of each passage's first stride."""
        return concat_ranges(self.offsets[:-1], np.diff(self.offsets) - 1)

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's document index and its starting word offset within that document."""
        starts = self.first_strides()
        doc_idx = offsets_to_row_indices(self.offsets)[starts]
        return doc_idx, (starts - self.offsets[doc_idx]) * STRIDE

    def terms(self, doc_idx: int) -> np.ndarray:
        """Return the term IDs of one document, including padding."""
        return self.strides[self.offsets[doc_idx] : self.offsets[doc_idx + 1]].ravel()

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage-term matrix as sparse COO arrays (passage, term, count)."""
        starts = self.first_strides()
        terms = np.sort(
            np.hstack([self.strides[starts], self.strides[starts + 1]]).astype(np.int32)
        ).ravel()
        is_run_start = np.append(True, terms[1:] != terms[:-1])
        is_run_start[:: 2 * STRIDE] = True
        run_starts = np.flatnonzero(is_run_start)
        return (
            run_starts // (2 * STRIDE),
            terms[run_starts],
            np.diff(run_starts, append=len(terms)),
        )

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of the term vectors in each passage."""
        sums = _sum_rows(term_vectors, self.strides)
        starts = self.first_strides()
        return (sums[:-1] + sums[1:]).take(starts, axis=0)

    def gram_times(self, idf: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ matrix``, where the rows of ``A`` are the passages' L2-normalised TF-IDF vectors."""
        passage_idx, terms, counts = self.counts()
        squared_norms = np.bincount(passage_idx, (idf.take(terms) * counts) ** 2)
        # Row ``i + 1`` holds the projection of the passage starting at stride ``i``, or 0 if there is none.
        scales = np.zeros((len(self.strides) + 1, 1), np.float32)
        scales[self.first_strides() + 1, 0] = 1 / np.where(
            squared_norms > 0, squared_norms, 1
        )
        sums = _sum_rows(matrix * idf[:, None], np.pad(self.strides, ((1, 1), (0, 0))))
        projections = sums[:-1] + sums[1:]
        projections *= scales
        return (
            self._sum_by_term(
                np.add(projections[:-1], projections[1:], out=sums[2:]), len(idf)
            )
            * idf[:, None]
        )

    def _sum_by_term(self, stride_vectors: np.ndarray, n_terms: int) -> np.ndarray:
        """For each non-padding term, sum the vectors of the strides in which it occurs.

        The first few occurrences are vectorised across terms; the rest take one reduction per frequent term.
        """
        terms = self.strides.ravel()
        stride_idx = np.argsort(terms, kind="stable") // STRIDE
        counts = np.bincount(terms, minlength=n_terms)
        order = np.argsort(-counts[1:]) + 1
        starts = lengths_to_offsets(counts)[order]
        counts = counts[order]
        sums = np.zeros((n_terms, stride_vectors.shape[1]), np.float32)
        for occurrence in range(_SIDE_BY_SIDE):
            n_active = np.count_nonzero(counts > occurrence)
            sums[:n_active] += stride_vectors.take(
                stride_idx[starts[:n_active] + occurrence], axis=0
            )
        for row in range(np.count_nonzero(counts > _SIDE_BY_SIDE)):
            sums[row] += stride_vectors.take(
                stride_idx[starts[row] :][_SIDE_BY_SIDE : counts[row]], axis=0
            ).sum(axis=0)
        return sums[np.argsort(np.append(order, 0))]


class LatentSpace(NamedTuple):
    """A fitted LSA model: each term's IDF, corpus passage frequency and column index, plus one vector per column."""

    idf: np.ndarray
    holders: np.ndarray
    n_passages: int
    columns: np.ndarray
    vectors: np.ndarray

    def directions(self, passages: Passages) -> np.ndarray:
        """Project passages onto the top singular vectors and L2-normalise the result."""
        vectors = passages.renumbered(self.columns).times(self.vectors)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[
            :, None
        ] + np.float32(1e-12)
        return vectors


def fit_latent_space(
    corpus_df: DataFrame,
    queries: Passages,
    n_terms: int,
    rank: int,
    power_steps: int = 0,
) -> LatentSpace:
    """Compute passage frequencies in one pass and decompose the TF-IDF matrix in a second.

    The matrix has a row for each passage in the ``terms`` column of ``corpus_df`` and in ``queries``. The queries
    get the same total weight as the corpus; otherwise the top components would only separate its languages and topics.
    The decomposition is the single-pass Nystrom sketch of Tropp et al. (2017); each power iteration adds a pass.
    """

    def count_passages_per_term(passages: Passages) -> np.ndarray:
        passage_freqs = np.bincount(passages.counts()[1], minlength=n_terms)
        passage_freqs[0] = len(passages.first_strides())
        return passage_freqs

    corpus_freqs = _sum_over_corpus(
        corpus_df, n_terms, (n_terms,), count_passages_per_term
    )
    passage_freqs = corpus_freqs + count_passages_per_term(queries)
    n_passages = int(corpus_freqs[0])
    columns = np.append(0, np.arange(n_terms - 1) % (MAX_COLUMNS - 1) + 1).astype(
        np.uint16
    )
    weights = _compute_idf(np.bincount(columns, passage_freqs))

    sketch = np.random.default_rng(0).standard_normal(
        (len(weights), min(rank + rank // 8, len(weights)))
    )
    for _ in range(power_steps + 1):
        basis = np.linalg.qr(sketch).Q.astype(np.float32)

        def apply_gram(passages: Passages, basis: np.ndarray = basis) -> np.ndarray:
            return passages.renumbered(columns).gram_times(weights, basis)

        sketch = _sum_over_corpus(corpus_df, n_terms, basis.shape, apply_gram) / max(
            n_passages, 1
        )
        sketch += sum(
            map(apply_gram, _iter_passage_chunks(queries.to_arrow(), n_terms))
        ) / len(queries.first_strides())
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    keep_mask = eigvals > 1e-6 * eigvals.max()
    components = np.linalg.svd(
        sketch @ (eigvecs[:, keep_mask] / np.sqrt(eigvals[keep_mask])),
        full_matrices=False,
    ).U
    vectors = np.ascontiguousarray(components[:, :rank] * weights[:, None], np.float32)
    return LatentSpace(
        _compute_idf(passage_freqs), corpus_freqs, n_passages, columns, vectors
    )


def _compute_idf(passage_freqs: np.ndarray) -> np.ndarray:
    """Compute each term's IDF, with 0 for padding. ``passage_freqs[0]`` must hold the total passage count."""
    idf = np.log((passage_freqs[0] + 1) / np.clip(passage_freqs, 1, passage_freqs[0]))
    idf[0] = 0
    return idf.astype(np.float32)


def _iter_passage_chunks(column: pa.Array, n_terms: int) -> Iterator[Passages]:
    for row_slice in chunk_bounds(column, max_bytes=3 << 17, max_rows=8192):
        yield Passages.from_arrow(column[row_slice], n_terms)


def _sum_over_corpus(
    corpus_df: DataFrame,
    n_terms: int,
    shape: tuple,
    map_fn: Callable[[Passages], np.ndarray],
) -> np.ndarray:
    """Sum ``map_fn`` over the corpus. Each task emits one partial sum, split into blocks reduced in parallel."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for passages in _iter_passage_chunks(batch["terms"], n_terms):
                total += map_fn(passages)
        if total.any():
            starts = np.arange(0, total.size, _PARTIAL_SUM_CELLS)
            blocks = Texts(
                total.ravel().view(np.uint8),
                np.append(starts, total.size) * total.itemsize,
            )
            yield pa.record_batch({"start": starts, "cells": blocks.to_arrow()})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, block in zip(
                batch["start"].to_pylist(), batch["cells"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(block.as_buffer())
        if sums:
            yield pa.record_batch(
                {
                    "start": list(sums),
                    "cells": [block.tobytes() for block in sums.values()],
                }
            )

    schema = "start long, cells binary"
    blocks_df = (
        corpus_df.select("terms")
        .mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(merge_partial_sums, schema)
    )
    total = np.zeros(shape)
    for start, block in blocks_df.collect():
        total.ravel()[start : start + _PARTIAL_SUM_CELLS] = np.frombuffer(block)
    return total


def _sum_rows(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``. Tiling keeps the running sums in the CPU cache."""
    sums = np.zeros((len(indices), vectors.shape[1]), np.float32)
    for start in range(0, len(indices), _TILE_ROWS):
        tile = sums[start : start + _TILE_ROWS]
        for column in indices[start : start + _TILE_ROWS].T.astype(np.intp, order="C"):
            tile += vectors.take(column, axis=0)
    return sums
