"""Ranked lexical search without an index: queries are compiled to an automaton (``term_automaton``) and broadcast.

The first corpus scan computes the document count, total length and document frequency of every query term. The second
computes term frequencies, sums the term scores for each query item, and keeps a running top-k per item.
Neither texts nor postings are shuffled or stored, so even a term that occurs in every document causes no skew.

BM25 scores use integer arithmetic, so ranks and ties are deterministic across machines and partitionings.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from wakeline.llm.columns import text_or_empty
from wakeline.llm.stages import PortableBroadcast, checkpoint
from wakeline.llm.term_automaton import TermAutomaton, TermCounts, split_terms
from wakeline.llm.texts import iter_chunks
from wakeline.operators.folds import running_sum
from wakeline.operators.ordering import top_n_per_key
from wakeline.operators.slices import Slices
from wakeline.sources.tables import create_small_df

_HIT_SCHEMA = schemas.struct(
    item_id=schemas.LONG, doc_id=schemas.LONG, score=schemas.LONG
)
_TILE_TERM_SCORES = 1 << 21
_MERGE_GROUPS = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1 = k1_tenths / 10`` and ``b = b_percent / 100``. Scoring uses floor division.

    For ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has the IDF weight
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n`` terms has the length normalisation factor
    ``m = 100 - b_percent + b_percent * n * N // L``. A term with frequency ``tf`` contributes
    ``w * (10**9 * tf // (1000 * tf + k1_tenths * m))`` to the document's score.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must lie from 0 to 100 per cent: {self}"
            )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0 as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text`` columns. Terms are runs of ASCII letters, digits and non-ASCII characters.
    Only A to Z are lower-cased, and texts are never truncated. Terms are deduplicated per item. Rows with the same
    ``item_id``, including null, form one item, and an item without terms has no results. Every row of ``docs`` with a
    term is a document, so duplicates are counted and ranked separately. Ties are broken by ``doc_id``, nulls last.

    Items are broadcast in blocks of at most ``block_bytes`` of terms, excluding each block's first item. Each block
    requires two corpus scans; the block size does not affect the results.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    block_hits = [
        _search(texts, block, top, bm25)
        for block in _iter_item_blocks(items, block_bytes)
    ]
    hits = functools.reduce(
        DataFrame.union, block_hits, create_small_df(docs.sparkSession, [], _HIT_SCHEMA)
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*_ranking_order()))
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= top
    )


@dataclass(frozen=True)
class _ItemBlock:
    """A block of query items. Term ``t`` maps to ``holders[offsets[t]:offsets[t + 1]]``, indices into ``ids``."""

    ids: pa.Array
    automaton: TermAutomaton
    holders: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pairs: pa.Table) -> Self:
        items, terms = (
            pairs[name].combine_chunks().dictionary_encode("encode")
            for name in ("item_id", "term")
        )
        term_ids = terms.indices.to_numpy()
        postings = items.indices.to_numpy()[np.argsort(term_ids)]
        offsets = lengths_to_offsets(np.bincount(term_ids))
        return cls(
            items.dictionary,
            TermAutomaton(terms.dictionary.to_pylist()),
            postings,
            offsets,
        )

    def scores(
        self, matches: TermCounts, term_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the document-by-item score matrix in row tiles, as ``(start_row, tile)`` pairs."""
        n_rows = len(matches.lengths)
        tile_rows = max(_TILE_TERM_SCORES // len(self.holders), 1)
        for start_row in range(0, n_rows, tile_rows):
            entries = slice(
                *np.searchsorted(matches.rows, [start_row, start_row + tile_rows])
            )
            starts = self.offsets[matches.terms[entries]]
            n_postings = self.offsets[matches.terms[entries] + 1] - starts
            flat_indices = np.repeat(
                (matches.rows[entries] - start_row) * len(self.ids), n_postings
            )
            flat_indices += self.holders[concat_ranges(starts, n_postings)]
            tile = np.zeros(
                (min(tile_rows, n_rows - start_row), len(self.ids)), np.int64
            )
            np.add.at(
                tile.ravel(), flat_indices, np.repeat(term_scores[entries], n_postings)
            )
            yield start_row, tile


class _CorpusStats(NamedTuple):
    """The document count, the total term count, and the IDF weight of each query term in a block."""

    n_documents: int
    n_terms: int
    weights: np.ndarray

    def gains(self, matches: TermCounts, bm25: Bm25) -> np.ndarray:
        # Use Python integers: on a large corpus the product overflows 64 bits, although the quotient fits.
        scaled_lengths = [
            bm25.b_percent * length * self.n_documents // self.n_terms
            for length in matches.lengths.tolist()
        ]
        norms = bm25.k1_tenths * (
            100 - bm25.b_percent + np.array(scaled_lengths, np.int64)
        )
        return self.weights[matches.terms] * (
            10**9 * matches.counts // (1000 * matches.counts + norms[matches.rows])
        )


class _TopKAccumulator:
    """Tracks the top-k documents per item within a task. ``floors`` holds each item's minimum qualifying score."""

    def __init__(self, n_items: int, top: int):
        self.floors = np.ones(n_items, np.int64)
        self._top = top
        self._hits = pa.schema(
            dict.fromkeys(("item", "doc_id", "score"), pa.int64())
        ).empty_table()

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        rows, items = np.nonzero(scores >= self.floors)
        if len(rows):
            candidates = pa.table(
                [items, doc_ids.take(rows), scores[rows, items]], self._hits.schema
            )
            self._hits = pa.concat_tables([self._hits, candidates])
        if len(self._hits) > 2 * self._top * len(self.floors):
            self.settle()

    def settle(self) -> pa.Table:
        """Prune to the ``top`` hits per item, update the score thresholds, and return the remaining hits."""
        hits = self._hits.sort_by(
            [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
        )
        items = hits["item"].to_numpy()
        hit_counts = np.diff(run_offsets(items))
        ranks = concat_ranges(np.zeros_like(hit_counts), hit_counts)
        is_cutoff = ranks == self._top - 1
        self.floors[items[is_cutoff]] = hits["score"].to_numpy()[is_cutoff]
        self._hits = hits.filter(ranks < self._top)
        return self._hits


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last("doc_id")]


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[_ItemBlock]:
    """Yield blocks of items by id range, split where the cumulative term size crosses a multiple of ``block_bytes``."""

    @F.arrow_udf("array<binary>")
    def distinct_terms(column: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(set(split_terms(text))) for text in column.to_pylist()],
            pa.list_(pa.binary()),
        )

    tokenised = items.select(
        F.col("item_id").cast("long"),
        distinct_terms(text_or_empty().cast("binary")).alias("terms"),
    )
    pairs = checkpoint(
        tokenised.select("item_id", F.explode("terms").alias("term")).distinct()
    )
    sizes = checkpoint(
        pairs.groupBy(F.col("item_id").alias("member")).agg(
            F.sum(F.length("term") + 1).alias("size")
        )
    )
    cumulative_sizes = (
        Slices.of(sizes, [], ["member"])
        .accumulate({"size": running_sum(F.col("size"))})
        .rows()
    )
    blocks = checkpoint(
        cumulative_sizes.select(
            "member", F.floor(F.col("size") / block_bytes).alias("block")
        )
    )
    for (block_id,) in blocks.select("block").distinct().collect():
        members = blocks.filter(F.col("block") == block_id)
        yield _ItemBlock.of(
            pairs.join(
                members, F.col("item_id").eqNullSafe(F.col("member")), "left_semi"
            ).toArrow()
        )


def _compute_corpus_stats(
    texts: DataFrame, block: PortableBroadcast[_ItemBlock], n_terms: int
) -> _CorpusStats:
    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Layout: one document frequency per term, then the document count and the total document length.
        totals = np.zeros(n_terms + 2, np.int64)
        automaton = block.load().automaton
        for chunk in iter_chunks(batches):
            matches = automaton.count(chunk["text"])
            np.add.at(totals, matches.terms, 1)
            totals[n_terms:] += np.count_nonzero(matches.lengths), matches.lengths.sum()
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_stats = texts.select("text").mapInArrow(
        compute_partial_stats, "place long, total long"
    )
    merged_stats = checkpoint(
        partial_stats.groupBy("place").agg(F.sum("total").alias("total"))
    ).toArrow()
    totals = np.zeros(n_terms + 2, np.int64)
    totals[merged_stats["place"].to_numpy()] = merged_stats["total"].to_numpy()
    n_documents, total_length = totals[n_terms:].tolist()
    idf_weights = np.floor(
        1000 * np.log((2 * n_documents + 2) / (2 * totals[:n_terms] + 1))
    )
    return _CorpusStats(n_documents, max(total_length, 1), idf_weights.astype(np.int64))


def _search(texts: DataFrame, items: _ItemBlock, top: int, bm25: Bm25) -> DataFrame:
    """Return a checkpointed DataFrame of candidate hits that includes each item's ``top`` documents."""
    broadcast_block = PortableBroadcast(texts.sparkSession, items)
    stats = _compute_corpus_stats(texts, broadcast_block, items.automaton.n_terms)

    def find_top_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = broadcast_block.load()
        top_k = _TopKAccumulator(len(block.ids), top)
        for chunk in iter_chunks(batches):
            matches = block.automaton.count(chunk["text"])
            for start_row, scores in block.scores(matches, stats.gains(matches, bm25)):
                top_k.offer(chunk["doc_id"][start_row:], scores)
        top_hits = top_k.settle()
        yield from top_hits.set_column(
            0, "item_id", block.ids.take(top_hits["item"])
        ).to_batches(1 << 16)

    # Every task can emit hits for every item. A partial top-k per group bounds the final merge at any corpus size.
    hits = texts.mapInArrow(find_top_hits, _HIT_SCHEMA).withColumn(
        "group", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_GROUPS))
    )
    hits = checkpoint(
        top_n_per_key(hits, ["item_id", "group"], _ranking_order(), top).drop("group")
    )
    broadcast_block.release()
    return hits
