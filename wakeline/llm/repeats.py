"""Exact substring deduplication across a corpus, using run-length indexes (``run_index``).

A *window* is the substring of ``min_bytes`` bytes at a given position. Every window that also occurs earlier is
removed, as in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). An index of the whole
corpus would not fit on one machine, so windows are sharded across many small indexes, with equal windows co-located:

1. A window's *anchor* (minimizer) is its fixed-length substring with the smallest hash. Equal windows have equal
   anchors, and adjacent windows usually share one. Windows with a unique anchor cannot be duplicates.
2. The remaining windows are routed by anchor to the *shard* of one text chunk containing that anchor. Adjacent anchors
   tend to pick the same shard, so near-duplicates arrive as long *segments* alongside their original, which makes the
   shard's text highly repetitive.
3. A hot (very frequent) anchor, flagged ``crowded``, gets its own shard with deduplicated segments: each task emits
   only the earliest copy. A shard that is still too large is resharded by longer anchors, and finally by whole windows.

The indexes report the first occurrence of each window. All other windows sent to them are duplicates.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from wakeline.llm.columns import select_id_and_text
from wakeline.llm.keys import (
    SKEW_SAMPLE,
    HashIndex,
    find_frequent_keys,
    rebatch_by_group,
)
from wakeline.llm.run_index import RunIndex
from wakeline.llm.stages import checkpoint
from wakeline.llm.texts import Texts, iter_chunks, sliding_uint64
from wakeline.operators.joins import broadcast_if_small

_PIECE_WINDOWS = 8192
_CROWDED = 48
_HELD_BYTES = 1 << 24
_POSITION_BITS = 22
_OFFSET_MASK = (1 << 32) - 1
_STRETCH = pa.schema(
    {
        "shard": pa.int64(),
        "crowded": pa.bool_(),
        "order": pa.int64(),
        "start": pa.int64(),
        "count": pa.int64(),
        "bytes": pa.binary(),
    }
)
_RESULT = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one; substrings never span
    documents. Each input row yields ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the maximal removed UTF-8
    byte ranges, end-exclusive) and ``kept_bytes``, which may contain partial characters.

    Null ids sort last. Duplicate rows count as one document and get the same result; different texts with the same
    id are ordered by hash. ``shard_bytes`` limits the shard size for a hot anchor and does not affect the results.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    # A position is (order, start); the upper 32 bits of start distinguish texts that share an id.
    texts = select_id_and_text(docs).select(
        "doc_id",
        F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max)).alias("order"),
        F.shiftleft(F.xxhash64("text"), 32).alias("start"),
        F.col("text").cast("binary").alias("bytes"),
    )
    # The entries of mark_dfs alternately mark and unmark windows as duplicates. A window's last entry takes precedence.
    pieces = _split_into_chunks(texts, min_bytes)
    mark_dfs = []
    index_dfs = []
    for anchor_bytes in sorted(
        {max(min_bytes // 3, 8), max(min_bytes * 3 // 4, 8), min_bytes}
    ):
        segments = checkpoint(_stretches(pieces, anchor_bytes, min_bytes))
        hot_segments, pieces = _split_skewed_shards(
            segments, shard_bytes if anchor_bytes < min_bytes else None
        )
        index_dfs += [
            segments.where(~F.col("crowded")).select(hot_segments.columns),
            hot_segments,
        ]
        mark_dfs.append(segments.where(~F.col("crowded") | F.col("shard").isNull()))
        if pieces is None:
            break
        mark_dfs.append(pieces.withColumn("count", F.length("bytes") - min_bytes + 1))
    mark_dfs.append(
        checkpoint(
            _find_first_occurrences(reduce(DataFrame.union, index_dfs), min_bytes)
        )
    )
    marks = (
        runs.select("order", "start", "count", F.lit(i).alias("turn"))
        for i, runs in enumerate(mark_dfs)
    )
    return _remove_marked_windows(texts, reduce(DataFrame.union, marks), min_bytes)


def _split_into_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks so that every window lies in exactly one chunk."""
    last_start = F.length("bytes") - min_bytes
    offsets = F.explode(F.sequence(F.lit(0), last_start, F.lit(_PIECE_WINDOWS)))
    return (
        texts.where(last_start >= 0)
        .withColumn("offset", offsets)
        .select(
            "order",
            (F.col("start") + F.col("offset")).alias("start"),
            F.substring(
                "bytes", F.col("offset") + 1, _PIECE_WINDOWS + min_bytes - 1
            ).alias("bytes"),
        )
    )


def _window_start_mask(texts: Texts, min_bytes: int) -> np.ndarray:
    """Return a mask of the positions where a full window starts. Every text must contain at least one window."""
    mask = np.ones(len(texts.data), bool)
    mask[
        concat_ranges(
            texts.offsets[1:] - min_bytes + 1, np.full(len(texts), min_bytes - 1)
        )
    ] = False
    return mask


def _find_anchor_runs(
    texts: Texts, anchor_bytes: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, text index, start offset and window count of each run of windows sharing an anchor."""
    hashes = sliding_uint64(texts.data)[:-8] * GOLDEN_RATIO_64
    width = 8
    while step := min(width, anchor_bytes - width):
        hashes = (hashes ^ (hashes >> 29))[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        width = width + step
    hashes = mix64(hashes)
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, min_bytes - anchor_bytes + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    is_valid = _window_start_mask(texts, min_bytes)[: len(minima)]
    bounds = run_offsets(minima, is_valid)
    starts = bounds[:-1][is_valid[bounds[:-1]]]
    counts = np.diff(bounds)[is_valid[bounds[:-1]]]
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    anchors = hashes[minima[starts] & np.uint64((1 << _POSITION_BITS) - 1)].view(
        np.int64
    )
    return (
        anchors,
        rows,
        (starts - texts.offsets[rows]).astype(np.int32),
        counts.astype(np.int32),
    )


def _assign_shards(pieces: DataFrame, anchor_bytes: int, min_bytes: int) -> DataFrame:
    """Assign a shard to each run of windows with a non-unique anchor, and group the runs by chunk."""

    def compute_anchor_runs(df: DataFrame, hot_anchors: np.ndarray) -> DataFrame:
        def find_salted_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hot_index = HashIndex(hot_anchors)
            for batch in iter_chunks(batches, "bytes", max_bytes=1 << 17):
                anchors, rows, offsets, counts = _find_anchor_runs(
                    Texts.of(batch["bytes"]), anchor_bytes, min_bytes
                )
                orders = batch["order"].to_numpy()[rows]
                starts = batch["start"].to_numpy()[rows]
                salts = np.zeros(len(rows), np.int32)
                hot_rows, _ = hot_index.find(anchors)
                salts[hot_rows] = (
                    mix64((orders[hot_rows] ^ starts[hot_rows]).view(np.uint64)) >> 33
                    | 1
                )
                yield pa.record_batch(
                    [anchors, salts, orders, starts, offsets, counts], columns
                )

        columns = ["anchor", "salt", "order", "start", "first", "count"]
        return df.mapInArrow(
            find_salted_runs,
            "anchor long, salt int, order long, start long, first int, count int",
        )

    # Anchors that are frequent in a sample need no exact count, so salt them to avoid partition skew.
    sampled_runs = compute_anchor_runs(
        pieces.sample(SKEW_SAMPLE, seed=0), np.zeros(0, np.int64)
    )
    runs = compute_anchor_runs(pieces, find_frequent_keys(sampled_runs, "anchor"))
    by_anchor = Window.partitionBy(F.col("anchor").bitwiseXOR(F.col("salt")))
    runs = runs.withColumns(
        {
            "copies": F.count("*").over(by_anchor),
            "home": F.min(F.xxhash64("order", "start")).over(by_anchor),
        }
    )
    is_hot = (F.col("salt") != 0) | (F.col("copies") > _CROWDED)
    shard = F.when(is_hot, F.col("anchor")).otherwise(F.col("home"))
    route = F.struct("first", "count", shard.alias("shard"), is_hot.alias("crowded"))
    candidate_runs = runs.where(is_hot | (F.col("copies") > 1))
    return candidate_runs.groupBy("order", "start").agg(
        F.sort_array(F.collect_set(route)).alias("routes")
    )


def _stretches(pieces: DataFrame, anchor_bytes: int, min_bytes: int) -> DataFrame:
    """Extract a text segment for each maximal run of windows routed to the same shard.

    Duplicate segments of hot anchors are dropped. Instead, each maximal run of hot windows yields one row with
    null shard and text, so the output scales with the distinct text rather than the number of duplicates.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _STRETCH.empty_table()
        for batch in iter_chunks(batches, "bytes"):
            segments = _split_by_shard(batch, min_bytes)
            hot_segments = segments.filter(segments["crowded"])
            yield from segments.filter(pc.invert(segments["crowded"])).to_batches()
            yield _merge_runs(hot_segments)
            buffer = pa.concat_tables([buffer, hot_segments])
            if (
                buffer.nbytes > _HELD_BYTES
                and (buffer := _deduplicate_segments(buffer)).nbytes > _HELD_BYTES // 2
            ):
                yield from buffer.to_batches()
                buffer = _STRETCH.empty_table()
        yield from _deduplicate_segments(buffer).to_batches()

    routed = pieces.join(
        checkpoint(_assign_shards(pieces, anchor_bytes, min_bytes)), ["order", "start"]
    )
    return routed.mapInArrow(extract_segments, from_arrow_schema(_STRETCH))


def _split_by_shard(pieces: pa.RecordBatch, min_bytes: int) -> pa.Table:
    texts = Texts.of(pieces["bytes"])
    rows = pieces["routes"].value_parent_indices().to_numpy()
    first, count, shard, is_hot = map(np.asarray, pieces["routes"].flatten().flatten())
    run_starts = run_start_mask(rows, shard)
    run_starts[1:] |= first[1:] != (first + count)[:-1]
    run_starts = np.flatnonzero(run_starts)
    rows = rows[run_starts]
    first = first[run_starts]
    count = np.add.reduceat(count, run_starts)
    lengths = count + min_bytes - 1
    segments = Texts(
        texts.data[concat_ranges(texts.offsets[rows] + first, lengths)],
        lengths_to_offsets(lengths),
    ).to_arrow()
    orders = pieces["order"].take(rows)
    starts = pieces["start"].to_numpy()[rows] + first
    return pa.table(
        [shard[run_starts], is_hot[run_starts], orders, starts, count, segments],
        _STRETCH,
    )


def _merge_runs(segments: pa.Table) -> pa.RecordBatch:
    """Merge the windows of contiguous segments into runs with null shard and text."""
    orders, starts, counts = (
        segments[name].to_numpy() for name in ("order", "start", "count")
    )
    run_starts = run_start_mask(orders)
    run_starts[1:] |= starts[1:] != (starts + counts)[:-1]
    run_starts = np.flatnonzero(run_starts)
    shards, texts = (
        pa.nulls(len(run_starts), _STRETCH.field(name).type)
        for name in ("shard", "bytes")
    )
    runs = [
        shards,
        np.ones(len(run_starts), bool),
        orders[run_starts],
        starts[run_starts],
        np.add.reduceat(counts, run_starts),
        texts,
    ]
    return pa.record_batch(runs, _STRETCH)


def _deduplicate_segments(segments: pa.Table) -> pa.Table:
    sorted_segments = segments.sort_by([("order", "ascending"), ("start", "ascending")])
    numbered = sorted_segments.append_column(
        "row", pa.array(np.arange(len(sorted_segments)))
    )
    first_rows = numbered.group_by(["shard", "bytes"], use_threads=False).aggregate(
        [("row", "min")]
    )
    return sorted_segments.take(first_rows["row_min"])


def _split_skewed_shards(
    segments: DataFrame, limit: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Keep the earliest copy of each hot segment; return those in shards within ``limit``, and the rest (or None)."""
    hot_segments = segments.where(F.col("crowded") & F.col("shard").isNotNull())
    earliest = hot_segments.groupBy("shard", "bytes").agg(
        F.min(F.struct("order", "start")).alias("at")
    )
    deduped = earliest.select("shard", "at.*", "bytes")
    if limit is None:
        return deduped, None
    deduped = checkpoint(deduped)
    shard_sizes = deduped.groupBy("shard").agg(F.sum(F.length("bytes")).alias("size"))
    oversized = checkpoint(shard_sizes.where(F.col("size") > limit).select("shard"))
    if not (n_oversized := oversized.count()):
        return deduped, None
    oversized = broadcast_if_small(oversized, n_oversized)
    return deduped.join(oversized, "shard", "left_anti"), deduped.join(
        oversized, "shard", "left_semi"
    ).drop("shard")


def _find_first_occurrences(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Index shards in small batches and return the runs of windows that are first occurrences within each batch."""

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in rebatch_by_group(
            iter_chunks(batches, "bytes", max_bytes=1 << 17, max_rows=2048), ["shard"]
        ):
            shards = shards.sort_by([("order", "ascending"), ("start", "ascending")])
            texts = Texts.of(shards["bytes"])
            is_first = RunIndex.build(texts.data).first_occurrences(
                min_bytes, _window_start_mask(texts, min_bytes)
            )
            starts, ends = _find_true_runs(is_first)
            rows = np.searchsorted(texts.offsets, starts, "right") - 1
            positions = shards["start"].to_numpy()[rows] + starts - texts.offsets[rows]
            yield pa.record_batch(
                {
                    "order": shards["order"].take(rows),
                    "start": positions,
                    "count": ends - starts,
                }
            )

    by_shard = segments.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(index_shards, "order long, start long, count long")


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def _remove_marked_windows(
    texts: DataFrame, marks: DataFrame, min_bytes: int
) -> DataFrame:
    """Remove duplicate windows, i.e. those whose last mark has an even ``turn``."""

    def apply_marks(
        text: bytes, marks: np.ndarray
    ) -> tuple[list[tuple[int, int]], bytes]:
        if not len(marks):
            return [], text
        is_duplicate = np.zeros(len(text), bool)
        for priority, start, count in marks.reshape(-1, 3).tolist():
            is_duplicate[start : start + count] = priority % 2 == 0
        removed = np.zeros(len(text), bool)
        for start, end in zip(*_find_true_runs(is_duplicate), strict=True):
            removed[start : end + min_bytes - 1] = True
        return (
            list(zip(*_find_true_runs(removed), strict=True)),
            np.frombuffer(text, np.uint8)[~removed].tobytes(),
        )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        for batch in iter_chunks(batches, "bytes", max_bytes=1 << 20):
            values, offsets = from_lists(batch["marks"])
            originals = batch["bytes"].to_pylist()
            spans, deduped = zip(
                *map(apply_marks, originals, np.split(values, offsets[1:-1])),
                strict=True,
            )
            sizes = np.array([len(text) for text in originals])
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_removed": sizes - [len(text) for text in deduped],
                "removed": pa.array(spans, span_list_type),
                "kept_bytes": pa.array(deduped, pa.binary()),
            }
            yield pa.record_batch(columns)

    offset = F.col("start").bitwiseAND(_OFFSET_MASK)
    triples = F.sort_array(F.collect_set(F.array("turn", offset, "count")))
    by_text = marks.groupBy("order", (F.col("start") - offset).alias("start")).agg(
        F.flatten(triples).alias("marks")
    )
    return (
        texts.join(by_text, ["order", "start"], "left")
        .select("doc_id", "bytes", "marks")
        .mapInArrow(remove_spans, _RESULT)
    )
