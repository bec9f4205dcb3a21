"""Near-duplicate detection using an exact Jaccard self-join on word shingles and connected components.

Matches are found by T-occurrence search (``divide_skip``) in small inverted indexes. The rest of this module
co-locates candidate documents in the same index:

1. Documents with identical shingle sets are deduplicated to one representative.
2. With shingles ordered from rare to frequent, matching sets share several of their first shingles (the prefix
   filter), which prunes most documents. Each remaining shared shingle routes its documents to a *shard* keyed by
   the first of them. Most shingles of a group map to the same shard, so each text is shuffled about once.
3. A large shard is hash-partitioned into *blocks*, and its most central document, the pivot, is replicated to each.
   Documents connected to the pivot already form one component. The others are *outliers* (``is_stray``), such as
   pages that share a template.
4. Outliers are filtered against their shard using compact ``bitmaps``, which are shuffled instead of the texts. An
   outlier's text is sent as a *probe* (``is_visitor``) only to blocks that still have a candidate, and only those
   candidates are indexed for it.

A pair is skipped only if it cannot match or is already connected. The bitmap filter is the only step that scales with
a shard's outliers times its members; it costs a few machine words per pair and runs in tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
    to_list_array,
)
from wakeline.llm.bitmaps import BitmapFilter, parity_bitmap
from wakeline.llm.columns import select_id_and_text
from wakeline.llm.components import connected_components
from wakeline.llm.divide_skip import divide_skip, build_inverted_lists
from wakeline.llm.keys import (
    SKEW_SAMPLE,
    HashIndex,
    find_frequent_keys,
    rebatch_by_group,
)
from wakeline.llm.stages import (
    checkpoint,
    salted_left_join,
    shuffle_partitions,
    exclude_doc_ids,
)
from wakeline.llm.texts import Texts, iter_chunks
from wakeline.operators.joins import broadcast_if_small

# Documents are weighted by shingle count. These are the minimum weights for sizing blocks and bitmap tiles.
_LEAST_WEIGHT, _LEAST_BITMAP_WEIGHT = 8192, 512
_LENGTH_CLASSES = 64
_SURPLUS_DIVISOR = 2000


@dataclass(frozen=True)
class Jaccard:
    """Two texts match when their ``words``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 100 per cent."
            )

    def required_overlap(self, size: int, other_size: int) -> int:
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: the most shingles a match can lack, plus an extension that grows with ``size``."""
        return (
            size
            + (-self.percent * size // 100)
            + 1
            + self.percent * size // _SURPLUS_DIVISOR
        )

    def shared_in_prefix(self, size: Column) -> Column:
        """Return the minimum prefix overlap with any match, which is the prefix extension of the smallest one."""
        return 1 + F.floor(
            self.percent * F.floor(self.percent * size / 100) / _SURPLUS_DIVISOR
        )

    def reach(self, size: Column, max_overlap: Column) -> Column:
        """Return the maximum size of a matching set, given at most ``max_overlap`` shared shingles."""
        return F.floor(max_overlap * (100 + self.percent) / self.percent) - size

    def sets(
        self, column: pa.Array, frequent: HashIndex | None = None
    ) -> list[np.ndarray]:
        """Return the distinct shingles of each text as 63-bit keys, rarest first.

        Longer shingles are assumed to be rarer. Shingles in ``frequent`` get keys that sort after all others.
        """
        words = Texts.of(pc.ascii_lower(column)).words()
        word_counts = np.diff(words.offsets)
        pad_counts = np.where(
            word_counts > 0, np.maximum(self.words - word_counts, 0), 0
        )
        pad_indices = np.repeat(words.offsets[1:], pad_counts)
        hashes = np.insert(words.hashes, pad_indices, 0)
        lengths = np.insert(words.ends - words.starts, pad_indices, 0)
        keys, widths = hashes, lengths
        for offset in range(1, self.words):
            keys, widths = (
                keys[:-1] * GOLDEN_RATIO_64 + hashes[offset:],
                widths[:-1] + lengths[offset:],
            )
        keys = (
            mix64(keys) >> 7
            | np.maximum(_LENGTH_CLASSES - 1 - widths, 0).astype(np.uint64) << 57
        )
        if frequent:
            indices, ranks = frequent.find(keys.view(np.int64))
            keys[indices] = ~ranks.astype(np.uint64)
        bounds = pairwise(lengths_to_offsets(word_counts + pad_counts).tolist())
        sorted_shingles = (
            np.sort(keys[start : max(start, end - self.words + 1)])
            for start, end in bounds
        )
        return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def find_near_duplicates(
    docs: DataFrame, jaccard: Jaccard = Jaccard(), block_docs: int = 128
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text shorter than the shingle size forms a
    single shingle. Rows with no words or a null id never match. Rows that share an id each get a result, but act as
    one node in the match graph. Texts are never truncated.
    ``block_docs`` bounds the size of an index, and its square bounds a bitmap tile; it does not affect the results.
    """
    texts = select_id_and_text(docs)
    sets = checkpoint(
        _summarise_shingle_sets(
            texts, jaccard, _broadcast_frequent_shingles(texts, jaccard)
        )
    )
    first_aggs = (F.first(name).alias(name) for name in ("size", "prefix"))
    distinct_sets = (
        sets.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *first_aggs)
    )

    members = checkpoint(
        _assign_shards(
            checkpoint(_shared_prefix_entries(distinct_sets, jaccard)), jaccard
        )
    )
    block_results = checkpoint(
        _search(_assign_blocks(members, block_docs), texts, jaccard)
    )
    roots = _find_components(
        block_results, texts, jaccard, block_docs
    ).withColumnRenamed("node", "doc_id")
    groups = distinct_sets.join(roots, "doc_id", "left").select(
        "digest", F.coalesce("root", "doc_id").alias("root")
    )
    return salted_left_join(sets.drop("prefix"), groups, "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, jaccard: Jaccard = Jaccard()) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group and all rows with a null id."""
    groups = find_near_duplicates(docs, jaccard)
    return exclude_doc_ids(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def _broadcast_frequent_shingles(texts: DataFrame, jaccard: Jaccard) -> Broadcast:
    """Broadcast a bounded list of frequent shingles, most frequent first. Shingle order does not affect the matches."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"shingle": np.concatenate(jaccard.sets(chunk["text"])).view(np.int64)}
            )

    keys = find_frequent_keys(
        texts.sample(SKEW_SAMPLE, seed=0).mapInArrow(extract_shingles, "shingle long"),
        "shingle",
    )
    return texts.sparkSession.sparkContext.broadcast(keys)


def _summarise_shingle_sets(
    texts: DataFrame, jaccard: Jaccard, frequent: Broadcast
) -> DataFrame:
    """Compute the size, 128-bit digest and prefix of each shingle set. Rows that cannot match get a null digest."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_index = HashIndex(frequent.value)
        for chunk in iter_chunks(batches):
            sets = jaccard.sets(chunk["text"], frequent_index)
            prefixes = [
                shingles[: jaccard.prefix_length(len(shingles))].view(np.int64)
                for shingles in sets
            ]
            summary = {
                "doc_id": chunk["doc_id"],
                "size": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "prefix": to_list_array(
                    np.concatenate(prefixes),
                    lengths_to_offsets([len(prefix) for prefix in prefixes]),
                ),
            }
            yield pa.record_batch(summary)

    sets = texts.mapInArrow(
        summarise_partition, "doc_id long, size long, digest binary, prefix array<long>"
    )
    return sets.withColumn(
        "digest",
        F.when(F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("digest")),
    )


def _with_shingle_totals(entries: DataFrame, **totals: Column) -> DataFrame:
    """Add per-shingle aggregates to each entry.

    Frequent shingles have negative keys. There are few, so their totals are broadcast to avoid shuffling their entries.
    """
    frequent = entries.filter(F.col("shingle") < 0)
    rare = entries.filter(F.col("shingle") >= 0)
    frequent_totals = frequent.groupBy("shingle").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    rare = rare.withColumns(
        {
            name: total.over(Window.partitionBy("shingle"))
            for name, total in totals.items()
        }
    )
    return rare.unionByName(frequent.join(F.broadcast(frequent_totals), "shingle"))


def _shared_prefix_entries(distinct_sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the shingles that occur in multiple prefixes, for documents that meet the minimum prefix overlap.

    ``reach`` is the maximum size of a matching set, given the document's unshared shingles up to that position.
    """
    size = F.col("size")
    doc_window = Window.partitionBy("doc_id", "size")
    entries = distinct_sets.select(
        "doc_id", "size", F.posexplode("prefix").alias("place", "shingle")
    )
    shared = _with_shingle_totals(entries, holders=F.count("*")).filter(
        F.col("holders") > 1
    )
    n_unshared = F.col("place") + 1 - F.count("*").over(doc_window.orderBy("place"))
    has_min_overlap = F.count("*").over(doc_window) >= jaccard.shared_in_prefix(size)
    flagged = shared.withColumns(
        {"reach": jaccard.reach(size, size - n_unshared), "enough": has_min_overlap}
    )
    return flagged.filter("enough").select("shingle", "doc_id", "size", "reach")


def _assign_shards(entries: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Assign documents to shards.

    The smaller set of a matching pair has ``reach >= size``. Shingles without such a set are dropped, as are sets
    too large or too small to match any of a shingle's sets. A document also skips the shards where it has the fewest
    shingles, up to just under half its minimum prefix overlap, so every matching pair still shares a shard.
    """
    size, reach = F.col("size"), F.col("reach")
    entries = _with_shingle_totals(
        entries,
        holders=F.count("*"),
        shard=F.min(F.when(reach >= size, F.col("doc_id"))),
        least_size=F.min(F.when(reach >= size, size)),
        most_reach=F.max(reach),
    )
    candidates = entries.filter(
        (F.col("holders") > 1)
        & (reach >= F.col("least_size"))
        & (size <= F.col("most_reach"))
    )
    members = candidates.groupBy("shard", "doc_id", "size").agg(
        (F.sum("holders") / size).alias("centrality"), F.count("*").alias("n_shingles")
    )
    running_total = F.sum("n_shingles").over(
        Window.partitionBy("doc_id", "size").orderBy("n_shingles", "shard")
    )
    return members.withColumn("skipped", running_total).filter(
        2 * F.col("skipped") >= jaccard.shared_in_prefix(size)
    )


def _required_partitions(
    docs_per_partition: int, min_weight: int = _LEAST_WEIGHT
) -> Column:
    return F.ceil(
        F.sum(F.greatest("size", F.lit(min_weight))) / (docs_per_partition * min_weight)
    ).alias("parts")


def _part(*salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", *salt_cols), F.coalesce("parts", F.lit(1)))


def _assign_blocks(members: DataFrame, block_docs: int) -> DataFrame:
    pivot = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("pivot")
    large_shards = (
        members.groupBy("shard")
        .agg(_required_partitions(block_docs), pivot)
        .filter(F.col("parts") > 1)
    )
    is_pivot = F.col("doc_id").eqNullSafe(F.col("pivot"))
    blocks = F.when(is_pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(_part())
    )
    return salted_left_join(members, large_shards, "shard").select(
        "shard",
        F.explode(blocks).alias("block"),
        F.lit(0).cast("long").alias("wave"),
        "doc_id",
        F.col("doc_id").alias("root"),
        is_pivot.alias("is_pivot"),
        F.lit(False).alias("is_visitor"),
    )


def _find_components(
    block_results: DataFrame, texts: DataFrame, jaccard: Jaccard, block_docs: int
) -> DataFrame:
    """Compute connected components (``node``, ``root``) from within-block matches and outliers' cross-block matches.

    The first pass checks one candidate per outlier, which connects a large cluster of near duplicates without comparing
    all pairs. The second pass checks only the candidates that are still in a different component.
    """
    roots = connected_components(block_results.select("doc_id", "root"))
    large_shard_rows = block_results.filter(F.col("bitmap").isNotNull()).drop("root")
    if large_shard_rows.isEmpty():
        return roots
    for all_candidates in (False, True):
        members = _with_components(large_shard_rows, roots)
        assignments = checkpoint(
            _filter_candidates(
                _assign_tiles(members, block_docs**2), jaccard, all_candidates
            )
        )
        if assignments.isEmpty():
            break
        probe_results = _search(_batch_probes(assignments, block_docs), texts, jaccard)
        roots = connected_components(
            roots.union(probe_results.select("doc_id", "root"))
        )
    return roots


def _with_components(large_shard_rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each row's current ``root`` and flag outliers. Pivots are dropped, as they were searched in every block."""
    with_roots = large_shard_rows.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    pivots = (
        with_roots.filter("is_pivot")
        .select("shard", F.col("root").alias("pivot_root"))
        .distinct()
    )
    members = salted_left_join(with_roots.filter(~F.col("is_pivot")), pivots, "shard")
    is_outlier = (F.col("root") != F.col("pivot_root")).alias("is_stray")
    return checkpoint(
        members.select("shard", "block", "doc_id", "size", "root", "bitmap", is_outlier)
    )


def _assign_tiles(members: DataFrame, tile_docs: int) -> DataFrame:
    """Assign rows to (``shard``, ``tile``, ``wave``) tiles, each pairing a batch of outliers with a set of blocks."""
    n_partitions = _required_partitions(tile_docs, _LEAST_BITMAP_WEIGHT)
    outliers = members.filter("is_stray")
    grid = members.groupBy("shard").agg(n_partitions.alias("tile"))
    grid = checkpoint(
        grid.join(outliers.groupBy("shard").agg(n_partitions.alias("wave")), "shard")
    )

    def replicate(
        df: DataFrame, bucket_col: str, explode_col: str, is_probe: bool
    ) -> DataFrame:
        df = salted_left_join(df, grid, "shard").withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
        )
        return df.withColumns(
            {
                bucket_col: F.col("block") % F.col(bucket_col),
                "is_visitor": F.lit(is_probe),
            }
        )

    return replicate(members, "tile", "wave", False).unionByName(
        replicate(outliers, "wave", "tile", True)
    )


def _filter_candidates(
    tiles: DataFrame, jaccard: Jaccard, all_candidates: bool
) -> DataFrame:
    """Apply the bitmap filter and return each block's remaining candidates and the outliers that must probe it."""
    keys = ["shard", "tile", "wave"]
    schema = tiles.select(
        "shard", "block", "doc_id", "size", "root", "is_visitor"
    ).schema.toNullable()

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(iter_chunks(batches, "bitmap"), keys):
            for start, end in pairwise(
                run_offsets(*(batch[key].to_numpy() for key in keys))
            ):
                rows, blocks = _filter_tile_candidates(
                    batch[start:end], jaccard, all_candidates
                )
                yield batch.select(schema.names).take(start + rows).set_column(
                    1, "block", pa.array(blocks)
                )

    # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
    sorted_tiles = tiles.repartition(
        shuffle_partitions(tiles), *keys
    ).sortWithinPartitions(*keys, "is_visitor", "doc_id")
    return sorted_tiles.mapInArrow(filter_partition, schema).distinct()


def _filter_tile_candidates(
    tile: pa.RecordBatch, jaccard: Jaccard, all_candidates: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and target blocks of the candidates and probes that pass the bitmap filter.

    The tile's indexed (non-probe) rows must come first, sorted by id.
    """
    ids, blocks, sizes, roots, is_outlier, is_probe = (
        np.array(tile[name])
        for name in ("doc_id", "block", "size", "root", "is_stray", "is_visitor")
    )
    bitmaps = tile["bitmap"].to_pylist()
    n_indexed = np.count_nonzero(~is_probe)
    bitmap_filter = BitmapFilter(bitmaps[:n_indexed], sizes, jaccard.percent)
    selected = np.zeros(len(tile), bool)
    probe_rows, probe_blocks = [], []
    for probe in range(n_indexed, len(tile)):
        candidates = bitmap_filter.candidates(bitmaps[probe], sizes[probe])
        needs_check = (roots[candidates] != roots[probe]) & (
            blocks[candidates] != blocks[probe]
        )
        # For a pair of outliers, only the one with the larger id acts as the probe.
        if len(
            candidates := candidates[
                needs_check & (~is_outlier[candidates] | (ids[candidates] < ids[probe]))
            ]
        ):
            candidates = candidates if all_candidates else candidates.min(keepdims=True)
            selected[candidates] = True
            probe_blocks.append(np.unique(blocks[candidates]))
            probe_rows.append(np.full(len(probe_blocks[-1]), probe))
    return np.concatenate([np.flatnonzero(selected), *probe_rows]), np.concatenate(
        [blocks[selected], *probe_blocks]
    )


def _batch_probes(assignments: DataFrame, block_docs: int) -> DataFrame:
    """Split each block's probes into block-sized batches (``wave``) and replicate its candidates to every batch."""
    batch_counts = (
        assignments.filter("is_visitor")
        .groupBy("shard", "block")
        .agg(_required_partitions(block_docs))
    )
    batch_ids = F.when(F.col("is_visitor"), F.array(_part("block"))).otherwise(
        F.sequence(F.lit(0), F.col("parts") - 1)
    )
    return salted_left_join(assignments, batch_counts, "shard", "block").select(
        "shard",
        "block",
        F.explode(batch_ids).alias("wave"),
        "doc_id",
        "root",
        F.lit(False).alias("is_pivot"),
        "is_visitor",
    )


def _search(placed: DataFrame, texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Find matches within each block and set each row's ``root`` to the smallest root it is connected to there.

    Also adds the ``size`` of each row's shingle set and, in blocks with a pivot, its ``bitmap``.
    """
    keys = ["shard", "block", "wave"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(iter_chunks(batches), keys):
            sets = [
                shingles
                for chunk in iter_chunks([batch])
                for shingles in jaccard.sets(chunk["text"])
            ]
            roots, is_pivot, is_probe = (
                np.array(batch[name]) for name in ("root", "is_pivot", "is_visitor")
            )
            bitmaps: list[bytes | None] = [None] * len(batch)
            for start, end in pairwise(
                run_offsets(*(batch[key].to_numpy() for key in keys))
            ):
                block = slice(start, end)
                _link_block(
                    sets[block], roots[block], int(is_probe[block].sum()), jaccard
                )
                if is_pivot[block].any():
                    bitmaps[block] = map(parity_bitmap, sets[block])
            columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            result_columns = {
                "root": roots,
                "size": list(map(len, sets)),
                "bitmap": pa.array(bitmaps, pa.binary()),
            }
            yield pa.record_batch(columns | result_columns)

    blocks = texts.join(broadcast_if_small(checkpoint(placed)), "doc_id")
    blocks = blocks.repartition(*keys).sortWithinPartitions(
        *keys, "is_visitor", "doc_id"
    )
    schema = (
        blocks.drop("text")
        .schema.toNullable()
        .add("size", "long")
        .add("bitmap", "binary")
    )
    return blocks.mapInArrow(search_partition, schema)


def _link_block(
    sets: list[np.ndarray], roots: np.ndarray, n_probes: int, jaccard: Jaccard
) -> None:
    """Merge the roots of matching sets in place. The last ``n_probes`` sets are the queries, or all sets if it is 0."""
    postings = build_inverted_lists(sets)
    sizes = [len(shingles) for shingles in sets]
    n_indexed = len(sets) - n_probes
    for query in range(n_indexed if n_probes else 1, len(sets)):
        limit = min(query, n_indexed)

        def min_overlap(record: int, query: int = query) -> float:
            return (
                math.inf
                if roots[record] == roots[query]
                else jaccard.required_overlap(sizes[query], sizes[record])
            )

        min_size = max(min(sizes[:limit]), sizes[query] * jaccard.percent // 100, 1)
        for record in divide_skip(
            postings[query],
            jaccard.required_overlap(sizes[query], min_size),
            limit,
            min_overlap,
        ):
            min_root, max_root = sorted((roots[record], roots[query]))
            roots[roots == max_root] = min_root
            if (roots[:limit] == min_root).all():
                break
