"""Sort-based exact deduplication using only built-in DataFrame functions.

Normalized texts are range-partitioned using sampled bounds. Spark's external sort orders each range so that
duplicates are adjacent, and each row's full content is compared with the previous row's. Equality never depends
on a hash.

The partition key is salted with a hash of the document id, so a heavily duplicated text is spread over many ranges.
Only texts on a range boundary can be split this way. Their runs are merged afterwards, using one row per run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.columns import text_or_empty
from wakeline.llm.stages import checkpoint, shuffle_partitions

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_PREFIX_BYTES = 24
_SAMPLES_PER_RANGE = 24
_MAX_RANGES = 32_768


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalized text.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space.
    Exactly one row per group is kept, even if rows are repeated: the one with the smallest id, with nulls last.
    Texts are compared in full, regardless of length.
    """
    return _group_duplicates(docs, F.lit(True)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the row that ``find_exact_duplicates`` selects from each group."""
    return _group_duplicates(docs, F.struct("*")).filter("kept").select("payload.*")


def _group_duplicates(docs: DataFrame, payload: Column) -> DataFrame:
    """Assign each row to its duplicate group. ``payload`` is carried through the sort and retained on kept rows."""
    content = F.regexp_replace(text_or_empty(), WHITE_SPACE, " ").cast("binary")
    normalized = docs.select(
        "doc_id", content.alias("content"), payload.alias("payload")
    )
    bounds = _sample_range_bounds(docs, content)
    keyed = normalized.withColumn("content_key", _content_key(F.col("content")))
    keyed = keyed.withColumn("key", F.concat("content_key", _id_key()))
    with_range = keyed.withColumn("range", _count_below(bounds, F.col("key")))
    adjacent_bounds = (
        F.get(_bounds_literal(bounds), F.col("range") - offset) for offset in (0, 1)
    )
    on_boundary = F.exists(
        F.array(*adjacent_bounds), lambda bound: bound.startswith(F.col("content_key"))
    )
    with_range = with_range.select(
        *normalized.columns, "range", F.coalesce(on_boundary, F.lit(False)).alias("cut")
    )
    return _join_cut_runs(
        checkpoint(
            _find_duplicate_runs(with_range.repartitionById(len(bounds) + 1, "range"))
        )
    )


def _content_key(content: Column) -> Column:
    """Build a key from the text's prefix and hash. The hash lets texts with a common prefix span several ranges."""
    prefix = F.rpad(
        F.hex(F.substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    return F.concat(prefix, F.lpad(F.hex(F.xxhash64(content)), 16, "0"))


def _id_key() -> Column:
    return F.lpad(F.hex(F.xxhash64("doc_id")), 16, "0")


def _sample_range_bounds(docs: DataFrame, content: Column) -> list[str]:
    """Select evenly spaced keys as range bounds, from a sample whose size depends only on the number of ranges."""
    n_ranges = min(shuffle_partitions(docs), _MAX_RANGES)
    sample = docs.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(docs.count(), 1)), seed=0
    )
    keys = sorted(
        key
        for (key,) in sample.select(
            F.concat(_content_key(content), _id_key())
        ).collect()
    )
    return (
        sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)})
        if keys
        else []
    )


def _bounds_literal(bounds: list[str]) -> Column:
    return F.array_remove(F.split(F.lit(",".join(bounds)), ","), "")


def _count_below(bounds: list[str], key: Column) -> Column:
    """Count the range bounds less than ``key`` using binary search."""
    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(_bounds_literal(bounds), acc + step - 1) < key, acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)


def _find_duplicate_runs(partitioned: DataFrame) -> DataFrame:
    """Sort each range and label runs of identical content with their smallest id and size."""
    range_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("doc_id")
    )
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    content_changed = ~F.col("content").eqNullSafe(F.lag("content").over(range_window))
    flagged = partitioned.withColumns(
        {"head": content_changed, "place": F.row_number().over(range_window)}
    )
    is_run_start = F.col("head")
    runs = flagged.select(
        "doc_id",
        "range",
        "head",
        F.max(F.when(is_run_start, F.col("place")))
        .over(cumulative_window)
        .alias("run"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(is_run_start & F.col("cut"), F.col("content")).alias("cut_content"),
        F.when(is_run_start, F.col("payload")).alias("payload"),
    )
    run_window = Window.partitionBy("range", "run")
    return runs.withColumns(
        {
            "run_id": F.min("doc_id").over(run_window),
            "run_size": F.count("*").over(run_window),
        }
    )


def _join_cut_runs(runs: DataFrame) -> DataFrame:
    """Merge runs of the same text that were split across range boundaries. Each range has at most two such runs."""
    text_window = Window.partitionBy("cut_content")
    merged = runs.filter(F.col("cut_content").isNotNull()).select(
        "range",
        "run",
        F.min("run_id").over(text_window).alias("merged_id"),
        F.sum("run_size").over(text_window).alias("merged_size"),
        (
            F.row_number().over(
                text_window.orderBy(F.asc_nulls_last("run_id"), "range")
            )
            == 1
        ).alias("leads"),
    )
    return runs.join(F.broadcast(merged), ["range", "run"], "left").withColumns(
        {
            "keep_id": F.coalesce("merged_id", "run_id"),
            "group_size": F.coalesce("merged_size", "run_size"),
            "kept": F.col("head") & F.coalesce("leads", F.lit(True)),
        }
    )
