"""Test corpus builders. All texts are synthetic, generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "score count size start root salt shard content range term terms ids kept payload dotted.name".split()


def words(
    rng, count, syllables=("ka", "lo", "mi", "ré", "tu", "sen", "bar", "vo", "ni", "pa")
):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, count, **kwargs):
    return " ".join(words(random.Random(seed), count, **kwargs))


def replace_random_words(rng, text, probability):
    """Replace each word of ``text`` with a random token, with the given probability."""
    return " ".join(
        f"x{rng.randrange(10**6)}" if rng.random() < probability else word
        for word in text.split()
    )


def documents(spark, rows, n_partitions=3):
    """Build a documents DataFrame from texts or ``(doc_id, text)`` pairs, adding ``CONFLICTING_COLUMNS``."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_struct_array(
        pa.array(pairs, pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    )
    docs = spark.createDataFrame(table).repartition(n_partitions)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_rows(df, *columns):
    """Collect the given columns as sorted tuples, with nulls last."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
