"""Joins where both sides grow with the data: broadcast if small enough, otherwise use a skew-aware shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.cuts import MAX_SLICES, target_slice_rows, target_parallelism
from wakeline.workspace import materialize

# Session config key for the broadcast threshold, in rows.
BROADCAST_ROWS_SETTING = "spark.wakeline.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

_NARROW_ROW_BYTES = 64
_SAMPLE_PER_HOT_KEY = 32
_SAMPLE_PER_SALT = 4


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is within the broadcast threshold."""
    return n_rows <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the threshold."""
    return (
        F.broadcast(df)
        if fits_broadcast(df, df.count() if n_rows is None else n_rows)
        else df
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` with roughly a full slice of rows or more, estimated from a sample."""
    fraction = min(
        1.0, _SAMPLE_PER_HOT_KEY / target_slice_rows(df.sparkSession, df.count())
    )
    counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    return [
        row[key]
        for row in counts.filter(F.col("count") >= _SAMPLE_PER_HOT_KEY).take(MAX_SLICES)
    ]


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Inner join on keys that are skewed on both sides, where the output is much larger than the inputs.

    A hot key's right rows are salted into buckets of about ``rows_per_part``, and its left rows are replicated
    to every bucket. Hot keys are detected by sampling, which does not affect the result.
    """
    fraction = min(1.0, _SAMPLE_PER_SALT / rows_per_part)
    estimated_salts = F.floor(F.count("*") / (fraction * rows_per_part)).alias("_parts")
    hot_keys = materialize(
        right.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(estimated_salts)
        .filter(F.col("_parts") > 1)
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return left.join(right, list(keys))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(
            broadcast_if_small(hot_keys, n_hot_keys), list(keys), "left"
        ).withColumn("_part", salt)
        return salted.drop("_parts").repartition(
            target_parallelism(df.sparkSession), *keys, "_part"
        )

    n_salts = F.coalesce("_parts", F.lit(1))
    replicated = add_salt(left, F.explode_outer(F.sequence(F.lit(0), n_salts - 1)))
    return replicated.join(
        add_salt(right, F.pmod(F.xxhash64(*right.columns), n_salts)), [*keys, "_part"]
    ).drop("_part")


def salted_lookup(
    df: DataFrame, table: DataFrame, key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Left join a lookup table with one row per key, salting to spread hot and null keys across all tasks."""
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*id_cols), target_parallelism(df.sparkSession))
    )
    salted_table = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(salted_table, [key, "_salt"], "left").drop("_salt")


class KeySet:
    """The distinct values of a column, used to filter other tables with semi and anti joins."""

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.values = materialize(df.select(key).dropna().distinct())
        total_bytes = F.zeroifnull(F.sum(F.octet_length(F.col(key).cast("string"))))
        self.size, size_in_bytes = self.values.agg(F.count("*"), total_bytes).first()
        self._small = fits_broadcast(
            df, max(self.size, size_in_bytes // _NARROW_ROW_BYTES)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set."""
        return self._join(df, "left_semi")

    def extract(self, df: DataFrame) -> DataFrame:
        """Like ``keep``, but materialize a shuffle join so that repeated reads do not recompute it."""
        return self.keep(df) if self._small else materialize(self.keep(df))

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._small:
            return df.join(F.broadcast(self.values), self.key, how).select(df.columns)
        # Hot keys are few, so they can still be broadcast; only the remaining rows are shuffled.
        is_hot = F.coalesce(
            F.col(self.key).isin(find_hot_keys(df, self.key)), F.lit(False)
        )
        hot_rows = df.filter(is_hot).join(
            F.broadcast(self.values.filter(is_hot)), self.key, how
        )
        return hot_rows.unionByName(
            df.filter(~is_hot).join(self.values, self.key, how)
        ).select(df.columns)
