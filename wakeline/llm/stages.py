"""Building blocks for operators that make multiple passes over a corpus."""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.joins import broadcast_if_small, fits_broadcast
from wakeline.session import session_settings
from wakeline.sources.tables import store
from wakeline.workspace import materialize, scratch_path, scratch_space

_PASS_SETTINGS = {
    # Shuffle files can be as large as the corpus and are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The executor holds each text batch off-heap, and its Python worker holds two more copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}


class PortableBroadcast[T]:
    """A broadcast variable that serialises its value's classes too, so they need not be installed on executors."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> T:
        """Deserialise a task-local copy of the value."""
        return cloudpickle.loads(self._pickled.value)

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only once no job needs it."""
        self._pickled.destroy()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage with settings that limit disk and memory use, and read it back."""
    with session_settings(df.sparkSession, _PASS_SETTINGS):
        return materialize(df)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and immediately delete any intermediate tables it wrote."""
    path = scratch_path(spark)
    with scratch_space(spark), session_settings(spark, _PASS_SETTINGS):
        return store(compute(), path)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(df: DataFrame, table: DataFrame, *join_keys: str) -> DataFrame:
    """Left join a narrow DataFrame to a table with one row per key, salting to spread hot keys across all tasks."""
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(df)))
    )
    salted_lookup = (
        salted.select(*join_keys, "salt").distinct().join(table, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "salt"], "left").drop("salt")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a narrow DataFrame to materialised distinct keys, broadcasting if they fit and salting otherwise."""
    if fits_broadcast(keys_df, keys_df.count()):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    flagged = salted_left_join(
        df, keys_df.withColumn("listed", F.lit(True)), *keys_df.columns
    )
    return flagged.filter("listed").drop("listed")


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join ``docs`` to ``excluded`` on ``doc_id``, broadcasting the ids if there are few enough."""
    ids = checkpoint(excluded.select("doc_id").distinct())
    return docs.join(
        broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], "left_anti"
    )
