"""Jobs that read or write a fetcher's directory of saved JSON responses (see ``sources.response_files``)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.operators.ordering import top_n_per_key
from wakeline.sources import feed, files, response_files
from wakeline.sources.tables import store
from wakeline.workspace import materialize_with_metrics, run_concurrently, scratch_space

log = logging.getLogger(__name__)

STATE_VECTORS, FILES = "state_vectors", "files"
NO_VECTOR = -1


def load_responses(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Load a fetcher's directory into an unfiltered ``state_vectors`` table and a manifest of all its ``files``.

    A file's ``status`` is ``failed`` unless it is exactly one JSON object with a time, ``empty`` if it lists no
    aircraft, and ``good`` otherwise. Responses are deduplicated before their vectors are extracted. Returns the
    stored vectors plus one placeholder row, with ``seq`` -1, for each response without vectors.
    """
    files.require_disjoint_paths(spark, responses, output)
    is_failed = F.col("snapshot_time").isNull()
    status = F.when(is_failed, feed.FAILED).otherwise(F.col("outcome")).alias("status")
    with scratch_space(spark):
        raw_responses = response_files.read_response_files(spark, responses).withColumn(
            "n_bytes", F.octet_length("body")
        )
        decoded, n_files, n_failed = materialize_with_metrics(
            feed.decode_responses(raw_responses), F.count_if(is_failed)
        )
        deduplicated = top_n_per_key(
            decoded.filter(~is_failed), ["response_id", "snapshot_time"], ["path"]
        )
        vectors = feed.flatten_snapshots(deduplicated, "response_id").withColumnRenamed(
            "batch_id", "response_id"
        )
        n_vectors = F.zeroifnull(F.array_size("states")).alias("n_vectors")
        manifest = decoded.select(
            "path",
            "response_id",
            status,
            "outcome",
            "snapshot_time",
            "n_bytes",
            n_vectors,
        )
        vectors, manifest = run_concurrently(
            spark,
            lambda: store(vectors, files.join(output, STATE_VECTORS)),
            lambda: store(manifest, files.join(output, FILES)),
        )
    log.info("Read %d response files, of which %d failed.", n_files, n_failed)

    without_vectors = manifest.filter(F.col("status") != feed.GOOD)
    placeholders = without_vectors.select(
        "response_id", F.lit(NO_VECTOR).alias("seq"), "status", "snapshot_time"
    )
    result = placeholders.distinct().unionByName(
        vectors.withColumn("status", F.lit(feed.GOOD)), allowMissingColumns=True
    )
    return result.select(*placeholders.columns, *schemas.STATE_VECTOR.names)


def export_responses(spark: SparkSession, archive: str, output: str) -> None:
    """Export every archived response as a JSON file in a new directory, matching a fetcher's output."""
    files.require_disjoint_paths(spark, archive, output)
    if files.exists(spark, output):
        raise ValueError(f"{output} exists already; choose a new folder.")
    response_files.save_response_files(feed.read_responses(spark, archive), output)
