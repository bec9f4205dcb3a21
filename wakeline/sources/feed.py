"""Read and parse the surveillance feed's archived JSON responses and decoded snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wakeline import schemas
from wakeline.sources.tables import read_table

GOOD = "good"
EMPTY = "empty"
UNREADABLE = "unreadable"
FAILED = "failed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read archived raw responses, one row per request."""
    return read_table(spark, path, schemas.FEED_RESPONSE)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read decoded snapshots, one row per poll."""
    return read_table(spark, path, schemas.SNAPSHOT)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` and replace it with ``snapshot_time``, ``states`` and ``outcome`` columns.

    The outcome is ``failed`` if the body or its server time is missing, ``unreadable`` if the body is
    not exactly one JSON object, ``empty`` if it lists no aircraft, and ``good`` otherwise. The HTTP
    status is ignored because bodies can be truncated even with status 200.
    """
    # from_json stops after the first value and returns partial results for malformed JSON. Wrap the body
    # in an array with a trailing sentinel to verify that it is complete and has no trailing content.
    framed_json = F.concat(F.lit("["), "body", F.lit(',{"end_of_frame":true}]'))
    frame_schema = ArrayType(
        schemas.struct(schemas.FEED_BODY, end_of_frame=schemas.BOOLEAN)
    )
    # Using explode keeps the optimizer from re-evaluating from_json in every downstream filter.
    parsed = responses.withColumn(
        "frame",
        F.explode(
            F.array(F.from_json(framed_json, frame_schema, _STRICT_JSON_OPTIONS))
        ),
    )

    is_complete = F.coalesce(
        (F.size("frame") == 2) & F.get("frame", 1)["end_of_frame"], F.lit(False)
    )
    body = F.get("frame", 0)
    is_valid = is_complete & body["time"].isNotNull()
    outcome = (
        F.when(is_valid, F.when(F.size(body["states"]) > 0, GOOD).otherwise(EMPTY))
        .when(~is_complete & (F.col("body") != ""), UNREADABLE)
        .otherwise(FAILED)
    )
    return parsed.withColumns(
        {
            "snapshot_time": F.when(is_valid, body["time"]),
            "states": F.when(is_valid, body["states"]),
            "outcome": outcome,
        }
    ).drop("body", "frame")


def flatten_snapshots(snapshots: DataFrame, id_column: str = "poll_id") -> DataFrame:
    """Explode snapshots into one row per state vector, keyed by ``batch_id`` (poll ID) and ``seq`` (array index)."""
    state_vectors = snapshots.select(
        F.col(id_column).alias("batch_id"),
        "snapshot_time",
        F.posexplode("states").alias("seq", "state"),
    )
    return state_vectors.select("batch_id", "seq", "snapshot_time", "state.*")
