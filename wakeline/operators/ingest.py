"""Convert state vectors to reports: validation, deduplication and motion rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.motion import motion_rates
from wakeline.functions.times import message_time
from wakeline.functions.values import normalize_callsign
from wakeline.limits import Range
from wakeline.operators.ordering import top_n_per_key
from wakeline.operators.slices import Slices
from wakeline.schemas import ARRIVAL_ORDER, MESSAGE_KEY, REPORT_ID

# Epoch seconds beyond this magnitude overflow a timestamp.
_MAX_TIMESTAMP_S = 2**63 // 10**6


def vector_time() -> Column:
    """Return the message time of a state vector, or null if it would overflow a timestamp."""
    seconds = message_time(F.col("time_position"), F.col("snapshot_time"))
    return F.when(
        seconds.between(-_MAX_TIMESTAMP_S, _MAX_TIMESTAMP_S),
        F.timestamp_seconds(seconds),
    )


def invalid_reason(
    velocity: Range = limits.VELOCITY, altitude: Range = limits.COLLECTED_ALTITUDE
) -> Column:
    """Return the first validation rule a state vector fails, or null. Missing speed and altitude are allowed."""
    return (
        F.when(F.col("icao24").isNull(), "no_address")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_position")
        .when(~F.col("velocity").between(*velocity), "velocity")
        .when(~F.col("baro_altitude").between(*altitude), "altitude")
        .when(vector_time().isNull(), "time")
    )


def to_valid_reports(
    vectors: DataFrame,
    velocity: Range = limits.VELOCITY,
    altitude: Range = limits.COLLECTED_ALTITUDE,
) -> DataFrame:
    """Convert valid state vectors to the report schema, without the rate columns."""
    return vectors.filter(invalid_reason(velocity, altitude).isNull()).select(
        *report_columns()
    )


def report_columns() -> tuple[Column | str, ...]:
    """Return the projection from state vector columns to report columns, excluding rates."""
    return (
        "batch_id",
        "seq",
        "snapshot_time",
        vector_time().alias("ts"),
        "icao24",
        normalize_callsign(F.col("callsign")).alias("callsign"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.col("baro_altitude").alias("alt"),
        "velocity",
        "true_track",
        "on_ground",
        "category",
    )


def dedup_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by aircraft and message time, keeping the first to arrive."""
    return top_n_per_key(reports, MESSAGE_KEY, ARRIVAL_ORDER)


def last_reports(reports: DataFrame) -> DataFrame:
    """Return each aircraft's last report in arrival order, which may not have the latest message time."""
    return top_n_per_key(reports, ["icao24"], [F.desc(name) for name in ARRIVAL_ORDER])


def dedup_recent(
    reports: DataFrame,
    kept_before: DataFrame | None = None,
    memory_s: int = limits.DEDUP_WINDOW_S,
) -> DataFrame:
    """Drop a report if the same message was kept less than ``memory_s`` seconds earlier in server time.

    Dropped duplicates do not extend the deduplication window, so a stale message is re-emitted every ``memory_s``.
    ``kept_before`` holds the reports kept by previous runs.
    """
    occurrence_key = [*MESSAGE_KEY, "snapshot_time"]
    payload_cols = [name for name in reports.columns if name not in occurrence_key]
    candidates = top_n_per_key(reports, occurrence_key, REPORT_ID)
    occurrences = candidates.select(
        *occurrence_key,
        F.lit(True).alias("fresh"),
        F.struct(*payload_cols).alias("report")
    )
    if kept_before is not None:
        history = kept_before.select(*occurrence_key, F.lit(False).alias("fresh"))
        occurrences = occurrences.unionByName(history, allowMissingColumns=True)

    def append_unless_duplicate(acc: Column, occurrence: Column) -> Column:
        is_expired = (
            occurrence["snapshot_time"] - F.element_at(acc, -1)["snapshot_time"]
            >= memory_s
        )
        return F.when(
            is_expired | ~occurrence["fresh"], F.concat(acc, F.array(occurrence))
        ).otherwise(acc)

    # Each message's array has at most one entry per second of the feed, regardless of the number of duplicates.
    sorted_occurrences = F.sort_array(
        F.collect_list(F.struct("snapshot_time", "fresh", "report"))
    )
    messages = occurrences.groupBy(*MESSAGE_KEY).agg(sorted_occurrences.alias("seen"))
    deduplicated = F.aggregate(
        F.slice("seen", 2, F.size("seen")),
        F.slice("seen", 1, 1),
        append_unless_duplicate,
    )
    new_reports = messages.select(*MESSAGE_KEY, F.inline_outer(deduplicated)).filter(
        "fresh"
    )
    return new_reports.select(*occurrence_key, "report.*").select(reports.columns)


def derive_rates(
    reports: DataFrame, ttl_s: int = limits.STATE_TTL_S, n_rows: int | None = None
) -> DataFrame:
    """Add motion rates relative to the aircraft's previous report in arrival order.

    A late report gets zero rates but still serves as the previous report for the next one. The
    previous report expires once server time is more than ``ttl_s`` past its message time.
    """
    arrivals = Slices.of(reports, ["icao24"], ARRIVAL_ORDER, behind=1, n_rows=n_rows)
    within_ttl = F.col("snapshot_time") - F.unix_seconds(arrivals.lag("ts")) <= ttl_s
    return arrivals.with_columns(motion_rates(arrivals.lag, within_ttl)).rows()


def find_rejected_vectors(
    vectors: DataFrame, memory_s: int = limits.DEDUP_WINDOW_S
) -> DataFrame:
    """Return the vectors the collector rejects, with ``ts`` and ``reason``. Duplicate polls count once."""
    validated = vectors.withColumns({"ts": vector_time(), "reason": invalid_reason()})
    valid = validated.filter(F.col("reason").isNull())
    deduplicated = dedup_recent(
        valid.select(*ARRIVAL_ORDER, *MESSAGE_KEY), memory_s=memory_s
    )
    duplicates = valid.join(deduplicated, list(REPORT_ID), "left_anti").withColumn(
        "reason", F.lit("duplicate")
    )
    return (
        validated.filter(F.col("reason").isNotNull())
        .unionByName(duplicates)
        .dropDuplicates(list(REPORT_ID))
    )
