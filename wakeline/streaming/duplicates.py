"""Stateful deduplication of the collector's polls and messages, backed by Spark's state store.

Polls are deduplicated by id and time with no expiry, so a redelivered poll is dropped however late it arrives.
This costs one small key per poll, comparable to the per-file entry that Spark's file source already keeps.

For each message (``icao24``, ``ts``), the state holds the server times at which it was retained, until an event-time
timeout evicts it. ``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary duplicate rather than the
first to arrive, and re-emits a stale message at a time that depends on micro-batch boundaries. Messages are grouped by
aircraft and hour of ``ts``, which spreads a hot address across tasks. These groups are hashed into a fixed number of
state buckets, because each bucket that a micro-batch touches costs a Python call, which takes far longer than
deduplicating its messages. Duplicates with the same ``snapshot_time`` are dropped before the shuffle.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wakeline import limits, schemas
from wakeline.functions.times import HOUR_S
from wakeline.operators import ingest
from wakeline.schemas import REPORT_ID

# Sentinel ``seq`` of the marker row emitted for each poll.
POLL_MARKER = -1
RETAINED_MESSAGE_SCHEMA = schemas.report_subschema(
    *schemas.MESSAGE_KEY, "snapshot_time"
)

_POLLS_PER_BLOCK = 16
_OCCURRENCE_KEY = ("icao24", "second", "snapshot_time")
# State keys depend on this value, so it must not change for an existing checkpoint.
_NUM_STATE_BUCKETS = 4096
_STATE_SCHEMA = (
    "aircraft array<string>, seconds array<array<long>>, kept_at array<array<long>>"
)
# Sentinel ``row`` of an occurrence that only seeds the state and is not emitted.
_ALREADY_RETAINED_MARKER = ""

# Maps each message key (address, epoch second) to the server times at which it was retained.
_ArrivalTimesByMessage = dict[tuple[str, int], tuple[int, ...]]


def new_reports(
    polls: DataFrame,
    lateness_s: int = limits.LANDING_DELAY_S,
    memory_s: int = limits.DEDUP_WINDOW_S,
    kept_before: DataFrame | None = None,
) -> DataFrame:
    """Return a snapshot stream's valid state vectors, dropping messages retained within ``memory_s`` of their poll.

    Output rows are reports without rates. Each new poll, even an empty one, also emits a marker row whose ``seq`` is
    ``POLL_MARKER`` and which carries any extra columns of ``polls``. Late polls are never dropped, but one that lands
    more than ``lateness_s`` of server time after newer polls may re-emit messages whose state has expired.

    ``kept_before`` is a stream of ``RETAINED_MESSAGE_SCHEMA`` rows stored by another job. They only seed the state.
    """
    rows = _flatten_with_poll_markers(
        polls.dropDuplicates(["poll_id", "snapshot_time"])
    )
    rows = rows.withColumn("ts", F.unix_seconds("ts"))
    is_marker = F.col("seq") == POLL_MARKER
    # Expose only the comparison columns (for a marker, the poll id) to Python. The rest passes through pandas as JSON.
    second = F.when(is_marker, F.col("batch_id")).otherwise(F.col("ts")).alias("second")
    event_time = F.when(is_marker, F.timestamp_seconds("ts")).alias("clock")
    serialized = rows.select(
        "icao24",
        second,
        *schemas.ARRIVAL_ORDER,
        event_time,
        F.to_json(F.struct("*")).alias("row"),
    )
    occurrences = serialized.mapInArrow(_keep_first_occurrences, serialized.schema)
    if kept_before is not None:
        seed_rows = kept_before.withColumns(
            {"second": F.unix_seconds("ts"), "row": F.lit(_ALREADY_RETAINED_MARKER)}
        ).drop("ts")
        # A null id would make pandas cast the whole column to double and lose precision.
        seed_rows = seed_rows.withColumns(dict.fromkeys(REPORT_ID, F.lit(0)))
        occurrences = occurrences.unionByName(seed_rows, allowMissingColumns=True)
    occurrences = _with_server_watermark(occurrences, lateness_s)

    block = F.floor(
        F.col("second") / F.when(is_marker, _POLLS_PER_BLOCK).otherwise(HOUR_S)
    )
    state_keys = {
        "whole_polls": F.col("icao24").isNull(),
        "entry": F.pmod(F.xxhash64("icao24", block), _NUM_STATE_BUCKETS),
    }
    deduplicate = functools.partial(_deduplicate_with_state, memory_s)
    deduplicated = (
        occurrences.withColumns(state_keys)
        .groupBy(*state_keys)
        .applyInPandasWithState(
            deduplicate,
            "row string",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    deserialized = deduplicated.select(
        F.inline(F.array(F.from_json("row", rows.schema)))
    )
    return deserialized.withColumn("ts", F.timestamp_seconds("ts"))


def _flatten_with_poll_markers(polls: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in polls.columns if name not in schemas.SNAPSHOT.names
    ]
    states = F.array_prepend(
        F.coalesce("states", F.array()), F.lit(None).cast(schemas.STATE_VECTOR)
    )
    exploded = polls.select("*", F.posexplode(states).alias("place", "state"))
    seq = (F.col("place") + POLL_MARKER).alias("seq")
    vectors = exploded.select(
        F.col("poll_id").alias("batch_id"),
        seq,
        "snapshot_time",
        "state.*",
        *extra_columns,
    )
    is_marker = F.col("seq") == POLL_MARKER
    valid_rows = vectors.where(
        is_marker
        | (ingest.invalid_reason().isNull() & F.col("snapshot_time").isNotNull())
    )
    return valid_rows.select(
        *ingest.report_columns(),
        *(F.when(is_marker, F.col(name)).alias(name) for name in extra_columns),
    )


def _with_server_watermark(rows: DataFrame, lateness_s: int) -> DataFrame:
    """Advance the watermark from ``clock``, then return every row with a null ``clock`` so Spark keeps late rows."""
    null_ts = F.lit(None).cast("timestamp")
    event_times = F.when(F.col("clock").isNull(), F.array(null_ts)).otherwise(
        F.array(null_ts, "clock")
    )
    watermarked = rows.withColumn("clock", F.explode(event_times)).withWatermark(
        "clock", f"{lateness_s} seconds"
    )
    return watermarked.where(F.col("clock").isNull())


def _keep_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by([(name, "ascending") for name in REPORT_ID])
        indexed_keys = pa.table(
            {"place": np.arange(len(batch))}
            | {name: sorted_batch[name] for name in _OCCURRENCE_KEY}
        )
        first_indices = indexed_keys.group_by(
            _OCCURRENCE_KEY, use_threads=False
        ).aggregate([("place", "min")])
        yield sorted_batch.take(first_indices["place_min"].to_numpy())


def _deduplicate_with_state(
    memory_s: int, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Deduplicate the messages of one state bucket. Poll markers are grouped separately and pass through."""
    is_marker_group, _ = key
    if is_marker_group:
        yield from (chunk[["row"]] for chunk in chunks)
        return
    if state.hasTimedOut:
        state.remove()
        return

    first_reports = {}
    arrivals_by_message = defaultdict(tuple)
    new_rows = []
    for chunk in chunks:
        occurrences, reports = (
            _iter_tuples(chunk, columns)
            for columns in (_OCCURRENCE_KEY, (*REPORT_ID, "row"))
        )
        for occurrence, report in zip(occurrences, reports, strict=True):
            if report[-1] == _ALREADY_RETAINED_MARKER:
                icao24, second, arrival = occurrence
                arrivals_by_message[icao24, second] += (arrival,)
            elif report < first_reports.setdefault(occurrence, report):
                first_reports[occurrence] = report

    for icao24, seconds, arrivals in zip(*state.getOption or (), strict=True):
        for second, arrival in zip(seconds, arrivals, strict=True):
            arrivals_by_message[icao24, second] += (arrival,)
    for (icao24, second, arrival), (_, _, row) in sorted(
        first_reports.items(), key=lambda item: item[0][-1]
    ):
        # Check both directions in time: a late poll must not duplicate messages retained from slightly newer polls.
        retained_arrivals = arrivals_by_message[icao24, second]
        if not retained_arrivals or all(
            abs(arrival - other) >= memory_s for other in reversed(retained_arrivals)
        ):
            arrivals_by_message[icao24, second] = (*retained_arrivals, arrival)
            new_rows.append(row)

    _save_state(state, arrivals_by_message, memory_s)
    if new_rows:
        yield pd.DataFrame({"row": new_rows})


def _iter_tuples(chunk: pd.DataFrame, columns: tuple[str, ...]) -> Iterator[tuple]:
    return zip(*(chunk[name].tolist() for name in columns), strict=True)


def _save_state(
    state: GroupState, arrivals_by_message: _ArrivalTimesByMessage, memory_s: int
) -> None:
    expiry_cutoff = state.getCurrentWatermarkMs() // 1000 - memory_s
    seconds = defaultdict(list)
    arrivals = defaultdict(list)
    for (icao24, second), retained_arrivals in arrivals_by_message.items():
        for arrival in retained_arrivals:
            if arrival > expiry_cutoff:
                seconds[icao24].append(second)
                arrivals[icao24].append(arrival)
    if seconds:
        state.update((list(seconds), list(seconds.values()), list(arrivals.values())))
        state.setTimeoutTimestamp(1000 * (max(map(max, arrivals.values())) + memory_s))
    else:
        state.remove()
