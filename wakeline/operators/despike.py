"""Detect altitude and speed spikes by comparing each report with the last accepted report (its anchor).

Each decision depends on the previous one. Window functions resolve most reports, because rejections
only occur after a jump between consecutive reports and before the anchor expires. Only those candidate
ranges are scanned, using vectorized operations.

A track that is split into slices is still scanned in parallel. Each slice speculates on its initial
anchor by scanning a few context rows. That anchor is then validated against the previous slice's
actual final anchor, and only mismatched slices are rescanned. If the second speculation also fails,
the slice waits for its true anchor, so no slice is scanned more than three times.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline import limits, schemas
from wakeline.functions.values import is_one_of
from wakeline.operators.tracks import as_tracks
from wakeline.schemas import (
    DOUBLE,
    INT,
    LONG,
    MESSAGE_KEY,
    REPORT_ID,
    STRING,
    TRACK_ORDER,
)
from wakeline.sources.tables import create_small_df
from wakeline.workspace import materialize

# Epoch second, altitude and speed of a report.
Reading = tuple[int, float, float]
# Maps aircraft -> slice ID -> initial anchor -> (attempt, final anchor).
ScanResults = dict[str, dict[int, dict[Reading | None, tuple[int, Reading]]]]

_GUESS_ROWS = 8
_GUESSES = 2
# Runs of up to this many rejections are resolved together with vectorized operations; longer runs sequentially.
_SHORT_RUN = 32
_SCAN_KEY = ["icao24", "slice"]
_RETRY = schemas.struct(
    icao24=STRING, slice=INT, second=LONG, alt=DOUBLE, velocity=DOUBLE
)
_CHOICE = schemas.struct(icao24=STRING, slice=INT, attempt=INT)
_VERDICT = schemas.struct(
    reason=STRING, anchor_second=LONG, anchor_alt=DOUBLE, anchor_velocity=DOUBLE
)


class SpikeRules(NamedTuple):
    """Maximum plausible rates, and the number of seconds an anchor stays valid."""

    vertical_rate: float = limits.EXTREME_VERTICAL_RATE
    acceleration: float = limits.EXTREME_ACCELERATION
    max_gap: int = limits.MAX_GAP_S


def despike_tracks(reports: DataFrame, rules: SpikeRules = SpikeRules()) -> DataFrame:
    """Return the rejected reports, each with its ``reason`` and the anchor it was compared with."""
    usable = reports.select(*REPORT_ID, *MESSAGE_KEY, "alt", "velocity")
    usable = usable.filter(F.col("alt").isNotNull() & F.col("velocity").isNotNull())
    tracks = as_tracks(
        usable.withColumn("second", F.unix_seconds("ts")), behind=_GUESS_ROWS
    )
    scan = _scan_until_consistent if tracks.cuts else _scan
    rejected = scan(tracks.rows_with_context(), rules).filter(
        F.col("reason").isNotNull() & ~F.col("context")
    )
    anchor_ts = F.timestamp_seconds("anchor_second").alias("anchor_ts")
    return rejected.select(
        *usable.columns, "reason", anchor_ts, "anchor_alt", "anchor_velocity"
    )


def _scan(rows: DataFrame, rules: SpikeRules) -> DataFrame:
    """Return the rejected rows, plus the last context row and last non-context row of each slice of a split track."""
    order = [F.desc("context"), *TRACK_ORDER]
    window_spec = Window.partitionBy(_SCAN_KEY).orderBy(order)

    def abs_diff(name: str) -> Column:
        return F.abs(F.col(name) - F.lag(name).over(window_spec))

    seconds = F.greatest(abs_diff("second"), F.lit(1))
    is_jump = (abs_diff("alt") > rules.vertical_rate * seconds) | (
        abs_diff("velocity") > rules.acceleration * seconds
    )
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_jump = F.max(F.when(F.col("jumps"), F.col("second"))).over(running_window)
    flagged = rows.withColumn("jumps", is_jump).withColumns(
        {
            "certain": F.coalesce(
                F.col("second") - last_jump > rules.max_gap, F.lit(True)
            ),
            "before_jump": F.lead("jumps").over(window_spec),
            "edge": F.col("cut")
            & ~F.col("context").eqNullSafe(F.lead("context").over(window_spec)),
        }
    )
    candidates = flagged.filter(
        ~F.col("certain") | F.col("before_jump") | F.col("edge")
    )
    scan_partition = functools.partial(_scan_for_spikes, rules=rules)
    return candidates.sortWithinPartitions(*_SCAN_KEY, *order).mapInArrow(
        scan_partition, schemas.struct(flagged.schema, _VERDICT)
    )


def _scan_for_spikes(
    batches: Iterator[pa.RecordBatch], rules: SpikeRules
) -> Iterator[pa.RecordBatch]:
    """Scan sorted batches for spikes. Each output row carries the anchor in effect after that row."""
    anchor = np.zeros((3, 1))
    for batch in batches:
        readings = np.hstack(
            [anchor, [batch[name].to_numpy() for name in ("second", "alt", "velocity")]]
        )
        accepted = _find_accepted_readings(
            readings, np.append(True, batch["certain"]), rules
        )
        anchors = readings[
            :, np.maximum.accumulate(np.arange(len(accepted)) * accepted)
        ]
        anchor = anchors[:, -1:]
        output_idx = np.flatnonzero(~accepted | np.append(False, batch["edge"]))
        is_altitude_spike, _ = _exceeds_rate_limits(
            readings[:, output_idx], anchors[:, output_idx], rules
        )
        reasons = pa.array(
            np.where(is_altitude_spike, "altitude", "velocity"),
            pa.string(),
            mask=accepted[output_idx],
        )
        second, alt, velocity = anchors[:, output_idx]
        columns = [
            *batch.take(output_idx - 1).columns,
            reasons,
            second.astype(np.int64),
            alt,
            velocity,
        ]
        yield pa.record_batch(columns, [*batch.schema.names, *_VERDICT.names])


def _exceeds_rate_limits(
    readings: np.ndarray, anchors: np.ndarray, rules: SpikeRules
) -> np.ndarray:
    """Check whether each reading's altitude (row 0) and speed (row 1) changed too fast relative to its anchor."""
    seconds = np.maximum(readings[0] - anchors[0], 1)
    max_change = np.outer([rules.vertical_rate, rules.acceleration], seconds)
    return (np.abs(readings[1:] - anchors[1:]) > max_change) & (
        seconds <= rules.max_gap
    )


def _find_accepted_readings(
    readings: np.ndarray, certain: np.ndarray, rules: SpikeRules
) -> np.ndarray:
    """Return a boolean mask of the accepted readings. The first reading is always accepted.

    A run of rejections starts at a jump between consecutive readings and ends at the first reading consistent with
    the one before the jump. Each run links to the next jump after it, and pointer doubling finds the reachable runs.
    """
    size = len(certain)

    def is_rejected(rows: np.ndarray, anchor_idx: np.ndarray) -> np.ndarray:
        clipped_idx = np.minimum(rows, size - 1)
        return (
            _exceeds_rate_limits(
                readings[:, clipped_idx], readings[:, anchor_idx], rules
            ).any(axis=0)
            & ~certain[clipped_idx]
            & (rows < size)
        )

    jumps = 1 + np.flatnonzero(is_rejected(np.arange(1, size), np.arange(size - 1)))
    ends, open_runs = jumps + 1, np.arange(len(jumps))
    for _ in range(_SHORT_RUN):
        open_runs = open_runs[is_rejected(ends[open_runs], jumps[open_runs] - 1)]
        ends[open_runs] += 1

    def find_successors() -> np.ndarray:
        return np.append(np.searchsorted(jumps, ends, "right"), len(jumps))

    next_open = find_successors()
    next_open[open_runs] = open_runs
    for _ in range(len(jumps).bit_length()):
        next_open = next_open[next_open]
    run = next_open[0]
    while run < len(jumps):
        while (
            rejected_ahead := is_rejected(
                np.arange(ends[run], 2 * ends[run] - jumps[run]), jumps[[run]] - 1
            )
        ).all():
            ends[run] += len(rejected_ahead)
        ends[run] += rejected_ahead.argmin()
        run = next_open[np.searchsorted(jumps, ends[run], "right")]

    reachable = np.arange(len(jumps) + 1) == 0
    successors = find_successors()
    for _ in range(len(jumps).bit_length()):
        reachable[successors[reachable]], successors = True, successors[successors]
    start_counts, end_counts = (
        np.bincount(rows[reachable[:-1]], minlength=size + 1) for rows in (jumps, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] == 0


def _scan_until_consistent(rows: DataFrame, rules: SpikeRules) -> DataFrame:
    """Rescan slices until each has been scanned from its true anchor. Collects two rows per slice to the driver."""
    spark = rows.sparkSession
    scan_results: ScanResults = defaultdict(lambda: defaultdict(dict))
    slice_rows = rows.filter(F.col("cut") & ~F.col("context"))
    attempts, pending = [], rows
    while True:
        scanned = materialize(_scan(pending, rules))
        _record_scan_results(scan_results, scanned, len(attempts))
        attempts.append(scanned.withColumn("attempt", F.lit(len(attempts))))
        selected, retries = _resolve_anchors(
            scan_results, guess=len(attempts) < _GUESSES
        )
        if not retries:
            break
        if len(attempts) == _GUESSES:
            # Materialize a copy sorted by slice so that later attempts can skip the slices they don't need.
            slice_rows = materialize(slice_rows.sortWithinPartitions("slice"))
        pending = _build_rescan_input(slice_rows, retries)

    valid_attempts = F.broadcast(create_small_df(spark, selected, _CHOICE))
    sliced = functools.reduce(DataFrame.unionByName, attempts).join(
        valid_attempts, _CHOICE.names, "left_semi"
    )
    return attempts[0].filter(~F.col("cut")).unionByName(sliced)


def _build_rescan_input(slice_rows: DataFrame, retries: list[tuple]) -> DataFrame:
    """Return the slices to rescan. A scan always accepts its first row, so each anchor is added as a context row."""
    anchors = create_small_df(slice_rows.sparkSession, retries, _RETRY)
    candidates = slice_rows.filter(
        is_one_of("slice", {slice_id for _, slice_id, *_ in retries})
    )
    retry_rows = candidates.join(F.broadcast(anchors), _SCAN_KEY, "left_semi")
    context_rows = anchors.withColumns({"context": F.lit(True), "cut": F.lit(True)})
    return retry_rows.unionByName(context_rows, allowMissingColumns=True)


def _record_scan_results(
    scan_results: ScanResults, scanned: DataFrame, attempt: int
) -> None:
    edges = (
        scanned.filter("edge")
        .select(*_SCAN_KEY, "context", *_VERDICT.names[1:])
        .collect()
    )
    anchors = {tuple(edge[:3]): tuple(edge[3:]) for edge in edges}
    for (icao24, slice_id, is_context), final_anchor in anchors.items():
        if not is_context:
            scan_results[icao24][slice_id][anchors.get((icao24, slice_id, True))] = (
                attempt,
                final_anchor,
            )


def _resolve_anchors(
    scan_results: ScanResults, guess: bool
) -> tuple[list[tuple], list[tuple]]:
    """Propagate anchors through each track's slices. Return the consistent attempts and the rescans still needed."""
    selected, retries = [], []
    for icao24, slices in scan_results.items():
        anchor = None
        for slice_id, scans_by_anchor in sorted(slices.items()):
            if anchor not in scans_by_anchor:
                retries.append((icao24, slice_id, *anchor))
                if not guess:
                    break
                # Scans from different anchors converge quickly, so continue from the latest scan.
                anchor = next(reversed(scans_by_anchor))
            attempt, anchor = scans_by_anchor[anchor]
            selected.append((icao24, slice_id, attempt))
    return selected, retries
