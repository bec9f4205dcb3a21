"""Window functions over skewed, ordered groups that may be too large for one task.

``Window.partitionBy("icao24")`` sends a whole track to one task, and one test beacon can account for
a third of the lake. ``Slices`` splits such groups into consecutive slices and windows over those:

* rows near a slice boundary are replicated to the adjacent slice as *context* rows, which keeps
  ``lag``, ``lead`` and bounded frames exact;
* running aggregates are combined with a *carry*, computed from one partial aggregate per slice.

A chain of operations needs one shuffle and one sort of the table; each ``accumulate`` adds a narrow
pass over the split groups only. If no group is large, the plan is that of plain window functions.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.operators.cuts import (
    SliceBoundaries,
    find_slice_boundaries,
    group_hash,
    empty_boundaries,
    task_count,
)
from wakeline.operators.folds import ROW_COLUMN, Fold
from wakeline.sources.tables import create_small_df

_SLICE_COLUMN = "_slice"
# -1 for preceding context rows, 0 for the slice's own rows, 1 for following context rows.
_SIDE_COLUMN = "_side"


@dataclass(frozen=True)
class Slices:
    """A DataFrame partitioned for ordered per-group operations. Call ``rows()`` to get the result of a chain."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries
    behind: int = 0
    ahead: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        behind: int = 0,
        ahead: int = 0,
        bucket: str | None = None,
        n_rows: int | None = None,
    ) -> Slices:
        """Partition ``df`` so that every row can access ``behind`` preceding and ``ahead`` following rows.

        ``order_by`` must be unique within a group. The key columns of ``df`` are scanned twice to find
        the slice boundaries, so materialize an input that is expensive to compute. ``bucket`` may name
        an integer column derived from the keys; a write partitioned by it then needs no shuffle or sort.
        Passing an approximate ``n_rows`` skips the first of the two scans.
        """
        row_count = df.count() if n_rows is None else n_rows
        boundaries = find_slice_boundaries(df, keys, order_by, row_count, behind, ahead)
        slices = cls(
            df,
            (bucket, *keys) if bucket else tuple(keys),
            tuple(order_by),
            boundaries,
            behind,
            ahead,
        )
        n_partitions = task_count(df.sparkSession, row_count)
        if not slices._sliced:
            return (
                replace(slices, frame=df.repartitionById(n_partitions, bucket))
                if bucket
                else slices
            )

        # Offset slice IDs by the group's partition ID to spread slices evenly across partitions.
        base_partition = (
            F.col(bucket)
            if bucket
            else F.pmod(group_hash(keys), n_partitions).cast("int")
        )
        sliced_df = (
            boundaries.place(df, "_home", "_visited")
            .withColumn(_SLICE_COLUMN, F.explode_outer("_visited"))
            .withColumns(
                {
                    _SLICE_COLUMN: base_partition + F.col(_SLICE_COLUMN),
                    _SIDE_COLUMN: F.col("_home") - F.col(_SLICE_COLUMN),
                }
            )
            .drop("_home", "_visited")
        )
        return replace(
            slices, frame=sliced_df.repartitionById(n_partitions, _SLICE_COLUMN)
        )

    @classmethod
    def whole(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        behind: int = 0,
        ahead: int = 0,
    ) -> Slices:
        """Like ``of``, but skip sampling and splitting. Use when group sizes are known to be bounded."""
        return cls(
            df,
            tuple(keys),
            tuple(order_by),
            empty_boundaries(df, keys, order_by),
            behind,
            ahead,
        )

    def rows(self) -> DataFrame:
        """Return each input row exactly once, with the columns added so far."""
        return (
            self.frame.filter(F.col(_SIDE_COLUMN) == 0).drop(
                _SLICE_COLUMN, _SIDE_COLUMN
            )
            if self._sliced
            else self.frame
        )

    def rows_with_context(self) -> DataFrame:
        """Return all rows for custom scans, with a ``slice`` ID and ``context`` and ``cut`` (split group) flags."""
        if not self._sliced:
            return self.frame.withColumns(
                {"slice": F.lit(0), "context": F.lit(False), "cut": F.lit(False)}
            )
        labels = {
            "slice": F.col(_SLICE_COLUMN),
            "context": F.col(_SIDE_COLUMN) != 0,
            "cut": self.cuts.in_cut_group(),
        }
        return self.frame.withColumns(labels).drop(_SLICE_COLUMN, _SIDE_COLUMN)

    def with_columns(self, columns: Mapping[str, Column]) -> Slices:
        """Add or replace columns."""
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def drop(self, *names: str) -> Slices:
        """Drop columns."""
        return replace(self, frame=self.frame.drop(*names))

    def lag(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value of ``column`` at ``offset`` rows before the current row in its group."""
        self._require_context(behind=offset)
        return F.lag(column, offset).over(self._window)

    def lead(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value of ``column`` at ``offset`` rows after the current row in its group."""
        self._require_context(ahead=offset)
        return F.lead(column, offset).over(self._window)

    def neighbours(self, behind: int = 0, ahead: int = 0) -> WindowSpec:
        """Return a window frame from ``behind`` preceding to ``ahead`` following rows in the group."""
        self._require_context(behind, ahead)
        return self._window.rowsBetween(-behind, ahead)

    def accumulate(self, folds: Mapping[str, Fold]) -> Slices:
        """Add one running aggregate per fold. Preceding context rows contribute through the slice's carry."""
        is_included = F.col(_SIDE_COLUMN) >= 0 if self.cuts else F.lit(True)
        values = {name: F.when(is_included, fold.value) for name, fold in folds.items()}
        staged = self.with_columns(
            {**values, ROW_COLUMN: F.row_number().over(self._window)}
        )
        result = staged.with_columns(
            {name: fold.in_slice(name, self._window) for name, fold in folds.items()}
        )

        partial_aggs = [fold.summary(name).alias(name) for name, fold in folds.items()]
        if self.cuts:
            split_df = staged.frame.filter(
                self.cuts.in_cut_group() & (F.col(_SIDE_COLUMN) == 0)
            )
            carries = _compute_carries(
                split_df.groupBy(*self.keys, _SLICE_COLUMN).agg(*partial_aggs),
                self.keys,
                folds,
            )
            join_condition = [
                F.col(name).eqNullSafe(F.col("_carry")[name])
                for name in (*self.keys, _SLICE_COLUMN)
            ]
            result = replace(
                result,
                frame=result.frame.join(F.broadcast(carries), join_condition, "left"),
            )
            carry = F.col("_carry")
        else:
            carry = F.lit(None).cast(staged.frame.agg(*partial_aggs).schema)
        final_columns = {
            name: fold.complete(F.col(name), carry[name])
            for name, fold in folds.items()
        }
        return result.with_columns(final_columns).drop(ROW_COLUMN, "_carry")

    @property
    def _sliced(self) -> bool:
        return bool(self.cuts) or not self.keys

    @cached_property
    def _window(self) -> WindowSpec:
        partition_keys = (*self.keys, _SLICE_COLUMN) if self._sliced else self.keys
        return Window.partitionBy(*partition_keys).orderBy(*self.order)

    def _require_context(self, behind: int = 0, ahead: int = 0) -> None:
        if behind > self.behind or ahead > self.ahead:
            raise ValueError(
                f"This needs {behind} rows behind and {ahead} ahead; "
                f"the slices were made with {self.behind} and {self.ahead}."
            )


def _compute_carries(
    summaries: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    """Collect the partial aggregates (at most ``2 * cuts.MAX_SLICES``) and compute a ``_carry`` struct per slice."""
    carry_type = summaries.schema.toNullable()
    rows = (
        summaries.select(F.struct("*").cast(carry_type)).toArrow().column(0).to_pylist()
    )
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[_SLICE_COLUMN]):
        groups[tuple(row[key] for key in keys)].append(row)
    for slices, (name, fold) in itertools.product(groups.values(), folds.items()):
        carry = None
        for row in reversed(slices) if fold.backward else slices:
            summary, row[name] = row[name], carry
            if summary is not None:
                carry = summary if carry is None else fold.merge(carry, summary)
    return create_small_df(
        summaries.sparkSession,
        ([row] for row in rows),
        schemas.struct(_carry=carry_type),
    )
