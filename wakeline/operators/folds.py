"""Running aggregates over a group's ordered rows, computed per slice and merged across slices."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Row number within a slice, provided to every fold by ``Slices.accumulate``.
ROW_COLUMN = "_row"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Fold:
    """A running aggregate of ``value``, which is passed to ``in_slice`` and ``summary`` as a column name.

    ``in_slice`` computes the running value within one slice and ``summary`` aggregates a whole slice.
    ``merge`` combines two non-null summaries, the farther one first, into the value carried into a slice.
    ``complete`` computes the result from the in-slice value and that carry, which may be null.
    A ``backward`` fold takes its carry from the following slices instead of the preceding ones.
    """

    value: Column
    in_slice: Callable[[str, WindowSpec], Column]
    summary: Callable[[str], Column]
    merge: Callable[[Any, Any], Any]
    complete: Callable[[Column, Column], Column]
    backward: bool = False


def running_sum(value: Column) -> Fold:
    """Sum the non-null values of ``value`` up to and including the current row."""
    return Fold(
        value,
        in_slice=lambda name, window: F.sum(name).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=F.sum,
        merge=operator.add,
        complete=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_count(condition: Column) -> Fold:
    """Cumulatively count the rows matching ``condition``. Counting run starts gives 1-based run IDs."""
    return running_sum(F.when(condition, 1).otherwise(0))


def rows_since(condition: Column) -> Fold:
    """Count the rows since ``condition`` last matched (0 on a match). A group's first row must match."""

    def last_match_row(name: str) -> Column:
        return F.max(F.when(F.col(name), F.col(ROW_COLUMN)))

    def summary(name: str) -> Column:
        n_trailing_rows = F.coalesce(
            F.max(ROW_COLUMN) - last_match_row(name) + 1, F.count("*")
        )
        return F.struct(
            last_match_row(name).isNotNull().alias("hit"), n_trailing_rows.alias("rows")
        )

    def in_slice(name: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(*_CUMULATIVE_FRAME)
        since_match = F.col(ROW_COLUMN) - last_match_row(name).over(frame)
        since_start = F.count(name).over(frame) - 1
        return F.struct(since_match.alias("since_hit"), since_start.alias("since_cut"))

    return Fold(
        F.coalesce(condition, F.lit(False)),
        in_slice,
        summary,
        merge=lambda acc, partial: (
            partial if partial["hit"] else acc | {"rows": acc["rows"] + partial["rows"]}
        ),
        complete=lambda local, carry: F.coalesce(
            local["since_hit"], carry["rows"] + local["since_cut"]
        ),
    )


def max_before(value: Column) -> Fold:
    """Find the maximum ``value`` in the preceding rows."""
    return Fold(
        value,
        in_slice=lambda name, window: F.max(name).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.max,
        merge=max,
        complete=F.greatest,
    )


def last_before(value: Column) -> Fold:
    """Find the last non-null ``value`` in the preceding rows."""
    return Fold(
        value,
        in_slice=lambda name, window: F.last(name, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda name: F.max_by(name, _row_if_not_null(name)),
        merge=lambda _, partial: partial,
        complete=F.coalesce,
    )


def first_after(value: Column) -> Fold:
    """Find the first non-null ``value`` in the following rows."""
    return Fold(
        value,
        in_slice=next_present,
        summary=lambda name: F.min_by(name, _row_if_not_null(name)),
        merge=lambda _, partial: partial,
        complete=F.coalesce,
        backward=True,
    )


def next_present(name: str, window: WindowSpec) -> Column:
    """Return the next non-null value in a window. An unbounded following frame would take quadratic time."""
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _row_if_not_null(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.col(ROW_COLUMN))
