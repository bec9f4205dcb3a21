"""Helpers for cleaning scalar values and building large literals without one expression per element."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wakeline.limits import Range

UNKNOWN_CALLSIGN = "Unknown"

_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def normalize_callsign(callsign: Column) -> Column:
    """Trim Unicode whitespace. Null or empty input becomes ``Unknown``; whitespace-only input becomes ``''``."""
    return F.when(
        callsign != "", F.regexp_replace(callsign, _TRIM_PATTERN, "")
    ).otherwise(UNKNOWN_CALLSIGN)


def clamp(value: Column, bounds: Range) -> Column:
    """Clamp a value to ``bounds``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < bounds.low, bounds.low)
        .when(value > bounds.high, bounds.high)
        .otherwise(value)
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def is_one_of(col_name: str, integers: Collection[int]) -> Column:
    """Build an ``isin`` predicate for thousands of integers using one JVM call instead of one per value."""
    return (
        F.expr(f"`{col_name}` IN ({', '.join(f'{number:d}' for number in integers)})")
        if integers
        else F.lit(False)
    )


def encode_constant(value: Column) -> Column:
    """Serialize a struct to JSON that round-trips losslessly through ``constant``."""
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS)


def constant(json_text: str, data_type: DataType | str) -> Column:
    """Build an array or struct literal from JSON. The optimizer constant-folds it, so it is parsed only once."""
    return F.from_json(F.lit(json_text), data_type, _LOSSLESS_JSON_OPTIONS)
