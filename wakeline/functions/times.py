"""Time arithmetic on epoch seconds. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 86400


def message_time(time_position: Column, snapshot_time: Column) -> Column:
    """Return the position time, falling back to the server's snapshot time when it is missing (null or 0)."""
    return F.when(time_position != 0, time_position).otherwise(snapshot_time)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def period_index(epoch: Column, length_s: int) -> Column:
    """Return the index of the epoch-aligned, left-closed period containing ``epoch``."""
    return F.floor(epoch / length_s)


def period_start(epoch: Column, length_s: int) -> Column:
    """Return the start timestamp of the epoch-aligned period containing ``epoch``."""
    return F.timestamp_seconds(period_index(epoch, length_s) * length_s)


def utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(epoch, DAY_S).cast("int"))


def partition_keys(epoch: Column) -> dict[str, Column]:
    """Return the zero-padded ``y``, ``m``, ``d`` and ``h`` values of the hourly partition for ``epoch``."""
    date = utc_date(epoch)
    date_parts = {
        "m": F.month(date),
        "d": F.dayofmonth(date),
        "h": F.pmod(period_index(epoch, HOUR_S), 24),
    }
    padded = {
        key: F.lpad(value.cast("string"), 2, "0") for key, value in date_parts.items()
    }
    return {"y": F.year(date).cast("string"), **padded}


def format_hour(pattern: str, epoch: Column) -> Column:
    """Fill the four ``%s`` placeholders in ``pattern`` with the year, month, day and hour of ``epoch``."""
    return F.format_string(pattern, *partition_keys(epoch).values())
