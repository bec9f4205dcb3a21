"""Deltas and rates of change between two reports from the same aircraft."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.times import seconds_between

# Maps a column name to its value in the previous report.
PreviousValueGetter = Callable[[str], Column]


def angle_delta(current: Column, previous: Column) -> Column:
    """Return the shortest signed angle between two headings, in [-180, 180), or 0 if either is null."""
    return F.coalesce(F.pmod(current - previous + 180.0, 360.0) - 180.0, F.lit(0.0))


def safe_rate(change: Column, seconds: Column) -> Column:
    """Return the change per second, or 0 if either input is null or ``seconds`` is not positive."""
    return F.coalesce(F.when(seconds > 0, change / seconds), F.lit(0.0))


def motion_rates(previous: PreviousValueGetter, is_valid: Column) -> dict[str, Column]:
    """Compute acceleration, turn rate and vertical rate since the previous report. All are 0 unless ``is_valid``."""
    seconds = F.when(is_valid, seconds_between(previous("ts"), "ts"))
    return {
        "acceleration": safe_rate(F.col("velocity") - previous("velocity"), seconds),
        "turn_rate": safe_rate(
            angle_delta(F.col("true_track"), previous("true_track")), seconds
        ),
        "vertical_rate": safe_rate(F.col("alt") - previous("alt"), seconds),
    }


def step_deltas(previous: PreviousValueGetter) -> dict[str, Column]:
    """Compute speed, altitude and heading deltas without dividing by elapsed time. Null deltas default to 0."""
    return {
        "delta_velocity": F.coalesce(
            F.col("velocity") - previous("velocity"), F.lit(0.0)
        ),
        "delta_alt": F.coalesce(F.col("alt") - previous("alt"), F.lit(0.0)),
        "delta_heading": angle_delta(F.col("true_track"), previous("true_track")),
    }


def extreme_vertical_rate(threshold: float = limits.EXTREME_VERTICAL_RATE) -> Column:
    """Return whether the absolute vertical rate exceeds ``threshold``."""
    return F.abs("vertical_rate") > threshold


def extreme_acceleration(threshold: float = limits.EXTREME_ACCELERATION) -> Column:
    """Return whether the absolute acceleration exceeds ``threshold``."""
    return F.abs("acceleration") > threshold


def is_extreme() -> Column:
    """Return whether a report has an extreme vertical rate or acceleration."""
    return extreme_vertical_rate() | extreme_acceleration()
