"""The cleaning rules that preprocessing applies to stored reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import limits
from wakeline.functions.values import clamp
from wakeline.limits import Range


def is_plausible_velocity(bounds: Range = limits.VELOCITY) -> Column:
    """Check whether velocity is within bounds. A missing value yields null, which filters treat as false."""
    return F.col("velocity").between(*bounds)


def is_plausible_altitude(bounds: Range = limits.CLEAN_ALTITUDE) -> Column:
    """Check whether altitude is within bounds. A missing value yields null, which filters treat as false."""
    return F.col("alt").between(*bounds)


def clean_reports(
    reports: DataFrame,
    velocity_bounds: Range = limits.VELOCITY,
    altitude_bounds: Range = limits.CLEAN_ALTITUDE,
    vertical_rate_bounds: Range = limits.CLEAN_VERTICAL_RATE,
) -> DataFrame:
    """Drop reports with implausible speed or altitude. Extreme vertical rates signal anomalies, so they are only clamped."""
    valid_reports = reports.filter(
        is_plausible_velocity(velocity_bounds) & is_plausible_altitude(altitude_bounds)
    )
    return valid_reports.withColumn(
        "vertical_rate", clamp(F.col("vertical_rate"), vertical_rate_bounds)
    )
