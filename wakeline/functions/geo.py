"""Geometry on a spherical Earth. Angles are in degrees, lengths in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether latitude and longitude are in range. Receivers sometimes send invalid values."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula, which is accurate over short distances."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    # Floating-point error can push the haversine slightly above 1 for antipodal points.
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def to_ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a position to Cartesian (ECEF) coordinates, which are continuous at the date line and the poles."""
    phi, lam = F.radians(lat), F.radians(lon)
    xy_radius = EARTH_RADIUS_M * F.cos(phi)
    return xy_radius * F.cos(lam), xy_radius * F.sin(lam), EARTH_RADIUS_M * F.sin(phi)
