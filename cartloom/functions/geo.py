"""Geospatial functions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_finite_point(lat: Column, lng: Column) -> Column:
    """Return whether both coordinates are finite. NaN fails, as Spark orders it above infinity."""
    return (F.abs(lat) < float("inf")) & (F.abs(lng) < float("inf"))


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance: exactly 0 for equal points, null if a coordinate is null."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlng = sin(radians(lng_b - lng_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng**2
    )
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def to_cartesian_km(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the poles and antimeridian."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return (
        xy_radius * cos(lng_rad),
        xy_radius * sin(lng_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )
