"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return expr(f"abs({latitude}) <= 90 AND abs({longitude}) <= 180")


def distance_km(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    latitude_term = f"pow(sin(radians(({to_latitude}) - ({latitude})) / 2), 2)"
    longitude_term = f"pow(sin(radians(({to_longitude}) - ({longitude})) / 2), 2)"
    haversine = f"{latitude_term} + cos(radians({latitude})) * cos(radians({to_latitude})) * {longitude_term}"
    return expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1)))")


def cartesian_km(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z`, avoiding grid discontinuities at the poles and antimeridian."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians({latitude}))"
    return {
        "x": expr(f"{axis_distance} * cos(radians({longitude}))"),
        "y": expr(f"{axis_distance} * sin(radians({longitude}))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians({latitude}))"),
    }
