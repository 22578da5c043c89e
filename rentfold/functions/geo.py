"""Coordinate and distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Return whether a row's latitude and longitude are in range. NaN is invalid."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = (
        _half_angle_sine(lat_b - lat_a) ** 2
        + cos_lat_product * _half_angle_sine(lng_b - lng_a) ** 2
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def _half_angle_sine(degrees: Column) -> Column:
    return sin(radians(degrees) / 2)


def position() -> dict[str, Column]:
    """Return a row's Earth-centred Cartesian coordinates (x, y, z) in metres.

    A 3D grid over these coordinates needs no special cases at the poles or the antimeridian.
    """
    lat = radians("latitude")
    lng = radians("longitude")
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lng),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lng),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def chord_length_m(distance: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance / EARTH_RADIUS_M, math.pi) / 2)
