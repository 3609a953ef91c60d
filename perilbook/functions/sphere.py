"""Coordinates and distances on a spherical Earth.

Neighbour searches use 3D Cartesian coordinates, so the antimeridian and the poles need no special
handling and a great-circle distance threshold becomes a chord length threshold.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_lat_lon(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to ``x``, ``y`` and ``z`` on the unit sphere."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a vector to latitude and longitude. The vector need not be normalized."""
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_chord(point_a: Column, point_b: Column) -> Column:
    """Return the squared Euclidean distance between two structs with ``x``, ``y`` and ``z`` fields."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in km between two unit vector structs."""
    half_chord = sqrt(squared_chord(point_a, point_b)) / 2
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * EARTH_RADIUS_KM)
