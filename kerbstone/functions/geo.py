"""Cartesian coordinate and distance conversions on a spherical Earth.

Chord distance increases monotonically with great-circle distance, and 3D Cartesian coordinates have
no discontinuity at the antimeridian or the poles, so one uniform grid can index the whole globe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin

EARTH_RADIUS_METRES = 6_371_000.0


def to_cartesian(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude in degrees to Earth-centred (x, y, z) in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_METRES
    return (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_METRES,
    )


def arc_to_chord(arc_metres: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    half_angle = min(arc_metres / (2 * EARTH_RADIUS_METRES), math.pi / 2)
    return 2 * EARTH_RADIUS_METRES * math.sin(half_angle)


def chord_to_arc(chord_metres: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, in metres."""
    return asin(chord_metres / (2 * EARTH_RADIUS_METRES)) * (2 * EARTH_RADIUS_METRES)
