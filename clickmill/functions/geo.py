"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, since JSON cannot represent them."""
    return F.when(F.abs(value) < math.inf, value)


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Check whether both coordinates are non-null, in range and not the (0, 0) placeholder."""
    in_range = longitude.between(-180, 180) & latitude.between(-90, 90)
    return (in_range & ((longitude != 0) | (latitude != 0))).eqNullSafe(True)


def to_cartesian(longitude: Column, latitude: Column) -> list[Column]:
    """Convert coordinates to Earth-centred Cartesian columns ``x``, ``y`` and ``z``, in metres.

    Euclidean distance between these points is monotonic in great-circle distance, and neither
    the poles nor the antimeridian need special handling.
    """
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    return [
        (F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_METRES).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_METRES).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_METRES).alias("z"),
    ]


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to the equivalent chord length, in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
