"""Validation and distance calculation for coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

from tunelake.functions.numbers import column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column | str, lon: Column | str) -> Column:
    """Return false if either coordinate is out of range or NaN; otherwise null if either is null, else true."""
    return column(lat).between(-90, 90) & column(lon).between(-180, 180)


def distance_km(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Compute the great-circle distance using the haversine formula. Identical points return exactly 0."""
    sin_half_dlat = sin(radians(column(lat_b) - column(lat_a)) / 2)
    sin_half_dlon = sin(radians(column(lon_b) - column(lon_a)) / 2)
    half_chord = sqrt(
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    # For antipodal points, floating-point error can push the half chord slightly above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), pi() / 2)
