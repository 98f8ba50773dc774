"""Geometry on a spherical Earth. Coordinates are in degrees and distances in kilometres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, as_column, is_finite

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Compute the great-circle distance between two points.

    Returns null if any coordinate is null, otherwise NaN if any is not finite. The haversine
    formula gives exactly 0 for identical points and stays accurate at distances of a few metres,
    where the law of cosines is numerically unstable or returns NaN.
    """
    lat1, lng1, lat2, lng2 = map(as_column, (lat1, lng1, lat2, lng2))
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = _haversine(lat2 - lat1) + cos_lat_product * _haversine(lng2 - lng1)
    coordinate_sum = lat1 + lng1 + lat2 + lng2
    return F.when(
        is_finite(coordinate_sum), chord_to_km(2 * F.sqrt(F.abs(haversine)))
    ).when(coordinate_sum.isNotNull(), float("nan"))


def to_unit_vector(
    lat: ColumnOrName, lng: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert a point to x, y, z on the unit sphere, avoiding pole and date line edge cases."""
    lat, lng = F.radians(lat), F.radians(lng)
    return F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def _haversine(degrees: Column) -> Column:
    return F.sin(F.radians(degrees) / 2) ** 2
