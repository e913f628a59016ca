"""Coordinates, distances and elevations of airports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
FEET_TO_METRES = Decimal("0.3048")


def coordinate_part(coordinates: Column, index: int) -> Column:
    """Text of one comma-separated part of ``"<longitude>, <latitude>"``; NULL when missing.

    Index 0 is the longitude, index 1 the latitude (the text after the first
    comma, up to any further comma).
    """
    return F.get(F.split(coordinates, ","), index)


def longitude_text(coordinates: Column) -> Column:
    return coordinate_part(coordinates, 0)


def latitude_text(coordinates: Column) -> Column:
    return coordinate_part(coordinates, 1)


def parse_float(text: Column) -> Column:
    """Text as a float, ignoring surrounding spaces; non-numeric text gives NULL."""
    return F.trim(text).try_cast("float")


def parse_double(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def degrees(text: Column, most: int, positive: str, negative: str) -> Column:
    """``12.34N`` as 12.34 and ``12.34S`` as -12.34 (or E and W); NULL for other text and beyond ``most`` degrees."""
    value = F.when(text.rlike(f"^[0-9]+([.][0-9]+)?[{positive}{negative}]$"), F.regexp_replace(text, ".$", "").try_cast("double"))
    return F.when(value <= most, F.when(text.endswith(negative), -value).otherwise(value))


def feet_to_metres(feet: Column) -> Column:
    """Ceiling of feet x 0.3048 computed exactly in decimal (-100 gives -30, 13 gives 4)."""
    return F.ceil(feet.cast("decimal(12,0)") * F.lit(FEET_TO_METRES)).cast("int")


def unit_vector(lat_deg: Column, lon_deg: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length between two of them grows with arc length."""
    lat, lon = F.radians(lat_deg), F.radians(lon_deg)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
