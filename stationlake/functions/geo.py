"""Great-circle geometry as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.schemas import EARTH_RADIUS_KM


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere.

    Straight-line (chord) distance between unit vectors grows with great-circle
    distance, so nearest neighbours by chord are nearest by great circle, and a plain
    3-D grid on (x, y, z) indexes the sphere without special cases at poles or the
    date line.
    """
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
