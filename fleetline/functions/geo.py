"""Great-circle distance and implied speed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = 6371.0) -> Column:
    """Haversine distance in km between two positions given in degrees.

    Each coordinate is converted to radians before the differences are taken.
    The result is null when any input is null.  It is deliberately not clamped:
    a rounding excess above 1 inside ``asin`` yields NaN, which later counts
    as an impossible speed.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(
        F.sin(dlon / 2.0), 2
    )
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def implied_speed_kmph(dist_km: Column, secs: Column) -> Column:
    """Distance over elapsed time in km/h; null unless both exist and secs > 0."""
    return F.when(
        dist_km.isNotNull() & secs.isNotNull() & (secs > 0),
        dist_km / (secs.cast("double") / 3600.0),
    )
