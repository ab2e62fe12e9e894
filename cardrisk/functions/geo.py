"""Great-circle distance between two points given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance feature.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres, unrounded.

    ``a`` is capped at 1: rounding error can push it just above 1 for nearly antipodal
    points, which would make ``sqrt(1 - a)`` NaN. ``when`` keeps NULL inputs NULL, where
    ``least`` would turn them into 1.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    half_lat = F.sin(dlat / 2)
    half_lon = F.sin(dlon / 2)
    a = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def merchant_distance(lat: Column, lon: Column, merch_lat: Column, merch_lon: Column) -> Column:
    """Home-to-merchant distance feature: haversine kilometres rounded to 2 places."""
    return F.round(haversine_km(lat, lon, merch_lat, merch_lon), 2)
