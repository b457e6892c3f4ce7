"""Great-circle distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName
from gatelag.functions.numbers import nan_to_null

EARTH_RADIUS_KM = 6371.0


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the distance in km between two points given in degrees, or null unless all coordinates are finite."""
    lat1, lon1, lat2, lon2 = (
        F.radians(degrees) for degrees in (lat1, lon1, lat2, lon2)
    )
    haversine = _haversine(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * _haversine(
        lon2 - lon1
    )
    # Clamp to [0, 1] to absorb rounding error. Adding ``haversine * 0`` propagates the null or NaN that ``least`` drops.
    clamped = F.least(F.abs(haversine), F.lit(1.0)) + haversine * 0
    return nan_to_null(F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM))
