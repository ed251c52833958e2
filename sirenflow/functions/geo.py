"""Great-circle distance and unit-sphere coordinates as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used by the call-matching distance.
EARTH_RADIUS_KM = 6372.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``km = 2 R asin(sqrt(a))`` with
    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``. ``a`` is capped
    at 1 so rounding near antipodes cannot give NaN; the cap keeps NULLs
    (``least`` would not). NULL in, NULL out.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for (lat, lon) in degrees.

    The haversine ``a`` equals a quarter of the squared chord between these
    vectors for any angles, even out-of-range latitudes, so distances in this
    space order points exactly as the great-circle formula does.
    """
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def km_to_chord(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance in km."""
    import math

    angle = min(km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def is_finite(c) -> Column:
    """True when a double column is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
