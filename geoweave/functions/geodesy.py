"""Great-circle distances and a 3-D grid for exact radius searches.

Distances are on a sphere of radius 6371.0088 km (the mean Earth radius).

A radius search on a latitude/longitude grid degenerates near the poles, where
cells become slivers. Instead, points are placed on a cube grid over their 3-D
position on the sphere. Two points within great-circle distance ``r`` are within
straight-line distance ``r`` as well, so with cube side ``r`` their cells differ
by at most one step on each axis: the 27 cells around a point hold every
partner. The join on cell keys is an equi-join, and the exact distance is
checked afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Rounding can push ``a`` a hair above 1 for antipodal points.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def with_cube_cell(df: DataFrame, lat, lng, side_km: float, prefix: str = "c") -> DataFrame:
    """Add integer cube-grid coordinates ``{prefix}x, {prefix}y, {prefix}z`` of a point."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lng))
    r = F.lit(EARTH_RADIUS_KM / side_km)
    return df.withColumns(
        {
            f"{prefix}x": F.floor(r * F.cos(phi) * F.cos(lam)),
            f"{prefix}y": F.floor(r * F.cos(phi) * F.sin(lam)),
            f"{prefix}z": F.floor(r * F.sin(phi)),
        }
    )


def explode_cube_neighbors(df: DataFrame, prefix: str = "c", out_prefix: str = "n") -> DataFrame:
    """One row per input row and each of the 27 cube cells around (and including) its own."""
    steps = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (
        df.withColumn("__dx", F.explode(steps))
        .withColumn("__dy", F.explode(steps))
        .withColumn("__dz", F.explode(steps))
        .withColumns(
            {
                f"{out_prefix}x": F.col(f"{prefix}x") + F.col("__dx"),
                f"{out_prefix}y": F.col(f"{prefix}y") + F.col("__dy"),
                f"{out_prefix}z": F.col(f"{prefix}z") + F.col("__dz"),
            }
        )
        .drop("__dx", "__dy", "__dz")
    )


def chord_for_arc_km(arc_km: float) -> float:
    """Straight-line length of a great-circle arc; never more than the arc itself."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
