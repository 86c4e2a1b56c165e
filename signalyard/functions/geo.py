"""Web Mercator map tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the Web Mercator projection, in degrees.
MAX_LATITUDE = 85.0511


def tile_id(longitude: Column, latitude: Column, zoom: int) -> Column:
    """``zoom/x/y`` of the tile holding the point; null for a missing
    coordinate or a latitude beyond the projection's limit."""
    n = float(2 ** zoom)
    lat = F.radians(latitude)
    x = F.floor((longitude + F.lit(180.0)) / F.lit(360.0) * F.lit(n))
    y = F.floor((F.lit(1.0) - F.asinh(F.tan(lat)) / F.lit(math.pi)) / F.lit(2.0) * F.lit(n))
    ok = longitude.isNotNull() & latitude.isNotNull() & (F.abs(latitude) <= F.lit(MAX_LATITUDE))
    return F.when(ok, F.concat_ws("/", F.lit(str(zoom)), x.cast("long").cast("string"),
                                  y.cast("long").cast("string")))
