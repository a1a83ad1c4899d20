"""Web Mercator (EPSG:3857) projection as Spark column expressions.

EPSG:4269 and EPSG:4326 are treated alike: longitude and latitude in degrees.
Latitude is clamped to the square-world limit; longitude is never wrapped, so a
vertex beyond +-180 degrees projects beyond +-HALF_WORLD metres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0  # WGS84 semi-major axis in metres
HALF_WORLD = math.pi * EARTH_RADIUS  # half the width of the square world, in metres
MAX_LATITUDE = 85.05112878  # latitude where the projected world becomes square


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_latitude(lat: Column | str) -> Column:
    return F.least(F.greatest(_c(lat), F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE))


def lon_to_x(lon: Column | str) -> Column:
    """Metres east of Greenwich: x = R * rad(lon)."""
    return F.lit(EARTH_RADIUS) * F.radians(_c(lon))


def lat_to_y(lat: Column | str) -> Column:
    """Metres north of the equator: y = R * ln(tan(pi/4 + rad(lat)/2)), latitude clamped."""
    phi = F.radians(clamp_latitude(lat))
    return F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + phi / 2))


def x_to_lon(x: Column | str) -> Column:
    return F.degrees(_c(x) / F.lit(EARTH_RADIUS))


def y_to_lat(y: Column | str) -> Column:
    return F.degrees(F.atan(F.sinh(_c(y) / F.lit(EARTH_RADIUS))))


def project_point(v: Column) -> Column:
    """struct(x lon, y lat) -> struct(x, y) in metres."""
    return F.struct(lon_to_x(v["x"]).alias("x"), lat_to_y(v["y"]).alias("y"))


def project_parts(parts: Column | str) -> Column:
    """Project every vertex of an array<array<struct<x,y>>> line geometry."""
    return F.transform(_c(parts), lambda part: F.transform(part, project_point))


# Python twins of the expressions above, for planning-time constants such as box corners.
def lon_to_x_value(lon: float) -> float:
    return EARTH_RADIUS * math.radians(lon)


def lat_to_y_value(lat: float) -> float:
    lat = min(max(lat, -MAX_LATITUDE), MAX_LATITUDE)
    return EARTH_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
