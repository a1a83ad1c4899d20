"""Pixel grids and WebMercatorQuad tiles.

A :class:`Canvas` is any axis-aligned extent split into ``width x height`` pixels,
with row 0 at the top (north).  The world grid of zoom ``z`` and tile size ``T`` is
the canvas over ``[-H, H]^2`` with ``N = T * 2^z`` pixels a side; its pixel
``(gx, gy)`` lies in tile ``(gx div T, gy div T)``.  Binning floors the continuous
coordinate, except that a point on the far (east or south) edge joins the last pixel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackdensity.functions.mercator import HALF_WORLD, MAX_LATITUDE, lat_to_y_value, lon_to_x_value


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Window:
    """An inclusive rectangle of pixel indices that rasterising may write to."""

    gx0: int
    gy0: int
    gx1: int
    gy1: int

    def contains(self, gx: Column, gy: Column) -> Column:
        return gx.between(self.gx0, self.gx1) & gy.between(self.gy0, self.gy1)


@dataclass(frozen=True)
class Canvas:
    xmin: float
    ymin: float
    xmax: float
    ymax: float
    width: int
    height: int

    @staticmethod
    def world(zoom: int, tile_size: int = 1024) -> "Canvas":
        n = tile_size * (1 << zoom)
        return Canvas(-HALF_WORLD, -HALF_WORLD, HALF_WORLD, HALF_WORLD, n, n)

    @property
    def full_window(self) -> Window:
        return Window(0, 0, self.width - 1, self.height - 1)

    def u(self, x: Column | str) -> Column:
        """Continuous column coordinate, in pixels from the west edge."""
        return (_c(x) - F.lit(self.xmin)) / F.lit(self.xmax - self.xmin) * F.lit(float(self.width))

    def v(self, y: Column | str) -> Column:
        """Continuous row coordinate, in pixels from the north edge."""
        return (F.lit(self.ymax) - _c(y)) / F.lit(self.ymax - self.ymin) * F.lit(float(self.height))

    def bin_x(self, x: Column | str) -> Column:
        g = F.floor(self.u(x))
        return F.when(g == self.width, F.lit(self.width - 1).cast("bigint")).otherwise(g)

    def bin_y(self, y: Column | str) -> Column:
        g = F.floor(self.v(y))
        return F.when(g == self.height, F.lit(self.height - 1).cast("bigint")).otherwise(g)


def tile_index_value(t: float, n: int, far_edge: bool) -> int:
    """Tile index of a continuous tile coordinate; a far edge exactly on a tile edge adds no tile."""
    idx = math.ceil(t) - 1 if far_edge and t == math.floor(t) else math.floor(t)
    return min(max(idx, 0), n - 1)


def box_tile_window(west: float, south: float, east: float, north: float, zoom: int) -> tuple[int, int, int, int]:
    """Tiles (tx0, ty0, tx1, ty1) spanned by the projected corners of a lon/lat box.

    The north-west corner's tile starts the range and the south-east corner's ends it;
    an east or south edge exactly on a tile edge adds no tile.
    """
    n = 1 << zoom
    span = 2 * HALF_WORLD

    def tcol(lon: float) -> float:
        return (lon_to_x_value(lon) + HALF_WORLD) / span * n

    def trow(lat: float) -> float:
        return (HALF_WORLD - lat_to_y_value(lat)) / span * n

    tx0 = tile_index_value(tcol(west), n, False)
    ty0 = tile_index_value(trow(north), n, False)
    tx1 = max(tile_index_value(tcol(east), n, True), tx0)
    ty1 = max(tile_index_value(trow(south), n, True), ty0)
    return tx0, ty0, tx1, ty1


def box_pixel_window(west: float, south: float, east: float, north: float, zoom: int, tile_size: int) -> Window:
    tx0, ty0, tx1, ty1 = box_tile_window(west, south, east, north, zoom)
    return Window(tx0 * tile_size, ty0 * tile_size, (tx1 + 1) * tile_size - 1, (ty1 + 1) * tile_size - 1)


# --- tile arithmetic as column expressions -------------------------------------------------

def tile_width(z: Column | str) -> Column:
    """Width of a tile of zoom z in metres: 2H / 2^z."""
    return F.lit(2 * HALF_WORLD) / F.pow(F.lit(2.0), _c(z))


def tile_bounds_columns(z: Column | str, tx: Column | str, ty: Column | str, tile_size: Column | str | int) -> list[Column]:
    """left, bottom, right, top in metres and the pixel size of each tile."""
    w = tile_width(z)
    left = F.lit(-HALF_WORLD) + _c(tx) * w
    top = F.lit(HALF_WORLD) - _c(ty) * w
    size = F.lit(tile_size) if isinstance(tile_size, int) else _c(tile_size)
    return [
        left.alias("left"),
        (top - w).alias("bottom"),
        (left + w).alias("right"),
        top.alias("top"),
        (w / size).alias("pixel_size"),
    ]


def lonlat_tile_col(lon: Column, n: Column, far_edge: bool) -> Column:
    """Tile column of a longitude at zoom with n = 2^z tiles a side, clamped to 0..n-1."""
    t = (lon + F.lit(180.0)) / F.lit(360.0) * n
    idx = F.when(F.lit(far_edge) & (F.floor(t) == t), F.ceil(t) - 1).otherwise(F.floor(t))
    return F.least(F.greatest(idx, F.lit(0)), n.cast("bigint") - 1)


def lonlat_tile_row(lat: Column, n: Column, far_edge: bool) -> Column:
    """Tile row of a latitude (clamped) at zoom with n tiles a side, clamped to 0..n-1."""
    phi = F.radians(F.least(F.greatest(lat, F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE)))
    t = (F.lit(1.0) - F.ln(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / F.lit(2.0) * n
    idx = F.when(F.lit(far_edge) & (F.floor(t) == t), F.ceil(t) - 1).otherwise(F.floor(t))
    return F.least(F.greatest(idx, F.lit(0)), n.cast("bigint") - 1)


def pixel_centre_lonlat(gx: Column | str, gy: Column | str, z: Column | str, tile_size: Column | str) -> list[Column]:
    """Longitude and latitude of a world-grid pixel centre."""
    n = _c(tile_size) * F.pow(F.lit(2.0), _c(z))
    x = F.lit(-HALF_WORLD) + (_c(gx) + F.lit(0.5)) * F.lit(2 * HALF_WORLD) / n
    y = F.lit(HALF_WORLD) - (_c(gy) + F.lit(0.5)) * F.lit(2 * HALF_WORLD) / n
    from trackdensity.functions.mercator import x_to_lon, y_to_lat

    return [x_to_lon(x).alias("lon"), y_to_lat(y).alias("lat")]
