"""Spatial joins between line tracks and map tiles, as equi-joins on generated tile keys.

Tracks are never paired with every tile.  Each segment lists the tiles its closed
extent can touch by walking its major axis one tile column at a time and taking the
rows spanned inside that column; the exact closed segment/square test (Liang-Barsky)
then runs on those candidates only, in metres, so touching an edge counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackdensity.functions.mercator import HALF_WORLD
from trackdensity.operators.geometry import explode_segments, is_line, segment_meets_box

EPS = 1e-9  # tile units; widens candidate ranges against rounding, the exact test decides


def track_tiles(tracks: DataFrame, zoom: int, keep: list[str]) -> DataFrame:
    """Distinct (keep..., z, tx, ty) for every tile a line track meets at ``zoom``.

    ``keep`` must identify input rows (include a row id to keep repeated rows apart).
    Segments and one-vertex parts (as points) count; null, empty and non-line shapes meet none.
    """
    n = 1 << zoom
    w = 2 * HALF_WORLD / n
    segs = explode_segments(tracks.where(is_line()), keep, points_as_segments=True)
    tu0 = (F.col("x0") + HALF_WORLD) / (2 * HALF_WORLD) * n
    tu1 = (F.col("x1") + HALF_WORLD) / (2 * HALF_WORLD) * n
    tv0 = (F.lit(HALF_WORLD) - F.col("y0")) / (2 * HALF_WORLD) * n
    tv1 = (F.lit(HALF_WORLD) - F.col("y1")) / (2 * HALF_WORLD) * n
    s = segs.select(*keep, "x0", "y0", "x1", "y1", tu0.alias("u0"), tu1.alias("u1"), tv0.alias("v0"), tv1.alias("v1"))
    umin, umax = F.least("u0", "u1"), F.greatest("u0", "u1")
    c0 = F.greatest(F.ceil(umin - EPS) - 1, F.lit(0))
    c1 = F.least(F.floor(umax + EPS), F.lit(n - 1))
    cols = s.where(c0 <= c1).select("*", F.explode(F.sequence(c0, c1)).alias("tx"))
    # The part of the segment inside column tx, and the rows it spans there.
    du = F.col("u1") - F.col("u0")
    s0 = F.greatest(F.col("tx").cast("double"), umin)
    s1 = F.least((F.col("tx") + 1).cast("double"), umax)
    va = F.when(du == 0, F.least("v0", "v1")).otherwise(F.col("v0") + (s0 - F.col("u0")) / du * (F.col("v1") - F.col("v0")))
    vb = F.when(du == 0, F.greatest("v0", "v1")).otherwise(F.col("v0") + (s1 - F.col("u0")) / du * (F.col("v1") - F.col("v0")))
    r0 = F.greatest(F.ceil(F.least(va, vb) - EPS) - 1, F.lit(0))
    r1 = F.least(F.floor(F.greatest(va, vb) + EPS), F.lit(n - 1))
    cand = cols.select(*keep, "x0", "y0", "x1", "y1", "tx", F.explode(F.when(r0 <= r1, F.sequence(r0, r1))).alias("ty"))
    left = F.lit(-HALF_WORLD) + F.col("tx") * w
    top = F.lit(HALF_WORLD) - F.col("ty") * w
    hit = segment_meets_box(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), left, top - w, left + w, top)
    met = cand.where(hit).select(*keep, F.lit(zoom).alias("z"), F.col("tx").cast("int").alias("tx"),
                                 F.col("ty").cast("int").alias("ty"))
    return met.distinct()
