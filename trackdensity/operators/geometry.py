"""Row-level geometry operators over decoded tracks (``parts`` = array<array<struct<x,y>>>).

All of these are Spark expressions: ``posexplode`` for vertices, ``transform`` over
index sequences for segments, and closed-form segment/rectangle tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_TYPES = ("LineString", "MultiLineString")


def is_line(geom_type: str = "geom_type") -> Column:
    return F.col(geom_type).isin(*LINE_TYPES)


def explode_vertices(df: DataFrame, keep: list[str], parts: str = "parts") -> DataFrame:
    """One row per vertex: keep columns, ``part`` and ``seq`` (0-based), ``x``, ``y``.

    Null and empty geometry give no rows.
    """
    p = df.select(*keep, F.posexplode(parts).alias("part", "_pts"))
    v = p.select(*keep, "part", F.posexplode("_pts").alias("seq", "_v"))
    return v.select(*keep, "part", "seq", F.col("_v.x").alias("x"), F.col("_v.y").alias("y"))


def part_segments(pts: Column, fx, fy) -> Column:
    """array<struct<seg, x0, y0, x1, y1>> of consecutive vertex pairs of one part.

    ``fx``/``fy`` map a vertex's x/y column to the value stored for each end (for
    example a pixel index).  Parts of fewer than two vertices give null.
    """
    n = F.size(pts)
    seq = F.sequence(F.lit(0), n - 2)
    body = F.transform(
        seq,
        lambda i: F.struct(
            i.alias("seg"),
            fx(pts[i]["x"]).alias("x0"),
            fy(pts[i]["y"]).alias("y0"),
            fx(pts[i + 1]["x"]).alias("x1"),
            fy(pts[i + 1]["y"]).alias("y1"),
        ),
    )
    return F.when(n >= 2, body)


def explode_segments(df: DataFrame, keep: list[str], fx=None, fy=None, parts: str = "parts",
                     points_as_segments: bool = False) -> DataFrame:
    """One row per segment: keep columns, ``part``, ``seg``, ``x0, y0, x1, y1``.

    With ``points_as_segments`` a one-vertex part becomes one zero-length segment,
    as coverage rendering draws it as a point.
    """
    fx = fx or (lambda c: c)
    fy = fy or (lambda c: c)
    p = df.select(*keep, F.posexplode(parts).alias("part", "_pts"))
    segs = part_segments(F.col("_pts"), fx, fy)
    if points_as_segments:
        pt = F.col("_pts")[0]
        single = F.array(F.struct(F.lit(0).alias("seg"), fx(pt["x"]).alias("x0"), fy(pt["y"]).alias("y0"),
                                  fx(pt["x"]).alias("x1"), fy(pt["y"]).alias("y1")))
        segs = F.when(F.size("_pts") == 1, single).otherwise(segs)
    s = p.select(*keep, "part", F.explode(segs).alias("_s"))
    return s.select(*keep, "part", "_s.seg", "_s.x0", "_s.y0", "_s.x1", "_s.y1")


def segment_meets_box(x0: Column, y0: Column, x1: Column, y1: Column,
                      bx0: Column, by0: Column, bx1: Column, by1: Column) -> Column:
    """True when the closed segment meets the closed rectangle (touching counts).

    Liang-Barsky clipping: the parameter interval [0, 1] is narrowed by each of the
    four slabs; the segment meets the box when the interval stays non-empty.
    """
    dx, dy = x1 - x0, y1 - y0
    # For each slab: entering/leaving parameters, or a containment test when parallel.
    def slab(p0: Column, d: Column, lo: Column, hi: Column) -> tuple[Column, Column, Column]:
        t_a = (lo - p0) / d
        t_b = (hi - p0) / d
        enter = F.when(d == 0, F.lit(float("-inf"))).otherwise(F.least(t_a, t_b))
        leave = F.when(d == 0, F.lit(float("inf"))).otherwise(F.greatest(t_a, t_b))
        ok = F.when(d == 0, (p0 >= lo) & (p0 <= hi)).otherwise(F.lit(True))
        return enter, leave, ok

    ex, lx, okx = slab(x0, dx, bx0, bx1)
    ey, ly, oky = slab(y0, dy, by0, by1)
    t0 = F.greatest(F.lit(0.0), ex, ey)
    t1 = F.least(F.lit(1.0), lx, ly)
    return okx & oky & (t0 <= t1)


def parts_meet_box(parts: Column, bx0: Column, by0: Column, bx1: Column, by1: Column) -> Column:
    """True when any segment, or a one-vertex part's point, meets the closed rectangle."""

    def part_meets(pts: Column) -> Column:
        n = F.size(pts)
        seg_hit = F.exists(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: segment_meets_box(pts[i]["x"], pts[i]["y"], pts[i + 1]["x"], pts[i + 1]["y"], bx0, by0, bx1, by1),
        )
        point_hit = (pts[0]["x"] >= bx0) & (pts[0]["x"] <= bx1) & (pts[0]["y"] >= by0) & (pts[0]["y"] <= by1)
        return F.when(n >= 2, seg_hit).when(n == 1, point_hit).otherwise(F.lit(False))

    return F.coalesce(F.exists(parts, part_meets), F.lit(False))


def extent_columns(parts: str = "parts") -> list[Column]:
    """xmin, ymin, xmax, ymax of all vertices of a decoded geometry (null when none)."""
    flat = F.flatten(F.col(parts))
    xs = F.transform(flat, lambda v: v["x"])
    ys = F.transform(flat, lambda v: v["y"])
    return [F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax")]


def count_dateline_jumps(parts: str = "parts") -> Column:
    """Number of consecutive vertex pairs within a part whose longitudes differ by more than 180."""
    def per_part(pts: Column) -> Column:
        n = F.size(pts)
        jumps = F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                         lambda i: (n >= 2) & (F.abs(pts[i]["x"] - pts[i - 1]["x"]) > 180))
        return F.size(jumps)

    return F.aggregate(F.transform(F.col(parts), per_part), F.lit(0), lambda acc, v: acc + v)
