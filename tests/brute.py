"""Straightforward single-machine versions of the drawing rules, written independently for tests."""

from __future__ import annotations

import math
import struct
from collections import Counter

R = 6378137.0
H = math.pi * R


def parse(buf: bytes):
    """(type code % 1000, parts as lists of (x, y)) for Point / LineString / MultiLineString WKB."""

    def header(pos):
        e = "<" if buf[pos] == 1 else ">"
        code = struct.unpack(e + "I", buf[pos + 1:pos + 5])[0]
        dims = 2 + (code // 1000 in (1, 3)) + (code // 1000 in (2, 3))
        return e, code % 1000, dims, pos + 5

    def points(e, dims, pos, n):
        out = []
        for _ in range(n):
            vals = struct.unpack(e + "d" * dims, buf[pos:pos + 8 * dims])
            out.append((vals[0], vals[1]))
            pos += 8 * dims
        return out, pos

    e, kind, dims, pos = header(0)
    if kind == 1:
        pts, _ = points(e, dims, pos, 1)
        return 1, [] if math.isnan(pts[0][0]) else [pts]
    if kind == 2:
        n = struct.unpack(e + "I", buf[pos:pos + 4])[0]
        pts, _ = points(e, dims, pos + 4, n)
        return 2, [pts] if n else []
    if kind == 5:
        m = struct.unpack(e + "I", buf[pos:pos + 4])[0]
        pos += 4
        parts = []
        for _ in range(m):
            e2, _, d2, pos = header(pos)
            n = struct.unpack(e2 + "I", buf[pos:pos + 4])[0]
            pts, pos = points(e2, d2, pos + 4, n)
            parts.append(pts)
        return 5, parts
    return kind, None


def bin_value(v: float, lo: float, span: float, n: int, flip: bool) -> int:
    t = ((lo + span - v) if flip else (v - lo)) / span * n
    g = math.floor(t)
    return n - 1 if g == n else g


def count_visits(tracks, xmin, ymin, span, n) -> Counter:
    """tracks: list of part lists in canvas units; a square canvas of n x n pixels."""
    c = Counter()
    for parts in tracks:
        for part in parts:
            if len(part) < 2:
                continue
            for k in range(len(part) - 1):
                (xa, ya), (xb, yb) = part[k], part[k + 1]
                x0, y0 = bin_value(xa, xmin, span, n, False), bin_value(ya, ymin, span, n, True)
                x1, y1 = bin_value(xb, xmin, span, n, False), bin_value(yb, ymin, span, n, True)
                dx, dy = x1 - x0, y1 - y0
                steps = max(abs(dx), abs(dy))
                sx = (dx > 0) - (dx < 0)
                sy = (dy > 0) - (dy < 0)
                for i in range(0 if k == 0 else 1, steps + 1):
                    gx = x0 + sx * ((2 * i * abs(dx) + steps) // max(2 * steps, 1))
                    gy = y0 + sy * ((2 * i * abs(dy) + steps) // max(2 * steps, 1))
                    if 0 <= gx < n and 0 <= gy < n:
                        c[(gx, gy)] += 1
    return c


def point_segment_distance(px, py, ax, ay, bx, by) -> float:
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def coverage(tracks, n, width=1.0, per_row_sum=False) -> dict:
    """tracks in continuous pixel units (u right, v down); brute force over every pixel."""
    r = (max(width, 1.0) + 1) / 2
    scale = min(width, 1.0)
    out: dict = {}
    for parts in tracks:
        segs = []
        for part in parts:
            if len(part) == 1:
                segs.append((part[0], part[0]))
            segs.extend(zip(part[:-1], part[1:]))
        row: dict = {}
        for gx in range(n):
            for gy in range(n):
                best = 0.0
                for (ax, ay), (bx, by) in segs:
                    d = point_segment_distance(gx + 0.5, gy + 0.5, ax, ay, bx, by)
                    best = max(best, scale * max(0.0, min(1.0, r - d)))
                if best > 0:
                    row[(gx, gy)] = best
        for k, v in row.items():
            out[k] = out.get(k, 0.0) + v if per_row_sum else max(out.get(k, 0.0), v)
    return out


def segments_intersect(p1, p2, p3, p4) -> bool:
    def orient(a, b, c):
        v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return (v > 0) - (v < 0)

    def on_seg(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])

    o1, o2, o3, o4 = orient(p1, p2, p3), orient(p1, p2, p4), orient(p3, p4, p1), orient(p3, p4, p2)
    if o1 != o2 and o3 != o4:
        return True
    return any(o == 0 and on_seg(a, b, c) for o, a, b, c in
               ((o1, p1, p2, p3), (o2, p1, p2, p4), (o3, p3, p4, p1), (o4, p3, p4, p2)))


def segment_meets_rect(a, b, x0, y0, x1, y1) -> bool:
    def inside(p):
        return x0 <= p[0] <= x1 and y0 <= p[1] <= y1

    if inside(a) or inside(b):
        return True
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    return any(segments_intersect(a, b, corners[i], corners[(i + 1) % 4]) for i in range(4))
