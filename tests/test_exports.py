"""What changed between two exports, vessels per pixel, lonely tracks, harbours and mixed folders, against plain Python on the same rows."""

import json
import math
import os
import random
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from brute import H, bin_value, count_visits, parse

from trackdensity.functions.grid import Canvas
from trackdensity.plans import traffic
from trackdensity.plans.tracks import mercator_tracks, raw_tracks
from trackdensity.sources.tracks import read_geoparquet

LINES = "array<array<struct<x: double, y: double>>>"


def level(pixels, up):
    out = Counter()
    for (gx, gy), n in pixels.items():
        out[gx >> up, gy >> up] += n
    return out


def lines_of(frame):
    """(TrackId, MMSI, parts) of each track once, decoded lines only."""
    rows = {r["TrackId"]: r for r in frame.select("TrackId", "MMSI", "geom_type", "parts").collect()}
    return [(i, r["MMSI"], [[tuple(v) for v in part] for part in r["parts"]]) for i, r in rows.items()
            if r["geom_type"] in ("LineString", "MultiLineString")]


def plain_lonely(tracks, n):
    """Track -> (vessel, pixels, lonely pixels, longest stretch), visit by visit."""
    walks, vessels = {}, defaultdict(set)
    for track, vessel, parts in tracks:
        walks[track] = vessel, []
        for part in parts:
            walk = []
            ends = [(bin_value(x, -H, 2 * H, n, False), bin_value(y, -H, 2 * H, n, True)) for x, y in part]
            for k, ((x0, y0), (x1, y1)) in enumerate(zip(ends, ends[1:])):
                steps = max(abs(x1 - x0), abs(y1 - y0))
                walk += [tuple(a + ((b > a) - (b < a)) * ((2 * i * abs(b - a) + steps) // max(2 * steps, 1)) for a, b in ((x0, x1), (y0, y1)))
                         for i in range(k > 0, steps + 1)]
            walks[track][1].append([p if 0 <= min(p) and max(p) < n else None for p in walk])
        for walk in walks[track][1]:
            for p in walk:
                vessels[p].add(vessel)
    out = {}
    for track, (vessel, parts) in walks.items():
        met = {p for walk in parts for p in walk if p}
        longest = run = 0
        for walk in parts:
            run = 0
            for p in walk:
                run = run + 1 if p and len(vessels[p]) == 1 else 0
                longest = max(longest, run)
        if met:
            out[track] = vessel, len(met), sum(len(vessels[p]) == 1 for p in met), longest
    return out


def test_lonely_tracks(spark, sf0001):
    tracks = mercator_tracks(spark, sf0001, ["TrackId", "MMSI"]).dropDuplicates(["TrackId"]).select("TrackId", "MMSI", "geom_type", "parts")
    far = 1.2 * H  # leaves the grid and comes back; a still vessel; two parts
    odd = spark.createDataFrame([
        (-1, 5, "LineString", [[(0.0, -9e6), (far, -9e6), (far, -8e6), (0.0, -8e6), (0.0, -9e6)]]),
        (-2, 6, "LineString", [[(1.0, -9e6), (1.0, -9e6), (1.0, -9e6)]]),
        (-3, 5, "MultiLineString", [[(-5e6, -9e6), (-4e6, -9e6)], [(-4e6, -9e6), (-3e6, -9e6)], [(0.0, 0.0)]]),
        (-4, 7, "LineString", [[(far, 0.0), (far, 1.0)]])], f"TrackId long, MMSI long, geom_type string, parts {LINES}")
    both = tracks.unionByName(odd)
    got = {r.TrackId: (r.MMSI, r.pixels, r.lonely, r.stretch) for r in traffic.lonely_tracks(both, Canvas.world(4, 64)).collect()}
    assert got == plain_lonely(lines_of(both), 64 << 4) and -4 not in got and got[-1][2] == got[-1][1] - 1


def test_files_of_a_folder_must_share_a_crs(spark, sf0001, tmp_path):
    table = pq.read_table(os.path.join(sf0001, "mercator_tracks.parquet"))
    for name, epsg, other in (("same", 3857, 3857), ("mixed", 3857, 4326)):
        (tmp_path / name).mkdir()
        for k, code in enumerate((epsg, other)):
            geo = {"primary_column": "geometry", "columns": {"geometry": {"encoding": "WKB", "crs": {"id": {"authority": "EPSG", "code": code}}}}}
            pq.write_table(table.replace_schema_metadata({"geo": json.dumps(geo)}), tmp_path / name / f"part {k}.parquet")
    tracks, crs = read_geoparquet(spark, str(tmp_path / "same"))
    assert crs == 3857 and tracks.count() == 2 * table.num_rows
    with pytest.raises(ValueError, match="CRS"):
        read_geoparquet(spark, str(tmp_path / "mixed"))


def test_harbours_join_over_corners_and_not_over_the_edge():
    assert traffic.join_cells({0, 9, 18, 7, 8, 63}, 8) == {0: 0, 8: 0, 9: 0, 18: 0, 7: 7, 63: 63}
    assert traffic.join_cells(set(), 8) == {}


def test_median_duration(spark):
    draw = random.Random(3)
    groups = {1: [5], 2: [7, 2_000_000], 3: [1, 1, 9], 4: [draw.randrange(1, 3_000_000) for _ in range(501)],
              5: [draw.randrange(4) + 1_999_998 for _ in range(500)], -1: [10**11, 3, 10**12, 4]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k long, micros long")
    assert {r.k: r.median for r in traffic.median_duration(rows, ["k"]).collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_harbour_flows(spark, sf001):
    got = sorted(((r.origin, r.destination, r.tracks, r.vessels, r.median_hours) for r in traffic.harbour_flows(spark, sf001).collect()), key=str)
    rows = {r["TrackId"]: r for r in spark.read.parquet(os.path.join(sf001, "vessel_tracks.parquet")).collect()}
    ends = []
    for r in rows.values():
        kind, parts = parse(bytes(r["Shape"])) if r["Shape"] else (None, None)
        points = [p for part in parts or [] for p in part]
        if kind in (2, 5) and points:
            cells = []
            for lon, lat in (points[0], points[-1]):
                inside = -180 <= lon < 180 and abs(lat) <= 85
                cells.append((math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) * 2048), math.floor((lon + 180) / 360 * 4096))
                             if inside else None)
            start, end = r["TrackStartTime"], r["TrackEndTime"]
            ends.append((*cells, r["MMSI"], (end - start).total_seconds() / 3600 if start and end and end > start else None))
    seen = Counter(c for e in ends for c in e[:2] if c)
    harbour = {c: c for c, n in seen.items() if n >= 5 and n * 5000 >= 2 * len(ends)}
    for _ in harbour:  # the smallest cell spreads to all that touch
        harbour = {(y, x): min(harbour.get((y + i, x + j), (9999, 0)) for i in (-1, 0, 1) for j in (-1, 0, 1)) for y, x in harbour}
    flows = defaultdict(list)
    for a, b, vessel, hours in ends:
        flows[tuple(harbour[c][0] * 4096 + harbour[c][1] if c in harbour else None for c in (a, b))].append((vessel, hours))
    want = sorted(((*pair, len(v), len({m for m, _ in v}), statistics.median(h) if (h := [x for _, x in v if x]) else None)
                   for pair, v in flows.items()), key=str)
    assert len(want) > 3 and [w[:4] for w in want] == [g[:4] for g in got]
    assert [w[4] for w in want] == [g[4] if g[4] is None else pytest.approx(g[4]) for g in got]
