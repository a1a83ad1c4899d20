"""Track operators against brute-force versions: random lines on small canvases, and the real tables."""

import math
import os
import random
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

import brute
from trackdensity.functions.grid import Canvas
from trackdensity.operators.rasterize import rasterize_counts, rasterize_coverage, rasterize_density
from trackdensity.plans import tracks as TR
from trackdensity.sources.wkb import GEOMETRY_TYPE

SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("geom_type", T.StringType()),
                       T.StructField("parts", GEOMETRY_TYPE)])


def random_tracks(seed: int, n_rows: int, lo: float, hi: float, grid: float = 0.0):
    """Random polylines (some multi-part, some one-vertex parts, repeats); ``grid`` snaps vertices."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n_rows):
        parts = []
        for _ in range(rnd.choice([1, 1, 2])):
            k = rnd.choice([1, 2, 2, 3, 5])
            pts = []
            for _ in range(k):
                x, y = rnd.uniform(lo, hi), rnd.uniform(lo, hi)
                if grid:
                    x, y = round(x / grid) * grid, round(y / grid) * grid
                pts.append((x, y))
            parts.append(pts)
        rows.append(parts)
    rows.append(rows[0])  # a repeated row
    return rows


def frame(spark, rows):
    data = [(i, "MultiLineString", [[{"x": float(x), "y": float(y)} for x, y in p] for p in parts])
            for i, parts in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counts_match_brute_force(spark, seed):
    n = 24
    rows = random_tracks(seed, 30, -6.0, 30.0, grid=0.5)  # off-canvas ends and exact pixel edges
    got = {(r.gx, r.gy): r.value for r in rasterize_counts(frame(spark, rows), Canvas(0, 0, 24, 24, n, n)).collect()}
    want = brute.count_visits(rows, 0.0, 0.0, 24.0, n)
    assert got == dict(want)


@pytest.mark.parametrize("seed", [4, 5])
def test_coverage_and_density_match_brute_force(spark, seed):
    n = 12
    rows = random_tracks(seed, 8, -2.0, 14.0)
    cv = Canvas(0, 0, 12, 12, n, n)
    df = frame(spark, rows)
    # Continuous pixel coordinates with rows counted from the top, as the canvas draws.
    flipped = [[[(x, 12.0 - y) for x, y in p] for p in parts] for parts in rows]
    got = {(r.gx, r.gy): r.value for r in rasterize_coverage(df, cv, 1.0).collect()}
    want = brute.coverage(flipped, n, 1.0)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    w = 1 / math.sqrt(2)
    got = {(r.gx, r.gy): r.value for r in rasterize_density(df, cv, w).collect()}
    want = brute.coverage(flipped, n, w, per_row_sum=True)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_lone_segment_draws_n_plus_one(spark):
    rows = [[[(0.5, 0.5), (9.5, 3.5)]]]
    got = rasterize_counts(frame(spark, rows), Canvas(0, 0, 10, 10, 10, 10)).collect()
    assert sum(r.value for r in got) == 10


def _mercator_rows(data_dir):
    t = pq.read_table(os.path.join(data_dir, "mercator_tracks.parquet")).to_pylist()
    return [(r["TrackId"], r["MMSI"], r["VesselGroup"], r["geometry"]) for r in t]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


def test_rasterize_counts_on_table(spark, small):
    z, tsize = 7, 1024
    n = tsize << z
    tracks = []
    for _, _, _, g in _mercator_rows(small):
        if g is None:
            continue
        kind, parts = brute.parse(g)
        if kind in (2, 5):
            tracks.append(parts)
    want = brute.count_visits(tracks, -brute.H, -brute.H, 2 * brute.H, n)
    got = {(r.gx, r.gy): r.value for r in TR.rasterize_counts(spark, small).collect()}
    assert got == dict(want)
    by_cat = TR.rasterize_by_category(spark, small).groupBy("gx", "gy").sum("value").collect()
    assert {(r.gx, r.gy): r["sum(value)"] for r in by_cat} == dict(want)


def test_track_workload_adds_up(spark, small):
    w = TR.track_workload(spark, small).agg({"visits": "sum"}).first()[0]
    c = TR.rasterize_counts(spark, small).agg({"value": "sum"}).first()[0]
    assert w == c


def test_tile_track_join_matches_brute_force(spark, small):
    z = 7
    w = 2 * brute.H / (1 << z)
    want = Counter()
    for tid, _, _, g in _mercator_rows(small):
        if g is None:
            continue
        kind, parts = brute.parse(g)
        if kind not in (2, 5):
            continue
        met = set()
        for part in parts:
            segs = [(part[0], part[0])] if len(part) == 1 else list(zip(part[:-1], part[1:]))
            for a, b in segs:
                tx0 = max(0, int((min(a[0], b[0]) + brute.H) // w) - 1)
                tx1 = min(127, int((max(a[0], b[0]) + brute.H) // w) + 1)
                ty0 = max(0, int((brute.H - max(a[1], b[1])) // w) - 1)
                ty1 = min(127, int((brute.H - min(a[1], b[1])) // w) + 1)
                for tx in range(tx0, tx1 + 1):
                    for ty in range(ty0, ty1 + 1):
                        left, top = -brute.H + tx * w, brute.H - ty * w
                        if brute.segment_meets_rect(a, b, left, top - w, left + w, top):
                            met.add((tx, ty))
        for t in met:
            want[(tid, z, *t)] += 1
    got = Counter((r.TrackId, r.z, r.tx, r.ty) for r in TR.tile_track_join(spark, small).collect())
    assert got == want


def test_decode_wkb_fields(spark, tmp_path):
    # Made-up WKB values for the test: both byte orders, Z/M, multi-part, a point, empty, garbage.
    def ls(pts, e="<", code=2, dims=2):
        body = struct.pack(e + "I", len(pts)) + b"".join(struct.pack(e + "d" * dims, *p) for p in pts)
        return bytes([1 if e == "<" else 0]) + struct.pack(e + "I", code) + body

    rows = [
        (1, ls([(1.0, 2.0), (3.0, 4.0)])),
        (2, ls([(1.0, 2.0, 9.0), (3.0, -4.0, 9.0)], ">", 1002, 3)),
        (3, ls([(0.0, 0.0, 1.0, 2.0), (5.0, 6.0, 1.0, 2.0)], "<", 3002, 4)),
        (4, b"\x01" + struct.pack("<II", 5, 2) + ls([(0.0, 0.0), (1.0, 1.0)]) + ls([(7.0, 8.0)])),
        (5, b"\x01" + struct.pack("<Idd", 1, 10.0, 20.0)),
        (6, ls([])),
        (7, b"\x01\x02\x00"),
        (8, None),
    ]
    import pyarrow as pa

    t = pa.table({"TrackId": pa.array([r[0] for r in rows], pa.int64()),
                  "Shape": pa.array([r[1] for r in rows], pa.binary())})
    pq.write_table(t, tmp_path / "t.parquet")
    from trackdensity.sources.wkb import decode_wkb

    d = {r.TrackId: r for r in decode_wkb(spark.read.parquet(str(tmp_path / "t.parquet")), "Shape").collect()}
    assert (d[1].geom_type, d[1].n_parts, d[1].n_vertices, d[1].xmax) == ("LineString", 1, 2, 3.0)
    assert (d[2].has_z, d[2].has_m, d[2].ymin) == (True, False, -4.0)
    assert (d[3].has_z, d[3].has_m, d[3].xmax) == (True, True, 5.0)
    assert (d[4].geom_type, d[4].n_parts, d[4].n_vertices) == ("MultiLineString", 2, 3)
    assert (d[5].geom_type, d[5].n_parts, d[5].n_vertices, d[5].xmin) == ("Point", 1, 1, 10.0)
    assert (d[6].n_parts, d[6].n_vertices, d[6].xmin) == (0, 0, None)
    assert (d[7].wkb_ok, d[7].geom_type) == (False, None)
    assert (d[8].wkb_ok, d[8].geom_type, d[8].n_parts) == (None, None, None)


def test_to_mercator_vertices(spark, small):
    raw = pq.read_table(os.path.join(small, "vessel_tracks.parquet")).to_pylist()
    want = Counter()
    for r in raw:
        if r["Shape"] is None:
            continue
        kind, parts = brute.parse(r["Shape"])
        for p, part in enumerate(parts or []):
            for s, (lon, lat) in enumerate(part):
                lat = max(-85.05112878, min(85.05112878, lat))
                y = brute.R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
                want[(r["TrackId"], p, s, round(brute.R * math.radians(lon), 3), round(y, 3))] += 1
    got = Counter((r.TrackId, r.part, r.seq, round(r.x, 3), round(r.y, 3)) for r in TR.to_mercator(spark, small).collect())
    assert got == want


def test_filter_bbox_and_dateline(spark, small):
    x0, y0, x1, y1 = TR.projected_box(*TR.named_box(spark, small, 104))
    want = Counter()
    for tid, mmsi, vg, g in _mercator_rows(small):
        if g is None:
            continue
        kind, parts = brute.parse(g)
        if kind not in (2, 5):
            continue
        hit = any(brute.segment_meets_rect(a, b, x0, y0, x1, y1)
                  for part in parts for a, b in ([(part[0], part[0])] if len(part) == 1 else zip(part[:-1], part[1:])))
        if hit:
            want[tid] += 1
    assert Counter(r.TrackId for r in TR.filter_bbox(spark, small).collect()) == want
    for r in TR.dateline_crossings(spark, small).collect():
        assert r.crossings >= 1 and r.max_lon - r.min_lon > 180


def test_validate_and_dedupe(spark, small):
    v = TR.validate_tracks(spark, small).collect()
    raw = pq.read_table(os.path.join(small, "vessel_tracks.parquet"))
    assert len(v) == raw.num_rows
    assert all((r.reason is None) == r.ok for r in v)
    d = TR.dedupe_tracks(spark, small).collect()
    assert sum(r.copies for r in d) == raw.num_rows
    assert len(d) == len(set(raw.column("TrackId").to_pylist()))


def _decoded_mercator(data_dir):
    out = []
    for tid, mmsi, vg, g in _mercator_rows(data_dir):
        kind, parts = (None, None) if g is None else brute.parse(g)
        out.append((tid, mmsi, vg, kind, parts))
    return out


def test_to_pixel_and_to_lonlat(spark, small):
    n = 1024 << 7
    want_px, want_ll = Counter(), Counter()
    for tid, _, _, kind, parts in _decoded_mercator(small):
        for p, part in enumerate(parts or []):
            for s, (x, y) in enumerate(part):
                gx = brute.bin_value(x, -brute.H, 2 * brute.H, n, False)
                gy = brute.bin_value(y, -brute.H, 2 * brute.H, n, True)
                if 0 <= gx < n and 0 <= gy < n:
                    want_px[(tid, p, s, gx, gy, gx // 1024, gy // 1024)] += 1
                lat = math.degrees(math.atan(math.sinh(y / brute.R)))
                want_ll[(tid, p, s, round(math.degrees(x / brute.R), 9), round(lat, 9))] += 1
    got = Counter((r.TrackId, r.part, r.seq, r.gx, r.gy, r.tx, r.ty) for r in TR.to_pixel(spark, small).collect())
    assert got == want_px
    got = Counter((r.TrackId, r.part, r.seq, round(r.lon, 9), round(r.lat, 9)) for r in TR.to_lonlat(spark, small).collect())
    assert got == want_ll


def test_extents_partitions_and_overlaps(spark, small):
    rows = _decoded_mercator(small)
    ext = {}
    for _, _, vg, kind, parts in rows:
        e = ext.setdefault(vg, [0, None])
        e[0] += 1
        pts = [p for part in (parts or []) for p in part]
        if pts:
            xs, ys = [p[0] for p in pts], [p[1] for p in pts]
            b = (min(xs), min(ys), max(xs), max(ys))
            e[1] = b if e[1] is None else (min(e[1][0], b[0]), min(e[1][1], b[1]), max(e[1][2], b[2]), max(e[1][3], b[3]))
    got = {r.VesselGroup: (r.n_rows, None if r.xmin is None else (r.xmin, r.ymin, r.xmax, r.ymax))
           for r in TR.partition_extents(spark, small).collect()}
    assert got == {k: (v[0], v[1]) for k, v in ext.items()}
    keys = sorted(k for k in ext if k is not None)[:3]
    want = Counter((tid, vg) for tid, _, vg, _, _ in rows if vg in keys)
    assert Counter((r.TrackId, r.VesselGroup) for r in TR.take_partitions(spark, small).collect()) == want
    boxes = pq.read_table(os.path.join(small, "map_boxes.parquet")).to_pylist()
    want = set()
    for b in boxes:
        if None in (b["west"], b["south"], b["east"], b["north"]) or any(
                isinstance(b[k], float) and math.isnan(b[k]) for k in ("west", "south", "east", "north")):
            continue
        spans = [(b["west"], 180.0), (-180.0, b["east"])] if b["west"] > b["east"] else [(b["west"], b["east"])]
        for w, e in spans:
            bx0, bx1 = brute.R * math.radians(w), brute.R * math.radians(e)
            la = [max(-85.05112878, min(85.05112878, v)) for v in (b["south"], b["north"])]
            by0, by1 = (brute.R * math.log(math.tan(math.pi / 4 + math.radians(v) / 2)) for v in la)
            for vg, (_, box) in ext.items():
                if box and box[0] <= bx1 and box[2] >= bx0 and box[1] <= by1 and box[3] >= by0:
                    want.add((b["box_id"], vg))
    assert {(r.box_id, r.VesselGroup) for r in TR.overlapping_partitions(spark, small).collect()} == want


def test_columns_and_sources(spark, small):
    raw = pq.read_table(os.path.join(small, "vessel_tracks.parquet"))
    merc = pq.read_table(os.path.join(small, "mercator_tracks.parquet"))
    nc = TR.normalize_columns_job(spark, small)
    assert nc.columns == ["source", "TrackId", "MMSI", "VesselGroup", "TrackStartTime", "TrackEndTime", "geometry"]
    got = Counter((r.source, r.TrackId, r.geometry) for r in nc.collect())
    want = Counter([("vessel_tracks", r["TrackId"], r["Shape"]) for r in raw.to_pylist()]
                   + [("mercator_tracks", r["TrackId"], r["geometry"]) for r in merc.to_pylist()])
    assert got == want
    wc = TR.with_category(spark, small).collect()
    assert Counter((r.setting, r.TrackId, r.category) for r in wc) == Counter(
        [("VesselGroup", r["TrackId"], r["VesselGroup"]) for r in merc.to_pylist()]
        + [("ShipClass", r["TrackId"], None) for r in merc.to_pylist()])
    rt = TR.read_tracks_job(spark, small).collect()
    assert Counter(r.crs for r in rt) == Counter({4269: raw.num_rows, 3857: merc.num_rows})
    gp = TR.read_geoparquet_job(spark, small).collect()
    want = Counter()
    for tid, _, _, kind, parts in _decoded_mercator(small):
        want[(tid, None if parts is None else len(parts), None if parts is None else sum(len(p) for p in parts))] += 1
    assert Counter((r.TrackId, r.n_parts, r.n_vertices) for r in gp) == want
    assert {r.crs for r in gp} == {3857}
