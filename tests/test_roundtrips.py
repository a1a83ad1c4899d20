"""Written files read back: GeoParquet footer and skipping, PNG and GeoTIFF contents, pixel store, GeoPackage."""

import json
import os
import sqlite3
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from trackdensity.plans import jobs, stored, tracks
from trackdensity.session import work_folder


def test_preprocess_keeps_rows_and_projects(spark, sf0001):
    out = jobs.preprocess_tracks(spark, sf0001, work_folder(spark, "test-pre"))
    raw = spark.read.parquet(os.path.join(sf0001, "vessel_tracks.parquet"))
    assert out.count() == raw.count()
    v = tracks.to_mercator(spark, sf0001)
    from trackdensity.operators.geometry import explode_vertices
    from trackdensity.sources.wkb import decode_wkb

    back = explode_vertices(decode_wkb(out, "geometry", keep=["TrackId"]), ["TrackId"])
    assert back.exceptAll(v).count() == 0 and v.exceptAll(back).count() == 0


def read_png(path):
    data = open(path, "rb").read()
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, idat, w, h = 8, b"", 0, 0
    while pos < len(data):
        n = struct.unpack(">I", data[pos:pos + 4])[0]
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + n]
        if kind == b"IHDR":
            w, h = struct.unpack(">II", body[:8])
        if kind == b"IDAT":
            idat += body
        pos += 12 + n
    raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(h, w * 4 + 1)
    assert (raw[:, 0] == 0).all()
    return raw[:, 1:].reshape(h, w, 4)


def test_png_tiles_match_colorize(spark, sf0001):
    folder = work_folder(spark, "test-png")
    tiles = jobs.png_tiles(spark, sf0001, folder).collect()
    colours = stored.colorize(spark, sf0001).join(
        spark.read.parquet(os.path.join(sf0001, "render_runs.parquet")).select("run_id", "tile_size"), "run_id").collect()
    pal = stored.build_palette(spark, sf0001).where("palette = 'deep_sea' AND entry = 0").first()
    bg = (pal.r, pal.g, pal.b)
    by_tile = {}
    for c in colours:
        t = c.tile_size
        by_tile.setdefault((c.run_id, c.gx // t, c.gy // t), []).append(c)
    assert len(tiles) == len(by_tile)
    for t in tiles:
        img = read_png(os.path.join(folder, str(t.run_id), t.path))
        assert img.shape == (t.height, t.width, 4)
        assert int((img[:, :, 3] > 0).sum()) == t.opaque == len(by_tile[(t.run_id, t.tx, t.ty)])
        for c in by_tile[(t.run_id, t.tx, t.ty)][:50]:
            size = t.width
            assert tuple(img[c.gy % size, c.gx % size]) == (c.r, c.g, c.b, c.a)
        empty = img[img[:, :, 3] == 0]
        assert len(empty) == 0 or {tuple(p) for p in empty[:1000]} == {(*bg, 0)}


def read_tiff(path):
    data = open(path, "rb").read()
    assert data[:4] == b"II*\x00"
    ifd = struct.unpack("<I", data[4:8])[0]
    n = struct.unpack("<H", data[ifd:ifd + 2])[0]
    tags = {}
    sizes = {2: 1, 3: 2, 4: 4, 12: 8}
    fmts = {2: "s", 3: "H", 4: "I", 12: "d"}
    for i in range(n):
        tag, typ, count, val = struct.unpack("<HHI4s", data[ifd + 2 + 12 * i: ifd + 14 + 12 * i])
        raw = val if sizes[typ] * count <= 4 else data[struct.unpack("<I", val)[0]:][: sizes[typ] * count]
        tags[tag] = raw[:count] if typ == 2 else struct.unpack("<" + fmts[typ] * count, raw[: sizes[typ] * count])
    w, h, nb, blk = tags[256][0], tags[257][0], tags[277][0], tags[322][0]
    bands = np.zeros((nb, h, w), dtype=np.float32)
    k = 0
    for b in range(nb):
        for ty in range(0, h, blk):
            for tx in range(0, w, blk):
                off, cnt = tags[324][k], tags[325][k]
                block = np.frombuffer(zlib.decompress(data[off:off + cnt]), dtype="<f4").reshape(blk, blk)
                bands[b, ty:ty + blk, tx:tx + blk] = block[: min(blk, h - ty), : min(blk, w - tx)]
                k += 1
    return tags, bands


def test_geotiffs_match_dense_tiles(spark, sf0001):
    folder = work_folder(spark, "test-tiff")
    bands = jobs.export_geotiffs(spark, sf0001, folder).collect()
    dense = {(r.run_id, r.tx, r.ty, r.band): r for r in stored.dense_tiles(spark, sf0001).collect()}
    assert len(bands) == len(dense)
    for b in bands:
        tags, arr = read_tiff(os.path.join(folder, str(b.run_id), b.path))
        d = dense[(b.run_id, b.tx, b.ty, b.band)]
        assert d.category == b.band_name or b.band_name is None
        assert np.array_equal(arr[b.band - 1].ravel().astype(np.int64), np.array(d.values))
        assert abs(tags[33922][3] - b.left) < 1e-6 and abs(tags[33922][4] - b.top) < 1e-6
        assert tags[34735][-1] == 3857
        assert int(arr[b.band - 1].sum()) == b.total


def test_pixel_store_rewrites_only_given_tiles(spark, sf0001):
    from trackdensity.sources.pixelstore import read_pixel_store, write_pixel_store

    folder = work_folder(spark, "test-store")
    px = stored.read_pixels(spark, sf0001).join(
        spark.read.parquet(os.path.join(sf0001, "render_runs.parquet")).select("run_id", "tile_size"), "run_id")
    write_pixel_store(px, folder, block_tiles=4)
    first = [tuple(r) for r in read_pixel_store(spark, folder).select("run_id", "z", "gx", "gy", "VesselGroup", "value").collect()]
    one = px.withColumn("tx", F.floor(F.col("gx") / F.col("tile_size"))).orderBy("run_id", "tx").limit(1).select(
        "run_id", "tx").first()
    redo = px.where((F.col("run_id") == one.run_id) & (F.floor(F.col("gx") / F.col("tile_size")) == one.tx))
    write_pixel_store(redo.withColumn("value", F.col("value") * 2), folder, block_tiles=4)
    second = [tuple(r) for r in read_pixel_store(spark, folder).select("run_id", "z", "gx", "gy", "VesselGroup", "value").collect()]
    assert len(second) == len(first)
    changed = set(second) - set(first)
    assert len(changed) == redo.count() > 0
    assert {k[:5] for k in set(first) - set(second)} == {k[:5] for k in changed}


def test_file_extents_match_recorded_extents(spark, sf0001):
    folder = work_folder(spark, "test-file-extents")
    jobs.preprocess(spark, os.path.join(sf0001, "vessel_tracks.parquet"), folder)
    got = {os.path.basename(r.file): (r.n_rows, r.xmin, r.ymin, r.xmax, r.ymax)
           for r in tracks.file_extents(spark, folder).collect()}
    want = {os.path.basename(r.path): (r.n_rows, r.xmin, r.ymin, r.xmax, r.ymax)
            for r in spark.read.parquet(os.path.join(folder, "_extents")).collect()}
    assert got == want
