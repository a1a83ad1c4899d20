"""Traffic figures and track cleaning, against plain Python on the same rows."""

import math
import os

from pyspark.sql import functions as F

from trackdensity.functions.grid import Canvas
from trackdensity.plans import tracks, traffic
from trackdensity.session import work_folder

POINTS = "array<struct<x double, y double>>"


def test_cut_at_antimeridian(spark):
    rows = [([(170.0, 0.0), (-170.0, 10.0), (-160.0, 0.0), (175.0, 5.0)],), ([(0.0, 0.0), (100.0, 0.0)],)]
    got = [[[tuple(v) for v in part] for part in r[0]] for r in spark.createDataFrame(rows, f"p {POINTS}").select(
        traffic.cut_at_antimeridian(F.col("p"))).collect()]
    assert got == [[[(170.0, 0.0), (180.0, 5.0)], [(-180.0, 5.0), (-170.0, 10.0), (-160.0, 0.0), (-180.0, 4.0)],
                    [(180.0, 4.0), (175.0, 5.0)]], [[(0.0, 0.0), (100.0, 0.0)]]]


def test_clean_tracks(spark, sf0001):
    folder = work_folder(spark, "test-clean")
    clean = traffic.clean_tracks(spark, sf0001, folder).collect()
    quarantined = spark.read.parquet(os.path.join(folder, "quarantine")).collect()
    known = {r.TrackId for r in spark.read.parquet(os.path.join(sf0001, "vessel_tracks.parquet")).select("TrackId").collect()}
    ids = [r.TrackId for r in clean] + [r.TrackId for r in quarantined]
    assert len(ids) == len(known) and set(ids) == known and all(r.reason for r in quarantined)
    assert all(r.geometry and r.xmax - r.xmin <= 2 * math.pi * 6378137.001 and r.vertices >= 2 * r.parts for r in clean)


def test_vessel_group_spelling(spark):
    rows = spark.createDataFrame([("tug  TOW ",), ("Cargo",), ("Ferry ",), (None,)], "g string")
    assert [r[0] for r in rows.select(traffic._tidy_group(F.col("g"))).collect()] == ["Tug Tow", "Cargo", "Ferry ", None]


def test_hours_per_pixel(spark):
    """Hours add up, split in proportion to the length in each pixel, and stay at a still vessel's place."""
    canvas = Canvas.world(0, 4)
    half, side = math.pi * 6378137.0, math.pi * 6378137.0 / 2
    rows = [(4.0, [[(-half, half - 1), (half, half - 1)]]), (2.0, [[(1.0, -1.0), (1.0, -1.0)]]), (3.0, [[(1.0, -1.0)]]),
            (8.0, [[(-half + 1, -half + 1), (-half + 1, -half + 1 + side)], []]), (5.0, [[(3 * half, 0.0), (5 * half, 1.0)]])]
    got = {(r.gx, r.gy): r.hours for r in traffic.hours_per_pixel(
        spark.createDataFrame(rows, f"hours double, parts array<{POINTS}>"), canvas).collect()}
    assert {k: round(v, 3) for k, v in got.items() if v > 1e-3} == {
        (0, 0): 1.0, (1, 0): 1.0, (2, 0): 1.0, (3, 0): 1.0, (2, 2): 5.0, (0, 3): 8.0}


def test_hours_are_shuffled_as_pieces(spark):
    """A line over thousands of pixels travels as one row per map cell, and its hours are split evenly."""
    canvas = Canvas.world(2, 1024)
    half = math.pi * 6378137.0
    rows = spark.createDataFrame([(4096.0, [[(-half, 1.0), (half, 1.0)]])], f"hours double, parts array<{POINTS}>")
    drawn = traffic.hours_per_pixel(rows, canvas)
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan
    stored = spark.read.parquet(*drawn.inputFiles())
    assert stored.count() == 4
    got = drawn.collect()
    assert len(got) == 4096 and {r.gy for r in got} == {2047} and all(abs(r.hours - 1) < 1e-6 for r in got)


def test_region_traffic_matches_single_boxes(spark, sf0001):
    got = traffic.region_traffic(spark, sf0001).groupBy("box_id").agg(F.sum("tracks").alias("n")).collect()
    per_box = {r.box_id: r.n for r in got}
    for box in (103, 104):
        assert per_box.get(box, 0) == tracks.filter_bbox(spark, sf0001, box).select("TrackId").distinct().count()
