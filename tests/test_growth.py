"""Work that must stay bounded per task or on the driver when tables grow."""

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest

from test_tracks_bruteforce import frame, random_tracks
from pyspark.sql import functions as F
from trackdensity.functions.grid import Canvas
from trackdensity.operators.painting import line_steps, painter
from trackdensity.operators.rasterize import draw_counts
from trackdensity.plans import stored, traffic
from trackdensity.plans.jobs import DEFAULT_PALETTE, named_palette, render, write_geotiffs
from trackdensity.session import partitions_for, target_partitions, work_folder
from trackdensity.sources.pixelstore import read_pixel_store
from trackdensity.sources.tables import table_path


def test_partitions_follow_the_rows(spark):
    assert partitions_for(spark.range(1000), rows=10) == 100


@pytest.mark.parametrize("job", [stored.hot_pixels])
def test_stored_pixels_are_not_merged_into_few_tasks(spark, sf0001, job):
    assert "REPARTITION_BY_NUM" in job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_lonely_pixels_do_not_pass_through_the_driver(spark, monkeypatch):
    plans, write = [], traffic.write_once

    def watched(df, path):
        plans.append((path, df._jdf.queryExecution().executedPlan().toString()))
        return write(df, path)

    monkeypatch.setattr(traffic, "write_once", watched)
    tracks = frame(spark, random_tracks(3, 9, 0.0, 500.0)).select(F.col("row_id").alias("TrackId"), F.col("row_id").alias("MMSI"), "geom_type", "parts")
    assert traffic.lonely_tracks(tracks, Canvas(0, 0, 600, 600, 600, 600)).count() == 9
    assert [("BroadcastHashJoin" in plan) for path, plan in plans if "lonely-visits" in path] == [False]


def test_cells_may_go_on_over_many_batches():
    """Lines that start in the middle of a few cells, for two groups, one without a name."""
    draw, cell = random.Random(2), 16
    rows = sorted(((draw.randrange(3), draw.randrange(2), draw.choice(["", "a"]), draw.randrange(-7, 8), draw.randrange(-7, 8))
                   for _ in range(200)), key=lambda r: r[:3])
    x, y, group, dx, dy = zip(*rows)
    n = np.maximum(np.abs(dx), np.abs(dy))
    table = pa.table({"cell_x": x, "cell_y": y, "group": [g or None for g in group], "x0": np.array(x) * cell + 8, "y0": np.array(y) * cell + 8,
                      "dx": dx, "dy": dy, "n": n, "lo": 0 * n, "hi": n})
    paint = painter(line_steps, ["x0", "y0", "dx", "dy", "n"], ["group"], cell, np.add)
    found = [sorted((str(r["group"]), r["gx"], r["gy"], r["value"]) for b in paint(iter(table.to_batches(max_chunksize=size))) for r in b.to_pylist())
             for size in (1, 7, 200)]
    assert found[0] == found[1] == found[2]
    assert len({r[:3] for r in found[0]}) == len(found[0]) and sum(r[3] for r in found[0]) == int((n + 1).sum())


def test_pieces_are_drawn_in_small_parts(spark):
    """So are four million pieces of lines, which a task must sort before it draws them."""
    piece = {"cell_x": F.col("id") % 1000, "cell_y": F.lit(0), "x0": F.col("id") % 1000 * 128, "y0": F.lit(0), "dx": F.lit(0), "dy": F.lit(0),
             "n": F.lit(0), "lo": F.lit(0), "hi": F.lit(0)}
    pieces = spark.range(1 << 22).select(*(c.cast("long").alias(name) for name, c in piece.items()))
    assert f"{max(16, target_partitions(spark))}), REPARTITION_BY_NUM" in draw_counts(pieces, [])._jdf.queryExecution().executedPlan().toString()


def test_drawn_square_is_stored_as_one_block(spark, sf0001):
    folder = work_folder(spark, "test-blocks")
    out = render(spark, table_path(sf0001, "mercator_tracks"), folder, zoom=5, tile_size=256, square_tiles=16)
    blocks = {r.block for r in read_pixel_store(spark, os.path.join(folder, "pixels")).select("block").distinct().collect()}
    assert out.count() > 0 and blocks <= {f"square_{i}_{j}" for i in range(2) for j in range(2)}


def test_geotiff_pixels_travel_packed(spark):
    """Made-up pixels of one tile reach the task that writes it as one row per band, not one per pixel."""
    pixels = spark.range(0, 1000, 1, 1).selectExpr(
        "0L AS run_id", "3 AS z", "id % 50 AS gx", "id div 50 AS gy", "IF(id % 2 = 0, 'Cargo', NULL) AS VesselGroup", "id AS value", "64 AS tile_size")
    tiffs = write_geotiffs(pixels, work_folder(spark, "test-packed"))
    assert {(r.band, r.band_name, r.total) for r in tiffs.collect()} == {(1, "Cargo", 249500.0), (2, None, 250000.0)}
    plan = tiffs._jdf.queryExecution().executedPlan().toString()
    assert plan.index("FlatMapGroupsInArrow") < plan.index("Exchange") < plan.index("MapInArrow")
