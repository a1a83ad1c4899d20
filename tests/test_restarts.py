"""Writers that are repeated or stopped, and preprocessing of every kind of source."""

import os

import pytest
from pyspark.sql import functions as F

from trackdensity.functions.grid import Canvas
from trackdensity.operators import rasterize as rz
from trackdensity.plans import jobs, tracks
from trackdensity.session import work_folder
from trackdensity.sources.tables import table_path


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def placed(spark, n=4000):
    """Made-up rows, a tenth of them at one place."""
    at = F.when(F.col("id") % 10 == 0, F.lit(0.0)).otherwise(F.col("id") * 1000.0)
    return spark.range(n).select("id", F.lit(b"").alias("geometry"), *(at.alias(c) for c in ("xmin", "ymin", "xmax", "ymax")))


def test_stopped_render_keeps_finished_squares(spark, sf0001, monkeypatch):
    source, options = table_path(sf0001, "mercator_tracks"), {"zoom": 6, "tile_size": 256, "square_tiles": 8}
    fresh = jobs.render(spark, source, work_folder(spark, "test-fresh"), **options)
    folder, write, calls = work_folder(spark, "test-stopped"), jobs.write_pixel_store, []

    def stops(pixels, *args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        write(pixels, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_pixel_store", stops)
    with pytest.raises(RuntimeError):
        jobs.render(spark, source, folder, **options)
    done = spark.read.parquet(os.path.join(folder, "done")).select("square_x", "square_y").distinct().count()
    assert done == 2
    assert same(jobs.render(spark, source, folder, **options), fresh)
    assert len(calls) == 3 + len(jobs._drawing_squares(jobs.SHIPPED_BOX, 6, 8)) - 2


def test_density_render_equals_rasterised_density(spark, sf0001):
    box, width = (-75.0, 38.0, -70.0, 42.0), 0.5
    out = jobs.render(spark, table_path(sf0001, "mercator_tracks"), work_folder(spark, "test-density"), zoom=6, bbox=box,
                      tile_size=256, line_width=width, category=None, density=True)
    rows = tracks.with_row_id(tracks.mercator_tracks(spark, sf0001, []))
    inside = jobs._drawing_squares(box, 6, 256)[(0, 0)][0]
    want = rz.rasterize_density(rows, Canvas.world(6, 256), width).where(
        F.floor(F.col("gx") / 256).between(inside[0], inside[2]) & F.floor(F.col("gy") / 256).between(inside[1], inside[3]))
    pairs = out.join(want.withColumnRenamed("value", "want"), ["gx", "gy"], "full")
    assert out.count() > 0 and pairs.where("value IS NULL OR want IS NULL OR abs(value - want) > 1e-9").count() == 0


def test_visits_of_chosen_tiles_only(spark, sf0001):
    """Drawing some tiles gives their visits and generates no steps outside them."""
    rows, canvas = tracks.mercator_tracks(spark, sf0001, []), Canvas.world(7, 256)
    every = rz.line_visits(rows, canvas)
    tile = [F.floor(F.col(c) / 256).cast("int") for c in ("gx", "gy")]
    tiles = every.select(tile[0].alias("tx"), tile[1].alias("ty")).distinct().where("(tx + ty) % 2 = 0").cache()
    some = every.withColumns({"tx": tile[0], "ty": tile[1]}).join(tiles, ["tx", "ty"], "left_semi").select("gx", "gy")
    assert some.count() > 0 and same(rz.line_visits(rows, canvas, tiles=tiles, tile_size=256), some)


def test_preprocess_any_source(spark, sf0001):
    """An export with an unknown attribute, its GeoParquet, and that preprocessed again give one table."""
    raw, first, second = (work_folder(spark, f"test-{name}") for name in ("raw", "first", "second"))
    spark.read.parquet(table_path(sf0001, "vessel_tracks")).withColumn("parts", F.lit("port 7")).repartition(4).write.parquet(raw)
    out = jobs.preprocess(spark, raw, first)
    assert out.where("parts = 'port 7'").count() == spark.read.parquet(raw).count()
    assert same(jobs.preprocess(spark, first, second), out)
    trial = jobs.preprocess(spark, raw, work_folder(spark, "test-trial"), partitions=1)
    assert 0 < trial.count() < out.count()
