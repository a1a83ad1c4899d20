"""Track files by URI, boxes across the antimeridian, and partition counts."""

import os

import pytest
from pyspark.sql import functions as F
from trackdensity.plans import jobs, stored, tracks
from trackdensity.session import work_folder
from trackdensity.sources.tables import table_path
from trackdensity.sources.tracks import read_tracks


def render(spark, source, bbox, zoom=3):
    return jobs.render(spark, source, work_folder(spark, "test"), zoom=zoom, tile_size=256, bbox=bbox)


def test_render_by_path_and_by_uri(spark, sf0001):
    path = table_path(sf0001, "mercator_tracks")
    plain, by_uri = (render(spark, p, jobs.SHIPPED_BOX) for p in (path, f"file://{path}"))
    assert plain.count() > 0
    assert plain.exceptAll(by_uri).count() == 0 and by_uri.exceptAll(plain).count() == 0


def test_unknown_parquet_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="neither"):
        read_tracks(spark, table_path(sf0001, "palettes"))


def test_render_draws_both_sides_of_the_antimeridian(spark, sf0001):
    source = table_path(sf0001, "mercator_tracks")
    world = render(spark, source, (-180.0, -80.0, 180.0, 80.0))
    both = render(spark, source, (100.0, -80.0, -70.0, 80.0))
    column = F.floor(F.col("gx") / 256)
    expected = world.where((column >= 6) | (column <= 2))
    assert expected.count() > 0
    assert both.exceptAll(expected).count() == 0 and expected.exceptAll(both).count() == 0


def test_partitions_follow_the_session(spark, sf0001):
    """No exchange has a number of partitions made from the number of cores."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        for query in (stored.collapse_bands, tracks.rasterize_counts):
            plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
            sizes = {part.split(")")[0].split(",")[-1].strip() for part in plan.split("hashpartitioning(")[1:]}
            assert sizes == {"37"}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
