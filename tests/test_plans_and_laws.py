"""Plan shape (no pair-emitting joins, no row-at-a-time Python) and the laws the jobs promise."""

import os

import pytest
from pyspark.sql import functions as F

from trackdensity.plans import jobs, stored, tracks
from trackdensity.session import work_folder

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

PLANNED = [tracks.rasterize_counts, tracks.rasterize_by_category, tracks.rasterize_coverage, tracks.rasterize_density,
           tracks.tile_track_join, tracks.tracks_per_tile, tracks.filter_bbox, tracks.overlapping_partitions,
           tracks.track_workload, stored.box_totals, stored.hot_pixels, stored.align_categories, stored.level_summary,
           stored.sampled_robust_max, stored.colorize, stored.pending_tiles, stored.resume_audit, stored.global_max_scale]


@pytest.mark.parametrize("fn", PLANNED, ids=[f.__name__ for f in PLANNED])
def test_plan_has_no_pair_joins_or_row_udfs(spark, sf0001, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in BAD_NODES:
        assert node not in plan, node


def test_raw_scan_prunes_columns(spark, sf0001):
    plan = tracks.decode_wkb_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Shape_bbox" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_level_totals_equal_on_every_level(spark, sf0001):
    rows = stored.level_totals(spark, sf0001).collect()
    per = {}
    for r in rows:
        per.setdefault((r.run_id, r.VesselGroup), set()).add(r.total)
    assert per and all(len(v) == 1 for v in per.values())


def test_category_shares_add_to_one(spark, sf0001):
    s = stored.category_share(spark, sf0001).groupBy("run_id", "z", "tx", "ty").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in s.collect())


def test_approx_quantiles_rank_error(spark, sf001):
    got = stored.approx_value_quantiles(spark, sf001).collect()
    vals = {}
    for r in stored.collapse_bands(spark, sf001).join(
            spark.read.parquet(os.path.join(sf001, "render_runs.parquet")).select("run_id", F.col("zoom").alias("z")),
            ["run_id", "z"]).collect():
        vals.setdefault(r.run_id, []).append(r.value)
    for r in got:
        v = sorted(vals[r.run_id])
        n = len(v)
        lo = sum(1 for x in v if x < r.value) + 1
        hi = sum(1 for x in v if x <= r.value)
        assert r.value in v
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_approx_vessels_close_to_exact(spark, sf001):
    from trackdensity.operators.tilejoin import track_tiles
    from trackdensity.functions.mercator import project_parts
    from trackdensity.sources.tracks import with_row_id

    d = with_row_id(tracks.raw_tracks(spark, sf001, ["MMSI"]).select("MMSI", "geom_type", project_parts("parts").alias("parts")))
    exact = {(r.tx, r.ty): r.n for r in track_tiles(d, 10, ["row_id", "MMSI"]).groupBy("tx", "ty").agg(
        F.count_distinct("MMSI").alias("n")).collect()}
    got = {(r.tx, r.ty): r.vessels for r in tracks.approx_vessels_per_tile(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_render_resume_and_parameter_check(spark, sf0001):
    run_dir = work_folder(spark, "test-render")
    first = sorted(tuple(r) for r in jobs.regional_render(spark, sf0001, run_dir=run_dir).collect())
    again = sorted(tuple(r) for r in jobs.regional_render(spark, sf0001, run_dir=run_dir).collect())
    assert first == again
    with pytest.raises(ValueError):
        jobs.render(spark, os.path.join(sf0001, "vessel_tracks.parquet"), run_dir, zoom=9, bbox=(-74.05, 40.65, -74.0, 40.7),
                    tile_size=256, line_width=0.0, category=None)


def test_resume_render_keeps_done_tiles(spark, sf0001):
    out = jobs.resume_render(spark, sf0001, work_folder(spark, "test-resume"))
    done = stored._done_tiles(spark, sf0001, spark.read.parquet(os.path.join(sf0001, "render_runs.parquet")),
                              spark.read.parquet(os.path.join(sf0001, "tile_cells.parquet")))
    kept = stored.read_pixels(spark, sf0001).join(
        spark.read.parquet(os.path.join(sf0001, "render_runs.parquet")).select("run_id", "tile_size"), "run_id")
    kept = kept.withColumn("tx", F.floor(F.col("gx") / F.col("tile_size")).cast("int")).withColumn(
        "ty", F.floor(F.col("gy") / F.col("tile_size")).cast("int")).join(done, ["run_id", "z", "tx", "ty"], "left_semi")
    kept = kept.select("run_id", "z", "gx", "gy", "VesselGroup", "value")
    assert kept.exceptAll(out).count() == 0
    assert out.groupBy("run_id", "z", "gx", "gy", "VesselGroup").count().where("count > 1").count() == 0


def test_vessel_transits_add_up(spark, sf0001):
    v = tracks.vessel_transits(spark, sf0001)
    assert v.agg(F.sum("visits")).first()[0] == tracks.rasterize_counts(spark, sf0001).agg(F.sum("value")).first()[0]
    n = spark.read.parquet(os.path.join(sf0001, "mercator_tracks.parquet")).count()
    assert v.agg(F.sum("rows")).first()[0] == n


def test_density_maps_restart_and_totals(spark, sf0001):
    folder = work_folder(spark, "test-density-maps")
    first = sorted(tuple(r) for r in jobs.density_maps_end_to_end(spark, sf0001, folder).collect())
    again = sorted(tuple(r) for r in jobs.density_maps_end_to_end(spark, sf0001, folder).collect())
    assert first == again and first
    totals = {}
    for r in first:
        totals[r[1]] = totals.get(r[1], 0) + r[7]
        assert os.path.exists(os.path.join(folder, "post", "images", str(r[0]), r[4]))
    assert len(set(totals.values())) == 1


def test_post_process_options(spark, sf0001):
    folder = work_folder(spark, "test-post-options")
    tiles = jobs.post_process_run(spark, sf0001, folder, keep_levels=False, cogs=True).collect()
    assert tiles and {r.z for r in tiles} >= {0}
    assert sorted(os.listdir(os.path.join(folder, "levels"))) == ["step=0"]
    bands = spark.read.parquet(os.path.join(folder, "_bands")).collect()
    assert bands and all(os.path.exists(os.path.join(folder, "images", str(b.run_id), b.path)) for b in bands)
    for r in tiles:
        assert os.path.exists(os.path.join(folder, "images", str(r.run_id), r.path))


def test_resume_render_draws_pending_tiles_like_a_fresh_run(spark, sf0001):
    from trackdensity.functions.grid import Canvas
    from trackdensity.operators.rasterize import rasterize_counts

    out = jobs.resume_render(spark, sf0001, work_folder(spark, "test-resume-fresh"))
    runs = spark.read.parquet(os.path.join(sf0001, "render_runs.parquet")).collect()
    pending = stored.pending_tiles(spark, sf0001)
    merc = tracks.mercator_tracks(spark, sf0001, ["VesselGroup"])
    for run in runs:
        t = run.tile_size
        cat = "VesselGroup" if run.category_column else None
        fresh = rasterize_counts(merc, Canvas.world(run.zoom, t), category=cat).withColumn(
            "tx", F.floor(F.col("gx") / t).cast("int")).withColumn("ty", F.floor(F.col("gy") / t).cast("int"))
        mine = pending.where(F.col("run_id") == run.run_id).select("tx", "ty")
        fresh = fresh.join(mine, ["tx", "ty"], "left_semi")
        if cat is None:
            fresh = fresh.withColumn("VesselGroup", F.lit(None).cast("string"))
        fresh = fresh.select("gx", "gy", "VesselGroup", "value")
        got = out.where(F.col("run_id") == run.run_id).withColumn("tx", F.floor(F.col("gx") / t).cast("int")).withColumn(
            "ty", F.floor(F.col("gy") / t).cast("int")).join(mine, ["tx", "ty"], "left_semi").select(
            "gx", "gy", "VesselGroup", "value")
        assert got.exceptAll(fresh).count() == 0 and fresh.exceptAll(got).count() == 0


def test_resume_rejects_changed_parameters(spark, sf0001):
    run = spark.read.parquet(os.path.join(sf0001, "render_runs.parquet")).first()
    with pytest.raises(ValueError):
        jobs.resume_render(spark, sf0001, work_folder(spark, "test-resume-bad"), requested={run.run_id: {"zoom": run.zoom + 1}})
    ok = jobs.resume_render(spark, sf0001, work_folder(spark, "test-resume-ok"),
                            requested={run.run_id: {"zoom": run.zoom, "tile_size": run.tile_size}})
    assert ok.count() > 0
