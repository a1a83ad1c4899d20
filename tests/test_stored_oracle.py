"""Stored-raster jobs against their DuckDB reference SQL, on the small and the odd tables."""

import os

import pytest

from oracle import assert_same
from trackdensity.plans import stored, tracks

PAIRS = [
    (stored.read_pixels, stored.READ_PIXELS_SQL), (stored.collapse_bands, stored.COLLAPSE_BANDS_SQL),
    (stored.coarsen, stored.COARSEN_SQL), (stored.level_totals, stored.LEVEL_TOTALS_SQL),
    (stored.global_max_scale, stored.GLOBAL_MAX_SCALE_SQL), (stored.robust_max, stored.ROBUST_MAX_SQL),
    (stored.normalize_log, stored.NORMALIZE_LOG_SQL), (stored.normalize_linear, stored.NORMALIZE_LINEAR_SQL),
    (stored.tile_stats, stored.TILE_STATS_SQL), (stored.busiest_tiles, stored.BUSIEST_TILES_SQL),
    (stored.hot_pixels, stored.HOT_PIXELS_SQL), (stored.box_totals, stored.BOX_TOTALS_SQL),
    (stored.category_share, stored.CATEGORY_SHARE_SQL), (stored.parent_tiles, stored.PARENT_TILES_SQL),
    (stored.tile_bounds, stored.TILE_BOUNDS_SQL), (stored.align_categories, stored.ALIGN_CATEGORIES_SQL),
    (stored.sample_tiles, stored.SAMPLE_TILES_SQL), (stored.resume_audit, stored.RESUME_AUDIT_SQL),
    (stored.build_pyramid, stored.BUILD_PYRAMID_SQL), (stored.write_pixels, stored.READ_PIXELS_SQL),
    (tracks.dedupe_tracks, tracks.DEDUPE_TRACKS_SQL), (stored.level_tile_stats, stored.LEVEL_TILE_STATS_SQL),
    (stored.build_palette, stored.BUILD_PALETTE_SQL), (stored.colorize, stored.COLORIZE_SQL),
    (stored.category_domain, stored.CATEGORY_DOMAIN_SQL), (stored.tile_keys, stored.TILE_KEYS_SQL),
    (stored.pending_tiles, stored.PENDING_TILES_SQL), (stored.level_summary, stored.LEVEL_SUMMARY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, data_dir, fn, sql):
    assert_same(fn(spark, data_dir), data_dir, sql) >= 0
