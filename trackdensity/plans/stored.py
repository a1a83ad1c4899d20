"""Jobs over stored render runs: the base rasters in ``tile_cells`` and their parameters in ``render_runs``.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  Where a job's result
can be stated in SQL, a reference query for DuckDB sits beside it (``*_SQL``); the
tests compare the two.  The SQL reads the tables as views under their own names.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackdensity.functions.grid import pixel_centre_lonlat, tile_bounds_columns
from trackdensity.functions.palette import palette_entries
from trackdensity.functions.tiles import (parse_tile_store, png_path, tile_count, tile_cover,
                                          tile_key)
from trackdensity.operators import pyramid as pyr
from trackdensity.operators import scale as sc
from trackdensity.session import work_folder
from trackdensity.sources.cells import cell_pixels, collapsed_pixels, distinct_cells
from trackdensity.sources.tables import read_table

DEFAULT_PALETTE = "deep_sea"

# World pixels of the stored runs, copies merged and zeros dropped (shared by the SQL below).
STORED_PIXELS_CTE = """
WITH cells AS (SELECT DISTINCT * FROM tile_cells),
px AS (
  SELECT c.run_id, c.z, r.zoom AS base, r.tile_size::BIGINT AS t,
         c.tx::BIGINT * r.tile_size + c.x AS gx,
         c.ty::BIGINT * r.tile_size + r.tile_size - 1 - c.y AS gy,
         c.VesselGroup, c.counts::BIGINT AS value
  FROM cells c JOIN render_runs r USING (run_id)
  WHERE c.counts > 0),
flat AS (
  SELECT run_id, z, base, t, gx, gy, SUM(value) AS value FROM px GROUP BY ALL),
levels AS (
  SELECT run_id, k AS z, gx // (1::BIGINT << (base - k)) AS gx, gy // (1::BIGINT << (base - k)) AS gy,
         VesselGroup, SUM(value) AS value
  FROM px, generate_series(0, base) AS g(k) WHERE z = base GROUP BY ALL)
"""


def _box_range_ctes(src: str) -> str:
    """SQL CTEs ``b`` with the tile column and row ranges of the lon/lat boxes in ``src``.

    ``src`` has key columns, z, n = 2^z, west, south, east, north.  Latitude is clamped;
    a far (east or south) edge on a tile edge adds no tile; indices are clamped to 0..n-1.
    """
    lat = "LEAST(GREATEST({}, -85.05112878), 85.05112878)"
    return f"""
b0 AS (SELECT *, (west + 180.0) / 360.0 * n AS uw, (east + 180.0) / 360.0 * n AS ue,
              radians({lat.format("north")}) AS pn, radians({lat.format("south")}) AS ps FROM {src}),
b1 AS (SELECT *, (1.0 - ln(tan(pn) + 1.0 / cos(pn)) / pi()) / 2.0 * n AS vn,
              (1.0 - ln(tan(ps) + 1.0 / cos(ps)) / pi()) / 2.0 * n AS vs FROM b0),
b2 AS (SELECT *, LEAST(GREATEST(floor(uw), 0), n - 1)::BIGINT AS cw,
              LEAST(GREATEST(CASE WHEN floor(ue) = ue THEN ceil(ue) - 1 ELSE floor(ue) END, 0), n - 1)::BIGINT AS ce,
              LEAST(GREATEST(floor(vn), 0), n - 1)::BIGINT AS ty0,
              LEAST(GREATEST(CASE WHEN floor(vs) = vs THEN ceil(vs) - 1 ELSE floor(vs) END, 0), n - 1)::BIGINT AS rs FROM b1),
b AS (SELECT *, GREATEST(rs, ty0) AS ty1 FROM b2)"""


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tile_cells"), read_table(spark, data_dir, "render_runs")


def _run_levels(runs: DataFrame) -> DataFrame:
    """(run_id, z) for every level from each run's base zoom down to 0."""
    return runs.select("run_id", F.explode(F.sequence(F.lit(0), F.col("zoom"))).alias("z"))


# --- pixels ---------------------------------------------------------------------------------

def read_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raster of each run's own zoom level as world-grid pixel rows per category."""
    cells, runs = _tables(spark, data_dir)
    return cell_pixels(cells, runs, base_only=True)


READ_PIXELS_SQL = STORED_PIXELS_CTE + """
SELECT run_id, z, gx, gy, VesselGroup, SUM(value) AS value FROM px WHERE z = base GROUP BY ALL
"""


def collapse_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored pixel summed over all its category bands."""
    cells, runs = _tables(spark, data_dir)
    return collapsed_pixels(cells, runs)


COLLAPSE_BANDS_SQL = STORED_PIXELS_CTE + "SELECT run_id, z, gx, gy, value FROM flat"


def coarsen(spark: SparkSession, data_dir: str) -> DataFrame:
    """2x2 sums of each run's base level into the next zoom up, per category."""
    cells, runs = _tables(spark, data_dir)
    out = pyr.coarsen(cell_pixels(cells, runs, base_only=True), keys=["run_id", "VesselGroup"])
    return out.select("run_id", "z", "gx", "gy", "VesselGroup", "value")


COARSEN_SQL = STORED_PIXELS_CTE + """
SELECT run_id, z - 1 AS z, gx // 2 AS gx, gy // 2 AS gy, VesselGroup, SUM(value) AS value
FROM px WHERE z = base AND z > 0 GROUP BY ALL
"""


def build_pyramid(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every run's raster rolled up to zoom 0 per category, each level written as it is built."""
    cells, runs = _tables(spark, data_dir)
    folder = folder or work_folder(spark, "pyramid")
    base = cell_pixels(cells, runs, base_only=True)
    out = pyr.build_pyramid_stored(base, ["run_id", "VesselGroup"], folder)
    return out.select("run_id", "z", "gx", "gy", "VesselGroup", "value")


BUILD_PYRAMID_SQL = STORED_PIXELS_CTE + "SELECT run_id, z, gx, gy, VesselGroup, value FROM levels"


def level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count and positive pixels per run, level and category: equal totals prove the pyramid."""
    cells, runs = _tables(spark, data_dir)
    lv = pyr.build_pyramid_stored(cell_pixels(cells, runs, base_only=True), ["run_id", "VesselGroup"],
                                  work_folder(spark, "levels"))
    return lv.groupBy("run_id", "z", "VesselGroup").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("pixels"))


LEVEL_TOTALS_SQL = STORED_PIXELS_CTE + """
SELECT run_id, z, VesselGroup, SUM(value) AS total, COUNT(*) AS pixels FROM levels GROUP BY ALL
"""


def global_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest band-summed pixel value and the total of every pyramid level of each run."""
    cells, runs = _tables(spark, data_dir)
    base = collapsed_pixels(cells, runs, base_only=True)
    lv = pyr.build_pyramid_stored(base, ["run_id"], work_folder(spark, "levels"))
    stats = lv.groupBy("run_id", "z").agg(F.max("value").alias("m"), F.sum("value").alias("t"))
    out = _run_levels(runs).join(stats, ["run_id", "z"], "left")
    return out.select("run_id", "z", F.coalesce(F.col("m").cast("double"), F.lit(1.0)).alias("max_value"),
                      F.coalesce("t", F.lit(0)).cast("bigint").alias("total"))


GLOBAL_MAX_SCALE_SQL = STORED_PIXELS_CTE + """,
lv AS (SELECT run_id, z, gx, gy, SUM(value) AS value FROM levels GROUP BY ALL),
dom AS (SELECT run_id, k AS z FROM render_runs, generate_series(0, zoom) AS g(k))
SELECT d.run_id, d.z, COALESCE(MAX(value)::DOUBLE, 1.0) AS max_value, COALESCE(SUM(value), 0)::BIGINT AS total
FROM dom d LEFT JOIN lv USING (run_id, z) GROUP BY ALL
"""


# --- colour scale ---------------------------------------------------------------------------

def _base_scale(runs: DataFrame, base: DataFrame) -> DataFrame:
    levels = sc.robust_max(base, ["run_id"])
    return sc.with_default_scale(levels, runs.select("run_id"), ["run_id"])


def robust_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 98th percentile of each run's positive base pixel values (1.0 when none)."""
    cells, runs = _tables(spark, data_dir)
    base = collapsed_pixels(cells, runs, base_only=True)
    s = _base_scale(runs, base)
    return s.join(runs.select("run_id", F.col("zoom").alias("z")), "run_id").select(
        "run_id", "z", "scale_max", "n_values")


ROBUST_MAX_SQL = STORED_PIXELS_CTE + """
SELECT r.run_id, r.zoom AS z, COALESCE(quantile_cont(f.value, 0.98), 1.0) AS scale_max, COUNT(f.value) AS n_values
FROM render_runs r LEFT JOIN flat f ON f.run_id = r.run_id AND f.z = r.zoom GROUP BY ALL
"""


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, runs = _tables(spark, data_dir)
    base = collapsed_pixels(cells, runs, base_only=True)
    return base.join(_base_scale(runs, base), "run_id")


def normalize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base pixels log-scaled to 0..1 against the run's robust maximum."""
    df = _normalized(spark, data_dir)
    return df.select("run_id", "z", "gx", "gy", "value", sc.normalize_log(F.col("value"), F.col("scale_max")).alias("norm"))


NORMALIZE_LOG_SQL = STORED_PIXELS_CTE + """,
s AS (SELECT run_id, COALESCE(quantile_cont(value, 0.98), 1.0) AS m FROM flat WHERE z = base GROUP BY ALL)
SELECT run_id, z, gx, gy, value, LEAST(1.0, GREATEST(0.0, ln(1 + value) / ln(1 + m))) AS norm
FROM flat JOIN s USING (run_id) WHERE z = base
"""


def normalize_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base pixels linearly scaled to 0..1 against the run's robust maximum."""
    df = _normalized(spark, data_dir)
    return df.select("run_id", "z", "gx", "gy", "value",
                     sc.normalize_linear(F.col("value"), F.col("scale_max")).alias("norm"))


NORMALIZE_LINEAR_SQL = STORED_PIXELS_CTE + """,
s AS (SELECT run_id, COALESCE(quantile_cont(value, 0.98), 1.0) AS m FROM flat WHERE z = base GROUP BY ALL)
SELECT run_id, z, gx, gy, value, LEAST(1.0, GREATEST(0.0, value / m)) AS norm
FROM flat JOIN s USING (run_id) WHERE z = base
"""


def build_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """256 RGBA entries for every stored colour ramp."""
    return palette_entries(read_table(spark, data_dir, "palettes"))


# 256 RGBA entries per palette: stops spread evenly on [0, 1], blended linearly, channels truncated.
PALETTE_ENTRIES_CTE = """
pe AS (SELECT p.palette, g.i AS entry, p.colors, len(p.colors) AS k, p.alpha_lo, p.alpha_hi,
              p.range_lo + (p.range_hi - p.range_lo) * g.i / 255.0 AS t
       FROM palettes p, generate_series(0, 255) AS g(i)),
pj AS (SELECT *, LEAST(GREATEST(floor(t * (k - 1)), 0), GREATEST(k - 2, 0))::INTEGER AS j FROM pe),
pc AS (SELECT *, t * (k - 1) - j AS f, regexp_replace(colors[j + 1], '^#', '') AS lo,
              regexp_replace(colors[LEAST(j + 2, k)], '^#', '') AS hi FROM pj),
palette_entries AS (
  SELECT palette, entry::INTEGER AS entry,
    floor(CASE WHEN k = 1 THEN ('0x' || substr(lo, 1, 2))::INTEGER ELSE ('0x' || substr(lo, 1, 2))::INTEGER
      + (('0x' || substr(hi, 1, 2))::INTEGER - ('0x' || substr(lo, 1, 2))::INTEGER) * f END + 1e-9)::INTEGER AS r,
    floor(CASE WHEN k = 1 THEN ('0x' || substr(lo, 3, 2))::INTEGER ELSE ('0x' || substr(lo, 3, 2))::INTEGER
      + (('0x' || substr(hi, 3, 2))::INTEGER - ('0x' || substr(lo, 3, 2))::INTEGER) * f END + 1e-9)::INTEGER AS g,
    floor(CASE WHEN k = 1 THEN ('0x' || substr(lo, 5, 2))::INTEGER ELSE ('0x' || substr(lo, 5, 2))::INTEGER
      + (('0x' || substr(hi, 5, 2))::INTEGER - ('0x' || substr(lo, 5, 2))::INTEGER) * f END + 1e-9)::INTEGER AS b,
    floor(255.0 * (alpha_lo + (alpha_hi - alpha_lo) * entry / 255.0) + 1e-9)::INTEGER AS a
  FROM pc)
"""

BUILD_PALETTE_SQL = "WITH " + PALETTE_ENTRIES_CTE + "SELECT palette, entry, r, g, b, a FROM palette_entries"


def _palette(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One palette's 256 entries: bounded by construction, so safe to broadcast."""
    pal = read_table(spark, data_dir, "palettes").where(F.col("palette") == name)
    return F.broadcast(palette_entries(pal).drop("palette"))


def colorize(spark: SparkSession, data_dir: str, palette: str = DEFAULT_PALETTE) -> DataFrame:
    """RGBA of every positive base pixel: log scale against the run's p98, then a palette lookup."""
    df = _normalized(spark, data_dir)
    idx = df.select("run_id", "z", "gx", "gy",
                    sc.color_index(sc.normalize_log(F.col("value"), F.col("scale_max"))).alias("entry"))
    out = idx.join(_palette(spark, data_dir, palette), "entry")
    return out.select("run_id", "z", "gx", "gy", "r", "g", "b", "a")


COLORIZE_SQL = STORED_PIXELS_CTE + ", " + PALETTE_ENTRIES_CTE + """,
s AS (SELECT run_id, COALESCE(quantile_cont(value, 0.98), 1.0) AS m FROM flat WHERE z = base GROUP BY ALL),
n AS (SELECT run_id, z, gx, gy, LEAST(floor(LEAST(1.0, GREATEST(0.0, ln(1 + value) / ln(1 + m))) * 256), 255)::INTEGER AS entry
      FROM flat JOIN s USING (run_id) WHERE z = base)
SELECT n.run_id, n.z, n.gx, n.gy, e.r, e.g, e.b, e.a
FROM n JOIN palette_entries e ON e.entry = n.entry AND e.palette = 'deep_sea'
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of positive base pixel values per run (rank error <= n / 10000)."""
    cells, runs = _tables(spark, data_dir)
    base = collapsed_pixels(cells, runs, base_only=True)
    return sc.approx_quantiles(base, ["run_id"], [0.5, 0.9, 0.98, 0.999])


def sample_tiles(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 0) -> DataFrame:
    """A repeatable sample of at most ``n`` occupied tiles per run, ordered by a seeded MD5."""
    cells = read_table(spark, data_dir, "tile_cells")
    occ = cells.where(F.col("counts") > 0).select("run_id", "z", "tx", "ty").distinct()
    return _rank_tiles(occ, ["run_id"], n, seed).select("run_id", "z", "tx", "ty", "rank")


def _rank_tiles(tiles: DataFrame, keys: list[str], n: int, seed: int) -> DataFrame:
    key = sc.md5_rank_key(seed, F.col("z"), F.col("tx"), F.col("ty"))
    w = Window.partitionBy(*keys).orderBy(key, "z", "tx", "ty")
    return tiles.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


SAMPLE_TILES_SQL = """
WITH occ AS (SELECT DISTINCT run_id, z, tx, ty FROM tile_cells WHERE counts > 0),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY md5('0/' || z || '/' || tx || '/' || ty)) AS rank FROM occ)
SELECT run_id, z, tx, ty, rank::INTEGER AS rank FROM r WHERE rank <= 200
"""


def sampled_robust_max(spark: SparkSession, data_dir: str, n_tiles: int = 200, max_values: int = 1_000_000,
                       seed: int = 0, q: float = 0.98) -> DataFrame:
    """The sampled colour scale per run and level: p98 of up to ``max_values`` values from up to ``n_tiles`` tiles.

    Tiles are drawn by a seeded MD5 order; values are taken tile by tile in that order
    (row-major inside a tile) until the cap.  Each per-tile cut is a window over one
    tile, so no task holds more than one tile's pixels.
    """
    cells, runs = _tables(spark, data_dir)
    base = collapsed_pixels(cells, runs, base_only=True)
    lv = pyr.build_pyramid_stored(base, ["run_id"], work_folder(spark, "levels")).join(
        runs.select("run_id", F.col("tile_size").cast("bigint").alias("T")), "run_id")
    lv = lv.withColumn("tx", F.floor(F.col("gx") / F.col("T")).cast("int")).withColumn(
        "ty", F.floor(F.col("gy") / F.col("T")).cast("int"))
    tiles = lv.groupBy("run_id", "z", "tx", "ty").agg(F.count(F.lit(1)).alias("n"))
    picked = _rank_tiles(tiles, ["run_id", "z"], n_tiles, seed)
    w = Window.partitionBy("run_id", "z").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    picked = picked.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    picked = picked.withColumn("quota", F.least(F.col("n"), F.greatest(F.lit(max_values) - F.col("before"), F.lit(0))))
    vals = lv.join(picked.where(F.col("quota") > 0).select("run_id", "z", "tx", "ty", "n", "quota"),
                   ["run_id", "z", "tx", "ty"])
    wt = Window.partitionBy("run_id", "z", "tx", "ty").orderBy("gy", "gx")
    partial = vals.where(F.col("quota") < F.col("n")).withColumn("_rn", F.row_number().over(wt)).where(
        F.col("_rn") <= F.col("quota")).drop("_rn")
    taken = vals.where(F.col("quota") >= F.col("n")).unionByName(partial)
    s = sc.robust_max(taken, ["run_id", "z"], q)
    out = _run_levels(runs).join(s, ["run_id", "z"], "left")
    return out.select("run_id", "z", F.coalesce("scale_max", F.lit(1.0)).alias("scale_max"))


# --- tiles ------------------------------------------------------------------------------------

def tile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored tile: total count, largest single cell and number of categories."""
    d = distinct_cells(read_table(spark, data_dir, "tile_cells"))
    return d.groupBy("run_id", "z", "tx", "ty").agg(
        F.sum("counts").cast("bigint").alias("total"),
        F.max("counts").cast("int").alias("max_cell"),
        F.count_distinct(F.when(F.col("counts") > 0, F.col("VesselGroup"))).cast("int").alias("n_categories"),
    )


TILE_STATS_SQL = """
SELECT run_id, z, tx, ty, SUM(counts)::BIGINT AS total, MAX(counts)::INTEGER AS max_cell,
       COUNT(DISTINCT CASE WHEN counts > 0 THEN VesselGroup END)::INTEGER AS n_categories
FROM (SELECT DISTINCT * FROM tile_cells) GROUP BY ALL
"""


def busiest_tiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stored tiles of each run with the largest total count (ties: smaller ty, then tx)."""
    totals = tile_stats(spark, data_dir).select("run_id", "z", "tx", "ty", "total")
    w = Window.partitionBy("run_id").orderBy(F.col("total").desc(), "ty", "tx", "z")
    top = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("run_id", "rank", "z", "tx", "ty", "total")


BUSIEST_TILES_SQL = """
WITH t AS (SELECT run_id, z, tx, ty, SUM(counts)::BIGINT AS total FROM (SELECT DISTINCT * FROM tile_cells) GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY total DESC, ty, tx, z) AS rank FROM t)
SELECT run_id, rank::INTEGER AS rank, z, tx, ty, total FROM r WHERE rank <= 10
"""


def hot_pixels(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest pixels of each run (ties: smaller gy, then gx) with their centre in degrees."""
    cells, runs = _tables(spark, data_dir)
    px = collapsed_pixels(cells, runs)
    w = Window.partitionBy("run_id").orderBy(F.col("value").desc(), "gy", "gx", "z")
    top = px.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    top = top.join(runs.select("run_id", "tile_size"), "run_id")
    return top.select("run_id", "rank", "z", "gx", "gy", "value",
                      *pixel_centre_lonlat("gx", "gy", "z", "tile_size"))


HOT_PIXELS_SQL = STORED_PIXELS_CTE + """,
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY value DESC, gy, gx, z) AS rank FROM flat)
SELECT run_id, rank::INTEGER AS rank, z, gx, gy, value,
  degrees((-pi() * 6378137 + (gx + 0.5) * 2 * pi() * 6378137 / (t * 2 ** z)) / 6378137) AS lon,
  degrees(atan(sinh((pi() * 6378137 - (gy + 0.5) * 2 * pi() * 6378137 / (t * 2 ** z)) / 6378137))) AS lat
FROM r WHERE rank <= 20
"""


def box_totals(spark: SparkSession, data_dir: str, join_zoom: int = 4) -> DataFrame:
    """Traffic inside each named lon/lat box for each run: total, busiest pixel and pixel count.

    Pixels meet boxes through an equi-join on a coarse tile (zoom ``join_zoom``): each box
    lists the coarse tiles it touches (at most 4^join_zoom), each pixel its one coarse tile,
    and the exact centre-in-box test runs after the join.
    """
    cells, runs = _tables(spark, data_dir)
    px = collapsed_pixels(cells, runs).join(runs.select("run_id", "tile_size"), "run_id")
    n = F.col("tile_size").cast("bigint") * F.expr("shiftleft(CAST(1 AS BIGINT), z)")
    coarse = F.lit(1 << join_zoom)
    px = px.select("run_id", "value", *pixel_centre_lonlat("gx", "gy", "z", "tile_size"),
                   (F.col("gx") * coarse / n).cast("bigint").alias("ctx"),
                   (F.col("gy") * coarse / n).cast("bigint").alias("cty"))
    boxes = read_table(spark, data_dir, "map_boxes")
    cover = tile_cover(boxes, F.lit(join_zoom), ["box_id"], far_edges=False)
    # Widen each box by one coarse tile so floating-point edges never lose a pixel.
    wide = cover.select("box_id", "ty", F.explode(F.sequence(F.col("tx") - 1, F.col("tx") + 1)).alias("ctx"))
    wide = wide.select("box_id", "ctx", F.explode(F.sequence(F.col("ty") - 1, F.col("ty") + 1)).alias("cty"))
    wide = wide.select("box_id", F.col("ctx").cast("bigint").alias("ctx"), F.col("cty").cast("bigint").alias("cty")).distinct()
    j = px.join(wide, ["ctx", "cty"]).join(boxes, "box_id")
    lat_ok = (F.col("lat") >= F.col("south")) & (F.col("lat") <= F.col("north"))
    lon_ok = F.when(F.col("west") > F.col("east"), (F.col("lon") >= F.col("west")) | (F.col("lon") <= F.col("east"))) \
        .otherwise((F.col("lon") >= F.col("west")) & (F.col("lon") <= F.col("east")))
    hit = j.where(lat_ok & lon_ok)
    return hit.groupBy("box_id", "run_id").agg(
        F.sum("value").alias("total"), F.max("value").alias("max_value"), F.count(F.lit(1)).alias("pixels"))


BOX_TOTALS_SQL = STORED_PIXELS_CTE + """,
c AS (SELECT run_id, value,
  degrees((-pi() * 6378137 + (gx + 0.5) * 2 * pi() * 6378137 / (t * 2 ** z)) / 6378137) AS lon,
  degrees(atan(sinh((pi() * 6378137 - (gy + 0.5) * 2 * pi() * 6378137 / (t * 2 ** z)) / 6378137))) AS lat
  FROM flat)
SELECT b.box_id, c.run_id, SUM(value) AS total, MAX(value) AS max_value, COUNT(*) AS pixels
FROM c JOIN map_boxes b ON c.lat BETWEEN b.south AND b.north AND
  CASE WHEN b.west > b.east THEN c.lon >= b.west OR c.lon <= b.east ELSE c.lon BETWEEN b.west AND b.east END
GROUP BY ALL
"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vessel group in every stored tile's traffic."""
    d = distinct_cells(read_table(spark, data_dir, "tile_cells"))
    g = d.groupBy("run_id", "z", "tx", "ty", "VesselGroup").agg(F.sum("counts").cast("bigint").alias("total"))
    w = Window.partitionBy("run_id", "z", "tx", "ty")
    g = g.withColumn("tile_total", F.sum("total").over(w))
    return g.where(F.col("total") > 0).select(
        "run_id", "z", "tx", "ty", "VesselGroup", "total", (F.col("total") / F.col("tile_total")).alias("share"))


CATEGORY_SHARE_SQL = """
WITH g AS (SELECT run_id, z, tx, ty, VesselGroup, SUM(counts)::BIGINT AS total
           FROM (SELECT DISTINCT * FROM tile_cells) GROUP BY ALL)
SELECT run_id, z, tx, ty, VesselGroup, total, total / SUM(total) OVER (PARTITION BY run_id, z, tx, ty) AS share
FROM g QUALIFY total > 0
"""


def category_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct categories present per stored tile, per parent tile and per run."""
    cells = read_table(spark, data_dir, "tile_cells")
    present = cells.where(F.col("counts") > 0).select("run_id", "z", "tx", "ty", "VesselGroup").distinct()

    def scope(df: DataFrame, name: str, z, tx, ty) -> DataFrame:
        g = df.select("run_id", z.alias("z"), tx.alias("tx"), ty.alias("ty"), "VesselGroup")
        return g.groupBy("run_id", "z", "tx", "ty").agg(
            F.sort_array(F.collect_set("VesselGroup")).alias("categories"),
            F.max(F.col("VesselGroup").isNull()).alias("has_null"),
        ).select("run_id", F.lit(name).alias("scope"), "z", "tx", "ty", "categories", "has_null")

    tile = scope(present, "tile", F.col("z"), F.col("tx"), F.col("ty"))
    parent = scope(present.where(F.col("z") > 0), "parent", F.col("z") - 1,
                   F.shiftright("tx", 1), F.shiftright("ty", 1))
    run = scope(present, "run", F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(None).cast("int"))
    return tile.unionByName(parent).unionByName(run)


CATEGORY_DOMAIN_SQL = """
WITH p AS (SELECT DISTINCT run_id, z, tx, ty, VesselGroup FROM tile_cells WHERE counts > 0),
sc AS (
  SELECT run_id, 'tile' AS scope, z, tx, ty, VesselGroup FROM p
  UNION ALL SELECT run_id, 'parent', z - 1, tx // 2, ty // 2, VesselGroup FROM p WHERE z > 0
  UNION ALL SELECT run_id, 'run', NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, VesselGroup FROM p)
SELECT run_id, scope, z, tx, ty,
       COALESCE(list(DISTINCT VesselGroup ORDER BY VesselGroup) FILTER (WHERE VesselGroup IS NOT NULL), []) AS categories,
       bool_or(VesselGroup IS NULL) AS has_null
FROM sc GROUP BY ALL
"""


def parent_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's stored tiles grouped under their parent one zoom up, with quadrant numbers."""
    tiles = read_table(spark, data_dir, "tile_cells").select("run_id", "z", "tx", "ty").distinct()
    return pyr.parent_tiles(tiles, ["run_id"]).select("run_id", "z", "tx", "ty", "n_children", "children")


PARENT_TILES_SQL = """
WITH t AS (SELECT DISTINCT run_id, z, tx, ty FROM tile_cells WHERE z > 0)
SELECT run_id, z - 1 AS z, tx // 2 AS tx, ty // 2 AS ty, COUNT(*)::INTEGER AS n_children,
       list_sort(list((ty % 2) * 2 + tx % 2)) AS children
FROM t GROUP BY ALL
"""


def tile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds in metres and pixel size of every stored tile."""
    cells, runs = _tables(spark, data_dir)
    tiles = cells.select("run_id", "z", "tx", "ty").distinct().join(runs.select("run_id", "tile_size"), "run_id")
    return tiles.select("run_id", "z", "tx", "ty", *tile_bounds_columns("z", "tx", "ty", "tile_size"))


TILE_BOUNDS_SQL = """
WITH t AS (SELECT DISTINCT run_id, z, tx, ty FROM tile_cells), k AS (SELECT pi() * 6378137 AS h)
SELECT run_id, z, tx, ty, -h + tx * (2 * h / 2 ** z) AS "left", h - ty * (2 * h / 2 ** z) - 2 * h / 2 ** z AS bottom,
       -h + tx * (2 * h / 2 ** z) + 2 * h / 2 ** z AS "right", h - ty * (2 * h / 2 ** z) AS top,
       (2 * h / 2 ** z) / tile_size AS pixel_size
FROM t JOIN render_runs USING (run_id), k
"""


def align_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sibling tiles share their parent's sorted category axis; absent categories give 0."""
    d = distinct_cells(read_table(spark, data_dir, "tile_cells"))
    tiles = d.select("run_id", "z", "tx", "ty").distinct().withColumn("pz", F.col("z") - 1).withColumn(
        "ptx", F.shiftright("tx", 1)).withColumn("pty", F.shiftright("ty", 1))
    pos = d.where(F.col("counts") > 0).groupBy("run_id", "z", "tx", "ty", "VesselGroup").agg(
        F.sum("counts").cast("bigint").alias("total"))
    dom = pos.groupBy("run_id", (F.col("z") - 1).alias("pz"), F.shiftright("tx", 1).alias("ptx"),
                      F.shiftright("ty", 1).alias("pty")).agg(
        F.collect_list("VesselGroup").alias("_c"), F.max(F.col("VesselGroup").isNull()).alias("_n"))
    dom = dom.select("run_id", "pz", "ptx", "pty",
                     F.concat(F.sort_array(F.array_distinct(F.col("_c"))),
                              F.when(F.col("_n"), F.array(F.lit(None).cast("string")))
                              .otherwise(F.array().cast("array<string>"))).alias("axis"))
    axis = dom.select("run_id", "pz", "ptx", "pty", F.posexplode("axis").alias("_i", "category"))
    rows = tiles.join(axis, ["run_id", "pz", "ptx", "pty"]).alias("a")
    t = pos.select(*[F.col(c).alias("t_" + c) for c in ("run_id", "z", "tx", "ty", "VesselGroup", "total")])
    cond = ((F.col("a.run_id") == F.col("t_run_id")) & (F.col("a.z") == F.col("t_z")) & (F.col("a.tx") == F.col("t_tx"))
            & (F.col("a.ty") == F.col("t_ty")) & F.col("a.category").eqNullSafe(F.col("t_VesselGroup")))
    return rows.join(t, cond, "left").select(
        F.col("a.run_id").alias("run_id"), F.col("a.z").alias("z"), F.col("a.tx").alias("tx"), F.col("a.ty").alias("ty"),
        (F.col("a._i") + 1).cast("int").alias("band"), F.col("a.category").alias("category"),
        F.coalesce(F.col("t_total"), F.lit(0)).cast("bigint").alias("total"))


ALIGN_CATEGORIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM tile_cells),
tiles AS (SELECT DISTINCT run_id, z, tx, ty FROM d),
pos AS (SELECT run_id, z, tx, ty, VesselGroup, SUM(counts)::BIGINT AS total FROM d WHERE counts > 0 GROUP BY ALL),
dom AS (SELECT DISTINCT run_id, z - 1 AS pz, tx // 2 AS ptx, ty // 2 AS pty, VesselGroup FROM pos),
ax AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, pz, ptx, pty ORDER BY VesselGroup NULLS LAST) AS band FROM dom)
SELECT t.run_id, t.z, t.tx, t.ty, ax.band::INTEGER AS band, ax.VesselGroup AS category, COALESCE(p.total, 0)::BIGINT AS total
FROM tiles t JOIN ax ON ax.run_id = t.run_id AND ax.pz = t.z - 1 AND ax.ptx = t.tx // 2 AND ax.pty = t.ty // 2
LEFT JOIN pos p ON p.run_id = t.run_id AND p.z = t.z AND p.tx = t.tx AND p.ty = t.ty AND p.VesselGroup IS NOT DISTINCT FROM ax.VesselGroup
"""

DENSE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("z", T.IntegerType()),
    T.StructField("tx", T.IntegerType()), T.StructField("ty", T.IntegerType()),
    T.StructField("band", T.IntegerType()), T.StructField("category", T.StringType()),
    T.StructField("values", T.ArrayType(T.LongType())),
])


def _dense_tile(table: pa.Table) -> pa.Table:
    """One tile's cells -> one north-up dense array per category band (runs on an executor)."""
    t = int(table.column("tile_size")[0].as_py())
    cats = table.column("VesselGroup").combine_chunks().dictionary_encode(null_encoding="encode")
    names, codes = cats.dictionary.to_pylist(), cats.indices.to_numpy()
    vals = table.column("counts").to_numpy().astype(np.int64)
    pixel = (t - 1 - table.column("y").to_numpy().astype(np.int64)) * t + table.column("x").to_numpy()
    used = sorted(np.unique(codes[vals > 0]), key=lambda i: (names[i] is None, names[i] or ""))
    key = [table.column(k)[0].as_py() for k in ("run_id", "z", "tx", "ty")]
    out = {k: [] for k in ("run_id", "z", "tx", "ty", "band", "category", "values")}
    for band, code in enumerate(used, start=1):
        of_band = codes == code
        dense = np.zeros(t * t, dtype=np.int64)
        dense[pixel[of_band]] = vals[of_band]
        for k, v in zip(("run_id", "z", "tx", "ty"), key):
            out[k].append(v)
        out["band"].append(band)
        out["category"].append(names[code])
        out["values"].append(dense)
    return pa.table({
        "run_id": pa.array(out["run_id"], pa.int64()), "z": pa.array(out["z"], pa.int32()),
        "tx": pa.array(out["tx"], pa.int32()), "ty": pa.array(out["ty"], pa.int32()),
        "band": pa.array(out["band"], pa.int32()), "category": pa.array(out["category"], pa.string()),
        "values": pa.array(out["values"], pa.list_(pa.int64())),
    })


def dense_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored tile as full north-up arrays, one per category band, empty cells zero.

    One group is one tile (at most tile_size^2 cells per band), assembled with NumPy.
    """
    cells, runs = _tables(spark, data_dir)
    d = distinct_cells(cells).join(runs.select("run_id", "tile_size"), "run_id")
    return d.groupBy("run_id", "z", "tx", "ty").applyInArrow(_dense_tile, DENSE_SCHEMA)


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied and total tiles per pyramid level of each run, within the run's box."""
    cells, runs = _tables(spark, data_dir)
    base = collapsed_pixels(cells, runs, base_only=True)
    tile = [F.floor(F.col(c) / F.col("tile_size")).alias(t) for c, t in (("gx", "tx"), ("gy", "ty"))]
    tiles = base.join(runs.select("run_id", "tile_size"), "run_id").select("run_id", "z", *tile).distinct()
    # A tile is occupied if any base tile below it is, so no pixels are needed above the base.
    occ = tiles.withColumn("up", F.explode(F.sequence(F.lit(0), "z"))).select(
        "run_id", (F.col("z") - F.col("up")).alias("z"), F.expr("shiftright(tx, up)").alias("tx"),
        F.expr("shiftright(ty, up)").alias("ty")).distinct().groupBy("run_id", "z").agg(F.count(F.lit(1)).alias("occupied"))
    levels = _run_levels(runs).join(runs.select("run_id", "west", "south", "east", "north"), "run_id")
    total = tile_count(levels, F.col("z"), ["run_id"])
    out = _run_levels(runs).join(total, ["run_id", "z"], "left").join(occ, ["run_id", "z"], "left")
    occupied = F.coalesce("occupied", F.lit(0)).cast("bigint")
    return out.select("run_id", "z", occupied.alias("occupied"), F.coalesce("total", F.lit(0)).alias("total"),
                      F.try_divide(occupied.cast("double"), F.col("total").cast("double")).alias("occupancy"))


LEVEL_SUMMARY_SQL = STORED_PIXELS_CTE + """,
lv AS (SELECT DISTINCT run_id, z, gx // t AS tx, gy // t AS ty FROM (
  SELECT l.run_id, l.z, l.gx, l.gy, r.tile_size AS t FROM levels l JOIN render_runs r USING (run_id))),
occ AS (SELECT run_id, z, COUNT(*) AS occupied FROM lv GROUP BY ALL),
dom AS (SELECT run_id, k AS z, (2 ** k)::BIGINT AS n, west, east, south, north
        FROM render_runs, generate_series(0, zoom) AS g(k)),""" + _box_range_ctes("dom") + """,
tot AS (SELECT run_id, z, SUM(CASE WHEN west > east THEN LEAST(n, (n - cw) + (ce + 1)) ELSE GREATEST(ce, cw) - cw + 1 END
                              * (ty1 - ty0 + 1))::BIGINT AS total FROM b GROUP BY ALL)
SELECT d.run_id, d.z::INTEGER AS z, COALESCE(occupied, 0)::BIGINT AS occupied, COALESCE(total, 0)::BIGINT AS total,
       COALESCE(occupied, 0)::DOUBLE / total AS occupancy
FROM (SELECT DISTINCT run_id, z FROM dom) d LEFT JOIN tot USING (run_id, z) LEFT JOIN occ USING (run_id, z)
"""


# --- finished-tile listings and tile lists -------------------------------------------------

def tile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile coordinates parsed from finished-store paths, with the tile key and image path."""
    d = read_table(spark, data_dir, "done_tiles")
    p = d.select("run_id", "path", *parse_tile_store(F.col("path")))
    return p.select("run_id", "path", "z", "tx", "ty", tile_key(F.col("z"), F.col("tx"), F.col("ty")).alias("tile_key"),
                    png_path(F.col("z"), F.col("tx"), F.col("ty")).alias("png_path"))


TILE_KEYS_SQL = """
WITH k AS (SELECT run_id, path, regexp_extract(regexp_replace(path, '/$', ''), '([^/]*)$', 1) AS last FROM done_tiles),
p AS (SELECT run_id, path,
  CASE WHEN regexp_matches(last, '^tile_[0-9]+_[0-9]+_[0-9]+\\.zarr$') THEN TRY_CAST(split_part(split_part(last, '.', 1), '_', 2) AS INTEGER) END AS z,
  CASE WHEN regexp_matches(last, '^tile_[0-9]+_[0-9]+_[0-9]+\\.zarr$') THEN TRY_CAST(split_part(split_part(last, '.', 1), '_', 3) AS INTEGER) END AS tx,
  CASE WHEN regexp_matches(last, '^tile_[0-9]+_[0-9]+_[0-9]+\\.zarr$') THEN TRY_CAST(split_part(split_part(last, '.', 1), '_', 4) AS INTEGER) END AS ty
  FROM k)
SELECT run_id, path,
  CASE WHEN z IS NOT NULL AND tx IS NOT NULL AND ty IS NOT NULL THEN z END AS z,
  CASE WHEN z IS NOT NULL AND tx IS NOT NULL AND ty IS NOT NULL THEN tx END AS tx,
  CASE WHEN z IS NOT NULL AND tx IS NOT NULL AND ty IS NOT NULL THEN ty END AS ty,
  CASE WHEN z IS NOT NULL AND tx IS NOT NULL AND ty IS NOT NULL THEN 'tile_' || z || '_' || tx || '_' || ty END AS tile_key,
  CASE WHEN z IS NOT NULL AND tx IS NOT NULL AND ty IS NOT NULL THEN z || '/' || tx || '/' || ty || '.png' END AS png_path
FROM p
"""


def tile_cover_boxes(spark: SparkSession, data_dir: str, max_zoom: int = 8) -> DataFrame:
    """Tiles covering every named lon/lat box at zooms 0..max_zoom."""
    boxes = read_table(spark, data_dir, "map_boxes").select(
        "box_id", "west", "south", "east", "north", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("_z"))
    return tile_cover(boxes, F.col("_z"), ["box_id"])


def _done_tiles(spark: SparkSession, data_dir: str, runs: DataFrame, cells: DataFrame) -> DataFrame:
    """(run_id, z, tx, ty) listed as finished at the run's own zoom and holding stored cells."""
    listed = tile_keys(spark, data_dir).select("run_id", "z", "tx", "ty").where(F.col("z").isNotNull()).distinct()
    listed = listed.join(runs.select("run_id", F.col("zoom").alias("z")), ["run_id", "z"])
    stored = cells.select("run_id", "z", "tx", "ty").distinct()
    return listed.join(stored, ["run_id", "z", "tx", "ty"], "left_semi")


def run_box_tiles(runs: DataFrame) -> DataFrame:
    """(run_id, z, tx, ty) for every tile of each run's box at its zoom."""
    return tile_cover(runs.select("run_id", "zoom", "west", "south", "east", "north"), F.col("zoom"), ["run_id"])


PENDING_TILES_SQL = "WITH r AS (SELECT run_id, zoom AS z, (2 ** zoom)::BIGINT AS n, west, east, south, north " \
    "FROM render_runs)," + _box_range_ctes("r") + """,
spans AS (SELECT run_id, z, cw AS tx0, n - 1 AS tx1, ty0, ty1 FROM b WHERE west > east
          UNION ALL SELECT run_id, z, 0, LEAST(ce, cw - 1), ty0, ty1 FROM b WHERE west > east AND cw > 0
          UNION ALL SELECT run_id, z, cw, GREATEST(ce, cw), ty0, ty1 FROM b WHERE NOT (west > east)),
tiles AS (SELECT run_id, z, tx, ty FROM spans, generate_series(tx0, tx1) AS gx(tx), generate_series(ty0, ty1) AS gy(ty)),
k AS (SELECT run_id, regexp_extract(regexp_replace(path, '/$', ''), '([^/]*)$', 1) AS last FROM done_tiles),
listed AS (SELECT DISTINCT run_id,
    TRY_CAST(split_part(split_part(last, '.', 1), '_', 2) AS INTEGER) AS z,
    TRY_CAST(split_part(split_part(last, '.', 1), '_', 3) AS INTEGER) AS tx,
    TRY_CAST(split_part(split_part(last, '.', 1), '_', 4) AS INTEGER) AS ty
  FROM k WHERE regexp_matches(last, '^tile_[0-9]+_[0-9]+_[0-9]+\\.zarr$')),
done AS (SELECT l.* FROM listed l WHERE EXISTS (SELECT 1 FROM tile_cells c WHERE c.run_id = l.run_id AND c.z = l.z
                                                AND c.tx = l.tx AND c.ty = l.ty))
SELECT run_id, z::INTEGER AS z, tx::INTEGER AS tx, ty::INTEGER AS ty FROM tiles t
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.run_id = t.run_id AND d.z = t.z AND d.tx = t.tx AND d.ty = t.ty)
"""


def pending_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles of each run's box that still have to be rendered: not listed done with stored cells."""
    cells, runs = _tables(spark, data_dir)
    done = _done_tiles(spark, data_dir, runs, cells)
    return run_box_tiles(runs).join(done, ["run_id", "z", "tx", "ty"], "left_anti")


def resume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the finished-tile listing checked against the stored cells."""
    cells, runs = _tables(spark, data_dir)
    keys = tile_keys(spark, data_dir).join(runs.select("run_id", "zoom"), "run_id")
    listed_all = keys.where(F.col("z").isNotNull()).select("run_id", "zoom", "z", "tx", "ty").distinct()
    listed = listed_all.where(F.col("z") == F.col("zoom")).select("run_id", "z", "tx", "ty")
    other = listed_all.where(F.col("z") != F.col("zoom")).groupBy("run_id").agg(F.count(F.lit(1)).alias("other_zoom"))
    repeats = keys.groupBy("run_id").agg((F.count(F.lit(1)) - F.count_distinct("path")).alias("repeat_listings"))
    per_tile = cells.groupBy("run_id", "z", "tx", "ty").agg(F.count(F.lit(1)).alias("_rows"))
    distinct_rows = cells.distinct().groupBy("run_id", "z", "tx", "ty").agg(F.count(F.lit(1)).alias("_distinct"))
    stored = per_tile.join(distinct_rows, ["run_id", "z", "tx", "ty"])
    tkey = ["run_id", "z", "tx", "ty"]
    both = listed.withColumn("_l", F.lit(1)).join(stored.withColumn("_s", F.lit(1)), tkey, "full")
    agg = both.groupBy("run_id").agg(
        F.count(F.col("_l")).alias("listed"),
        F.count(F.col("_s")).alias("stored"),
        F.count(F.when(F.col("_l").isNotNull() & F.col("_s").isNull(), 1)).alias("listed_empty"),
        F.count(F.when(F.col("_s").isNotNull() & F.col("_l").isNull(), 1)).alias("stored_unlisted"),
        F.count(F.when(F.col("_rows") > F.col("_distinct"), 1)).alias("retried"),
    )
    out = runs.select("run_id").join(agg, "run_id", "left").join(repeats, "run_id", "left").join(other, "run_id", "left")
    cols = ["listed", "stored", "listed_empty", "stored_unlisted", "repeat_listings", "other_zoom", "retried"]
    return out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


RESUME_AUDIT_SQL = """
WITH k AS (
  SELECT d.run_id, d.path, r.zoom,
    regexp_extract(regexp_replace(d.path, '/$', ''), '([^/]*)$', 1) AS last FROM done_tiles d JOIN render_runs r USING (run_id)),
p AS (SELECT run_id, path, zoom,
    CASE WHEN regexp_matches(last, '^tile_[0-9]+_[0-9]+_[0-9]+\\.zarr$') THEN TRY_CAST(split_part(split_part(last, '.', 1), '_', 2) AS INTEGER) END AS z,
    CASE WHEN regexp_matches(last, '^tile_[0-9]+_[0-9]+_[0-9]+\\.zarr$') THEN TRY_CAST(split_part(split_part(last, '.', 1), '_', 3) AS INTEGER) END AS tx,
    CASE WHEN regexp_matches(last, '^tile_[0-9]+_[0-9]+_[0-9]+\\.zarr$') THEN TRY_CAST(split_part(split_part(last, '.', 1), '_', 4) AS INTEGER) END AS ty
  FROM k),
listed AS (SELECT DISTINCT run_id, z, tx, ty FROM p WHERE z = zoom),
other AS (SELECT run_id, COUNT(*) AS n FROM (SELECT DISTINCT run_id, z, tx, ty FROM p WHERE z IS NOT NULL AND z <> zoom) GROUP BY ALL),
rep AS (SELECT run_id, COUNT(*) - COUNT(DISTINCT path) AS n FROM p GROUP BY ALL),
st AS (SELECT run_id, z, tx, ty, COUNT(*) AS nrows FROM tile_cells GROUP BY ALL),
sd AS (SELECT run_id, z, tx, ty, COUNT(*) AS nd FROM (SELECT DISTINCT * FROM tile_cells) GROUP BY ALL),
stored AS (SELECT st.*, sd.nd FROM st JOIN sd USING (run_id, z, tx, ty)),
b AS (SELECT COALESCE(l.run_id, s.run_id) AS run_id, l.z IS NOT NULL AS is_l, s.z IS NOT NULL AS is_s, s.nrows > s.nd AS retried
      FROM listed l FULL JOIN stored s ON l.run_id = s.run_id AND l.z = s.z AND l.tx = s.tx AND l.ty = s.ty),
agg AS (SELECT run_id, SUM(is_l::INT) AS listed, SUM(is_s::INT) AS stored, SUM((is_l AND NOT is_s)::INT) AS listed_empty,
               SUM((is_s AND NOT is_l)::INT) AS stored_unlisted, SUM(COALESCE(retried, false)::INT) AS retried FROM b GROUP BY ALL)
SELECT r.run_id, COALESCE(listed, 0)::BIGINT AS listed, COALESCE(stored, 0)::BIGINT AS stored,
  COALESCE(listed_empty, 0)::BIGINT AS listed_empty, COALESCE(stored_unlisted, 0)::BIGINT AS stored_unlisted,
  COALESCE(rep.n, 0)::BIGINT AS repeat_listings, COALESCE(other.n, 0)::BIGINT AS other_zoom, COALESCE(agg.retried, 0)::BIGINT AS retried
FROM render_runs r LEFT JOIN agg USING (run_id) LEFT JOIN rep USING (run_id) LEFT JOIN other USING (run_id)
"""


def write_pixels(spark: SparkSession, data_dir: str, folder: str | None = None, block_tiles: int = 8) -> DataFrame:
    """Store each run's base raster partitioned by zoom and tile block, then read it back."""
    from trackdensity.sources.pixelstore import read_pixel_store, write_pixel_store

    cells, runs = _tables(spark, data_dir)
    folder = folder or work_folder(spark, "pixels")
    px = cell_pixels(cells, runs, base_only=True).join(runs.select("run_id", "tile_size"), "run_id")
    write_pixel_store(px, folder, block_tiles=block_tiles)
    return read_pixel_store(spark, folder).select("run_id", "z", "gx", "gy", "VesselGroup", "value")



def level_tile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, pyramid level and tile: total count, busiest pixel and positive pixels (categories summed)."""
    cells, runs = _tables(spark, data_dir)
    base = collapsed_pixels(cells, runs, base_only=True)
    lv = pyr.build_pyramid_stored(base, ["run_id"], work_folder(spark, "levels")).join(
        runs.select("run_id", F.col("tile_size").cast("bigint").alias("T")), "run_id")
    return lv.groupBy("run_id", "z", F.floor(F.col("gx") / F.col("T")).cast("int").alias("tx"),
                      F.floor(F.col("gy") / F.col("T")).cast("int").alias("ty")).agg(
        F.sum("value").alias("total"), F.max("value").alias("max_value"), F.count(F.lit(1)).alias("pixels"))


LEVEL_TILE_STATS_SQL = STORED_PIXELS_CTE + """,
lv AS (SELECT run_id, z, gx, gy, SUM(value) AS value FROM levels GROUP BY ALL)
SELECT lv.run_id, lv.z, (gx // r.tile_size)::INTEGER AS tx, (gy // r.tile_size)::INTEGER AS ty,
       SUM(value) AS total, MAX(value) AS max_value, COUNT(*) AS pixels
FROM lv JOIN render_runs r USING (run_id) GROUP BY ALL
"""
