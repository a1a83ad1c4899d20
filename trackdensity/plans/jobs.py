"""End-to-end jobs: preprocess raw tracks, render base rasters, post-process into a pyramid of
coloured tiles, and export images.

The three stages talk only through files, so each can be re-run or resumed alone:

* ``preprocess``: raw lon/lat WKB -> projected GeoParquet, clustered by location;
* ``render``: tracks -> pixel store of one zoom, tile by tile, with a done marker per tile
  written after its pixels, and the run's parameters recorded beside them;
* ``post_process``: pixel store -> every level down to zoom 0 (each written as built), a
  98th-percentile scale per level, and one PNG per occupied tile.
"""

from __future__ import annotations

import json
import logging
import math
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackdensity.functions.grid import Canvas, Window, box_tile_window
from trackdensity.functions.mercator import HALF_WORLD, project_parts
from trackdensity.functions.palette import palette_entries
from trackdensity.operators import pyramid as pyr
from trackdensity.operators import rasterize as rz
from trackdensity.operators import scale as sc
from trackdensity.operators.geometry import extent_columns
from trackdensity.session import target_partitions, work_folder
from trackdensity.sources.cells import cell_pixels, collapsed_pixels
from trackdensity.sources.geoparquet import write_geoparquet
from trackdensity.sources.images import geotiff_tile_writer, packed_pixels, png_tile_writer
from trackdensity.sources.pixelstore import read_pixel_store, write_pixel_store
from trackdensity.sources.storage import exists, full_uri, keep_parameters, read_text, remove_own, write_once
from trackdensity.sources.tables import read_table, table_path
from trackdensity.sources.tracks import MERCATOR_CRS, projected_tracks, read_tracks, source_kind, with_row_id
from trackdensity.sources.wkb import decode_wkb

log = logging.getLogger(__name__)

ATTRS = ["TrackId", "MMSI", "VesselGroup", "TrackStartTime", "TrackEndTime"]
SHIPPED_BOX = (-174.0, 11.0, -60.0, 51.5)  # west, south, east, north of the shipped render extent
DEFAULT_PALETTE = "deep_sea"
DONE_SCHEMA = "square_x int, square_y int, z int, tx int, ty int"


# --- preprocess -------------------------------------------------------------------------------

def preprocess(spark: SparkSession, src: str, dst: str, partitions: int | None = None) -> DataFrame:
    """Tracks of any source kind -> GeoParquet in EPSG:3857 under ``dst``, with all attributes.

    Rows are clustered by location in the written files and each file's extent is kept
    in ``dst/_extents``.  ``partitions`` limits a trial run to the first so many source
    files.  Returns the written table, read back.
    """
    write_geoparquet(projected_tracks(spark, src, partitions), dst, crs=MERCATOR_CRS)
    return spark.read.parquet(dst)


def preprocess_all_sources(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The raw export and the projected tracks as one projected track table that names each row's source."""
    folder = folder or work_folder(spark, "all-sources")
    raw, projected = (projected_tracks(spark, table_path(data_dir, name)).withColumn("source", F.lit(name))
                      for name in ("vessel_tracks", "mercator_tracks"))
    write_geoparquet(raw.unionByName(projected, allowMissingColumns=True), folder, crs=MERCATOR_CRS)
    return spark.read.parquet(folder).select("source", *ATTRS, "geometry", "n_vertices", "xmin", "ymin", "xmax", "ymax")


def preprocess_tracks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The raw export preprocessed into projected, location-clustered GeoParquet (read back)."""
    folder = folder or work_folder(spark, "preprocess")
    out = preprocess(spark, table_path(data_dir, "vessel_tracks"), folder)
    return out.select(*ATTRS, "geometry", "xmin", "ymin", "xmax", "ymax")


def write_geoparquet_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Projected tracks written as clustered GeoParquet to a new folder and read back unchanged."""
    folder = folder or work_folder(spark, "geoparquet")
    src = read_table(spark, data_dir, "mercator_tracks")
    d = decode_wkb(src.withColumn("_wkb", F.col("geometry")), "_wkb", keep=ATTRS + ["geometry"])
    d = d.select(*ATTRS, "geometry", "xmin", "ymin", "xmax", "ymax")
    write_geoparquet(d, folder, crs=MERCATOR_CRS)
    return spark.read.parquet(folder).select(*ATTRS, "geometry")


# --- render -----------------------------------------------------------------------------------

def _drawing_squares(bbox: tuple, zoom: int, side: int) -> dict[tuple[int, int], list[tuple[int, int, int, int]]]:
    """Tile windows (tx0, ty0, tx1, ty1) that cover a box, by the square of side x side tiles they lie in.

    A box across the antimeridian (west > east) has columns at both ends of the map.
    """
    west, south, east, north = bbox
    last = (1 << zoom) - 1
    if west <= east:
        tx0, ty0, tx1, ty1 = box_tile_window(west, south, east, north, zoom)
        columns = [(tx0, tx1)]
    else:
        tx0, ty0, _, ty1 = box_tile_window(west, south, 180.0, north, zoom)
        tx1 = box_tile_window(-180.0, south, east, north, zoom)[2]
        columns = [(0, last)] if tx1 >= tx0 else [(0, tx1), (tx0, last)]
    squares: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {}
    for left, right in columns:
        for i in range(left // side, right // side + 1):
            for j in range(ty0 // side, ty1 // side + 1):
                squares.setdefault((i, j), []).append(
                    (max(left, i * side), max(ty0, j * side), min(right, i * side + side - 1), min(ty1, j * side + side - 1)))
    return squares


def _reaching(window: Window, canvas: Canvas) -> Column:
    """Tracks whose extent in metres comes within two pixels of a pixel window."""
    pixel = 2 * HALF_WORLD / canvas.width
    return ((F.col("xmax") >= -HALF_WORLD + (window.gx0 - 2) * pixel)
            & (F.col("xmin") <= -HALF_WORLD + (window.gx1 + 3) * pixel)
            & (F.col("ymin") <= HALF_WORLD - (window.gy0 - 2) * pixel)
            & (F.col("ymax") >= HALF_WORLD - (window.gy1 + 3) * pixel))


def render(spark: SparkSession, src: str, run_dir: str, zoom: int = 10, bbox: tuple = SHIPPED_BOX,
           tile_size: int = 1024, line_width: float = 1.0, category: str | None = "VesselGroup",
           run_id: int = 0, density: bool = False, square_tiles: int = 128) -> DataFrame:
    """Render the tiles covering ``bbox`` at ``zoom`` into ``run_dir`` and return the run's pixels.

    A category column (when present in the input) gives per-category counts and overrides
    ``line_width``; otherwise width 0 gives counts and a positive width anti-aliased coverage:
    the largest of any track, or with ``density`` the sum over tracks.

    Tiles are drawn in squares of ``square_tiles`` a side.  A square's pixels are stored as one block
    before its done markers, and a run with the same parameters goes on with the squares
    not yet marked.  Different parameters for an existing run are rejected.
    """
    params = {"src": src, "zoom": zoom, "bbox": list(bbox), "tile_size": tile_size, "line_width": line_width,
              "category": category, "run_id": run_id, "density": density, "square_tiles": square_tiles}
    keep_parameters(spark, os.path.join(run_dir, "params.json"), params)

    kind = source_kind(spark, src)
    columns = read_tracks(spark, src)[0].columns if kind == "gpkg" else spark.read.parquet(src).columns
    use_cat = bool(category) and category in columns
    if category and not use_cat:
        log.warning("category column %s not in %s; rendering plain counts", category, src)
    if use_cat and line_width > 0:
        log.warning("category %s disables line width %s: rendering counts", category, line_width)
    counts = use_cat or line_width == 0
    # Stored extents (as written by preprocess) let the scan skip files before any decoding.
    stored_extent = kind == "geoparquet" and all(c in columns for c in ("xmin", "ymin", "xmax", "ymax"))
    canvas = Canvas.world(zoom, tile_size)

    keep = ["VesselGroup"] if use_cat else ["row_id"] if density and not counts else []

    def pieces_of(tiles: tuple[int, int, int, int]) -> DataFrame:
        tx0, ty0, tx1, ty1 = tiles
        window = Window(tx0 * tile_size, ty0 * tile_size, (tx1 + 1) * tile_size - 1, (ty1 + 1) * tile_size - 1)
        near = _reaching(window, canvas)
        tracks, crs = read_tracks(spark, src, keep=[category] if use_cat else [], render_input=True,
                                  where=near if stored_extent else None)
        if crs != MERCATOR_CRS:
            # Project, then recompute the extent in metres for the window test below.
            tracks = tracks.withColumn("parts", project_parts("parts")).drop("xmin", "ymin", "xmax", "ymax")
            tracks = tracks.select("*", *extent_columns("parts"))
        tracks = with_row_id(tracks.where(near)) if "row_id" in keep else tracks.where(near)
        tracks = tracks.select("geom_type", "parts", *(F.col(f"`{category}`").cast("string").alias(c) if use_cat else c for c in keep))
        if counts:
            return rz.line_pieces(tracks, canvas, window, keep, tile_size)
        return rz.coverage_pieces(tracks, canvas, line_width, window, keep, tile_size)

    def draw(pieces: DataFrame) -> DataFrame:
        if counts:
            return rz.draw_counts(pieces, keep, cell=tile_size)
        if density:
            return rz.draw_density(pieces, line_width, "row_id", cell=tile_size)
        return rz.draw_coverage(pieces, line_width, cell=tile_size)

    store, done_path = os.path.join(run_dir, "pixels"), os.path.join(run_dir, "done")
    finished = set()
    if exists(spark, done_path):
        done = spark.read.schema(DONE_SCHEMA).parquet(done_path)
        finished = {(r.square_x, r.square_y) for r in done.select("square_x", "square_y").distinct().collect()}
    pending = {at: windows for at, windows in _drawing_squares(bbox, zoom, square_tiles).items() if at not in finished}
    if pending:
        # The tracks are read once; each square then reads only its own pieces.
        folder = work_folder(spark, "pieces")
        whole = reduce(DataFrame.unionByName, map(pieces_of, _drawing_squares(bbox, zoom, 1 << zoom)[(0, 0)]))
        whole = whole.withColumns({f"square_{c}": F.floor(F.col(f"cell_{c}") / square_tiles).cast("int") for c in "xy"})
        asked = F.broadcast(spark.createDataFrame(list(pending), "square_x int, square_y int"))
        whole.join(asked, ["square_x", "square_y"], "left_semi").write.partitionBy("square_x", "square_y").parquet(folder)
        whole = spark.read.schema(whole.schema).parquet(folder)
    for (i, j), windows in sorted(pending.items()):
        drawn = draw(whole.where((F.col("square_x") == i) & (F.col("square_y") == j)))
        pixels = drawn.select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit(zoom).alias("z"), "gx", "gy",
                              F.col("VesselGroup") if use_cat else F.lit(None).cast("string").alias("VesselGroup"), "value",
                              F.lit(tile_size).alias("tile_size"))
        write_pixel_store(pixels, store, block=(run_id, zoom, f"square_{i}_{j}"))
        rows = [(i, j, tx0, tx1, ty0, ty1) for tx0, ty0, tx1, ty1 in windows]
        tiles = spark.createDataFrame(rows, "square_x int, square_y int, tx0 int, tx1 int, ty0 int, ty1 int")
        tiles = tiles.withColumn("tx", F.explode(F.sequence("tx0", "tx1"))).withColumn("ty", F.explode(F.sequence("ty0", "ty1")))
        tiles.select("square_x", "square_y", F.lit(zoom).alias("z"), "tx", "ty").coalesce(1).write.mode("append").parquet(done_path)
    if pending:
        remove_own(spark, folder)
    return read_pixel_store(spark, store, value_type=T.LongType() if counts else T.DoubleType()).where(
        F.col("run_id") == run_id).select("z", "gx", "gy", "VesselGroup", "value")


def render_tiles(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The shipped render: per-category counts at zoom 10, 1024-pixel tiles, over the shipped box."""
    run_dir = run_dir or work_folder(spark, "render")
    return render(spark, table_path(data_dir, "mercator_tracks"), run_dir, zoom=10, bbox=SHIPPED_BOX,
                  tile_size=1024, line_width=1.0, category="VesselGroup")


def render_coverage_tiles(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Anti-aliased width-1 coverage without categories at zoom 10 over the shipped box."""
    run_dir = run_dir or work_folder(spark, "render-coverage")
    out = render(spark, table_path(data_dir, "mercator_tracks"), run_dir, zoom=10, bbox=SHIPPED_BOX,
                 tile_size=1024, line_width=1.0, category=None)
    return out.select("z", "gx", "gy", "value")


def render_density_tiles(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Mass-following density at zoom 10 over the shipped box: coverage at width 1/sqrt(2), summed over tracks."""
    run_dir = run_dir or work_folder(spark, "render-density")
    out = render(spark, table_path(data_dir, "mercator_tracks"), run_dir, zoom=10, bbox=SHIPPED_BOX,
                 tile_size=1024, line_width=1 / math.sqrt(2), category=None, density=True)
    return out.select("z", "gx", "gy", "value")


def regional_render(spark: SparkSession, data_dir: str, box_id: int = 103, run_dir: str | None = None) -> DataFrame:
    """One named box rendered at zoom 10 with 256-pixel tiles straight from the raw lon/lat export."""
    from trackdensity.plans.tracks import named_box

    run_dir = run_dir or work_folder(spark, "regional")
    box = named_box(spark, data_dir, box_id)
    out = render(spark, table_path(data_dir, "vessel_tracks"), run_dir, zoom=10, bbox=box, tile_size=256,
                 line_width=0.0, category=None)
    return out.select("z", "gx", "gy", "value")


# --- resume stored runs -----------------------------------------------------------------------

RESUME_KEYS = ("zoom", "tile_size", "line_width", "category_column", "west", "south", "east", "north")


def check_resume_parameters(runs: DataFrame, requested: dict[int, dict]) -> None:
    """Raise when a requested resume differs from the run's recorded parameters.

    ``requested`` maps run_id to the parameters the caller wants to resume with (any of
    ``RESUME_KEYS``); only those runs' rows are read.
    """
    if not requested:
        return
    recorded = {r.run_id: r.asDict() for r in runs.where(F.col("run_id").isin(list(requested))).collect()}
    for run_id, params in requested.items():
        if run_id not in recorded:
            raise ValueError(f"run {run_id} has no recorded parameters")
        diff = {k: (v, recorded[run_id][k]) for k, v in params.items() if k in RESUME_KEYS and recorded[run_id][k] != v}
        if diff:
            raise ValueError(f"run {run_id} resume parameters differ from the recorded ones: {diff}")


def resume_render(spark: SparkSession, data_dir: str, folder: str | None = None,
                  requested: dict[int, dict] | None = None) -> DataFrame:
    """Finish every stored run: keep its done tiles, render the rest of its box, return the whole raster.

    ``requested`` (run_id -> parameters) makes the job refuse to resume a run whose
    recorded parameters differ; so does a second call on a ``folder`` begun with others.
    Runs sharing (zoom, tile size, category use) share one rasterisation of the tiles that any
    of them still needs; its pixels then go to each run that needs their tile.  New pixels are
    written before their done markers.
    """
    from trackdensity.plans.stored import _done_tiles, run_box_tiles
    from trackdensity.plans.tracks import mercator_tracks
    from trackdensity.functions.tiles import box_tile_ranges

    folder = folder or work_folder(spark, "resume")
    cells, runs = read_table(spark, data_dir, "tile_cells"), read_table(spark, data_dir, "render_runs")
    check_resume_parameters(runs, requested or {})
    keep_parameters(spark, os.path.join(folder, "params.json"),
                    {str(r.run_id): [r[k] for k in RESUME_KEYS] for r in runs.collect()})
    runs = runs.withColumn("has_cat", F.col("category_column").isNotNull())
    done = _done_tiles(spark, data_dir, runs, cells)
    t_of = runs.select("run_id", F.col("tile_size").cast("bigint").alias("_T"))
    kept = cell_pixels(cells, runs, base_only=True).join(t_of, "run_id").withColumn(
        "tx", F.floor(F.col("gx") / F.col("_T")).cast("int")).withColumn("ty", F.floor(F.col("gy") / F.col("_T")).cast("int"))
    kept = kept.join(done, ["run_id", "z", "tx", "ty"], "left_semi").select(
        "run_id", "z", "gx", "gy", "VesselGroup", "value")
    pending = run_box_tiles(runs).join(done, ["run_id", "z", "tx", "ty"], "left_anti")
    # Parameter sets and their union tile windows: a handful of configuration rows.
    ranges = box_tile_ranges(runs.select("run_id", "zoom", "tile_size", "has_cat", "west", "south", "east", "north"),
                             F.col("zoom"), ["run_id", "tile_size", "has_cat"])
    sets = ranges.groupBy("z", "tile_size", "has_cat").agg(
        F.min("tx0").alias("tx0"), F.max("tx1").alias("tx1"), F.min("ty0").alias("ty0"), F.max("ty1").alias("ty1")).collect()
    tracks = mercator_tracks(spark, data_dir, ["VesselGroup"])
    parts = []
    for s in sets:
        t = int(s.tile_size)
        canvas = Canvas.world(int(s.z), t)
        window = Window(int(s.tx0) * t, int(s.ty0) * t, (int(s.tx1) + 1) * t - 1, (int(s.ty1) + 1) * t - 1)
        these = pending.join(runs.where((F.col("zoom") == int(s.z)) & (F.col("tile_size") == t)
                                        & (F.col("has_cat") == bool(s.has_cat))).select("run_id"), "run_id", "left_semi")
        grouped = tracks.where(_reaching(window, canvas)).withColumn(
            "VesselGroup", F.col("VesselGroup") if s.has_cat else F.lit(None).cast("string"))
        pieces = rz.line_pieces(grouped, canvas, window, ["VesselGroup"], t)
        asked = these.select(F.col("tx").cast("bigint").alias("cell_x"), F.col("ty").cast("bigint").alias("cell_y")).distinct()
        pixels = rz.draw_counts(rz.stored_pieces(pieces.join(asked, rz.PLACE)), ["VesselGroup"], cell=t)
        parts.append(pixels.withColumns({"tx": F.floor(F.col("gx") / t).cast("int"), "ty": F.floor(F.col("gy") / t).cast("int")})
                     .join(these, ["tx", "ty"]))
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("z", T.IntegerType()),
                           T.StructField("gx", T.LongType()), T.StructField("gy", T.LongType()),
                           T.StructField("VesselGroup", T.StringType()), T.StructField("value", T.LongType())])
    new = spark.createDataFrame([], schema)
    for p in parts:
        new = new.unionByName(p.select(*schema.fieldNames()))
    new = write_once(new, os.path.join(folder, "pixels"))
    write_once(pending, os.path.join(folder, "done"))
    return kept.unionByName(new)


# --- post-process and images --------------------------------------------------------------------

def named_palette(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    pal = read_table(spark, data_dir, "palettes").where(F.col("palette") == name)
    return palette_entries(pal).drop("palette")


def background_colour(entries: DataFrame) -> tuple[int, int, int]:
    """Entry 0's RGB: a single parameter row of the 256-entry palette, read on the driver."""
    row = entries.where(F.col("entry") == 0).select("r", "g", "b").first()
    if row is None:
        raise ValueError("palette has no entry 0")
    return int(row.r), int(row.g), int(row.b)


def _colour_pixels(px: DataFrame, scales: DataFrame, entries: DataFrame, keys: list[str]) -> DataFrame:
    """Pixel RGBA on the log scale of its level (palette lookup through a 256-row broadcast)."""
    idx = px.join(F.broadcast(scales), keys).withColumn(  # one row per run and level
        "entry", sc.color_index(sc.normalize_log(F.col("value"), F.col("scale_max"))))
    return idx.join(F.broadcast(entries), "entry")  # 256 rows by construction


TILE = ["run_id", "z", "tx", "ty"]
PNG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("z", T.IntegerType()), T.StructField("tx", T.IntegerType()),
    T.StructField("ty", T.IntegerType()), T.StructField("path", T.StringType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("opaque", T.LongType()),
])

TIFF_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("z", T.IntegerType()), T.StructField("tx", T.IntegerType()),
    T.StructField("ty", T.IntegerType()), T.StructField("band", T.IntegerType()), T.StructField("path", T.StringType()),
    T.StructField("band_name", T.StringType()), T.StructField("left", T.DoubleType()), T.StructField("top", T.DoubleType()),
    T.StructField("pixel_size", T.DoubleType()), T.StructField("total", T.DoubleType()),
])


def write_pngs(coloured: DataFrame, root: str, background: tuple[int, int, int]) -> DataFrame:
    """One PNG per tile of coloured pixels (run_id, z, gx, gy, tile_size, r, g, b, a).

    Each pixel travels to its tile's task as two integers, its position in the tile and
    its packed RGBA, together with its neighbours in one row.
    """
    t = F.col("tile_size").cast("bigint")
    rgba = (F.col("r").cast("bigint") + F.col("g") * 256 + F.col("b") * 65536 + F.col("a").cast("bigint") * 16777216)
    tiles = coloured.select(
        F.col("run_id").cast("bigint").alias("run_id"), F.col("z").cast("int").alias("z"), F.floor(F.col("gx") / t).cast("int").alias("tx"), F.floor(F.col("gy") / t).cast("int").alias("ty"),
        F.col("tile_size").cast("int").alias("tile_size"),
        ((F.col("gy") % t) * t + F.col("gx") % t).cast("int").alias("pix"), rgba.alias("rgba"))
    packed = tiles.mapInArrow(packed_pixels(["run_id", "z", "tx", "ty", "tile_size"], {"pix": "<i4", "rgba": "<u4"}),
                              "run_id long, z int, tx int, ty int, tile_size int, pix binary, rgba binary")
    # Encoding an image takes the same time however few bytes its pixels are, so tasks are not merged by size.
    return packed.repartition(target_partitions(coloured.sparkSession), *TILE).groupBy(*TILE).applyInArrow(
        png_tile_writer(full_uri(coloured.sparkSession, root), background), PNG_SCHEMA)


def level_images(levels: DataFrame, tile_size: int, entries: DataFrame, root: str) -> DataFrame:
    """One PNG per occupied tile and level of a map (z, gx, gy, value), each level on its own log scale."""
    px = levels.select(F.lit(0).cast("bigint").alias("run_id"), "z", "gx", "gy", "value", F.lit(tile_size).alias("tile_size"))
    scales = sc.robust_max(px, ["run_id", "z"]).select("run_id", "z", "scale_max")
    return write_pngs(_colour_pixels(px, scales, entries, ["run_id", "z"]), root, background_colour(entries))


def png_tiles(spark: SparkSession, data_dir: str, folder: str | None = None, palette: str = DEFAULT_PALETTE) -> DataFrame:
    """One north-up RGBA PNG per occupied base tile of each stored run (log scale, run's p98)."""
    folder = folder or work_folder(spark, "png")
    cells, runs = read_table(spark, data_dir, "tile_cells"), read_table(spark, data_dir, "render_runs")
    base = collapsed_pixels(cells, runs, base_only=True)
    scales = sc.with_default_scale(sc.robust_max(base, ["run_id"]), runs.select("run_id"), ["run_id"])
    px = base.join(runs.select("run_id", "tile_size"), "run_id")
    entries = named_palette(spark, data_dir, palette)
    out = write_pngs(_colour_pixels(px, scales, entries, ["run_id"]), folder, background_colour(entries))
    return write_once(out, os.path.join(folder, "_tiles"))


LEVEL_SCHEMA = "run_id long, z int, tx int, ty int, band int, level int, path string, side int, total double, max_value double"


def write_geotiffs(pixels: DataFrame, root: str, levels: bool = False) -> DataFrame:
    """One GeoTIFF with overviews per tile of category pixels (run_id, z, gx, gy, VesselGroup, value, tile_size).

    Lists the bands written or, with ``levels``, every band on every level of the files.
    """
    t = F.col("tile_size").cast("bigint")
    tiles = pixels.select(
        F.col("run_id").cast("bigint").alias("run_id"), F.col("z").cast("int").alias("z"),
        *(F.floor(F.col(f"g{c}") / t).cast("int").alias(f"t{c}") for c in "xy"), F.col("tile_size").cast("int").alias("tile_size"),
        F.col("VesselGroup").alias("category"), ((F.col("gy") % t) * t + F.col("gx") % t).cast("int").alias("pix"),
        F.col("value").cast("double").alias("value"))
    packed = tiles.mapInArrow(packed_pixels([*TILE, "tile_size", "category"], {"pix": "<i4", "value": "<f8"}),
                              "run_id long, z int, tx int, ty int, tile_size int, category string, pix binary, value binary")
    return packed.repartition(target_partitions(pixels.sparkSession), *TILE).groupBy(*TILE).applyInArrow(
        geotiff_tile_writer(full_uri(pixels.sparkSession, root), levels), LEVEL_SCHEMA if levels else TIFF_SCHEMA)


def export_geotiffs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every stored base tile as a float32 GeoTIFF in EPSG:3857, one band per category."""
    folder = folder or work_folder(spark, "tiff")
    cells, runs = read_table(spark, data_dir, "tile_cells"), read_table(spark, data_dir, "render_runs")
    px = cell_pixels(cells, runs, base_only=True).join(runs.select("run_id", "tile_size"), "run_id")
    out = write_geotiffs(px, folder).withColumn("total", F.col("total").cast("bigint"))
    return write_once(out, os.path.join(folder, "_bands"))


def cloud_geotiffs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stored base tiles as GeoTIFFs with overviews: what a viewer finds on each level of each band.

    A zoomed-out map is read from the overviews, so it costs a few kilobytes per file.
    """
    folder = folder or work_folder(spark, "cloud-tiff")
    cells, runs = read_table(spark, data_dir, "tile_cells"), read_table(spark, data_dir, "render_runs")
    px = cell_pixels(cells, runs, base_only=True).join(runs.select("run_id", "tile_size"), "run_id")
    return write_once(write_geotiffs(px, folder, levels=True), os.path.join(folder, "_levels"))


def post_process(spark: SparkSession, base: DataFrame, tile_sizes: DataFrame, levels_of: DataFrame, out_dir: str,
                 entries: DataFrame, keep_levels: bool = True, cogs: DataFrame | None = None) -> DataFrame:
    """Pyramid, per-level p98 scale and PNGs for base pixels (run_id, z, gx, gy, value).

    ``tile_sizes`` gives each run's tile size, ``levels_of`` every (run_id, z) level that
    must get a scale.  Every level is written under ``out_dir/levels`` as it is built; without
    ``keep_levels`` only the base stays there.  ``cogs`` are category pixels to export as
    GeoTIFFs.  A stopped call can be repeated: what it had finished is kept.
    """
    tiles_path, bands_path = os.path.join(out_dir, "_tiles"), os.path.join(out_dir, "_bands")
    if cogs is not None:
        write_once(write_geotiffs(cogs, os.path.join(out_dir, "images")), bands_path)
    if exists(spark, tiles_path):
        return spark.read.parquet(tiles_path)
    passing = None if keep_levels else work_folder(spark, "levels")
    levels = pyr.build_pyramid_stored(base, ["run_id"], os.path.join(out_dir, "levels"), derived_folder=passing)
    scales = sc.with_default_scale(sc.robust_max(levels, ["run_id", "z"]), levels_of, ["run_id", "z"])
    px = levels.join(tile_sizes, "run_id")
    pngs = write_pngs(_colour_pixels(px, scales, entries, ["run_id", "z"]), os.path.join(out_dir, "images"),
                      background_colour(entries))
    t = F.col("tile_size").cast("bigint")
    stats = px.groupBy("run_id", "z", F.floor(F.col("gx") / t).cast("int").alias("tx"),
                       F.floor(F.col("gy") / t).cast("int").alias("ty")).agg(
        F.count(F.lit(1)).alias("occupied"), F.sum("value").alias("total"))
    out = pngs.select("run_id", "z", "tx", "ty", "path").join(stats, ["run_id", "z", "tx", "ty"]).join(
        scales.select("run_id", "z", "scale_max"), ["run_id", "z"])
    tiles = write_once(out.select("run_id", "z", "tx", "ty", "path", "scale_max", "occupied", "total"), tiles_path)
    if passing is not None and exists(spark, passing):
        remove_own(spark, passing)
    return tiles


def post_process_folders(spark: SparkSession, run_dirs: list[str], entries: DataFrame, out_dir: str,
                         base_zoom: int | None = None, geotiffs: bool = True, keep_levels: bool = False) -> DataFrame:
    """Post-process the runs that :func:`render` left in ``run_dirs``; list every raster and image that stays.

    Zoom and tile size come from each folder's recorded parameters.  A ``base_zoom`` below a
    run's own zoom starts from that coarser level.  Runs must have different run_ids, and a stopped call can be repeated
    with the same parameters only.  Returns run_id, kind (raster, tiff or
    png), z, tx, ty, path under ``out_dir/images/<run_id>``, the tile's total and a PNG's scale_max.
    """
    by_category, settings = [], []
    recorded = [json.loads(read_text(spark, os.path.join(run_dir, "params.json"))) for run_dir in run_dirs]
    if len({params["run_id"] for params in recorded}) < len(recorded):
        raise ValueError(f"runs share a run_id: {[params['run_id'] for params in recorded]}")
    keep_parameters(spark, os.path.join(out_dir, "params.json"), {
        "run_dirs": run_dirs, "runs": recorded, "base_zoom": base_zoom, "geotiffs": geotiffs, "keep_levels": keep_levels,
        "palette": [list(r) for r in entries.orderBy("entry").collect()]})  # 256 rows
    for run_dir, params in zip(run_dirs, recorded):
        zoom = params["zoom"] if base_zoom is None else base_zoom
        if zoom > params["zoom"]:
            raise ValueError(f"{run_dir} was rendered at zoom {params['zoom']}, below {zoom}")
        px = read_pixel_store(spark, os.path.join(run_dir, "pixels"), z=params["zoom"]).where(F.col("run_id") == params["run_id"])
        px = px.select("run_id", F.lit(zoom).alias("z"), "VesselGroup", "value", "tile_size",
                       *(F.shiftright(c, params["zoom"] - zoom).alias(c) for c in ("gx", "gy")))
        if zoom < params["zoom"]:
            px = px.groupBy("run_id", "z", "gx", "gy", "VesselGroup", "tile_size").agg(F.sum("value").alias("value"))
        by_category.append(px)
        settings.append((params["run_id"], zoom, params["tile_size"]))
    pixels = reduce(DataFrame.unionByName, by_category)
    runs = spark.createDataFrame(settings, "run_id long, zoom int, tile_size int")
    base = pixels.groupBy("run_id", "z", "gx", "gy").agg(F.sum("value").alias("value"))
    levels_of = runs.select("run_id", F.explode(F.sequence(F.lit(0), "zoom")).alias("z"))
    tiles = post_process(spark, base, runs.select("run_id", "tile_size"), levels_of, out_dir, entries, keep_levels,
                         pixels if geotiffs else None)
    none = F.lit(None)
    rasters = tiles if keep_levels else tiles.join(runs.select("run_id", F.col("zoom").alias("z")), ["run_id", "z"], "left_semi")
    key = ["run_id", "z", "tx", "ty"]
    out = tiles.where("total > 0").select(*key, F.lit("png").alias("kind"), "path", "total", "scale_max").unionByName(
        rasters.where("total > 0").select(*key, F.lit("raster").alias("kind"), none.cast("string").alias("path"), "total",
                                          none.cast("double").alias("scale_max")))
    if geotiffs:
        bands = spark.read.parquet(os.path.join(out_dir, "_bands")).groupBy(*key, "path").agg(
            F.sum("total").cast(tiles.schema["total"].dataType).alias("total"))
        out = out.unionByName(bands.where("total > 0").select(*key, F.lit("tiff").alias("kind"), "path", "total",
                                                              none.cast("double").alias("scale_max")))
    return out.select("run_id", "kind", "z", "tx", "ty", "path", "total", "scale_max")


def post_process_run(spark: SparkSession, data_dir: str, folder: str | None = None, keep_levels: bool = True,
                     cogs: bool = False, palette: str = DEFAULT_PALETTE) -> DataFrame:
    """Every stored run post-processed: pyramid to zoom 0, p98 per level and a PNG per occupied tile."""
    folder = folder or work_folder(spark, "post")
    keep_parameters(spark, os.path.join(folder, "params.json"),
                    {"data_dir": data_dir, "keep_levels": keep_levels, "cogs": cogs, "palette": palette})
    cells, runs = read_table(spark, data_dir, "tile_cells"), read_table(spark, data_dir, "render_runs")
    base = collapsed_pixels(cells, runs, base_only=True)
    levels_of = runs.select("run_id", F.explode(F.sequence(F.lit(0), F.col("zoom"))).alias("z"))
    tiffs = None
    if cogs:
        tiffs = cell_pixels(cells, runs, base_only=True).join(runs.select("run_id", "tile_size"), "run_id")
    return post_process(spark, base, runs.select("run_id", "tile_size"), levels_of, folder,
                        named_palette(spark, data_dir, palette), keep_levels, tiffs)


# --- the chained pipeline -------------------------------------------------------------------------

def density_maps(spark: SparkSession, raw_path: str, palettes_path: str, out_dir: str, zoom: int = 7,
                 tile_size: int = 1024, bbox: tuple = SHIPPED_BOX, category: str | None = "VesselGroup",
                 palette: str = DEFAULT_PALETTE) -> DataFrame:
    """Raw export -> projected tracks -> base rasters -> pyramid and coloured tiles, under ``out_dir``.

    Re-running after a stop skips what is finished: the track table, squares of tiles of the
    render, and levels of the pyramid.
    """
    keep_parameters(spark, os.path.join(out_dir, "params.json"), {
        "raw_path": raw_path, "palettes_path": palettes_path, "zoom": zoom, "tile_size": tile_size, "bbox": list(bbox),
        "category": category, "palette": palette})
    tracks_dir, run_dir, post_dir = (os.path.join(out_dir, name) for name in ("tracks", "run", "post"))
    if not exists(spark, tracks_dir):
        preprocess(spark, raw_path, tracks_dir)
    store = render(spark, tracks_dir, run_dir, zoom=zoom, bbox=bbox, tile_size=tile_size, line_width=1.0, category=category)
    base = store.groupBy(F.lit(0).cast("bigint").alias("run_id"), "z", "gx", "gy").agg(F.sum("value").alias("value"))
    runs = spark.createDataFrame([(0, tile_size)], "run_id long, tile_size int")
    levels_of = runs.select("run_id", F.explode(F.sequence(F.lit(0), F.lit(zoom))).alias("z"))
    pal = spark.read.parquet(palettes_path).where(F.col("palette") == palette)
    return post_process(spark, base, runs, levels_of, post_dir, palette_entries(pal).drop("palette"))


def density_maps_end_to_end(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The three stages chained over the raw export with the stored palettes."""
    folder = folder or work_folder(spark, "density-maps")
    return density_maps(spark, table_path(data_dir, "vessel_tracks"), table_path(data_dir, "palettes"), folder)

