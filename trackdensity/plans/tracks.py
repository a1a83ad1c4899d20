"""Jobs over track tables: the raw lon/lat export (``vessel_tracks``) and projected tracks
(``mercator_tracks``, GeoParquet in EPSG:3857).

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  WKB is decoded once
per row in an Arrow batch step; all later work is Spark expressions and aggregates.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.functions.grid import Canvas
from trackdensity.functions.mercator import (HALF_WORLD, lat_to_y_value, lon_to_x_value, project_parts,
                                             x_to_lon, y_to_lat)
from trackdensity.operators import rasterize as rz
from trackdensity.operators.geometry import (LINE_TYPES, count_dateline_jumps, explode_vertices, is_line,
                                             parts_meet_box)
from trackdensity.operators.tilejoin import track_tiles
from trackdensity.session import work_folder
from trackdensity.sources.storage import write_once
from trackdensity.sources.tables import read_table, table_path
from trackdensity.sources.tracks import RAW_CRS, normalize_columns, read_geoparquet, with_row_id
from trackdensity.sources.wkb import decode_wkb

log = logging.getLogger(__name__)

ATTRS = ["TrackId", "MMSI", "VesselGroup", "TrackStartTime", "TrackEndTime"]


def raw_tracks(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Decoded raw export (lon/lat degrees)."""
    return decode_wkb(read_table(spark, data_dir, "vessel_tracks"), "Shape", keep=keep)


def mercator_tracks(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Decoded projected tracks (metres)."""
    df, _ = read_geoparquet(spark, table_path(data_dir, "mercator_tracks"), keep=keep)
    return df


def named_box(spark: SparkSession, data_dir: str, box_id: int) -> tuple[float, float, float, float]:
    """One named box's (west, south, east, north): a single parameter row read on the driver."""
    row = read_table(spark, data_dir, "map_boxes").where(F.col("box_id") == box_id).first()
    if row is None or None in (row.west, row.south, row.east, row.north):
        raise ValueError(f"box {box_id} is missing or unset")
    return row.west, row.south, row.east, row.north


def projected_box(west: float, south: float, east: float, north: float) -> tuple[float, float, float, float]:
    """A lon/lat box as a metre rectangle (xmin, ymin, xmax, ymax); latitude clamped, longitude unwrapped."""
    return lon_to_x_value(west), lat_to_y_value(south), lon_to_x_value(east), lat_to_y_value(north)


# --- columns and vertices ---------------------------------------------------------------------

def normalize_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both track tables tidied to one column layout and stacked, tagged with their source."""
    out = None
    for name in ("vessel_tracks", "mercator_tracks"):
        df = normalize_columns(read_table(spark, data_dir, name))
        df = df.select(F.lit(name).alias("source"), *ATTRS, "geometry")
        out = df if out is None else out.unionByName(df)
    return out


def to_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the raw export projected to Web Mercator metres."""
    t = raw_tracks(spark, data_dir, ["TrackId"])
    t = t.select("TrackId", project_parts("parts").alias("parts"))
    return explode_vertices(t, ["TrackId"])


def to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the projected tracks back in longitude and latitude degrees."""
    v = explode_vertices(mercator_tracks(spark, data_dir, ["TrackId"]), ["TrackId"])
    return v.select("TrackId", "part", "seq", x_to_lon("x").alias("lon"), y_to_lat("y").alias("lat"))


def explode_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the projected tracks as one coordinate row."""
    return explode_vertices(mercator_tracks(spark, data_dir, ["TrackId"]), ["TrackId"])


def to_pixel(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 1024) -> DataFrame:
    """Every projected vertex binned into its world-grid pixel and tile (off-grid vertices dropped)."""
    cv = Canvas.world(zoom, tile_size)
    v = explode_vertices(mercator_tracks(spark, data_dir, ["TrackId"]), ["TrackId"])
    v = v.select("TrackId", "part", "seq", cv.bin_x("x").alias("gx"), cv.bin_y("y").alias("gy"))
    v = v.where(cv.full_window.contains(F.col("gx"), F.col("gy")))
    return v.select("*", F.floor(F.col("gx") / tile_size).cast("int").alias("tx"),
                    F.floor(F.col("gy") / tile_size).cast("int").alias("ty"))


# --- decoding and checks ----------------------------------------------------------------------

def decode_wkb_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export's WKB decoded: type, dimensions, parts, vertices and extent per row."""
    d = raw_tracks(spark, data_dir, ["TrackId", "MMSI", "VesselGroup"])
    return d.select("TrackId", "MMSI", "VesselGroup", "geom_type", "has_z", "has_m", "n_parts", "n_vertices",
                    "xmin", "ymin", "xmax", "ymax", F.lit(RAW_CRS).alias("srid"))


def read_geoparquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected track file scanned as GeoParquet: attributes, footer CRS and decoded shape summary."""
    df, crs = read_geoparquet(spark, table_path(data_dir, "mercator_tracks"), keep=ATTRS)
    return df.select(*ATTRS, F.lit(crs).cast("int").alias("crs"), "geom_type", "n_parts", "n_vertices")


def read_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both track tables loaded by kind into one form with recomputed extents and their CRS."""
    from trackdensity.sources.tracks import read_tracks

    out = None
    for name in ("vessel_tracks", "mercator_tracks"):
        df, crs = read_tracks(spark, table_path(data_dir, name), keep=["TrackId", "VesselGroup"], render_input=True)
        df = df.select(F.lit(name).alias("source"), "TrackId", "VesselGroup", F.lit(crs).cast("int").alias("crs"),
                       "n_vertices", "xmin", "ymin", "xmax", "ymax")
        out = df if out is None else out.unionByName(df)
    return out


def validation_reasons(d: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a decoded raw row breaks, or null when fit to draw."""
    flat = F.flatten(F.col("parts"))
    bad_coord = F.exists(flat, lambda v: ~v["x"].between(-180.0, 180.0) | ~v["y"].between(-90.0, 90.0))
    has_pair = F.exists(F.col("parts"), lambda p: F.size(p) >= 2)
    reason = (
        F.when(F.col("wkb_ok").isNull(), F.lit("null_shape"))
        .when(~F.col("wkb_ok"), F.lit("bad_wkb"))
        .when(~F.col("geom_type").isin(*LINE_TYPES), F.lit("wrong_type"))
        .when(F.coalesce(F.col("n_vertices"), F.lit(0)) == 0, F.lit("empty"))
        .when(~has_pair, F.lit("single_vertex"))
        .when(bad_coord, F.lit("bad_coordinate"))
        .when(F.col("TrackStartTime").isNull() | F.col("TrackEndTime").isNull()
              | (F.col("TrackEndTime") < F.col("TrackStartTime")), F.lit("bad_times"))
    )
    return d.withColumn("reason", reason)


def validate_tracks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Check every raw row; rows unfit for drawing go to a quarantine table with their reason.

    Writes ``quarantine/`` and ``clean/`` under ``folder``, unless an earlier call has, and returns both read back.
    """
    folder = folder or work_folder(spark, "validate")
    raw = read_table(spark, data_dir, "vessel_tracks")
    # Decode a copy of the bytes so the original Shape is carried through to both outputs.
    d = validation_reasons(decode_wkb(raw.withColumn("_wkb", F.col("Shape")), "_wkb"))
    unfit = write_once(d.where(F.col("reason").isNotNull()).select(*raw.columns, "reason"), f"{folder}/quarantine")
    clean = write_once(d.where(F.col("reason").isNull()).select(*raw.columns), f"{folder}/clean")
    q = unfit.select("TrackId", F.lit(False).alias("ok"), "reason")
    c = clean.select("TrackId", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("reason"))
    return q.unionByName(c)


def dedupe_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats of the raw export merged: one row per TrackId with its number of copies.

    Rows sharing a TrackId are whole copies, so the key alone is hashed, not the WKB bytes.
    """
    raw = read_table(spark, data_dir, "vessel_tracks")
    return raw.groupBy("TrackId").agg(F.any_value("MMSI").alias("MMSI"), F.any_value("VesselGroup").alias("VesselGroup"),
                                      F.count(F.lit(1)).cast("int").alias("copies"))


DEDUPE_TRACKS_SQL = """
SELECT TrackId, any_value(MMSI) AS MMSI, any_value(VesselGroup) AS VesselGroup, COUNT(*)::INTEGER AS copies
FROM vessel_tracks GROUP BY TrackId
"""


def dateline_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line tracks whose consecutive vertices jump more than 180 degrees of longitude."""
    d = raw_tracks(spark, data_dir, ["TrackId"]).where(is_line())
    d = d.select("TrackId", count_dateline_jumps("parts").alias("crossings"), F.col("xmin").alias("min_lon"),
                 F.col("xmax").alias("max_lon"))
    return d.where(F.col("crossings") > 0)


def with_category(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("VesselGroup", "ShipClass")) -> DataFrame:
    """The grouping attribute per row for each requested column; a missing column gives null (plain counts)."""
    df = read_table(spark, data_dir, "mercator_tracks")
    out = None
    for name in columns:
        cat = F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")
        if name not in df.columns:
            log.warning("category column %s not found; counting without categories", name)
        part = df.select(F.lit(name).alias("setting"), "TrackId", cat.alias("category"))
        out = part if out is None else out.unionByName(part)
    return out


# --- extents and partitions -------------------------------------------------------------------

def partition_extents(spark: SparkSession, data_dir: str, key: str = "VesselGroup") -> DataFrame:
    """Row count and vertex extent of each partition of the projected tracks (keyed by ``key``)."""
    d = mercator_tracks(spark, data_dir, [key])
    return d.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                              F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


def total_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of all projected tracks in metres and in degrees."""
    d = mercator_tracks(spark, data_dir, [])
    b = d.agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"),
              F.max("ymax").alias("ymax"))
    return b.select("xmin", "ymin", "xmax", "ymax", x_to_lon("xmin").alias("west"), y_to_lat("ymin").alias("south"),
                    x_to_lon("xmax").alias("east"), y_to_lat("ymax").alias("north"))


def take_partitions(spark: SparkSession, data_dir: str, n: int = 3, key: str = "VesselGroup") -> DataFrame:
    """Rows of the first ``n`` partitions by sorted key (a trial-run subset; the cut is the feature)."""
    df = read_table(spark, data_dir, "mercator_tracks")
    first = df.where(F.col(key).isNotNull()).select(key).distinct().orderBy(key).limit(n)
    return df.join(F.broadcast(first), key, "left_semi").select("TrackId", key)


def box_rectangles(boxes: DataFrame) -> DataFrame:
    """Projected metre rectangles of lon/lat boxes; a box across the antimeridian gives two."""
    from trackdensity.functions.mercator import lat_to_y, lon_to_x

    b = boxes.where(F.col("west").isNotNull() & F.col("south").isNotNull() & F.col("east").isNotNull()
                    & F.col("north").isNotNull())
    spans = F.when(F.col("west") > F.col("east"),
                   F.array(F.struct(F.col("west").alias("w"), F.lit(180.0).alias("e")),
                           F.struct(F.lit(-180.0).alias("w"), F.col("east").alias("e")))) \
        .otherwise(F.array(F.struct(F.col("west").alias("w"), F.col("east").alias("e"))))
    r = b.select("box_id", "south", "north", F.explode(spans).alias("_s"))
    return r.select("box_id", lon_to_x(F.col("_s.w")).alias("bx0"), lat_to_y("south").alias("by0"),
                    lon_to_x(F.col("_s.e")).alias("bx1"), lat_to_y("north").alias("by1"))


def coarse_cells(df: DataFrame, x0: str, y0: str, x1: str, y1: str, zoom: int = 4) -> DataFrame:
    """Coarse tiles (widened by one) touched by metre rectangles: an equi-join key for rectangle overlap."""
    n = 1 << zoom

    def idx(c, lo_side: bool):
        t = F.floor((F.col(c) + HALF_WORLD) / (2 * HALF_WORLD) * n) if c.startswith("x") or c.startswith("bx") \
            else F.floor((F.lit(HALF_WORLD) - F.col(c)) / (2 * HALF_WORLD) * n)
        return F.least(F.greatest(t + (-1 if lo_side else 1), F.lit(0)), F.lit(n - 1))

    return df.select("*", F.explode(F.sequence(idx(x0, True), idx(x1, False))).alias("cx")).select(
        "*", F.explode(F.sequence(idx(y1, True), idx(y0, False))).alias("cy"))


def overlapping_partitions(spark: SparkSession, data_dir: str, key: str = "VesselGroup") -> DataFrame:
    """Which partitions each named box needs, from partition extents alone (edges touching count)."""
    ext = partition_extents(spark, data_dir, key).where(F.col("xmin").isNotNull())
    rects = box_rectangles(read_table(spark, data_dir, "map_boxes"))
    e = coarse_cells(ext, "xmin", "ymin", "xmax", "ymax")
    r = coarse_cells(rects, "bx0", "by0", "bx1", "by1")
    j = e.join(r, ["cx", "cy"])
    hit = (F.col("xmin") <= F.col("bx1")) & (F.col("xmax") >= F.col("bx0")) & (F.col("ymin") <= F.col("by1")) \
        & (F.col("ymax") >= F.col("by0"))
    return j.where(hit).select("box_id", key).distinct()


def filter_bbox(spark: SparkSession, data_dir: str, box_id: int = 104) -> DataFrame:
    """Projected tracks that meet a named box, whole and unclipped (touching counts).

    The extent test runs first as a cheap column filter; the exact segment test follows.
    """
    x0, y0, x1, y1 = projected_box(*named_box(spark, data_dir, box_id))
    d = mercator_tracks(spark, data_dir, ["TrackId", "MMSI", "VesselGroup"])
    near = (F.col("xmin") <= x1) & (F.col("xmax") >= x0) & (F.col("ymin") <= y1) & (F.col("ymax") >= y0)
    exact = parts_meet_box(F.col("parts"), F.lit(x0), F.lit(y0), F.lit(x1), F.lit(y1))
    return d.where(near & exact).select("TrackId", "MMSI", "VesselGroup")


# --- tiles and rasters ------------------------------------------------------------------------

def tile_track_join(spark: SparkSession, data_dir: str, zoom: int = 7) -> DataFrame:
    """Every projected track paired with each tile its line passes through (repeats kept)."""
    d = with_row_id(mercator_tracks(spark, data_dir, ["TrackId"]))
    return track_tiles(d, zoom, ["row_id", "TrackId"]).select("TrackId", "z", "tx", "ty")


def tracks_per_tile(spark: SparkSession, data_dir: str, zoom: int = 7) -> DataFrame:
    """Track rows and distinct vessels passing each tile, to plan and balance tile work."""
    d = with_row_id(mercator_tracks(spark, data_dir, ["TrackId", "MMSI"]))
    pairs = track_tiles(d, zoom, ["row_id", "MMSI"])
    return pairs.groupBy("z", "tx", "ty").agg(F.count(F.lit(1)).alias("n_tracks"),
                                              F.count_distinct("MMSI").alias("n_vessels"))


def approx_vessels_per_tile(spark: SparkSession, data_dir: str, zoom: int = 10, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vessels per zoom-10 tile over the raw export (HyperLogLog++ sketches)."""
    d = raw_tracks(spark, data_dir, ["MMSI"]).select("MMSI", "geom_type", project_parts("parts").alias("parts"))
    pairs = track_tiles(d, zoom, ["MMSI"])
    return pairs.groupBy("tx", "ty").agg(F.approx_count_distinct("MMSI", rsd).alias("vessels"))


def track_workload(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 1024) -> DataFrame:
    """Per track row, its segments and on-grid pixel visits: the rows that dominate rendering work."""
    d = with_row_id(mercator_tracks(spark, data_dir, ["TrackId"]))
    segs = F.aggregate(F.transform("parts", lambda p: F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0).cast("bigint"),
                       lambda acc, v: acc + v)
    rows = d.select("row_id", "TrackId", F.when(is_line(), F.coalesce(segs, F.lit(0))).otherwise(0).cast("bigint")
                    .alias("segments"))
    visits = rz.line_visits(d, Canvas.world(zoom, tile_size), keep=["row_id"]).groupBy("row_id").agg(
        F.count(F.lit(1)).alias("visits"))
    out = rows.join(visits, "row_id", "left")
    return out.select("TrackId", "segments", F.coalesce("visits", F.lit(0)).alias("visits"))


def rasterize_counts(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 1024) -> DataFrame:
    """Transit counts per world-grid pixel with aliased lines, every row counted."""
    d = mercator_tracks(spark, data_dir, [])
    return rz.rasterize_counts(d, Canvas.world(zoom, tile_size), zoom=zoom)


def rasterize_by_category(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 1024) -> DataFrame:
    """Transit counts per pixel split by vessel group as stored (null is its own group)."""
    d = mercator_tracks(spark, data_dir, ["VesselGroup"])
    return rz.rasterize_counts(d, Canvas.world(zoom, tile_size), category="VesselGroup", zoom=zoom).select(
        "z", "gx", "gy", "VesselGroup", "value")


def rasterize_coverage(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 1024) -> DataFrame:
    """Anti-aliased coverage in 0..1 per pixel for lines of width 1."""
    d = mercator_tracks(spark, data_dir, [])
    return rz.rasterize_coverage(d, Canvas.world(zoom, tile_size), 1.0, zoom=zoom)


def rasterize_density(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 1024,
                      width: float = 1 / math.sqrt(2)) -> DataFrame:
    """Mass-following density: per row the largest coverage at width 1/sqrt(2), summed over rows."""
    d = with_row_id(mercator_tracks(spark, data_dir, []))
    return rz.rasterize_density(d, Canvas.world(zoom, tile_size), width, zoom=zoom)



def vessel_transits(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 1024) -> DataFrame:
    """Per vessel: track rows, distinct tiles met and pixel visits at ``zoom``, to find vessels that dominate a map.

    Visits are counted per row and summed per vessel with a partial aggregate, so a vessel
    holding a large share of all rows is combined inside each task before the shuffle.
    """
    d = with_row_id(mercator_tracks(spark, data_dir, ["MMSI"]))
    rows = d.groupBy("MMSI").agg(F.count(F.lit(1)).alias("rows"))
    tiles = track_tiles(d, zoom, ["row_id", "MMSI"]).select("MMSI", "tx", "ty").distinct().groupBy("MMSI").agg(
        F.count(F.lit(1)).alias("tiles"))
    visits = rz.line_visits(d, Canvas.world(zoom, tile_size), keep=["MMSI"]).groupBy("MMSI").agg(
        F.count(F.lit(1)).alias("visits"))
    out = rows.join(tiles, "MMSI", "left").join(visits, "MMSI", "left")
    return out.select("MMSI", "rows", F.coalesce("tiles", F.lit(0)).alias("tiles"),
                      F.coalesce("visits", F.lit(0)).alias("visits"))


def file_extents(spark: SparkSession, path: str) -> DataFrame:
    """Row count and vertex extent of every file of a GeoParquet track folder (the file is the partition).

    Uses the scan's hidden ``_metadata.file_path`` column, so no footer is read on the driver
    beyond the one that names the geometry column.
    """
    from trackdensity.sources.tracks import geo_crs, geo_metadata

    meta = geo_metadata(spark, path)
    if meta is None:
        raise ValueError(f"{path} has no geo footer")
    column, _ = geo_crs(meta)
    df = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"), column)
    d = decode_wkb(df, column, keep=["file"])
    return d.groupBy("file").agg(F.count(F.lit(1)).alias("n_rows"), F.min("xmin").alias("xmin"),
                                 F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
