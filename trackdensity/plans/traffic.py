"""Jobs that turn tracks into figures about traffic, and the raw export into tracks fit for maps."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackdensity.functions.grid import Canvas
from trackdensity.functions.mercator import project_parts
from trackdensity.operators import rasterize as rz
from trackdensity.operators.geometry import explode_segments, extent_columns, is_line, parts_meet_box
from trackdensity.operators.painting import crossed_pixels
from trackdensity.plans.tracks import (ATTRS, box_rectangles, coarse_cells, mercator_tracks, raw_tracks,
                                       validation_reasons)
from trackdensity.session import target_partitions, work_folder
from trackdensity.sources.geoparquet import write_geoparquet
from trackdensity.sources.storage import exists, write_once
from trackdensity.sources.tables import read_table
from trackdensity.sources.wkb import encode_wkb

# Vessel groups as maps spell them.
VESSEL_GROUPS = ["Cargo", "Tanker", "Fishing", "Passenger", "Tug Tow", "Pleasure Craft/Sailing", "Military", "Other",
                 "Not Available"]
HOUR_CELL = 1024  # largest side in pixels of the cells in which hours are added up


def region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks and vessels whose lines meet each named box, by UTC month of the track's start.

    Boxes and tracks meet on coarse map cells; the exact test then runs on pairs whose extents overlap.
    """
    tracks = mercator_tracks(spark, data_dir, ["TrackId", "MMSI", "TrackStartTime"]).where(is_line() & F.col("xmin").isNotNull())
    start = F.to_utc_timestamp("TrackStartTime", F.current_timezone())
    tracks = tracks.select("TrackId", "MMSI", F.trunc(start, "month").alias("month"), "parts", "xmin", "ymin", "xmax", "ymax")
    boxes = coarse_cells(box_rectangles(read_table(spark, data_dir, "map_boxes")), "bx0", "by0", "bx1", "by1")
    pairs = coarse_cells(tracks, "xmin", "ymin", "xmax", "ymax").join(boxes, ["cx", "cy"])
    near = ((F.col("xmin") <= F.col("bx1")) & (F.col("xmax") >= F.col("bx0"))
            & (F.col("ymin") <= F.col("by1")) & (F.col("ymax") >= F.col("by0")))
    exact = parts_meet_box(F.col("parts"), *(F.col(c) for c in ("bx0", "by0", "bx1", "by1")))
    return pairs.where(near).where(exact).groupBy("box_id", "month").agg(
        F.count_distinct("TrackId").alias("tracks"), F.count_distinct("MMSI").alias("vessels"))


def _tidy_group(group: Column) -> Column:
    """The usual spelling of a vessel group, found without regard to case and white space; other text stays."""
    def plain(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, r"(?U)\s+", ""))

    return F.coalesce(*(F.when(plain(group) == plain(F.lit(name)), F.lit(name)) for name in VESSEL_GROUPS), group)


def cut_at_antimeridian(points: Column) -> Column:
    """One part of lon/lat vertices -> parts without a jump of more than 180 degrees.

    Each jump is cut where the short way between its ends crosses the antimeridian; both
    pieces get a vertex there.
    """
    def edge(i: Column, before: bool) -> Column:
        a, b = points[i - 1], points[i]
        east = a["x"] > 0  # crossing eastwards, from +180 to -180
        there = F.when(east, 180.0).otherwise(-180.0)
        way = b["x"] + F.when(east, 360.0).otherwise(-360.0) - a["x"]
        share = F.coalesce(F.try_divide(there - a["x"], way), F.lit(0.0))
        return F.array(F.struct((there if before else -there).alias("x"), (a["y"] + share * (b["y"] - a["y"])).alias("y")))

    n = F.size(points)
    jumps = F.filter(F.sequence(F.lit(1), n - 1), lambda i: F.abs(points[i]["x"] - points[i - 1]["x"]) > 180)
    none = F.slice(points, 1, 0)

    def piece(k: Column) -> Column:
        first = F.when(k == 0, F.lit(0)).otherwise(F.get(jumps, k - 1))
        end = F.when(k == F.size(jumps), n).otherwise(F.get(jumps, k))
        return F.concat(F.when(k == 0, none).otherwise(edge(first, False)), F.slice(points, first + 1, end - first),
                        F.when(k == F.size(jumps), none).otherwise(edge(end, True)))

    return F.when(F.size(jumps) == 0, F.array(points)).otherwise(F.transform(F.sequence(F.lit(0), F.size(jumps)), piece))


def clean_tracks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The raw export made fit for maps, as GeoParquet in EPSG:3857 under ``folder/clean``.

    Repeated tracks are dropped, vessel groups spelt alike, lines cut at the antimeridian.
    Tracks that cannot be drawn go to ``folder/quarantine`` with the reason.  A stopped call can be repeated.
    """
    folder = folder or work_folder(spark, "clean-tracks")
    checked = validation_reasons(raw_tracks(spark, data_dir, ATTRS)).dropDuplicates(["TrackId"])
    unfit = F.col("reason").isNotNull() & (F.col("reason") != "bad_times")
    write_once(checked.where(unfit).select(*ATTRS, "reason"), os.path.join(folder, "quarantine"))
    lines = F.filter("parts", lambda p: F.size(p) >= 2)
    cut = checked.where(~unfit).withColumn("parts", F.flatten(F.transform(lines, cut_at_antimeridian)))
    cut = cut.select(*ATTRS, F.when(F.size("parts") > 1, "MultiLineString").otherwise(F.col("geom_type")).alias("geom_type"),
                     project_parts("parts").alias("parts"))
    clean = cut.withColumn("VesselGroup", _tidy_group(F.col("VesselGroup"))).select(
        *ATTRS, F.size("parts").alias("n_parts"), F.size(F.flatten("parts")).alias("n_vertices"), *extent_columns("parts"),
        "geom_type", "parts")
    if not exists(spark, os.path.join(folder, "clean")):
        write_geoparquet(encode_wkb(clean), os.path.join(folder, "clean"))
    return spark.read.parquet(os.path.join(folder, "clean")).select(
        *ATTRS, "geometry", F.col("n_parts").alias("parts"), F.col("n_vertices").alias("vertices"), "xmin", "ymin", "xmax", "ymax")


def hours_per_pixel(tracks: DataFrame, canvas: Canvas) -> DataFrame:
    """``hours`` of each track (with decoded ``parts``) spread over its length: gx, gy, hours.

    A segment is cut at the borders of map cells; its pieces travel to the task that draws their cell, which cuts
    them at every pixel edge and adds up the hours.  A track without length leaves all its hours at its first vertex.
    """
    def segments(pts: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.size(pts) - 1), lambda i: F.struct(
            pts[i - 1]["x"].alias("x0"), pts[i - 1]["y"].alias("y0"), pts[i]["x"].alias("x1"), pts[i]["y"].alias("y1"),
            F.hypot(pts[i]["x"] - pts[i - 1]["x"], pts[i]["y"] - pts[i - 1]["y"]).alias("length")))
        return F.when(F.size(pts) >= 2, pairs).otherwise(F.filter(pairs, lambda s: F.lit(False)))

    drawn = F.filter("parts", lambda p: F.size(p) >= 2)
    rows = tracks.select("hours", F.flatten("parts")[0].alias("first"), F.flatten(F.transform(drawn, segments)).alias("segments"))
    rows = rows.withColumn("total", F.aggregate("segments", F.lit(0.0), lambda acc, s: acc + s["length"]))
    still = F.array(F.struct(F.col("first.x").alias("x0"), F.col("first.y").alias("y0"), F.col("first.x").alias("x1"),
                             F.col("first.y").alias("y1"), F.lit(1.0).alias("length")))
    moved = F.filter("segments", lambda s: s["length"] > 0)
    segs = rows.select("hours", F.when(F.col("total") > 0, F.col("total")).otherwise(1.0).alias("total"),
                       F.explode(F.when(F.col("total") > 0, moved).otherwise(still)).alias("s"))
    segs = segs.select((F.col("hours") * F.col("s.length") / F.col("total")).alias("amount"),
                       canvas.u("s.x0").alias("u"), canvas.v("s.y0").alias("v"),
                       (canvas.u("s.x1") - canvas.u("s.x0")).alias("du"), (canvas.v("s.y1") - canvas.v("s.y0")).alias("dv"))
    cell = math.gcd(HOUR_CELL, canvas.width, canvas.height)

    def borders(start: str, delta: str, size: int) -> Column:
        """How far along the segment it crosses each border between cells, the grid's own edges included."""
        a, d = F.col(start), F.col(delta)
        first = F.greatest(F.floor(F.least(a, a + d) / cell) + 1, F.lit(0))
        last = F.least(F.ceil(F.greatest(a, a + d) / cell) - 1, F.lit(size // cell))
        return F.when(first <= last, F.transform(F.sequence(first, last), lambda k: (k * cell - a) / d)).otherwise(
            F.array().cast("array<double>"))

    cuts = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), borders("u", "du", canvas.width),
                                 borders("v", "dv", canvas.height)))
    ways = F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), lambda i: F.struct(
        F.col("cuts")[i - 1].alias("start"), F.col("cuts")[i].alias("end")))
    pieces = segs.withColumn("cuts", cuts).select("amount", "u", "v", "du", "dv", F.explode(ways).alias("way")).select(
        "amount", "u", "v", "du", "dv", "way.start", "way.end")
    middle, long = (F.col("start") + F.col("end")) / 2, F.col("end") - F.col("start")
    at_x, at_y = F.col("u") + middle * F.col("du"), F.col("v") + middle * F.col("dv")
    pieces = pieces.where(canvas.full_window.contains(F.floor(at_x), F.floor(at_y)) & (F.col("amount") * long > 0)).select(
        F.floor(at_x / cell).alias("cell_x"), F.floor(at_y / cell).alias("cell_y"), "*", F.lit(0).cast("bigint").alias("lo"),
        F.ceil(long * (F.abs("du") + F.abs("dv"))).alias("hi"))
    columns = ["amount", "u", "v", "du", "dv", "start", "end"]
    drawn = rz.draw_by_cell(rz.stored_pieces(pieces), crossed_pixels(cell), columns, [], np.add, columns, cell)
    return drawn.withColumnRenamed("value", "hours")


def vessel_hours(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 1024) -> DataFrame:
    """Hours that vessels spend in each pixel, repeated tracks counted once."""
    tracks = mercator_tracks(spark, data_dir, ["TrackId", "TrackStartTime", "TrackEndTime"])
    hours = (F.unix_micros("TrackEndTime") - F.unix_micros("TrackStartTime")) / 3.6e9
    tracks = tracks.withColumn("hours", hours).where(is_line() & (F.col("hours") > 0) & (F.col("n_vertices") > 0))
    drawn = hours_per_pixel(tracks.dropDuplicates(["TrackId"]), Canvas.world(zoom, tile_size))
    return drawn.select(F.lit(zoom).alias("z"), "gx", "gy", "hours")


def ordered_visits(tracks: DataFrame, canvas: Canvas, keep: list[str]) -> DataFrame:
    """Pixel visits of unique tracks in their order: keep columns, ``line``, ``at``, ``gx``, ``gy``.

    ``at`` counts the visits of each part, ``line``, from 0, those off the grid too, so that it leaves a gap where a line leaves the grid.
    ``keep`` starts with the column that tells tracks apart.
    """
    segs = explode_segments(tracks.where(is_line()), keep)
    steps = F.greatest(F.abs(canvas.bin_x(F.col("x1")) - canvas.bin_x(F.col("x0"))), F.abs(canvas.bin_y(F.col("y1")) - canvas.bin_y(F.col("y0"))))
    earlier = Window.partitionBy(keep[0], "part").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.array(*(F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (("x0", "y0"), ("x1", "y1"))))
    own = segs.withColumn("steps", steps).select(
        *keep, F.col("part").alias("line"), F.col("seg").alias("nth"), F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("done"),
        F.lit("LineString").alias("geom_type"), F.array(ends).alias("parts"))
    # Each segment is drawn as a line of its own; its first visit is the last one of the segment before it.
    pieces = rz.line_pieces(own, canvas, keep=[*keep, "line", "nth", "done"])
    pieces = pieces.withColumn("lo", F.greatest("lo", F.when(F.col("nth") == 0, 0).otherwise(1))).where("lo <= hi")
    pieces = rz.stored_pieces(pieces.withColumns({"from_x": F.col("x0"), "from_y": F.col("y0")}))
    spread = pieces.repartition(target_partitions(tracks.sparkSession), *rz.PLACE, "x0", "y0", "dx", "dy")
    visits = rz.piece_visits(spread, [*keep, "line", "done", "from_x", "from_y"])
    step = F.greatest(F.abs(F.col("gx") - F.col("from_x")), F.abs(F.col("gy") - F.col("from_y")))
    return visits.select(*keep, "line", (F.col("done") + step).alias("at"), "gx", "gy")


def lonely_tracks(tracks: DataFrame, canvas: Canvas) -> DataFrame:
    """How far each track runs where no other vessel goes: TrackId, MMSI, pixels, lonely, share, stretch.

    ``tracks`` holds each TrackId once.  A pixel is lonely if one vessel alone visits it, however often; ``stretch`` is the longest
    row of successive visits to such pixels.  A long stretch is often a jump between two wrong positions.  Only visits to lonely
    pixels are put in order, track by track.  There may be very many lonely pixels, which the planner cannot tell from the size
    of the lines, so it is told not to send them to every task.
    """
    visits = ordered_visits(tracks, canvas, ["TrackId", "MMSI"])
    alone = visits.groupBy("gx", "gy").agg(F.min("MMSI").alias("first"), F.max("MMSI").alias("last")).where("first = last").select("gx", "gy")
    pixels = visits.select("TrackId", "MMSI", "gx", "gy").distinct().groupBy("TrackId", "MMSI").agg(F.count(F.lit(1)).alias("pixels"))
    apart = write_once(visits.join(alone.hint("merge"), ["gx", "gy"]), os.path.join(work_folder(tracks.sparkSession, "lonely-visits"), "table"))
    lonely = apart.select("TrackId", "gx", "gy").distinct().groupBy("TrackId").agg(F.count(F.lit(1)).alias("lonely"))
    row = F.row_number().over(Window.partitionBy("TrackId", "line").orderBy("at"))
    stretch = apart.select("TrackId", "line", (F.col("at") - row).alias("start")).groupBy("TrackId", "line", "start").agg(
        F.count(F.lit(1)).alias("stretch")).groupBy("TrackId").agg(F.max("stretch").alias("stretch"))
    out = pixels.join(lonely, "TrackId", "left").join(stretch, "TrackId", "left").na.fill(0, ["lonely", "stretch"])
    return out.select("TrackId", "MMSI", "pixels", "lonely", (F.col("lonely") / F.col("pixels")).alias("share"), "stretch")


def unusual_tracks(spark: SparkSession, data_dir: str, zoom: int = 7, tile_size: int = 128) -> DataFrame:
    """Projected tracks with the pixels that only their own vessel visits, to find position jumps before they spoil a map."""
    tracks = mercator_tracks(spark, data_dir, ["TrackId", "MMSI"]).dropDuplicates(["TrackId"])
    return lonely_tracks(tracks, Canvas.world(zoom, tile_size))


def _end_cell(vertex: Column, zoom: int) -> Column:
    """Number of the map tile that holds a lon/lat vertex, row by row from the north-west; null off the map."""
    side = 1 << zoom
    x, y = vertex["x"], F.radians(vertex["y"])
    cx = F.floor((x + 180) / 360 * side)
    cy = F.floor((1 - F.log(F.tan(y) + 1 / F.cos(y)) / math.pi) / 2 * side)
    return F.when((x >= -180) & (x < 180) & (F.abs(vertex["y"]) <= 85), cy * side + cx)


def join_cells(cells: set[int], side: int) -> dict[int, int]:
    """Each cell with the smallest cell that it reaches over shared sides and corners; the grid does not wrap."""
    harbour: dict[int, int] = {}
    for start in sorted(cells):
        waiting = [] if start in harbour else [start]
        while waiting:
            cell = waiting.pop()
            if cell in harbour:
                continue
            harbour[cell] = start
            cy, cx = divmod(cell, side)
            waiting += [y * side + x for y in range(cy - 1, cy + 2) for x in range(max(cx - 1, 0), min(cx + 2, side)) if y * side + x in cells]
    return harbour


def flows_between_harbours(tracks: DataFrame, zoom: int = 12, least_ends: int = 5, one_in: int = 5000) -> DataFrame:
    """Traffic between harbours found from where tracks end: origin, destination, tracks, vessels, median_hours.

    ``tracks`` holds each track once, with ``parts`` in degrees.  A harbour is a group of touching tiles that each hold at
    least ``least_ends`` ends and one in ``one_in`` of all ends, so there are never more than ``one_in`` such tiles, whatever the
    size of the data; they are grouped on the driver.  Its id is its smallest tile number.  Ends elsewhere have a null harbour.
    """
    spark = tracks.sparkSession
    flat = F.flatten("parts")
    micros = F.unix_micros("TrackEndTime") - F.unix_micros("TrackStartTime")
    ends = tracks.where(is_line() & (F.col("n_vertices") > 0)).select(
        "MMSI", F.when(micros > 0, micros).alias("micros"), _end_cell(F.get(flat, F.lit(0)), zoom).alias("from_cell"),
        _end_cell(F.element_at(flat, -1), zoom).alias("to_cell"))
    ends = write_once(ends, os.path.join(work_folder(spark, "track-ends"), "table"))
    least = max(least_ends, -(-2 * ends.count() // one_in))
    busy = ends.select(F.explode(F.array("from_cell", "to_cell")).alias("cell")).where("cell IS NOT NULL").groupBy("cell").count()
    cells = {r["cell"] for r in busy.where(F.col("count") >= least).collect()}  # one_in at most
    harbours = F.broadcast(spark.createDataFrame(list(join_cells(cells, 1 << zoom).items()), "cell long, harbour long"))
    for cell, name in (("from_cell", "origin"), ("to_cell", "destination")):
        found = harbours.select(F.col("cell").alias(cell), F.col("harbour").alias(name))
        ends = ends.join(found, cell, "left").na.fill(-1, [name])  # -1: none
    pair = ["origin", "destination"]
    vessels = ends.groupBy(*pair, "MMSI").agg(F.count(F.lit(1)).alias("n")).groupBy(*pair).agg(
        F.sum("n").alias("tracks"), F.count("MMSI").alias("vessels"))
    flows = vessels.join(median_duration(ends.where("micros IS NOT NULL"), pair), pair, "left")
    return flows.select(*(F.nullif(c, F.lit(-1)).alias(c) for c in pair), "tracks", "vessels", (F.col("median") / 3.6e9).alias("median_hours"))


def median_duration(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact ``median`` of ``micros`` (not null) per group of ``keys`` (not null).

    Rows are counted per second first, which tells the second or two that hold the middle ranks; only rows of these seconds
    are then counted per microsecond.  So no task holds more than the distinct seconds, or a million microseconds, of a group.
    """
    second = F.floor(F.col("micros") / 1_000_000).alias("second")
    middle = lambda: (F.col("upto") > F.floor((F.col("total") - 1) / 2)) & (F.col("upto") - F.col("n") <= F.floor(F.col("total") / 2))
    counts = rows.groupBy(*keys, second).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumns({"upto": F.sum("n").over(Window.partitionBy(*keys).orderBy("second")),
                                 "total": F.sum("n").over(Window.partitionBy(*keys))})
    held = counts.where(middle()).select(*keys, "second", "total", (F.col("upto") - F.col("n")).alias("before"))
    exact = rows.select(*keys, second, "micros").join(held, [*keys, "second"]).groupBy(*keys, "second", "total", "before", "micros").agg(
        F.count(F.lit(1)).alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "second").orderBy("micros"))
    return exact.withColumn("upto", upto).where(middle()).groupBy(*keys).agg(((F.min("micros") + F.max("micros")) / 2).alias("median"))


def harbour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harbours of the raw export and the tracks, vessels and usual hours between them."""
    tracks = raw_tracks(spark, data_dir, ["TrackId", "MMSI", "TrackStartTime", "TrackEndTime"])
    return flows_between_harbours(tracks.dropDuplicates(["TrackId"]))
