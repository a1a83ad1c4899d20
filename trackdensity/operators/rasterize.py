"""Rasterising line tracks into sparse pixel tables.

Every mode follows the same plan; all but the drawing itself are built-in Spark expressions:

1. decoded line parts -> one row per segment (``explode`` of an index sequence);
2. per segment, the closed-form range of steps (or candidate columns) inside the target window, cut
   at the borders of map cells: a stray vertex thousands of kilometres off the map costs
   nothing, and a long line becomes many short pieces;
3. the pieces are stored and travel to the task that draws their cell, so that pixels are made
   and summed in one place and are never shuffled themselves;
4. a cell with very many steps, such as a busy harbour, is dealt to several tasks, and only their
   sums meet again.

Counts use Bresenham-style steps: binned ends (x0, y0), (x1, y1), n = max(|dx|, |dy|),
step i visits x0 + sign(dx) * ((2 i |dx| + n) div max(2n, 1)) and likewise y; the first
segment of a part starts at i = 0, later ones at i = 1 so a shared vertex counts once.

Coverage uses the distance d (in pixels) from a pixel centre to the continuous segment:
coverage = min(w, 1) * clamp((max(w, 1) + 1) / 2 - d, 0, 1).
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackdensity.functions.grid import Canvas, Window
from trackdensity.operators.geometry import explode_segments, is_line
from trackdensity.operators.painting import line_steps, line_touches, painter, visits_side_by_side, wide_steps
from trackdensity.session import partitions_for, target_partitions, work_folder
from trackdensity.sources.storage import write_once

CELL = 128  # pixels along a cell's side
BUSY_STEPS = 1 << 27  # a cell with more steps is drawn by several tasks
PIECE_STEPS = 64  # what sorting a piece costs, however short it is
PLACE = ["cell_x", "cell_y"]
LINE = ["x0", "y0", "dx", "dy", "n"]
WIDE_LINE = ["mx", "a0", "b0", "a1", "da", "db", "inv_len2", "m", "half", "low", "high"]


def _sign(c: Column) -> Column:
    return F.when(c > 0, F.lit(1)).when(c < 0, F.lit(-1)).otherwise(F.lit(0)).cast("bigint")


def _moved(i: Column, delta: Column, n: Column) -> Column:
    """Pixels that step i lies from the start along one axis."""
    return F.call_function("div", 2 * i * F.abs(delta) + n, F.greatest(2 * n, F.lit(1)))


def _first_step(pixels: Column, delta: Column, n: Column) -> Column:
    """The first step at least so many pixels from the start along an axis; beyond n if none is."""
    near = F.floor(n.cast("double") * (2 * pixels - 1) / F.nullif(2 * F.abs(delta), F.lit(0)))
    exact = F.when(_moved(near, delta, n) >= pixels, near).otherwise(near + 1)  # rounding may be one off
    return F.when(pixels <= 0, F.lit(0).cast("bigint")).when(pixels > F.abs(delta), n + 1).otherwise(exact)


def _steps_within(start: Column, delta: Column, n: Column, low: Column | int, high: Column | int) -> tuple[Column, Column]:
    """First and last step whose coordinate lies in [low, high]; the first is the larger one if there is none."""
    low, high = (F.lit(c).cast("bigint") if isinstance(c, int) else c for c in (low, high))
    back = delta < 0
    enter = _first_step(F.when(back, start - high).otherwise(low - start), delta, n)
    leave = _first_step(F.when(back, start - low + 1).otherwise(high + 1 - start), delta, n) - 1
    return enter, leave


def _cut(pieces: DataFrame, start: str, delta: str, name: str, cell: int) -> DataFrame:
    """One row per cell column (or row) that a piece's steps ``lo`` to ``hi`` meet, as ``name``."""
    at = lambda i: F.floor((F.col(start) + _sign(F.col(delta)) * _moved(F.col(i), F.col(delta), F.col("n"))) / cell)
    met = pieces.withColumn(name, F.explode(F.sequence(at("lo"), at("hi"))))
    enter, leave = _steps_within(F.col(start), F.col(delta), F.col("n"), F.col(name) * cell, F.col(name) * cell + (cell - 1))
    return met.withColumns({"lo": F.greatest("lo", enter), "hi": F.least("hi", leave)})


def line_pieces(tracks: DataFrame, canvas: Canvas, window: Window | None = None, keep: list[str] | None = None,
                cell: int = CELL) -> DataFrame:
    """Aliased lines cut at the borders of cells of ``cell`` pixels a side.

    Returns keep columns, ``cell_x, cell_y``, the segment (x0, y0, dx, dy, n) and its steps ``lo`` to ``hi`` in that cell.
    ``tracks`` holds decoded ``parts`` in the canvas's units and ``geom_type``; only
    LineString and MultiLineString rows draw, and only parts of two or more vertices.
    """
    keep = keep or []
    window = window or canvas.full_window
    segs = explode_segments(tracks.where(is_line()), keep, fx=canvas.bin_x, fy=canvas.bin_y)
    segs = segs.select(
        *keep, "x0", "y0",
        (F.col("x1") - F.col("x0")).alias("dx"),
        (F.col("y1") - F.col("y0")).alias("dy"),
        F.when(F.col("seg") == 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("lo"),
    ).withColumn("n", F.greatest(F.abs("dx"), F.abs("dy")))
    xs = _steps_within(F.col("x0"), F.col("dx"), F.col("n"), window.gx0, window.gx1)
    ys = _steps_within(F.col("y0"), F.col("dy"), F.col("n"), window.gy0, window.gy1)
    inside = segs.withColumns({"lo": F.greatest("lo", xs[0], ys[0]), "hi": F.least("n", xs[1], ys[1])}).where("lo <= hi")
    return _cut(_cut(inside, "x0", "dx", "cell_x", cell), "y0", "dy", "cell_y", cell)


def piece_visits(pieces: DataFrame, keep: list[str]) -> DataFrame:
    """One row per pixel visit of :func:`line_pieces`: keep columns, ``gx``, ``gy``."""
    # Per-segment step constants, computed once per piece rather than once per visit.
    pieces = pieces.select(*keep, "x0", "y0", "n", "lo", "hi", _sign(F.col("dx")).alias("sx"), _sign(F.col("dy")).alias("sy"),
                           (F.abs("dx") * 2).alias("ax2"), (F.abs("dy") * 2).alias("ay2"),
                           F.greatest(F.col("n") * 2, F.lit(1)).alias("n2"))
    steps = pieces.select(*keep, "x0", "y0", "n", "sx", "sy", "ax2", "ay2", "n2", F.explode(F.sequence("lo", "hi")).alias("i"))
    return steps.select(*keep, (F.col("x0") + F.col("sx") * F.expr("(i * ax2 + n) div n2")).alias("gx"),
                        (F.col("y0") + F.col("sy") * F.expr("(i * ay2 + n) div n2")).alias("gy"))


def line_visits(tracks: DataFrame, canvas: Canvas, window: Window | None = None,
                keep: list[str] | None = None, tiles: DataFrame | None = None, tile_size: int = 1024) -> DataFrame:
    """One row per pixel visit of aliased lines, for counting by something else than pixels: keep columns, ``gx``, ``gy``.

    ``tiles`` (tx, ty), if given, are the only tiles drawn; no steps are generated for others.
    """
    pieces = line_pieces(tracks, canvas, window, keep, CELL if tiles is None else tile_size)
    if tiles is not None:
        pieces = pieces.join(_places(tiles), PLACE)
    return piece_visits(pieces.repartition(target_partitions(tracks.sparkSession), *PLACE, "x0", "y0", "dx", "dy"), keep or [])


def _places(tiles: DataFrame) -> DataFrame:
    return tiles.select(F.col("tx").cast("bigint").alias("cell_x"), F.col("ty").cast("bigint").alias("cell_y")).distinct()


def stored_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces written to the work folder: drawing reads them more than once, the tracks only once."""
    return write_once(pieces, os.path.join(work_folder(pieces.sparkSession, "pieces"), "table"))


def draw_by_cell(pieces: DataFrame, steps: Callable, columns: list[str], keep: list[str], merge: np.ufunc, together: list[str],
                 cell: int, busy_steps: int | None = None, row_id: str | None = None, side: int = 1, levels: int = 0) -> DataFrame:
    """Draw stored pieces cell by cell: keep columns, ``gx``, ``gy`` and ``value``.

    ``steps`` finds the pixels of pieces from their ``columns``, see :func:`painter`.  A task gets about as many pieces however
    many there are, as it must sort them.  A cell with more than ``busy_steps`` steps goes to several
    tasks, pieces with equal ``together`` columns to the same one, and ``merge`` joins the values that these tasks find for a pixel.
    Squares of ``side`` cells a side stay together.  With ``levels``, coarser levels come with the drawn one, see :func:`painter`.
    """
    spark, limit = pieces.sparkSession, busy_steps or BUSY_STEPS
    partitions, counted = partitions_for(pieces), steps in (line_steps, line_touches, visits_side_by_side)
    values = ["first", "second"] if steps is visits_side_by_side else ["value"]
    order = [*PLACE, *keep, *([row_id] if row_id else [])]
    fields = [*(pieces.schema[c] for c in keep), T.StructField("gx", T.LongType()), T.StructField("gy", T.LongType()),
              *(T.StructField(v, T.LongType() if counted else T.DoubleType()) for v in values),
              *([T.StructField("up", T.IntegerType())] if levels else [])]

    def draw(pieces: DataFrame, place: list[str]) -> DataFrame:
        squares = [F.floor(F.col(c) / side) for c in PLACE] if side > 1 else PLACE
        dealt = pieces.repartition(partitions, *squares, *place[len(PLACE):]).select(*dict.fromkeys([*order, *place, *columns, "lo", "hi"]))
        paint = painter(steps, columns, keep, cell, merge, row_id, levels)
        return dealt.sortWithinPartitions(*order).mapInArrow(paint, T.StructType(fields))

    load = pieces.groupBy(*PLACE).agg(F.sum(F.greatest(F.col("hi") - F.col("lo") + 1, F.lit(PIECE_STEPS))).alias("steps")).where(F.col("steps") > limit)
    busy = [(r["cell_x"], r["cell_y"], -(-r["steps"] // limit)) for r in load.collect()]  # one in busy_steps at most
    if not busy:
        return draw(pieces, PLACE)
    shares = F.broadcast(spark.createDataFrame(busy, "cell_x long, cell_y long, shares long"))
    calm = draw(pieces.join(shares, PLACE, "left_anti"), PLACE)
    dealt = pieces.join(shares, PLACE).withColumn("share", F.pmod(F.xxhash64(*together), "shares")).drop("shares")
    parts = draw(dealt, [*PLACE, "share"])
    places = {name: F.floor((F.expr(f"shiftleft({c}, up)") if levels else F.col(c)) / cell) for name, c in zip(PLACE, ("gx", "gy"))}
    whole = parts.withColumns(places).repartition(partitions, *PLACE).groupBy(*PLACE, *keep, "gx", "gy", *(["up"] if levels else [])).agg(
        *((F.max if merge is np.maximum else F.sum)(v).alias(v) for v in values))
    return calm.unionByName(whole.drop(*PLACE))


def draw_counts(pieces: DataFrame, keep: list[str], busy_steps: int | None = None, cell: int = CELL, side: int = 1) -> DataFrame:
    """Pixels ``gx, gy``, keep columns and the number of visits as ``value``, from stored :func:`line_pieces` of that ``cell``."""
    return draw_by_cell(pieces, line_steps, LINE, keep, np.add, ["x0", "y0", "dx", "dy", "lo"], cell, busy_steps, side=side)


def map_cell(zoom: int) -> int:
    """Side of cells that hold every coarser pixel above theirs, down to zoom 0."""
    return max(CELL, 1 << zoom)


def draw_count_levels(pieces: DataFrame, keep: list[str], zoom: int, busy_steps: int | None = None, side: int = 1) -> DataFrame:
    """:func:`draw_counts` of a map at ``zoom`` with all levels down to 0, from stored pieces cut by :func:`map_cell`.

    ``up`` says how many levels a pixel lies above the drawn ones; at zoom 0 there is no such column.
    """
    return draw_by_cell(pieces, line_steps, LINE, keep, np.add, ["x0", "y0", "dx", "dy", "lo"], map_cell(zoom), busy_steps, side=side, levels=zoom)


def draw_row_levels(pieces: DataFrame, row_id: str, zoom: int, busy_steps: int | None = None) -> DataFrame:
    """How many different ``row_id`` visit a pixel, on the same levels; null is one of its own."""
    return draw_by_cell(pieces, line_touches, LINE, [], np.add, [row_id], map_cell(zoom), busy_steps, row_id, levels=zoom)


def draw_change_levels(pieces: DataFrame, zoom: int, busy_steps: int | None = None) -> DataFrame:
    """Visits by pieces that are not ``later`` (``first``) and by those that are (``second``), on the same levels."""
    return draw_by_cell(pieces, visits_side_by_side, [*LINE, "later"], [], np.add, ["x0", "y0", "dx", "dy", "lo"], map_cell(zoom), busy_steps,
                        levels=zoom)


def rasterize_counts(tracks: DataFrame, canvas: Canvas, window: Window | None = None,
                     category: str | None = None, zoom: int | None = None) -> DataFrame:
    """Transit counts: one row per pixel (and category) with the number of visits.

    Every input row counts, repeats included, and a line returning to a pixel counts again.
    """
    keep = [category] if category else []
    counts = draw_counts(stored_pieces(line_pieces(tracks, canvas, window, keep)), keep)
    return counts if zoom is None else counts.select(F.lit(zoom).alias("z"), "gx", "gy", *keep, "value")


def coverage_pieces(tracks: DataFrame, canvas: Canvas, width: float = 1.0, window: Window | None = None,
                    keep: list[str] | None = None, cell: int = CELL) -> DataFrame:
    """Segments to draw with a width, cut at the borders of cells of ``cell`` pixels a side.

    A one-vertex part is drawn as a point.  Work happens in the segment's own frame:
    ``a`` along its major axis (ascending), ``b`` across.  A piece has its cell, its columns ``lo`` to ``hi``
    and the rows ``low`` to ``high`` that cell and window leave it; it comes to every cell within
    reach of its line, so some pieces have no pixel.
    """
    keep = keep or []
    window = window or canvas.full_window
    r = (max(width, 1.0) + 1.0) / 2.0
    lines = tracks.where(is_line())
    segs = explode_segments(lines, keep, fx=canvas.u, fy=canvas.v, points_as_segments=True)
    mx = F.abs(F.col("x1") - F.col("x0")) >= F.abs(F.col("y1") - F.col("y0"))
    segs = segs.select(*keep, mx.alias("mx"),
                       F.when(mx, F.col("x0")).otherwise(F.col("y0")).alias("p0"),
                       F.when(mx, F.col("y0")).otherwise(F.col("x0")).alias("q0"),
                       F.when(mx, F.col("x1")).otherwise(F.col("y1")).alias("p1"),
                       F.when(mx, F.col("y1")).otherwise(F.col("x1")).alias("q1"))
    swap = F.col("p0") > F.col("p1")
    segs = segs.select(*keep, "mx",
                       F.when(swap, F.col("p1")).otherwise(F.col("p0")).alias("a0"),
                       F.when(swap, F.col("q1")).otherwise(F.col("q0")).alias("b0"),
                       F.when(swap, F.col("p0")).otherwise(F.col("p1")).alias("a1"),
                       F.when(swap, F.col("q0")).otherwise(F.col("q1")).alias("b1"))
    da, db = F.col("a1") - F.col("a0"), F.col("b1") - F.col("b0")
    segs = segs.select(*keep, "mx", "a0", "b0", "a1", da.alias("da"), db.alias("db"))
    len2 = F.col("da") * F.col("da") + F.col("db") * F.col("db")
    slope = F.when(F.col("da") > 0, F.col("db") / F.col("da")).otherwise(F.lit(0.0))
    wa0 = F.when(F.col("mx"), F.lit(window.gx0)).otherwise(F.lit(window.gy0))
    wa1 = F.when(F.col("mx"), F.lit(window.gx1)).otherwise(F.lit(window.gy1))
    segs = segs.select(
        *keep, "mx", "a0", "b0", "a1", "da", "db",
        F.when(len2 > 0, F.lit(1.0) / len2).otherwise(F.lit(0.0)).alias("inv_len2"),
        slope.alias("m"),
        (F.lit(r) * F.sqrt(F.lit(1.0) + slope * slope)).alias("half"),
        F.greatest(F.ceil(F.col("a0") - (r + 0.5)), wa0).alias("lo"),
        F.least(F.floor(F.col("a1") + (r - 0.5)), wa1).alias("hi"),
    ).where("lo <= hi")
    seg_cols = ["mx", "a0", "b0", "a1", "da", "db", "inv_len2", "m", "half"]
    along = segs.withColumn("ca", F.explode(F.sequence(F.floor(F.col("lo") / cell), F.floor(F.col("hi") / cell))))
    along = along.withColumns({"lo": F.greatest("lo", F.col("ca") * cell), "hi": F.least("hi", F.col("ca") * cell + (cell - 1))})
    wb0 = F.when(F.col("mx"), F.lit(window.gy0)).otherwise(F.lit(window.gx0))
    wb1 = F.when(F.col("mx"), F.lit(window.gy1)).otherwise(F.lit(window.gx1))
    # The line's band at the piece's ends, but no further out than the segment's own ends reach.
    line = [F.col("b0") + (F.least(F.greatest(F.col(c) + 0.5, F.col("a0") - r), F.col("a1") + r) - F.col("a0")) * F.col("m") for c in ("lo", "hi")]
    low = F.greatest(F.floor(F.least(*line) - F.col("half") - 0.5), wb0)
    high = F.least(F.ceil(F.greatest(*line) + F.col("half") - 0.5), wb1)
    along = along.withColumns({"low": low, "high": high}).where("low <= high")
    across = along.withColumn("cb", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor(F.col("high") / cell))))
    return across.select(*keep, F.when(F.col("mx"), F.col("ca")).otherwise(F.col("cb")).alias("cell_x"),
                         F.when(F.col("mx"), F.col("cb")).otherwise(F.col("ca")).alias("cell_y"), *seg_cols, "lo", "hi",
                         F.greatest("low", F.col("cb") * cell).alias("low"),
                         F.least("high", F.col("cb") * cell + (cell - 1)).alias("high"))


def draw_coverage(pieces: DataFrame, width: float, busy_steps: int | None = None, cell: int = CELL, side: int = 1) -> DataFrame:
    """Pixels ``gx, gy`` with the largest coverage that any stored piece gives them as ``value``."""
    return draw_by_cell(pieces, wide_steps(width), WIDE_LINE, [], np.maximum, ["a0", "b0", "da", "db", "lo"], cell, busy_steps, side=side)


def draw_density(pieces: DataFrame, width: float, row_id: str, busy_steps: int | None = None, cell: int = CELL, side: int = 1) -> DataFrame:
    """Pixels ``gx, gy`` with each row's largest coverage, summed over rows, as ``value``."""
    return draw_by_cell(pieces, wide_steps(width), WIDE_LINE, [], np.add, [row_id], cell, busy_steps, row_id, side)


def rasterize_coverage(tracks: DataFrame, canvas: Canvas, width: float = 1.0, window: Window | None = None,
                       zoom: int | None = None) -> DataFrame:
    """Anti-aliased coverage in 0..1: the largest coverage any segment gives a pixel."""
    out = draw_coverage(stored_pieces(coverage_pieces(tracks, canvas, width, window)), width)
    return out if zoom is None else out.select(F.lit(zoom).alias("z"), "gx", "gy", "value")


def rasterize_density(tracks: DataFrame, canvas: Canvas, width: float = 1 / math.sqrt(2),
                      window: Window | None = None, row_id: str = "row_id", zoom: int | None = None) -> DataFrame:
    """Mass-following density: per input row the largest coverage, summed over rows.

    ``row_id`` must tell input rows apart (repeated rows are separate rows).
    """
    out = draw_density(stored_pieces(coverage_pieces(tracks, canvas, width, window, [row_id])), width, row_id)
    return out if zoom is None else out.select(F.lit(zoom).alias("z"), "gx", "gy", "value")
