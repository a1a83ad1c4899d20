"""Drawing by map cell: busy cells, windows that cut lines, and what the plan shuffles."""

import random

import pytest
from pyspark.sql import functions as F

from test_tracks_bruteforce import frame, random_tracks
from trackdensity.functions.grid import Canvas, Window
from trackdensity.operators import rasterize as rz

CANVAS = Canvas(0, 0, 600, 600, 600, 600)


def values(df):
    return {(r["gx"], r["gy"]): round(r["value"], 9) for r in df.collect()}


@pytest.fixture(scope="module")
def lines(spark):
    """Lines up to three times as long as the map, and fifty copies of one that stays in a corner."""
    return frame(spark, random_tracks(9, 60, -600.0, 1200.0) + [[[(3.2, 4.1), (60.7, 33.3)]]] * 50)


@pytest.mark.parametrize("window", [None, Window(130, 7, 400, 511)])
def test_busy_cells_give_the_same_pixels(lines, window):
    counts = rz.stored_pieces(rz.line_pieces(lines, CANVAS, window))
    whole = values(rz.draw_counts(counts, []))
    assert whole and whole == values(rz.draw_counts(counts, [], busy_steps=300))
    wide = rz.stored_pieces(rz.coverage_pieces(lines, CANVAS, 2.5, window, ["row_id"]))
    assert values(rz.draw_coverage(wide, 2.5)) == values(rz.draw_coverage(wide, 2.5, busy_steps=300))
    assert values(rz.draw_density(wide, 2.5, "row_id")) == values(rz.draw_density(wide, 2.5, "row_id", busy_steps=300))


def test_window_gives_that_part_of_the_whole(lines):
    draw = random.Random(1)
    whole = values(rz.rasterize_counts(lines, CANVAS))
    for _ in range(3):
        x, y = draw.randrange(500), draw.randrange(500)
        window = Window(x, y, x + draw.randrange(1, 99), y + draw.randrange(1, 99))
        inside = {p: v for p, v in whole.items() if window.gx0 <= p[0] <= window.gx1 and window.gy0 <= p[1] <= window.gy1}
        assert values(rz.rasterize_counts(lines, CANVAS, window)) == inside


def test_pieces_stay_in_their_cell_and_short(lines):
    pieces = rz.line_pieces(lines, CANVAS, cell=64)
    assert pieces.where("hi < lo OR hi - lo >= 64").count() == 0
    visits = rz.piece_visits(pieces, rz.PLACE)
    assert visits.where((F.floor(F.col("gx") / 64) != F.col("cell_x")) | (F.floor(F.col("gy") / 64) != F.col("cell_y"))).count() == 0


def test_only_pieces_are_shuffled(lines):
    for drawn in (rz.rasterize_counts(lines, CANVAS), rz.rasterize_coverage(lines, CANVAS), rz.rasterize_density(lines, CANVAS)):
        plan = drawn._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1 and "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("busy", [None, 300])
def test_levels_are_sums_of_the_drawn_one(spark, lines, busy):
    """Visits, rows and two sets of lines on all levels of a small map, against the visits one by one."""
    zoom, canvas = 3, Canvas(0, 0, 600, 600, 512, 512)
    rows = lines.withColumn("row_id", F.expr("nullif(row_id, 3)"))
    rows = rows.withColumn("later", F.coalesce(F.col("row_id") % 2 == 0, F.lit(False)))
    pieces = rz.stored_pieces(rz.line_pieces(rows, canvas, keep=["row_id", "later"], cell=rz.map_cell(zoom)))
    seen = {}
    for v in rz.line_visits(rows, canvas, keep=["row_id", "later"]).collect():
        for up in range(zoom + 1):
            seen.setdefault((up, v["gx"] >> up, v["gy"] >> up), []).append((v["row_id"], v["later"]))
    found = lambda df, *columns: {(r["up"], r["gx"], r["gy"]): tuple(r[c] for c in columns) for r in df.collect()}
    assert found(rz.draw_count_levels(pieces, [], zoom, busy), "value") == {p: (len(v),) for p, v in seen.items()}
    assert found(rz.draw_row_levels(pieces, "row_id", zoom, busy), "value") == {p: (len({row for row, _ in v}),) for p, v in seen.items()}
    assert found(rz.draw_change_levels(pieces, zoom, busy), "first", "second") == {
        p: (sum(not later for _, later in v), sum(later for _, later in v)) for p, v in seen.items()}
