"""Published line-drawing matrices and tile totals."""

import math

import pytest
from pyspark.sql import types as T

from trackdensity.functions.grid import Canvas, box_tile_window
from trackdensity.operators.rasterize import rasterize_counts, rasterize_coverage, rasterize_density
from trackdensity.sources.wkb import GEOMETRY_TYPE

SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("geom_type", T.StringType()),
                       T.StructField("parts", GEOMETRY_TYPE)])
CANVAS = Canvas(-1.0, -1.0, 1.0, 1.0, 3, 3)
W = 1 / math.sqrt(2)


def line(spark, a, b):
    pts = [{"x": float(a[0]), "y": float(a[1])}, {"x": float(b[0]), "y": float(b[1])}]
    return spark.createDataFrame([(1, "LineString", [pts])], SCHEMA)


def matrix(df):
    m = [[0.0] * 3 for _ in range(3)]
    for r in df.collect():
        m[r.gy][r.gx] = float(r.value)
    return m


CASES = [
    ("G1", (-1, -1), (0, 1), "counts", [[0, 1, 0], [0, 1, 0], [1, 0, 0]], 0),
    ("G2", (-1, -1), (1, 1), "coverage", [[0, .29, 1], [.29, 1, .29], [1, .29, 0]], 0.005),
    ("G3", (-1, -1), (0, 1), "coverage", [[.33, .78, 0], [.78, .33, 0], [.78, 0, 0]], 0.005),
    ("G4", (-1, 1), (0, 1), "coverage", [[.5, .5, 0], [0, 0, 0], [0, 0, 0]], 0.005),
    ("G5", (-1, 0), (1, 0), "density", [[0, 0, 0], [.7071, .7071, .7071], [0, 0, 0]], 0.00005),
    ("G6", (-1, -1), (0, 1), "density", [[.2328, .5490, 0], [.5490, .2328, 0], [.5490, 0, 0]], 0.00005),
    ("G7", (-1, -1), (1, 1), "density", [[0, .2071, .7071], [.2071, .7071, .2071], [.7071, .2071, 0]], 0.00005),
]


@pytest.mark.parametrize("name,a,b,mode,want,tol", CASES, ids=[c[0] for c in CASES])
def test_line_matrices(spark, name, a, b, mode, want, tol):
    df = line(spark, a, b)
    if mode == "counts":
        got = matrix(rasterize_counts(df, CANVAS))
    elif mode == "coverage":
        got = matrix(rasterize_coverage(df, CANVAS, 1.0))
    else:
        got = matrix(rasterize_density(df, CANVAS, W))
    for gr, wr in zip(got, want):
        for g, w in zip(gr, wr):
            assert abs(g - w) <= tol + 1e-12, (name, got)


SHIPPED = (-174.0, 11.0, -60.0, 51.5)
TOTALS = {5: 66, 6: 210, 7: 779, 8: 2952, 9: 11573, 10: 45825, 11: 182369, 12: 728178, 13: 2908995, 14: 11628549}


def boxes(spark, box):
    return spark.createDataFrame([(1, *box)], "box_id long, west double, south double, east double, north double")


def test_shipped_box_render_window_matches_totals():
    for z, n in TOTALS.items():
        tx0, ty0, tx1, ty1 = box_tile_window(*SHIPPED, z)
        assert (tx1 - tx0 + 1) * (ty1 - ty0 + 1) == n


def test_tile_bounds_value(spark):
    from trackdensity.functions.grid import tile_bounds_columns

    df = spark.createDataFrame([(7, 37, 48)], "z int, tx int, ty int")
    r = df.select(*tile_bounds_columns("z", "tx", "ty", 1024)).first()
    assert round(r.left, 3) == -8453323.832
    assert round(r.bottom, 3) == 4696291.018
    assert round(r.right, 3) == -8140237.764
    assert round(r.top, 3) == 5009377.086
