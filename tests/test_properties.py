"""Properties of the count rasteriser over generated lines."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

import brute
from trackdensity.functions.grid import Canvas
from trackdensity.operators.rasterize import rasterize_counts
from trackdensity.sources.wkb import GEOMETRY_TYPE

SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("geom_type", T.StringType()),
                       T.StructField("parts", GEOMETRY_TYPE)])
coord = st.floats(min_value=-4.0, max_value=20.0, allow_nan=False).map(lambda v: round(v * 4) / 4)
line = st.lists(st.tuples(coord, coord), min_size=1, max_size=5)
track = st.lists(line, min_size=1, max_size=2)


def frame(spark, rows):
    data = [(i, "MultiLineString", [[{"x": float(x), "y": float(y)} for x, y in p] for p in parts])
            for i, parts in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def counts(spark, rows):
    if not rows:
        return Counter()
    out = rasterize_counts(frame(spark, rows), Canvas(0, 0, 16, 16, 16, 16)).collect()
    return Counter({(r.gx, r.gy): r.value for r in out})


@settings(max_examples=8, deadline=None)
@given(st.lists(track, min_size=1, max_size=6), st.integers(min_value=0, max_value=6))
def test_splitting_the_input_adds_up(spark, rows, cut):
    whole = counts(spark, rows)
    assert whole == counts(spark, rows[:cut]) + counts(spark, rows[cut:])
    assert whole == brute.count_visits(rows, 0.0, 0.0, 16.0, 16)


@settings(max_examples=8, deadline=None)
@given(st.tuples(coord, coord), st.tuples(coord, coord))
def test_lone_segment_visits(spark, a, b):
    cv = Canvas(-8, -8, 24, 24, 32, 32)  # both ends always on the canvas
    got = rasterize_counts(frame(spark, [[[a, b]]]), cv).collect()
    x0, y0 = brute.bin_value(a[0], -8, 32, 32, False), brute.bin_value(a[1], -8, 32, 32, True)
    x1, y1 = brute.bin_value(b[0], -8, 32, 32, False), brute.bin_value(b[1], -8, 32, 32, True)
    assert sum(r.value for r in got) == max(abs(x1 - x0), abs(y1 - y0)) + 1
