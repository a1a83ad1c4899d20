import math
import random

import numpy as np
from trackdensity.llm.negatives import bit_planes, hard_negatives, scores, subset_sums, whole_numbers

SCHEMA = "id long, label int, vector array<float>, rank string"


def plain_negatives(rows, every, positives, negatives):
    exact = lambda x: math.floor(x * 256) if abs(x) < 2 ** 53 else int(x) * 256
    rows = [(i, label, [exact(x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor in sorted({r[0] for r in rows if r[0] % every == 0}):
        _, own, vector = min(r for r in rows if r[0] == anchor)
        held = lambda score: max(-2 ** 63, min(2 ** 63 - 1, score))
        scored = sorted((-held(sum(a * b for a, b in zip(vector, v))), i, label) for i, label, v in rows)
        for p, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:positives]:
            fit = [s for s in scored if s[2] != own and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            out += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fit)]
    return sorted(out)


def mined(spark, rows, every, positives, negatives):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = hard_negatives(table.where(table.id % every == 0), table, positives, negatives)
    return sorted(map(tuple, found.collect()))


def test_looked_up_scores_are_inner_products():
    draw = np.random.default_rng(2)
    for width, reach in ((3, 1), (64, 1), (65, 1000), (9, 1e7), (9, 1e30)):
        a, b = (whole_numbers(list(draw.uniform(-reach, reach, (n, width))), 256) for n in (7, 300))
        planes = bit_planes(b)
        assert (scores(subset_sums(a, len(planes)), planes) == np.clip(b @ a.T, -2 ** 63, 2 ** 63 - 1)).all()


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    draw = random.Random(6)
    rows = [(k, k % 4, [draw.uniform(-0.1, 0.5) for _ in range(12)]) for k in range(400)]
    rows += [(k, k % 3, [0.25] * 12) for k in range(400, 700)]  # many ties
    rows += [(700, 1, None), (701, None, [1.0] * 12), (710, 1, [math.nan] * 12), (720, 1, [None] * 12), (None, 1, [1.0] * 12),
             (730, 1, [0.5, 0.5]), (740, 1, []), rows[40], rows[41]]
    assert mined(spark, rows, 20, 3, 6) == plain_negatives(rows, 20, 3, 6)


def test_large_components_and_small_tables(spark):
    rows = [(k, k % 2, [float(k + 1), 0.5, 3.0]) for k in range(30)] + [(40, 0, [1e30, 1.0, 0.0]), (41, 1, [5e29, 1.0, 0.0]), (42, 0, [2e9, 1.0, 0.0])]
    assert mined(spark, rows, 10, 2, 3) == plain_negatives(rows, 10, 2, 3)
    assert mined(spark, rows[:1], 1, 2, 3) == mined(spark, [], 1, 2, 3) == []
