import math
import random

from pyspark.sql import functions as F
from trackdensity.llm.topk import quantised, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def search(spark, rows, k, every=5):
    vectors = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).select(
        F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    found = top_k(vectors.where(F.col("id") % every == 0), vectors, k).collect()
    return sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found)


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    draw = random.Random(1)
    rows = [(k, [draw.randint(-3, 3) / 4 for _ in range(6)]) for k in range(300)]
    rows += [(k, [0.5] * 6) for k in range(300, 360)]  # many ties
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (405, [math.nan] * 6), (410, [math.inf] * 6), (None, [1.0] * 6)]
    expected = []
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    for q in whole:
        if q % 5 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert search(spark, rows + odd, 7) == expected


def test_fewer_candidates_than_k_and_large_components(spark):
    big = [(0, [1e9, -1e9]), (1, [1e9, 1.0]), (2, [0.0, 3e9])]
    a, b = 1024 * 10 ** 9, 1024 * 3 * 10 ** 9
    limit = 2 ** 63 - 1
    assert search(spark, big, 5) == [(0, 1, 1, min(limit, a * a - a * 1024)), (0, 2, 2, max(-limit, -a * b))]
    assert search(spark, [(0, [1.0])], 5) == []
    assert search(spark, [], 5) == []


def test_components_of_any_finite_size_take_part(spark):
    rows = [(0, [2.0 ** 42, 1.0]), (1, [3e38, -1.0]), (2, [-2.0 ** 43, 0.5]), (3, [1.0, 1.0])]
    limit = 2 ** 63 - 1
    assert search(spark, rows, 5) == [(0, 1, 1, limit), (0, 2, 3, 2 ** 62 + 2 ** 20), (0, 3, 2, -limit)]
