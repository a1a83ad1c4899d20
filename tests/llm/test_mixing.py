import math

import numpy as np
from pyspark.sql import functions as F
from trackdensity.llm.mixing import mix_sources, poisson_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, weight double"


def corpus(spark):
    rows = [(k, "x" * 50, "en", "big" if k % 4 else "small", 50, 0.0) for k in range(4000)]
    return spark.createDataFrame([*rows, (4000, None, None, None, None, None), (4001, "", "en", "none", 0, 0.0)], SCHEMA)


def test_counts_follow_the_poisson_distribution():
    for mean in (0.0, 0.3, 2.5, 200.0):
        counts = poisson_count(np.arange(50_000), np.full(50_000, mean))
        assert abs(counts.mean() - mean) <= 5 * math.sqrt(max(mean, 1e-9) / 50_000)
        assert abs(counts.var() - mean) <= 0.05 * mean
    assert abs((poisson_count(np.arange(50_000), np.ones(50_000)) == 0).mean() - math.exp(-1)) < 0.01


def test_shares_reach_the_weights(spark):
    weights = spark.createDataFrame([("small", 3.0), ("big", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mix_sources(corpus(spark), weights).cache()
    sizes = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert set(sizes) == {"small", "big"}
    assert abs(sizes["small"] / 3000 - 1) < 0.1 and abs(sizes["big"] / 1000 - 1) < 0.15
    assert mixed.columns == [*corpus(spark).columns, "copy"]
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()


def test_default_weights_keep_odd_sources_and_repeat_exactly(spark):
    first, again = (sorted(r["doc_id"] for r in mix_sources(corpus(spark), copy_column=None).collect()) for _ in range(2))
    assert first == again and abs(len(first) / 4000 - 1) < 0.1
    assert mix_sources(corpus(spark).where("doc_id < 0")).count() == 0
