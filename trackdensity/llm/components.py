"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackdensity.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two long columns ``a`` and ``b``.  Each pass hangs larger nodes on the
    smallest node known around them (large-star, then small-star), which ends with one star
    per component after about log(n) passes.  Minima are partial aggregates and links meet
    them in plain joins, so a node with very many links is split like any skewed join key.
    Self-links and nulls are ignored; an empty table gives an empty result.
    """
    stars = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links")
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        around = stars.union(stars.select("root", "node")).groupBy("node").agg(F.min("root").alias("low"))
        large = stars.join(around.withColumnRenamed("node", "root"), "root").select(
            "node", F.least("low", "root").alias("root")).distinct()
        large = saved(large, "large-star")
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array(
            F.struct(F.col("node"), F.col("low").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("s")).select("s.*")
        stars = saved(small.where("node <> root").distinct(), "small-star")
    return stars
