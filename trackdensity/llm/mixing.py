"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.llm.tables import read_table, saved

MEAN_PER_DRAW = 64.0


def poisson_count(seed: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Invert the Poisson distribution of each mean at a uniform number made from each 64-bit seed.

    Large means are split into equal parts of at most 64, each with a number of its own, as
    Poisson counts add up.
    """
    parts = np.maximum(1, np.ceil(mean / MEAN_PER_DRAW)).astype(np.int64)
    total = np.zeros(len(mean), np.int64)
    for part in range(parts.max(initial=0)):
        bits = seed.astype(np.uint64) + np.uint64((part * 0x9E3779B97F4A7C15) % 2 ** 64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
        uniform = (bits >> np.uint64(11)) / 2.0 ** 53
        own = mean / parts
        term = np.exp(-own)
        below, k = term.copy(), 0
        while len(more := np.flatnonzero((uniform >= below) & (part < parts) & (term > 1e-300))):
            k += 1
            total[more] += 1
            term = term * own / k
            below = below + term
    return total


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.7, size: Column | None = None,
                seed: int = 17, copy_column: str | None = "copy") -> DataFrame:
    """Repeat or drop documents so that each source's expected share of the output follows its weight.

    A source's repetition rate is its target size over its actual size; the expected total size
    stays that of the sources kept.  ``weights`` has columns ``source`` and ``weight``; without it
    a source weighs its size to the power ``exponent``, which favours small sources.  Every document is taken a Poisson-distributed number of times with
    that mean, drawn from a hash of its id and text, so a rerun gives the same mix.  The output
    is in random order over all partitions and has the input's columns and ``copy_column``
    (from 0; left out if None), which replaces an input column of that name.  ``size`` defaults to the characters of ``text``.

    A null source is a source like any other; sources without a positive weight are dropped;
    a source that holds no text at all is kept as it is.  Repeated rows get equal counts.
    """
    size = F.coalesce(F.length("text") if size is None else size, F.lit(0)).cast("double")
    sources = docs.groupBy(F.col("source").alias("__source")).agg(F.sum(size).alias("__size"))
    if weights is None:
        sources = sources.withColumn("__weight", F.greatest(F.pow("__size", F.lit(exponent)), F.lit(1e-9)))
    else:
        wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("__weight"))
        sources = sources.join(wanted, F.col("__source").eqNullSafe(F.col("source"))).drop("source")
    sources = saved(sources, "sources")
    total, weight = sources.agg(F.sum("__size"), F.sum("__weight")).first()
    rates = sources.select("__source", F.when(
        F.col("__size") > 0, F.lit(total) * F.col("__weight") / (F.lit(weight) * F.col("__size"))).otherwise(1.0).alias("__rate"))

    @F.pandas_udf("long")
    def times(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hashed, mean in batches:
            yield pd.Series(poisson_count(hashed.to_numpy(), mean.to_numpy()))

    rated = docs.join(rates, F.col("source").eqNullSafe(F.col("__source")))
    counted = rated.withColumn("__hash", F.xxhash64("doc_id", "text", F.lit(seed))).withColumn(
        "__times", times("__hash", "__rate")).where("__times > 0")
    copies = counted.withColumn("__copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__times") - 1)))
    order = F.xxhash64("__hash", "__copy")
    mixed = copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != copy_column]
    return mixed.select(*kept, *([F.col("__copy").alias(copy_column)] if copy_column else []))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed so that sources weigh in by their size to the power 0.7."""
    return mix_sources(read_table(spark, data_dir, "documents"), exponent=0.7)
