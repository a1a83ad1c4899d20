"""Exact top-k search by inner product: histograms of all scores locate each query's k-th value.

Vectors are packed into blocks, and every block of queries meets every block of candidates.
Each pass scores all pairs of a block with one matrix product and counts the scores in bins;
summed over all blocks, the counts tell which bin holds a query's k-th best score.  The next
pass splits that bin further until it is one score wide.  A last pass keeps the scores at or
above the k-th value.  No pass ever ships a score that cannot matter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackdensity.llm.tables import read_table, saved

QUERIES_PER_BLOCK = 512
ROWS_PER_BLOCK = 2048
BLOCK_BYTES = 1 << 20
LARGE = 2.0 ** 22  # vectors with such components get blocks of their own, as their scores may need numbers of any size
BIN_BITS = 11
BLOCK = "ids binary, vectors binary, low binary"


def quantised(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component as doubles; null if the vector or any component isn't finite."""
    def floored(x: Column) -> Column:
        scaled = F.greatest(F.least(x.cast("double") * scale, F.lit(sys.float_info.max)), F.lit(-sys.float_info.max))
        return F.when(F.abs(scaled) < 2.0 ** 52, F.floor(scaled).cast("double")).otherwise(scaled)  # larger doubles are whole

    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, floored))


def packed(vectors: DataFrame) -> DataFrame:
    """Blocks of ``(id, vector, low)`` rows: ids, zero-padded matrix and thresholds, each as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, low = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            large = np.array([bool((np.abs(v) >= LARGE).any()) for v in vectors], bool)
            size = max(1, min(ROWS_PER_BLOCK, BLOCK_BYTES // (8 * max(1, *map(len, vectors), 1)))) if len(ids) else 1
            for kind in (np.flatnonzero(~large), np.flatnonzero(large)):
                for some in (kind[at:at + size] for at in range(0, len(kind), size)):
                    matrix = np.zeros((len(some), max(1, *(len(vectors[k]) for k in some), 1)))
                    for row, k in zip(matrix, some):
                        row[:len(vectors[k])] = vectors[k]
                    yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in (ids[some], matrix, low[some])],
                                                     ["ids", "vectors", "low"])

    return vectors.select("id", "vector", "low").mapInArrow(run, BLOCK)


def scores(q_ids: bytes, q: bytes, c_ids: bytes, c: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of both sides and the exact integer scores of all their pairs; a query's own row scores lowest.

    Shorter vectors count as padded with zeros.
    """
    left, right = np.frombuffer(q_ids, np.int64), np.frombuffer(c_ids, np.int64)
    a, b = np.frombuffer(q).reshape(len(left), -1), np.frombuffer(c).reshape(len(right), -1)
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(width, 1) < 2.0 ** 53:
        out = (a @ b.T).astype(np.int64)
    else:  # beyond exact doubles: whole numbers of any size, then held to the range of a long
        whole = np.vectorize(int, otypes=[object])
        exact = whole(a) @ whole(b).T
        out = np.clip(exact, LOWEST + 1, -LOWEST - 1).astype(np.int64)
    out[left[:, None] == right] = LOWEST
    return left, right, out


LOWEST = -(1 << 63)


def pairs_of_blocks(queries: DataFrame, candidates: DataFrame, blocks: int) -> DataFrame:
    """Each block of queries beside each block of candidates; queries bring their threshold."""
    return packed(queries.repartition(blocks)).select(
        F.col("ids").alias("q_ids"), F.col("vectors").alias("q"), F.col("low").alias("q_low")).crossJoin(
        candidates.select("ids", "vectors"))


def histograms(pairs: DataFrame, bits: int, k: int) -> DataFrame:
    """Count, per query, the scores from ``low`` on in bins of ``2 ** bits``.

    Of each block of candidates only the bins down to its own k-th best score are sent: the
    k-th best of all rows cannot lie lower.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, _, found = scores(row["q_ids"], row["q"], row["ids"], row["vectors"])
                top = -np.partition(-found, min(k, found.shape[1]) - 1)[:, :k] if k < found.shape[1] else found
                at_least = np.maximum(top.min(1) >> bits << bits, np.frombuffer(row["q_low"], np.int64))
                r, c = np.nonzero((found >= at_least[:, None]) & (found > LOWEST))
                cells, counts = np.unique(np.stack([r, found[r, c] >> bits]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[cells[0]]), pa.array(cells[1]), pa.array(counts.astype(np.int64))], ["id", "bin", "n"])

    counted = pairs.mapInArrow(run, "id long, bin long, n long")
    return counted.groupBy("id", "bin").agg(F.sum("n").alias("n"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to the smaller id.

    Both inputs have ``id`` (long) and ``vector`` (array of whole doubles).  Rows with a null
    id or vector take no part; neither do candidates that carry the query's own id.  Repeated
    queries count once (the smallest vector of an id), repeated candidates each.  Returns
    ``query_id, rank, vec_id, score``; fewer rows where there are fewer candidates.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    queries = saved(queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
                    .withColumn("low", F.lit(LOWEST)), "queries")
    blocks = saved(packed(candidates.where(usable).select("id", "vector", F.lit(0).cast("long").alias("low"))), "blocks")
    n_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    longest = F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    reach = (queries.agg(longest).first()[0] or 0) * (candidates.where(usable).agg(longest).first()[0] or 0)
    bits = min(62, int(reach + 1).bit_length() + 1)
    below = Window.partitionBy("id").orderBy(F.desc("bin"))
    while bits:
        bits = max(0, bits - BIN_BITS)
        counts = histograms(pairs_of_blocks(queries, blocks, n_blocks), bits, k)
        kth = (counts.withColumn("above", F.sum("n").over(below)).where(F.col("above") >= k)
               .groupBy("id").agg((F.max("bin") * F.lit(1 << bits)).alias("found")))
        queries = saved(queries.join(kth, "id", "left").select(
            "id", "vector", F.coalesce("found", "low").alias("low")), "thresholds")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, others, found = scores(row["q_ids"], row["q"], row["ids"], row["vectors"])
                r, c = np.nonzero((found >= np.frombuffer(row["q_low"], np.int64)[:, None]) & (found > LOWEST))
                order = np.lexsort((others[c], -found[r, c], r))
                r, c = r[order], c[order]
                rank = np.arange(len(r)) - np.searchsorted(r, r)
                r, c = r[rank < k], c[rank < k]  # a block's rows beyond its first k can't be among the first k of all
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[r]), pa.array(others[c]), pa.array(found[r, c])], ["query_id", "vec_id", "score"])

    best = pairs_of_blocks(queries, blocks, n_blocks).mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches in ``embeddings`` for every row whose vec_id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors.where(F.col("id") % 100 == 0), vectors, 10)
