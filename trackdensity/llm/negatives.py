"""Hard negatives by the method of the Four Russians.

A score is an inner product of whole numbers.  For every eight components of the anchors a table
holds the sums over all 256 subsets.  A candidate's components are stored bit by bit: one byte
holds the same bit of eight components, and picks the sum of the anchor's components that go with it.
These sums, shifted by the place of their bit and added up, are the exact score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackdensity.llm.tables import saved

TABLE_BYTES = 4 << 20  # subset sums of one block of anchors
BLOCK_BYTES = 1 << 18  # bit planes of one block of candidates
LARGE = 2.0 ** 20  # blocks with larger components may need numbers of any size, so such vectors get blocks of their own
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
Lists = list[np.ndarray]


def whole_numbers(vectors: Lists, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component as a matrix, shorter vectors padded with zeros to a multiple of eight."""
    width = -(-max(map(len, vectors)) // 8) * 8
    large = any(len(v) and np.abs(v).max() >= LARGE for v in vectors)
    out = np.zeros((len(vectors), width), object if large else np.int64)
    for row, vector in zip(out, vectors):
        # A double of 2 ** 53 or more is whole already, and its product may not fit a double.
        row[:len(vector)] = [int(x) * scale if abs(x) >= 2.0 ** 53 else int(np.floor(x * scale)) for x in vector.tolist()] if large \
            else np.floor(vector * scale)
    return out


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """The two's complement bits ``[bit, row, group of eight]``, highest bit first; a byte's lowest bit is its first component."""
    bits = max(int(numbers.max(initial=0)), -1 - int(numbers.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((numbers >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(bits)[::-1]])


def subset_sums(anchors: np.ndarray, bits: int) -> np.ndarray:
    """Sums over all subsets of each eight components: ``[group, subset, anchor]``, in numbers that hold any score."""
    reach = int(np.abs(anchors).sum(1).max(initial=0)) << bits
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(np.int32 if reach < 2 ** 31 else np.int64 if reach < 2 ** 63 else object)
    sums = np.zeros((len(groups), 256, len(anchors)), groups.dtype)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + groups[:, k, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) and anchors (columns), held to the range of a long."""
    out = np.empty((planes.shape[1], sums.shape[2]), sums.dtype)
    for at in range(0, len(out), 128):  # few enough rows to stay in cache
        part = out[at:at + 128]
        part[:] = 0
        for place, plane in enumerate(planes[:, at:at + 128]):
            part += part
            for table, subsets in zip(sums, plane.T):
                picked = table[subsets]
                part += picked if place else -picked  # the highest bit of two's complement counts below zero
    return np.clip(out, LOWEST, HIGHEST).astype(np.int64) if out.dtype == object else out


def best(found: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and rows of the ``k`` highest allowed scores in each column, ties to the upper row."""
    n = len(found)
    if max(found.max(initial=0), -1 - found.min(initial=0)) >= 2 ** 50:  # too large to share a number with the row
        found = np.unique(found, return_inverse=True)[1].reshape(found.shape)
    keys = np.where(allowed, found.astype(np.int64) * n + np.arange(n)[::-1, None], LOWEST).T
    top = np.partition(keys, n - k, axis=1)[:, n - k:] if k < n else keys
    column, at = np.nonzero(top > LOWEST)
    return column, n - 1 - top[column, at] % n


def blocks(rows: DataFrame, row_bytes: int, most_bytes: int, planes: bool, scale: int) -> DataFrame:
    """``id, label, vector`` and further columns, packed into rows of one pickled ``block`` of bounded size.

    ``row_bytes`` is what a row takes for each component.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(k).to_numpy() for k in (0, 1))
            vectors = [np.array(v, float) for v in batch.column(2).to_pylist()]
            large = np.array([bool(len(v)) and np.abs(v).max() >= LARGE for v in vectors], bool)
            size = max(1, min(2048, most_bytes // (row_bytes * max(8, *map(len, vectors), 8)))) if vectors else 1
            for kind in (np.flatnonzero(large), np.flatnonzero(~large)):
                kind = kind[np.argsort(ids[kind], kind="stable")]
                for some in (kind[at:at + size] for at in range(0, len(kind), size)):
                    numbers = whole_numbers([vectors[k] for k in some], scale)
                    rest = [[c[k].as_py() for k in some.tolist()] for c in batch.columns[3:]]
                    block = ids[some], labels[some], bit_planes(numbers) if planes else numbers, *rest
                    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    return rows.mapInArrow(run, "block binary")


def beside_candidates(anchors: DataFrame, candidates: DataFrame, pick, fields: str) -> DataFrame:
    """Call ``pick(anchor block, candidate block, scores)`` for every two blocks, and return the arrays it makes as rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = sums = None
        for batch in batches:
            for packed, other in zip(*batch.columns):
                packed, candidate = packed.as_py(), pickle.loads(other.as_py())
                bits = len(candidate[2])
                if (packed, bits) != last:
                    last, anchor = (packed, bits), pickle.loads(packed)
                    sums = subset_sums(anchor[2], bits)
                groups = min(len(sums), candidate[2].shape[2])  # a longer vector's further components meet zeros
                found = pick(anchor, candidate, scores(sums[:groups], candidate[2][:, :, :groups]))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names)

    names = [f.split()[0] for f in fields.split(", ")]
    return anchors.crossJoin(candidates.withColumnRenamed("block", "other")).mapInArrow(run, fields)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    A negative's score lies between ``least`` and ``most`` percent of the positive's.  Scores are inner products of
    ``floor(scale * x)`` over all components x, and ties go to the smaller id.  Both tables have
    ``id`` (long), ``label`` (a whole number) and ``vector``.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.  A row is no
    positive of an anchor with its own id.  Repeated anchors count once (the smallest label and vector of an
    id), other repeated rows each.  Shorter vectors count as padded with zeros.  Scores beyond the range of a long count
    as its ends.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda df: df.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    anchors = saved(usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*"), "anchors")
    candidates = saved(blocks(usable(rows), 2, BLOCK_BYTES, True, scale), "bit-planes")

    def same_label(anchor: tuple, candidate: tuple, found: np.ndarray) -> tuple[np.ndarray, ...]:
        allowed = (candidate[1][:, None] == anchor[1]) & (candidate[0][:, None] != anchor[0])
        column, row = best(found, allowed, positives)
        return anchor[0][column], candidate[0][row], found[row, column]

    def other_label(anchor: tuple, candidate: tuple, found: np.ndarray) -> tuple[np.ndarray, ...]:
        other, out = candidate[1][:, None] != anchor[1], []
        for k in range(max(map(len, anchor[3]))):
            near = [(p[k]["id"], s := p[k]["score"], -(-least * s // 100), most * s // 100) if k < len(p) else (0, 0, 1, 0)
                    for p in anchor[3]]  # without a k-th positive, an empty range
            positive, score, low, high = np.array(near, np.int64).T
            column, row = best(found, other & (found >= low) & (found <= high), negatives)
            out.append(np.stack([anchor[0][column], positive[column], candidate[0][row], score[column], found[row, column]]))
        return tuple(np.concatenate(out, axis=1))

    def ranked(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    table_bytes = 256  # 256 sums of up to 8 bytes for every 8 components
    packed = saved(blocks(anchors, table_bytes, TABLE_BYTES * 2, False, scale), "anchor-blocks")
    near = ranked(beside_candidates(packed, candidates, same_label, "id long, positive_id long, score long"),
                  ["id"], "score", "positive_id", positives)
    near = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("positive_id").alias("id"), "score"))).alias("near"))
    with_positives = saved(blocks(anchors.join(near, "id").select("id", "label", "vector", "near"),
                                  table_bytes, TABLE_BYTES * 2, False, scale), "positives")
    found = beside_candidates(with_positives, candidates, other_label,
                              "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
