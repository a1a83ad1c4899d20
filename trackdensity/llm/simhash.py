"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Fingerprints within the radius agree on at least one of ``radius + 1`` bit blocks.  Each distinct
fingerprint is therefore sent to one shard per block, and any two within the radius meet in a shard.  A
shard is a BK-tree over the fingerprints that share a block, of which a billion documents have some hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.llm.components import connected_components
from trackdensity.llm.tables import read_table, saved

SEED = 42
CHUNK_BYTES = 1 << 20
ASCII_SPACE = b" \t\n\r\x0b\x0c"


def word_chunks(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """Words of a text in chunks of about 1 MB; each chunk repeats the last ``overlap`` words."""
    at, last = 0, []
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data) and data[end] not in ASCII_SPACE:
            end += 1
        words = last + data[at:end].split()
        if len(words) > overlap or end == len(data):
            yield words
            last = words[len(words) - overlap:] if overlap else []
        else:
            last = words
        at = end


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    lanes = np.uint64(0x0101010101010101)
    for part in np.array_split(hashes, max(1, -(-len(hashes) // 255))):
        # Sums of up to 255 single bits fit a byte, so eight bit positions add up in one word.
        sums = [np.add.reduce((part >> np.uint64(k)) & lanes) for k in range(8)]
        counts += np.array(sums, "<u8").view(np.uint8).reshape(8, 8)
    return counts.T.ravel()


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 for a text without words."""
    counts, total = np.zeros(64, np.int64), 0
    for words in word_chunks((text or b"").lower(), shingle_words - 1):
        if len(words) < shingle_words and total:
            continue
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
        if len(words) < shingle_words:
            shingles = [b" ".join(words)] if words else []
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        counts += bit_counts(hashes)
        total += len(hashes)
    return sum(1 << k for k in np.flatnonzero(counts * 2 > total).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every row; ``bits`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, bits long")


class BKTree:
    """Fingerprints by Hamming distance: a node's child under key d lies at distance d from it."""

    def __init__(self, radius: int):
        self.radius, self.root = radius, None

    def add(self, value: int) -> list[int]:
        """Insert a new value and return those already there within the radius."""
        if self.root is None:
            self.root = (value, {})
            return []
        near, todo = [], [self.root]
        while todo:
            other, children = todo.pop()
            d = (value ^ other).bit_count()
            if d <= self.radius:
                near.append(other)
            todo += [children[e] for e in range(d - self.radius, d + self.radius + 1) if e in children]
        node = self.root
        while (d := (value ^ node[0]).bit_count()) in node[1]:
            node = node[1][d]
        node[1][d] = (value, {})
        return near


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all values of a shard which chains within the radius connect; none is redundant."""
    tree, parent, links = BKTree(radius), {}, []

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        parent[value] = value
        for other in tree.add(value):
            if (a := find(value)) != (b := find(other)):
                parent[a] = b
                links.append((value, other))
    return links


def block_masks(radius: int) -> list[int]:
    """The masks of ``radius + 1`` bit blocks: so many cannot all differ in ``radius`` bits."""
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    return [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between distinct ``bits`` that connect all fingerprints within ``radius`` bits."""
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius)]
    keys = F.array(*(F.struct(F.lit(k).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                     for k, m in enumerate(signed)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 3), np.int64)
        for batch in chain(batches, [None]):
            rows = kept if batch is None else np.concatenate(
                [kept, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)])
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)]) if len(rows) else rows[:, 0]
            ends = np.r_[starts[1:], len(rows)].astype(np.int64)
            whole = len(starts) if batch is None else max(len(starts) - 1, 0)
            links = [pair for s, e in zip(starts[:whole].tolist(), ends[:whole].tolist()) if e - s > 1
                     for pair in shard_links(rows[s:e, 2].astype(np.uint64).tolist(), radius)]
            kept = rows[starts[whole]:] if whole < len(starts) else rows[:0]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (prints.select("bits").distinct().select("bits", F.explode(keys).alias("k"))
            .select(F.col("k.part").cast("long").alias("part"), "k.key", "bits")
            .repartition("part", "key").sortWithinPartitions("part", "key", "bits").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` bits, directly or by a chain.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of the group.  Only ``doc_id`` and ``text`` are
    read.  Null and empty texts have fingerprint 0 and are linked like any other; repeated
    rows stay repeated; a null doc_id is never a component_id unless its group has no other.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(fingerprint_links(prints, radius))
    smallest = prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    member = smallest.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", F.coalesce("root", "bits").alias("root"), "doc_id")
    member = saved(member, "members")
    groups = member.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = saved(member.join(groups, "root").select("bits", "component_id"), "components")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 3-word shingles, up to 2 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group, once if its row repeats.

    Documents with a null doc_id all stay, as nothing tells them apart.
    """
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle_words, radius)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept")).distinct()
    first = docs.join(kept, F.col("doc_id") == F.col("__kept"), "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id IS NULL"))
