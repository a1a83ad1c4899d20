"""Pack tokenised documents into training windows of near-equal fill.

Documents are tokenised and cut into pieces; only the pieces' sizes travel on.  They are dealt
into pools of bounded size, and each pool is split over its windows by multiway differencing
(Karmarkar-Karp): the two partial partitions with the largest imbalance are merged so that the
fullest window of one meets the emptiest of the other, until one partition is left.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackdensity.llm.tables import read_table, saved

PIECE = "piece_id long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
WORDS_KEPT = 400_000


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit bytes, worked out once and kept.

    For byte-level vocabularies that lower case, and drop the white space they split at: there a
    text's ids are those of its words in order, and those of ``word,`` are those of both parts.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies write printable bytes as themselves and number the others from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.written = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in printable)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain = self.PLAIN.fullmatch(text)
        if plain and plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        else:
            if plain:  # one run of letters is one unit, which the model takes without further preparation
                unit = text.lower().encode().decode("latin-1").translate(self.written)
                found = [t.id for t in self.tokenizer.model.tokenize(unit)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = array("I", found).tobytes()
        self[word] = ids
        return ids

    def of(self, text: bytes | None) -> bytes:
        if len(self) > WORDS_KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, (text or b"").split()))


@cache
def word_tokens(path: str) -> WordTokens:
    """One for all tasks that a Python worker runs, so that common words are worked out once."""
    return WordTokens(path)


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int, window: int, piece: int) -> DataFrame:
    """Tokenise every text, append ``end_id`` and cut: full windows first, then pieces of at most ``piece`` ids."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = word_tokens(tokenizer_path), count(TaskContext.get().partitionId() << 36)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                doc_id, ids = doc_id.as_py(), tokens.of(text.as_py()) + end
                n = len(ids) // 4
                full = n // window * window
                cuts = [*range(0, full, window), *range(full, n, piece), n]
                rows += [(next(number), doc_id, a, b - a, zlib.crc32(ids[4 * a:4 * b]), n) for a, b in zip(cuts, cuts[1:])]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             [c.split()[0] for c in PIECE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, PIECE)


def differencing(sizes: list[int], k: int) -> list[int]:
    """Deal items over ``k`` groups of near-equal sums; return each item's group.

    A partial partition lists its non-empty groups by falling sum.  Sums are kept relative to
    the emptiest of the ``k`` groups, as only differences matter.
    """
    parent = list(range(len(sizes)))  # a group is a tree of items, named by its root
    order = count()
    heap = [(-s, next(order), np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, a_root = heapq.heappop(heap)
        _, _, b, b_root = heapq.heappop(heap)
        alone = len(b) - max(0, len(a) + len(b) - k)  # groups of b that find an empty place beside a
        if alone < len(b):
            shared = len(a) - (len(b) - alone)
            a = np.concatenate([a[:shared], a[shared:] + b[alone:][::-1]])
            for kept, joined in zip(a_root[shared:].tolist(), b_root[alone:][::-1].tolist()):
                parent[joined] = kept
        sums, roots = np.concatenate([a, b[:alone]]), np.concatenate([a_root, b_root[:alone]])
        by_sum = np.argsort(-sums, kind="stable")
        sums, roots = sums[by_sum], roots[by_sum]
        if len(sums) == k:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), next(order), sums, roots))
    group = {root: g for g, root in enumerate(heap[0][3].tolist())} if heap else {}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    return [group[root(i)] for i in range(len(sizes))]


def pack_pool(pool: pd.DataFrame, window: int) -> pd.DataFrame:
    """Place a pool's pieces in windows; one more window whenever the fullest exceeds its capacity."""
    pool = pool.sort_values("piece_id", ignore_index=True)
    full = pool["length"] == window
    sizes = pool["length"][~full].tolist()
    k = max(1, -(-sum(sizes) // window))
    groups = differencing(sizes, k)
    while sizes and np.bincount(groups, sizes).max() > window:
        k += 1
        groups = differencing(sizes, k)
    place = np.empty(len(pool), np.int64)
    place[~full] = groups
    place[full] = k + np.arange(full.sum())
    pool["sequence_id"] = pool["pool"] * 2 ** 32 + place
    pool["offset"] = pool.groupby("sequence_id")["length"].cumsum() - pool["length"]
    return pool[[c.split()[0] for c in PACKED.split(", ")]]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096, piece: int = 512,
         pool_windows: int = 512, pool_pieces: int = 16_384) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Each row of ``docs`` is a document of its own, also when
    its doc_id is null or repeats; null and empty texts are the end id alone.  An empty table
    gives an empty result.  Only ``doc_id`` and ``text`` are read.
    """
    cut = saved(pieces(docs, tokenizer_path, end_id, window, piece), "pieces")
    tokens, rows = cut.where(F.col("length") < window).agg(F.sum("length"), F.count("*")).first()
    pools = max(1, -(-(tokens or 0) // (window * pool_windows)), -(-rows // pool_pieces))
    return (cut.withColumn("pool", F.pmod(F.xxhash64("piece_id"), F.lit(pools)))
            .groupBy("pool").applyInPandas(lambda pool: pack_pool(pool, window), PACKED))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 4096 tokens over the whole ``documents`` table, with the tokenizer in ``$TOKENIZER_DIR``."""
    return pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
