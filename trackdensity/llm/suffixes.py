"""Remove passages that repeat an earlier document, found with suffix arrays.

A passage of ``least`` bytes is routed by its anchor, the run of ``ANCHOR`` bytes in it with the
smallest hash, so equal passages meet wherever they stand.  Neighbouring passages with the same
anchor travel as one fragment.  Every bucket of fragments gets a suffix array by two-stage
sorting, in which passages with a common prefix of ``least`` bytes are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.llm.tables import read_table, saved, share_of_rows

ANCHOR = 16
SEGMENT = 1 << 16  # passages are cut from so many bytes at a time, so that arrays stay in cache
FLUSH_BYTES = 4 << 20
BUCKET_BYTES = 3 << 20
SORTED_BYTES = 1 << 18
POSITION = np.uint64((1 << 18) - 1)
FRAGMENTS = "bucket long, ids binary, starts binary, counts binary, anchors binary, text binary"
U = np.uint64


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts like them; ``data`` ends in 8 spare bytes."""
    out = np.empty(len(data) - 8, np.uint64)
    for k in range(min(8, len(out))):
        own = out[k::8]
        own[:] = data[k:k + 8 * len(own)].view(">u8")
    return out


def mixed(words: np.ndarray, at: np.ndarray | slice, after: np.ndarray | slice) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes whose halves stand at ``at`` and ``after``."""
    h = words[at] * U(0x9E3779B97F4A7C15)
    h ^= words[after] * U(0xC2B2AE3D27D4EB4F)
    h ^= h >> U(29)
    h *= U(0xBF58476D1CE4E5B9)
    return h ^ (h >> U(32))


def anchored(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Fragments of the segments that end at ``ends``: first passage, number of passages, anchor and its hash.

    ``data`` has 8 spare bytes.  Of equal hashes in a passage the leftmost counts, which depends on
    the passage alone.
    """
    words = words_at(data)
    n = len(words) - 8
    hashes = mixed(words, slice(0, n), slice(8, n + 8))
    low = (hashes & ~POSITION) | np.arange(n, dtype=np.uint64)
    span, width = least - ANCHOR + 1, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if span > width:
        low = np.minimum(low[:width - span], low[span - width:])
    anchor = (low & POSITION).astype(np.int64)
    inside = np.ones(len(low) + least, bool)
    for end in ends.tolist():
        inside[max(0, end - least + 1):end] = False
    inside = inside[:len(low)]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
    count = np.diff(np.r_[first, len(low)])
    first, count = first[inside[first]], count[inside[first]]
    return first, count, anchor[first], hashes[anchor[first]]


def pasted(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` from each ``first`` on, one after the other."""
    ends = np.cumsum(length)
    return data[np.repeat((first - ends + length).astype(np.int32), length) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]


class Batch:
    """Texts gathered until they are cut into fragments and dealt out to buckets together."""

    def __init__(self, least: int, buckets: int, common: np.ndarray):
        self.least, self.buckets, self.common = least, buckets, common
        self.clear()

    def clear(self) -> None:
        self.texts, self.ids, self.starts, self.size = [], [], [], 0

    def add(self, doc_id: int, text: bytes) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(text) - self.least + 1, SEGMENT):
            part = text[at:at + SEGMENT + self.least - 1]
            self.texts.append(part)
            self.ids.append(doc_id)
            self.starts.append(at)
            self.size += len(part)
            if self.size >= FLUSH_BYTES:
                yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """One row per bucket: its fragments' documents, places and text."""
        if not self.texts:
            return
        data = np.frombuffer(b"".join(self.texts) + bytes(8), np.uint8)
        ends = np.cumsum([len(t) for t in self.texts])
        found, at, k = [], 0, 0
        while k < len(ends):  # some texts at a time
            upto = max(k + 1, int(np.searchsorted(ends, at + SEGMENT)))
            piece = anchored(np.r_[data[at:ends[upto - 1]], np.zeros(8, np.uint8)], ends[k:upto] - at, self.least)
            found.append((piece[0] + at, piece[1], piece[2] + at, piece[3]))
            at, k = ends[upto - 1], upto
        first, count, anchor, key = map(np.concatenate, zip(*found))
        ids, starts = np.array(self.ids, np.int64), np.array(self.starts, np.int64) - np.r_[0, ends[:-1]]
        text = np.searchsorted(ends, first, side="right")
        common = np.isin(key, self.common)
        if common.any():
            single = pasted(np.arange(len(data)), first[common], count[common])
            passage = data[single[:, None] + np.arange(self.least)]
            named = np.unique(passage.view(f"V{self.least}").ravel(), return_inverse=True)[1]
            owner = np.repeat(text[common], count[common])
            earliest = np.full(named.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(earliest, named, ids[owner])
            later = ids[owner] > earliest[named]
            if later.any():  # settled here; as spans they need no match, so any bucket can take them
                spans = joined(ids[owner[later]], single[later] + starts[owner[later]], self.least)
                yield self.row(spans[0][0] % self.buckets, *spans[:2], None, spans[2])
            # The first document's passages go on, each to a bucket by its own words.
            spread = key[common].repeat(count[common])
            for column in range(0, self.least, 2):
                spread = (spread ^ passage[:, column]) * U(0x100000001B3)
            kept, rest = ~later, ~common
            first, text = np.r_[first[rest], single[kept]], np.r_[text[rest], owner[kept]]
            anchor = np.r_[anchor[rest], np.repeat(anchor[common], count[common])[kept]]
            key = np.r_[key[rest], spread[kept] ^ (spread[kept] >> U(32))]
            count = np.r_[count[rest], np.ones(kept.sum(), np.int64)]
        bucket = (key % U(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if len(order) else []
        for part in np.split(order, cuts[1:]) if len(order) else []:
            where, n = text[part], count[part]
            yield self.row(bucket[part[0]], ids[where], first[part] + starts[where],
                           (n, anchor[part] - first[part], pasted(data, first[part], n + self.least - 1)))
        self.clear()

    @staticmethod
    def row(bucket: int, ids: np.ndarray, starts: np.ndarray, rest: tuple[np.ndarray, ...] | None,
            ends: np.ndarray | None = None) -> pa.RecordBatch:
        """Fragments, or spans if there are ``ends``.  Numbers travel as differences, which compress well."""
        press = zstandard.ZstdCompressor(level=2).compress
        differences = lambda c: press(np.diff(c, prepend=0).tobytes())
        columns = [differences(ids), differences(starts)]
        columns += [press(c.astype(np.uint8).tobytes()) for c in rest] if rest else [differences(ends), None, None]
        return pa.RecordBatch.from_arrays(
            [pa.array([int(bucket)]), *(pa.array([c], pa.binary()) for c in columns)], [c.split()[0] for c in FRAGMENTS.split(", ")])


def sorted_prefixes(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` in the order of the ``depth`` bytes that follow each position."""
    order = np.argsort(words[at])
    at = at[order]
    new = np.r_[True, words[at[1:]] != words[at[:-1]]]
    for offset in [*range(8, depth - 8, 8), depth - 8]:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        group, key = np.cumsum(new)[tied], words[np.minimum(at[tied] + offset, len(words) - 1)]
        differ = np.flatnonzero((group[1:] == group[:-1]) & (key[1:] != key[:-1]))
        # Most ties are true repeats, with nothing left to sort.
        unsettled = np.zeros(group[-1] + 1, bool)
        unsettled[group[differ]] = True
        some = unsettled[group]
        tied, group, key = tied[some], group[some], key[some]
        order = np.lexsort((key, group))
        at[tied], key = at[tied[order]], key[order]
        new[tied] |= np.r_[True, key[1:] != key[:-1]][:len(tied)]
    return at


def suffix_array(data: np.ndarray, words: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions in the order of their suffixes, exact to ``depth`` bytes.

    Two-stage sorting: only suffixes smaller than their successor are compared.  Every other one
    takes its place when its successor is met in a scan over the buckets of first bytes.
    """
    n = len(data)
    change = np.flatnonzero(np.r_[data[1:] != data[:-1], True])
    next_change = np.repeat(change, np.diff(change, prepend=-1))
    smaller = np.r_[data, np.uint8(255)][next_change + 1] > data
    smaller[-1] = True
    # An induced suffix needs its successors up to the next that is sorted directly.
    stops = np.flatnonzero(smaller)
    last = np.flatnonzero(wanted & ~np.r_[wanted[1:], False])
    begin, end = last, stops[np.searchsorted(stops, last)]
    reach = np.zeros(n + 1, np.int64)
    np.add.at(reach, begin, 1)
    np.add.at(reach, end + 1, -1)
    needed = wanted | (np.cumsum(reach[:-1]) > 0)
    direct = sorted_prefixes(words, np.flatnonzero(needed & smaller), depth)
    bounds = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    open_ = needed & ~smaller
    out = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        bucket = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            wave = before[open_[before] & (data[before] == byte)]
            bucket.append(wave)
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        before = bucket[bucket > 0] - 1
        before = before[open_[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        for group in np.split(before, np.flatnonzero(np.diff(data[before])) + 1) if len(before) else []:
            induced[data[group[0]]].append(group)
        out.append(bucket)
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefix(words: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix shares its first ``depth`` bytes with the one before it."""
    same = np.r_[False, np.ones(max(0, len(order) - 1), bool)][:len(order)]
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        at = np.flatnonzero(same)
        same[at] = words[order[at] + offset] == words[order[at - 1] + offset]
    return same


def repeats(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray, text: np.ndarray,
            least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and places of the passages in a bucket that also start in a document with a smaller id.

    Fragments whose anchor no other document has are left out.  The others get suffix arrays of
    about ``SORTED_BYTES`` each; fragments with equal anchors stay together.
    """
    lengths = counts + least - 1
    offsets = np.cumsum(lengths) - lengths
    runs = np.ndarray((len(text) - ANCHOR + 1,), f"V{ANCHOR}", text, strides=(1,))
    key = mixed(runs[offsets + anchors].view(np.uint64), slice(0, None, 2), slice(1, None, 2))
    order = np.argsort(key)
    group = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
    sizes = np.diff(np.r_[group, len(order)])
    shared = np.minimum.reduceat(ids[order], group) != np.maximum.reduceat(ids[order], group)
    order = order[np.repeat(shared, sizes)]
    ends = np.cumsum(sizes[shared])
    volume = np.cumsum(lengths[order])[ends - 1] // SORTED_BYTES if len(ends) else ends
    for part in np.split(order, ends[:-1][np.diff(volume) > 0]) if len(ends) else []:
        yield repeats_among(ids[part], starts[part], counts[part], pasted(text, offsets[part], lengths[part]), least)


def repeats_among(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, data: np.ndarray,
                  least: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for some fragments, whose text ``data`` holds one after the other."""
    offsets = np.cumsum(counts + least - 1) - (counts + least - 1)
    wanted = np.zeros(len(data), bool)
    wanted[pasted(np.arange(len(data)), offsets, counts)] = True
    words = words_at(np.r_[data, np.zeros(8, np.uint8)])
    order = suffix_array(data, words, wanted, least)
    fragments = np.repeat(np.arange(len(ids)), counts + least - 1)
    fragment = fragments[order]
    begin = np.flatnonzero(~common_prefix(words, order, least))
    earliest = np.repeat(np.minimum.reduceat(ids[fragment], begin), np.diff(np.r_[begin, len(order)]))
    later = np.zeros(len(data), bool)
    later[order[ids[fragment] > earliest]] = True
    found = np.flatnonzero(later)
    return ids[fragments[found]], (starts - offsets)[fragments[found]] + found


def joined(ids: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages as spans: document, begin and end; those that follow each other are joined."""
    first = np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)][:len(ids)]
    last = np.r_[first[1:], True][:len(ids)]
    return ids[first], starts[first], starts[last] + least


def span_rows(*spans: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in spans], ["id", "begin", "end"])


def repeated_spans(docs: DataFrame, least: int = 50) -> DataFrame:
    """Spans ``(id, begin, end)`` in bytes that cover all passages of ``least`` bytes found in an earlier document.

    ``docs`` has ``id`` (long) and ``text`` (binary).  Spans of a document may overlap or touch.
    """
    total, n_docs = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count("*")).first()
    buckets = max(1, -(-total // BUCKET_BYTES))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(text.as_py(), np.uint8)
                for at in range(0, len(data) - least + 1, SEGMENT):
                    part = data[at:at + SEGMENT + least - 1]
                    keys = anchored(np.r_[part, np.zeros(8, np.uint8)], np.array([len(part)]), least)[3]
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(keys).view(np.int64))], ["key"])

    # Anchors found in about 40,000 documents or more, or in one of 200 if that is less, would overfill their bucket.
    # A sample is enough to find them, as it only decides how work is dealt out.
    sample = share_of_rows(docs.withColumnRenamed("id", "doc_id"), max(4000, n_docs // 2000))
    most = sample.select("text").mapInArrow(sampled, "key long").groupBy("key").count().where("count >= 20")
    common = np.array([r["key"] for r in most.collect()], np.int64).view(np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = Batch(least, buckets, common)
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                yield from gathered.add(doc_id.as_py(), text.as_py())
        yield from gathered.flush()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = zstandard.ZstdDecompressor().decompress
        numbers = lambda c: np.cumsum(np.frombuffer(load(c), np.int64))
        bucket, parts = None, []

        def done() -> Iterator[pa.RecordBatch]:
            if parts:
                for found in repeats(*map(np.concatenate, zip(*parts)), least):
                    yield span_rows(*joined(*found, least))
                parts.clear()

        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                if row["text"] is None:
                    yield span_rows(*(numbers(row[c]) for c in ("ids", "starts", "counts")))
                    continue
                if row["bucket"] != bucket:
                    yield from done()
                    bucket = row["bucket"]
                parts.append((numbers(row["ids"]), numbers(row["starts"]),
                              *(np.frombuffer(load(row[c]), np.uint8).astype(np.int64) for c in ("counts", "anchors")),
                              np.frombuffer(load(row["text"]), np.uint8)))
        yield from done()

    return docs.select("id", "text").mapInArrow(cut, FRAGMENTS).repartition("bucket").sortWithinPartitions(
        "bucket").mapInArrow(match, "id long, begin long, end long")


def whole_characters(piece: bytes) -> bytes:
    """A piece of UTF-8 without the parts of characters that were cut at its ends."""
    begin, end = 0, len(piece)
    while begin < min(3, len(piece)) and piece[begin] & 0xC0 == 0x80:
        begin += 1
    for back in range(1, min(3, end - begin) + 1):
        lead = piece[end - back]
        if lead & 0xC0 != 0x80:
            return piece[begin:end - back] if lead >= 0xC0 and back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4) else piece[begin:]
    return piece[begin:]


def without_repeats(docs: DataFrame, least: int = 50, characters: bool = False) -> DataFrame:
    """Take out every byte that lies in a ``least``-byte string which also starts in a document with a smaller doc_id.

    Strings are judged on the input, as UTF-8 bytes, and never cross documents.  Returns the columns
    of ``docs`` and ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (maximal removed
    runs), which replace columns of these names.  With ``characters`` a character that a cut splits goes whole,
    so that ``kept`` is text.  Null texts count as empty.  A null doc_id neither loses bytes nor makes others lose any.
    Repeated rows lose the same bytes; different texts must not share a doc_id.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    spans = saved(repeated_spans(docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("id"), text.alias("text")), least), "spans")
    spans = spans.groupBy(F.col("id").alias("__id")).agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("__spans"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def removed(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, begins, ends in batches:
            rows = []
            for whole, begin, end in zip(texts, begins, ends):
                if begin is None:
                    rows.append((whole, 0, 0))
                    continue
                upto = np.maximum.accumulate(end)
                first = np.r_[True, begin[1:] > upto[:-1]]
                begin, end = begin[first].tolist(), upto[np.r_[first[1:], True]].tolist()
                pieces = (whole[a:b] for a, b in zip([0, *end], [*begin, len(whole)]))
                kept = b"".join(map(whole_characters, pieces) if characters else pieces)
                rows.append((kept, len(whole) - len(kept), len(begin)))
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    joined = docs.join(spans, F.col("doc_id") == F.col("__id"), "left")
    return joined.withColumn("__cut", removed(text, "__spans.begin", "__spans.end")).select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in ("kept", "n_removed", "n_spans")), "__cut.*")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text in ``documents`` without its repeats of earlier documents, as sizes and a digest."""
    cut = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
