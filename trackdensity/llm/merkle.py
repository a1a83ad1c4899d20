"""Merkle trees over documents: a root per source, one root over all sources, and a proof for every document.

Trees are worked through by time-forward processing.  A node's label is the last leaf under it and
its level, so children come before their parent.  A priority queue ordered by label hands digests to
the parents; a second sweep in reverse order hands each proof down to the leaves.  One task sweeps a
subtree of ``HEIGHT`` levels at a time.  Between subtrees Spark's sort is the queue: a message
from above stands before the nodes that it is meant for.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackdensity.llm.tables import saved

HEIGHT = 8
STEPS = "array<struct<before: string, after: string>>"
ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in a row: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof in one text, from the leaf's level up and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def upward_sweep(leaves: list[str], levels: int, fan_out: int) -> tuple[list[tuple[int, int, list[str]]], str]:
    """All runs of siblings as ``(last leaf, level of the parent, digests)``, in order of the labels, and the root's digest."""
    runs, queue = [], []

    def send(level: int, node: int, digest: str) -> None:
        last = min((node // fan_out + 1) * fan_out ** (level + 1), len(leaves)) - 1
        heappush(queue, (last, level + 1, node, digest))

    for leaf, digest in enumerate(leaves):
        if levels:
            send(0, leaf, digest)
        while queue and queue[0][0] == leaf:
            _, level, node, first = heappop(queue)
            run = [first]
            while queue and queue[0][:2] == (leaf, level):
                run.append(heappop(queue)[3])
            runs.append((leaf, level, run))
            digest = sha256("".join(run).encode()).hexdigest()
            if level < levels:
                send(level, node // fan_out, digest)
    return runs, digest


def downward_sweep(runs: list[tuple[int, int, list[str]]], above: list[tuple[str, str]], leaves: int, levels: int,
                   fan_out: int) -> list[list[tuple[str, str]]]:
    """The proof of each leaf: siblings before and after it, level by level, then ``above``, the proof of the root."""
    proofs, backwards, queue = [], reversed(runs), [(1 - leaves, -levels, above)]
    while queue:
        _, level, steps = heappop(queue)
        if level == 0:
            proofs.append(steps)
            continue
        last, level, run = next(backwards)
        width = fan_out ** (level - 1)
        for k, node in enumerate(range(last // (width * fan_out) * fan_out, last // width + 1)):
            step = "".join(run[:k]), "".join(run[k + 1:])
            heappush(queue, (1 - min((node + 1) * width, leaves), 1 - level, [step, *steps]))
    return proofs[::-1]


def levels_of(size: int, fan_out: int) -> int:
    """Levels to fold in one subtree of a tree with ``size`` nodes on its lowest level."""
    levels = 0
    while size > 1 and levels < HEIGHT:
        size, levels = -(-size // fan_out), levels + 1
    return levels


def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Rows sorted by ``tree`` and ``block`` as tables that end with a subtree, and where each subtree starts and ends."""
    rest = None
    for batch in chain(batches, [None]):
        new = [] if batch is None else [pa.Table.from_batches([batch])]
        table = pa.concat_tables([rest, *new] if rest is not None else new) if new or rest is not None else None
        if table is None or not table.num_rows:
            continue
        keys = list(zip(table["tree"].to_pylist(), table["block"].to_pylist()))
        starts = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]]
        upto = len(keys) if batch is None else starts.pop()
        rest = table.slice(upto)
        if upto:
            yield table.slice(0, upto), list(zip(starts, [*starts[1:], upto]))


def by_subtree(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Nodes beside their subtree's other nodes, in order; a row without ``at`` comes first."""
    block = F.floor(F.col("at") / fan_out ** HEIGHT)
    rows = nodes.withColumn("block", F.coalesce("block", block) if "block" in nodes.columns else block)
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "at")


def tiers(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """The nodes ``(tree, at, size, digest)`` of every ``HEIGHT``-th level, up to one node per tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, blocks in subtrees(batches):
            digests, sizes = table["digest"].to_pylist(), table["size"].to_pylist()
            roots = [upward_sweep(digests[a:b], levels_of(sizes[a], fan_out), fan_out)[1] for a, b in blocks]
            first = table.take([a for a, _ in blocks])
            left = [-(-sizes[a] // fan_out ** HEIGHT) for a, _ in blocks]
            yield from pa.table([first["tree"], first["block"], pa.array(left, pa.int64()), pa.array(roots, pa.string())],
                                ["tree", "at", "size", "digest"]).to_batches()

    found = [nodes]
    while len(found) == 1 or (found[-1].agg(F.max("size")).first()[0] or 1) > 1:
        below = by_subtree(found[-1].select("tree", "at", "size", "digest"), fan_out)
        found.append(saved(below.mapInArrow(run, "tree string, at long, size long, digest string"), "nodes"))
    return found


def proven(levels: list[DataFrame], messages: DataFrame, fan_out: int) -> DataFrame:
    """The lowest nodes with ``top``, their tree's root, and ``steps``, their proof.

    ``messages`` has the same for the root of each ``tree``: ``tree, at, top, steps``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, blocks in subtrees(batches):
            digests, sizes = table["digest"].to_pylist(), table["size"].to_pylist()
            tops, above = table["top"].to_pylist(), table["steps"]
            rows, top, proofs = [], [], []
            for a, b in blocks:  # the message and then the nodes
                levels = levels_of(sizes[a + 1], fan_out)
                runs, _ = upward_sweep(digests[a + 1:b], levels, fan_out)
                steps = [(s["before"], s["after"]) for s in above[a].as_py()]
                proofs += downward_sweep(runs, steps, b - a - 1, levels, fan_out)
                rows += range(a + 1, b)
                top += [tops[a]] * (b - a - 1)
            kept = table.take(rows).drop_columns(["block", "top", "steps"])
            yield from kept.append_column("top", pa.array(top, pa.string())).append_column(
                "steps", pa.array(proofs, ARROW_STEPS)).to_batches(max_chunksize=2000)

    for nodes in reversed(levels[:-1]):
        addressed = messages.select("tree", F.col("at").alias("block"), "top", "steps")
        rows = by_subtree(nodes.unionByName(addressed, allowMissingColumns=True), fan_out)
        fields = rows.drop("block", "top", "steps").schema.add("top", "string").add("steps", addressed.schema["steps"].dataType)
        messages = rows.mapInArrow(run, fields)
    return messages


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in the given order as ``at``, and count them as ``size``.

    Rows are sorted over the whole cluster, so a tree may be spread over any number of tasks; each
    task's share is counted, and the counts before it give its first number.
    """
    rows = rows.withColumn("__row", F.monotonically_increasing_id())  # parts rows that are equal in everything else
    ordered = rows.repartitionByRange("tree", *order, "__row").sortWithinPartitions("tree", *order, "__row").withColumn(
        "__row", F.monotonically_increasing_id())
    ordered = saved(ordered.withColumn("__part", F.shiftright("__row", 33)), "ordered")
    before = Window.partitionBy("tree").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    first = ordered.groupBy("tree", "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__n")).select(
        "tree", "__part", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__n").over(Window.partitionBy("tree")).alias("size"))
    return ordered.join(first, ["tree", "__part"]).withColumn("at", F.col("__row") + F.col("__shift")).drop(
        "__row", "__part", "__shift")


def merkle_manifest(leaves: DataFrame, fan_out: int = 3) -> DataFrame:
    """Prove that every row belongs to its source and to the whole table.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf`` (a digest as made by ``row_digest``), and may have
    columns to keep.  The leaves of a source, by ascending doc_id, are joined in runs of ``fan_out``, and
    the last run may be shorter; each run's digests in one text are hashed, and so on until one is left,
    the ``subroot``.  The subroots, by source in byte order, give the ``root`` in the same way.
    ``proof`` lists the siblings before and after the row's node on every level up to the root, for ``folded``.

    A null source is a source of its own and comes first, as does a null doc_id.  Rows with the same doc_id are
    ordered by their leaf, and equal rows are leaves of their own.  An empty table gives no rows.  Columns
    named ``subroot``, ``root`` or ``proof`` are replaced.
    """
    kept = leaves.select(F.struct(*(F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "proof"))).alias("row"))
    named = kept.select(F.coalesce(F.concat(F.lit("="), "row.source"), F.lit("")).alias("tree"), "row",
                        F.col("row.doc_id").alias("id"), F.col("row.leaf").alias("digest"))
    sources = tiers(saved(numbered(named, "id", "digest"), "leaves"), fan_out)
    subroots = numbered(sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "of")
    whole = tiers(saved(subroots, "subroots"), fan_out)
    top = whole[-1].select("tree", "at", F.col("digest").alias("top"), F.array().cast(STEPS).alias("steps"))
    above = saved(proven(whole, top, fan_out), "subroot-proofs")
    found = proven(sources, above.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"),
                                         F.col("digest").alias("top"), "steps"), fan_out)
    root = whole[-1].first()
    return found.select("row.*", F.col("top").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"),
                        F.col("steps").alias("proof"))
