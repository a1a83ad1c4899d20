"""Find licence texts, headers and short notices in documents by comparing word windows with templates."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackdensity.llm.tables import read_table

# Short notices by which authors put a work under a licence, one line each.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "This file is released under the Apache License 2.0."],
    "bsd-3-clause": ["Released under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license."],
    "cc-by-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0-1.0": ["Released into the public domain under CC0 1.0."],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "lgpl-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def templates() -> dict[str, list[str]]:
    """Short notices, standard file headers and full texts by licence."""
    known = {name: list(notices) for name, notices in NOTICES.items()}
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        known.setdefault(file.name.removesuffix(".txt").removesuffix(".header"), []).append(file.read_text(encoding="utf-8"))
    return known


def notice_words(notice: str) -> list[str]:
    """Words of letters and digits in lower case."""
    return re.findall(r"[^\W_]+", notice.lower())


def notice_bigrams(notice: str) -> list[str]:
    """Distinct pairs of neighbouring words: lower case, letters and digits only."""
    words = notice_words(notice)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def once(rows: DataFrame, name: str, value: Column, *keep: str) -> DataFrame:
    """Add a column as generated rows, so that later filters read its value and don't compute it again."""
    return rows.select(*keep, F.explode(F.array(value)).alias(name))


def words_of(text: Column) -> Column:
    """The words of a text, as ``notice_words`` finds them."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def neighbours(words: str, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of every two neighbours in an array column."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), join)


def texts_of(values: list[str]) -> Column:
    """A constant array of strings without line breaks."""
    return F.split(F.lit("\n".join(values)), "\n")


def likely(docs: DataFrame, pairs: list[list[str]], needed: list[int]) -> DataFrame:
    """``row, doc_id, k, placed``: documents with the templates ``k`` of whose word pairs they hold as many as needed.

    ``placed`` has the document's word pairs in order, each with its line.  A text that holds
    ``needed`` pairs of a template holds one of any ``len(pairs) - needed + 1`` of them, so most
    documents are ruled out by the longest, which are rare elsewhere.
    """
    rare = sorted({p for own, n in zip(pairs, needed) for p in sorted(own, key=lambda p: (-len(p), p))[:len(own) - n + 1]})
    rows = once(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "words", words_of(F.col("text")), "row", "doc_id", "text")
    paired = once(rows, "pairs", neighbours("words", lambda a, b: F.concat(a, F.lit(" "), b)), "row", "doc_id", "text")
    some = paired.where(F.arrays_overlap("pairs", texts_of(rare)))
    fits = F.array_compact(F.array(*(F.when(F.size(F.array_intersect("pairs", texts_of(own))) >= n, F.lit(k))
                                     for k, (own, n) in enumerate(zip(pairs, needed)))))
    found = once(some, "fits", fits, "row", "doc_id", "text").where(F.size("fits") > 0)
    lines = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(
        words_of(line), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    placed = once(once(found, "words", lines, "row", "doc_id", "fits"), "placed", neighbours("words", lambda a, b: F.struct(
        F.concat(a["word"], F.lit(" "), b["word"]).alias("pair"), a["line"].alias("line"))), "row", "doc_id", "fits")
    return placed.select("row", "doc_id", F.explode("fits").alias("k"), "placed")


def scan_licences(docs: DataFrame, known: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Passages whose word pairs reach a Dice coefficient of ``least`` with a template.

    ``known`` has the templates by licence, by default those of ``templates()``.  Each is compared
    with every window of as many words in the whole text, line breaks and punctuation ignored, that
    starts with one of its pairs; near the end of a text windows are shorter.  Of windows at most
    half a template apart, the one that shares most pairs with it counts, then the highest
    coefficient, then the first.  Where several templates fit, each word pair belongs to the one that
    shares most pairs, and a passage counts if it owns at least half of those it shares.

    Returns ``doc_id, line`` (where the passage starts, from 0), ``licence`` and ``dice``.  Null and
    empty texts have no rows; repeated rows give repeated matches.  Built-in functions only; shuffles
    move the documents that hold enough of a template's pairs, and no others.
    """
    own = [(name, len(notice_words(text)), pairs) for name, texts in sorted((known or templates()).items())
           for text in texts if (pairs := notice_bigrams(text))]
    names, lengths, pairs = map(list, zip(*own))
    needed = [math.ceil(len(p) * least / (2 - least) - 1e-9) for p in pairs]  # fewer shared pairs can't reach the coefficient
    of = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("k") + 1)
    at = Window.partitionBy("row", "k")

    placed = likely(docs, pairs, needed).repartition("row", "k").select("row", "doc_id", "k", F.posexplode("placed").alias("at", "placed"))
    table = docs.sparkSession.range(1).select(F.explode(texts_of([f"{k} {p}" for k, own in enumerate(pairs) for p in own])).alias("known"))
    marked = placed.select("row", "doc_id", "k", "at", "placed.*").join(
        F.broadcast(table), F.concat("k", F.lit(" "), "pair") == F.col("known"), "left").withColumn("hit", F.col("known").isNotNull().cast("int"))
    # A pair counts in the windows that hold it and not its last occurrence before: from the first such start to its own place.
    before = F.lag("at").over(Window.partitionBy("row", "k", "pair").orderBy("at"))
    first = F.greatest(F.coalesce(before + 1, F.lit(0)), F.col("at") - of(lengths) + 2)
    step = lambda start, change, line: F.struct(start.alias("start"), F.lit(change).alias("change"), line.alias("line"))
    none = F.lit(None).cast("int")
    steps = marked.withColumn("first", first).select("row", "doc_id", "k", "hit", F.explode(F.array(
        step(F.col("first"), 1, none), step(F.col("at") + 1, -1, none), step(F.col("at"), 0, F.when(F.col("hit") == 1, F.col("line"))))).alias("step"))
    so_far = at.orderBy("start")
    windows = steps.select("row", "doc_id", "k", "hit", "step.*").withColumn("size", F.sum("change").over(so_far)).withColumn(
        "shared", F.sum(F.col("change") * F.col("hit")).over(so_far)).where("line is not null").withColumn(
        "dice", 2 * F.col("shared") / (F.col("size") + of(list(map(len, pairs)))))
    scored = windows.withColumn("score", F.when(F.col("dice") >= least, F.struct("shared", "dice", (-F.col("start")).alias("back"), "line")))

    # Only windows better than both neighbours are compared with all within half a template's length; others see themselves alone.
    better = lambda other: F.coalesce(F.col("score") > other, F.col("score").isNotNull())
    crests = scored.withColumn("crest", better(F.lag("score").over(so_far)) & better(F.lead("score").over(so_far)))
    spread = crests.withColumn("place", F.when(F.col("crest"), F.floor(F.col("start").cast("long") * 1_000_000 / of(lengths))).otherwise(
        F.col("start").cast("long") * 1_000_000))
    top = F.max("score").over(Window.partitionBy("row", "k", "crest").orderBy("place").rangeBetween(-500_000, 500_000))
    peaks = spread.withColumn("peak", F.when(F.col("crest") & (F.col("score") == top), F.col("score")))
    inside = peaks.withColumn("peak", F.last("peak", ignorenulls=True).over(so_far)).where(
        F.col("start") + F.col("peak.back") < of(lengths) - 1)

    # A word pair of the text belongs to the passage that shares most pairs with its template.
    rank = F.struct("peak.shared", "peak.dice", (-F.col("k")).alias("first"), "peak.back")
    owned = inside.withColumn("rank", rank).withColumn("own", F.col("rank") == F.max("rank").over(Window.partitionBy("row", "start")))
    return owned.groupBy("row", "doc_id", "k", "peak").agg(F.avg(F.col("own").cast("int")).alias("own")).where("own >= 0.5").select(
        "doc_id", "peak.line", of(names).alias("licence"), "peak.dice")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in the whole ``documents`` table."""
    return scan_licences(read_table(spark, data_dir, "documents"))
