"""Score text quality by how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.llm.tables import examples, held_out, read_table

PART = 500  # texts are compressed in parts of so many bytes, so that the dictionary matters throughout
SAMPLE = 1000
SHORT = 50  # bytes from which on a text says more than the common share of good labels


def dictionary(texts: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of the texts; empty if they hold too little to train one."""
    samples = [t[at:at + SAMPLE] for t in texts for at in range(0, len(t), SAMPLE)]
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, samples)) // 8)), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


class SizeDifference:
    """By how much of its length a text compresses better with the good dictionary than with the bad one.

    Returns that share and 1, both times the weight of the text as evidence, from 0 for an empty to nearly 1 for a long one.
    """

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (zstandard.ZstdCompressor(
            level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(d) if d else None) for d in (good, bad))

    def __call__(self, text: bytes | None) -> tuple[float, float]:
        text = text or b""
        saved = 0
        for at in range(0, len(text), PART):
            part = text[at:at + PART]
            saved += len(self.bad.compress(part)) - len(self.good.compress(part))
        weight = len(text) / (len(text) + SHORT)
        return weight * saved / max(1, len(text)), weight


def logistic(design: np.ndarray, y: np.ndarray, weight: np.ndarray, before: float, rounds: int = 50) -> np.ndarray:
    """Factors for the columns of ``design`` that turn them, added to ``before``, into the log odds of ``y``.

    Found by Newton's method with a slight penalty.
    """
    at = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(before + design @ at, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * at
        at = at + np.clip(np.linalg.solve((design.T * (weight * p * (1 - p))) @ design + 1e-3 * np.eye(2), slope), -20, 20)
    return at


def dictionaries(texts: list[bytes], y: np.ndarray, size: int) -> tuple[bytes, bytes]:
    """One of the good texts and one of the bad ones."""
    return tuple(dictionary([t for t, q in zip(texts, y) if q == kind], size) for kind in (1, 0))


def learn_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, most_labelled: int = 3000,
                  most_chars: int = 50_000, dictionary_size: int = 65_536) -> Callable[[Column], Column]:
    """Learn a function of a binary text column that gives the probability of a ``quality`` label of 1.

    Two dictionaries are trained on about ``most_labelled`` documents of each label, of up to
    ``most_chars`` characters and outside the held-out fold, so that a rare label is learned like a common one.  The
    difference in compressed size per byte becomes a probability by logistic regression, in which each label weighs as
    much as it is common.  For the regression, each half of the texts is compressed with dictionaries of the other half.
    The shorter a text, the closer its probability is to the share of good labels.  That share holds for every text if no
    label of one kind exists, and is 0.5 without labels.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    usable = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.length("text") <= most_chars)
            .join(F.broadcast(examples(usable, "quality", most_labelled)), "doc_id").select("text", "quality").collect())
    texts, y = [bytes(r["text"]) for r in rows], np.array([r["quality"] for r in rows], float)
    known = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    good, bad = dictionaries(texts, y, dictionary_size)
    before, factors = float(np.log((known.get(1, 0) + 0.5) / (known.get(0, 0) + 0.5))), np.zeros(2)
    if 0 < y.sum() < len(y):
        half = np.zeros(len(y), bool)
        for kind in (0, 1):
            half[np.flatnonzero(y == kind)[::2]] = True
        x = np.zeros((len(y), 2))
        for own in (half, ~half):
            others = SizeDifference(*dictionaries([t for t, o in zip(texts, own) if not o], y[~own], dictionary_size))
            x[own] = [others(t) for t, o in zip(texts, own) if o]
        factors = logistic(x, y, np.where(y == 1, known[1] / y.sum(), known[0] / (len(y) - y.sum())), before)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        difference = SizeDifference(good, bad)
        for texts in batches:
            x = np.array(list(map(difference, texts)), float).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(before + x @ factors, -30, 30))))

    return probability


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, least: float = 0.3) -> DataFrame:
    """Score every document by its text alone, with what ``learn_quality`` learns outside the held-out fold.

    Returns ``doc_id, held_out, score`` and ``predicted`` (1 from ``least`` on).  Null and empty texts
    get the share of good labels.  Repeated rows are scored alike and
    stay repeated.
    """
    score = learn_quality(docs, labels, folds, fold)(F.col("text").cast("binary"))
    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id"), folds, fold).alias("held_out"),
                       score.alias("score")).withColumn("predicted", (F.col("score") >= least).cast("int"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores for the whole ``documents`` table, learnt from ``labels``."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
