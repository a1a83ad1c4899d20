"""Identify languages with error-correcting output codes.

Every language has a codeword.  One linear classifier over hashed byte n-grams predicts each bit,
and the codeword with the smallest loss over all bits names the language, so single wrong bits
are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.llm.tables import examples, held_out, read_table

HASH_BITS = 15
PART = 1 << 16
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def codewords(classes: int, seed: int = 3) -> np.ndarray:
    """A row of +1 and -1 per class: every way to split up to 5 classes in two, else random splits far apart."""
    if classes == 1:
        return np.ones((1, 1), int)
    if classes <= 5:
        splits = np.arange(2 ** max(0, classes - 1) - 1)[:, None] >> np.arange(classes - 1) & 1
        return np.concatenate([np.ones((1, len(splits)), int), 2 * splits.T - 1])
    draws = np.random.default_rng(seed).choice([-1, 1], (200, classes, int(10 * np.log2(classes)) + 5))
    alike = [(d @ d.T)[np.triu_indices(classes, 1)].max() for d in draws]
    return draws[np.argmin(alike)]


def ngrams(part: np.ndarray) -> np.ndarray:
    """Hash codes of the 2- and 3-byte runs of a lower-case text."""
    a = part.astype(np.uint32)
    two = a[:-1] * np.uint32(0x9E3779B1) + a[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) + a[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([two, three]) >> np.uint32(32 - HASH_BITS)


def parts(text: bytes) -> Iterator[np.ndarray]:
    """The lower-case text in overlapping parts, each starting and ending with a space."""
    data = np.frombuffer(b" " + text.translate(LOWER) + b" ", np.uint8)
    for at in range(0, len(data) - 2, PART):
        yield data[at:at + PART + 2]


def profile(texts: list[bytes]) -> np.ndarray:
    """How often each n-gram code occurs in the texts."""
    counts = np.zeros(2 ** HASH_BITS)
    for text in texts:
        for part in parts(text):
            counts += np.bincount(ngrams(part), minlength=2 ** HASH_BITS)
    return counts


class OutputCodes:
    """The bit classifiers, and the decoding of their margins.

    A bit's classifier is the log ratio of n-gram frequencies between the languages whose
    codeword has the bit set and the others, averaged over a text.  A bit's loss weighs more the
    more of the training texts its classifier puts on the right side.
    """

    def __init__(self, texts: dict[str, list[bytes]], evidence: int = 40):
        self.names, self.evidence = sorted(texts), evidence
        self.codes = codewords(len(self.names))
        shares = [p / max(1, p.sum()) for p in (profile(texts[name]) for name in self.names)]
        sides = [[sum(s for s, c in zip(shares, bit) if c == side) / max(1, (bit == side).sum()) + 1e-6 for bit in self.codes.T]
                 for side in (1, -1)]
        self.weights = np.log(np.array(sides[0]) / np.array(sides[1])).T.astype(np.float32)
        right = np.array([self.codes[k] * self.margins(t) > 0 for k, name in enumerate(self.names) for t in texts[name]])
        self.trust = right.mean(0) if len(right) else np.ones(self.codes.shape[1])

    def margins(self, text: bytes) -> np.ndarray:
        """The average of every bit's weights over the n-grams of a text, times at most ``evidence`` n-grams."""
        total, n = np.zeros(self.codes.shape[1]), 0
        for part in parts(text):
            grams = ngrams(part)
            total += self.weights[grams].sum(0)
            n += len(grams)
        return total / max(1, n) * min(n, self.evidence)

    def __call__(self, text: bytes) -> tuple[str, float]:
        """The language with the nearest codeword and its share of belief among all."""
        loss = np.logaddexp(0, -self.codes * self.margins(text)) @ self.trust
        belief = np.exp(loss.min() - loss)
        return self.names[loss.argmin()], float(1 / belief.sum())


def identify(docs: DataFrame, folds: int = 3, fold: int = 1, most_labelled: int = 750, most_chars: int = 10_000,
             clear: float = 0.7) -> DataFrame:
    """Predict the language of every document from its text.

    Learns every ``lang`` that has a text outside the held-out fold, however rare, from the first
    ``most_chars`` characters of about ``most_labelled`` documents each.  Returns ``doc_id, held_out, lang_pred, score`` (0 to 1) and
    ``ambiguous``, set where the score is under ``clear``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text if no language
    is known.  Repeated rows get equal results.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.col("text") != "")
                        & ~held_out(F.col("doc_id"), folds, fold))
    rows = examples(usable.select("doc_id", "lang", "text"), "lang", most_labelled).select(
        "lang", F.substring("text", 1, most_chars).cast("binary").alias("text")).collect()
    texts: dict[str, list[bytes]] = {}
    for r in rows:
        texts.setdefault(r["lang"], []).append(bytes(r["text"]))
    model = OutputCodes(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch.column(1))
            found = [model(t) if model.names and any(map(str.isalpha, t.decode(errors="replace"))) else ("und", 0.0) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    named = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
    return named.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "lang_pred", "score",
                        (F.col("score") < clear).alias("ambiguous"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of the whole ``documents`` table."""
    return identify(read_table(spark, data_dir, "documents"))
