"""Quality rules combined by weak supervision.

Each rule votes for or against a document or abstains.  How far each rule can be trusted is
estimated from the votes alone by expectation maximisation, and a document is kept by the
posterior probability that it is good, not by passing every rule.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.llm.tables import read_table, saved

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_letters", "n_upper", "n_marks", "n_distinct", "n_symbol_words", "n_late_words"]
VARIETY_WINDOW = 1000  # a longer text repeats more of its words, so distinct words are counted per so many
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
LETTERS = string.ascii_letters.encode()
CAPITALS = string.ascii_uppercase.encode()
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character


def repeated_words(numbers: np.ndarray, window: int = 8) -> int:
    """Words that lie in a run of ``window`` words found more than once; ``numbers`` names each word.

    Runs of twice the length are numbered from pairs of shorter ones, so equal numbers mean
    equal runs.  ``window`` is a power of two.
    """
    names, width = numbers, 1
    while width < window:
        if len(names) <= width:
            return 0
        pairs = names[:-width] * (int(names.max()) + 1) + names[width:]
        names, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    again = np.bincount(names)[names] > 1
    inside = np.zeros(len(numbers) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + window, -1)
    return int((np.cumsum(inside[:-1]) > 0).sum())


def distinct_words(numbers: np.ndarray, window: int = VARIETY_WINDOW) -> tuple[int, int]:
    """Distinct words per ``window`` words, and those that only its second half has.

    Both are averaged over the whole text; the last window ends with the text.
    """
    last = max(0, len(numbers) - window)
    starts = [*range(0, last, window), last]
    parts = [numbers[k:k + window] for k in starts]
    whole, half = (sum(len(np.unique(p[:len(p) // share])) for p in parts) / len(parts) for share in (1, 2))
    return round(whole), round(whole - half)


def share(chars: bytes, text: bytes) -> int:
    """How many bytes of ``text`` are among ``chars``."""
    return len(text) - len(text.translate(None, chars))


def counts(text: bytes | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one text.

    Letters and capitals count A to Z only; ``n_distinct`` and ``n_late_words`` are the
    averages of ``distinct_words``.
    """
    text = text or b""
    words = text.split()
    numbers: dict[bytes, int] = {}
    named = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    with_symbols = np.fromiter((share(SYMBOLS, w) > 0 for w in numbers), bool, len(numbers))
    return (len(words), len(joined) - share(CONTINUATION, joined), share(SYMBOLS, text), len(lines) - len(set(lines)),
            repeated_words(named), len(lines), share(LETTERS, text), share(CAPITALS, text), share(MARKS, text),
            (variety := distinct_words(named))[0], int(with_symbols[named].sum()), variety[1])


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([counts(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, ", ".join(f"{c} long" for c in ["doc_id", *COUNTS]))


def vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for, -1 against, 0 where neither holds or the value is unknown."""
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, each a vote on the counts of a document.

    Every fault is looked for in two ways or more, so that the votes show which rules can be trusted.
    """
    per = lambda a, b: F.col(a) / F.nullif(F.col(b), F.lit(0))
    symbols, marks, length = per("n_symbols", "n_words"), per("n_marks", "n_words"), per("word_chars", "n_words")
    repeats, lines = per("n_repeat_words", "n_words"), per("n_dup_lines", "n_lines")
    capitals, symbol_words = per("n_upper", "n_letters"), per("n_symbol_words", "n_words")
    window = F.least("n_words", F.lit(VARIETY_WINDOW))
    late = F.col("n_late_words") / F.nullif(window / 2, F.lit(0))
    variety = F.col("n_distinct") / F.nullif(window, F.lit(0))
    return {
        "few_symbols": vote(symbols, symbols < 0.05, symbols > 0.2),
        "few_words_with_symbols": vote(symbol_words, symbol_words < 0.05, symbol_words > 0.15),
        "few_marks": vote(marks, marks < 0.05, marks > 0.25),
        "word_length": vote(length, length.between(3, 10), (length < 2) | (length > 15)),
        "few_repeats": vote(repeats, repeats < 0.05, repeats > 0.2),
        "few_equal_lines": vote(lines, lines < 0.1, lines > 0.5),
        "few_capitals": vote(capitals, capitals < 0.15, capitals > 0.4),
        "varied_words": vote(variety, variety > 0.3, variety < 0.15),
        "new_words_to_the_end": vote(late, late > 0.05, late < 0.01),
    }


def trust(patterns: np.ndarray, weight: np.ndarray, guess: tuple[float, float] = (0.05, 0.5), guess_weight: float = 0.01,
          rounds: int = 100) -> np.ndarray:
    """Posterior probability that documents with each vote pattern are good.

    ``patterns`` has a row per distinct pattern and a vote per rule, ``weight`` its number of
    documents.  Expectation maximisation estimates, for good and for bad documents, how often each
    rule votes against them when it votes; an abstention says nothing.  It starts from the guess that
    documents no rule votes against are good.  ``guess`` is what is expected of any rule beforehand: the share of good
    and of bad documents that it votes against.  That counts as much as ``guess_weight`` of all documents, so
    what the votes show soon outweighs it, for each rule by itself.
    """
    chosen = patterns[:, :, None] == np.array([-1, 1])
    before = np.array([(g, 1 - g) for g in guess])[:, None] * (guess_weight * weight.sum() + 0.1)
    good = np.where((patterns < 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        mass = np.stack([good * weight, (1 - good) * weight])
        rates = np.einsum("cp,prv->crv", mass, chosen) + before
        rates /= rates.sum(2, keepdims=True)
        logs = np.einsum("prv,crv->cp", chosen, np.log(rates)) + np.log((mass.sum(1) + 1) / (weight.sum() + 2))[:, None]
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def judge_quality(docs: DataFrame, least_words: int = 20, most_repeated: int = 30, least_good: float = 0.5) -> DataFrame:
    """Judge every document by its counts.

    Returns ``doc_id``, the counts, ``base_failed`` (under ``least_words`` words, or a greater share
    than ``most_repeated`` percent of them in repeated 8-word runs), ``good`` (posterior probability from the
    votes of the rules) and ``kept``.  Null and empty texts have no words and fail the base check.
    The rules' accuracies are estimated from documents that pass the base check, as only their verdict depends on them.
    Repeated rows are judged alike and stay repeated.  Only vote patterns, at most 3 to the number
    of rules, reach the driver.
    """
    rules = votes()
    found = saved(measured(docs).withColumn("pattern", F.concat_ws(",", *rules.values())), "counts")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = found.groupBy("pattern").agg(F.count_if(~failed).alias("n")).collect()
    patterns = np.array([[int(v) for v in r["pattern"].split(",")] for r in rows], int).reshape(-1, len(rules))
    good = trust(patterns, np.array([r["n"] for r in rows], float))
    table = found.sparkSession.createDataFrame(
        [(r["pattern"], float(g)) for r, g in zip(rows, good)], "pattern string, good double")
    return found.join(F.broadcast(table), "pattern").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), "good", (~failed & (F.col("good") >= least_good)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the whole ``documents`` table."""
    return judge_quality(read_table(spark, data_dir, "documents"))
