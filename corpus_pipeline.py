"""From raw documents to packed training windows, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written before the
next stage reads it.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.llm.compression import learn_quality
from trackdensity.llm.mixing import mix_sources
from trackdensity.llm.packing import pack
from trackdensity.llm.simhash import one_of_each_group
from trackdensity.llm.suffixes import without_repeats
from trackdensity.llm.tables import read_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds unlikely to be good (probability under 0.3)."""
    probability = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(probability(F.col("text").cast("binary")) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints over 3-word shingles differ in 2 bits or less."""
    return one_of_each_group(docs, shingle_words=3, radius=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; a document with nothing left goes.

    A character that a cut splits goes whole; the rest of the text and all other columns but
    ``n_chars`` stay as they are.  Null and empty texts stay.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")
    cut = without_repeats(docs.select("doc_id", "text", others), 50, characters=True).where("n_removed = 0 OR length(kept) > 0")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") == 0, F.col("others.n_chars")).otherwise(F.length(text))
               if "n_chars" in docs.columns else None}
    return cut.select(*(changed.get(c, F.col(f"others.`{c}`") if c != "text" else text).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources weigh in by their size to the power 0.7."""
    return mix_sources(docs, exponent=0.7, copy_column=None)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token windows of 4096, with the tokenizer in ``$TOKENIZER_DIR``."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
