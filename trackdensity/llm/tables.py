"""Reading the input tables and cutting lineage through shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs only its own tasks, and the planner knows the table's true size.
    """
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    path = f"{folder.rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from, by a checksum of its id; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def share_of_rows(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows chosen by a hash of ``doc_id``, or all of them if there are fewer."""
    part = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < part * (1 << 20))


def examples(rows: DataFrame, kind: str, most: int) -> DataFrame:
    """About ``most`` rows of each ``kind``, chosen by a hash of ``doc_id``: all if there are fewer, and always one at least."""
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 40)))
    limits = rows.groupBy(kind).agg(F.greatest(F.min("draw"), (F.lit(most) / F.count("*") * (1 << 40)).cast("long")).alias("limit"))
    return rows.join(F.broadcast(limits), kind).where(F.col("draw") <= F.col("limit")).drop("draw", "limit")
