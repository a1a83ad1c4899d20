"""Files on whatever storage Spark is set up for, and tables that appear whole or not at all.

An unfinished attempt only ever leaves a folder named ``_attempt-...``, which readers skip.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _located(spark, path)
    return fs.exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _located(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _located(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def keep_parameters(spark: SparkSession, path: str, params: dict) -> None:
    """Record what a folder is made from, or raise if it was begun with other parameters."""
    text = json.dumps(params, sort_keys=True)
    if not exists(spark, path):
        write_text(spark, path, text)
    elif (recorded := read_text(spark, path)) != text:
        raise ValueError(f"{os.path.dirname(path)} was begun with different parameters: {recorded}")


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` as tasks must name it: a path without a scheme belongs to the session's default file system."""
    p, fs = _located(spark, path)
    uri = fs.makeQualified(p).toUri().toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def attempt_folder(path: str) -> str:
    """A new hidden folder beside ``path`` to write to before :func:`publish`."""
    parent, name = os.path.split(path.rstrip("/"))
    return os.path.join(parent, f"_attempt-{uuid.uuid4().hex[:12]}-{name}")


def publish(spark: SparkSession, attempt: str, path: str) -> None:
    """Rename a finished attempt to ``path``; what stood there is kept beside it as ``_replaced-...``."""
    source, fs = _located(spark, attempt)
    target, _ = _located(spark, path.rstrip("/"))
    if fs.exists(target):
        old = os.path.join(os.path.dirname(path.rstrip("/")), f"_replaced-{uuid.uuid4().hex[:12]}-{target.getName()}")
        if not fs.rename(target, _located(spark, old)[0]):
            raise RuntimeError(f"could not set {path} aside")
    if not fs.rename(source, target):
        raise RuntimeError(f"could not publish {path}")


def write_once(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, written from ``df`` unless an earlier run has finished it."""
    spark = df.sparkSession
    if not exists(spark, path):
        attempt = attempt_folder(path)
        df.write.parquet(attempt)
        publish(spark, attempt, path)
    return spark.read.schema(df.schema).parquet(path)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made earlier in the same run."""
    p, fs = _located(spark, folder)
    fs.delete(p, True)
