"""The pixel store: rendered rasters as a Parquet table partitioned by run, zoom and tile block.

A block is a square of ``block_tiles x block_tiles`` tiles, so a zoom level of many
small tiles becomes a moderate number of folders and reads of one area or one zoom
prune to a few of them.  Writing replaces only the tiles being written: blocks that
get new tiles are rebuilt from the new tiles plus the block's other stored tiles,
staged under the checkpoint folder, and swapped in with dynamic partition overwrite.
Tiles without pixels are never written, since only pixel rows exist.  The write is
hash-partitioned by squares of a few tiles, so a busy block is spread over several tasks
while no block is scattered over many small files.

A job that draws a large square of tiles at a time stores it as one block of its own:
its tasks then write their pixels as they come, without sorting them by block.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackdensity.session import work_folder
from trackdensity.sources.storage import attempt_folder, publish, remove_own

PARTITIONS = ["run_id", "z", "block"]
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
FILE_TILES = 2  # side of the squares of tiles that are written to one file


def _has_files(spark: SparkSession, folder: str) -> bool:
    """True when the folder holds at least one data file below it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return False
    files = fs.listFiles(jvm_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def with_tile_columns(px: DataFrame, block_tiles: int) -> DataFrame:
    """Add tx, ty and the block key from gx, gy and the run's tile_size."""
    t = F.col("tile_size").cast("bigint")
    out = px.withColumn("tx", F.floor(F.col("gx") / t).cast("int")).withColumn("ty", F.floor(F.col("gy") / t).cast("int"))
    return out.withColumn("block", F.concat_ws("_", F.floor(F.col("tx") / block_tiles).cast("string"),
                                               F.floor(F.col("ty") / block_tiles).cast("string")))


def write_pixel_store(px: DataFrame, folder: str, block_tiles: int = 8, whole_blocks: bool = False,
                      by_tile: bool = False, block: tuple[int, int, str] | None = None) -> None:
    """Write (run_id, z, gx, gy, VesselGroup, value, tile_size) rows, replacing only the tiles present.

    With ``whole_blocks`` the caller vouches that ``px`` has all pixels of every block it
    touches, which then needs no look at what is stored; with ``by_tile``, that each tile lies in one partition.

    ``block`` (run_id, z, name) says that ``px`` is a whole block of that name.  No other block may hold its tiles, so a store
    with such blocks can only be rewritten by them.
    """
    if block is not None:
        return _write_block(px, folder, *block)
    spark = px.sparkSession
    columns = ["run_id", "z", "gx", "gy", "VesselGroup", "value", "tile_size"]
    rows = px.select(*columns)
    stage_dir = None
    if not whole_blocks and _has_files(spark, folder):
        stage_dir = work_folder(spark, "pixel-stage")
        staged, merged = os.path.join(stage_dir, "blocks"), os.path.join(stage_dir, "merged")
        with_tile_columns(rows, block_tiles).write.parquet(staged)
        new = spark.read.parquet(staged)
        old = read_pixel_store(spark, folder)
        touched = new.select(*PARTITIONS).distinct()
        rewritten = new.select("run_id", "z", "tx", "ty").distinct()
        kept = old.join(touched, PARTITIONS, "left_semi").join(rewritten, ["run_id", "z", "tx", "ty"], "left_anti")
        new.select(*columns).unionByName(kept.select(*columns)).write.parquet(merged)
        rows = spark.read.parquet(merged)
    # One task per square of whole tiles: a tile holds at most tile_size^2 pixels per category,
    # so tasks stay bounded and each writes one file per block it touches.  Tile and block are
    # worked out after the exchange, which carries only the pixels.
    square = [F.floor(F.col(c) / (F.col("tile_size") * FILE_TILES)) for c in ("gx", "gy")]
    laid = with_tile_columns(rows if by_tile else rows.repartition("run_id", "z", *square), block_tiles)
    # A task has few blocks, so it keeps a file open for each instead of sorting all pixels by block.
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, "32")
    try:
        (laid.select(*PARTITIONS, "tx", "ty", "gx", "gy", "VesselGroup", "value", "tile_size")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(folder))
    finally:
        spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)
    if stage_dir is not None:
        remove_own(spark, stage_dir)


def _write_block(px: DataFrame, folder: str, run_id: int, z: int, name: str) -> None:
    """Write pixels as the block ``name``, which appears whole, in place of an earlier one of that name."""
    path = os.path.join(folder, f"run_id={run_id}", f"z={z}", f"block={name}")
    attempt = attempt_folder(path)
    tiles = [F.expr(f"int({c} div tile_size) AS t{c[1]}") for c in ("gx", "gy")]
    px.select(*tiles, "gx", "gy", "VesselGroup", "value", "tile_size").write.parquet(attempt)
    publish(px.sparkSession, attempt, path)


def store_schema(value_type: T.DataType = T.LongType()) -> T.StructType:
    return T.StructType([
        T.StructField("tx", T.IntegerType()), T.StructField("ty", T.IntegerType()),
        T.StructField("gx", T.LongType()), T.StructField("gy", T.LongType()),
        T.StructField("VesselGroup", T.StringType()), T.StructField("value", value_type),
        T.StructField("tile_size", T.IntegerType()), T.StructField("run_id", T.LongType()),
        T.StructField("z", T.IntegerType()), T.StructField("block", T.StringType()),
    ])


def read_pixel_store(spark: SparkSession, folder: str, z: int | None = None,
                     value_type: T.DataType = T.LongType()) -> DataFrame:
    """Stored pixels, optionally of one zoom (pruned to that zoom's folders).

    A store that holds no tile yet (nothing drawn) reads as an empty table.
    """
    if not _has_files(spark, folder):
        return spark.createDataFrame([], store_schema(value_type))
    df = spark.read.parquet(folder)
    if z is not None:
        df = df.where(F.col("z") == z)
    return df
