"""Readers for the track and raster tables, each with its declared schema.

Every reader takes the folder holding ``<name>.parquet`` (a file or a folder of
files) and returns a lazy DataFrame; nothing is read until an action runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BBOX_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])

RAW_TRACKS_SCHEMA = T.StructType([
    T.StructField("TrackId", T.LongType()),
    T.StructField("MMSI", T.LongType()),
    T.StructField("VesselGroup", T.StringType()),
    T.StructField("TrackStartTime", T.TimestampType()),
    T.StructField("TrackEndTime", T.TimestampType()),
    T.StructField("Shape", T.BinaryType()),
    T.StructField("Shape_bbox", BBOX_TYPE),
])

MERCATOR_TRACKS_SCHEMA = T.StructType([
    T.StructField("TrackId", T.LongType()),
    T.StructField("MMSI", T.LongType()),
    T.StructField("VesselGroup", T.StringType()),
    T.StructField("TrackStartTime", T.TimestampType()),
    T.StructField("TrackEndTime", T.TimestampType()),
    T.StructField("geometry", T.BinaryType()),
])

RENDER_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("input_file", T.StringType()),
    T.StructField("zoom", T.IntegerType()),
    T.StructField("tile_size", T.IntegerType()),
    T.StructField("line_width", T.DoubleType()),
    T.StructField("category_column", T.StringType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
])

TILE_CELLS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("z", T.IntegerType()),
    T.StructField("tx", T.IntegerType()),
    T.StructField("ty", T.IntegerType()),
    T.StructField("band", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("VesselGroup", T.StringType()),
    T.StructField("counts", T.IntegerType()),
])

DONE_TILES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("listed_at", T.TimestampType()),
])

MAP_BOXES_SCHEMA = T.StructType([
    T.StructField("box_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
])

PALETTES_SCHEMA = T.StructType([
    T.StructField("palette", T.StringType()),
    T.StructField("colors", T.ArrayType(T.StringType())),
    T.StructField("range_lo", T.DoubleType()),
    T.StructField("range_hi", T.DoubleType()),
    T.StructField("alpha_lo", T.DoubleType()),
    T.StructField("alpha_hi", T.DoubleType()),
])

SCHEMAS = {
    "vessel_tracks": RAW_TRACKS_SCHEMA,
    "mercator_tracks": MERCATOR_TRACKS_SCHEMA,
    "render_runs": RENDER_RUNS_SCHEMA,
    "tile_cells": TILE_CELLS_SCHEMA,
    "done_tiles": DONE_TILES_SCHEMA,
    "map_boxes": MAP_BOXES_SCHEMA,
    "palettes": PALETTES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
