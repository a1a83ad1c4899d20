"""Stored tile rasters -> world-grid pixel rows.

A stored cell ``(run_id, z, tx, ty, band, y, x, VesselGroup, counts)`` sits at
column ``x`` and row ``y`` of its tile, with ``y`` counted from the south edge.
With ``T`` the run's tile size it becomes world pixel ``gx = tx*T + x``,
``gy = ty*T + T-1-y`` (rows counted from the north).

Retried tasks may have stored a tile twice, so identical cells count once.  Copies
are identical in every column, so de-duplicating is a ``max`` per cell key, done in
the same hash aggregate that builds the pixel rows.  Zero cells are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackdensity.session import partitions_for


def cell_pixels(cells: DataFrame, runs: DataFrame, base_only: bool = False) -> DataFrame:
    """(run_id, z, gx, gy, VesselGroup, value bigint) per stored cell, copies merged, zeros dropped.

    ``runs`` supplies ``tile_size`` (and ``zoom`` when ``base_only`` keeps only the run's
    base level).  The runs table is tiny and joined by the planner's size-checked broadcast.
    """
    r = runs.select("run_id", F.col("tile_size").cast("bigint").alias("_T"), F.col("zoom").alias("_b"))
    j = cells.join(r, "run_id")
    if base_only:
        j = j.where(F.col("z") == F.col("_b"))
    px = j.select(
        "run_id", "z",
        (F.col("tx").cast("bigint") * F.col("_T") + F.col("x")).alias("gx"),
        (F.col("ty").cast("bigint") * F.col("_T") + F.col("_T") - 1 - F.col("y")).alias("gy"),
        "VesselGroup", "band", "counts",
    )
    px = px.repartition(partitions_for(cells), "run_id", "z", "gx", "gy")
    # Band is always 1 in single-band stores; copies agree on every column, so max keeps one.
    dedup = px.groupBy("run_id", "z", "gx", "gy", "VesselGroup").agg(F.max("counts").cast("bigint").alias("value"))
    return dedup.where(F.col("value") > 0)


def collapsed_pixels(cells: DataFrame, runs: DataFrame, base_only: bool = False) -> DataFrame:
    """(run_id, z, gx, gy, value) summed over categories, after merging copies.

    Both the de-duplication and the category sum are grouped under one hash
    partitioning on the pixel, so the cells are shuffled once.
    """
    r = runs.select("run_id", F.col("tile_size").cast("bigint").alias("_T"), F.col("zoom").alias("_b"))
    j = cells.join(r, "run_id")
    if base_only:
        j = j.where(F.col("z") == F.col("_b"))
    px = j.select(
        "run_id", "z",
        (F.col("tx").cast("bigint") * F.col("_T") + F.col("x")).alias("gx"),
        (F.col("ty").cast("bigint") * F.col("_T") + F.col("_T") - 1 - F.col("y")).alias("gy"),
        "VesselGroup", "counts",
    )
    px = px.repartition(partitions_for(cells), "run_id", "z", "gx", "gy")
    dedup = px.groupBy("run_id", "z", "gx", "gy", "VesselGroup").agg(F.max("counts").cast("bigint").alias("v"))
    summed = dedup.groupBy("run_id", "z", "gx", "gy").agg(F.sum("v").alias("value"))
    return summed.where(F.col("value") > 0)


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Stored cells with whole-row copies merged (copies agree on every column)."""
    keys = ["run_id", "z", "tx", "ty", "band", "y", "x", "VesselGroup"]
    return cells.groupBy(*keys).agg(F.max("counts").alias("counts"))
