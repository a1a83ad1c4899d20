"""Loading track tables of any kind into one decoded track form.

Three kinds of input are recognised:

* GeoParquet: a ``geo`` key in the file footer names the primary geometry column and
  its CRS (read on the driver from one footer; a Spark job checks that the other files agree);
* GeoPackage: a ``.gpkg`` file read through the ``gpkg`` data source;
* raw WKB Parquet: a ``Shape`` column in EPSG:4269 and an optional ``Shape_bbox``.

Decoded tracks carry ``parts`` (array<array<struct<x,y>>>), ``geom_type`` and the extent
columns; see :mod:`trackdensity.sources.wkb`.
"""

from __future__ import annotations

import json
import logging
import os

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdensity.functions.mercator import project_parts
from trackdensity.operators.geometry import extent_columns
from trackdensity.session import target_partitions
from trackdensity.sources.storage import exists
from trackdensity.sources.wkb import DECODED_FIELDS, decode_wkb, encode_wkb

log = logging.getLogger(__name__)

RAW_CRS = 4269  # the raw export's lon/lat datum (treated as WGS84 degrees)
MERCATOR_CRS = 3857


def normalize_columns(df: DataFrame) -> DataFrame:
    """Drop the exporter's ``Shape_bbox`` and rename ``Shape`` to ``geometry``, each only if present."""
    if "Shape_bbox" in df.columns:
        df = df.drop("Shape_bbox")
    if "Shape" in df.columns and "geometry" not in df.columns:
        df = df.withColumnRenamed("Shape", "geometry")
    return df


def geo_metadata(spark: SparkSession, path: str) -> dict | None:
    """The GeoParquet ``geo`` footer of the first file under ``path``, or None.

    Files are listed and opened by Spark, so any storage that Spark reads will do.
    """
    files = sorted(spark.read.parquet(path).inputFiles())
    if not files:
        return None
    jvm = spark._jvm
    first = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[0]))
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(first, conf))
    try:
        raw = reader.getFileMetaData().getKeyValueMetaData().get("geo")
    finally:
        reader.close()
    return json.loads(raw) if raw else None


def geo_crs(meta: dict) -> tuple[str, int | None]:
    """(primary column, EPSG code) from a ``geo`` footer; a missing CRS means OGC:CRS84 (lon/lat)."""
    col = meta.get("primary_column", "geometry")
    crs = meta.get("columns", {}).get(col, {}).get("crs", "missing")
    if crs == "missing" or crs is None:
        return col, 4326
    if isinstance(crs, dict):
        ident = crs.get("id", {})
        if str(ident.get("authority", "")).upper() == "EPSG":
            return col, int(ident.get("code"))
    return col, None


def _footer_systems(batches):
    """Primary column and CRS, as JSON, that the footer of each Parquet file in ``path`` names; null without a ``geo`` key."""
    for batch in batches:
        found = []
        for uri in batch.column("path").to_pylist():
            fs, path = pafs.FileSystem.from_uri(uri)
            raw = (pq.read_metadata(path, filesystem=fs).metadata or {}).get(b"geo")
            meta = json.loads(raw) if raw else {}
            column = meta.get("primary_column", "geometry")
            crs = meta.get("columns", {}).get(column, {}).get("crs", "missing")
            found.append(json.dumps([column, crs], sort_keys=True) if raw else None)
        yield pa.record_batch([pa.array(found, pa.string())], ["system"])


def require_one_crs(spark: SparkSession, path: str) -> None:
    """Raise if the GeoParquet files under ``path`` do not all name the same geometry column and CRS.

    Folders with an index of extents were written as one table and are not read again.
    """
    files = spark.read.parquet(path).inputFiles()
    if len(files) < 2 or exists(spark, os.path.join(path, "_extents")):
        return
    listed = spark.createDataFrame([(f,) for f in files], "path string").repartition(min(len(files), target_partitions(spark)))
    systems = listed.mapInArrow(_footer_systems, "system string").distinct().take(2)
    if len(systems) > 1:
        raise ValueError(f"files under {path} differ in geometry column or CRS: {[r['system'] for r in systems]}")


def read_geoparquet(spark: SparkSession, path: str, keep: list[str] | None = None,
                    where: Column | None = None) -> tuple[DataFrame, int | None]:
    """Scan a GeoParquet file or folder; return the decoded tracks and the footer's EPSG code.

    ``where`` filters the stored rows before decoding, so a test on stored columns (such
    as the extent columns written by ``preprocess``) reaches the Parquet scan and skips
    row groups by their statistics.  Where the folder keeps an index of its files' extents, a test on
    extents also decides which files are opened at all.
    """
    meta = geo_metadata(spark, path)
    if meta is None:
        raise ValueError(f"{path} has no geo footer")
    require_one_crs(spark, path)
    column, crs = geo_crs(meta)
    df = spark.read.parquet(path) if where is None else rows_meeting(spark, path, where)
    return decode_wkb(df, column, keep=keep), crs


def rows_meeting(spark: SparkSession, path: str, where: Column) -> DataFrame:
    """Stored rows that pass a test on their extent columns, from the files whose own extent passes it."""
    whole, index = spark.read.parquet(path), os.path.join(path, "_extents")
    if not exists(spark, index):
        return whole.where(where)
    names = [r["path"].rsplit("/", 1)[1] for r in spark.read.parquet(index).where(where).select("path").collect()]
    if not names:
        return whole.where(F.lit(False))
    return spark.read.schema(whole.schema).parquet(*(os.path.join(path, name) for name in names)).where(where)


def read_raw_tracks(spark: SparkSession, path: str) -> DataFrame:
    """The raw WKB export with every column that it has."""
    return spark.read.parquet(path)


def source_kind(spark: SparkSession, path: str) -> str:
    """``gpkg``, ``geoparquet`` or ``wkb_parquet``; a Parquet table of neither kind is an error."""
    if path.lower().endswith(".gpkg"):
        return "gpkg"
    if geo_metadata(spark, path) is not None:
        return "geoparquet"
    if "Shape" not in spark.read.parquet(path).columns:
        raise ValueError(f"{path} has neither a geo footer nor a Shape column")
    return "wkb_parquet"


def read_tracks(spark: SparkSession, path: str, keep: list[str] | None = None,
                render_input: bool = False, where: Column | None = None) -> tuple[DataFrame, int | None]:
    """Load any track source into decoded form; returns (tracks, EPSG code).

    The exporter's bounding box is dropped and the extent recomputed from the vertices.
    With ``render_input`` a CRS other than EPSG:3857 logs a warning, as renders expect metres.
    ``where`` (GeoParquet only) filters stored columns before decoding.
    """
    kind = source_kind(spark, path)
    if kind == "gpkg":
        from trackdensity.sources.gpkg import read_gpkg

        df, crs = read_gpkg(spark, path, keep=keep)
    elif kind == "geoparquet":
        df, crs = read_geoparquet(spark, path, keep=keep, where=where)
    else:
        raw = normalize_columns(read_raw_tracks(spark, path))
        df, crs = decode_wkb(raw, "geometry", keep=keep), RAW_CRS
    if render_input and crs != MERCATOR_CRS:
        log.warning("track input %s is EPSG:%s, not EPSG:3857; project it before rendering", path, crs)
    return df, crs


def projected_tracks(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Tracks of any source kind in EPSG:3857 with all their attributes; see :func:`project_rows`.

    ``partitions`` limits a trial run to the first so many files of a Parquet source.
    """
    kind = source_kind(spark, path)
    if kind == "gpkg":
        from trackdensity.sources.gpkg import read_gpkg

        decoded, crs = read_gpkg(spark, path)
        known = {f.name for f in DECODED_FIELDS}
        return _projected(decoded, [c for c in decoded.columns if c not in known], crs)
    rows = spark.read.parquet(path)
    if partitions is not None:
        rows = spark.read.schema(rows.schema).parquet(*sorted(rows.inputFiles())[:partitions])
    column, crs = geo_crs(geo_metadata(spark, path)) if kind == "geoparquet" else ("Shape", RAW_CRS)
    return project_rows(rows, column, crs)


def project_rows(rows: DataFrame, column: str = "Shape", crs: int | None = RAW_CRS) -> DataFrame:
    """Rows with WKB in ``column`` -> all attributes, ``geometry`` (2-D little-endian WKB in metres),
    ``n_vertices`` and the extent.

    Parts and vertex order are kept; null stays null, an empty line stays empty and a Point
    stays a Point.  Attributes pass through unchanged; columns named like the computed ones,
    and the exporter's bounding box, give way to them.
    """
    computed = {column, "geometry", "Shape_bbox", "n_vertices", "xmin", "ymin", "xmax", "ymax"}
    attributes = [c for c in rows.columns if c not in computed]
    # One struct holds the attributes, so that none can clash with a decoded field.
    held = [F.struct(*(F.col(f"`{c}`") for c in attributes)).alias("attributes")] if attributes else []
    decoded = decode_wkb(rows.select(*held, F.col(f"`{column}`").alias("_wkb")), "_wkb")
    out = _projected(decoded, ["attributes"] if attributes else [], crs)
    return out.select(*(F.col("attributes").getField(c).alias(c) for c in attributes),
                      *(c for c in out.columns if c != "attributes"))


def _projected(decoded: DataFrame, keep: list[str], crs: int | None) -> DataFrame:
    if crs not in (MERCATOR_CRS, RAW_CRS, 4326):
        raise ValueError(f"cannot project from EPSG:{crs}; longitude and latitude or EPSG:3857 are needed")
    if crs != MERCATOR_CRS:
        decoded = decoded.withColumn("parts", project_parts("parts"))
        decoded = decoded.select(*keep, "geom_type", "parts", "n_vertices", *extent_columns("parts"))
    out = encode_wkb(decoded.select(*keep, "n_vertices", "xmin", "ymin", "xmax", "ymax", "geom_type", "parts"))
    return out.select(*keep, "geometry", "n_vertices", "xmin", "ymin", "xmax", "ymax")


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Tag each input row, so repeated rows stay distinct through later aggregates."""
    return df.withColumn(name, F.monotonically_increasing_id())
