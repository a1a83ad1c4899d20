"""WKB line geometry <-> Spark arrays, decoded in Arrow batches on the executors.

Decoded geometry is ``array<array<struct<x double, y double>>>``: one inner array per
line part, so a LineString has one part, a MultiLineString several, a Point one part
of one vertex.  Z and M ordinates are read and dropped.  Both byte orders, ISO type
codes (+1000 Z, +2000 M, +3000 ZM) and EWKB flag bits are accepted.

Decoding runs in ``mapInArrow``: a short Python loop per row around ``numpy.frombuffer``.
Everything after it (projection, segments, pixels) is plain Spark expressions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY_TYPE = T.ArrayType(T.ArrayType(POINT_TYPE))

DECODED_FIELDS = [
    T.StructField("geom_type", T.StringType()),
    T.StructField("wkb_ok", T.BooleanType()),
    T.StructField("has_z", T.BooleanType()),
    T.StructField("has_m", T.BooleanType()),
    T.StructField("n_parts", T.IntegerType()),
    T.StructField("n_vertices", T.IntegerType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
    T.StructField("parts", GEOMETRY_TYPE),
]

# OGC simple-feature type codes (ISO WKB, modulo 1000)
TYPE_NAMES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}


class WKBError(ValueError):
    pass


def _header(buf: bytes, pos: int) -> tuple[str, int, bool, bool, int]:
    if pos + 5 > len(buf):
        raise WKBError("truncated header")
    order = buf[pos]
    if order not in (0, 1):
        raise WKBError("bad byte order")
    endian = "<" if order == 1 else ">"
    (code,) = struct.unpack_from(endian + "I", buf, pos + 1)
    pos += 5
    has_z = bool(code & 0x80000000)
    has_m = bool(code & 0x40000000)
    if code & 0x20000000:  # EWKB embedded SRID
        pos += 4
    code &= 0x0FFFFFFF
    kind, dim = code % 1000, code // 1000
    if dim > 3 or kind not in TYPE_NAMES:
        raise WKBError("unknown geometry type")
    has_z = has_z or dim in (1, 3)
    has_m = has_m or dim in (2, 3)
    return endian, kind, has_z, has_m, pos


def _coords(buf: bytes, pos: int, endian: str, count: int, ndim: int) -> tuple[np.ndarray, int]:
    nbytes = count * ndim * 8
    if count < 0 or pos + nbytes > len(buf):
        raise WKBError("truncated coordinates")
    arr = np.frombuffer(buf, dtype=endian + "f8", count=count * ndim, offset=pos).reshape(count, ndim)
    return arr[:, :2], pos + nbytes


def _count(buf: bytes, pos: int, endian: str) -> tuple[int, int]:
    if pos + 4 > len(buf):
        raise WKBError("truncated count")
    return struct.unpack_from(endian + "I", buf, pos)[0], pos + 4


def parse_wkb(buf: bytes) -> tuple[str, bool, bool, list[np.ndarray] | None]:
    """Return (type name, has_z, has_m, parts) for one WKB value.

    ``parts`` is a list of (k, 2) float arrays for points and lines, ``None`` for other
    geometry types.  Raises :class:`WKBError` when the bytes do not parse.
    """
    endian, kind, has_z, has_m, pos = _header(buf, 0)
    ndim = 2 + has_z + has_m
    parts: list[np.ndarray] | None
    if kind == 1:
        xy, pos = _coords(buf, pos, endian, 1, ndim)
        parts = [] if np.isnan(xy).all() else [xy]
    elif kind == 2:
        n, pos = _count(buf, pos, endian)
        xy, pos = _coords(buf, pos, endian, n, ndim)
        parts = [xy] if n else []
    elif kind == 5:
        m, pos = _count(buf, pos, endian)
        parts = []
        for _ in range(m):
            e2, k2, z2, m2, pos = _header(buf, pos)
            if k2 != 2:
                raise WKBError("MultiLineString member is not a LineString")
            n, pos = _count(buf, pos, e2)
            xy, pos = _coords(buf, pos, e2, n, 2 + z2 + m2)
            parts.append(xy)
    else:
        return TYPE_NAMES[kind], has_z, has_m, None
    if pos != len(buf):
        raise WKBError("trailing bytes")
    return TYPE_NAMES[kind], has_z, has_m, parts


def _geometry_array(rows: list[list[np.ndarray] | None]) -> pa.Array:
    """Build list<list<struct<x,y>>> from per-row part lists (None = null row)."""
    row_offsets = [0]
    part_offsets = [0]
    xs: list[np.ndarray] = []
    mask = []
    for parts in rows:
        mask.append(parts is None)
        for xy in parts or ():
            xs.append(xy)
            part_offsets.append(part_offsets[-1] + len(xy))
        row_offsets.append(len(part_offsets) - 1)
    flat = np.concatenate(xs) if xs else np.empty((0, 2))
    points = pa.StructArray.from_arrays(
        [pa.array(np.ascontiguousarray(flat[:, 0])), pa.array(np.ascontiguousarray(flat[:, 1]))], names=["x", "y"]
    )
    inner = pa.ListArray.from_arrays(pa.array(part_offsets, pa.int32()), points)
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), inner, mask=pa.array(mask, pa.bool_()))


def _decode_batch(batch: pa.RecordBatch, column: str, keep: list[str]) -> pa.RecordBatch:
    names = ["geom_type", "wkb_ok", "has_z", "has_m", "n_parts", "n_vertices", "xmin", "ymin", "xmax", "ymax"]
    out: dict[str, list] = {k: [] for k in names}
    geoms: list[list[np.ndarray] | None] = []
    for buf in batch.column(column).to_pylist():
        if buf is None:
            for k in names:
                out[k].append(None)
            geoms.append(None)
            continue
        try:
            kind, hz, hm, parts = parse_wkb(buf)
        except (WKBError, struct.error, ValueError):
            for k in names:
                out[k].append(None)
            out["wkb_ok"][-1] = False
            geoms.append(None)
            continue
        out["geom_type"].append(kind)
        out["wkb_ok"].append(True)
        out["has_z"].append(hz)
        out["has_m"].append(hm)
        if parts is None:
            for k in names[4:]:
                out[k].append(None)
            geoms.append(None)
            continue
        out["n_parts"].append(len(parts))
        nv = sum(len(p) for p in parts)
        out["n_vertices"].append(nv)
        if nv:
            allxy = np.concatenate(parts)
            out["xmin"].append(float(allxy[:, 0].min()))
            out["ymin"].append(float(allxy[:, 1].min()))
            out["xmax"].append(float(allxy[:, 0].max()))
            out["ymax"].append(float(allxy[:, 1].max()))
        else:
            for k in ("xmin", "ymin", "xmax", "ymax"):
                out[k].append(None)
        geoms.append(parts)
    arrays = [batch.column(k) for k in keep]
    types = [pa.string(), pa.bool_(), pa.bool_(), pa.bool_(), pa.int32(), pa.int32()] + [pa.float64()] * 4
    arrays += [pa.array(out[k], t) for k, t in zip(names, types)]
    arrays.append(_geometry_array(geoms))
    return pa.RecordBatch.from_arrays(arrays, names=keep + names + ["parts"])


def decode_wkb(df: DataFrame, column: str = "Shape", keep: list[str] | None = None) -> DataFrame:
    """Add the decoded fields of a WKB column (see ``DECODED_FIELDS``) to ``df``.

    ``keep`` lists the columns carried through (default: all but the WKB column).
    Select only what later steps need before calling: columns pass through Arrow.
    Unparseable bytes give ``wkb_ok = false`` and nulls; a null value gives nulls.
    """
    if column not in df.columns:
        return df
    keep = [c for c in (keep if keep is not None else df.columns) if c != column]
    schema = T.StructType([df.schema[c] for c in keep] + DECODED_FIELDS)
    src = df.select(*keep, column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield _decode_batch(b, column, keep)

    return src.mapInArrow(run, schema)


# --- encoding -------------------------------------------------------------------------------

def _flat_geometry(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row offsets, part offsets, x, y and null mask of a list<list<struct<x,y>>> array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks)
    inner = arr.values
    points = inner.values
    return (
        arr.offsets.to_numpy(),
        inner.offsets.to_numpy(),
        points.field(0).to_numpy(zero_copy_only=False),
        points.field(1).to_numpy(zero_copy_only=False),
        arr.is_null().to_numpy(zero_copy_only=False),
    )


def encode_row(kind: str, xy_parts: list[np.ndarray]) -> bytes:
    """Little-endian 2-D ISO WKB for a Point, LineString or MultiLineString."""

    def line(xy: np.ndarray) -> bytes:
        return struct.pack("<BII", 1, 2, len(xy)) + np.ascontiguousarray(xy, dtype="<f8").tobytes()

    if kind == "Point":
        if not xy_parts or not len(xy_parts[0]):
            return struct.pack("<BIdd", 1, 1, float("nan"), float("nan"))
        return struct.pack("<BIdd", 1, 1, float(xy_parts[0][0, 0]), float(xy_parts[0][0, 1]))
    if kind == "MultiLineString":
        return struct.pack("<BII", 1, 5, len(xy_parts)) + b"".join(line(p) for p in xy_parts)
    return line(xy_parts[0]) if xy_parts else struct.pack("<BII", 1, 2, 0)


def encode_wkb(df: DataFrame, parts: str = "parts", kind: str = "geom_type", out: str = "geometry") -> DataFrame:
    """Replace decoded ``parts`` (with their ``kind``) by a little-endian 2-D WKB column ``out``."""
    keep = [c for c in df.columns if c not in (parts, kind)]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(out, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kinds = b.column(kind).to_pylist()
            row_off, part_off, xs, ys, nulls = _flat_geometry(b.column(parts))
            blobs = []
            for i, k in enumerate(kinds):
                if nulls[i] or k is None:
                    blobs.append(None)
                    continue
                xy_parts = []
                for p in range(row_off[i], row_off[i + 1]):
                    a, e = part_off[p], part_off[p + 1]
                    xy_parts.append(np.column_stack([xs[a:e], ys[a:e]]))
                blobs.append(encode_row(k, xy_parts))
            arrays = [b.column(c) for c in keep] + [pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [out])

    return df.select(*keep, parts, kind).mapInArrow(run, schema)
