"""Pixels of line pieces, painted map cell by map cell with NumPy inside Spark's tasks.

Spark deals the pieces out by cell and sorts them; a task then reads them once, batch by batch.  Pixels of
finished groups leave the task at once, so it holds a few million steps and one cell at a time, however busy
the cell is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

SLICE_STEPS = 1 << 20  # steps drawn at once

Columns = dict[str, np.ndarray]
# Number of the piece, gx, gy and, unless visits are counted, the value of every pixel that pieces touch.
Touched = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]
# Pixels as codes, group number * area of a cell + place in the cell, and their values.
Parts = Iterator[tuple[np.ndarray, np.ndarray]]


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every whole number from low to high (none if low is larger), with the place of its pair."""
    n = np.maximum(high - low + 1, 0)
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) + (low - np.cumsum(n) + n)[which]


def line_steps(c: Columns) -> Touched:
    """The pixels that aliased lines visit, one per step."""
    which, i = _spread(c["lo"], c["hi"])
    n = c["n"][which]

    def at(start: str, delta: str) -> np.ndarray:
        return c[start][which] + np.sign(c[delta])[which] * ((2 * i * np.abs(c[delta])[which] + n) // np.maximum(2 * n, 1))

    return which, at("x0", "dx"), at("y0", "dy"), None


def line_touches(c: Columns) -> Touched:
    """The same pixels, each with the value 1, to count the rows that touch a pixel instead of their visits."""
    which, gx, gy, _ = line_steps(c)
    return which, gx, gy, np.ones(len(which), np.int64)


def visits_side_by_side(c: Columns) -> Touched:
    """The same pixels for two sets of lines: 1 for a visit of the first set and 1j for one of the second (``later``)."""
    which, gx, gy, _ = line_steps(c)
    return which, gx, gy, np.where(c["later"][which], 1j, 1)


def wide_steps(width: float) -> Callable[[Columns], Touched]:
    """The pixels that lines of ``width`` cover, with their coverage (> 0).

    Each column gets the span of rows whose centres can lie within r = (max(w, 1) + 1) / 2 of the
    segment: inside both the clamped segment's span widened by r and the infinite
    line's band of half-width r * sqrt(1 + m^2).  Distances do not depend on the segment's frame.
    """
    r, scale = (max(width, 1.0) + 1.0) / 2.0, min(width, 1.0)

    def steps(c: Columns) -> Touched:
        which, ga = _spread(c["lo"], c["hi"])
        a0, a1, b0, m, half = (c[k][which] for k in ("a0", "a1", "b0", "m", "half"))
        centre = ga + 0.5
        line = b0 + (centre - a0) * m
        left, right = (b0 + (np.clip(centre + side, a0, a1) - a0) * m for side in (-r, r))
        low = np.maximum(np.minimum(left, right) - r, line - half)
        high = np.minimum(np.maximum(left, right) + r, line + half)
        column, gb = _spread(np.maximum(np.ceil(low - 0.5).astype(np.int64), c["low"][which]),
                             np.minimum(np.floor(high - 0.5).astype(np.int64), c["high"][which]))
        which, ga = which[column], ga[column]
        da, db = c["da"][which], c["db"][which]
        ra, rb = ga + 0.5 - c["a0"][which], gb + 0.5 - c["b0"][which]
        t = np.clip((ra * da + rb * db) * c["inv_len2"][which], 0.0, 1.0)
        d2 = (ra - t * da) ** 2 + (rb - t * db) ** 2
        near = np.flatnonzero(d2 < r * r)
        which, ga, gb = which[near], ga[near], gb[near]
        along_x = c["mx"][which]
        return which, np.where(along_x, ga, gb), np.where(along_x, gb, ga), scale * np.minimum(r - np.sqrt(d2[near]), 1.0)

    return steps


def crossed_pixels(cell: int) -> Callable[[Columns], Touched]:
    """The pixels that pieces of lines cross, each with its share of the line's ``amount``.

    A line runs from (u, v) by (du, dv); its piece, from ``start`` to ``end`` of that way, lies in one cell of ``cell`` pixels a side.
    """
    def steps(c: Columns) -> Touched:
        pieces = np.arange(len(c["start"]))
        which, at = [pieces, pieces], [c["start"], c["end"]]
        for place, delta in (("u", "du"), ("v", "dv")):
            a, b = (c[place] + c[end] * c[delta] for end in ("start", "end"))
            edge = _spread(np.floor(np.minimum(a, b)).astype(np.int64) + 1, np.ceil(np.maximum(a, b)).astype(np.int64) - 1)
            which.append(edge[0])
            at.append(np.clip((edge[1] - c[place][edge[0]]) / c[delta][edge[0]], c["start"][edge[0]], c["end"][edge[0]]))
        which, at = np.concatenate(which), np.concatenate(at)
        order = np.lexsort((at, which))
        which, at = which[order], at[order]
        part = np.flatnonzero((which[1:] == which[:-1]) & (at[1:] > at[:-1]))
        which, first, last = which[part], at[part], at[part + 1]
        amount = c["amount"][which] * (last - first)
        # Rounding may put the middle of a very short part just outside its cell.
        gx, gy = (np.clip(np.floor(c[place][which] + (first + last) / 2 * c[delta][which]).astype(np.int64), low, low + cell - 1)
                  for place, delta, low in (("u", "du", c["cell_x"][which] * cell), ("v", "dv", c["cell_y"][which] * cell)))
        some = np.flatnonzero(amount)
        return which[some], gx[some], gy[some], amount[some]

    return steps


class _Groups:
    """Numbers successive rows by the columns in which they agree, and keeps a row of each group of the last batch."""

    def __init__(self, names: list[str]):
        self.names, self.rows, self.first = names, None, 0

    def number(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        new = pa.table({k: batch[k] for k in self.names})
        # The last group may go on in this batch.
        last = new.slice(0, 1) if self.rows is None else self.rows.slice(self.rows.num_rows - 1)
        self.first += 0 if self.rows is None else self.rows.num_rows - 1
        both = pa.concat_tables([last, new]).combine_chunks()
        changed = np.zeros(new.num_rows, dtype=bool)
        for column in both.columns:
            codes = column.combine_chunks().dictionary_encode(null_encoding="encode")
            codes = codes.chunk(0) if isinstance(codes, pa.ChunkedArray) else codes
            changed |= np.diff(codes.indices.to_numpy(zero_copy_only=False)) != 0
        self.rows = both.take(np.concatenate([[0], np.flatnonzero(changed) + 1]))
        return self.first + np.cumsum(changed)


def _once(codes: np.ndarray, values: np.ndarray | None, merge: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, in order, with its merged values (> 0) or else how often it occurs."""
    if not len(codes):
        return codes, np.empty(0, np.int64 if values is None else values.dtype)
    low = codes.min()
    span = int(codes.max() - low) + 1
    if span <= 4 * len(codes):
        if values is None:
            dense = np.bincount(codes - low, minlength=span)
        else:
            dense = np.zeros(span, values.dtype)
            merge.at(dense, codes - low, values)
        found = np.flatnonzero(dense)
        return found + low, dense[found]
    order = None if values is None else np.argsort(codes)
    codes = np.sort(codes) if order is None else codes[order]
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.diff(starts, append=len(codes)) if order is None else merge.reduceat(values[order], starts)


def running_counts(cell: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Function for ``applyInPandasWithState``: new aliased pieces of one cell -> the pixels they visit, with all visits so far.

    The state holds the cell's visited pixels, as places in the cell in order, and their counts.
    """
    def update(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        x, y = (int(k) * cell for k in key)
        new = np.empty(0, np.int64), np.empty(0, np.int64)
        for frame in pieces:
            _, gx, gy, _ = line_steps({k: frame[k].to_numpy() for k in ("x0", "y0", "dx", "dy", "n", "lo", "hi")})
            found = _once((gy - y) * cell + gx - x, None, np.add)
            new = _once(*(np.concatenate(both) for both in zip(new, found)), np.add)
        held = [np.frombuffer(part, np.int64) for part in state.get] if state.exists else []
        places, counts = _once(*(np.concatenate(both) for both in zip(held, new)), np.add) if held else new
        state.update((places.tobytes(), counts.tobytes()))
        yield pd.DataFrame({"gx": x + new[0] % cell, "gy": y + new[0] // cell, "value": counts[np.searchsorted(places, new[0])]})

    return update


def _whole_groups(parts: Parts, area: int, merge: np.ufunc) -> Parts:
    """Join the pixels of groups that go on from one part to the next; a group leaves when it is finished."""
    held = None
    for codes, values in parts:
        if not len(codes):
            continue
        if held is not None:
            same = np.searchsorted(codes, (held[0][-1] // area + 1) * area)
            joined = _once(np.concatenate([held[0], codes[:same]]), np.concatenate([held[1], values[:same]]), merge)
            codes, values = (np.concatenate([a, b[same:]]) for a, b in zip(joined, (codes, values)))
        cut = np.searchsorted(codes, codes[-1] // area * area)
        if cut:
            yield codes[:cut], values[:cut]
        held = codes[cut:], values[cut:]
    if held is not None:
        yield held


def painter(steps: Callable[[Columns], Touched], columns: list[str], keep: list[str], cell: int, merge: np.ufunc,
            row_id: str | None = None, levels: int = 0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function for ``mapInArrow``: pieces sorted by cell, ``keep`` and ``row_id`` -> keep columns, gx, gy, value.

    ``steps`` reads ``columns``.  Values that a pixel gets more than once are merged by ``merge``; with ``row_id``, each
    row gives a pixel its largest value first.  Complex values leave as two whole numbers, ``first`` and ``second``.

    With ``levels``, so many coarser levels follow, and ``up`` says how many levels a pixel lies above the drawn ones.  A cell's side
    must be a multiple of ``2 ** levels``: then a coarser pixel lies in one cell too, and needs nothing from other tasks.
    """
    starts = np.cumsum([0, *((cell >> up) ** 2 for up in range(levels + 1))])  # places of each level's pixels in a cell
    area = int(starts[-1])
    across = math.isqrt((1 << 62) // area)  # more than the cells along any map's side

    def paint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Groups are cells, and get their number from their place, unless there are columns to keep.
        groups = _Groups(["cell_x", "cell_y", *keep]) if keep else None
        rows = _Groups(["cell_x", "cell_y", row_id]) if row_id else None

        def cells(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
            return rows["cell_x"].to_numpy() * across + rows["cell_y"].to_numpy()

        def lifted(codes: np.ndarray, values: np.ndarray, merge: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
            """The pixels of whole groups with those of the coarser levels, in order."""
            found = [(codes, values)]
            for up in range(1, levels + 1):
                codes, values = found[-1]
                group, inside = np.divmod(codes, area)
                y, x = np.divmod(inside - starts[up - 1], cell >> up - 1)
                found.append(_once(group * area + starts[up] + (y >> 1) * (cell >> up) + (x >> 1), values, merge))
            return tuple(map(np.concatenate, zip(*found)))

        def drawn() -> Parts:
            for batch in batches:
                if not batch.num_rows:
                    continue
                number = (rows or groups).number(batch) if rows or groups else cells(batch)
                c = {k: batch[k].to_numpy(zero_copy_only=False) for k in {*columns, "cell_x", "cell_y", "lo", "hi"}}
                load = np.cumsum(c["hi"] - c["lo"] + 1) // SLICE_STEPS
                edges = [0, *(np.flatnonzero(np.diff(load)) + 1), batch.num_rows]
                for start, end in zip(edges, edges[1:]):
                    part = {k: v[start:end] for k, v in c.items()}
                    which, gx, gy, values = steps(part)
                    inside = (gy - (part["cell_y"] * cell)[which]) * cell + gx - (part["cell_x"] * cell)[which]
                    yield _once(number[start:end][which] * area + inside, values, np.maximum if rows else merge)

        def summed(parts: Parts) -> Parts:
            for codes, values in _whole_groups(parts, area, np.maximum):
                codes, values = lifted(codes, values, np.maximum)
                yield _once(cells(rows.rows)[codes // area - rows.first] * area + codes % area, values, merge)

        for codes, values in _whole_groups(summed(drawn()) if rows else drawn(), area, merge):
            if levels and not rows:
                codes, values = lifted(codes, values, merge)
            group, inside = np.divmod(codes, area)
            up = np.searchsorted(starts, inside, "right") - 1 if levels else 0
            inside, side = inside - starts[up], cell >> up
            kept = []
            if groups:
                group -= groups.first
                kept = [column.combine_chunks() for column in groups.rows.select(keep).take(group).columns]
                group = cells(groups.rows)[group]
            x, y = np.divmod(group, across)
            found = {"gx": x * side + inside % side, "gy": y * side + inside // side}
            if np.iscomplexobj(values):
                found |= {"first": values.real.astype(np.int64), "second": values.imag.astype(np.int64)}
            else:
                found["value"] = values
            if levels:
                found["up"] = up.astype(np.int32)
            yield from pa.table([*kept, *map(pa.array, found.values())], names=[*keep, *found]).to_batches(max_chunksize=1 << 17)

    return paint
