"""Cuts the edges of map tiles into slabs and trapezoids, many tiles at a time.

This is the part of :mod:`geoslab.operators.slabs` that runs inside a task.  Spark deals out
the edges by tile; what a tile needs for its slabs never leaves the task, so only results do.
Edges are held as arrays by column name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

FLOOR = 0
REAL = 1
#: Edges that are cut together, unless one tile alone has more.
EDGES_AT_ONCE = 20_000
#: Pairs of edges that are compared together.
PAIRS_AT_ONCE = 1_000_000

Edges = dict[str, np.ndarray]


@dataclass
class Cut:
    """Trapezoids of some tiles, numbered by slab and height.

    A segment is an edge inside a slab; its ``level`` is the trapezoid that it has at its foot.
    ``member`` and ``inside`` say feature by feature which trapezoids it covers, in their order.
    """
    edges: Edges
    edge: np.ndarray
    slab: np.ndarray
    yl: np.ndarray
    yr: np.ndarray
    level: np.ndarray
    cuts: np.ndarray
    first_cut: np.ndarray
    foot: np.ndarray
    top: np.ndarray
    sides: dict[str, np.ndarray]
    area: np.ndarray
    feature: np.ndarray
    inside: np.ndarray
    member: np.ndarray


def take(e: Edges, rows: np.ndarray) -> Edges:
    return {name: column[rows] for name, column in e.items()}


def starts(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before in any key."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row as often as it counts, with the numbers from its ``first`` on."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts - first, counts)


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Edges]:
    """Edges sorted by tile, some tiles at a time and none in parts."""
    held: list[pa.RecordBatch] = []
    rows, wanted = 0, EDGES_AT_ONCE
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < wanted:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        new = np.flatnonzero(starts(table["cx"].to_numpy(), table["cy"].to_numpy()))
        if new[-1]:
            yield _arrays(table.slice(0, new[-1]))
        held = table.slice(new[-1]).to_batches()
        rows = table.num_rows - int(new[-1])
        wanted = max(EDGES_AT_ONCE, 2 * rows)
    if rows:
        yield _arrays(pa.Table.from_batches(held))


def _arrays(table: pa.Table) -> Edges:
    return {name: table[name].to_numpy() for name in table.column_names}


def without_copies(e: Edges) -> Edges:
    """Each edge of a feature once in its tile, as a feature that comes twice would cancel itself."""
    line = [e[name] for name in ("yb", "xb", "ya", "xa", "eid", "fid", "layer", "cy", "cx")]
    order = np.lexsort(line)
    return take(e, order[starts(*(column[order] for column in line))])


def tile_numbers(e: Edges) -> np.ndarray:
    order = np.lexsort((e["cy"], e["cx"]))
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(starts(e["cx"][order], e["cy"][order])) - 1
    return number


def clip(e: Edges, unit: float) -> Edges:
    """The part of each edge inside its tile, and the part below, which lies on the tile's floor."""
    (tx0, tx1), (ty0, ty1) = ((e[c] * unit, (e[c] + e["side"]) * unit) for c in ("cx", "cy"))
    xa, ya, xb, yb = (e[c] for c in ("xa", "ya", "xb", "yb"))
    xl, xr = np.maximum(e["s0"], tx0), np.minimum(e["s1"], tx1)
    up, down = yb > ya, yb < ya
    with np.errstate(divide="ignore", invalid="ignore"):
        low, high = (xa + (y - ya) * (xb - xa) / (yb - ya) for y in (ty0, ty1))
    lo = np.where(up, np.maximum(xl, low), np.where(down, np.maximum(xl, high), xl))
    hi = np.where(up, np.minimum(xr, high), np.where(down, np.minimum(xr, low), xr))
    under_lo, under_hi = np.where(down, np.maximum(xl, low), xl), np.where(up, np.minimum(xr, low), xr)
    flat = ~(up | down)
    inside = (xl < xr) & (lo < hi) & (~flat | (ya >= ty0) & (ya < ty1))
    under = (xl < xr) & (under_lo < under_hi) & (~flat | (ya < ty0))
    parts = [take(e | {"s0": a, "s1": b, "kind": np.full(len(a), kind, np.int32)}, np.flatnonzero(there))
             for a, b, kind, there in ((lo, hi, REAL, inside), (under_lo, under_hi, FLOOR, under))]
    return {name: np.concatenate([part[name] for part in parts]) for name in e}


def in_tiles(e: Edges, side: int, unit: float) -> Edges:
    """Whole edges, as they are dealt out, cut to their tiles of one ``side``."""
    n = len(e["cx"])
    return clip(e | {"side": np.full(n, side, np.int32), "kind": np.full(n, REAL, np.int32), "s0": e["xa"], "s1": e["xb"]}, unit)


def quarter_crowded(e: Edges, unit: float, most_edges: int) -> Edges:
    """Quarter tiles again and again until none has more than ``most_edges`` edges.

    A tile stays whole if its quarters would need more comparisons than it does, as where many
    features share one outline.
    """
    settled = []
    while len(e["cx"]):
        tile = tile_numbers(e)
        n = np.bincount(tile, e["kind"] == REAL)
        full = n > most_edges
        full[tile[e["side"] == 1]] = False
        rows = np.flatnonzero(full[tile])
        if not len(rows):
            break
        crowded = take(e, rows) | {"parent": tile[rows]}
        half = crowded["side"] // 2
        quarters = [clip(crowded | {"cx": crowded["cx"] + i * half, "cy": crowded["cy"] + j * half, "side": half}, unit) for i in (0, 1) for j in (0, 1)]
        cost = sum(np.bincount(q["parent"], q["kind"] == REAL, len(n)) ** 2 for q in quarters)
        split = full & (cost <= 1.1 * n * n)
        settled.append(take(e, np.flatnonzero(~split[tile])))
        e = {name: np.concatenate([q[name][split[q["parent"]]] for q in quarters]) for name in e}
    return {name: np.concatenate([part[name] for part in [*settled, e]]) for name in e}


def floor_intervals(e: Edges) -> Edges:
    """Per tile and feature, the stretches of floor where the parity below is odd."""
    low = take(e, np.flatnonzero(e["kind"] == FLOOR))
    ends = {name: np.concatenate([column, column]) for name, column in low.items()}
    ends["x"] = np.concatenate([low["s0"], low["s1"]])
    keys = ("tile", "layer", "fid")
    ends = take(ends, np.lexsort((ends["x"], *(ends[k] for k in reversed(keys)))))
    first = np.flatnonzero(starts(*(ends[k] for k in keys), ends["x"]))
    ends = take(ends, first[np.diff(np.append(first, len(ends["x"]))) % 2 == 1])
    # Every stretch has two ends, so those left of one tile and feature are even in number.
    left, right = take(ends, np.s_[0::2]), take(ends, np.s_[1::2])
    found = left | {"s0": left["x"], "s1": right["x"], "eid": np.full(len(left["x"]), -1)}
    return {name: found[name] for name in e}


def height(e: Edges, row: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Height of edges at x; exact at their own ends."""
    xa, ya, xb, yb = (e[c][row] for c in ("xa", "ya", "xb", "yb"))
    return np.where(x == xa, ya, np.where(x == xb, yb, ya + (x - xa) * (yb - ya) / (xb - xa)))


def crossings(e: Edges) -> tuple[np.ndarray, np.ndarray]:
    """(tile, x) of every proper crossing of two edges of a tile."""
    # Neighbours share their borders, and copies all of their edges: each edge is compared once.
    line = [e[name] for name in ("yb", "xb", "ya", "xa", "s1", "s0", "tile")]
    order = np.lexsort(line)
    e = take(e, order[starts(*(column[order] for column in line))])
    n = len(e["s0"])
    both = np.lexsort((np.repeat([1, 0], n), np.concatenate([e["s0"], e["s1"]]), np.tile(e["tile"], 2)))
    begun = np.empty(2 * n, np.int64)
    begun[both] = np.cumsum(both < n)
    # An edge is held against those that begin after it and before it ends.
    counts = begun[n:] - np.arange(n) - 1
    blocks = np.flatnonzero(starts(np.cumsum(counts) // PAIRS_AT_ONCE))
    tiles, xs = [np.zeros(0, np.int64)], [np.zeros(0)]
    for begin, end in zip(blocks, [*blocks[1:], n]):
        a, b = spread(np.arange(begin, end) + 1, counts[begin:end])
        a += begin
        lo, hi = e["s0"][b], np.minimum(e["s1"][a], e["s1"][b])
        d0, d1 = (height(e, a, x) - height(e, b, x) for x in (lo, hi))
        hit = np.flatnonzero(d0 * d1 < 0)
        lo, hi, d0, d1 = lo[hit], hi[hit], d0[hit], d1[hit]
        tiles.append(e["tile"][a[hit]])
        xs.append(np.clip(lo + (hi - lo) * d0 / (d0 - d1), lo, hi))
    return np.concatenate(tiles), np.concatenate(xs)


def cut_tiles(e: Edges, unit: float, tol: float) -> Cut:
    """Trapezoids of all tiles in ``e``, see :mod:`geoslab.operators.slabs`."""
    e = e | {"tile": tile_numbers(e)}
    real = take(e, np.flatnonzero(e["kind"] == REAL))
    floors = floor_intervals(e)
    e = {name: np.concatenate([real[name], floors[name]]) for name in e}
    n = len(e["tile"])

    # Cuts of all tiles in one row, a tile's own side by side.
    cross_tile, cross_x = crossings(real)
    borders = e["cx"] * unit, (e["cx"] + e["side"]) * unit
    xs, tiles = np.concatenate([e["s0"], e["s1"], *borders, cross_x]), np.concatenate([np.tile(e["tile"], 4), cross_tile])
    order = np.lexsort((xs, tiles))
    new = starts(tiles[order], xs[order])
    at = np.empty(len(order), np.int64)
    at[order] = np.cumsum(new) - 1
    cuts, cut_tile = xs[order][new], tiles[order][new]
    edge, slab = spread(at[:n], at[n:2 * n] - at[:n])

    floor = (e["cy"] * unit)[edge]
    on_floor = (e["kind"] == FLOOR)[edge]
    yl, yr = (np.where(on_floor, floor, height(e, edge, cuts[slab + i])) for i in (0, 1))
    order = np.lexsort((e["eid"][edge], e["fid"][edge], e["layer"][edge], yl + yr, ~on_floor, slab))
    edge, slab, yl, yr = edge[order], slab[order], yl[order], yr[order]
    kind = e["kind"][edge]
    new = starts(slab, kind)
    new[1:] |= (np.abs(np.diff(yl)) > tol) | (np.abs(np.diff(yr)) > tol)
    level = np.cumsum(new) - 1

    # Each level is the foot of a trapezoid that reaches to the next one or to the tile's ceiling.
    foot = np.flatnonzero(new)
    foot_slab = slab[foot]
    top = np.searchsorted(foot_slab, foot_slab, "right")
    low_l, low_r = (np.minimum.reduceat(y, foot) if len(y) else y for y in (yl, yr))
    ceiling = ((e["cy"] + e["side"]) * unit)[edge[foot]]
    last = top == np.arange(len(foot)) + 1
    high_l, high_r = (np.where(last, ceiling, np.roll(y, -1)) for y in (low_l, low_r))
    area = (cuts[foot_slab + 1] - cuts[foot_slab]) * ((high_l - low_l) + (high_r - low_r)) / 2.0

    # A feature covers what lies between its odd levels, taken in pairs.
    by_feature = np.lexsort((e["fid"], e["layer"]))
    feature = np.empty(n, np.int64)
    feature[by_feature] = np.cumsum(starts(e["layer"][by_feature], e["fid"][by_feature])) - 1
    name_row = np.zeros(int(feature.max(initial=-1)) + 1, np.int64)
    name_row[feature] = np.arange(n)
    order = np.lexsort((level, feature[edge], slab))
    f, lev, sl = feature[edge][order], level[order], slab[order]
    first = np.flatnonzero(starts(f, lev))
    odd = first[np.diff(np.append(first, len(lev))) % 2 == 1]
    f, lev, sl = f[odd], lev[odd], sl[odd]
    group = np.flatnonzero(starts(f, sl))
    rank = np.arange(len(f)) - np.repeat(group, np.diff(np.append(group, len(f))))
    paired = np.append(rank[1:] > 0, False)[:len(f)]
    until = np.where(paired, np.roll(lev, -1), top[lev])
    opens = np.flatnonzero(rank % 2 == 0)
    row, inside = spread(lev[opens], until[opens] - lev[opens])
    member = f[opens][row]
    order = np.lexsort((member, inside))
    sides = {"ylb": low_l, "yrb": low_r, "ylt": high_l, "yrt": high_r}
    return Cut(e, edge, slab, yl, yr, level, cuts, np.searchsorted(cut_tile, e["tile"]), foot, top, sides, area,
               name_row, inside[order], member[order])


def covered_ground(c: Cut) -> pa.RecordBatch:
    """(cx, cy, members, area): ground of each tile under the same features, with their layers and ids."""
    there = c.area[c.inside] > 0
    inside, member = c.inside[there], c.member[there]
    first = np.flatnonzero(starts(inside))
    depth = np.diff(np.append(first, len(inside)))
    trapezoid = inside[first]
    # Trapezoids get the same number as long as their tile and features so far are the same.
    number = c.edges["tile"][c.edge[c.foot[trapezoid]]]
    used = int(number.max(initial=-1)) + 1
    deeper, k = np.arange(len(first)), 0
    while len(deeper):
        pair = number[deeper], member[first[deeper] + k]
        order = np.lexsort(pair)
        fresh = np.cumsum(starts(pair[0][order], pair[1][order]))
        number[deeper[order]] = used + fresh - 1
        used += int(fresh[-1])
        k += 1
        deeper = deeper[depth[deeper] > k]
    _, one, which = np.unique(number, return_index=True, return_inverse=True)
    row, at = spread(first[one], depth[one])
    names = c.feature[member[at]]
    place = c.edge[c.foot[trapezoid[one]]]
    members = pa.StructArray.from_arrays([pa.array(c.edges["layer"][names], pa.int32()), pa.array(c.edges["fid"][names], pa.int64())], ["layer", "fid"])
    offsets = pa.array(np.append(0, np.cumsum(depth[one])), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(c.edges["cx"][place], pa.int64()), pa.array(c.edges["cy"][place], pa.int64()), pa.ListArray.from_arrays(offsets, members),
         pa.array(np.bincount(which, c.area[trapezoid], len(one)), pa.float64())], ["cx", "cy", "members", "area"])


def neighbours(c: Cut) -> pa.RecordBatch:
    """(src, dst): features of one layer that meet at a stretch of an edge, each with the lowest one there.

    Every feature just below a stretch borders on every one just above it.  Where many lie on one another,
    these pairs grow with the square of their number; the ones returned connect the same features.
    """
    lower = np.flatnonzero(c.inside + 1 < c.top[c.inside])
    border, member = np.concatenate([c.inside[lower] + 1, c.inside]), np.concatenate([c.member[lower], c.member])
    below = np.arange(len(border)) < len(lower)
    rows = np.flatnonzero(c.edges["kind"][c.edge[c.foot[border]]] == REAL)
    layer, fid = (c.edges[name][c.feature[member[rows]]] for name in ("layer", "fid"))
    order = np.lexsort((fid, layer, border[rows]))
    layer, fid, border, below = layer[order], fid[order], border[rows][order], below[rows][order]
    new = starts(border, layer)
    group = np.cumsum(new) - 1
    both = (np.bincount(group, below) > 0) & (np.bincount(group, ~below) > 0)
    src, dst = fid[new][group][both[group]], fid[both[group]]
    order = np.lexsort((dst, src))
    src, dst = src[order], dst[order]
    keep = starts(src, dst) & (src != dst)
    return pa.RecordBatch.from_arrays([pa.array(src[keep], pa.int64()), pa.array(dst[keep], pa.int64())], ["src", "dst"])


def _level_names(c: Cut) -> Edges:
    """Tile, slab and number of each trapezoid: slabs are counted by tile and levels by slab, from 1."""
    edge, slab = c.edge[c.foot], c.slab[c.foot]
    names = {name: c.edges[name][edge] for name in ("cx", "cy", "side")}
    return names | {"k": (slab - c.first_cut[edge] + 1).astype(np.int32), "t": np.arange(len(slab)) - np.searchsorted(slab, slab) + 1,
                    "x0": c.cuts[slab], "x1": c.cuts[slab + 1]}


def trapezoids(c: Cut) -> pa.RecordBatch:
    """One row per trapezoid with its corners and the first of the edges at its foot."""
    e, by_edge = c.edges, np.lexsort((c.edges["eid"][c.edge], c.edges["fid"][c.edge], c.edges["layer"][c.edge], c.level))
    least = take(e, c.edge[by_edge[np.flatnonzero(starts(c.level))]])
    return _batch(_level_names(c) | c.sides | {name: least[name] for name in ("layer", "fid", "eid", "xa", "ya", "xb", "yb")} | {
        "bottom_kind": least["kind"], "under_ceiling": c.top == np.arange(len(c.top)) + 1, "area": c.area}, TRAPEZOID)


def cover(c: Cut) -> pa.RecordBatch:
    """One row per trapezoid and feature that covers it."""
    names = c.feature[c.member]
    return _batch(take(_level_names(c), c.inside) | {name: c.edges[name][names] for name in ("layer", "fid")}, COVER)


def segments(c: Cut) -> pa.RecordBatch:
    """One row per edge and slab with the edge's heights there and its level."""
    return _batch(take(_level_names(c), c.level) | {name: c.edges[name][c.edge] for name in ("layer", "fid", "eid", "kind")} | {
        "yl": c.yl, "yr": c.yr}, SEGMENT)


def _batch(columns: Edges, schema: str) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name]) for name in names], names)


PLACE = "cx long, cy long, k int, t long"
TRAPEZOID = (f"{PLACE}, side int, x0 double, x1 double, ylb double, yrb double, ylt double, yrt double, area double, bottom_kind int, "
             "under_ceiling boolean, layer int, fid long, eid long, xa double, ya double, xb double, yb double")
COVER = f"{PLACE}, layer int, fid long"
SEGMENT = f"{PLACE}, x0 double, x1 double, layer int, fid long, eid long, kind int, yl double, yr double"
GROUND = "cx long, cy long, members array<struct<layer:int,fid:long>>, area double"
NEIGHBOURS = "src long, dst long"
