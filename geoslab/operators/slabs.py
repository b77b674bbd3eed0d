"""Trapezoid decomposition of polygon layers, the engine under overlay and
dissolve.

The plane is cut into square tiles.  Inside a tile, every x where an edge
starts, ends or crosses another edge becomes a cut; between two cuts (a
*slab*) no two edges cross, so the edges are totally ordered by height.
Consecutive edges bound trapezoids, and even-odd parity tells, for every
feature, which trapezoids it covers.  Each step is a DataFrame operation
keyed by tile: explode, equi-join on tile with a range predicate, window
ranking and grouping.  Nothing leaves the executors and no group is larger
than one tile.

Parity inside a tile needs the edges below it.  An edge part below the tile
is clamped onto the tile floor; per feature these floor pieces reduce to a
few x-intervals of odd parity (XOR of intervals), so a tile deep inside a
large polygon stays cheap.  Edge parts above a tile never change parity
inside it and are dropped.

Tiles start at one size, chosen from the map's average density.  Tasks cut the edges to their tiles and
quarter these until none holds more than a set number of edges, as the search for
crossings compares the edges of a tile with one another.  A tile
is named by its lower left corner, counted in the smallest tiles there can be.

Inputs are planar (projected metres).  Callers shear the plane slightly
(``x' = x + k*y``, area-preserving) so that no edge is vertical; slab cuts
then never carry boundary, which keeps ring assembly purely combinatorial.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.operators import sweep
from geoslab.session import checkpoint_dir, materialize

#: A tile can be halved this often in each direction; ``cx`` and ``cy`` count tiles of the smallest size.
HALVINGS = 6
TILE_UNITS = 1 << HALVINGS
#: Tiles with more edges than this are quartered.
MOST_EDGES = 400
#: Where only areas are wanted, tiles are dealt out with ``DEALT_EDGES`` edges on average, or up to
#: ``MOST_DEALT_EDGES`` where features lie on one another, and quartered down to ``FINE_EDGES``.
DEALT_EDGES, MOST_DEALT_EDGES, FINE_EDGES = 400, 4000, 100
TILE = ["cx", "cy"]
EDGE = ["layer", "fid", "eid", "xa", "ya", "xb", "yb"]


@dataclass(frozen=True)
class Decomposition:
    """Result of :func:`decompose`: the edges by tile, and what follows from them.

    Edges are dealt out once; each table below is cut from them where they are.  ``traps``: one row per
    trapezoid (tile, slab, t) with its corners and the edge at its foot.  ``cover``: one row per (trapezoid,
    feature) inside.  ``segments``: one row per (trapezoid, edge at its foot).  ``ground``: area and features
    of the ground that lies under the same features, summed by tile.  ``neighbours``: pairs that
    connect the features of one layer which share a stretch of border.
    """
    edges: DataFrame
    tile_size: float
    tol: float
    most_edges: int
    shared_only: bool

    def _table(self, rows: Callable[[sweep.Cut], pa.RecordBatch], schema: str) -> DataFrame:
        unit, tol, most_edges, shared_only = self.tile_size / TILE_UNITS, self.tol, self.most_edges, self.shared_only

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for e in map(sweep.without_copies, sweep.whole_tiles(batches)):
                if shared_only:
                    tile = sweep.tile_numbers(e)
                    e = sweep.take(e, np.isin(tile, tile[e["layer"] == 1]))
                yield rows(sweep.cut_tiles(sweep.quarter_crowded(sweep.in_tiles(e, TILE_UNITS, unit), unit, most_edges), unit, tol))

        return self.edges.mapInArrow(cut, schema)

    @cached_property
    def traps(self) -> DataFrame:
        return materialize(self._table(sweep.trapezoids, sweep.TRAPEZOID), "trapezoids")

    @cached_property
    def cover(self) -> DataFrame:
        return materialize(self._table(sweep.cover, sweep.COVER), "cover")

    @cached_property
    def segments(self) -> DataFrame:
        return self._table(sweep.segments, sweep.SEGMENT)

    @cached_property
    def ground(self) -> DataFrame:
        return self._table(sweep.covered_ground, sweep.GROUND)

    @cached_property
    def neighbours(self) -> DataFrame:
        return self._table(sweep.neighbours, sweep.NEIGHBOURS).distinct()


def edges(features: DataFrame) -> DataFrame:
    """Non-vertical edges of every ring, oriented left to right.

    ``features``: (layer int, fid long, geom).  Rings are closed if needed.
    Each edge keeps the top y of its polygon, used to send it to tiles above it:
    over a whole polygon parity is even again, so other parts need not know of it.
    """
    f = features.select("layer", "fid", F.posexplode("geom").alias("pi", "poly"))
    f = f.select("layer", "fid", F.array_max(F.transform(F.flatten("poly"), lambda v: v["y"])).alias("fy1"),
                 "pi", F.posexplode("poly").alias("ri", "ring"))
    r = F.col("ring")
    closed = F.when((F.element_at(r, -1)["x"] != r[0]["x"]) | (F.element_at(r, -1)["y"] != r[0]["y"]),
                    F.concat(r, F.array(r[0]))).otherwise(r)
    f = f.filter(F.size("ring") >= 3).select("layer", "fid", "fy1", "pi", "ri", closed.alias("ring"))
    pairs = F.transform(F.sequence(F.lit(1), F.size("ring") - 1),
                        lambda i: F.struct(F.element_at("ring", i).alias("a"), F.element_at("ring", i + 1).alias("b")))
    e = f.select("layer", "fid", "fy1", "pi", "ri", F.posexplode(pairs).alias("ei", "e"))
    ax, ay, bx, by = F.col("e.a.x"), F.col("e.a.y"), F.col("e.b.x"), F.col("e.b.y")
    left = ax < bx
    return (e.filter(ax != bx)
            .select("layer", "fid", "fy1",
                    (F.col("pi").cast("long") * F.lit(1 << 40) + F.col("ri").cast("long") * F.lit(1 << 24)
                     + F.col("ei").cast("long")).alias("eid"),
                    F.when(left, ax).otherwise(bx).alias("xa"), F.when(left, ay).otherwise(by).alias("ya"),
                    F.when(left, bx).otherwise(ax).alias("xb"), F.when(left, by).otherwise(ay).alias("yb")))


def _deal(e: DataFrame, size: float) -> DataFrame:
    """Send each edge to the tiles that it runs through or below, (cx, cy) and the edge itself.

    Within a column of tiles, these reach from the edge's lowest point there to the top of its polygon.
    """
    T = F.lit(size)
    xa, ya, xb, yb = (F.col(c) for c in ("xa", "ya", "xb", "yb"))
    c0 = F.floor(xa / T)
    columns = e.select(*EDGE, "fy1", F.explode(F.sequence(c0, F.greatest(c0, F.ceil(xb / T) - 1))).alias("i"))
    lowest = F.when(yb > ya, F.greatest(xa, F.col("i") * T)).otherwise(F.least(xb, (F.col("i") + 1) * T))
    # A little lower, as a point on a border may come out just above it.
    r0 = F.floor((ya + (lowest - xa) * (yb - ya) / (xb - xa)) / T - 1e-6)
    rows = F.sequence(r0, F.greatest(r0, F.floor(F.col("fy1") / T)))
    return (columns.select(*EDGE, "i", F.explode(rows).alias("j"))
            .select((F.col("i") * TILE_UNITS).alias("cx"), (F.col("j") * TILE_UNITS).alias("cy"), *EDGE))


def decompose(features: DataFrame, tile_size: float, tol: float = 1e-4, shared_only: bool = False,
              most_edges: int = MOST_EDGES) -> Decomposition:
    """Trapezoids of the overlay of every feature in ``features``.

    ``features``: (layer int, fid long, geom) in planar units.  Copies of a feature count once, and are
    left out only in the tiles, so callers need not move whole shapes about to find them.  ``tol`` merges
    edges closer than it inside a slab into one level (shared borders that
    were digitised twice).  ``shared_only`` leaves out tiles that layer 1 does not
    reach, for callers that ask where it overlaps layer 0.  Tiles with more than
    ``most_edges`` edges are divided.
    """
    checkpoint_dir(features.sparkSession)
    # A few files are read by as few tasks; more of them keep all tasks busy without moving the shapes first.
    if len(features.inputFiles()) < features.sparkSession.sparkContext.defaultParallelism:
        features = features.repartition("layer", "fid")
    dealt = _deal(edges(features), float(tile_size))
    return Decomposition(dealt.repartition(*TILE).sortWithinPartitions(*TILE), float(tile_size), tol, most_edges, shared_only)


def suggest_tile_size(features: DataFrame, edges_per_tile: float = 48.0, most_edges: float | None = None) -> float:
    """Tile side giving about ``edges_per_tile`` edges per tile on average.

    With ``most_edges``, tiles are made as large as the average feature, as long as they hold no more than
    so many edges on average.  A feature is sent to every tile that it covers, so where many features lie on
    one another, smaller tiles would multiply the edges.
    One aggregate pass over the layer: total vertex count and extent.
    """
    v = F.flatten(F.flatten("geom"))
    sides = (features.select(F.size(v).alias("n"),
                             F.array_min(F.transform(v, lambda p: p["x"])).alias("x0"),
                             F.array_max(F.transform(v, lambda p: p["x"])).alias("x1"),
                             F.array_min(F.transform(v, lambda p: p["y"])).alias("y0"),
                             F.array_max(F.transform(v, lambda p: p["y"])).alias("y1")))
    stats = sides.agg(F.sum("n"), F.min("x0"), F.max("x1"), F.min("y0"), F.max("y1"),
                      F.avg((F.col("x1") - F.col("x0") + F.col("y1") - F.col("y0")) / 2)).first()
    n, x0, x1, y0, y1, feature = stats
    if not n or x0 is None:
        return 1.0
    extent = max((x1 - x0) * (y1 - y0), 1e-9)
    size = (extent * edges_per_tile / n) ** 0.5
    if most_edges is not None:
        size = max(size, min(feature, (extent * most_edges / n) ** 0.5))
    return float(max(size, 1e-6))
