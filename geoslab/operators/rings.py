"""Polygon shapes from trapezoid groups: the geometry half of dissolve and
of overlay pieces.

1. Boundary: inside one slab, a group's trapezoids form runs of consecutive
   levels.  A run's bottom and top edges are boundary unless they are the
   tile floor or ceiling (the region goes on in the next tile).  Because the
   plane is sheared so that no edge is vertical, slab cuts never carry
   boundary.  Each boundary piece is directed with the region on its left.
2. Linking: pieces meet at slab cuts.  End points of one group on one cut
   line are clustered by height; a point with one piece in and one out links
   them, a pinch point (two regions touching at a corner) links each
   incoming piece to the outgoing piece just before it counter-clockwise, so
   regions meeting only at a point stay separate rings.
3. Ordering: the successor links form disjoint cycles.  Each task follows
   the links among the pieces of one strip of the map; rings that leave it
   become runs of pieces.  Pointer jumping over the runs alone (a self-join
   per round, O(log n) rounds) puts these in order.
4. Rings: counter-clockwise rings are shells, clockwise ones holes; each
   hole goes to the smallest shell of its group that contains it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslab.operators.slabs import Decomposition
from geoslab.operators.sweep import FLOOR
from geoslab.session import checkpoint_dir, materialize

LINK_TOL = 1e-4
#: Cells of up to 2**26 m hold any shell on Earth.
LARGEST_CELL = 26
#: Boundary pieces that one task puts in order.
STRIP_PIECES = 200_000


def level_edges(d: Decomposition) -> DataFrame:
    """Per (tile, slab, level): representative edge id and direction."""
    return (d.traps.filter(F.col("bottom_kind") != FLOOR)
            .select("cx", "cy", "k", F.col("t").alias("level"),
                    F.xxhash64("layer", "fid", "eid").alias("sid"),
                    F.atan2(F.col("yb") - F.col("ya"), F.col("xb") - F.col("xa")).alias("ang")))


def boundary_pieces(members: DataFrame, d: Decomposition) -> DataFrame:
    """Directed boundary pieces of every group.

    ``members``: (cx, cy, k, t, g), one row per trapezoid of each group.
    Returns (g, sid, ang_out, xs, ys, xe, ye): ``ang_out`` is the direction
    of travel; ``sid`` identifies the original edge the piece lies on.
    """
    w = Window.partitionBy("g", "cx", "cy", "k").orderBy("t")
    m = members.select("g", "cx", "cy", "k", "t",
                       (F.col("t") - F.row_number().over(w)).alias("run"))
    runs = (m.groupBy("g", "cx", "cy", "k", "run")
            .agg(F.min("t").alias("t0"), F.max("t").alias("t1")))
    tr = d.traps.select("cx", "cy", "k", "t", "x0", "x1", "ylb", "yrb", "ylt", "yrt", "bottom_kind",
                        "under_ceiling")
    lv = level_edges(d)
    bottoms = (runs.join(tr.withColumnRenamed("t", "t0"), ["cx", "cy", "k", "t0"])
               .filter(F.col("bottom_kind") != FLOOR)
               .join(lv.withColumnRenamed("level", "t0"), ["cx", "cy", "k", "t0"])
               .select("g", "sid", F.col("ang").alias("ang_out"),
                       F.col("x0").alias("xs"), F.col("ylb").alias("ys"),
                       F.col("x1").alias("xe"), F.col("yrb").alias("ye")))
    tops = (runs.join(tr.withColumnRenamed("t", "t1"), ["cx", "cy", "k", "t1"])
            .filter(~F.col("under_ceiling"))
            .join(lv.withColumn("t1", F.col("level") - 1).drop("level"), ["cx", "cy", "k", "t1"])
            .select("g", "sid", (F.col("ang") + F.lit(math.pi)).alias("ang_out"),
                    F.col("x1").alias("xs"), F.col("yrt").alias("ys"),
                    F.col("x0").alias("xe"), F.col("ylt").alias("ye")))
    return bottoms.unionByName(tops)


def labelled_boundary_pieces(labels: DataFrame, d: Decomposition) -> DataFrame:
    """Directed boundary pieces of a labelled coverage, for many labellings at once.

    ``labels``: (cx, cy, k, t, gs) where ``gs[i]`` is the group of trapezoid t
    under labelling i, or null where it belongs to none.  Every trapezoid is
    in at most one group per labelling.  An edge level is boundary under a
    labelling exactly where the trapezoids just below and just above it carry
    different groups, so only those (level, labelling) pairs produce rows:
    work grows with the boundary, not with labellings times area.
    Returns the same columns as :func:`boundary_pieces`.
    """
    tr = d.traps.select("cx", "cy", "k", "t", "x0", "x1", "ylb", "yrb", "bottom_kind")
    lab = tr.join(labels.select("cx", "cy", "k", "t", "gs"), ["cx", "cy", "k", "t"], "left")
    w = Window.partitionBy("cx", "cy", "k").orderBy("t")
    lab = (lab.select("*", F.lag("gs").over(w).alias("below"), F.lag("t").over(w).alias("t_below"))
           .filter(F.col("bottom_kind") != FLOOR))
    below = F.when(F.col("t_below") == F.col("t") - 1, F.col("below"))
    lv = level_edges(d).withColumnRenamed("level", "t")
    j = lab.join(lv, ["cx", "cy", "k", "t"]).select("x0", "x1", "ylb", "yrb", "sid", "ang",
                                                    F.coalesce("gs", F.array()).alias("up"),
                                                    F.coalesce(below, F.array()).alias("down"))
    n = F.greatest(F.size("up"), F.size("down"))

    def piece(i):
        up, down = F.try_element_at("up", i + 1), F.try_element_at("down", i + 1)
        differ = ~up.eqNullSafe(down)
        return F.array(
            F.struct(F.when(differ, up).alias("g"), F.col("ang").alias("ang_out"),
                     F.col("x0").alias("xs"), F.col("ylb").alias("ys"),
                     F.col("x1").alias("xe"), F.col("yrb").alias("ye")),
            F.struct(F.when(differ, down).alias("g"), (F.col("ang") + F.lit(math.pi)).alias("ang_out"),
                     F.col("x1").alias("xs"), F.col("yrb").alias("ys"),
                     F.col("x0").alias("xe"), F.col("ylb").alias("ye")))

    pieces = F.filter(F.flatten(F.transform(F.sequence(F.lit(0), n - 1), piece)), lambda q: q["g"].isNotNull())
    return (j.filter(n > 0).select("sid", F.explode(pieces).alias("q"))
            .select(F.col("q.g").alias("g"), "sid", "q.ang_out", "q.xs", "q.ys", "q.xe", "q.ye"))


def link_pieces(pieces: DataFrame, tol: float = LINK_TOL) -> DataFrame:
    """Successor of every boundary piece, and where the two meet: (g, pid, nxt, x, y, busy).

    ``busy`` marks points where more than one piece of the group begins.
    """
    two_pi = 2 * math.pi
    starts = pieces.select("g", "pid", F.col("xs").alias("x"), F.col("ys").alias("y"),
                           F.lit(1).alias("out"), F.pmod(F.col("ang_out"), F.lit(two_pi)).alias("ang"))
    ends = pieces.select("g", "pid", F.col("xe").alias("x"), F.col("ye").alias("y"),
                         F.lit(0).alias("out"), F.pmod(F.col("ang_out") + F.lit(math.pi), F.lit(two_pi)).alias("ang"))
    ev = starts.unionByName(ends)
    wy = Window.partitionBy("g", "x").orderBy("y", "ang", "pid")
    ev = ev.withColumn("new", F.coalesce((F.col("y") - F.lag("y").over(wy) > tol).cast("int"), F.lit(1)))
    ev = ev.withColumn("pt", F.sum("new").over(wy.rowsBetween(Window.unboundedPreceding, 0)))
    wp = Window.partitionBy("g", "x", "pt").orderBy("ang", "out", "pid")
    wall = wp.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ev = ev.select("g", "pid", "out", "x", "y",
                   F.coalesce(F.lag("pid").over(wp), F.last("pid").over(wall)).alias("prev_pid"),
                   F.coalesce(F.lag("out").over(wp), F.last("out").over(wall)).alias("prev_out"),
                   (F.sum("out").over(wall) > 1).alias("busy"))
    return (ev.filter((F.col("out") == 0) & (F.col("prev_out") == 1))
            .select("g", "pid", F.col("prev_pid").alias("nxt"), "x", "y", "busy"))


def follow_links(pid: np.ndarray, nxt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order pieces by the links among them: (closed, name, ahead) for each piece.

    A ring that lies wholly among them is closed and named after its smallest piece.  Other pieces form
    runs, named after their last piece, whose successor isn't here.  ``ahead`` is how many links lead
    from a piece to the one that names its ring or run.
    """
    order = np.argsort(pid)
    at = order[np.minimum(np.searchsorted(pid, nxt, sorter=order), len(pid) - 1)]
    last = pid[at] != nxt
    step = np.where(last, np.arange(len(pid)), at)
    end, to_end = step, (~last).astype(np.int64)
    smallest, to_smallest = pid, np.zeros(len(pid), np.int64)
    for k in range(len(pid).bit_length()):
        to_end, end = to_end + to_end[end], end[end]
        nearer = smallest[step] < smallest
        to_smallest = np.where(nearer, to_smallest[step] + (1 << k), to_smallest)
        smallest, step = np.where(nearer, smallest[step], smallest), step[step]
    run = last[end]
    return ~run, np.where(run, pid[end], smallest), np.where(run, to_end, to_smallest)


def order_cycles(links: DataFrame) -> DataFrame:
    """(pid, ring, pos): the ring of every piece of ``links`` (pid, nxt, x, y) and its place there."""
    strips = max(1, math.ceil(links.count() / STRIP_PIECES))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            pid, nxt = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pid, nxt, *follow_links(pid, nxt))],
                                             ["pid", "nxt", "closed", "ring", "ahead"])

    strip = links.repartitionByRange(strips, "x", "y") if strips > 1 else links.coalesce(1)
    found = materialize(strip.select("pid", "nxt").mapInArrow(order, "pid long, nxt long, closed boolean, ring long, ahead long"), "runs")
    # The piece that names a ring comes first, then those with the longest way to it.
    first = F.lit(-(1 << 62)).cast("long")
    closed = found.where("closed").select("pid", "ring", F.when(F.col("ahead") == 0, first).otherwise(-F.col("ahead")).alias("pos"))
    if strips == 1:
        return closed
    runs = found.where("not closed")
    ends = runs.where("ahead = 0").select(F.col("ring").alias("run"), F.col("nxt").alias("start"))
    along = _jump(materialize(ends.join(runs.select(F.col("pid").alias("start"), F.col("ring").alias("nxt")), "start")
                              .select(F.col("run").alias("pid"), "nxt"), "run-links"))
    turn = F.when(F.col("d") == 0, F.lit(1 << 30)).otherwise(F.col("d")).cast("long")
    placed = along.select(F.col("pid").alias("run"), F.col("lab").alias("named"), turn.alias("turn"))
    return closed.unionByName(runs.withColumnRenamed("ring", "run").join(placed, "run").select(
        "pid", F.col("named").alias("ring"), (-F.col("turn") * F.lit(1 << 32) - F.col("ahead")).alias("pos")))


def _jump(links: DataFrame) -> DataFrame:
    """(pid, lab, d): the smallest pid of each cycle of ``links`` (pid, nxt), and how far ahead it lies.

    After round r everyone knows the smallest pid among the 2**r that start at itself; on a tie the
    nearer one is kept.  When a round changes nothing, the spans cover all cycles.
    """
    cur = links.select("pid", "nxt", F.col("pid").alias("lab"), F.lit(0).cast("long").alias("d"))
    span = 1
    while True:
        nb = cur.select(F.col("pid").alias("b_pid"), F.col("nxt").alias("b_nxt"), F.col("lab").alias("b_lab"),
                        F.col("d").alias("b_d"))
        nearer = F.col("b_lab") < F.col("lab")
        cur = materialize(cur.join(nb, F.col("nxt") == F.col("b_pid"))
                          .select("pid", F.col("b_nxt").alias("nxt"), F.least("lab", "b_lab").alias("lab"),
                                  F.when(nearer, F.lit(span).cast("long") + F.col("b_d")).otherwise(F.col("d")).alias("d"),
                                  nearer.alias("moved")), "jump")
        if cur.where("moved").isEmpty():
            return cur.select("pid", "lab", "d")
        span *= 2


def split_at_touching_points(pieces: DataFrame, links: DataFrame, order: DataFrame, tol: float = LINK_TOL) -> DataFrame:
    """``order`` with every ring that passes a point more than once cut into rings there.

    Two gaps that touch at a corner come out as one ring, and a gap that touches the outside at a corner
    comes out as part of the shell.  Between two visits such a ring is closed in itself, so the piece
    that arrives at a visit is linked to the one that left at the visit before.
    """
    busy = links.where("busy").select(F.col("nxt").alias("pid"))
    if busy.isEmpty():
        return order
    along = Window.partitionBy("g", "ring", "xs").orderBy("ys")
    v = pieces.join(busy, "pid", "left_semi").join(order, "pid").select("g", "ring", "pos", "pid", "xs", "ys")
    v = v.withColumn("new", F.coalesce((F.col("ys") - F.lag("ys").over(along) > tol).cast("int"), F.lit(1)))
    v = v.withColumn("pt", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    visits = Window.partitionBy("g", "ring", "xs", "pt")
    in_turn = visits.orderBy("pos")
    everything = in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    swaps = materialize(
        v.withColumn("n", F.count("*").over(visits)).filter("n > 1")
        .select("ring", F.col("pid").alias("nxt"), F.coalesce(F.lag("pid").over(in_turn), F.last("pid").over(everything)).alias("turned")),
        "touching-points")
    if swaps.isEmpty():
        return order
    touched = swaps.select("ring").distinct()
    again = (links.join(order.join(touched, "ring", "left_semi").select("pid"), "pid", "left_semi")
             .join(swaps.select("nxt", "turned"), "nxt", "left")
             .select("g", "pid", F.coalesce("turned", "nxt").alias("nxt"), "x", "y"))
    return order.join(touched, "ring", "left_anti").select("pid", "ring", "pos").unionByName(order_cycles(materialize(again, "turned-links")))


def _contains(ring, px, py):
    """Even-odd test of a point against a closed ring."""
    n = F.size(ring)

    def step(acc, i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, i + 2)
        crosses = ((a["y"] > py) != (b["y"] > py)) & (
            px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"])
        return F.when(crosses, ~acc).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(0), n - 2), F.lit(False), step)


def trace_rings(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Boundary pieces with an id ``pid``, and (pid, ring, pos): the ring each lies on and its place there."""
    checkpoint_dir(pieces.sparkSession)
    p = materialize(pieces.withColumn("pid", F.monotonically_increasing_id()), "pieces")
    links = materialize(link_pieces(p), "links")
    return p, split_at_touching_points(p, links, order_cycles(links))


def nest_rings(p: DataFrame, order: DataFrame) -> DataFrame:
    """Polygons from traced rings: (g, shell, holes, poly, nh), where ``shell`` and ``holes`` are ring ids.

    Clockwise rings outside every shell of their group are left out.
    """
    v = p.join(order, "pid").select("g", "ring", "pos", "sid", "xs", "ys")
    w = Window.partitionBy("g", "ring").orderBy("pos")
    wall = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_sid = F.coalesce(F.lag("sid").over(w), F.last("sid").over(wall))
    v = v.withColumn("keep", prev_sid != F.col("sid")).filter("keep")
    # Shoelace terms per vertex, relative to the ring's first vertex for
    # precision; the window reuses the (g, ring, pos) order of the one above.
    x0, y0 = F.first("xs").over(wall), F.first("ys").over(wall)
    v = v.select("g", "ring", "pos", "xs", "ys", (F.col("xs") - x0).alias("dx"), (F.col("ys") - y0).alias("dy"))
    term = F.coalesce(F.col("dx") * F.lead("dy").over(w) - F.lead("dx").over(w) * F.col("dy"), F.lit(0.0))
    v = v.select("g", "ring", "pos", "xs", "ys", term.alias("term"))
    rings = (v.groupBy("g", "ring")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "xs", "ys"))).alias("pts"),
                  (F.sum("term") / 2.0).alias("sa"))
             .select("g", "ring", "sa",
                     F.arrays_zip(F.col("pts").getField("xs"), F.col("pts").getField("ys"))
                     .cast("array<struct<x:double,y:double>>").alias("r")))
    rings = rings.select("g", "ring", "sa", F.concat("r", F.array(F.col("r")[0])).alias("r")).filter(F.abs("sa") > 0)
    rings = materialize(rings, "rings")
    shells = rings.filter(F.col("sa") > 0).select(
        "g", F.col("ring").alias("shell"), F.col("r").alias("shell_r"), F.col("sa").alias("shell_a"),
        F.array_min(F.col("r").getField("x")).alias("sx0"),
        F.array_max(F.col("r").getField("x")).alias("sx1"),
        F.array_min(F.col("r").getField("y")).alias("sy0"),
        F.array_max(F.col("r").getField("y")).alias("sy1"))
    # A hole's probe point: middle of its first edge (holes touch shells only at points).
    holes = rings.filter(F.col("sa") < 0).select(
        "g", F.col("ring").alias("hole"), F.col("r").alias("hole_r"),
        ((F.col("r")[0]["x"] + F.col("r")[1]["x"]) / 2).alias("px"),
        ((F.col("r")[0]["y"] + F.col("r")[1]["y"]) / 2).alias("py"))
    # Shells stand in the few cells, as large as themselves, that they touch; holes look in one cell of each size.
    level = F.ceil(F.log2(F.greatest(F.col("sx1") - F.col("sx0"), F.col("sy1") - F.col("sy0"), F.lit(1.0)))).cast("int")
    cell = F.pow(F.lit(2.0), F.col("level"))
    placed = (shells.select("*", level.alias("level"))
              .select("*", F.explode(F.sequence(F.floor(F.col("sx0") / cell), F.floor(F.col("sx1") / cell))).alias("gx"))
              .select("*", F.explode(F.sequence(F.floor(F.col("sy0") / cell), F.floor(F.col("sy1") / cell))).alias("gy")))
    sizes = F.sequence(F.lit(0), F.lit(LARGEST_CELL))
    cand = (holes.select("*", F.explode(sizes).alias("level"))
            .select("*", F.floor(F.col("px") / cell).alias("gx"), F.floor(F.col("py") / cell).alias("gy"))
            .join(placed, ["g", "level", "gx", "gy"])
            .filter((F.col("px") >= F.col("sx0")) & (F.col("px") <= F.col("sx1"))
                    & (F.col("py") >= F.col("sy0")) & (F.col("py") <= F.col("sy1")))
            .filter(_contains(F.col("shell_r"), F.col("px"), F.col("py"))))
    wh = Window.partitionBy("g", "hole").orderBy("shell_a", "shell")
    owner = (cand.withColumn("rk", F.row_number().over(wh)).filter("rk = 1")
             .select("g", "shell", F.struct("hole", "hole_r").alias("inner")))
    return (shells.join(owner.groupBy("g", "shell").agg(F.collect_list("inner").alias("inner")), ["g", "shell"], "left")
            .withColumn("inner", F.coalesce("inner", F.array()))
            .select("g", "shell", F.col("inner.hole").alias("holes"),
                    F.concat(F.array("shell_r"), F.col("inner.hole_r")).alias("poly"), F.size("inner").alias("nh")))


def assemble(pieces: DataFrame) -> DataFrame:
    """Rings to polygons per group.

    ``pieces``: (g, sid, ang_out, xs, ys, xe, ye) from :func:`boundary_pieces`.
    Returns (g, n_polygons, n_holes, geom) with geom in the pieces' plane,
    shells counter-clockwise and holes clockwise, rings closed.
    """
    return (nest_rings(*trace_rings(pieces)).groupBy("g")
            .agg(F.count(F.lit(1)).cast("int").alias("n_polygons"), F.sum("nh").cast("int").alias("n_holes"),
                 F.collect_list("poly").alias("geom")))
