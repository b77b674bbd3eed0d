"""Which polygons hold which points, without cutting the polygons up.

The plane is divided into square cells.  A first pass finds, for every polygon, the cells whose lower
left corner it covers.  Whether it covers a point as well then depends on the edges of the point's own
cell alone: on the way from the corner along the cell's floor and up to the point, every edge that is
crossed leads in or out.  A cell with many edges is divided again, its own corner giving the state of the
new ones, so that dense towns cost no more than open land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoslab.operators.slabs import suggest_tile_size
from geoslab.session import materialize

#: A cell with more edges is divided into SPLIT x SPLIT cells, at most MOST_SPLITS times in a row.
MOST_EDGES, SPLIT, MOST_SPLITS = 2000, 8, 6
#: Points this close to an edge, in units of the plane, lie on it.
ON_EDGE = 1e-12

CELL = ["cx", "cy"]
POLYGON = ["layer", "fid", "part"]
EDGE = [*POLYGON, "ring_no", "edge_no"]


def _edges(features: DataFrame) -> DataFrame:
    """Edges of all rings from left to right; a feature's polygons are told apart by ``part``."""
    rings = (features.select("layer", "fid", F.posexplode("geom").alias("part", "polygon"))
             .select(*POLYGON, F.posexplode("polygon").alias("ring_no", "ring")))
    following = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    ends = F.zip_with("ring", following, lambda a, b: F.struct(F.least(a, b).alias("l"), F.greatest(a, b).alias("h")))
    return (rings.where("size(ring) > 0").select(*POLYGON, "ring_no", F.posexplode(ends).alias("edge_no", "e")).where("e.l != e.h")
            .select(*EDGE, F.col("e.l.x").alias("xa"), F.col("e.l.y").alias("ya"), F.col("e.h.x").alias("xb"), F.col("e.h.y").alias("yb")))


def _height(x: Column) -> Column:
    """Height of an edge at x."""
    return F.when(x <= F.col("xa"), F.col("ya")).when(x >= F.col("xb"), F.col("yb")).otherwise(
        F.col("ya") + (x - F.col("xa")) * (F.col("yb") - F.col("ya")) / (F.col("xb") - F.col("xa")))


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("long")


def _edges_in_cells(edges: DataFrame, size: float) -> DataFrame:
    """Every edge once for each cell that it reaches."""
    near = F.lit(size * 1e-9)
    column = edges.select("*", F.explode(F.sequence(_cell(F.col("xa") - near, size), _cell(F.col("xb") + near, size))).alias("cx"))
    left, right = _height(F.col("cx") * F.lit(size) - near), _height((F.col("cx") + 1) * F.lit(size) + near)
    low = F.when(F.col("xa") == F.col("xb"), F.least("ya", "yb")).otherwise(F.least(left, right))
    high = F.when(F.col("xa") == F.col("xb"), F.greatest("ya", "yb")).otherwise(F.greatest(left, right))
    return column.select("*", F.explode(F.sequence(_cell(low - near, size), _cell(high + near, size))).alias("cy"))


def _covered_corners(edges: DataFrame, size: float) -> DataFrame:
    """(cx, cy, polygon): cells whose lower left corner lies in the polygon."""
    first, last = F.ceil(F.col("xa") / F.lit(size)), F.ceil(F.col("xb") / F.lit(size)) - 1
    above = (edges.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("cx"))
             .select(*POLYGON, "cx", (_cell(_height(F.col("cx") * F.lit(size)), size) + 1).alias("cy"))
             .groupBy(*POLYGON, "cx", "cy").count().where("count % 2 = 1"))
    up = Window.partitionBy(*POLYGON, "cx").orderBy("cy")
    return (above.select(*POLYGON, "cx", "cy", F.lead("cy").over(up).alias("stop"), F.row_number().over(up).alias("n"))
            .where("n % 2 = 1 and stop is not null")
            .select(*POLYGON, "cx", F.explode(F.sequence("cy", F.col("stop") - 1)).alias("cy")))


def _covering(points: DataFrame, corners: DataFrame, edges: DataFrame, size: float) -> DataFrame:
    """(point, polygon, inside, on_edge) for ``points`` (point, cx, cy, x, y), from the state of their cells' corners."""
    x, y = F.col("x"), F.col("y")
    left, floor = F.col("cx") * F.lit(size), F.col("cy") * F.lit(size)
    slope_x = F.col("xa") + (floor - F.col("ya")) * (F.col("xb") - F.col("xa")) / F.nullif(F.col("yb") - F.col("ya"), F.lit(0.0))
    along_floor = ((F.col("ya") < floor) != (F.col("yb") < floor)) & (slope_x > left) & (slope_x <= x)
    upwards = (F.col("xa") <= x) & (x < F.col("xb")) & (_height(x) >= floor) & (_height(x) < y)
    dx, dy = F.col("xb") - F.col("xa"), F.col("yb") - F.col("ya")
    beside = F.abs(dx * (y - F.col("ya")) - dy * (x - F.col("xa"))) <= F.lit(ON_EDGE) * F.sqrt(dx * dx + dy * dy)
    near = F.lit(ON_EDGE)
    on_edge = (beside & (x >= F.col("xa") - near) & (x <= F.col("xb") + near)
               & (y >= F.least("ya", "yb") - near) & (y <= F.greatest("ya", "yb") + near))
    crossed = F.coalesce(along_floor, F.lit(False)).cast("int") + upwards.cast("int")
    met = (points.join(edges, CELL).select("point", *POLYGON, crossed.alias("n"), on_edge.alias("on_edge")).where("n > 0 or on_edge"))
    started = points.join(corners, CELL).select("point", *POLYGON, F.lit(1).alias("n"), F.lit(False).alias("on_edge"))
    return (met.unionByName(started).groupBy("point", *POLYGON)
            .agg((F.sum("n") % 2 == 1).alias("inside"), F.max("on_edge").alias("on_edge")))


def locate_points(points: DataFrame, features: DataFrame, cell_size: float | None = None) -> DataFrame:
    """(point, layer, fid) for every feature of ``features`` (layer, fid, geom) that holds a point of ``points`` (point, x, y).

    A feature holds what lies in one of its shells and outside that shell's holes, borders included.
    Edges are straight in the plane of the coordinates.  ``point`` is unique; features without a shape
    hold nothing.
    """
    size = cell_size or suggest_tile_size(features)
    all_edges = _edges(features)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("point", "x", "y", _cell(F.col("x"), size).alias("cx"), _cell(F.col("y"), size).alias("cy"))

    waiting = materialize(placed(points), "points")
    edges = materialize(_edges_in_cells(all_edges, size).join(waiting.select(CELL).distinct(), CELL, "left_semi"), "cell-edges")
    corners = _covered_corners(all_edges, size).join(waiting.select(CELL).distinct(), CELL, "left_semi")
    found = []
    for level in range(MOST_SPLITS + 1):
        crowded = edges.groupBy(CELL).count().where(F.col("count") > MOST_EDGES).select(CELL)
        crowded = materialize(crowded, "crowded-cells") if level < MOST_SPLITS else crowded.limit(0)
        done = level == MOST_SPLITS or crowded.isEmpty()
        found.append(_covering(waiting if done else waiting.join(crowded, CELL, "left_anti"), corners, edges, size))
        if done:
            break
        # The corners of the smaller cells are points of the crowded ones.
        inner = waiting.join(crowded, CELL, "left_semi").select("point", "x", "y")
        new = size / SPLIT
        small = inner.select(_cell(F.col("x"), new).alias("sx"), _cell(F.col("y"), new).alias("sy")).distinct()
        starts = small.select(F.struct("sx", "sy").alias("point"), (F.col("sx") * F.lit(new)).alias("x"), (F.col("sy") * F.lit(new)).alias("y"),
                              F.floor(F.col("sx") / SPLIT).alias("cx"), F.floor(F.col("sy") / SPLIT).alias("cy"))
        corners = materialize(_covering(starts, corners, edges, size).where("inside")
                              .select(*POLYGON, F.col("point.sx").alias("cx"), F.col("point.sy").alias("cy")), "small-corners")
        touched = edges.join(crowded, CELL, "left_semi").select(*EDGE, "xa", "ya", "xb", "yb").distinct()
        size = new
        waiting = materialize(placed(inner), "points")
        edges = materialize(_edges_in_cells(touched, size).join(waiting.select(CELL).distinct(), CELL, "left_semi"), "cell-edges")
    held = found[0]
    for more in found[1:]:
        held = held.unionByName(more)
    return held.where("inside or on_edge").select("point", "layer", "fid").distinct()
