"""Shapes of trapezoid groups in degrees: dissolve and overlay pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.functions.geometry import SQ_M_PER_HA, map_vertices, unproject_x, unproject_y
from geoslab.operators.overlay import SHEAR
from geoslab.operators.rings import assemble, boundary_pieces, labelled_boundary_pieces
from geoslab.operators.slabs import Decomposition


def to_degrees(geom):
    """Sheared equal-area metres back to lon/lat degrees."""
    unsheared = map_vertices(geom, lambda x, y: x - F.lit(SHEAR) * y, lambda x, y: y)
    return map_vertices(unsheared, lambda x, y: unproject_x(x), lambda x, y: unproject_y(y))


def group_areas(members: DataFrame, d: Decomposition) -> DataFrame:
    """(g, area_ha) summed over each group's trapezoids."""
    traps = d.traps.select("cx", "cy", "k", "t", "area")
    return (members.join(traps, ["cx", "cy", "k", "t"]).groupBy("g")
            .agg((F.sum("area") / F.lit(SQ_M_PER_HA)).alias("area_ha")))


def group_shapes(members: DataFrame, d: Decomposition) -> DataFrame:
    """(g, n_polygons, n_holes, geom in degrees) of every group."""
    shapes = assemble(boundary_pieces(members, d))
    return shapes.select("g", "n_polygons", "n_holes", to_degrees(F.col("geom")).alias("geom"))


def dissolve(members: DataFrame, d: Decomposition) -> DataFrame:
    """Union of each group's trapezoids: (g, area_ha, n_polygons, n_holes, geom)."""
    members = members.select("cx", "cy", "k", "t", "g").distinct()
    return (group_areas(members, d).join(group_shapes(members, d), "g", "left")
            .select("g", "area_ha", F.coalesce("n_polygons", F.lit(0)).alias("n_polygons"),
                    F.coalesce("n_holes", F.lit(0)).alias("n_holes"),
                    F.coalesce("geom", F.array().cast("array<array<array<struct<x:double,y:double>>>>"))
                    .alias("geom")))


def group_sums(ground: DataFrame) -> DataFrame:
    """(g, area_ha) of every group of labelled ground (gs, area).

    Areas are summed per distinct label array first (a partial aggregate on
    every task), so the explode to one row per group touches only as many
    rows as there are distinct arrays, not pieces of ground times labellings.
    """
    return (ground.groupBy("gs").agg(F.sum("area").alias("area"))
            .select(F.explode("gs").alias("g"), "area").filter(F.col("g").isNotNull())
            .groupBy("g").agg((F.sum("area") / F.lit(SQ_M_PER_HA)).alias("area_ha")))


def labelled_areas(labels: DataFrame, d: Decomposition) -> DataFrame:
    """(g, area_ha) of every group of a labelled coverage.

    ``labels``: (cx, cy, k, t, gs), see :func:`labelled_boundary_pieces`.
    """
    return group_sums(labels.join(d.traps.select("cx", "cy", "k", "t", "area"), ["cx", "cy", "k", "t"]))


def dissolve_labelled(labels: DataFrame, d: Decomposition) -> DataFrame:
    """Dissolve under many labellings of one decomposition at once.

    Returns (g, area_ha, n_polygons, n_holes, geom) for every group of every
    labelling; see :func:`labelled_boundary_pieces` for ``labels``.
    """
    shapes = assemble(labelled_boundary_pieces(labels, d))
    shapes = shapes.select("g", "n_polygons", "n_holes", to_degrees(F.col("geom")).alias("geom"))
    return (labelled_areas(labels, d).join(shapes, "g", "left")
            .select("g", "area_ha", F.coalesce("n_polygons", F.lit(0)).alias("n_polygons"),
                    F.coalesce("n_holes", F.lit(0)).alias("n_holes"),
                    F.coalesce("geom", F.array().cast("array<array<array<struct<x:double,y:double>>>>"))
                    .alias("geom")))
