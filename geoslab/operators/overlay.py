"""Overlay of two polygon layers (a spatial full outer join) on top of the
trapezoid decomposition.

Both layers are projected to the equal-area plane first, so every area the
overlay reports follows the same rule as a feature's own area, and the laws
(pair areas plus remainder equal the feature) hold up to rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslab.functions.geometry import SQ_M_PER_HA, project_geom, shear_geom
from geoslab.operators.slabs import DEALT_EDGES, FINE_EDGES, MOST_DEALT_EDGES, Decomposition, decompose, suggest_tile_size

# Slight shear applied before cutting so that no edge is vertical.  Shear
# preserves area; outputs are sheared back.
SHEAR = 1.0e-3
MIN_PIECE_HA = 1e-6


def planar_layer(df: DataFrame, layer: int, id_col: str, geom_col: str = "geom") -> DataFrame:
    """(layer, fid, geom) in sheared equal-area metres, null shapes removed."""
    return (df.filter(F.col(geom_col).isNotNull() & (F.size(geom_col) > 0))
            .select(F.lit(layer).alias("layer"), F.col(id_col).cast("long").alias("fid"),
                    shear_geom(project_geom(F.col(geom_col)), SHEAR).alias("geom")))


def decompose_layers(layers: list[DataFrame], tile_size: float | None = None,
                     shared_only: bool = False, areas_only: bool = False) -> Decomposition:
    """Decompose the union of several planar layers (see :func:`planar_layer`).

    ``areas_only`` deals the edges out to larger tiles, which shuffles less.  It is not for callers that
    build outlines, as the vertex at which a ring begins depends on the tiles.
    """
    feats = layers[0]
    for other in layers[1:]:
        feats = feats.unionByName(other)
    if areas_only:
        tile_size = tile_size or suggest_tile_size(feats, DEALT_EDGES, MOST_DEALT_EDGES)
        return decompose(feats, tile_size, shared_only=shared_only, most_edges=FINE_EDGES)
    return decompose(feats, tile_size or suggest_tile_size(feats), shared_only=shared_only)


def ground_members(d: Decomposition) -> DataFrame:
    """Ground by the features over it: (area, a_ids, b_ids).

    ``a_ids`` / ``b_ids`` hold the covering features of layer 0 / 1; their
    length is the overlap depth at that spot, not the layer size.
    """
    def ids(layer: int) -> Column:
        return F.transform(F.filter("members", lambda m: m["layer"] == layer), lambda m: m["fid"])

    return (d.ground.groupBy("members").agg(F.sum("area").alias("area"))
            .select("area", ids(0).alias("a_ids"), ids(1).alias("b_ids")))


def under_both(a_ids: str, b_ids: str) -> Column:
    """Whether ground lies under features of both layers."""
    return (F.size(a_ids) > 0) & (F.size(b_ids) > 0)


def pair_pieces(members: DataFrame) -> DataFrame:
    """Expand ground to (a_id, b_id) pieces; -1 marks an absent side."""
    none = F.array(F.lit(-1).cast("long"))
    a = F.when(F.size("a_ids") > 0, F.col("a_ids")).otherwise(none)
    b = F.when(F.size("b_ids") > 0, F.col("b_ids")).otherwise(none)
    return (members.select("area", F.explode(a).alias("a_id"), "b_ids")
            .select("area", "a_id", F.explode(b).alias("b_id"))
            .filter((F.col("a_id") >= 0) | (F.col("b_id") >= 0)))


def overlay_areas(d: Decomposition, pairs: bool | None = None) -> DataFrame:
    """(a_id, b_id, area_ha) of every overlay piece of two layers.

    ``pairs`` keeps only ground under both layers (True) or under one of them (False), before pairs are listed.
    """
    ground = ground_members(d)
    if pairs is not None:
        ground = ground.where(under_both("a_ids", "b_ids") == F.lit(pairs))
    return (pair_pieces(ground).groupBy("a_id", "b_id")
            .agg((F.sum("area") / F.lit(SQ_M_PER_HA)).alias("area_ha")))
