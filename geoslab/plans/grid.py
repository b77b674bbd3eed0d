"""Layers on a regular grid, as hectares per cell, for joining with raster data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslab.functions.attributes import estate_flag
from geoslab.functions.geometry import SQ_M_PER_HA, map_vertices, project_geom
from geoslab.operators.overlay import MIN_PIECE_HA
from geoslab.operators.slabs import TILE_UNITS, decompose, suggest_tile_size

CELL_M = 10_000.0
#: Metres around the equator, rounded up: layers are laid out side by side this far apart.
WORLD_M = 41_000_000.0


def covered_hectares(features: DataFrame, cell: float = CELL_M) -> DataFrame:
    """(cell_x, cell_y, layer, ha): ground in each grid cell under any feature of a layer, counted once.

    ``features``: (layer, fid, geom) in metres, where ``layer`` counts from 0.  Tiles of the decomposition
    are whole parts of grid cells, as many as the map is dense.  Layers are moved apart before, so that
    none is cut along the borders of another.
    """
    parts = max(1, math.ceil(cell / suggest_tile_size(features)))
    tile, apart = cell / parts, math.ceil(WORLD_M / cell)
    moved = features.select("layer", "fid", map_vertices(F.col("geom"), lambda x, y: x + F.col("layer") * F.lit(apart * cell), lambda x, y: y).alias("geom"))
    d = decompose(moved, tile)
    ground = d.ground.select("cx", "cy", F.explode(F.array_distinct(F.col("members.layer"))).alias("layer"), "area")
    return (ground.groupBy((F.floor(F.col("cx") / (parts * TILE_UNITS)) - F.col("layer") * apart).cast("int").alias("cell_x"),
                           F.floor(F.col("cy") / (parts * TILE_UNITS)).cast("int").alias("cell_y"), "layer")
            .agg(F.least(F.sum("area"), F.lit(cell * cell)).alias("m2"))
            .select("cell_x", "cell_y", "layer", (F.col("m2") / SQ_M_PER_HA).alias("ha")))


def estate_grid(zones: DataFrame, releases: DataFrame, cell: float = CELL_M) -> DataFrame:
    """(cell_x, cell_y, estate_ha, other_ha, released_ha) of every grid cell with ground under a shape.

    Cell (i, j) covers x from i to i + 1 and y from j to j + 1 cell widths in the equal-area plane.
    Ground counts once in each column, however many shapes lie on it.
    """
    estate, other, released = range(3)

    def layer(rows: DataFrame, number: Column, id_col: str) -> DataFrame:
        return rows.where("geom is not null").select(number.alias("layer"), F.col(id_col).alias("fid"), project_geom(F.col("geom")).alias("geom"))

    flag = estate_flag(F.col("func_code"))
    shapes = layer(zones, F.when(flag == 1, estate).otherwise(other), "zone_id").unionByName(layer(releases, F.lit(released), "release_id"))

    def column(number: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("layer") == number, F.col("ha"))), F.lit(0.0))

    return (covered_hectares(shapes, cell).groupBy("cell_x", "cell_y")
            .agg(column(estate).alias("estate_ha"), column(other).alias("other_ha"), column(released).alias("released_ha"))
            .where(F.greatest("estate_ha", "other_ha", "released_ha") >= MIN_PIECE_HA))
