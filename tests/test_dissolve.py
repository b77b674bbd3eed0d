import random

import pytest
from pyspark.sql import functions as F

from geoslab.functions.geometry import planar_area, shear_geom
from geoslab.operators.overlay import SHEAR
from geoslab.operators import rings as rings_module
from geoslab.operators.rings import assemble, boundary_pieces
from geoslab.operators.slabs import decompose
from helpers import layer, rect


def _dissolve_one(spark, polys, tile=1.3):
    feats = layer(spark, {i: [p] for i, p in enumerate(polys)})
    feats = feats.select("layer", "fid", shear_geom(F.col("geom"), SHEAR).alias("geom"))
    d = decompose(feats, tile)
    members = d.cover.select("cx", "cy", "k", "t").distinct().withColumn("g", F.lit(1))
    out = assemble(boundary_pieces(members, d)).select("n_polygons", "n_holes",
                                                       planar_area(F.col("geom")).alias("a")).collect()
    assert len(out) == 1
    return out[0]


def test_block_without_centre_is_one_polygon_with_one_hole(spark):
    cells = [[rect(i, j, i + 1, j + 1)] for i in range(3) for j in range(3) if (i, j) != (1, 1)]
    r = _dissolve_one(spark, cells)
    assert (r.n_polygons, r.n_holes) == (1, 1)
    assert abs(r.a - 8.0) < 1e-6


def test_separate_cells_are_two_parts_and_corner_touch_stays_separate(spark):
    r = _dissolve_one(spark, [[rect(0, 0, 1, 1)], [rect(5, 5, 6, 6)]])
    assert (r.n_polygons, r.n_holes) == (2, 0)
    r = _dissolve_one(spark, [[rect(0, 0, 1, 1)], [rect(1, 1, 2, 2)]])
    assert (r.n_polygons, r.n_holes) == (2, 0)


def test_overlapping_squares_union_once(spark):
    r = _dissolve_one(spark, [[rect(0, 0, 2, 2)], [rect(1, 1, 3, 3)]])
    assert (r.n_polygons, r.n_holes) == (1, 0)
    assert abs(r.a - 7.0) < 1e-6


def test_labelled_dissolve_matches_one_dissolve_per_labelling(spark):
    from geoslab.operators.rings import labelled_boundary_pieces

    # A 3x3 block of cells; labelling 0 splits it into columns, labelling 1
    # leaves the centre unlabelled (a hole) and puts the rest in one group.
    cells = {i * 3 + j: [[rect(i, j, i + 1, j + 1)]] for i in range(3) for j in range(3)}
    feats = layer(spark, cells).select("layer", "fid", shear_geom(F.col("geom"), SHEAR).alias("geom"))
    d = decompose(feats, 1.3)
    col = (F.col("fid") / 3).cast("int")
    gs = F.array(F.struct(F.lit(0).alias("v"), col.alias("key")),
                 F.when(F.col("fid") != 4, F.struct(F.lit(1).alias("v"), F.lit(9).alias("key"))))
    labels = d.cover.select("cx", "cy", "k", "t", gs.alias("gs"))

    def shape_stats(pieces):
        return sorted((r.g.v, r.g.key, r.n_polygons, r.n_holes, round(r.a, 6)) for r in
                      assemble(pieces).select("g", "n_polygons", "n_holes",
                                              planar_area(F.col("geom")).alias("a")).collect())

    many = shape_stats(labelled_boundary_pieces(labels, d))
    one_by_one = []
    for i in range(2):
        members = (labels.select("cx", "cy", "k", "t", F.col("gs")[i].alias("g"))
                   .filter(F.col("g").isNotNull()).distinct())
        one_by_one += shape_stats(boundary_pieces(members, d))
    assert many == sorted(one_by_one)
    assert (1, 9, 1, 1, 8.0) in many
    assert [r for r in many if r[0] == 0] == [(0, 0, 1, 0, 3.0), (0, 1, 1, 0, 3.0), (0, 2, 1, 0, 3.0)]


def test_gaps_that_touch_at_a_corner_are_holes_of_their_own(spark):
    cells = [[rect(i, j, i + 1, j + 1)] for i in range(4) for j in range(4) if (i, j) not in ((1, 1), (2, 2))]
    r = _dissolve_one(spark, cells)
    assert (r.n_polygons, r.n_holes) == (1, 2)
    assert abs(r.a - 14.0) < 1e-6


def test_a_gap_that_touches_the_outside_at_a_corner_is_a_hole(spark):
    cells = [[rect(i, j, i + 1, j + 1)] for i in range(3) for j in range(3) if (i, j) not in ((0, 0), (1, 1))]
    r = _dissolve_one(spark, cells)
    assert (r.n_polygons, r.n_holes) == (1, 1)
    assert abs(r.a - 7.0) < 1e-6


@pytest.mark.parametrize("strip_pieces", [1, 7, 50, 1000])
def test_rings_are_in_order_however_the_map_is_cut(spark, monkeypatch, strip_pieces):
    draw = random.Random(strip_pieces)
    ids, rings, links = draw.sample(range(10_000), 300), [], []
    for size in (1, 2, 3, 60, 100, 134):
        rings.append([ids.pop() for _ in range(size)])
        links += [(pid, rings[-1][(k + 1) % size], draw.random(), draw.random()) for k, pid in enumerate(rings[-1])]
    monkeypatch.setattr(rings_module, "STRIP_PIECES", strip_pieces)
    found = {}
    for r in rings_module.order_cycles(spark.createDataFrame(links, "pid long, nxt long, x double, y double")).collect():
        found.setdefault(r.ring, []).append((r.pos, r.pid))
    assert len(found) == len(rings)
    turned = {tuple(ring[k:] + ring[:k]) for ring in rings for k in range(len(ring))}
    assert {tuple(pid for _, pid in sorted(members)) for members in found.values()} <= turned


def test_shapes_run_on_over_tiles_of_different_size(spark):
    # Small squares crowd one corner of a large one with a hole; its outline and theirs cross small and large tiles.
    cells = [[rect(i, j, i + 0.7, j + 0.7)] for i in range(12) for j in range(12)]
    frame = [[rect(-20, -20, 60, 60), rect(-10, -10, 50, 50)]]
    feats = layer(spark, {i: [p] for i, p in enumerate(frame + cells)})
    feats = feats.select("layer", "fid", shear_geom(F.col("geom"), SHEAR).alias("geom"))
    d = decompose(feats, 41.0, most_edges=30)
    assert d.traps.select("side").distinct().count() > 2
    shapes = assemble(boundary_pieces(d.cover.select("cx", "cy", "k", "t", (F.col("fid") > 0).cast("int").alias("g")), d))
    found = {r.g: (r.n_polygons, r.n_holes, r.a) for r in shapes.select("g", "n_polygons", "n_holes", planar_area(F.col("geom")).alias("a")).collect()}
    assert found == {0: (1, 1, pytest.approx(2800, abs=1e-6)), 1: (144, 0, pytest.approx(144 * 0.49, abs=1e-6))}
