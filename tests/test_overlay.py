"""Overlay engine on planar layers, checked against hand-computed areas and
against JTS (bundled with Spark, used here only as an independent check)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from geoslab.functions.geometry import shear_geom
from geoslab.operators.overlay import SHEAR, decompose_layers, overlay_areas
from geoslab.operators.slabs import decompose
from helpers import layer, rect


def _planar(spark, zones, releases):
    a = layer(spark, zones, 0)
    b = layer(spark, releases, 1)
    f = a.unionByName(b)
    return f.select("layer", "fid", shear_geom(F.col("geom"), SHEAR).alias("geom"))


def _areas(spark, zones, releases, tile):
    d = decompose(_planar(spark, zones, releases), tile)
    return {(r.a_id, r.b_id): r.area_ha * 1e4 for r in overlay_areas(d).collect()}


GOLDEN_ZONES = {0: [[rect(0, 0, 1000, 1000)]], 1: [[rect(1000, 0, 2000, 1000)]], 2: [[rect(2000, 0, 3000, 1000)]]}
GOLDEN_RELEASES = {0: [[rect(600, 0, 1600, 500)]], 1: [[rect(2500, 0, 3500, 400)]],
                   2: [[rect(1000, 600, 1500, 1000)]], 3: [[rect(1600, 600, 2000, 1000)]],
                   4: [[rect(1400, 0, 1800, 200, clockwise=True)]]}
GOLDEN_HA = {(0, 0): 20, (1, 0): 30, (1, 2): 20, (1, 3): 16, (1, 4): 8, (2, 1): 20,
             (0, -1): 80, (1, -1): 30, (2, -1): 80, (-1, 1): 20}


@pytest.mark.parametrize("tile", [700.0, 1300.0, 5000.0])
def test_golden_overlay_any_tile_size(spark, tile):
    got = _areas(spark, GOLDEN_ZONES, GOLDEN_RELEASES, tile)
    assert set(got) == set(GOLDEN_HA)
    for k, ha in GOLDEN_HA.items():
        assert got[k] == pytest.approx(ha * 1e4, abs=1e-3)


def test_touching_shapes_make_no_pair_and_identical_shapes_one(spark):
    zones = {0: [[rect(0, 0, 10, 10)]], 1: [[rect(20, 0, 30, 10)]]}
    releases = {5: [[rect(10, 0, 20, 10)]], 6: [[rect(30, 10, 40, 20)]], 7: [[rect(20, 0, 30, 10)]]}
    got = _areas(spark, zones, releases, 7.0)
    assert (0, 5) not in got and (1, 5) not in got and (1, 6) not in got
    assert got[(1, 7)] == pytest.approx(100.0, abs=1e-6)
    assert (1, -1) not in got and (-1, 7) not in got


def test_empty_other_layer_gives_whole_features(spark):
    d = decompose(layer(spark, {0: [[rect(0, 0, 10, 10)]], 1: [[rect(5, 5, 8, 9)]]}, 0), 4.0)
    got = {(r.a_id, r.b_id): r.area_ha * 1e4 for r in overlay_areas(d).collect()}
    assert got == {(0, -1): pytest.approx(100.0), (1, -1): pytest.approx(12.0)}


def _star(rng, cx, cy, r, n):
    pts = []
    for i in range(n):
        a = 2 * math.pi * i / n
        rr = r * (0.4 + 0.6 * rng.random())
        pts.append({"x": cx + rr * math.cos(a), "y": cy + rr * math.sin(a)})
    return pts + [pts[0]]


def _jts(spark, polys):
    jvm = spark._jvm
    gw = spark.sparkContext._gateway
    geom = jvm.org.locationtech.jts.geom
    gf = geom.GeometryFactory()
    out = []
    for poly in polys:
        rings = []
        for r in poly:
            arr = gw.new_array(geom.Coordinate, len(r))
            for i, p in enumerate(r):
                arr[i] = geom.Coordinate(p["x"], p["y"])
            rings.append(gf.createLinearRing(arr))
        holes = gw.new_array(geom.LinearRing, len(rings) - 1)
        for i, h in enumerate(rings[1:]):
            holes[i] = h
        out.append(gf.createPolygon(rings[0], holes))
    g = out[0]
    for p in out[1:]:
        g = g.union(p)
    return g


def test_random_star_polygons_match_jts(spark):
    rng = random.Random(7)
    zones, releases = {}, {}
    for fid in range(8):
        shell = _star(rng, rng.uniform(0, 100), rng.uniform(0, 100), rng.uniform(8, 30), rng.randint(3, 11))
        poly = [shell]
        if fid % 3 == 0:
            xs = [p["x"] for p in shell[:-1]]
            ys = [p["y"] for p in shell[:-1]]
            poly.append(_star(rng, sum(xs) / len(xs), sum(ys) / len(ys), 1.5, 5)[::-1])
        zones[fid] = [poly]
        releases[fid] = [[_star(rng, rng.uniform(0, 100), rng.uniform(0, 100), rng.uniform(8, 30),
                                rng.randint(3, 11))]]
    got = _areas(spark, zones, releases, 23.0)
    jz = {k: _jts(spark, v) for k, v in zones.items()}
    jr = {k: _jts(spark, v) for k, v in releases.items()}
    for a, ga in jz.items():
        for b, gb in jr.items():
            expected = ga.intersection(gb).getArea()
            assert got.get((a, b), 0.0) == pytest.approx(expected, abs=1e-6)


def test_dense_tiles_are_divided_and_areas_stay(spark):
    # A town of small plots in the corner of a wide map, and forty releases with the same outline.
    rng = random.Random(5)
    zones = {0: [[rect(0, 0, 6400, 6400), rect(300, 300, 700, 700)]]}
    zones |= {1 + 20 * i + j: [[_star(rng, 310 + 19 * i, 310 + 19 * j, 9, 6)]] for i in range(20) for j in range(20)}
    releases = {k: [[rect(200, 350, 620, 5000)]] for k in range(40)}
    features = _planar(spark, zones, releases)
    whole, divided = (decompose(features, 3200.0, most_edges=n) for n in (10**9, 150))

    def fullest(d):
        tiles = d.segments.where("kind = 1").groupBy("cx", "cy").agg(F.countDistinct("layer", "fid", "eid").alias("n"))
        return tiles.agg(F.max("n")).first()[0]

    assert fullest(whole) > 2400 and fullest(divided) <= 150
    a, b = ({(r.a_id, r.b_id): r.area_ha * 1e4 for r in overlay_areas(d).collect()} for d in (whole, divided))
    big = {k for k, v in a.items() if v > 1e-3}
    assert big == {k for k, v in b.items() if v > 1e-3} and len(big) > 4000
    assert {k: b[k] for k in big} == pytest.approx({k: a[k] for k in big}, abs=1e-3)


def test_copies_on_one_another_do_not_multiply_the_edges_dealt_out(spark):
    def outline(x, y):
        corners = [(x + 90 * math.cos(k / 6 * math.pi), y + 90 * math.sin(k / 6 * math.pi) + 0.1 * k) for k in range(12)]
        return [[[{"x": a, "y": b} for a, b in [*corners, corners[0]]]]]

    shapes = [outline(200.0 * i, 200.0 * j) for i in range(5) for j in range(5)]
    schema = "layer int, fid long, geom array<array<array<struct<x:double,y:double>>>>"
    once, often = (spark.createDataFrame([(0, 25 * copy + k, shape) for copy in range(n) for k, shape in enumerate(shapes)], schema) for n in (1, 60))
    assert decompose_layers([often], areas_only=True).edges.count() <= 4 * 60 * 12 * len(shapes)
    single, stacked = (decompose_layers([x], areas_only=True).ground.agg(F.sum("area")).first()[0] for x in (once, often))
    assert abs(single - stacked) < 1e-6 * single


def test_shapes_in_many_files_go_straight_to_their_tiles(spark, tmp_path, capsys):
    path = str(tmp_path / "features")
    features = {k: [[rect(k, 0, k + 1, 1)]] for k in range(40)}
    layer(spark, features).repartition(20).write.parquet(path)
    d = decompose(spark.read.parquet(path), 4.0)
    d.edges.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert d.ground.count() >= 40
