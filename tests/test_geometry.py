import math

import pytest
from pyspark.sql import functions as F

from geoslab.functions import geometry as G
from helpers import GEOM, rect, ring


def test_projection_examples(spark):
    df = spark.createDataFrame([(116.0, 1.0), (95.0, -11.0)], "lon double, lat double")
    got = df.select(G.project_x(F.col("lon")).alias("x"), G.project_y(F.col("lat")).alias("y")).collect()
    assert got[0].x == pytest.approx(111319.491, abs=1e-3)
    assert got[0].y == pytest.approx(110568.812, abs=1e-3)
    assert got[1].x == pytest.approx(-2226389.816, abs=1e-3)
    assert got[1].y == pytest.approx(-1209055.279, abs=1e-3)


def test_unprojection_round_trips(spark):
    df = spark.createDataFrame([(lon, lat) for lon in (95.0, 115.0, 140.5) for lat in (-11.0, 0.0, 5.9)],
                               "lon double, lat double")
    back = df.select("lon", "lat", G.unproject_x(G.project_x(F.col("lon"))).alias("lon2"),
                     G.unproject_y(G.project_y(F.col("lat"))).alias("lat2")).collect()
    for r in back:
        assert r.lon2 == pytest.approx(r.lon, abs=1e-9)
        assert r.lat2 == pytest.approx(r.lat, abs=1e-9)


def test_planar_area_ignores_winding_and_subtracts_holes(spark):
    tri_ccw = [ring([(0, 0), (4, 0), (0, 3)])]
    tri_cw = [ring([(0, 0), (0, 3), (4, 0)])]
    holed = [rect(0, 0, 10, 10), rect(4, 4, 6, 6, clockwise=True)]
    two = [[rect(0, 0, 1, 1)], [rect(5, 5, 7, 7)]]
    repeated = [[{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0},
                 {"x": 0.0, "y": 2.0}, {"x": 0.0, "y": 0.0}]]
    df = spark.createDataFrame([([tri_ccw],), ([tri_cw],), ([holed],), (two,), ([repeated],), ([],), (None,)],
                               f"g {GEOM}")
    got = [r[0] for r in df.select(G.planar_area(F.col("g"))).collect()]
    assert got[:5] == [6.0, 6.0, 96.0, 5.0, 4.0]
    assert got[5] is None and got[6] is None


def test_lonlat_rectangle_area_is_width_times_height_in_plane(spark):
    g = [[rect(110.0, -2.0, 110.01, -1.99)]]
    df = spark.createDataFrame([(g,)], f"g {GEOM}")
    a = df.select(G.area_ha(F.col("g"))).first()[0]
    w = 6378137.0 * math.radians(0.01)
    q = lambda lat: (1 - G.WGS84_E2) * (math.sin(math.radians(lat)) / (1 - G.WGS84_E2 * math.sin(math.radians(lat)) ** 2)
                                         + math.atanh(G.WGS84_E * math.sin(math.radians(lat))) / G.WGS84_E)
    h = 6378137.0 / 2 * (q(-1.99) - q(-2.0))
    assert a == pytest.approx(w * h / 1e4, rel=1e-9)


def test_validity_reasons_in_order(spark):
    ok = [[rect(0, 0, 1, 1)]]
    short = [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]]]
    opened = [[rect(0, 0, 1, 1)[:-1]]]
    bad = [[rect(0, 0, 1, 200)]]
    nan = [[[{"x": 0.0, "y": 0.0}, {"x": float("nan"), "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]]]
    df = spark.createDataFrame([(ok,), (short,), (opened,), (bad,), (nan,), (None,), ([],)], f"g {GEOM}")
    got = [r[0] for r in df.select(G.validity_reason(F.col("g"))).collect()]
    assert got == [None, "short_ring", "open_ring", "bad_coordinate", "bad_coordinate", "null_geometry",
                   "null_geometry"]
