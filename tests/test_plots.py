"""Points located in polygons, against a plain test of every pair, and the status of hand-made plots."""

import random
from math import cos, sin, tau

import pytest
from helpers import GEOM, rect, ring

from geoslab.operators import locate
from geoslab.plans.plots import plot_estate_status


def star(draw, x, y, size, corners):
    """A ring with corners all around a centre, none nearer to it than 0.3 of ``size``."""
    reach = [draw.uniform(0.3, 1) * size for _ in range(corners)]
    return ring([(x + r * cos(k * tau / corners), y + r * sin(k * tau / corners)) for k, r in enumerate(reach)])


def holds(geom, x, y):
    def odd(line):
        return sum((a["x"] > x) != (b["x"] > x) and y > a["y"] + (x - a["x"]) * (b["y"] - a["y"]) / (b["x"] - a["x"])
                   for a, b in zip(line, line[1:])) % 2 == 1
    return any(odd(p[0]) and not any(odd(hole) for hole in p[1:]) for p in geom)


@pytest.mark.parametrize("most_edges, cell", [(10_000, None), (10_000, 40.0), (12, 5.0)])
def test_points_against_every_polygon(spark, monkeypatch, most_edges, cell):
    monkeypatch.setattr(locate, "MOST_EDGES", most_edges)
    draw = random.Random(4)
    shapes = {}
    for fid in range(60):
        x, y, size = draw.uniform(-20, 20), draw.uniform(-20, 20), draw.choice([0.3, 3, 15])
        shapes[fid] = [[star(draw, x, y, size, draw.choice([3, 12, 60])), star(draw, x, y, size / 9, 8)], [star(draw, x + size, y, size, 5)]]
    points = [(k, draw.uniform(-25, 25), draw.uniform(-25, 25)) for k in range(300)]
    points += [(k + 300, draw.gauss(1, 0.5), draw.gauss(1, 0.5)) for k in range(100)]
    features = spark.createDataFrame([(0, fid, geom) for fid, geom in shapes.items()], f"layer int, fid long, geom {GEOM}")
    found = locate.locate_points(spark.createDataFrame(points, "point long, x double, y double"), features, cell)
    expected = {(k, fid) for k, x, y in points for fid, geom in shapes.items() if holds(geom, x, y)}
    assert len(expected) > 300 and {(r.point, r.fid) for r in found.collect()} == expected


def test_status_of_plots(spark):
    # Zone 2 fills part of zone 1's hole, zone 3 has a spike without area, zone 9 overlaps zone 2.
    zones = [(1, 1001, [[rect(0, 0, 9, 9), rect(2, 2, 6, 6, clockwise=True)]]), (2, 1007, [[rect(2, 2, 4, 6)]]), (9, None, [[rect(3, 3, 4, 4)]]),
             (3, 5001, [[ring([(10, 0), (12, 0), (12, 4), (12, 2), (10, 2)])]]), (4, 1001, None)]
    releases = [(7, "2004/05/01", [[rect(3, 3, 8, 8)]]), (5, "1999", [[rect(3, 3, 5, 5)], [rect(20, 0, 21, 1)]]), (6, "-", [[rect(20, 0, 22, 2)]]), (8, "1990", None)]
    plots = {1: (1.0, 1.0), 2: (3.5, 3.5), 3: (5.0, 4.0), 4: (2.0, 4.0), 5: (6.0, 6.0), 6: (12.0, 3.0), 7: (11.0, 1.0), 8: (20.5, 0.5), 9: (21.5, 1.5), 10: (50.0, 50.0)}
    found = plot_estate_status(spark.createDataFrame([(k, *p) for k, p in plots.items()], "plot_id long, lon double, lat double"),
                               spark.createDataFrame(zones, f"zone_id long, func_code int, geom {GEOM}"),
                               spark.createDataFrame(releases, f"release_id long, release_date string, geom {GEOM}"))
    assert {r.plot_id: tuple(r)[3:] for r in found.collect()} == {
        1: (1, 1, [], None), 2: (2, 0, [5, 7], 1999), 3: (None, None, [5, 7], 1999), 4: (1, 1, [], None), 5: (1, 1, [7], 2004),
        6: (3, 0, [], None), 7: (3, 0, [], None), 8: (None, None, [5, 6], 1999), 9: (None, None, [6], None), 10: (None, None, [], None)}
