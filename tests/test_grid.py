"""Grid cells against a raster of the same shapes."""

import random

import numpy as np
import pytest
from helpers import GEOM, rect
from pyspark.sql import functions as F

from geoslab.functions.geometry import area_ha
from geoslab.plans.grid import covered_hectares, estate_grid


def test_cells_against_a_raster(spark):
    # Corners lie on a raster of 1 km, so that counting its squares gives the exact areas.
    draw, rows = random.Random(8), []
    raster = np.zeros((3, 80, 80), bool)
    for fid in range(60):
        layer, x, y, w, h = draw.randrange(3), *(draw.randrange(60) for _ in "xy"), *(draw.randint(2, 18) for _ in "wh")
        raster[layer, x:x + w, y:y + h] = True
        if fid % 3:
            rows.append((layer, fid, [[rect(*(1000 * v for v in (x - 40, y - 40, x + w - 40, y + h - 40)), clockwise=fid % 2 == 0)]]))
        else:  # the same ground as two parts
            rows.append((layer, fid, [[rect(*(1000 * v for v in (x - 40, y - 40, x + 1 - 40, y + h - 40)))],
                                      [rect(*(1000 * v for v in (x + 1 - 40, y - 40, x + w - 40, y + h - 40)))]]))
    found = {(r.layer, r.cell_x, r.cell_y): r.ha for r in covered_hectares(spark.createDataFrame(rows, f"layer int, fid long, geom {GEOM}")).collect()}
    expected = {(layer, i, j): 100.0 * n for layer in range(3) for i in range(-4, 4) for j in range(-4, 4)
                if (n := int(raster[layer, 10 * i + 40:10 * i + 50, 10 * j + 40:10 * j + 50].sum()))}
    assert found.keys() == expected.keys() and max(expected.values()) == 10_000
    assert found == pytest.approx(expected, rel=1e-9) and max(found.values()) <= 10_000


def test_columns_sum_to_the_ground_of_their_shapes(spark):
    zones = [(1, 1001, [[rect(114.9, -0.2, 115.3, 0.1), rect(115.0, -0.1, 115.1, 0.0)]]), (2, 5001, [[rect(115.3, -0.2, 115.4, 0.1)]]), (3, 1001, None)]
    releases = [(1, [[rect(115.0, 0.0, 115.2, 0.3)]]), (2, [[rect(115.0, 0.0, 115.2, 0.3)]]), (3, None)]
    zones = spark.createDataFrame(zones, f"zone_id long, func_code int, geom {GEOM}")
    releases = spark.createDataFrame(releases, f"release_id long, geom {GEOM}")
    cells = estate_grid(zones, releases)
    total = cells.agg(*[F.sum(c) for c in ("estate_ha", "other_ha", "released_ha")]).first()
    areas = {r[0]: r[1] for r in zones.select("zone_id", area_ha(F.col("geom"))).collect()}
    one_release = releases.where("release_id = 1").select(area_ha(F.col("geom"))).first()[0]
    assert tuple(total) == pytest.approx((areas[1], areas[2], one_release))
    assert cells.where("cell_x < 0 and cell_y < 0").count() and cells.where("estate_ha > 10000").isEmpty()
