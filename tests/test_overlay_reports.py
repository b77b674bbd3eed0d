"""Reports on overlaid layers, with the rows that follow from hand-made strips of land.

All shapes are strips of one height at the equator, so areas are proportional to widths.  ``strip(a, b)``
covers the columns from a to b.
"""

import pytest
from helpers import GEOM, rect, ring
from pyspark.sql import functions as F

from geoslab.functions.geometry import area_ha
from geoslab.operators.overlay import decompose_layers, planar_layer
from geoslab.plans import overlays


def strip(a, b):
    return [[rect(100 + a / 10, 0, 100 + b / 10, 0.1)]]


@pytest.fixture(scope="module")
def column_ha(spark):
    return spark.createDataFrame([(strip(0, 1),)], f"geom {GEOM}").select(area_ha(F.col("geom"))).first()[0]


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, 1001, 11, strip(0, 4)), (2, 1007, 92, strip(4, 6)), (3, None, 11, strip(6, 8)), (4, 5001, 94, strip(8, 10)), (5, 1007, 77, strip(10, 12))]
    return spark.createDataFrame(rows, f"zone_id long, func_code int, prov_code int, geom {GEOM}")


@pytest.fixture(scope="module")
def releases(spark):
    rows = [(1, 0, "2004/05/01", "SAWIT", strip(2, 5)), (2, 14, " 2004-12 ", "NON SAWIT", strip(3, 9)), (3, 11, "-", None, strip(0, 1)),
            (4, 0, "2010", "KELAPA SAWIT", strip(11, 13)), (5, 11, "2018", "KARET", strip(9, 10)), (6, 12, "2017/12/31", "SAWIT", strip(7, 8)), (7, 12, "2010", "SAWIT", None)]
    return spark.createDataFrame(rows, f"release_id long, prov_code int, release_date string, commodity string, geom {GEOM}")


def test_released_estate_share(spark, zones, releases, column_ha):
    lookup = spark.createDataFrame([(11, "A", "X"), (94, "B", "Y")], "prov_code int, prov string, island string")
    pairs = overlays.zone_release_overlay(zones, releases, with_geom=False, pairs=True)
    found = [(r.prov, r.year, r.estate_ha / column_ha, r.other_ha / column_ha, r.pct_estate)
             for r in overlays.released_estate_share(pairs, zones, releases, lookup).collect()]
    # Overlapping releases each count; zone 3 has no type, zone 5 no province, release 3 no year.
    assert [r[:2] for r in found] == [("A", 2004), ("B", 2004), ("B", 2018)]
    assert [r[2:] for r in found] == [pytest.approx(x) for x in ((3, 0, 100), (1, 3, 25), (1, 0, 100))]


def test_palm_area_by_district(spark, releases, column_ha):
    # The tip of release 8 reaches a centimetre into the last district.
    tip = [[ring([(102.99, 0), (103.0000001, 0.05), (102.99, 0.1)])]]
    more = releases.unionByName(spark.createDataFrame([(8, 0, None, "SAWIT", tip)], releases.schema))
    districts = spark.createDataFrame([(1101, 11, strip(0, 4)), (1102, 11, strip(4, 20)), (1201, 12, strip(20, 30)), (1202, 12, strip(30, 40))],
                                      f"district_code long, prov_code int, geom {GEOM}")
    found = {r.district_code: (r.prov_code, r.palm_ha / column_ha, r.n_releases) for r in overlays.palm_area_by_district(more, districts).collect()}
    assert found == {1101: (11, pytest.approx(2), 1), 1102: (11, pytest.approx(4), 3), 1201: (12, pytest.approx(0.05, rel=1e-4), 1)}


def test_areas_by_kind_count_every_pair_without_listing_them(spark, zones, releases):
    # Made-up copies of all features: three of each zone and four of each release, all on one another.
    z = zones.withColumn("zone_id", F.explode(F.expr("transform(sequence(0, 2), i -> zone_id + 100 * i)")))
    r = releases.withColumn("release_id", F.explode(F.expr("transform(sequence(0, 3), i -> release_id + 100 * i)")))
    lookup = spark.createDataFrame([(11, "A", "X"), (94, "B", "Y")], "prov_code int, prov string, island string")
    pairs, kinds = overlays.zone_release_overlay(z, r, with_geom=False, pairs=True), overlays.share_overlay(z, r)
    assert kinds.count() <= 8 < 12 * 8 <= pairs.count()
    by_pair, by_kind = ([tuple(row) for row in overlays.released_estate_share(x, z, r, lookup).collect()] for x in (pairs, kinds))
    assert [row[:2] for row in by_kind] == [row[:2] for row in by_pair]
    assert [row[2:] for row in by_kind] == [pytest.approx(row[2:]) for row in by_pair]


def test_pairs_that_share_only_slivers_count_once_these_add_up(spark):
    # Each sliver is 0.006 square metres; two of them are enough for a pair, one is not.
    def sliver(x):
        return rect(x, 0, x + 0.0000001, 0.000005)

    zones = spark.createDataFrame([(1, 7, [[rect(100, 0, 100.01, 0.01)]]), (2, 8, [[rect(100.02, 0, 100.03, 0.01)]]), (3, 8, [[rect(100.015, 0, 100.016, 0.01)]])],
                                  f"zone_id long, func_code int, geom {GEOM}")
    releases = spark.createDataFrame([(5, [[sliver(100.001)], [sliver(100.002)], [sliver(100.025)]]), (6, [[sliver(100.002)], [sliver(100.0155)]])],
                                     f"release_id long, geom {GEOM}")
    pairs = overlays.zone_release_overlay(zones, releases, with_geom=False, pairs=True).collect()
    kinds = overlays.zone_release_kinds(zones, releases, [F.col("func_code")], [F.col("release_id")]).collect()
    assert [(r.zone_id, r.release_id) for r in pairs] == [(r.zone_id, r.release_id) for r in kinds] == [(1, 5)]
