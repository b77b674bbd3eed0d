"""Reports that hold two layers against each other, on small layers with known results."""

from pyspark.sql import functions as F

from geoslab.operators.rings import assemble, boundary_pieces
from geoslab.operators.slabs import decompose
from geoslab.plans.overlays import match_zone_features, overlay_attribute_table, zone_release_overlay
from helpers import GEOM, layer, rect

ZONE = f"zone_id long, func_code int, prov_code int, decree_no string, decree_date date, remark string, geom {GEOM}"
RELEASE = f"release_id long, prov_code int, release_date string, commodity string, decree_no string, recorded_at timestamp, geom {GEOM}"


def test_zones_are_followed_by_the_ground_they_share(spark):
    before = spark.createDataFrame([
        (1, 1001, 14, "A", None, " x ", [[rect(100, 0, 101, 1)]]),
        (2, 1002, 14, None, None, "x", [[rect(101, 0, 102, 1)]]),
        (3, 1003, 14, "C", None, "x", [[rect(105, 0, 106, 1)]])], ZONE)
    after = spark.createDataFrame([
        (11, 1001, 14, "A", None, "x", [[rect(100, 0, 101, 1, clockwise=True)]]),
        (12, 1007, 14, None, None, "x", [[rect(101, 0, 101.9, 1)]]),
        (13, 1003, 14, "C", None, "x", [[rect(105.6, 0, 106.6, 1)]])], ZONE)
    rows = {(r.zone_2018, r.zone_2019): r for r in match_zone_features(before, after, 60_000.0).collect()}
    assert set(rows) == {(1, 11), (2, 12), (3, None), (None, 13)}
    assert rows[1, 11].changed == ["remark"] and abs(rows[1, 11].overlap_pct - 100) < 1e-6
    assert rows[2, 12].changed == ["func_code"] and abs(rows[2, 12].overlap_pct - 90) < 1e-6
    assert rows[3, None].changed is None and rows[None, 13].overlap_pct is None


def test_pairs_and_remainders_make_up_the_overlay(spark):
    zones = spark.createDataFrame([
        (1, 1001, 14, "A", None, "x", [[rect(100, 0, 101, 1)]]), (2, 1002, 14, "B", None, "x", [[rect(110, 0, 111, 1)]])], ZONE)
    releases = spark.createDataFrame([
        (5, 14, "2004", "SAWIT", "R", None, [[rect(100.5, 0, 101.5, 1)], [rect(120, 4, 121, 5)]])], RELEASE)

    def rows(pairs, tile=50_000.0):
        found = zone_release_overlay(zones, releases, False, tile, pairs)
        return {(r.zone_id, r.release_id): round(r.area_ha, 3) for r in found.collect()}

    whole = rows(None)
    assert set(whole) == {(1, 5), (1, -1), (2, -1), (-1, 5)}
    assert rows(True) == {k: v for k, v in whole.items() if k == (1, 5)}
    assert rows(False) == {k: v for k, v in whole.items() if k != (1, 5)}
    table = overlay_attribute_table(zone_release_overlay(zones, releases, False, 50_000.0), zones, releases)
    found = {(r.zone_id, r.release_id): (r.decree_no, r.decree_no_1, r.commodity) for r in table.collect()}
    assert found == {(1, 5): ("A", "R", "SAWIT"), (1, -1): ("A", "", ""), (2, -1): ("B", "", ""), (-1, 5): ("", "R", "SAWIT")}


def test_holes_find_the_shell_around_them_among_many(spark):
    blocks = [[rect(x, 0, x + 30, 30), rect(x + 10, 10, x + 20, 20, clockwise=True)] for x in range(0, 400, 40)]
    d = decompose(layer(spark, {0: [*blocks, [rect(13, 13, 17, 17)]]}).withColumn(
        "geom", F.transform("geom", lambda p: F.transform(p, lambda r: F.transform(
            r, lambda v: F.struct((v["x"] + v["y"] * 1e-3).alias("x"), v["y"].alias("y")))))), 25.0)
    shape = assemble(boundary_pieces(d.cover.select("cx", "cy", "k", "t", F.lit(1).alias("g")), d)).first()
    assert (shape.n_polygons, shape.n_holes) == (11, 10)
    assert sorted(len(p) for p in shape.geom) == [1] + [2] * 10
