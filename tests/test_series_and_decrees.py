"""Chart tables and decree reports, with the rows that follow from a few hand-made ones."""

import datetime

import pytest
from helpers import GEOM, rect
from pyspark.sql import functions as F

from geoslab.functions.geometry import area_ha
from geoslab.plans import lookups, releases, zones


@pytest.fixture(scope="module")
def lookup(spark):
    districts = [(1101, "Utara", 11, "ACEH"), (1102, "Selatan", 11, "ACEH"), (1103, "Barat", 11, "Aceh "), (6101, "Kota", 61, "KALBAR"), (9401, "Kota", 94, "PAPUA")]
    return lookups.province_lookup(spark.createDataFrame(districts, "district_code long, district string, prov_code int, prov string"))


def _square(spark):
    return spark.createDataFrame([([[rect(110, 0, 110.1, 0.1)]],)], f"geom {GEOM}").select(area_ha(F.col("geom"))).first()[0]


def test_decrees_are_grouped_by_exact_text_and_merged_province(spark, lookup):
    day, square = datetime.date(2014, 9, 29), [[rect(110, 0, 110.1, 0.1)]]
    rows = [(1, 92, "SK.1", day, "REVISI", square), (2, 94, "SK.1", day, "REVISI", square), (3, 94, "SK.1", day, " revisi ", square),
            (4, 0, None, None, None, square), (5, 0, None, None, None, square), (6, 11, "SK.1", None, "", None)]
    table = spark.createDataFrame(rows, f"zone_id long, prov_code int, decree_no string, decree_date date, remark string, geom {GEOM}")
    found = {tuple(r)[:4]: (r.area_ha and r.area_ha / _square(spark), r.prov, r.island, r.year) for r in zones.decree_summary(table, lookup).collect()}
    assert found == {(94, "SK.1", day, "REVISI"): (pytest.approx(2), "PAPUA", "PAPUA", 2014), (94, "SK.1", day, " revisi "): (pytest.approx(1), "PAPUA", "PAPUA", 2014),
                     (0, None, None, None): (pytest.approx(2), None, None, None), (11, "SK.1", None, ""): (None, "ACEH", "SUMATRA", None)}


def test_area_series_stacks_islands_from_the_last_name_up(spark):
    areas = [("SUMATRA", 2005, 123456.7), ("KALIMANTAN", 2005, 500000.0), (None, 2005, 0.0625), ("JAVA", 1986, 5.0), ("JAVA", 2019, 0.0004), ("JAVA", None, 9.0)]
    found = releases.release_area_series(spark.createDataFrame(areas, "island string, year int, area_ha double")).orderBy("y_max").collect()
    # Halves go to the even neighbour; a value that rounds to nothing has no bar.
    assert [(r.island, r.value, r.in_range, r.label) for r in found] == [
        (None, 0.062, True, "0.000 Mha"), ("SUMATRA", 123456.7, True, "0.123 Mha"), ("KALIMANTAN", 500000.0, False, "0.500 Mha")]
    assert [(r.y_min, r.y_max) for r in found] == [pytest.approx(x) for x in ((0, 0.062), (0.062, 123456.762), (123456.762, 623456.762))]


def test_count_series_adds_provinces_of_an_island(spark):
    counts = [(2005, 11, "SUMATRA", 40), (2005, 12, "SUMATRA", 35), (2005, 61, "KALIMANTAN", 1), (2020, 61, "KALIMANTAN", 4)]
    found = releases.release_count_series(spark.createDataFrame(counts, "year int, prov_code int, island string, n long")).orderBy("y_min").collect()
    assert [tuple(r) for r in found] == [(2005, "SUMATRA", 75, 0, 75, True), (2005, "KALIMANTAN", 1, 75, 76, False)]


def test_palm_area_by_island_and_year(spark, lookup):
    square = [[rect(110, 0, 110.1, 0.1)]]
    rows = [(1, 11, "2005/02/30", "SAWIT", square), (2, 11, "2005", "KELAPA SAWIT", square), (2, 11, "2005", "KELAPA SAWIT", square), (3, 11, "3/4/2005", "SAWIT", square),
            (4, 92, "2005-01-01", "SAWIT", square), (5, 0, "2006/07", "SAWIT", None), (6, 11, "2005", "NON SAWIT", square)]
    table = spark.createDataFrame(rows, f"release_id long, prov_code int, release_date string, commodity string, geom {GEOM}")
    found = [(r.island, r.year, r.area_ha / _square(spark)) for r in releases.palm_area_by_island_year(table, lookup).collect()]
    assert found == [("SUMATRA", 2005, pytest.approx(2)), ("PAPUA", 2005, pytest.approx(1)), ("SUMATRA", None, pytest.approx(1)), (None, 2006, 0)]
