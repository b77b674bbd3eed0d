"""Spark jobs against the reference SQL over the small tables, run in DuckDB."""

import math

import duckdb
import pytest

from geoslab import jobs
from geoslab.plans import oracles

CASES = {
    "parse_release_dates": (jobs.parse_release_dates, oracles.PARSE_RELEASE_DATES_SQL),
    "commodity_class": (jobs.commodity_class, oracles.COMMODITY_CLASS_SQL),
    "release_year_list": (jobs.release_year_list, oracles.RELEASE_YEAR_LIST_SQL),
    "release_duplicate_report": (jobs.release_duplicate_report, oracles.RELEASE_DUPLICATE_REPORT_SQL),
    "district_name_conflicts": (jobs.district_name_conflicts, oracles.DISTRICT_NAME_CONFLICTS_SQL),
    "province_lookup": (jobs.province_lookup, oracles.PROVINCE_LOOKUP_SQL),
    "classify_zones": (jobs.classify_zones, oracles.CLASSIFY_ZONES_SQL),
    "palm_release_counts": (jobs.palm_release_counts, oracles.PALM_RELEASE_COUNTS_SQL),
    "other_release_counts": (jobs.other_release_counts, oracles.OTHER_RELEASE_COUNTS_SQL),
    "late_release_rows": (jobs.late_release_rows, oracles.LATE_RELEASE_ROWS_SQL),
    "release_area": (jobs.release_area, oracles.RELEASE_AREA_SQL),
    "zone_area": (jobs.zone_area, oracles.ZONE_AREA_SQL),
    "palm_area_total": (jobs.palm_area_total, oracles.PALM_AREA_TOTAL_SQL),
    "palm_area_by_year": (jobs.palm_area_by_year, oracles.PALM_AREA_BY_YEAR_SQL),
    "zone_area_by_function": (jobs.zone_area_by_function, oracles.ZONE_AREA_BY_FUNCTION_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 4) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(data_root):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in ("zone_layers", "release_parcels", "district_bounds"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/sf0.001/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, con, small_dir, name):
    job, sql = CASES[name]
    got = _rows(job(spark, small_dir).collect())
    want = _rows(con.execute(sql).fetchall())
    assert got == want


def test_area_reports_are_ordered_largest_first(spark, small_dir):
    rows = jobs.palm_area_by_island(spark, small_dir).collect()
    areas = [r.area_ha for r in rows]
    assert areas == sorted(areas, reverse=True)
    cube = {(r.level, r.island, r.year): r.area_ha for r in jobs.palm_area_cube(spark, small_dir).collect()}
    total = jobs.palm_area_total(spark, small_dir).first().area_ha
    assert cube[(3, None, None)] == pytest.approx(total)
    assert sum(v for (lv, _, _), v in cube.items() if lv == 1) == pytest.approx(total)
