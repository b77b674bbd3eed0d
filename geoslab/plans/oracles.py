"""Reference SQL (DuckDB dialect) stating what some queries return, over
the tables registered as views under their own names.  Tests run these
beside the Spark jobs and compare the rows."""

from __future__ import annotations

_WS = r"[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]"
_TIME = r"( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?"
_PATTERNS = [
    (r"(\d{4})/(\d{1,2})/(\d{1,2})" + _TIME, 1, 2, 3),
    (r"(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME, 1, 2, 3),
    (r"(\d{4})[/-](\d{1,2})", 1, 2, None),
    (r"(\d{4})", 1, None, None),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", 3, 1, 2),
]


def _date_expr(col: str) -> str:
    s = f"regexp_replace(regexp_replace({col}, '^{_WS}+', ''), '{_WS}+$', '')"
    parts = []
    for pat, yi, mi, di in _PATTERNS:
        y = f"regexp_extract({s}, '^{pat}$', {yi})"
        m = f"regexp_extract({s}, '^{pat}$', {mi})" if mi else "'1'"
        d = f"regexp_extract({s}, '^{pat}$', {di})" if di else "'1'"
        mk = (f"CASE WHEN CAST({y} AS INT) >= 1000 THEN "
              f"try_cast({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END")
        parts.append(f"WHEN regexp_full_match({s}, '{pat}') THEN {mk}")
    return "CASE " + " ".join(parts) + " END"


RELEASE_DATE = _date_expr("release_date")
_DISTINCT_RELEASES = "(SELECT * FROM release_parcels QUALIFY row_number() OVER (PARTITION BY release_id) = 1)"

PARSE_RELEASE_DATES_SQL = f"""
SELECT release_id, {RELEASE_DATE} AS release_date, year({RELEASE_DATE}) AS year
FROM {_DISTINCT_RELEASES} r
"""

_PALM = "coalesce(contains(commodity, 'SAWIT') AND NOT contains(commodity, 'NON'), false)"
_NO_MENTION = "coalesce(NOT contains(commodity, 'SAWIT'), false)"
_NON_PALM = "coalesce(contains(commodity, 'NON SAWIT'), false)"

COMMODITY_CLASS_SQL = f"""
SELECT release_id, {_PALM} AS is_palm, {_NO_MENTION} AS no_palm_mention, {_NON_PALM} AS non_palm
FROM {_DISTINCT_RELEASES} r
"""

RELEASE_YEAR_LIST_SQL = f"""
SELECT DISTINCT year({RELEASE_DATE}) AS year FROM release_parcels
WHERE year({RELEASE_DATE}) IS NOT NULL AND year({RELEASE_DATE}) NOT IN (2018, 2019)
ORDER BY year
"""

RELEASE_DUPLICATE_REPORT_SQL = """
SELECT release_id, count(*) AS copies FROM release_parcels GROUP BY release_id HAVING count(*) > 1
"""

DISTRICT_NAME_CONFLICTS_SQL = """
SELECT prov_code, list_sort(list(DISTINCT prov)) AS names, count(*) AS n_districts
FROM district_bounds GROUP BY prov_code HAVING count(DISTINCT prov) > 1
"""

_ISLAND = """CASE substr(CAST({c} AS VARCHAR), 1, 1)
  WHEN '1' THEN 'SUMATRA' WHEN '2' THEN 'RIAU ARCHIPELAGO' WHEN '3' THEN 'JAVA' WHEN '5' THEN 'BALI ETC'
  WHEN '6' THEN 'KALIMANTAN' WHEN '7' THEN 'SULAWESI' WHEN '8' THEN 'MALUKU' WHEN '9' THEN 'PAPUA' END"""

PROVINCE_LOOKUP_SQL = f"""
SELECT prov_code, prov, {_ISLAND.format(c='prov_code')} AS island FROM (
  SELECT prov_code, prov, row_number() OVER (PARTITION BY prov_code ORDER BY n DESC, prov) AS rk
  FROM (SELECT prov_code, prov, count(*) AS n FROM district_bounds GROUP BY prov_code, prov)
) WHERE rk = 1
"""

CLASSIFY_ZONES_SQL = """
SELECT zone_id, snapshot_year,
       CASE WHEN func_code IN (1007, 5001, 5003) THEN 0 ELSE 1 END AS in_estate,
       CASE WHEN func_code = 1007 THEN 'APL' WHEN func_code IS NOT NULL THEN 'KH' END AS area_type
FROM zone_layers
"""


def _counts(pred: str) -> str:
    return f"""
SELECT c.year, c.prov_code, l.island, c.n FROM (
  SELECT year({RELEASE_DATE}) AS year, CASE WHEN prov_code = 92 THEN 94 ELSE prov_code END AS prov_code,
         count(*) AS n
  FROM {_DISTINCT_RELEASES} r WHERE {pred} GROUP BY ALL
) c LEFT JOIN ({PROVINCE_LOOKUP_SQL}) l ON c.prov_code = l.prov_code
"""


PALM_RELEASE_COUNTS_SQL = _counts(_PALM)
OTHER_RELEASE_COUNTS_SQL = _counts(_NO_MENTION) + " UNION ALL " + _counts(_NON_PALM)

LATE_RELEASE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT release_id, {RELEASE_DATE} AS release_date, recorded_at,
         CAST(date_diff('day', {RELEASE_DATE}, CAST(timezone('UTC', recorded_at) AS DATE)) AS INT) AS delay_days
  FROM {_DISTINCT_RELEASES} r
) WHERE delay_days > 365
"""

# Equal-area cylindrical projection (WGS84, central meridian 115) and shoelace.
_A = 6378137.0
_E2 = 0.0066943799901413165


def _px(v: str) -> str:
    return f"({_A} * radians((({v}.x - 115 + 180) % 360 + 360) % 360 - 180))"


def _py(v: str) -> str:
    s = f"sin(radians({v}.y))"
    return f"({_A} / 2 * (1 - {_E2}) * ({s} / (1 - {_E2} * {s} * {s}) + atanh(sqrt({_E2}) * {s}) / sqrt({_E2})))"


def _ring_area(r: str) -> str:
    a, b, o = f"{r}[i]", f"{r}[(i % len({r})) + 1]", f"{r}[1]"
    term = (f"({_px(a)} - {_px(o)}) * ({_py(b)} - {_py(o)}) - ({_px(b)} - {_px(o)}) * ({_py(a)} - {_py(o)})")
    return (f"(CASE WHEN len({r}) >= 3 THEN abs(list_sum(list_transform(range(1, len({r}) + 1), "
            f"lambda i: {term}))) / 2 ELSE 0 END)")


def _area(geom: str) -> str:
    poly = (f"{_ring_area('poly[1]')} - coalesce(list_sum(list_transform(poly[2:], lambda h: "
            f"{_ring_area('h')})), 0)")
    return (f"(CASE WHEN {geom} IS NULL OR len({geom}) = 0 THEN NULL ELSE "
            f"list_sum(list_transform({geom}, lambda poly: {poly})) / 10000.0 END)")


RELEASE_AREA_SQL = f"SELECT release_id, {_area('geom')} AS area_ha FROM {_DISTINCT_RELEASES} r"
ZONE_AREA_SQL = f"SELECT zone_id, snapshot_year, {_area('geom')} AS area_ha FROM zone_layers"
PALM_AREA_TOTAL_SQL = (f"SELECT coalesce(sum({_area('geom')}), 0.0) AS area_ha "
                       f"FROM {_DISTINCT_RELEASES} r WHERE {_PALM}")
PALM_AREA_BY_YEAR_SQL = (f"SELECT year({RELEASE_DATE}) AS year, sum(coalesce({_area('geom')}, 0.0)) AS area_ha "
                         f"FROM {_DISTINCT_RELEASES} r WHERE {_PALM} GROUP BY ALL")
ZONE_AREA_BY_FUNCTION_SQL = f"""
SELECT snapshot_year, CASE WHEN prov_code = 92 THEN 94 ELSE prov_code END AS prov_code, func_code,
       count(*) AS n_zones, sum({_area('geom')}) AS area_ha
FROM zone_layers GROUP BY ALL
"""
