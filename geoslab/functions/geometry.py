"""Column expressions over nested-array polygon geometry.

A geometry value is ``array<array<array<struct<x:double,y:double>>>>``:
polygons -> rings -> vertices.  The first ring of a polygon is its shell and
the others are holes.  Everything here is a built-in Spark expression
(``transform`` / ``aggregate`` over arrays), so it runs JVM-side with no
Python in the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
GEOM = T.ArrayType(POLYGON)
GEOM_DDL = "array<array<array<struct<x:double,y:double>>>>"

# WGS84 ellipsoid: semi-major axis (m) and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_E2 = 0.0066943799901413165
WGS84_E = math.sqrt(WGS84_E2)
# Central meridian of the equal-area cylindrical projection used for areas.
CENTRAL_MERIDIAN = 115.0

SQ_M_PER_HA = 10000.0


def _q(sin_phi: Column) -> Column:
    """Authalic q(phi) for a column holding sin(phi)."""
    e2, e = WGS84_E2, WGS84_E
    return (1 - e2) * (sin_phi / (1 - e2 * sin_phi * sin_phi) + F.atanh(e * sin_phi) / e)


def _q_py(phi: float) -> float:
    s = math.sin(phi)
    return (1 - WGS84_E2) * (s / (1 - WGS84_E2 * s * s) + math.atanh(WGS84_E * s) / WGS84_E)


Q_POLE = _q_py(math.pi / 2)


def project_x(lon: Column, central_meridian: float = CENTRAL_MERIDIAN) -> Column:
    """Longitude in degrees to easting in metres, difference wrapped to +-180."""
    d = F.pmod(lon - F.lit(central_meridian) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return F.lit(WGS84_A) * F.radians(d)


def project_y(lat: Column) -> Column:
    """Latitude in degrees to northing in metres (equal-area cylindrical)."""
    return F.lit(WGS84_A / 2.0) * _q(F.sin(F.radians(lat)))


def unproject_x(x: Column, central_meridian: float = CENTRAL_MERIDIAN) -> Column:
    lon = F.degrees(x / F.lit(WGS84_A)) + F.lit(central_meridian)
    return F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def unproject_y(y: Column) -> Column:
    """Northing in metres back to latitude in degrees.

    Authalic latitude series (Snyder 1987, eq. 3-18) followed by one Newton
    step on q(phi), which brings the error far below a millimetre.
    """
    e2 = WGS84_E2
    e4, e6 = e2 * e2, e2 * e2 * e2
    q = F.lit(2.0 / WGS84_A) * y
    beta = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), q / F.lit(Q_POLE))))
    phi0 = (beta
            + F.lit(e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(2 * beta)
            + F.lit(23 * e4 / 360 + 251 * e6 / 3780) * F.sin(4 * beta)
            + F.lit(761 * e6 / 45360) * F.sin(6 * beta))
    s = F.sin(phi0)
    dq = F.lit(2 * (1 - e2)) * F.cos(phi0) / F.pow(1 - F.lit(e2) * s * s, 2)
    phi1 = phi0 + (q - _q(s)) / dq
    return F.degrees(phi1)


def map_vertices(geom: Column, fx, fy) -> Column:
    """Apply per-coordinate functions to every vertex, keeping the structure."""
    return F.transform(geom, lambda poly: F.transform(poly, lambda ring: F.transform(
        ring, lambda v: F.struct(fx(v["x"], v["y"]).alias("x"), fy(v["x"], v["y"]).alias("y")))))


def project_geom(geom: Column, central_meridian: float = CENTRAL_MERIDIAN) -> Column:
    """Degrees (lon, lat) to equal-area cylindrical metres, vertex by vertex."""
    return map_vertices(geom, lambda x, y: project_x(x, central_meridian), lambda x, y: project_y(y))


def unproject_geom(geom: Column, central_meridian: float = CENTRAL_MERIDIAN) -> Column:
    return map_vertices(geom, lambda x, y: unproject_x(x, central_meridian), lambda x, y: unproject_y(y))


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one ring, planar units squared.

    The first vertex is subtracted from all others to keep precision at large
    coordinates.  Indices wrap, so open and closed rings give the same area and
    repeated vertices add nothing.
    """
    n = F.size(ring)
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]

    def term(acc, i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        return acc + ((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))

    s = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    return F.when(n >= 3, F.abs(s) / 2.0).otherwise(F.lit(0.0))


def polygon_area(poly: Column) -> Column:
    areas = F.transform(poly, ring_area)
    holes = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))),
                        F.lit(0.0), lambda acc, a: acc + a)
    return F.when(F.size(poly) > 0, areas[0] - holes).otherwise(F.lit(0.0))


def planar_area(geom: Column) -> Column:
    """Area of a projected shape: shells minus holes, parts added.

    Null for a null geometry or one without polygons.
    """
    s = F.aggregate(F.transform(geom, polygon_area), F.lit(0.0), lambda acc, a: acc + a)
    return F.when(F.size(geom) > 0, s)


def area_ha(geom: Column, central_meridian: float = CENTRAL_MERIDIAN) -> Column:
    """Area in hectares on the WGS84 ellipsoid, measured in the equal-area plane."""
    return planar_area(project_geom(geom, central_meridian)) / F.lit(SQ_M_PER_HA)


def vertices(geom: Column) -> Column:
    """All vertices of a geometry as one flat array."""
    return F.flatten(F.flatten(geom))


def bbox(geom: Column) -> Column:
    """Bounding box struct (xmin, ymin, xmax, ymax)."""
    v = vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def validity_reason(geom: Column, lonlat: bool = True) -> Column:
    """First failed shape check, or null when the shape is acceptable.

    Checks, in order: null_geometry (null or no polygons), short_ring (a ring
    with fewer than 4 vertices), open_ring (last vertex differs from the
    first), bad_coordinate (null, NaN or outside the lon/lat range).
    """
    rings = F.flatten(geom)
    short = F.exists(rings, lambda r: F.coalesce(F.size(r), F.lit(0)) < 4)
    opened = F.exists(rings, lambda r: ~(F.element_at(r, -1)["x"].eqNullSafe(r[0]["x"])
                                         & F.element_at(r, -1)["y"].eqNullSafe(r[0]["y"])))

    def bad(p):
        cond = p.isNull() | p["x"].isNull() | p["y"].isNull() | F.isnan(p["x"]) | F.isnan(p["y"])
        if lonlat:
            cond = cond | (p["x"] < -180) | (p["x"] > 180) | (p["y"] < -90) | (p["y"] > 90)
        return cond

    bad_coord = F.exists(F.flatten(rings), bad)
    return (F.when(geom.isNull() | (F.size(geom) == 0), F.lit("null_geometry"))
            .when(short, F.lit("short_ring"))
            .when(opened, F.lit("open_ring"))
            .when(bad_coord, F.lit("bad_coordinate")))


def shear_geom(geom: Column, k: float) -> Column:
    """x' = x + k*y.  Area-preserving; used to make no edge exactly vertical."""
    return map_vertices(geom, lambda x, y: x + F.lit(k) * y, lambda x, y: y)
