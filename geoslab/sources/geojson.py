"""GeoJSON feature collections to typed layer tables.

A FeatureCollection document is one JSON value, so one file is read by one
task (``multiLine``).  Newline-delimited features (GeoJSON text sequences)
are read with the ordinary splittable JSON reader; large exports should use
that form.  Coordinates are read as JSON text and parsed per geometry type,
so Polygon and MultiPolygon can share a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FEATURE = ("struct<type:string, properties:{props}, "
            "geometry:struct<type:string, coordinates:string>>")


def _to_geom(coords_json, gtype):
    poly = F.from_json(coords_json, "array<array<array<double>>>")
    multi = F.from_json(coords_json, "array<array<array<array<double>>>>")
    parts = F.when(gtype == "Polygon", F.array(poly)).when(gtype == "MultiPolygon", multi)
    return F.transform(parts, lambda p: F.transform(p, lambda r: F.transform(
        r, lambda c: F.struct(c[0].alias("x"), c[1].alias("y")))))


def read_geojson(spark: SparkSession, path: str, properties: str, sequence: bool = False) -> DataFrame:
    """Features of a GeoJSON file as rows: the typed properties plus ``geom``.

    ``properties``: DDL of the property struct, e.g. ``"id bigint, name string"``.
    """
    feature = _FEATURE.format(props=f"struct<{properties}>")
    if sequence:
        feats = spark.read.schema(f"type string, properties struct<{properties}>, "
                                  "geometry struct<type:string, coordinates:string>").json(path)
        rows = feats.select(F.col("properties").alias("p"), F.col("geometry").alias("g"))
    else:
        doc = spark.read.option("multiLine", True).schema(f"type string, features array<{feature}>").json(path)
        rows = doc.select(F.explode("features").alias("f")).select(F.col("f.properties").alias("p"),
                                                                   F.col("f.geometry").alias("g"))
    return rows.select("p.*", _to_geom(F.col("g.coordinates"), F.col("g.type")).alias("geom"))
