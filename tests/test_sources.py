import codecs
import json
import os
import tempfile

from pyspark.sql import functions as F

from geoslab.sources.geojson import read_geojson
from geoslab.sources.sinks import read_report_csv, write_report_csv


def test_report_csv_has_bom_header_na_and_quotes(spark):
    df = spark.createDataFrame([("Meme, Raya", 2004, 1.5, None), ('Say "hi"', None, 2.0, 3.0)],
                               "prov string, year int, estate_ha double, pct_estate double")
    path = tempfile.mkdtemp(prefix="geoslab-csv-") + "/out"
    write_report_csv(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    raw = open(os.path.join(path, files[0]), "rb").read()
    assert raw.startswith(codecs.BOM_UTF8)
    text = raw.decode("utf-8-sig")
    lines = text.splitlines()
    assert lines[0] == "prov,year,estate_ha,pct_estate"
    assert '"Meme, Raya",2004,1.5,NA' in lines
    assert '"Say ""hi""",NA,2.0,3.0' in lines
    back = read_report_csv(spark, path, "prov string, year int, estate_ha double, pct_estate double")
    rows = sorted(back.collect(), key=lambda r: r[1] or 0)
    assert rows[1][0] == "Meme, Raya" and rows[0][0] == 'Say "hi"' and rows[0][1] is None


def test_geojson_polygon_and_multipolygon(spark):
    # Made-up districts for the test.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"district_code": 1101, "district": "A ", "prov_code": 11, "prov": "P"},
         "geometry": {"type": "Polygon", "coordinates": [[[95.0, -1.0], [96.0, -1.0], [96.0, 0.0], [95.0, -1.0]]]}},
        {"type": "Feature", "properties": {"district_code": 1102, "district": "Bé", "prov_code": 11, "prov": "P"},
         "geometry": {"type": "MultiPolygon", "coordinates": [
             [[[95.0, 1.0], [96.0, 1.0], [96.0, 2.0], [95.0, 1.0]]],
             [[[97.0, 1.0], [98.0, 1.0], [98.0, 2.0], [97.0, 1.0]]]]}}]}
    path = tempfile.mkdtemp(prefix="geoslab-gj-") + "/d.geojson"
    with open(path, "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False)
    df = read_geojson(spark, path, "district_code bigint, district string, prov_code int, prov string")
    rows = {r.district_code: r for r in df.collect()}
    assert rows[1101].district == "A " and rows[1102].district == "Bé"
    assert len(rows[1101].geom) == 1 and len(rows[1102].geom) == 2
    assert rows[1102].geom[1][0][0].x == 97.0 and rows[1102].geom[1][0][0].y == 1.0
    assert df.schema["geom"].dataType.simpleString() == "array<array<array<struct<x:double,y:double>>>>"


def _read_shapefile(base):
    """Minimal reader of a polygon shapefile set: [(rings, attrs)] in file order."""
    import struct
    shp = open(base + ".shp", "rb").read()
    assert struct.unpack(">i", shp[:4])[0] == 9994
    assert struct.unpack(">i", shp[24:28])[0] * 2 == len(shp)
    shx = open(base + ".shx", "rb").read()
    dbf = open(base + ".dbf", "rb").read()
    n_rec, hlen, rlen = struct.unpack("<IHH", dbf[4:12])
    names, widths = [], []
    for i in range(32, hlen - 1, 32):
        names.append(dbf[i:i + 11].rstrip(b"\0").decode())
        widths.append(dbf[i + 16])
    out, pos = [], 100
    for rec in range(n_rec):
        num, words = struct.unpack(">2i", shp[pos:pos + 8])
        assert num == rec + 1
        off, _ = struct.unpack(">2i", shx[100 + 8 * rec:108 + 8 * rec])
        assert off * 2 == pos
        body = shp[pos + 8:pos + 8 + words * 2]
        _, _, _, _, _, n_parts, n_pts = struct.unpack("<i4d2i", body[:44])
        starts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts])) + [n_pts]
        xy = struct.unpack(f"<{2 * n_pts}d", body[44 + 4 * n_parts:])
        rings = [[(xy[2 * j], xy[2 * j + 1]) for j in range(starts[i], starts[i + 1])] for i in range(n_parts)]
        row = dbf[hlen + rec * rlen + 1:hlen + (rec + 1) * rlen]
        vals, at = {}, 0
        for name, w in zip(names, widths):
            vals[name] = row[at:at + w].decode("latin-1").strip()
            at += w
        out.append((rings, vals))
        pos += 8 + words * 2
    return out
