"""Small geometry builders for tests."""

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def rect(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    if clockwise:
        pts = pts[::-1]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def ring(points):
    pts = list(points) + [points[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def layer(spark, features, layer_no=0):
    """DataFrame (layer, fid, geom) from {fid: [polygon, ...]} with polygon = [ring, ...]."""
    rows = [(layer_no, int(fid), polys) for fid, polys in features.items()]
    return spark.createDataFrame(rows, f"layer int, fid long, geom {GEOM}")
