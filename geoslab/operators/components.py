"""Connected components of a graph held as an edge DataFrame.

Hook-and-jump (Shiloach-Vishkin style): every node points at a smaller
node; pointer jumping flattens the trees, then roots of neighbouring trees
hook onto the smaller root.  Rounds grow with log of the component size, not
with its diameter, and every round is a join or an aggregate keyed by node,
so no component is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslab.session import checkpoint_dir, materialize


def _jump(parent: DataFrame) -> DataFrame:
    """Flatten parent pointers until every node points at its root."""
    while True:
        p2 = parent.select(F.col("node").alias("pn"), F.col("parent").alias("pp"))
        nxt = (parent.join(p2, F.col("parent") == F.col("pn"))
               .select("node", F.col("pp").alias("parent"), (F.col("pp") != F.col("parent")).alias("moved")))
        nxt = materialize(nxt, "cc-jump")
        if nxt.filter("moved").limit(1).count() == 0:
            return nxt.select("node", "parent")
        parent = nxt.select("node", "parent")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id in the component.

    ``nodes``: column ``node`` (long).  ``edges``: columns ``src``, ``dst``.
    Nodes without edges are their own component.
    """
    checkpoint_dir(nodes.sparkSession)
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    e = materialize(e, "cc-edges")
    first = e.groupBy("src").agg(F.min("dst").alias("m"))
    parent = (nodes.select("node").distinct().join(first, F.col("node") == F.col("src"), "left")
              .select("node", F.least(F.col("node"), F.coalesce("m", F.col("node"))).alias("parent")))
    parent = materialize(parent, "cc-parent")
    while True:
        parent = _jump(parent)
        a = parent.select(F.col("node").alias("src"), F.col("parent").alias("ps"))
        b = parent.select(F.col("node").alias("dst"), F.col("parent").alias("pd"))
        cross = (e.join(a, "src").join(b, "dst").filter(F.col("ps") != F.col("pd"))
                 .select(F.greatest("ps", "pd").alias("root"), F.least("ps", "pd").alias("to")))
        hooks = materialize(cross.groupBy("root").agg(F.min("to").alias("to")), "cc-hooks")
        if hooks.limit(1).count() == 0:
            return parent.select("node", F.col("parent").alias("component"))
        parent = (parent.join(hooks, F.col("node") == F.col("root"), "left")
                  .select("node", F.coalesce("to", F.col("parent")).alias("parent")))
        parent = materialize(parent, "cc-parent")
