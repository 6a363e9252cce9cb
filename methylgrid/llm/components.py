"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Returns ``node, root`` for every node that has a
    link to another one.  Each pass hangs a node's neighbours under the
    smallest of them, so path lengths shrink geometrically; each pass is
    written to the checkpoint folder, so a lost executor costs one pass only.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    )
    state = _signature(edges)
    while True:
        both = edges.union(edges.select("parent", "node"))
        lows = both.groupBy("node").agg(F.min("parent").alias("low"))
        outer = (
            both.join(lows, "node").where("parent > node")
            .select(F.col("parent").alias("node"), F.least("node", "low").alias("parent")).distinct()
        )
        lows = outer.groupBy("node").agg(F.min("parent").alias("low"))
        inner = outer.join(lows, "node").where("parent > low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        edges = materialize(inner.union(lows).distinct())
        before, state = state, _signature(edges)
        if state == before:
            roots = edges.select("parent").distinct()
            return edges.select("node", F.col("parent").alias("root")).union(roots.select("parent", "parent"))


def _signature(edges: DataFrame) -> tuple:
    """A count and an order-free hash that tell whether a pass changed anything."""
    code = F.xxhash64("node", "parent")
    return tuple(edges.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 24))).first())
