"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.words import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two node columns, ``a`` and ``b``; the result has ``node`` and
    ``component``, one row for each node that has a link.  Each round hangs the
    larger neighbours of a node, then its smaller ones, on the smallest of them
    (the "large star, small star" scheme), until every node hangs on its
    component's smallest.  No node's neighbours are gathered in one place, and
    each round ends in a written table.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        hung = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        hung = hung.where("node != low").distinct()
        least = hung.groupBy("node").agg(F.min("low").alias("least"))
        moved = hung.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = saved(moved.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("low").alias("component"))
        before = now
