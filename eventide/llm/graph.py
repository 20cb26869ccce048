"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (a, b: longs); the
    component is one of its nodes.

    Every round merges each node into the least of its neighbours and itself
    and keeps the edges between the merged nodes. Ids should be hashes: then
    the graph shrinks by a constant share per round, whatever its shape."""
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    total = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = staged(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("node"), F.least("a", "b").alias("into")), "merged")
        if total is None:
            total = merged.select("node", F.col("into").alias("component"))
        else:
            step = merged.select(F.col("node").alias("component"), "into")
            total = total.join(step, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        total = staged(total, "components")
        to = lambda c: merged.select(F.col("node").alias(c), F.col("into").alias(f"{c}_into"))
        edges = staged(edges.join(to("a"), "a").join(to("b"), "b").where("a_into <> b_into")
                       .select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return total
