"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored


def _to_smallest(rows: DataFrame) -> DataFrame:
    """(node, near) with the smallest of each node's ``near`` values and the node itself."""
    smallest = rows.groupBy("node").agg(F.min("near").alias("least"))
    return rows.join(smallest, "node").withColumn("least", F.least("least", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    linked = _to_smallest(both).where("near > node")
    return linked.select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    linked = _to_smallest(down)
    moved = linked.select(F.col("near").alias("node"), F.col("least").alias("near"))
    own = linked.select("node", F.col("least").alias("near"))
    return moved.union(own).where("node <> near").distinct()


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` has two long columns ``node`` and ``near``; direction, repeated
    edges and loops don't matter. Returns ``node``, ``component``. Each step is one
    aggregate and one join on the edge table, so a node with very many edges is
    split like any skewed join key; the number of steps grows with the logarithm
    of the longest chain.
    """
    edges = stored(edges.select("node", "near").where("node <> near").distinct(), job, "edges")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), job, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return edges.select("node", F.col("near").alias("component")).union(roots)
