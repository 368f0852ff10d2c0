"""Connected components by alternating large-star and small-star steps.

Each step replaces the edges of a node by edges to the least node that it
knows, and both keep components whole. No step gathers a node's neighbours in
one task: only their minimum is aggregated, and joins on hub nodes are left to
adaptive execution to split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import spool


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = spool(both.groupBy("node").agg(F.min("other").alias("least")), "least")
    linked = both.join(least, "node").where("other > node")
    return linked.select(F.col("other").alias("high"), F.least("node", "least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = spool(edges.groupBy("high").agg(F.min("low").alias("least")), "least")
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.toDF("high", "low").union(moved)


def connected_components(edges: DataFrame) -> DataFrame:
    """Least node of the component of every other node in it: columns ``node`` and ``component``.

    ``edges`` has two columns of node ids. Order, repeats, loops and null ends don't
    matter; nodes without a link to another node are not returned.
    """
    pairs = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    state, pairs = None, spool(pairs.distinct(), "edges")
    while True:
        pairs = spool(_small_star(spool(_large_star(pairs).distinct(), "edges")).distinct(), "edges")
        before, state = state, pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return pairs.toDF("node", "component")
