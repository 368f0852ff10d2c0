"""The news co-mention graph: connected components and PageRank.

An article's ``related`` field lists the tickers it mentions; tickers listed
together are linked. Both algorithms iterate DataFrame joins and
aggregates over an edge list (no adjacency list is ever collected into one
task or the driver) and cut lineage with reliable ``checkpoint()`` into the
session's checkpoint folder, so a lost executor only costs the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.audits import WHITE_SPACE

CHECK_EVERY = 5


def related_tickers(items: DataFrame) -> DataFrame:
    """``item`` id and the distinct trimmed, non-empty tickers of each item's related field.

    An item is one element of one answer, identified by (response_id, pos).
    """
    tickers = items.select(
        F.struct("response_id", "pos").alias("item"),
        F.explode(F.split(F.coalesce("related", F.lit("")), ",")).alias("t"),
    ).select("item", F.btrim("t", F.lit(WHITE_SPACE)).alias("symbol"))
    return tickers.filter(F.col("symbol") != "").distinct()


def comention_edges(items: DataFrame) -> DataFrame:
    """Undirected co-mention edges as directed pairs ``src, dst`` (both directions, once each).

    Pairs are formed within one related field, which lists the handful of
    tickers one article mentions.
    """
    t = related_tickers(items)
    pairs = t.alias("a").join(t.alias("b"), "item").select(
        F.col("a.symbol").alias("src"), F.col("b.symbol").alias("dst")
    )
    return pairs.filter(F.col("src") != F.col("dst")).distinct()


def _star_edges(items: DataFrame) -> DataFrame:
    """Edges linking each ticker of a related field to the field's smallest ticker (both ways).

    They span the same components as all pairs with linear size.
    """
    t = related_tickers(items)
    hub = t.groupBy("item").agg(F.min("symbol").alias("hub"), F.count("*").alias("n")).filter(F.col("n") > 1)
    spokes = t.join(hub, "item").filter(F.col("symbol") != F.col("hub")).select("symbol", "hub")
    return (
        spokes.select(F.col("symbol").alias("src"), F.col("hub").alias("dst"))
        .unionByName(spokes.select(F.col("hub").alias("src"), F.col("symbol").alias("dst")))
        .distinct()
    )


def _both(links: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """Two links ``src, dst`` for each row, between the named columns; repeats are dropped."""
    return links.select(F.inline(F.array(*[F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in (first, second)]))).distinct()


def _links_to_least(links: DataFrame) -> DataFrame:
    """Give each ``src`` the least of itself and the nodes it is linked to: ``src, dst, least``."""
    least = links.groupBy("src").agg(F.min(F.least("src", "dst")).alias("least"))
    return links.join(least, "src")


def connected_components(items: DataFrame) -> DataFrame:
    """``symbol, component, size``: component is the smallest ticker reachable from a node.

    Every round first links the larger neighbours of each node to the least node it knows, then the node itself and its
    smaller neighbours. Both steps keep components whole and shorten paths, so a long chain takes few rounds. Rounds stop when
    no link changes; every ticker is then linked to its component.
    """
    links = _star_edges(items).where("src > dst").checkpoint()
    while True:
        known = _links_to_least(_both(links, ("src", "dst"), ("dst", "src"))).where("dst > src")
        larger = known.select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct().checkpoint()
        after = _both(_links_to_least(larger), ("src", "least"), ("dst", "least")).where("src > dst").checkpoint()
        settled = after.join(links, ["src", "dst"], "left_anti").isEmpty() and links.join(after, ["src", "dst"], "left_anti").isEmpty()
        links = after
        if settled:
            break
    labels = _both(links, ("src", "dst"), ("dst", "dst"))
    sizes = labels.groupBy("dst").agg(F.count("*").alias("size"))
    return labels.join(sizes, "dst").select(F.col("src").alias("symbol"), F.col("dst").alias("component"), "size")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 200
) -> DataFrame:
    """``symbol, degree, rank``: the PageRank fixpoint over directed ``src, dst`` edges.

    rank(x) = (1 - d) / N + d * sum over in-neighbours y of rank(y) / degree(y).
    Every node has an out-edge, so ranks sum to 1. Iterates until the
    largest change is below ``tol``, checking every few rounds.
    """
    edges = edges.checkpoint()
    degree = edges.groupBy(F.col("src").alias("symbol")).agg(F.count("*").alias("degree")).checkpoint()
    n = degree.count()
    if n == 0:
        return degree.withColumn("rank", F.lit(None).cast("double"))
    teleport = (1.0 - damping) / n
    out_edges = edges.join(degree.withColumnRenamed("symbol", "src"), "src").select("src", "dst", "degree")
    ranks = degree.select("symbol", F.lit(1.0 / n).alias("rank"))
    for i in range(1, max_iter + 1):
        contrib = out_edges.join(ranks.withColumnRenamed("symbol", "src"), "src").groupBy(
            F.col("dst").alias("symbol")
        ).agg(F.sum(F.col("rank") / F.col("degree")).alias("s"))
        nxt = degree.select("symbol").join(contrib, "symbol", "left").select(
            "symbol", (F.lit(teleport) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank")
        )
        if i % CHECK_EVERY == 0 or i == max_iter:
            nxt = nxt.checkpoint()
            delta = nxt.join(ranks.withColumnRenamed("rank", "old"), "symbol").agg(
                F.max(F.abs(F.col("rank") - F.col("old")))
            ).first()[0]
            ranks = nxt
            if delta is None or delta < tol:
                break
            if i == max_iter:
                raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")
        else:
            ranks = nxt
    return degree.join(ranks, "symbol").select("symbol", "degree", "rank")
