"""Companies most like each other: nearest neighbours within an industry by standardised measures.

An industry's companies are dealt to blocks by their first measure. A company's neighbours in its own block tell how far
away any closer one can be, so it visits only the other blocks within that distance. All neighbours are found, and no
task compares more than a block with its visitors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MEASURES = ("peTTM", "pbQuarterly", "psTTM", "roeTTM", "netProfitMarginTTM")
BLOCK = 2000
"""Companies in a block, at most."""
AT_ONCE = 500
"""Visitors compared with a block at once."""
NEIGHBOUR = "symbol string, industry string, peer string, distance double"


def standardised(companies: DataFrame, measures=MEASURES) -> DataFrame:
    """``symbol, industry, point``: each measure less its mean, divided by its population standard deviation; 0 if all are equal."""
    stats = companies.agg(*[f(m).alias(f"{n}_{m}") for m in measures for n, f in (("mean", F.mean), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    parts = [F.lit(0.0) if stats[f"low_{m}"] == stats[f"high_{m}"] else (F.col(m) - stats[f"mean_{m}"]) / stats[f"dev_{m}"] for m in measures]
    return companies.select("symbol", "industry", F.array(*parts).alias("point"))


def nearest_peers(points: DataFrame, count: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``count`` nearest other companies of each company in its industry: ``symbol, rank, peer, industry, distance``.

    Ties go to the peer that comes first in binary order. Symbols are unique.
    """
    def search(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("symbol")
        names, places = members["symbol"].to_numpy(), np.array(members["point"].tolist())
        found = []
        for i in range(0, len(visitors) if len(members) else 0, AT_ONCE):
            some = visitors.iloc[i:i + AT_ONCE]
            distance = np.sqrt(((np.array(some["point"].tolist())[:, None] - places) ** 2).sum(axis=2))
            distance[some["symbol"].to_numpy()[:, None] == names] = np.inf
            order = np.argsort(distance, axis=1, kind="stable")[:, :count]
            found.append(pd.DataFrame({"symbol": np.repeat(some["symbol"].to_numpy(), order.shape[1]), "industry": np.repeat(some["industry"].to_numpy(), order.shape[1]),
                                       "peer": names[order].ravel(), "distance": np.take_along_axis(distance, order, axis=1).ravel()}))
        found = pd.concat(found) if found else pd.DataFrame(columns=["symbol", "industry", "peer", "distance"])
        return found[np.isfinite(found["distance"].astype(float))]

    own = Window.partitionBy("industry")
    place, size = F.row_number().over(own.orderBy(F.col("point")[0], "symbol")) - 1, F.count("*").over(own)
    members = points.withColumn("block", F.floor(place * F.ceil(size / block) / size)).checkpoint()
    key = ["industry", "block"]
    renewed = lambda df: df.select(*[F.col(c).alias(c) for c in members.columns])  # else both sides of the search would have the same columns
    within = lambda visitors: renewed(visitors).groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(search, NEIGHBOUR)

    reach = within(members).groupBy("symbol").agg(F.when(F.count("*") == count, F.max("distance") * (1 + 1e-9)).otherwise(float("inf")).alias("reach"))
    blocks = members.groupBy(*key).agg(F.min(F.col("point")[0]).alias("low"), F.max(F.col("point")[0]).alias("high"))
    at = F.col("point")[0]
    visitors = members.drop("block").join(reach, "symbol").join(blocks, "industry").where((at + F.col("reach") >= F.col("low")) & (at - F.col("reach") <= F.col("high")))
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy("distance", "peer"))
    return within(visitors).withColumn("rank", rank).where(F.col("rank") <= count).select("symbol", "rank", "peer", "industry", "distance")
