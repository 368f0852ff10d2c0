"""Join rows to the facts known before and after them in time.

A fact is a row that holds from its time on, such as a quote or a report. Each
symbol's time is cut into spans, which are spread over tasks, so a symbol that
holds a large share of all rows keeps no task busy alone. Within a span, rows find their facts by
one sort. The first and last fact of every span are carried to the spans around it, through a
table of one row per symbol and span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_neighbours(rows: DataFrame, facts: DataFrame, span: float) -> DataFrame:
    """Add ``before`` and ``after`` to rows: the last fact at or before a row's time, and the first one later.

    Both tables have ``symbol`` and a number ``time``; spans are ``span`` long. Facts come as a struct of
    ``time`` and their other columns, by which facts of one time are ordered. Rows without symbol, time or
    such a fact get NULL. No row is dropped or repeated.
    """
    fact = F.struct("time", *[c for c in facts.columns if c not in ("symbol", "time")])
    known = facts.where(F.col("symbol").isNotNull() & F.col("time").isNotNull()).select("symbol", "time", fact.alias("fact"))
    own = rows.select("symbol", "time", F.struct(*rows.columns).alias("row"))
    both = own.unionByName(known, allowMissingColumns=True).withColumn("span", F.floor(F.col("time") / span)).checkpoint()

    ends = both.groupBy("symbol", "span").agg(F.min("fact").alias("first"), F.max("fact").alias("last"))
    spans = Window.partitionBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        F.col("symbol").alias("of"), F.col("span").alias("in"),
        F.max("last").over(spans.orderBy("span")).alias("earlier"), F.min("first").over(spans.orderBy(F.desc("span"))).alias("later"))

    is_row = F.col("row").isNotNull()
    within = Window.partitionBy("symbol", "span").rowsBetween(Window.unboundedPreceding, 0)
    last = lambda *order: F.last("fact", ignorenulls=True).over(within.orderBy(*order))
    placed = both.select("*", last("time", is_row, "fact").alias("before"), last(F.desc("time"), ~is_row, F.desc("fact")).alias("after")).where(is_row)
    joined = placed.join(carried, F.col("symbol").eqNullSafe(F.col("of")) & F.col("span").eqNullSafe(F.col("in")), "left")
    dated = lambda here, beyond: F.when(F.col("time").isNotNull(), F.coalesce(here, beyond)).alias(here)
    return joined.select("row.*", dated("before", "earlier"), dated("after", "later"))
