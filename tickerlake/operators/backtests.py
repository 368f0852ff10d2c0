"""What was known about a symbol at a time: fundamentals behind each day's price, and prices around each article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.functions.dates import SECONDS_PER_DAY, utc_day_of_timestamp
from tickerlake.operators.timeline import with_neighbours

RATIOS = {"pe": "epsTTM", "pb": "bookValuePerShareQuarterly", "ps": "revenuePerShareTTM"}
"""Valuation ratios and the snapshot metrics that divide the price."""
DAYS_A_SPAN = 30


def fundamentals_answers(api: DataFrame) -> DataFrame:
    """``symbol, received_at, response_id`` and the ``RATIOS`` metrics of answers with a non-empty metric object."""
    answers = api.where("dataset = 'basic_financial' and status = 200").where(J.is_json_object("body"))
    filled = F.size(J.parse("body", "struct<metric:map<string,string>>").getField("metric")) > 0
    fields = "struct<metric:struct<" + ",".join(f"{m}:double" for m in RATIOS.values()) + ">>"
    metric = J.parse("body", fields).getField("metric")
    return answers.where(filled).select("symbol", "received_at", "response_id", *[metric.getField(m).alias(m) for m in RATIOS.values()])


def valuation_history(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Each daily bar (``symbol, day, close``) valued with the last fundamentals received by the end of its UTC day.

    Later answers never change a row. A ratio is NULL where its metric is unknown or 0.
    """
    days = bars.select("symbol", "day", "close", F.unix_date("day").alias("time"))
    facts = fundamentals.withColumn("time", F.unix_date(utc_day_of_timestamp("received_at")))
    known = F.col("before")
    ratio = lambda metric: F.when(known[metric] != 0, F.col("close") / known[metric])
    return with_neighbours(days, facts, DAYS_A_SPAN).select(
        "symbol", "day", "close", known["response_id"].alias("response_id"), known["received_at"].alias("known_at"),
        *[known[m].alias(m) for m in RATIOS.values()], *[ratio(m).alias(name) for name, m in RATIOS.items()])


def news_price_moves(items: DataFrame, quotes: DataFrame) -> DataFrame:
    """The last quote before each symbol's article and the first one after it, and the move between them.

    ``items`` are news items, of which the last received one tells when an article was published; ``quotes``
    hold ``symbol, t, c`` with one price per time.
    """
    order = F.struct("received_at", "response_id", "pos")
    articles = items.groupBy("symbol", "id").agg(F.max_by("datetime", order).alias("time"))
    facts = quotes.select("symbol", F.col("t").alias("time"), "c")
    before, after = F.col("before"), F.col("after")
    return with_neighbours(articles, facts, SECONDS_PER_DAY).select(
        "symbol", "id", F.timestamp_seconds("time").alias("published"),
        F.timestamp_seconds(before["time"]).alias("before_time"), before["c"].alias("before_c"),
        F.timestamp_seconds(after["time"]).alias("after_time"), after["c"].alias("after_c"),
        F.when(before["c"] != 0, after["c"] / before["c"] - 1).alias("move"))
