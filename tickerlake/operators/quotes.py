"""Quotes from every recorded poll: latest quote, daily bars, daily returns, local trading day.

One symbol is polled all day and holds a large share of the quote rows, so
every cross-row step here is an aggregate with map-side partial results
(``max_by``/``min_by``/``max``/``min``) keyed finely enough to spread it; the
only window runs over one row per symbol and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.functions import json as J
from tickerlake.functions.dates import day_in_zone, utc_day_of_epoch
from tickerlake.operators.tables import QUOTE_FIELDS

PRICE_FIELDS = ("c", "d", "dp", "h", "l", "o", "pc")


def polled_quotes(api: DataFrame) -> DataFrame:
    """Quote answers with a numeric ``t`` > 0: ``symbol, response_id, received_at, c..pc, t``.

    A body that is not an object parses to NULL fields and is dropped with
    the ``t`` test, so no separate shape check is needed.
    """
    q = J.parse(F.col("body"), QUOTE_FIELDS)
    return (
        api.filter((F.col("dataset") == "price") & (F.col("status") == 200))
        .select("symbol", "response_id", "received_at", *[q.getField(c).alias(c) for c in PRICE_FIELDS], q.getField("t").alias("t"))
        .filter(F.col("t") > 0)
    )


def latest_quote_per_symbol(api: DataFrame) -> DataFrame:
    """The quote with the largest ``t`` per symbol; ties latest received_at, then larger response_id."""
    quotes = polled_quotes(api)
    order = F.struct("t", "received_at", "response_id")
    row = F.struct(*PRICE_FIELDS, "t", "response_id")
    return quotes.groupBy("symbol").agg(F.max_by(row, order).alias("q")).select(
        "symbol",
        *[F.col(f"q.{c}").alias(c) for c in PRICE_FIELDS],
        F.timestamp_seconds(F.col("q.t")).alias("quote_time"),
        F.col("q.response_id").alias("response_id"),
    )


def distinct_quotes(api: DataFrame) -> DataFrame:
    """One price ``c`` per symbol and quote time ``t``: that of the copy received last (ties larger response_id)."""
    quotes = polled_quotes(api).filter(F.col("c").isNotNull())
    return quotes.groupBy("symbol", "t").agg(F.max_by("c", F.struct("received_at", "response_id")).alias("c"))


def daily_quote_bars(api: DataFrame) -> DataFrame:
    """Daily open, high, low, close per symbol from polled quotes with a numeric ``c``.

    A re-polled quote (same symbol and ``t``) counts once. The day is the UTC date of ``t``.
    """
    return (
        distinct_quotes(api).withColumn("day", utc_day_of_epoch("t"))
        .groupBy("symbol", "day")
        .agg(
            F.min_by("c", "t").alias("open"),
            F.max("c").alias("high"),
            F.min("c").alias("low"),
            F.max_by("c", "t").alias("close"),
            F.count("*").alias("n_quotes"),
        )
    )


def quote_daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return against the symbol's previous day with a bar."""
    w = Window.partitionBy("symbol").orderBy("day")
    prev_close = F.lag("close").over(w)
    return bars.select(
        "symbol",
        "day",
        "close",
        F.lag("day").over(w).alias("prev_day"),
        prev_close.alias("prev_close"),
    ).withColumn(
        "ret",
        F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1),
    )


def quote_local_day(quotes: DataFrame, profiles: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Each quote's trading day in its exchange's zone, beside the UTC day.

    ``quotes`` holds ``symbol`` and epoch seconds ``t_seconds``. The exchange
    comes from the company profile; its zone from the exchange list matched
    by name, else UTC. The exchange list is a fixed reference table, so it is
    broadcast.
    """
    zones = exchanges.select(F.col("name").alias("exchange"), "timezone").dropDuplicates(["exchange"])
    with_exchange = quotes.join(profiles.select("symbol", "exchange"), "symbol", "left")
    with_zone = with_exchange.join(F.broadcast(zones), "exchange", "left").withColumn(
        "timezone", F.coalesce("timezone", F.lit("UTC"))
    )
    return with_zone.select(
        "symbol",
        "exchange",
        "timezone",
        utc_day_of_epoch("t_seconds").alias("utc_day"),
        day_in_zone("t_seconds", F.col("timezone")).alias("local_day"),
    )
