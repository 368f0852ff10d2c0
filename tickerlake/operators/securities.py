"""What is known about a security across sources, and what an industry's securities are worth over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.functions import json as J
from tickerlake.operators.audits import listing_answers, normalise_symbol

LISTED = ("figi", "description", "type")
COMPANY = ("name", "industry", "exchange")


def security_master(api: DataFrame, companies: DataFrame, watchlist: DataFrame, exchanges: DataFrame) -> DataFrame:
    """One row per ticker found in a listing, a company profile or the watchlist.

    A ticker is a symbol in upper case without white space around it; ``spellings`` lists the symbols as they were found.
    The listing answer received last describes the security, and the profile received last its company. Tickers that are
    NULL or empty are left out. Each source is reduced to one row per spelling before anything is shuffled.
    """
    fields = "struct<symbol:string," + ",".join(f"{c}:string" for c in LISTED) + ">"
    items = listing_answers(api).select("received_at", "response_id", F.posexplode(J.elements("body", fields)).alias("pos", "item"))
    listed = items.select(F.col("item.symbol").alias("symbol"), F.struct("received_at", "response_id", -F.col("pos"), *[f"item.{c}" for c in LISTED]).alias("listing"))
    profiles = companies.select("symbol", F.struct("last_received_at", "last_response_id", *COMPANY).alias("profile"))
    entries = watchlist.select("symbol", F.lit(True).alias("watched"))
    found = listed.unionByName(profiles, allowMissingColumns=True).unionByName(entries, allowMissingColumns=True)
    master = found.withColumn("ticker", normalise_symbol("symbol")).where("ticker <> ''").groupBy("ticker").agg(
        F.max("listing").alias("l"), F.max("profile").alias("p"), F.max("watched").alias("watched"), F.array_sort(F.collect_set("symbol")).alias("spellings"))
    codes = exchanges.select(F.col("name").alias("exchange"), F.col("code").alias("exchange_code"))
    return master.select("ticker", F.col("l").isNotNull().alias("listed"), F.coalesce("watched", F.lit(False)).alias("watched"),
                         *[F.col(f"l.{c}") for c in LISTED], *[F.col(f"p.{c}") for c in COMPANY], "spellings").join(
        F.broadcast(codes), "exchange", "left").select("ticker", "listed", "watched", *LISTED, *COMPANY, "exchange_code", "spellings")


def industry_index(companies: DataFrame, bars: DataFrame) -> DataFrame:
    """A price index of each industry, weighted by market value: 100 on its first day with a close.

    A company counts with its last close above 0 times its shares outstanding. Its first close joins the market value but
    never moves the level. Closes are reduced to how much they change the industry's value on their day, so days on
    which a company has no close take no rows.
    """
    held = companies.where("symbol is not null and industry is not null and shareOutstanding > 0").select("symbol", "industry", "shareOutstanding")
    values = bars.where("close > 0").join(held, "symbol").select("symbol", "industry", "day", (F.col("close") * F.col("shareOutstanding")).alias("value"))
    before = F.lag("value").over(Window.partitionBy("symbol", "industry").orderBy("day"))
    days = values.withColumn("before", before).groupBy("industry", "day").agg(
        F.count_if(F.col("before").isNull()).alias("joined"), F.coalesce(F.sum(F.expr("if(before is null, value, null)")), F.lit(0.0)).alias("joined_value"),
        F.coalesce(F.sum(F.col("value") - F.col("before")), F.lit(0.0)).alias("move"))

    by_day = Window.partitionBy("industry").orderBy("day")
    worth = days.select("industry", "day", "move", F.sum("joined").over(by_day).alias("companies"),
                        F.sum(F.col("joined_value") + F.col("move")).over(by_day).alias("market_value"))
    growth = worth.withColumn("growth", F.coalesce(F.log1p(F.col("move") / F.lag("market_value").over(by_day)), F.lit(0.0)))
    return growth.select("industry", "day", "companies", "market_value", (100 * F.exp(F.sum("growth").over(by_day))).alias("level"))
