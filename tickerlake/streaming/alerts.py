"""Alerts for quotes outside the 52-week range that was last reported for their symbol.

Each micro-batch adds its quotes and reported ranges to a store and judges its quotes. If it brings a range that belongs before
quotes judged earlier, these are judged again; the last judgement of a quote counts. So the alerts don't depend on how
the topic is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.functions import json as J
from tickerlake.operators.messages import unpack_entries
from tickerlake.operators.tables import QUOTE_FIELDS, metrics_text
from tickerlake.sources.versions import Parts, new_version
from tickerlake.streaming.landing import LandingZone

FACTS = "partition int, offset bigint, timestamp timestamp, symbol string, c double, high double, low double, batch bigint"
RANGE_FIELDS = "struct<metric:struct<`52WeekHigh`:double,`52WeekLow`:double>>"


def quotes_and_ranges(landed: DataFrame) -> DataFrame:
    """Quotes with a price ``c`` and a time above 0, and reported ranges with a ``high``, a ``low`` or both."""
    entries = unpack_entries(landed.where("dataset in ('price', 'basic_financial')"), "partition", "offset", "timestamp", "dataset")
    quote, reported = J.parse(metrics_text(), QUOTE_FIELDS), J.parse(metrics_text(), RANGE_FIELDS).getField("metric")
    is_quote = F.col("dataset") == "price"
    return entries.select(
        "partition", "offset", "timestamp", "symbol", F.when(is_quote & (quote.getField("t") > 0), quote.getField("c")).alias("c"),
        F.when(~is_quote, reported.getField("52WeekHigh")).alias("high"), F.when(~is_quote, reported.getField("52WeekLow")).alias("low"),
    ).where("coalesce(c, high, low) is not null")


def judge(facts: DataFrame) -> DataFrame:
    """Quotes with the last ``high`` and ``low`` reported before them in their partition.

    A message names a symbol once, so no symbol has more facts than its partition has messages.
    """
    before = Window.partitionBy("partition", "symbol").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    last = {c: F.last(c, ignorenulls=True).over(before) for c in ("high", "low")}
    return facts.withColumns(last).where("c is not null")


def run_alerts(landed: DataFrame, zone: LandingZone):
    """Judge the quotes of newly landed records. A batch that runs again after a failure replaces its own rows."""
    spark, stored = landed.sparkSession, Parts(zone.table("range_alerts"), "batch")
    schema = spark.createDataFrame([], FACTS).schema

    def judge_batch(batch: DataFrame, number: int) -> None:
        version, numbered = new_version(), F.lit(number).cast("bigint")
        new = stored.write(quotes_and_ranges(batch).withColumn("batch", numbered), "facts", version)
        touched = new.groupBy("partition", "symbol").agg(F.min("offset").alias("first"))
        earlier = stored.read(spark, "facts", schema).where(F.col("batch") != number)
        judged = judge(earlier.unionByName(new).join(touched, ["partition", "symbol"])).where("offset >= first")
        stored.write(judged.drop("first").withColumn("batch", numbered), "judged", version)
        stored.publish(spark.createDataFrame([(number,)], "batch bigint"), version)

    writer = landed.writeStream.foreachBatch(judge_batch).option("checkpointLocation", zone.checkpoint("range_alerts"))
    return writer.trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, zone: LandingZone) -> DataFrame:
    """One row for each quote and bound that it breaks; ``kind`` is high or low, ``bound`` the value broken."""
    judged = Parts(zone.table("range_alerts"), "batch").read(spark, "judged", spark.createDataFrame([], FACTS).schema)
    last = judged.groupBy("partition", "offset", "symbol").agg(F.max_by(F.struct("timestamp", "c", "high", "low"), "batch").alias("q")).select(
        "partition", "offset", "symbol", "q.*")
    bounds = F.array(F.struct(F.lit("high").alias("kind"), F.col("high").alias("bound")), F.struct(F.lit("low").alias("kind"), F.col("low").alias("bound")))
    broken = last.select("*", F.inline(bounds)).where("kind = 'high' and c > bound or kind = 'low' and c < bound")
    return broken.select("partition", "offset", "timestamp", "symbol", "kind", "c", "bound")
