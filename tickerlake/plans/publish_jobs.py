"""Jobs on the publishing side: plan a fetch run, call the API, pack answers into messages.

``collect_and_publish`` turns one or more fetch runs' answers into
size-bounded topic messages and writes them to a folder that stands in for the
topic. ``publish_to_topic`` sends messages to a broker; ``paced`` slows them down.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import packing as P
from tickerlake.sources import tables as T
from tickerlake.sources.market_api import fetch
from tickerlake.sources.tables import TOPIC_SCHEMA
from tickerlake.sources.versions import replace_stored
from tickerlake.sources.workspace import job_folder

NEWS_LOOKBACK_DAYS = 7


def _utc_today():
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.current_timestamp()) / 86400).cast("int"))


def plan_requests(watchlist: DataFrame, as_of: date | str | None = None, exchange: str = "US") -> DataFrame:
    """The calls of one fetch run: the exchange listing, then four calls per distinct symbol.

    News asks for the ``NEWS_LOOKBACK_DAYS`` days ending on ``as_of`` (UTC
    today by default). No credential appears in any column.
    """
    spark = watchlist.sparkSession
    day = F.to_date(F.lit(str(as_of))) if as_of is not None else _utc_today()
    listing = spark.range(1).select(
        F.lit("stock_info").alias("dataset"),
        F.lit(None).cast("string").alias("symbol"),
        F.lit("/stock/symbol").alias("endpoint"),
        F.create_map(F.lit("exchange"), F.lit(exchange)).alias("params"),
    )
    sym = F.col("symbol")
    calls = F.array(
        F.struct(F.lit("company_info").alias("dataset"), F.lit("/stock/profile2").alias("endpoint"),
                 F.create_map(F.lit("symbol"), sym).alias("params")),
        F.struct(F.lit("basic_financial").alias("dataset"), F.lit("/stock/metric").alias("endpoint"),
                 F.create_map(F.lit("symbol"), sym, F.lit("metric"), F.lit("all")).alias("params")),
        F.struct(F.lit("price").alias("dataset"), F.lit("/quote").alias("endpoint"),
                 F.create_map(F.lit("symbol"), sym).alias("params")),
        F.struct(F.lit("news").alias("dataset"), F.lit("/company-news").alias("endpoint"),
                 F.create_map(
                     F.lit("symbol"), sym,
                     F.lit("from"), F.date_format(F.date_sub(day, NEWS_LOOKBACK_DAYS), "yyyy-MM-dd"),
                     F.lit("to"), F.date_format(day, "yyyy-MM-dd"),
                 ).alias("params")),
    )
    per_symbol = watchlist.select("symbol").distinct().select("symbol", F.inline(calls)).select(
        "dataset", "symbol", "endpoint", "params"
    )
    return listing.unionByName(per_symbol)


def request_plan(spark: SparkSession, base: str, as_of: date | str | None = None, exchange: str = "US") -> DataFrame:
    """The calls of one fetch run for the watchlist under ``base``."""
    return plan_requests(T.watchlist(spark, base), as_of, exchange)


def fetch_market_api(requests: DataFrame, transport, calls_per_second: float | None = None, partitions: int | None = None) -> DataFrame:
    """Call the API for a request plan in parallel; see ``sources.market_api.fetch``."""
    return fetch(requests, transport, calls_per_second=calls_per_second, partitions=partitions)


def _packed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Kept records, rejects and messages; the records are stored once, and everything is built from them."""
    records = replace_stored(P.answer_records(T.api_responses(spark, base)), job_folder(spark, "answer-records", base))
    kept, key_rejects = P.keyed_records(records)
    messages, size_rejects = P.pack_messages(kept)
    return kept, key_rejects.unionByName(size_rejects), messages


def published_topic(spark: SparkSession, base: str) -> str:
    """The folder that stands for the topic to which ``collect_and_publish`` writes."""
    return f"{job_folder(spark, 'published-topic', base)}/{T.TOPIC_LOG}.parquet"


def collect_and_publish(spark: SparkSession, base: str, messages_per_second: float | None = None) -> DataFrame:
    """Pack every fetch run's usable answers into size-bounded, labelled messages and publish them.

    ``messages_per_second`` slows publishing down to what readers of the topic can take. Returns the messages.
    Rejected records are listed by ``pack_rejects``.
    """
    messages = replace_stored(_packed(spark, base)[2], job_folder(spark, "messages", base))
    publish_to_folder(paced(messages, messages_per_second) if messages_per_second else messages, published_topic(spark, base))
    return messages


def pack_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records the packer could not place: no key, a reserved key, or too large for any message."""
    return _packed(spark, base)[1]


def pack_roundtrip_check(spark: SparkSession, base: str) -> DataFrame:
    """Unpacking the packed messages returns every kept record; no message is too large."""
    kept, rejects, messages = _packed(spark, base)
    return P.roundtrip_check(kept, rejects, replace_stored(messages, job_folder(spark, "checked-messages", base)))


def paced(messages: DataFrame, messages_per_second: float, writers: int = 1) -> DataFrame:
    """The message values, handed on by ``writers`` tasks at no more than ``messages_per_second`` in all."""
    pause = writers / messages_per_second

    def hand_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield batch.slice(i, 1)
                time.sleep(pause)

    return messages.select("value").repartition(writers).mapInArrow(hand_on, "value string")


def publish_to_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Write message values to a Kafka topic without keys (needs the Kafka connector)."""
    (
        messages.select(F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append message values to a folder of topic records, a file stand-in for the topic.

    Each task writes one topic partition. Offsets go on after the greatest one in the folder.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], TOPIC_SCHEMA).write.mode("append").parquet(path)
    last = spark.read.schema(TOPIC_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    messages.select(
        F.lit("market").alias("topic"), F.spark_partition_id().alias("partition"),
        (place + F.lit(0 if last is None else last + 1)).alias("offset"), F.current_timestamp().alias("timestamp"), "value",
    ).write.mode("append").parquet(path)
