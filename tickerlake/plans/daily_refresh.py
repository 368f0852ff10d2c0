"""Keep the published tables up to date day by day, without parsing again what has not changed.

A full refresh parses every current record. Here, newly landed messages are unpacked once, and a record is parsed once, when
it first becomes a symbol's current record at the end of a day. The rows made from it are stored with the message that it came
from, so the tables of any day are the stored rows of the records that were current then. A message that arrives
late changes its own day and those after it.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import messages as M
from tickerlake.operators import snapshots as S
from tickerlake.plans.feed_tables import record_tables
from tickerlake.plans.stream_jobs import backfill_topic_landing, landing_zone
from tickerlake.sources import tables as T
from tickerlake.sources.versions import Parts, new_version
from tickerlake.streaming.boards import raw_stream

TABLES = {
    "quarterly_financials": "basic_financial", "yearly_financials": "basic_financial", "basic_metrics": "basic_financial",
    "company_profiles": "company_info", "news_articles": "news", "price_quotes": "price", "stock_listing": "stock_info",
}
"""The tables, and the dataset that each is made from."""

ENTRIES = ("day date, category string, dataset string, chunk_no int, partition int, offset bigint, timestamp timestamp, "
           "symbol string, payload string, digest string, batch bigint")
STATES = "table_name string, origin struct<partition:int,offset:bigint>, symbol string, n_rows bigint, content string, refresh bigint"
RECORD = ["dataset", "symbol", "origin"]


def _unpack_new_messages(spark: SparkSession, base: str) -> DataFrame:
    """Land the topic, unpack what was landed since the last call, and return all entries unpacked so far."""
    zone = landing_zone(spark, base)
    stored = Parts(zone.table("entries"), "batch")

    def unpack(landed: DataFrame, batch: int) -> None:
        version = new_version()
        stored.write(S.entries_by_day(landed).withColumn("batch", F.lit(batch).cast("bigint")), "rows", version)
        stored.publish(spark.createDataFrame([(batch,)], "batch bigint"), version)

    backfill_topic_landing(spark, base)
    stream = raw_stream(spark, zone).writeStream.foreachBatch(unpack).option("checkpointLocation", zone.checkpoint("entries"))
    stream.trigger(availableNow=True).start().awaitTermination()
    return stored.read(spark, "rows", spark.createDataFrame([], ENTRIES).schema)


def refresh(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Bring the tables up to the last day of the topic; returns them by name, and ``changes`` with what each day changed.

    The rows of a refresh are seen once all of them are written. A refresh without new messages parses nothing.
    """
    entries = _unpack_new_messages(spark, base)
    versions = S.record_versions(entries)
    watched = M.restrict_to_watchlist(versions.where("dataset <> 'stock_info'"), T.watchlist(spark, base))
    versions = watched.unionByName(versions.where("dataset = 'stock_info'")).checkpoint()

    stored = Parts(f"{landing_zone(spark, base).root}/refreshed", "refresh")
    number, version = time.time_ns(), new_version()
    numbered = lambda df: df.withColumn("refresh", F.lit(number).cast("bigint"))
    known = numbered(versions.where("origin is not null").select(*RECORD).distinct())
    new = known.join(stored.read(spark, "records", known.schema), RECORD, "left_anti").checkpoint()
    records = entries.withColumn("origin", F.struct("partition", "offset")).join(new, RECORD, "left_semi").select(*RECORD, "payload").checkpoint()
    tables = {name: numbered(df) for name, df in record_tables(spark, base, records, owner="origin").items()}
    if not new.isEmpty():
        written = [numbered(S.row_digests(stored.write(df, name, version).drop("refresh"), "origin", "symbol").withColumn("table_name", F.lit(name)))
                   for name, df in tables.items()]
        stored.write(reduce(DataFrame.unionByName, written), "states", version)
        stored.write(new, "records", version)
        stored.publish(new.select("refresh"), version)

    states = stored.read(spark, "states", spark.createDataFrame([], STATES).schema).drop("refresh")
    made_from = F.broadcast(spark.createDataFrame(list(TABLES.items()), "table_name string, dataset string"))
    by_table = versions.join(made_from, "dataset").join(states, ["table_name", "symbol", "origin"], "left")
    current = versions.groupBy("dataset", "symbol").agg(F.max_by("origin", "day").alias("origin"))
    rows = {name: stored.read(spark, name, df.schema).join(current.where(F.col("dataset") == TABLES[name]), ["origin", "symbol"], "left_semi")
            .select([F.col(f"`{c}`") for c in df.columns if c not in ("origin", "refresh")]) for name, df in tables.items()}
    return rows | {"changes": S.table_changes(by_table)}


def refresh_changes(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the tables and list the symbols whose rows each day added, changed or removed."""
    return refresh(spark, base)["changes"]
