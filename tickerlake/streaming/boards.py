"""Streaming views maintained from the landed raw zone.

The landing stream has already dropped redelivered copies, so these streams
read the raw zone as a file stream and keep only small keyed state: the
newest quote per symbol, and counters per dataset and broker minute. After each
micro-batch, only the rows that it changed are added to the board's files;
a reader takes the last row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.functions.dates import minute_utc
from tickerlake.operators.messages import unpack_entries
from tickerlake.operators.tables import QUOTE_FIELDS, metrics_text
from tickerlake.streaming.landing import RAW_SCHEMA, LandingZone


def raw_stream(spark: SparkSession, zone: LandingZone, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed records as a file stream over the raw zone's ``dataset=`` folders.

    Only files inside a dataset partition are read, so a stray file at the
    zone's top level can never enter the stream without its partition value.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("basePath", zone.raw)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{zone.raw}/dataset=*")


def latest_quote_board(landed: DataFrame) -> DataFrame:
    """Aggregate landed price messages into the newest quote per symbol.

    Entries whose metrics is a non-empty object count; the record with the
    greatest (timestamp, partition, offset) wins, so a late record never
    replaces a newer one.
    """
    prices = landed.filter(F.col("dataset") == "price")
    entries = unpack_entries(prices, "partition", "offset", "timestamp")
    metrics = metrics_text()
    quote = J.parse(metrics, QUOTE_FIELDS)
    usable = entries.filter(F.size(J.as_object_map(metrics)) > 0).select(
        "symbol", "partition", "offset", "timestamp",
        *[quote.getField(c).alias(c) for c in ("c", "h", "l", "o", "pc")],
        F.timestamp_seconds(quote.getField("t")).alias("quote_time"),
    )
    order = F.struct("timestamp", "partition", "offset")
    row = F.struct("c", "h", "l", "o", "pc", "quote_time", "offset", "partition")
    return usable.groupBy("symbol").agg(F.max_by(row, order).alias("q")).select(
        "symbol", "q.c", "q.h", "q.l", "q.o", "q.pc", "q.quote_time", "q.offset", "q.partition"
    )


def message_counts(landed: DataFrame) -> DataFrame:
    """Messages, bytes and largest message per dataset and UTC minute of broker time."""
    size = F.octet_length("value").cast("bigint")
    return landed.groupBy("dataset", minute_utc("timestamp").alias("minute")).agg(
        F.count("*").alias("messages"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("max_bytes"),
    )


BOARDS = {
    "latest_quotes": (latest_quote_board, ("symbol",), "symbol string, c double, h double, l double, o double, pc double, "
                      "quote_time timestamp, offset bigint, partition int"),
    "message_counts": (message_counts, ("dataset", "minute"), "dataset string, minute timestamp, messages bigint, bytes bigint, max_bytes bigint"),
}
"""View, key and columns of each board."""


def run_board(landed: DataFrame, zone: LandingZone, name: str, available_now: bool = True):
    """Keep a board up to date with the landed records.

    Rows carry the number of the micro-batch that wrote them. A batch that runs again after a failure adds the same
    rows under the same number, so nothing is lost or counted twice.
    """
    def store(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(zone.table(name))

    writer = BOARDS[name][0](landed).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", zone.checkpoint(f"{name}-changes"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_board(spark: SparkSession, zone: LandingZone, name: str) -> DataFrame:
    """The current rows of a board: of each key, those of the last batch that changed it."""
    _, keys, schema = BOARDS[name]
    rows = spark.createDataFrame([], schema + ", batch bigint")
    rows.write.mode("append").parquet(zone.table(name))
    row = F.struct(*[c for c in rows.columns if c not in (*keys, "batch")])
    stored = spark.read.schema(rows.schema).parquet(zone.table(name))
    return stored.groupBy(*keys).agg(F.max_by(row, "batch").alias("row")).select(*keys, "row.*")
