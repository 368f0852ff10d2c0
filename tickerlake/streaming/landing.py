"""Land the topic into an append-only raw zone partitioned by dataset.

The landing stream is stateless: each micro-batch classifies its records,
drops redelivered copies inside the batch, and anti-joins the rest against
the keys already landed in the same offset range (a pushed-down range filter
on the raw zone's ``offset`` column), then appends. Replaying a batch after a
failure, restarting from the checkpoint, or running a bounded backfill on
the same checkpoint therefore never lands a record twice, and no per-label
state is kept anywhere in the stream. Unlandable records go to a rejects
folder with their reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.messages import LANDED_COLUMNS, classify_topic_records

RAW_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, category string, chunk_no int, value string, dataset string"
)
REJECT_SCHEMA = "partition int, offset bigint, timestamp timestamp, reason string, value string"


@dataclass(frozen=True)
class LandingZone:
    """Folders of one landing pipeline: raw zone, rejects and stream checkpoints."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_checkpoints/{stream}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def read_raw(spark: SparkSession, zone: LandingZone) -> DataFrame:
    """The landed records (explicit schema, so an empty zone reads as an empty table)."""
    return spark.read.schema(RAW_SCHEMA).parquet(zone.raw).select(*LANDED_COLUMNS)


def read_rejects(spark: SparkSession, zone: LandingZone) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(zone.rejects)


def _not_yet_written(batch: DataFrame, spark: SparkSession, path: str, schema: str) -> DataFrame:
    bounds = batch.agg(F.min("offset"), F.max("offset")).first()
    if bounds[0] is None:
        return batch
    existing = (
        spark.read.schema(schema)
        .parquet(path)
        .filter(F.col("offset").between(bounds[0], bounds[1]))
        .select("partition", "offset")
    )
    return batch.join(existing, ["partition", "offset"], "left_anti")


def ensure_zone(spark: SparkSession, zone: LandingZone) -> None:
    """Create the raw and rejects folders so readers and the first batch find a table.

    The raw zone is created by an empty partitioned write, which leaves no
    data file outside a ``dataset=`` folder for the raw-zone streams to trip on.
    """
    spark.createDataFrame([], RAW_SCHEMA).write.mode("append").partitionBy("dataset").parquet(zone.raw)
    spark.createDataFrame([], REJECT_SCHEMA).write.mode("append").parquet(zone.rejects)


def land_batch(batch: DataFrame, epoch_id: int, zone: LandingZone) -> None:
    """Land one micro-batch: new landable records to the raw zone, the rest to rejects."""
    spark = batch.sparkSession
    classified = classify_topic_records(batch).persist()
    try:
        landed = (
            classified.filter(F.col("reason").isNull())
            .select(*LANDED_COLUMNS)
            .dropDuplicates(["partition", "offset"])
        )
        fresh = _not_yet_written(landed, spark, zone.raw, RAW_SCHEMA)
        fresh.write.mode("append").partitionBy("dataset").parquet(zone.raw)
        rejects = (
            classified.filter(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "reason", "value")
            .dropDuplicates(["partition", "offset"])
        )
        _not_yet_written(rejects, spark, zone.rejects, REJECT_SCHEMA).write.mode("append").parquet(zone.rejects)
    finally:
        classified.unpersist()


def start_landing(topic_stream: DataFrame, zone: LandingZone, available_now: bool = False, processing_time: str | None = None):
    """Start the landing stream; ``available_now`` drains the backlog and stops by itself."""
    spark = topic_stream.sparkSession
    ensure_zone(spark, zone)
    writer = topic_stream.writeStream.foreachBatch(lambda df, epoch: land_batch(df, epoch, zone)).option(
        "checkpointLocation", zone.checkpoint("landing")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def backfill(topic_stream: DataFrame, zone: LandingZone) -> None:
    """Land everything present in the topic in one bounded run, then stop."""
    query = start_landing(topic_stream, zone, available_now=True)
    query.awaitTermination()
