"""Streaming jobs over the topic, run as bounded drains for a given topic folder.

All jobs share one landing zone per topic folder, below the session's
shared checkpoint folder: the landing checkpoint, the raw zone and the board
tables. Re-running a job resumes from its checkpoint and adds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.sources.tables import TOPIC_LOG, table_path
from tickerlake.sources.topic import topic_file_stream
from tickerlake.sources.workspace import job_folder
from tickerlake.streaming import alerts as A
from tickerlake.streaming import boards as B
from tickerlake.streaming import landing as L

FILES_PER_BATCH = 16


def landing_zone(spark: SparkSession, base: str) -> L.LandingZone:
    """The landing zone for the topic stored under ``base``."""
    return L.LandingZone(job_folder(spark, "landing", base))


def _topic(spark: SparkSession, base: str) -> DataFrame:
    return topic_file_stream(spark, table_path(base, TOPIC_LOG), max_files_per_trigger=FILES_PER_BATCH)


def land_topic_stream(spark: SparkSession, base: str) -> DataFrame:
    """Land the topic through the landing stream; returns the landed records."""
    zone = landing_zone(spark, base)
    L.start_landing(_topic(spark, base), zone, available_now=True).awaitTermination()
    return L.read_raw(spark, zone)


def backfill_topic_landing(spark: SparkSession, base: str) -> DataFrame:
    """Land the whole backlog in one run that stops by itself; returns the landed records."""
    zone = landing_zone(spark, base)
    L.backfill(_topic(spark, base), zone)
    return L.read_raw(spark, zone)


def landed_topic_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejects written beside the raw zone by the landing stream."""
    zone = landing_zone(spark, base)
    L.backfill(_topic(spark, base), zone)
    return L.read_rejects(spark, zone)


def _board(spark: SparkSession, base: str, name: str) -> DataFrame:
    zone = landing_zone(spark, base)
    L.backfill(_topic(spark, base), zone)
    B.run_board(B.raw_stream(spark, zone), zone, name).awaitTermination()
    return B.read_board(spark, zone, name)


def stream_latest_quotes(spark: SparkSession, base: str) -> DataFrame:
    """The live board of newest quotes per symbol after consuming the topic."""
    return _board(spark, base, "latest_quotes")


def stream_message_counts(spark: SparkSession, base: str) -> DataFrame:
    """Landed messages and bytes per dataset and broker minute after consuming the topic."""
    return _board(spark, base, "message_counts")


def stream_range_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Quotes above the 52-week high or below the 52-week low last reported for their symbol, after consuming the topic."""
    zone = landing_zone(spark, base)
    L.backfill(_topic(spark, base), zone)
    A.run_alerts(B.raw_stream(spark, zone), zone).awaitTermination()
    return A.read_alerts(spark, zone)
