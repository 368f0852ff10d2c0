"""Readers for the feed's tables, one Parquet dataset per table under a base path.

Readers select only the columns a job needs so the Parquet scan prunes the
rest; filters applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WATCHLIST = "watchlist"
API_RESPONSES = "api_responses"
TOPIC_LOG = "topic_log"
EXCHANGES = "exchanges"
METRIC_CATALOG = "metric_catalog"

TOPIC_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")
TOPIC_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"
API_COLUMNS = (
    "response_id", "run_id", "dataset", "symbol", "endpoint", "params",
    "requested_at", "received_at", "status", "body",
)


def table_path(base: str, name: str) -> str:
    """Location of a table under a base path."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read a table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def watchlist(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WATCHLIST, "symbol", "position", "added_at", "note")


def api_responses(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, API_RESPONSES, *(columns or API_COLUMNS))


def topic_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TOPIC_LOG, *TOPIC_COLUMNS)


def exchanges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, EXCHANGES, "code", "name", "mic", "timezone", "currency", "country")


def metric_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, METRIC_CATALOG, "metric", "frequency", "position", "value_type")
