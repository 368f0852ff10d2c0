"""The topic, and other tables that only grow, as streaming sources.

Offline, the topic is a folder of Parquet files with the topic's record
columns; ``maxFilesPerTrigger`` paces delivery the way a broker's
``maxOffsetsPerTrigger`` would. With a Kafka connector on the classpath the
same record columns come from ``kafka_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.sources.tables import TOPIC_SCHEMA


def topic_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream topic records from ``path``, a Parquet file, a folder of part files or a pattern for such."""
    return file_stream(spark, path, TOPIC_SCHEMA, max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of Parquet files as they are added.

    A plain path becomes a pattern that matches only itself, since Spark takes a plain path for a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = path.rstrip("/")
    return reader.parquet(path if set("*?[{") & set(path) else f"{path[:-1]}[{path[-1]}]")


def kafka_stream(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic as topic records (needs the Kafka connector jar)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value")
    )
