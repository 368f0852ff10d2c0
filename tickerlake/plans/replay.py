"""Replay recorded fetch runs, each to tables of its own.

A refresh overwrites the published tables, so it shows the last run only. A replay takes every run through all
steps again: its answers are packed into messages, these are published to the run's topic and landed from it, and
the tables are built from the run's own records. The run is part of the key in each step, so all runs go
through one set of Spark jobs and none changes another's rows. Replaying a run replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import DATASETS
from tickerlake.operators import messages as M
from tickerlake.operators import packing as P
from tickerlake.plans.feed_tables import record_tables
from tickerlake.sources import tables as T
from tickerlake.sources.versions import Parts, new_version
from tickerlake.sources.workspace import job_folder

TABLES = ("quarterly_financials", "yearly_financials", "basic_metrics", "company_profiles", "news_articles", "price_quotes", "stock_listing")


def to_topic(messages: DataFrame) -> DataFrame:
    """Messages as records of a topic for each run, with a partition for each dataset and the chunk number as offset."""
    return messages.select(
        "run_id", F.concat(F.lit("run-"), "run_id").alias("topic"), F.array_position(F.array(*map(F.lit, DATASETS)), F.col("dataset")).cast("int").alias("partition"),
        F.col("chunk_no").cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"), "value")


def replay(spark: SparkSession, base: str, *runs: int) -> dict[str, DataFrame]:
    """Replay the named runs, or all, and store their tables; other runs stay as they are.

    Returns the stored rows of all runs replayed so far: the tables in ``TABLES``, ``answers``, ``topic``, ``records``
    and ``rejects``. Readers see a run's old rows until all its new ones are stored. Records that can't be published are listed
    in ``rejects`` with the reason.
    """
    stored, version, schemas = Parts(job_folder(spark, "replays", base), "run_id"), new_version(), {}
    api = T.api_responses(spark, base)
    if runs:
        api = api.where(F.col("run_id").isin(*runs))

    def store(df: DataFrame, table: str) -> DataFrame:
        schemas[table] = df.schema
        return stored.write(df, table, version)

    kept, unnamed = P.keyed_records(store(P.answer_records(api), "answers"))
    messages, too_large = P.pack_messages(kept)
    topic = store(to_topic(messages), "topic")
    store(unnamed.unionByName(too_large), "rejects")
    landed = M.classify_topic_records(topic).where("reason is null")
    records = store(M.unpack_entries(landed, "run_id", "dataset", "chunk_no"), "records")
    for name, table in record_tables(spark, base, records, owner="run_id").items():
        store(table, name)
    stored.publish(spark.createDataFrame([(r,) for r in runs], "run_id bigint") if runs else api.select("run_id"), version)
    return {table: stored.read(spark, table, schema) for table, schema in schemas.items()}


def replay_runs_to_tables(spark: SparkSession, base: str) -> DataFrame:
    """Replay all recorded runs and count the rows of each run, table and symbol."""
    stored = replay(spark, base)
    counts = [stored[name].groupBy("run_id", F.lit(name).alias("table_name"), "symbol").agg(F.count("*").alias("row_count")) for name in TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
