"""The landing stream over a topic split into several micro-batches equals the batch rules."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tickerlake.operators.messages import landed_records, topic_rejects
from tickerlake.sources.tables import TOPIC_SCHEMA, topic_log
from tickerlake.sources.topic import topic_file_stream
from tickerlake.streaming import boards as B
from tickerlake.streaming import landing as L


def test_split_stream_and_restart_land_each_record_once(spark, sf001, scratch):
    topic = topic_log(spark, sf001)
    folder = f"{scratch}/topic"
    for part in range(3):
        topic.filter(F.col("offset") % 3 == part).write.mode("overwrite").parquet(f"{folder}/part={part}")
    zone = L.LandingZone(f"{scratch}/zone")

    def run():
        stream = topic_file_stream(spark, f"{folder}/part=*", max_files_per_trigger=1)
        L.start_landing(stream, zone, available_now=True).awaitTermination()

    run()
    first = sorted(L.read_raw(spark, zone).collect())
    run()
    assert sorted(L.read_raw(spark, zone).collect()) == first
    expected = landed_records(topic).select(*L.read_raw(spark, zone).columns)
    assert first == sorted(expected.collect())
    landed_keys = {(r["partition"], r["offset"]) for r in first}
    reject_keys = {(r["partition"], r["offset"]) for r in L.read_rejects(spark, zone).collect()}
    all_keys = {(r["partition"], r["offset"]) for r in topic.select("partition", "offset").distinct().collect()}
    assert landed_keys | reject_keys == all_keys and not landed_keys & reject_keys
    assert reject_keys == {(r["partition"], r["offset"]) for r in topic_rejects(topic).collect()}


def test_a_batch_adds_only_the_rows_it_changes_to_a_board(spark, scratch):
    """All messages are made up for the test."""
    folder, zone = f"{scratch}/topic", L.LandingZone(f"{scratch}/zone")

    def send(offset, **prices):
        value = json.dumps({s: {"symbol": s, "metrics": {"c": c, "t": 5}} for s, c in prices.items()} | {"category": "price_1"})
        spark.createDataFrame([("t", 0, offset, datetime(2024, 5, 1, 12, offset), value)], TOPIC_SCHEMA).write.mode("append").parquet(folder)
        L.backfill(topic_file_stream(spark, f"{folder}/*.parquet"), zone)
        B.run_board(B.raw_stream(spark, zone), zone, "latest_quotes").awaitTermination()
        return {r.symbol: r.c for r in B.read_board(spark, zone, "latest_quotes").collect()}

    written = lambda: spark.read.parquet(zone.table("latest_quotes")).count()
    assert send(1, A=1.0, B=2.0, C=3.0) == {"A": 1.0, "B": 2.0, "C": 3.0} and written() == 3
    assert send(5, B=7.0) == {"A": 1.0, "B": 7.0, "C": 3.0} and written() == 4
    assert send(3, B=6.0, D=1.0) == {"A": 1.0, "B": 7.0, "C": 3.0, "D": 1.0}
