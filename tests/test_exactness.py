"""Results on small made-up rows where a shortcut would lose or change data."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.operators import audits, graph, history
from tickerlake.plans import stream_jobs
from tickerlake.sources.tables import TOPIC_LOG, table_path, topic_log


@pytest.mark.parametrize("parts", [0, 5])
def test_stream_reads_a_topic_stored_as_one_file_or_as_part_files(spark, sf001, scratch, parts):
    target = table_path(scratch, TOPIC_LOG)
    if parts:
        topic_log(spark, sf001).repartition(parts).write.parquet(target)
    else:
        shutil.copyfile(table_path(sf001, TOPIC_LOG), target)
    landed = stream_jobs.land_topic_stream(spark, scratch)
    keys = lambda df: {tuple(r) for r in df.select("partition", "offset").collect()}
    rejected = keys(stream_jobs.landed_topic_rejects(spark, scratch))
    assert keys(landed) and keys(landed) | rejected == keys(topic_log(spark, sf001))
    assert stream_jobs.stream_message_counts(spark, scratch).agg(F.sum("messages")).first()[0] == landed.count()


def test_components_of_a_long_chain(spark):
    names = [f"T{i:03}" for i in range(30)]
    items = [(i, 0, f"{a},\t{b} ") for i, (a, b) in enumerate(zip(names, names[1:]))]
    rows = graph.connected_components(spark.createDataFrame(items, "response_id long, pos int, related string")).collect()
    assert {(r.symbol, r.component, r.size) for r in rows} == {(n, "T000", 30) for n in names}


def test_history_keeps_values_of_a_null_symbol(spark):
    row = (None, "eps", date(2024, 2, 1), 1.5, datetime(2024, 3, 1), 7)
    seen = spark.createDataFrame([row], "symbol string, metric string, period date, v double, received_at timestamp, response_id long")
    wide = history.financials_wide(history.merge_financial_cells(seen), ["eps"])
    assert [tuple(r) for r in wide.collect()] == [(None, date(2024, 1, 1), 1.5)]


def test_json_kinds(spark):
    cases = {'\n{"a":1}': "object", ' \t[1, {"b":2}]\r\n': "array", '{"a":1} junk': None, "{'a':1}": None, '{"a":1,"a":2}': "object",
             "[1] [2]": None, '1,"x":2': None, "12": "number", '"s"': "string", "{": None, "": None, "null": "null", "{}": "object"}
    df = spark.createDataFrame([(c,) for c in cases], "text string").select("text", J.json_kind("text"))
    assert dict(map(tuple, df.collect())) == cases


def test_symbols_and_keys(spark):
    df = spark.createDataFrame([(" abc\t",), ("ABC",), (None,), ("x",), ("x",)], "symbol string")
    assert df.select(audits.normalise_symbol("symbol")).distinct().count() == 3
    counts = audits.key_counts(df, "symbol")
    assert tuple(audits.key_summary(counts, "k").first()) == ("k", 5, 3, 1, 1)
    assert {tuple(r) for r in audits.key_faults(counts, "k").collect()} == {("k", None, 1), ("k", df.groupBy("symbol").count().where("count > 1").first()[0], 2)}
    assert tuple(audits.key_summary(counts.limit(0), "k").first()) == ("k", 0, 0, 0, 0)
