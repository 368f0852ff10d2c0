"""Stored tables: merges in batches, failed writes, publishing and exports. All rows are made up for the tests."""

import json
from datetime import date

import pytest
from made_up_feed import answer, feed
from pyspark.sql import functions as F

from tickerlake.operators import packing, series
from tickerlake.plans import answer_jobs, publish_jobs, refresh, stream_jobs
from tickerlake.sources import versions
from tickerlake.sources.tables import METRIC_CATALOG, table_path

MERGES = (answer_jobs.news_upsert, answer_jobs.upsert_company_dim, answer_jobs.quarterly_financials_history)


def quarters(*observations):
    return {"series": {"quarterly": {"eps": [{"period": p, "v": v} for p, v in observations]}}}


BATCHES = [
    [answer(1, "news", "A", [5, {"id": 3, "headline": "old", "summary": "a,b", "datetime": 86400}]),
     answer(2, "company_info", "A", {"name": "Old", "phone": "01"}),
     answer(3, "basic_financial", None, quarters(("2024-01-31", 1.0), ("2024-05-01", None)))],
    [answer(4, "news", "A", [{"id": 3, "headline": "new"}, {"id": 4}]), answer(5, "news", "A", {"id": 9}),
     answer(6, "company_info", "A", {"name": "New"}), answer(7, "company_info", "B", {"name": "B"}),
     answer(8, "basic_financial", None, quarters(("2024-01-31", 2.0), ("bad", 7.0)))],
]


@pytest.fixture
def base(spark, scratch):
    catalog = spark.createDataFrame([("eps", "quarterly", 1, "double")], "metric string, frequency string, position int, value_type string")
    catalog.write.parquet(table_path(scratch, METRIC_CATALOG))
    return scratch


def test_merging_batches_and_again_equals_the_final_state(spark, base):
    results = []
    for batch in BATCHES:
        feed(spark, base, batch)
        results = [{tuple(r) for r in merge(spark, base).collect()} for merge in MERGES]
    articles, companies, financials = results
    assert {(r[0], r[1], r[2], r[10].minute, r[11].minute) for r in articles} == {("A", 3, "new", 1, 4), ("A", 4, None, 4, 4)}
    assert {(r[0], r[8], r[9], r[-2]) for r in companies} == {("A", "New", None, 6), ("B", "B", None, 7)}
    assert financials == {(None, date(2024, 1, 1), 2.0), (None, date(2024, 4, 1), None)}
    assert results == [{tuple(r) for r in merge(spark, base).collect()} for merge in MERGES]


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch):
    latest = lambda rows: rows.groupBy("symbol").agg(F.max("c").alias("c"))
    merge = lambda rows: versions.merge_into_buckets(rows, scratch, ["symbol"], latest)
    files = lambda: {r[0] for r in versions.read_buckets(spark, scratch, "symbol string, c bigint").select(F.input_file_name()).distinct().collect()}
    start = spark.range(200).select(F.concat(F.lit("S"), "id").alias("symbol"), F.col("id").alias("c"))
    merge(start)
    before = files()
    merge(spark.createDataFrame([("S7", 900), (None, 5)], "symbol string, c bigint"))
    assert len(files() - before) == 2 and len(before - files()) <= 2
    with pytest.raises(Exception, match="made to fail"):
        versions.merge_into_buckets(start, scratch, ["symbol"], lambda rows: rows.withColumn("c", F.raise_error(F.lit("made to fail")).cast("bigint")))
    merge(start.limit(0))
    stored = {tuple(r) for r in versions.read_buckets(spark, scratch, "symbol string, c bigint").collect()}
    assert stored == {(f"S{i}", 900 if i == 7 else i) for i in range(200)} | {(None, 5)}


def test_a_failed_write_keeps_the_stored_table(spark, scratch):
    assert versions.read_current(spark, scratch) is None
    versions.replace_stored(spark.range(3), scratch)
    with pytest.raises(Exception, match="made to fail"):
        versions.replace_stored(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), scratch)
    assert versions.read_current(spark, scratch).count() == 3


def test_published_messages_can_be_landed(spark, base):
    feed(spark, base, [answer(1, "price", "A", {"c": 1}), answer(2, "price", "B", "\n{} "),
                       answer(3, "stock_info", None, [{"symbol": "A"}, {"symbol": None}, 7])])
    sent = []
    for _ in range(2):
        sent += [r.value for r in publish_jobs.collect_and_publish(spark, base).collect()]
        topic = publish_jobs.published_topic(spark, base).rpartition("/")[0]
        landed = [r.value for r in stream_jobs.land_topic_stream(spark, topic).collect()]
        assert len(sent) and sorted(landed) == sorted(sent)
    assert {r.reason for r in publish_jobs.pack_rejects(spark, base).collect()} == {"no_key"}
    assert publish_jobs.paced(spark.createDataFrame([(v,) for v in sent], "value string"), 100.0).count() == len(sent)


@pytest.mark.parametrize("extra", [0, 1])
def test_a_record_that_fits_exactly_is_packed(spark, extra):
    limit = 300
    room = limit - len('{"K0":"","category":"price_1"}') + extra
    kept = spark.createDataFrame([(1, "price", f"K{i}", json.dumps("x" * room)) for i in range(12)],
                                 "run_id long, dataset string, key string, record string")
    messages, rejects = packing.pack_messages(kept, max_bytes=limit)
    sizes = sorted((r.chunk_no, r.bytes) for r in messages.collect())
    # Keys K10 and K11 are a byte longer; of the others, nine find a label with a single digit.
    assert sizes == ([] if extra else [(i, limit) for i in range(1, 10)])
    assert rejects.count() == (12 if extra else 3)


def test_a_malformed_metric_leaves_the_others(spark):
    quarterly = {"eps": [{"period": "2024-01-31", "v": 1}, 5], "pb": "text", "ev": None, "pe": [], "roe": {"a": 1}}
    payload = json.dumps({"metrics": {"series": {"quarterly": quarterly, "annual": 5}}})
    records = spark.createDataFrame([("A", payload)], "symbol string, payload string")
    assert [tuple(r) for r in series.series_long(records).collect()] == [("A", "quarterly", "eps", date(2024, 1, 31), 1.0)]
    assert sorted(r.metric for r in series.period_parse_rejects(records).collect()) == ["eps", "pb", "roe"]


def test_csv_keeps_any_text(spark, scratch):
    texts = ["\\N", "\\\\N", "N", "", None, ' a,"b"\nc ', "\\", "é\\N", "\\N\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    refresh.write_csv(table, f"{scratch}/csv")
    assert dict(map(tuple, refresh.read_csv(spark, f"{scratch}/csv", table.schema).collect())) == dict(enumerate(texts))
