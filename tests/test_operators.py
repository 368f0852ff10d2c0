"""Golden tests of the operators on small hand-built rows, odd rows included.

All tickers, prices, dates and texts below are made up for the tests.
"""

import datetime as dt
import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.catalog import Metric
from tickerlake.operators import graph as G
from tickerlake.operators import messages as M
from tickerlake.operators import packing as P
from tickerlake.operators import series as S
from tickerlake.operators import tables as TB

UTC = dt.timezone.utc


def topic(spark, rows):
    data = [(0, off, dt.datetime(2024, 1, 1, 0, 0, sec, tzinfo=UTC), value) for off, sec, value in rows]
    return spark.createDataFrame(data, "partition int, offset bigint, timestamp timestamp, value string")


def test_landing_reasons_and_labels(spark):
    df = topic(spark, [
        (1, 1, "hello"),
        (2, 2, '{"category":"price_1'),
        (3, 3, '[{"category":"price_1"}]'),
        (4, 4, '{"AAA":{}}'),
        (5, 5, '{"category":null}'),
        (6, 6, '{"category":5}'),
        (7, 7, '{"category":"None"}'),
        (8, 8, '{"category":"weather_2"}'),
        (9, 9, '{"AAA":{"symbol":"AAA","metrics":{}},"category":"stock_info_12"}'),
    ])
    got = {r["offset"]: (r["reason"], r["dataset"], r["chunk_no"]) for r in M.classify_topic_records(df).collect()}
    assert got[1][0] == got[2][0] == got[3][0] == "not_json"
    assert got[4][0] == got[5][0] == got[6][0] == "no_category"
    assert got[7][0] == "bad_label"
    assert got[8][0] == "unknown_dataset"
    assert got[9] == (None, "stock_info", 12)


def test_unpack_keeps_last_of_repeated_keys(spark):
    df = topic(spark, [(1, 1, '{"B.B":{"x":1},"aaa":{"x":2},"B.B":{"x":3},"category":"price_1"}')])
    entries = M.unpack_entries(M.landed_records(df), "offset").collect()
    got = {r["symbol"]: json.loads(r["payload"]) for r in entries}
    assert got == {"B.B": {"x": 3}, "aaa": {"x": 2}}


def test_latest_per_label_and_chunk_precedence(spark):
    df = topic(spark, [
        (1, 30, '{"AAA":{"v":"old"},"category":"price_1"}'),
        (3, 10, '{"AAA":{"v":"late"},"category":"price_1"}'),
        (4, 40, '{"AAA":{"v":"chunk10"},"BBB":{"v":"only10"},"category":"price_10"}'),
        (5, 41, '{"AAA":{"v":"chunk2"},"category":"price_2"}'),
        (5, 41, '{"AAA":{"v":"chunk2"},"category":"price_2"}'),
    ])
    latest = M.latest_message_per_label(M.landed_records(df, dedupe=False))
    by_label = {r["category"]: r["offset"] for r in latest.collect()}
    assert by_label == {"price_1": 1, "price_10": 4, "price_2": 5}
    current = {r["symbol"]: (r["chunk_no"], json.loads(r["payload"])["v"]) for r in M.current_records(latest).collect()}
    assert current == {"AAA": (1, "old"), "BBB": (10, "only10")}


def fundamentals(spark):
    payload = {
        "symbol": "AAA",
        "metrics": {
            "metric": {"52WeekHigh": 20.5, "52WeekHighDate": "2024-03-01", "totalDebt/totalEquityAnnual": 1.5},
            "series": {
                "quarterly": {
                    "eps": [{"period": "2023-12-31", "v": 4}, {"period": "2023-09-30", "v": 3}],
                    "pb": [{"period": "2023-09-30", "v": 30}, {"period": "2022-12-31", "v": 20}, {"period": "2024-13-45", "v": 9}],
                    "ev": [],
                },
                "annual": {"eps": [
                    {"period": "2023-12-31", "v": None}, {"period": "2023-09-30", "v": 12},
                    {"period": "2023-01-31", "v": 11}, {"period": "2022-01-31", "v": None},
                ]},
            },
        },
    }
    return spark.createDataFrame([("basic_financial", "AAA", 1, json.dumps(payload))], "dataset string, symbol string, chunk_no int, payload string")


def test_quarterly_alignment_takes_latest_in_own_quarter(spark):
    long = S.series_long(fundamentals(spark)).filter(F.col("freq") == "quarterly")
    rows = {r["period"]: (r["eps_v"], r["pb_v"], r["ev_v"]) for r in S.align_periods(long, ["eps", "pb", "ev"], "quarter").collect()}
    assert rows == {
        dt.date(2022, 10, 1): (None, 20.0, None),
        dt.date(2023, 7, 1): (3.0, 30.0, None),
        dt.date(2023, 10, 1): (4.0, None, None),
    }


def test_yearly_alignment_and_zero_fill_keep_reported_nulls(spark):
    long = S.series_long(fundamentals(spark))
    yearly = {r["period"]: r["eps_v"] for r in S.align_periods(long.filter(F.col("freq") == "annual"), ["eps"], "year").collect()}
    assert yearly == {dt.date(2023, 1, 1): 12.0, dt.date(2022, 1, 1): None}
    filled = S.align_periods(long.filter(F.col("freq") == "annual"), ["eps", "pb"], "year", fill_value=0.0)
    got = {r["period"]: (r["eps_v"], r["pb_v"]) for r in filled.collect()}
    assert got[dt.date(2022, 1, 1)] == (None, 0.0)


def test_invalid_periods_are_reported_not_aligned(spark):
    rejects = S.period_parse_rejects(fundamentals(spark)).collect()
    assert [(r["metric"], r["period_text"], r["v"]) for r in rejects] == [("pb", "2024-13-45", 9.0)]


def test_alignment_ignores_input_order(spark):
    long = S.series_long(fundamentals(spark)).filter(F.col("freq") == "quarterly")
    a = S.align_periods(long, ["eps", "pb"], "quarter").collect()
    b = S.align_periods(long.repartition(5).orderBy(F.rand(7)), ["eps", "pb"], "quarter").collect()
    assert sorted(a) == sorted(b)


def test_realigned_zipped_form_equals_alignment(spark):
    rec = fundamentals(spark)
    zipped = S.series_zipped(rec, ["eps", "pb", "ev"])
    a = S.align_periods(S.unzip_series(zipped, ["eps", "pb", "ev"]), ["eps", "pb", "ev"], "quarter").collect()
    long = S.series_long(rec).filter(F.col("freq") == "quarterly")
    assert sorted(a) == sorted(S.align_periods(long, ["eps", "pb", "ev"], "quarter").collect())


def records(spark, dataset, payloads):
    return spark.createDataFrame(
        [(dataset, s, 1, p) for s, p in payloads], "dataset string, symbol string, chunk_no int, payload string"
    )


def test_profiles_keep_phone_text_and_reject_empty(spark):
    recs = records(spark, "company_info", [
        ("AAA", '{"symbol":"AAA","metrics":{"name":"Alpha Inc","ticker":"AAA","ipo":"1999-01-22","phone":"0123456","marketCapitalization":"n/a"}}'),
        ("cCC", '{"symbol":"cCC","metrics":{}}'),
    ])
    rows = TB.company_profiles(recs).collect()
    assert [(r["symbol"], r["phone"], r["ipo"], r["marketCapitalization"]) for r in rows] == [
        ("AAA", "0123456", dt.date(1999, 1, 22), None)
    ]
    rejects = TB.record_rejects(recs).collect()
    assert [(r["symbol"], r["reason"]) for r in rejects] == [("cCC", "empty_payload")]


def test_quote_day_uses_requested_zone_not_session(spark):
    recs = records(spark, "price", [
        ("AAA", '{"symbol":"AAA","metrics":{"c":10.5,"d":0.5,"dp":5.0,"h":11,"l":9.5,"o":10,"pc":10,"t":1704164400}}'),
        ("BB.B", '{"symbol":"BB.B","metrics":{"c":0,"d":null,"dp":null,"h":0,"l":0,"o":0,"pc":0,"t":0}}'),
    ])
    utc = {r["symbol"]: (r["t"], r["d"]) for r in TB.price_quotes(recs).collect()}
    assert utc == {"AAA": (dt.date(2024, 1, 2), 0.5), "BB.B": (dt.date(1970, 1, 1), None)}
    ny = {r["symbol"]: r["t"] for r in TB.price_quotes(recs, tz="America/New_York").collect()}
    assert ny["AAA"] == dt.date(2024, 1, 1)


def test_news_replaces_summary_commas_only(spark):
    recs = records(spark, "news", [
        ("AAA", json.dumps({"symbol": "AAA", "metrics": [{"id": 1, "headline": "Up, again", "summary": 'One, "two"\nthree', "datetime": 1704164400}]})),
        ("cCC", '{"symbol":"cCC","metrics":[]}'),
    ])
    rows = TB.news_articles(recs).collect()
    assert [(r["symbol"], r["headline"], r["summary"], r["datetime"]) for r in rows] == [
        ("AAA", "Up, again", 'One; "two"\nthree', dt.date(2024, 1, 2))
    ]


def test_packing_is_lossless_and_bounded(spark):
    rows = []
    for i in range(60):
        body = json.dumps({"c": i, "note": "x" * (i * 37 % 400)})
        rows.append((1, "price", f"S{i:03d}", body))
    rows.append((1, "price", "HUGE", json.dumps({"blob": "y" * 5000})))
    rows.append((1, "price", "HALF", json.dumps({"blob": "z" * 1500})))
    kept = spark.createDataFrame(
        [(r, d, k, json.dumps({"symbol": k, "metrics": json.loads(b)})) for r, d, k, b in rows],
        "run_id bigint, dataset string, key string, record string",
    )
    messages, rejects = P.pack_messages(kept, max_bytes=3000)
    msgs = messages.collect()
    assert max(m["bytes"] for m in msgs) <= 3000
    assert sorted(m["chunk_no"] for m in msgs) == list(range(1, len(msgs) + 1))
    assert [r["key"] for r in rejects.collect()] == ["HUGE"]
    check = P.roundtrip_check(kept, rejects, messages).collect()[0]
    assert (check["n_in"], check["n_out"], check["n_lost"]) == (61, 61, 0)
    for m in msgs:
        parsed = json.loads(m["value"])
        assert parsed["category"] == f"price_{m['chunk_no']}"
        assert len(m["value"].encode("utf-8")) == m["bytes"]


def test_graph_against_brute_force(spark):
    related = ["A,B", "B, C", "C", "D,E", "E,D,", "F, A", "G"]
    items = spark.createDataFrame(
        [(i, 0, r) for i, r in enumerate(related)], "response_id bigint, pos int, related string"
    )
    comps = {r["symbol"]: (r["component"], r["size"]) for r in G.connected_components(items).collect()}
    assert comps == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "F": ("A", 4), "D": ("D", 2), "E": ("D", 2)}
    ranks = {r["symbol"]: (r["degree"], r["rank"]) for r in G.pagerank(G.comention_edges(items)).collect()}
    nodes = sorted(ranks)
    idx = {n: i for i, n in enumerate(nodes)}
    edges = {("A", "B"), ("B", "C"), ("D", "E"), ("F", "A")}
    adj = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        adj[idx[a], idx[b]] = adj[idx[b], idx[a]] = 1
    deg = adj.sum(axis=1)
    n = len(nodes)
    expected = np.linalg.solve(np.eye(n) - 0.85 * (adj / deg[:, None]).T, np.full(n, 0.15 / n))
    for node in nodes:
        assert ranks[node][0] == deg[idx[node]]
        assert abs(ranks[node][1] - expected[idx[node]]) < 1e-9


def test_aligning_holds_a_row_per_day_and_not_per_observation(spark, capsys):
    metrics = [f"m{i}" for i in range(20)]
    days = [dt.date(2024, 1, 31), dt.date(2024, 3, 31), dt.date(2024, 6, 30)]
    long = spark.createDataFrame([("A", m, d, float(d.month)) for m in metrics for d in days], "symbol string, metric string, period date, v double")
    aligned = S.align_periods(long, metrics, "quarter")
    assert sorted(map(tuple, aligned.collect())) == [("A", dt.date(2024, 1, 1), *[3.0] * 20), ("A", dt.date(2024, 4, 1), *[6.0] * 20)]
    aligned.explain()
    grouped_by = re.findall(r"Aggregate\(keys=\[(.*?)\]", capsys.readouterr().out)
    assert grouped_by and not [keys for keys in grouped_by if "metric" in keys]


def test_declared_metrics_that_share_a_column_are_refused(spark):
    with pytest.raises(ValueError, match="share a column"):
        TB.basic_metrics(spark.range(0), [Metric("a/b", "double"), Metric("A_b", "double")])
