"""Text that only looks like JSON, or like another kind of JSON value. All messages are made up for the test."""

import json
from datetime import datetime

from tickerlake.operators.messages import classify_topic_records, unpack_entries
from tickerlake.operators.tables import price_quotes, record_rejects


def topic(spark, *values):
    rows = [("market_feed", 0, i, datetime(2024, 5, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string")


def test_only_whole_json_objects_are_landed(spark):
    label = '{"category":"price_1"}'
    values = {label: None, f" {label}\n": None, f"{label} junk": "not_json", f"{label}}}{{": "not_json", "{'category':'price_1'}": "not_json",
              f"[{label}]": "not_json", '{"category":"price_1"': "not_json", "hello": "not_json", "null": "not_json", "": "not_json",
              '{"category":5}': "no_category", "{}": "no_category", '{"category":"None"}': "bad_label", '{"category":"x_1"}': "unknown_dataset"}
    got = classify_topic_records(topic(spark, *values)).orderBy("offset").collect()
    assert {r.value: r.reason for r in got} == values


def test_payloads_keep_their_kind(spark):
    payloads = {"A": '{"c":1}', "B": "123", "C": 123, "D": None, "E": [1, "[2]"], "F": "[]", "G": {"x": "{}"}, "H": "null", "I": "text", "J": 1.5, "K": True}
    entries = unpack_entries(topic(spark, json.dumps(payloads | {"category": "price_1"})), "offset").collect()
    assert {r.symbol: r.payload and json.loads(r.payload) for r in entries} == payloads


def test_repeated_keys_keep_the_last_value(spark):
    value = '{"A":{"c":1},"B":"[1]","A":"{}","category":"price_1"}'
    nested = '{"A":{"c":1,"c":2},"B":"text","A":{"d":1,"d":3},"category":"price_1"}'
    got = unpack_entries(topic(spark, value, nested), "offset").orderBy("offset", "symbol").collect()
    assert [(r.symbol, json.loads(r.payload)) for r in got] == [("A", "{}"), ("B", "[1]"), ("A", {"d": 3}), ("B", "text")]


def test_metrics_given_as_text_are_rejected(spark):
    payloads = {"A": {"metrics": '{"c":1}'}, "B": {"metrics": {"c": 1}}, "C": {"metrics": "null"}, "D": {"metrics": None}, "E": {"metrics": []}, "F": {}}
    records = spark.createDataFrame([("price", s, 1, json.dumps(p)) for s, p in payloads.items()], "dataset string, symbol string, chunk_no int, payload string")
    assert {r.symbol: r.reason for r in record_rejects(records).collect()} == {
        "A": "bad_shape", "C": "bad_shape", "D": "empty_payload", "E": "bad_shape", "F": "empty_payload"}
    assert [r.symbol for r in price_quotes(records).collect()] == ["B"]
