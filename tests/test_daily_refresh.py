"""Tables refreshed day by day against full refreshes of the topic as it stood on each day. All messages are made up for the test."""

import json
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tickerlake.plans import daily_refresh, feed_tables
from tickerlake.plans.stream_jobs import landing_zone
from tickerlake.sources.tables import METRIC_CATALOG, TOPIC_LOG, TOPIC_SCHEMA, WATCHLIST, table_path
from tickerlake.sources.versions import Parts

SERIES = {"quarterly": {"eps": [{"period": "2024-03-31", "v": 2.0}, {"period": "2023-12-31", "v": 1.0}]}}
MESSAGES = [
    (1, "price_1", {"A": {"c": 1}, "B": {"c": 2}, "X": {"c": 3}}),
    (1, "price_1", {"A": {"c": 4}, "B": {"c": 2}}),
    (1, "news_1", {"A": [{"id": 1}, {"id": 1}, {"id": 2}]}),
    (2, "price_2", {"A": {"c": 9}, "C": {"c": 5}}),
    (2, "news_1", {"A": [{"id": 2}, {"id": 1}, {"id": 1}]}),
    (2, "basic_financial_7", {"A": {"metric": {"beta": 1}, "series": SERIES}, "B": None}),
    (4, "price_1", {"B": {"c": 2}}),
    (4, "basic_financial_7", {"A": {"metric": {"beta": 2}, "series": SERIES}}),
    (5, "price_2", {}),
    (5, "news_1", {"A": [{"id": 1}, {"id": 2}]}),
    (5, "price_1", {"B": {}, "C": {"c": 5}}),
]
LATER = [(3, "price_1", {"B": {"c": 7}}), (6, "price_3", {"A": {"c": 4}}), (6, "company_info_1", {"A": {"name": "Firm"}})]
LISTING = [(1, {"L": {"currency": "USD"}, "M": {}}), (4, {"L": {"currency": "EUR"}})]


def send(spark, base, messages, first):
    rows = []
    for offset, (day, label, metrics) in enumerate(messages, first):
        value = {s: {"symbol": s, "metrics": m} for s, m in metrics.items()} | {"category": label}
        rows.append(("t", 0, offset, datetime(2024, 5, day, 12, tzinfo=timezone.utc), json.dumps(value)))
    for day, listed in LISTING if first == 0 else []:
        rows.append(("t", 1, day, datetime(2024, 5, day, 23, 59, tzinfo=timezone.utc), json.dumps(listed | {"category": "stock_info_1"})))
    spark.createDataFrame([*rows, rows[0]], TOPIC_SCHEMA).write.mode("append").parquet(table_path(base, TOPIC_LOG))


def contents(tables):
    """Rows of each table and symbol."""
    found = {}
    for name in daily_refresh.TABLES:
        for r in tables[name].collect():
            found.setdefault((name, r.symbol), Counter())[repr(r)] += 1
    return found


def full_refreshes(spark, base):
    """The changes between full refreshes of all days, and the tables after the last one."""
    topic, before, changes = feed_tables.T.topic_log(spark, base), {}, set()
    for day in range(1, 7):
        so_far = topic.where(F.col("timestamp") < F.lit(datetime(2024, 5, day + 1, tzinfo=timezone.utc)))
        current = feed_tables.M.current_records(feed_tables.M.latest_message_per_label(feed_tables.M.landed_records(so_far)))
        after = contents(feed_tables.record_tables(spark, base, current.checkpoint()))
        for key in before.keys() | after.keys():
            old, new = before.get(key, Counter()), after.get(key, Counter())
            if old != new:
                kind = "added" if not old else "changed" if new else "removed"
                changes.add((day, *key, kind, old.total(), new.total()))
        before = after
    return sorted(changes), before


def test_each_day_equals_a_full_refresh(spark, scratch):
    metrics = [("eps", "quarterly", 1, "double"), ("eps", "annual", 1, "double"), ("beta", "snapshot", 1, "double")]
    spark.createDataFrame(metrics, "metric string, frequency string, position int, value_type string").write.parquet(table_path(scratch, METRIC_CATALOG))
    watched = [(s, i, None, None) for i, s in enumerate("ABCC")]
    spark.createDataFrame(watched, "symbol string, position long, added_at timestamp, note string").write.parquet(table_path(scratch, WATCHLIST))

    def refreshed():
        tables = daily_refresh.refresh(spark, scratch)
        changes = sorted((r.day.day, *r[1:]) for r in tables["changes"].collect())
        return changes, contents(tables), len(Parts(f"{landing_zone(spark, scratch).root}/refreshed", "refresh").versions(spark))

    send(spark, scratch, MESSAGES, 0)
    changes, tables, refreshes = refreshed()
    assert (changes, tables) == full_refreshes(spark, scratch) and refreshes == 1
    assert (5, "price_quotes", "A", "removed", 1, 0) in changes
    assert refreshed() == (changes, tables, 1)
    send(spark, scratch, LATER, 50)
    changes, tables, refreshes = refreshed()
    assert (changes, tables) == full_refreshes(spark, scratch) and refreshes == 2
    assert (3, "price_quotes", "B", "changed", 1, 1) in changes
