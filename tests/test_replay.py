"""Runs replayed to tables of their own. All answers are made up for the test."""

import pytest
from made_up_feed import answer, feed

from tickerlake.plans import replay
from tickerlake.sources.tables import METRIC_CATALOG, WATCHLIST, table_path

EPS = {"metric": {"beta": 1}, "series": {"quarterly": {"eps": [{"period": "2024-03-31", "v": 2}, {"period": "2023-12-31", "v": 1}]},
                                         "annual": {"eps": [{"period": "2023-12-31", "v": 3}]}}}


@pytest.fixture
def base(spark, scratch):
    metrics = [("eps", "quarterly", 1, "double"), ("eps", "annual", 1, "double"), ("beta", "snapshot", 1, "double")]
    spark.createDataFrame(metrics, "metric string, frequency string, position int, value_type string").write.parquet(table_path(scratch, METRIC_CATALOG))
    watched = [("A", 1, None, None), ("A", 2, None, None), ("B", 3, None, None)]
    spark.createDataFrame(watched, "symbol string, position long, added_at timestamp, note string").write.parquet(table_path(scratch, WATCHLIST))
    return feed(spark, scratch, [
        answer(1, "price", "A", {"c": 1}), answer(2, "price", "A", {"c": 2}), answer(3, "price", "X", {"c": 3}), answer(4, "news", "A", [{"id": 1}, {"id": 1}]),
        answer(5, "price", "category", {"c": 3}), answer(6, "basic_financial", "B", EPS, run=2), answer(7, "price", "A", {"c": 5}, run=2),
        answer(8, "stock_info", None, [{"symbol": "X"}, {"symbol": "Y"}, {}], run=2), answer(9, "company_info", "B", "broken", run=3)])


def test_each_run_has_its_own_tables_and_replaying_replaces_them(spark, base):
    first = [(1, "news_articles", "A", 2), (1, "price_quotes", "A", 1)]
    second = [(2, "basic_metrics", "B", 1), (2, "price_quotes", "A", 1), (2, "quarterly_financials", "B", 2),
              (2, "stock_listing", "X", 1), (2, "stock_listing", "Y", 1), (2, "yearly_financials", "B", 1)]
    counts = lambda: sorted(map(tuple, replay.replay_runs_to_tables(spark, base).collect()))
    assert counts() == first + second
    prices = lambda stored: {(r.run_id, r.symbol, r.c) for r in stored["price_quotes"].collect()}

    feed(spark, base, [answer(10, "price", "A", {}), answer(11, "price", "A", {"c": 8}, run=2)])
    stored = replay.replay(spark, base, 1)
    assert prices(stored) == {(2, "A", 5.0)}
    assert {(r.run_id, r.reason) for r in stored["rejects"].collect()} == {(1, "reserved_key"), (2, "no_key")}
    assert prices(replay.replay(spark, base, 2)) == {(2, "A", 8.0)}
