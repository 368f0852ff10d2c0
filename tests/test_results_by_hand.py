"""Jobs over a small feed whose results were worked out by hand. All rows are made up for the tests."""

import json
from datetime import datetime

import pytest
from made_up_feed import answer, feed

from tickerlake.operators.analytics import star_quarter_report
from tickerlake.operators.tables import dim_date
from tickerlake.plans import answer_jobs, feed_tables, refresh, stream_jobs
from tickerlake.sources.tables import METRIC_CATALOG, TOPIC_LOG, WATCHLIST, table_path

IN_2024 = 1704153600
SERIES = {"quarterly": {"eps": [{"period": "2024-03-31", "v": 2.0}, {"period": "2019-12-31", "v": 1.0}]}}
MESSAGES = [
    (10, "price_1", {"A": {"c": 1, "t": 0}, "B": {"c": 2, "t": IN_2024}}),
    (11, "company_info_1", {"A": {"name": "Firm"}}),
    (12, "basic_financial_1", {"A": {"metric": {"beta": 1}, "series": SERIES}, "B": {"metric": {}, "series": {}}}),
    (13, "news_1", {"A": [{"id": 1, "datetime": 0}, 5, {"id": 2, "datetime": IN_2024}]}),
    (20, "price_2", {"A": {"c": 7}, "C": {}}),
    (5, "price_1", {"A": {"c": 9}, "B": {"c": 9}}),
]


@pytest.fixture
def topic(spark, scratch):
    rows = []
    for offset, (minute, label, metrics) in enumerate(MESSAGES):
        value = {symbol: {"symbol": symbol, "metrics": m} for symbol, m in metrics.items()} | {"category": label}
        rows += [("market_feed", 0, offset, datetime(2024, 5, 1, 12, minute), json.dumps(value))] * (1 + offset % 2)
    metrics = [("eps", "quarterly", 1, "double"), ("eps", "annual", 1, "double"), ("beta", "snapshot", 1, "double")]
    for name, content, columns in (
        (TOPIC_LOG, rows, "topic string, partition int, offset long, timestamp timestamp, value string"),
        (WATCHLIST, [("A", 1, None, None), ("B", 2, None, None)], "symbol string, position long, added_at timestamp, note string"),
        (METRIC_CATALOG, metrics, "metric string, frequency string, position int, value_type string"),
    ):
        spark.createDataFrame(content, columns).write.parquet(table_path(scratch, name))
    return scratch


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_orphan_keys_of_the_published_facts(spark, topic):
    assert rows(feed_tables.fk_audit(spark, topic)) == [
        ("basic_metrics.symbol", "B", 1), ("news_articles.datetime", "1970-01-01", 1),
        ("price_quotes.t", "1970-01-01", 1), ("quarterly_financials.period", "2019-10-01", 1)]


def test_facts_keep_days_outside_the_calendar(spark, topic):
    assert rows(feed_tables.star_price_calendar(spark, topic), "symbol", "c", "year", "quarter", "day_of_week") == [
        ("A", 1.0, None, None, None), ("B", 2.0, 2024, 1, 3)]
    assert rows(feed_tables.star_quarterly_calendar(spark, topic), "eps_v", "year", "quarter") == [(1.0, None, None), (2.0, 2024, 1)]
    assert feed_tables.star_yearly_calendar(spark, topic).count() == 0
    assert rows(feed_tables.star_news_calendar(spark, topic), "id", "year") == [(1, None), (2, 2024), (None, None)]


def test_a_quarter_shows_all_facts_of_a_company(spark, topic):
    assert rows(feed_tables.star_quarter_report(spark, topic)) == [
        ("A", 2024, 1, "Firm", None, 2.0, None, None, 1, 0, 0, 1),
        ("A", None, None, "Firm", None, None, None, 1.0, 1, 0, 1, 2),
        ("B", 2024, 1, None, None, None, None, 2.0, 0, 0, 1, 0)]


def test_annual_eps_is_shown_in_each_quarter_of_its_year(spark):
    day = lambda text: spark.sql(f"select 'A' as symbol, date'{text}' as day")
    quarterly = day("2024-07-01").selectExpr("symbol", "day as period", "1.5D as eps_v")
    yearly = day("2024-01-01").selectExpr("symbol", "day as period", "6.0D as eps_v")
    quotes, articles = day("2024-08-02").selectExpr("symbol", "day as t", "3.0D as c"), day("2023-08-02").selectExpr("symbol", "day as datetime")
    profiles = spark.sql("select 'A' as symbol, 'Firm' as name, 'Shops' as industry")
    assert rows(star_quarter_report(quarterly, yearly, quotes, articles, profiles, dim_date(spark))) == [
        ("A", 2023, 3, "Firm", "Shops", None, None, None, 0, 0, 0, 1), ("A", 2024, 1, "Firm", "Shops", None, 6.0, None, 0, 1, 0, 0),
        ("A", 2024, 3, "Firm", "Shops", 1.5, 6.0, 3.0, 1, 0, 1, 0)]


def test_price_moves_around_articles(spark, scratch):
    quote = lambda number, c, t: answer(number, "price", "A", {"c": c, "t": t})
    article = lambda i, t: {"id": i, "datetime": t}
    feed(spark, scratch, [
        quote(1, 10.0, 100), quote(2, 12.0, 200), quote(3, 11.0, 200), quote(4, 22.0, IN_2024), answer(5, "price", "B", {"c": 1, "t": 150}),
        answer(6, "news", "A", [article(1, 99), article(2, 100), article(3, 5000), article(4, IN_2024), article(5, None), article(6, 7)]),
        answer(7, "news", "C", [article(1, 150)]), answer(8, "news", "A", [article(6, 150)])])
    got = [(r.symbol, r.id, r.before_c, r.after_c, r.move) for r in answer_jobs.news_price_moves(spark, scratch).collect()]
    assert sorted(got) == [("A", 1, None, 10.0, None), ("A", 2, 10.0, 11.0, 11 / 10 - 1), ("A", 3, 11.0, 22.0, 1.0), ("A", 4, 22.0, None, None),
                           ("A", 5, None, None, None), ("A", 6, 10.0, 11.0, 11 / 10 - 1), ("C", 1, None, None, None)]


def test_boards_keep_the_newest_quote_and_count_late_messages(spark, topic):
    assert rows(stream_jobs.stream_latest_quotes(spark, topic), "symbol", "c", "offset") == [("A", 7.0, 4), ("B", 2.0, 0)]
    counts = stream_jobs.stream_message_counts(spark, topic).collect()
    assert sorted((r.minute.minute, r.dataset, r.messages) for r in counts) == [
        (5, "price", 1), (10, "price", 1), (11, "company_info", 1), (12, "basic_financial", 1), (13, "news", 1), (20, "price", 1)]


def test_listing_changes_between_runs(spark, scratch):
    listings = [(1, 1, ["Z"]), (2, 1, ["A", "B"]), (3, 2, ["B", "C"]), (5, 4, ["C"])]
    answers = [answer(n, "stock_info", None, [5, *({"symbol": s} for s in symbols)], run) for n, run, symbols in listings]
    feed(spark, scratch, [*answers, answers[1], answer(4, "stock_info", None, "[", 3)])
    assert rows(answer_jobs.listing_diff(spark, scratch)) == [(2, "A", "removed"), (2, "C", "added"), (4, "B", "removed")]


def test_profile_versions_start_at_each_change(spark, scratch):
    profiles = [answer(n, "company_info", "A", {"name": name, "phone": str(n)}) for n, name in enumerate(["Old", "Old", "New", "Old"])]
    feed(spark, scratch, [*profiles, profiles[2], answer(9, "company_info", "B", {})])
    versions = answer_jobs.profile_history(spark, scratch).collect()
    assert sorted((r.valid_from.minute, r.valid_to and r.valid_to.minute, r.is_current, r.symbol, r.name) for r in versions) == [
        (0, 2, False, "A", "Old"), (2, 3, False, "A", "New"), (3, None, True, "A", "Old")]


def test_a_run_is_complete_for_symbols_with_every_answer(spark, scratch):
    per_symbol = ("company_info", "basic_financial", "price", "news")
    answers = [answer(i, d, s, "{" if (d, s) == ("news", "B") else {}) for i, (s, d) in enumerate((s, d) for s in "AB" for d in per_symbol)]
    feed(spark, scratch, [*answers, answers[-1], answer(20, "price", "A", {}, run=2)])
    assert rows(answer_jobs.run_completeness(spark, scratch)) == [(1, 2, 1, 1, False), (2, 1, 0, 0, False)]


def test_a_failed_publication_leaves_the_old_tables(spark, topic, monkeypatch):
    columns = refresh.star_schema_publish(spark, topic).collect()
    assert [(r.position, r.column_name, r.data_type) for r in columns if r.table_name == "fact_quarterly_financial"] == [
        (1, "symbol", "string"), (2, "period", "date"), (3, "eps_v", "double")]
    assert len({r.table_name for r in columns}) == 7
    before = rows(spark.table("fact_quarterly_financial")), rows(spark.table("fact_price"))
    assert len(before[0]) == 2 and len(before[1]) == 2
    monkeypatch.setattr(refresh.FT.TB, "price_quotes", lambda records: records.selectExpr("raise_error('made to fail') as symbol"))
    with pytest.raises(Exception, match="made to fail"):
        refresh.star_schema_publish(spark, topic)
    with pytest.raises(Exception, match="made to fail"):
        refresh.refresh_market_tables(spark, topic)
    assert (rows(spark.table("fact_quarterly_financial")), rows(spark.table("fact_price"))) == before
    monkeypatch.undo()
    counts = {r.table_name: r.row_count for r in refresh.refresh_market_tables(spark, topic).collect()}
    assert counts == {"quarterly_financials": 2, "yearly_financials": 0, "basic_metrics": 2, "company_profiles": 1, "news_articles": 3,
                      "price_quotes": 2, "stock_listing": 0, "dim_date": 2192}
    assert refresh.star_schema_publish(spark, topic).count() == len(columns)
