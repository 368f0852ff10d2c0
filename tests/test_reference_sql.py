"""Jobs against their DuckDB reference SQL on the shared tables and on the odd-rows copy."""

from datetime import datetime

import duckdb
import pytest

from tickerlake.plans import answer_jobs, feed_tables

CASES = {
    "watchlist_duplicates": (answer_jobs.watchlist_duplicates, answer_jobs.WATCHLIST_DUPLICATES_SQL),
    "dedupe_last_wins": (answer_jobs.dedupe_last_wins, answer_jobs.DEDUPE_LAST_WINS_SQL),
    "chunk_plan": (answer_jobs.chunk_plan, answer_jobs.CHUNK_PLAN_SQL),
    "fetch_error_rates": (answer_jobs.fetch_error_rates, answer_jobs.FETCH_ERROR_RATES_SQL),
    "daily_quote_bars": (answer_jobs.daily_quote_bars, answer_jobs.DAILY_QUOTE_BARS_SQL),
    "quote_daily_returns": (answer_jobs.quote_daily_returns, answer_jobs.QUOTE_DAILY_RETURNS_SQL),
    "valuation_history": (answer_jobs.valuation_history, answer_jobs.VALUATION_HISTORY_SQL),
    "retry_plan": (answer_jobs.retry_plan, answer_jobs.RETRY_PLAN_SQL),
    "financial_revisions": (answer_jobs.financial_revisions, answer_jobs.FINANCIAL_REVISIONS_SQL),
    "industry_index": (answer_jobs.industry_index, answer_jobs.INDUSTRY_INDEX_SQL),
    "security_master": (answer_jobs.security_master, answer_jobs.SECURITY_MASTER_SQL),
    "dim_date": (feed_tables.dim_date, feed_tables.DIM_DATE_SQL),
}
TABLES = ("watchlist", "api_responses", "topic_log", "exchanges", "metric_catalog")


def _norm(v):
    if isinstance(v, datetime):
        return v.timestamp()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    assert _rows(job(spark, base).collect()) == _rows(con.execute(sql).fetchall())
