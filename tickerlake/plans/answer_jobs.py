"""Jobs over the recorded API answers (``api_responses``) and the watchlist.

Each job takes a SparkSession and the base path of the feed's tables and
returns a DataFrame. Readers select only the columns a job needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerlake.catalog import metric_names
from tickerlake.operators import audits as A
from tickerlake.operators import backtests as B
from tickerlake.operators import graph as G
from tickerlake.operators import history as H
from tickerlake.operators import news as N
from tickerlake.operators import quotes as Q
from tickerlake.operators import responses as R
from tickerlake.operators import securities as S
from tickerlake.operators.series import QUARTERLY
from tickerlake.sources import tables as T
from tickerlake.sources.topic import file_stream
from tickerlake.sources.versions import merge_into_buckets, read_buckets
from tickerlake.sources.workspace import job_folder


def _api(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return T.api_responses(spark, base, *columns)


def classify_responses(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct recorded call classified as ok, http_error or bad_body."""
    return R.classify_responses(_api(spark, base))


def dedupe_last_wins(spark: SparkSession, base: str) -> DataFrame:
    """The last usable answer per run, dataset and symbol."""
    return R.dedupe_last_wins(_api(spark, base)).drop("body_bytes")


def chunk_plan(spark: SparkSession, base: str) -> DataFrame:
    """Records, bytes and count-balanced chunk sizing per run and dataset."""
    return R.chunk_plan(_api(spark, base))


def run_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch run: symbols, fully answered symbols, failed calls, listing success."""
    return R.run_completeness(_api(spark, base, "response_id", "run_id", "dataset", "symbol", "status", "body"))


def fetch_error_rates(spark: SparkSession, base: str) -> DataFrame:
    """Calls and bad bodies per dataset, status and UTC day."""
    return R.fetch_error_rates(_api(spark, base, "response_id", "dataset", "status", "requested_at", "body"))


def response_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate latency quantiles of calls per dataset."""
    return R.response_latency_quantiles(_api(spark, base, "response_id", "dataset", "requested_at", "received_at"))


def latest_quote_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """The most recent recorded quote of every symbol."""
    return Q.latest_quote_per_symbol(_api(spark, base))


def daily_quote_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily open, high, low, close per symbol from all polled quotes."""
    return Q.daily_quote_bars(_api(spark, base))


def quote_daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Close-to-close returns per symbol over days with quotes."""
    return Q.quote_daily_returns(Q.daily_quote_bars(_api(spark, base)))


def _news_items(spark: SparkSession, base: str) -> DataFrame:
    return N.news_items(_api(spark, base, "response_id", "dataset", "symbol", "status", "received_at", "body"))


def news_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct articles per symbol and day over all news answers."""
    return N.news_daily_counts(_news_items(spark, base))


def news_unique_articles(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct article id across runs and symbols."""
    return N.news_unique_articles(_news_items(spark, base))


def approx_distinct_articles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct articles per news source."""
    return N.approx_distinct_articles(_news_items(spark, base))


def _merge_new_answers(spark: SparkSession, base: str, table: str, keys: Sequence[str],
                       parse: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """Merge the answers recorded since the last call into a stored table, and return the table.

    ``parse`` turns answers into the rows that ``merge`` takes, beside stored rows. A stream keeps track of the files
    that were merged. Merging one again after a failure changes nothing.
    """
    root, answers = job_folder(spark, table, base), _api(spark, base)

    def merge_batch(batch: DataFrame, _: int) -> None:
        rows = parse(batch)
        merge_into_buckets(merge(rows, None), root, keys, lambda both: merge(rows.limit(0), both))

    new = file_stream(spark, T.table_path(base, T.API_RESPONSES), answers.schema)
    new.writeStream.foreachBatch(merge_batch).option("checkpointLocation", f"{root}/_merged").trigger(availableNow=True).start().awaitTermination()
    return read_buckets(spark, root, merge(parse(answers), None).schema)


def news_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the recorded news into the stored news table, one row per symbol and article."""
    merged = _merge_new_answers(spark, base, "news", ("symbol", "id"), N.news_items, N.merge_news)
    return merged.select(*N.NEWS_UPSERT_COLUMNS)


def upsert_company_dim(spark: SparkSession, base: str) -> DataFrame:
    """Merge every recorded profile into the stored company dimension; the last to arrive wins."""
    return _merge_new_answers(spark, base, "companies", ("symbol",), H.profile_answers, H.merge_company_dim)


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    """One version per change of each company's tracked profile fields."""
    return H.profile_history(H.profile_answers(_api(spark, base)))


def quarterly_financials_history(spark: SparkSession, base: str) -> DataFrame:
    """Merge every fundamentals answer into the stored quarterly financials, later revisions winning."""
    metrics = metric_names(T.metric_catalog(spark, base), QUARTERLY)
    cells = _merge_new_answers(spark, base, "quarters", ("symbol", "quarter"), lambda answers: H.financial_observations(answers, metrics), H.merge_financial_cells)
    return H.financials_wide(cells, metrics)


def listing_diff(spark: SparkSession, base: str) -> DataFrame:
    """Securities added to or dropped from the listing between consecutive runs."""
    return A.listing_diff(_api(spark, base, "response_id", "run_id", "dataset", "status", "received_at", "body"))


def watchlist_unlisted(spark: SparkSession, base: str) -> DataFrame:
    """Watchlist entries naming no security on any recorded listing."""
    return A.watchlist_unlisted(T.watchlist(spark, base), _api(spark, base))


def watchlist_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Watchlist entries naming the same ticker once case and spaces are ignored."""
    return A.watchlist_duplicates(T.watchlist(spark, base))


def comention_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the news co-mention graph."""
    return G.connected_components(_news_items(spark, base))


def comention_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of tickers in the news co-mention graph."""
    return G.pagerank(G.comention_edges(_news_items(spark, base)))


def financial_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Reported figures that a later fundamentals answer changed."""
    return H.financial_revisions(_api(spark, base, "response_id", "dataset", "symbol", "status", "received_at", "body"))


def retry_plan(spark: SparkSession, base: str) -> DataFrame:
    """The calls that complete each fetch run."""
    return R.retry_plan(_api(spark, base))


def valuation_history(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's daily close valued with the fundamentals known by that day."""
    api = _api(spark, base)
    return B.valuation_history(Q.daily_quote_bars(api), B.fundamentals_answers(api))


def news_price_moves(spark: SparkSession, base: str) -> DataFrame:
    """The move from the last quote before each article to the first one after it."""
    return B.news_price_moves(_news_items(spark, base), Q.distinct_quotes(_api(spark, base)))


def security_master(spark: SparkSession, base: str) -> DataFrame:
    """One record per security from all listings, company profiles and the watchlist."""
    return S.security_master(_api(spark, base), upsert_company_dim(spark, base), T.watchlist(spark, base), T.exchanges(spark, base))


def industry_index(spark: SparkSession, base: str) -> DataFrame:
    """A price index per industry from all recorded quotes."""
    return S.industry_index(upsert_company_dim(spark, base), Q.daily_quote_bars(_api(spark, base)))


# Reference SQL (DuckDB, over the same tables registered as views) that states
# what some of these jobs return; tests compare each job with its statement.

WATCHLIST_DUPLICATES_SQL = """
SELECT upper(trim(symbol)) AS symbol_norm, count(*) AS n_entries,
       list_sort(list_distinct(list(symbol))) AS spellings, list_sort(list(position)) AS positions
FROM watchlist GROUP BY 1 HAVING count(*) >= 2
"""

DEDUPE_LAST_WINS_SQL = """
WITH ok AS (
  SELECT DISTINCT response_id, run_id, dataset, symbol, requested_at FROM api_responses
  WHERE status = 200 AND dataset <> 'stock_info' AND json_valid(body))
SELECT run_id, dataset, symbol,
       arg_max(response_id, (epoch_us(requested_at), response_id)) AS response_id,
       count(DISTINCT response_id) AS n_answers
FROM ok GROUP BY ALL
"""

CHUNK_PLAN_SQL = """
WITH ok AS (
  SELECT DISTINCT response_id, run_id, dataset, symbol, requested_at, strlen(body) AS bytes FROM api_responses
  WHERE status = 200 AND dataset <> 'stock_info' AND json_valid(body)),
kept AS (
  SELECT run_id, dataset, symbol, arg_max(bytes, (epoch_us(requested_at), response_id)) AS bytes
  FROM ok GROUP BY ALL),
sized AS (
  SELECT run_id, dataset, count(*) AS n_records, sum(bytes)::BIGINT AS total_bytes FROM kept GROUP BY ALL)
SELECT run_id, dataset, n_records, total_bytes,
       greatest(1, ceil(total_bytes / 1000000))::BIGINT AS n_chunks,
       ceil(n_records / greatest(1, ceil(total_bytes / 1000000)))::BIGINT AS records_per_chunk
FROM sized
"""

FETCH_ERROR_RATES_SQL = """
WITH c AS (
  SELECT DISTINCT response_id, dataset, status, CAST(timezone('UTC', requested_at) AS DATE) AS day,
         (status = 200 AND (body IS NULL OR NOT json_valid(body))) AS bad
  FROM api_responses)
SELECT dataset, status, day, count(*) AS calls, count(*) FILTER (WHERE bad) AS bad_bodies FROM c GROUP BY ALL
"""

DAILY_QUOTE_BARS_SQL = """
WITH q AS (
  SELECT DISTINCT response_id, symbol, received_at,
    CASE WHEN json_type(body, '$.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.c') AS DOUBLE) END AS c,
    CASE WHEN json_type(body, '$.t') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.t') AS DOUBLE) END AS t
  FROM api_responses
  WHERE dataset = 'price' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (
  SELECT symbol, t, arg_max(c, (epoch_us(received_at), response_id)) AS c
  FROM q WHERE t > 0 AND c IS NOT NULL GROUP BY ALL)
SELECT symbol, DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS day,
       arg_min(c, t) AS open, max(c) AS high, min(c) AS low, arg_max(c, t) AS close, count(*) AS n_quotes
FROM d GROUP BY ALL
"""

QUOTE_DAILY_RETURNS_SQL = """
WITH bars AS (""" + DAILY_QUOTE_BARS_SQL + """)
SELECT symbol, day, close,
       lag(day) OVER w AS prev_day, lag(close) OVER w AS prev_close,
       CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY day)
"""

VALUATION_HISTORY_SQL = """
WITH bars AS (""" + DAILY_QUOTE_BARS_SQL + """),
answers AS (
  SELECT DISTINCT response_id, symbol, received_at, CAST(timezone('UTC', received_at) AS DATE) AS known_day,
    json_extract(body, '$.metric') AS m
  FROM api_responses
  WHERE dataset = 'basic_financial' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.metric') = 'OBJECT' AND len(json_keys(body, '$.metric')) > 0),
facts AS (
  SELECT response_id, symbol, received_at, known_day,
    CASE WHEN json_type(m, '$.epsTTM') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(m->'$.epsTTM' AS DOUBLE) END AS e,
    CASE WHEN json_type(m, '$.bookValuePerShareQuarterly') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      THEN CAST(m->'$.bookValuePerShareQuarterly' AS DOUBLE) END AS b,
    CASE WHEN json_type(m, '$.revenuePerShareTTM') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(m->'$.revenuePerShareTTM' AS DOUBLE) END AS r
  FROM answers),
matched AS (
  SELECT bars.symbol, day, close, f.*,
    row_number() OVER (PARTITION BY bars.symbol, day ORDER BY epoch_us(received_at) DESC NULLS LAST, response_id DESC) AS place
  FROM bars LEFT JOIN (SELECT * RENAME (symbol AS of) FROM facts) f ON f.of = bars.symbol AND known_day <= day)
SELECT symbol, day, close, response_id, received_at AS known_at, e AS epsTTM, b AS bookValuePerShareQuarterly, r AS revenuePerShareTTM,
  close / nullif(e, 0) AS pe, close / nullif(b, 0) AS pb, close / nullif(r, 0) AS ps
FROM matched WHERE place = 1
"""

RETRY_PLAN_SQL = """
WITH c AS (SELECT DISTINCT run_id, dataset, symbol, response_id, requested_at, endpoint, params, status,
    coalesce(status = 200 AND json_valid(body), false) AS usable FROM api_responses)
SELECT run_id, dataset, symbol, arg_max(endpoint, (epoch_us(requested_at), response_id)) AS endpoint,
  arg_max(params, (epoch_us(requested_at), response_id)) AS params, arg_max(status, (epoch_us(requested_at), response_id)) AS last_status,
  count(*) AS attempts
FROM c GROUP BY ALL HAVING NOT bool_or(usable)
"""

FINANCIAL_REVISIONS_SQL = """
WITH a AS (
  SELECT DISTINCT response_id, symbol, received_at, body FROM api_responses
  WHERE dataset = 'basic_financial' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
s AS (SELECT response_id, symbol, received_at, freq, json_extract(body, '$.series.' || freq) AS m
  FROM a, (VALUES ('quarterly'), ('annual')) f(freq)),
k AS (SELECT * EXCLUDE m, unnest(json_keys(m)) AS metric, m FROM s WHERE json_type(m) = 'OBJECT'),
e AS (SELECT response_id, symbol, received_at, freq, metric, unnest(CAST(json_extract(m, '$."' || metric || '"') AS JSON[])) AS x
  FROM k WHERE json_type(m, '$."' || metric || '"') = 'ARRAY'),
r AS (
  SELECT symbol, freq, metric, try_strptime(x->>'$.period', '%Y-%m-%d')::DATE AS period, response_id, received_at, max(CAST(x->'$.v' AS DOUBLE)) AS v
  FROM e WHERE json_type(x, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(x, '$.period') = 'VARCHAR'
  GROUP BY ALL),
l AS (SELECT *, lag(v) OVER (PARTITION BY symbol, freq, metric, period ORDER BY epoch_us(received_at), response_id) AS old_v
  FROM r WHERE period IS NOT NULL)
SELECT symbol, freq, metric, period, response_id, received_at AS revised_at, old_v, v AS new_v FROM l WHERE old_v <> v
"""

COMPANIES_SQL = """
SELECT DISTINCT ON (symbol) symbol, received_at, response_id, body->>'$.name' AS name, body->>'$.exchange' AS exchange,
  coalesce(body->>'$.industry', body->>'$.finnhubIndustry') AS industry,
  CASE WHEN json_type(body, '$.shareOutstanding') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(body->'$.shareOutstanding' AS DOUBLE) END AS shares
FROM api_responses
WHERE dataset = 'company_info' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
ORDER BY symbol, received_at DESC, response_id DESC
"""

INDUSTRY_INDEX_SQL = """
WITH RECURSIVE bars AS (""" + DAILY_QUOTE_BARS_SQL + """),
companies AS (""" + COMPANIES_SQL + """),
closes AS (SELECT industry, symbol, day, close * shares AS value FROM bars JOIN companies USING (symbol)
  WHERE industry IS NOT NULL AND shares > 0 AND close > 0),
days AS (SELECT industry, day, lag(day) OVER (PARTITION BY industry ORDER BY day) AS previous, row_number() OVER (PARTITION BY industry ORDER BY day) AS n
  FROM (SELECT DISTINCT industry, day FROM closes)),
worth AS (SELECT d.industry, d.day, d.previous, d.n, c.symbol, arg_max(c.value, c.day) AS value,
    arg_max(c.value, c.day) FILTER (WHERE c.day <= d.previous) AS old_value
  FROM days d JOIN closes c ON c.industry = d.industry AND c.day <= d.day GROUP BY ALL),
totals AS (SELECT industry, day, n, count(*) AS companies, sum(value) AS market_value,
    sum(value) FILTER (WHERE old_value IS NOT NULL) / sum(old_value) AS growth
  FROM worth GROUP BY ALL),
levels AS (
  SELECT industry, day, n, companies, market_value, CAST(100 AS DOUBLE) AS level FROM totals WHERE n = 1
  UNION ALL
  SELECT t.industry, t.day, t.n, t.companies, t.market_value, l.level * t.growth FROM levels l JOIN totals t ON t.industry = l.industry AND t.n = l.n + 1)
SELECT industry, day, companies, market_value, level FROM levels
"""

SECURITY_MASTER_SQL = """
WITH companies AS (""" + COMPANIES_SQL + """),
answers AS (
  SELECT DISTINCT response_id, received_at, body FROM api_responses
  WHERE dataset = 'stock_info' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
elements AS (SELECT response_id, received_at, unnest(CAST(body AS JSON[])) AS e, generate_subscripts(CAST(body AS JSON[]), 1) AS pos FROM answers),
found AS (
  SELECT e->>'$.symbol' AS symbol, 'L' AS origin FROM elements UNION ALL SELECT symbol, 'P' FROM companies UNION ALL SELECT symbol, 'W' FROM watchlist),
tickers AS (
  SELECT upper(trim(symbol, E' \t\n\v\f\r')) AS ticker, bool_or(origin = 'L') AS listed, bool_or(origin = 'W') AS watched,
    list_sort(list_distinct(list(symbol))) AS spellings
  FROM found WHERE trim(symbol, E' \t\n\v\f\r') <> '' GROUP BY 1),
l AS (SELECT DISTINCT ON (ticker) upper(trim(e->>'$.symbol', E' \t\n\v\f\r')) AS ticker, e FROM elements
  ORDER BY ticker, received_at DESC, response_id DESC, pos),
p AS (SELECT DISTINCT ON (ticker) upper(trim(symbol, E' \t\n\v\f\r')) AS ticker, name, industry, exchange FROM companies
  ORDER BY ticker, received_at DESC, response_id DESC)
SELECT ticker, listed, watched, e->>'$.figi' AS figi, e->>'$.description' AS description, e->>'$.type' AS type,
  p.name, industry, exchange, x.code AS exchange_code, spellings
FROM tickers LEFT JOIN l USING (ticker) LEFT JOIN p USING (ticker) LEFT JOIN exchanges x ON x.name = exchange
"""
