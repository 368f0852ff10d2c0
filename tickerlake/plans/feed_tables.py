"""Jobs over the topic: from packed messages to the published market tables.

Each job takes a SparkSession and the base path holding the feed's tables
(``topic_log``, ``watchlist``, ``metric_catalog``, ``exchanges``) and returns
a DataFrame. Landing rules, unpacking and chunk precedence are shared, and
every job narrows the topic to the datasets it needs before any message is
unpacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import PER_SYMBOL_DATASETS
from tickerlake.catalog import declared_metrics, metric_names
from tickerlake.functions import json as J
from tickerlake.operators import analytics as AN
from tickerlake.operators import audits as A
from tickerlake.operators import messages as M
from tickerlake.operators import peers as P
from tickerlake.operators import quotes as Q
from tickerlake.operators import series as S
from tickerlake.operators import tables as TB
from tickerlake.sources import tables as T

QUARTERLY_GRAIN = "quarter"
ANNUAL_GRAIN = "year"


def landed(spark: SparkSession, base: str, *datasets: str, dedupe: bool = True) -> DataFrame:
    """Landable topic records, optionally of some datasets only."""
    df = M.landed_records(T.topic_log(spark, base), dedupe=dedupe)
    return df.filter(F.col("dataset").isin(*datasets)) if datasets else df


def latest_messages(spark: SparkSession, base: str, *datasets: str) -> DataFrame:
    """Latest landed message per label. Copies of a record are identical, so no de-duplication."""
    return M.latest_message_per_label(landed(spark, base, *datasets, dedupe=False))


def current(spark: SparkSession, base: str, *datasets: str) -> DataFrame:
    """Current records of some datasets (all when none is named)."""
    return M.current_records(latest_messages(spark, base, *datasets))


def current_watched(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    """Current records of one dataset whose symbol is on the watchlist, exactly as spelled."""
    return M.restrict_to_watchlist(current(spark, base, dataset), T.watchlist(spark, base))


# Topic views ---------------------------------------------------------------

def latest_message_per_label(spark: SparkSession, base: str) -> DataFrame:
    """The latest landed message of every label."""
    return latest_messages(spark, base)


def current_records(spark: SparkSession, base: str) -> DataFrame:
    """One current record per dataset and symbol, lowest chunk winning."""
    return current(spark, base)


def unpack_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every entry of every landed message (not only the latest), for history and audits."""
    return M.unpack_entries(landed(spark, base), "partition", "offset", "timestamp", "dataset", "chunk_no")


def topic_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that cannot be landed, with the reason."""
    return M.topic_rejects(T.topic_log(spark, base))


def chunk_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Chunk numbers missing between the lowest and highest chunk of each dataset."""
    return M.chunk_gaps(latest_messages(spark, base))


def watchlist_absent(spark: SparkSession, base: str) -> DataFrame:
    """Per per-symbol dataset, watchlist symbols with no current record of exactly that spelling."""
    symbols = T.watchlist(spark, base).select("symbol").distinct()
    wanted = symbols.select(F.explode(F.array(*[F.lit(d) for d in PER_SYMBOL_DATASETS])).alias("dataset"), "symbol")
    have = current(spark, base, *PER_SYMBOL_DATASETS).select("dataset", "symbol")
    return wanted.join(have, ["dataset", "symbol"], "left_anti").select("dataset", "symbol")


# Fundamentals --------------------------------------------------------------

def _fundamentals(spark: SparkSession, base: str) -> DataFrame:
    return current_watched(spark, base, "basic_financial")


def quarterly_financials(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly metric series aligned to one row per watchlist symbol and calendar quarter."""
    metrics = metric_names(T.metric_catalog(spark, base), S.QUARTERLY)
    long = S.series_long(_fundamentals(spark, base)).filter(F.col("freq") == S.QUARTERLY)
    return S.align_periods(long, metrics, QUARTERLY_GRAIN)


def yearly_financials(spark: SparkSession, base: str) -> DataFrame:
    """Annual metric series aligned to one row per watchlist symbol and calendar year."""
    metrics = metric_names(T.metric_catalog(spark, base), S.ANNUAL)
    long = S.series_long(_fundamentals(spark, base)).filter(F.col("freq") == S.ANNUAL)
    return S.align_periods(long, metrics, ANNUAL_GRAIN)


def financials_zero_filled(spark: SparkSession, base: str, fill_value: float = 0.0) -> DataFrame:
    """Quarterly financials with cells lacking any observation set to ``fill_value``."""
    metrics = metric_names(T.metric_catalog(spark, base), S.QUARTERLY)
    long = S.series_long(_fundamentals(spark, base)).filter(F.col("freq") == S.QUARTERLY)
    return S.align_periods(long, metrics, QUARTERLY_GRAIN, fill_value=fill_value)


def series_long(spark: SparkSession, base: str) -> DataFrame:
    """Every series element of current watchlist fundamentals as a long row."""
    return S.series_long(_fundamentals(spark, base))


def period_parse_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Series elements whose period is not a valid date."""
    return S.period_parse_rejects(_fundamentals(spark, base))


def series_zipped(spark: SparkSession, base: str) -> DataFrame:
    """Declared quarterly series zipped by array position, one row per symbol and position."""
    metrics = metric_names(T.metric_catalog(spark, base), S.QUARTERLY)
    return S.series_zipped(_fundamentals(spark, base), metrics, S.QUARTERLY)


def series_realigned(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly financials rebuilt from the zipped form by pairing columns by name."""
    metrics = metric_names(T.metric_catalog(spark, base), S.QUARTERLY)
    zipped = S.series_zipped(_fundamentals(spark, base), metrics, S.QUARTERLY)
    return S.align_periods(S.unzip_series(zipped, metrics), metrics, QUARTERLY_GRAIN)


def basic_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The metric snapshot of every watchlist symbol, one typed column per declared metric."""
    snapshot = declared_metrics(T.metric_catalog(spark, base), "snapshot")
    return TB.basic_metrics(_fundamentals(spark, base), snapshot)


def metric_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot keys of a symbol that clash once '/' becomes '_' (case-insensitive)."""
    return TB.metric_name_collisions(_fundamentals(spark, base))


# Profiles, quotes, news, listing -------------------------------------------

def company_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The company dimension from current profile records of watchlist symbols."""
    return TB.company_profiles(current_watched(spark, base, "company_info"))


def price_quotes(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """The quote fact from current quote records of watchlist symbols."""
    return TB.price_quotes(current_watched(spark, base, "price"), tz=tz)


def news_articles(spark: SparkSession, base: str) -> DataFrame:
    """The news fact: one row per article under each watchlist symbol's current news."""
    return TB.news_articles(current_watched(spark, base, "news"))


def stock_listing(spark: SparkSession, base: str) -> DataFrame:
    """The exchange listing from all current listing records."""
    return TB.stock_listing(current(spark, base, "stock_info"))


def stock_listing_top(spark: SparkSession, base: str, n: int = 51) -> DataFrame:
    """The first ``n`` listed securities by symbol."""
    return TB.stock_listing_top(stock_listing(spark, base), n)


def dim_date(spark: SparkSession, base: str | None = None, start: str = "2020-01-01", end: str = "2025-12-31") -> DataFrame:
    """The calendar dimension (the base path is not needed; kept for a uniform signature)."""
    return TB.dim_date(spark, start, end)


def record_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Current records that fit none of their table's shapes, with a reason."""
    watched = M.restrict_to_watchlist(current(spark, base, *PER_SYMBOL_DATASETS), T.watchlist(spark, base))
    listing = current(spark, base, "stock_info")
    return TB.record_rejects(watched.unionByName(listing))


def market_tables(spark: SparkSession, base: str, current: DataFrame) -> dict[str, DataFrame]:
    """The eight published tables derived from one current-record table."""
    return record_tables(spark, base, current) | {"dim_date": TB.dim_date(spark)}


def record_tables(spark: SparkSession, base: str, current: DataFrame, owner: str | None = None) -> dict[str, DataFrame]:
    """The seven tables that come from current records.

    If the records have a column ``owner``, such as their fetch run, each owner gets tables of its own: the tables'
    operators take the symbol as an opaque key, so owner and symbol go through them as one key.
    """
    catalog = T.metric_catalog(spark, base)
    watched = M.restrict_to_watchlist(current.filter(F.col("dataset").isin(*PER_SYMBOL_DATASETS)), T.watchlist(spark, base))

    def of(ds: str) -> DataFrame:
        records = (current if ds == "stock_info" else watched).filter(F.col("dataset") == ds)
        return records.withColumn("symbol", F.struct(owner, "symbol")) if owner else records

    long = S.series_long(of("basic_financial"))
    tables = {
        "quarterly_financials": S.align_periods(long.filter(F.col("freq") == S.QUARTERLY), metric_names(catalog, S.QUARTERLY), "quarter"),
        "yearly_financials": S.align_periods(long.filter(F.col("freq") == S.ANNUAL), metric_names(catalog, S.ANNUAL), "year"),
        "basic_metrics": TB.basic_metrics(of("basic_financial"), declared_metrics(catalog, "snapshot")),
        "company_profiles": TB.company_profiles(of("company_info")),
        "news_articles": TB.news_articles(of("news")),
        "price_quotes": TB.price_quotes(of("price")),
        "stock_listing": TB.stock_listing(of("stock_info")),
    }
    if not owner:
        return tables
    return {name: df.select(*["symbol.*" if c == "symbol" else F.col(f"`{c}`") for c in df.columns]) for name, df in tables.items()}


# Star schema and analytics -------------------------------------------------

def star_news_calendar(spark: SparkSession, base: str) -> DataFrame:
    """News rows joined to their calendar day; days outside the calendar keep NULL parts."""
    return AN.with_calendar(news_articles(spark, base), "datetime", TB.dim_date(spark))


def star_price_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Quotes joined to their calendar day; days outside the calendar keep NULL parts."""
    return AN.with_calendar(price_quotes(spark, base), "t", TB.dim_date(spark))


def star_quarterly_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly financials joined to the calendar day on which their quarter starts."""
    return AN.with_calendar(quarterly_financials(spark, base), "period", TB.dim_date(spark))


def star_yearly_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Yearly financials joined to the calendar day on which their year starts."""
    return AN.with_calendar(yearly_financials(spark, base), "period", TB.dim_date(spark))


def star_metrics_company(spark: SparkSession, base: str) -> DataFrame:
    """Metric snapshots joined to company profiles on symbol."""
    return AN.star_metrics_company(basic_metrics(spark, base), company_profiles(spark, base))


def star_quarter_report(spark: SparkSession, base: str) -> DataFrame:
    """Fundamentals, quotes and news per company and calendar quarter, from records parsed once."""
    t = market_tables(spark, base, current(spark, base).checkpoint())
    return AN.star_quarter_report(t["quarterly_financials"], t["yearly_financials"], t["price_quotes"], t["news_articles"],
                                  t["company_profiles"], t["dim_date"])


def fk_checks(tables: dict[str, DataFrame]):
    """The five declared foreign keys of the published tables as audit checks."""
    cal = tables["dim_date"]
    return [
        (tables["quarterly_financials"], "period", cal, "date", "quarterly_financials.period"),
        (tables["yearly_financials"], "period", cal, "date", "yearly_financials.period"),
        (tables["news_articles"], "datetime", cal, "date", "news_articles.datetime"),
        (tables["price_quotes"], "t", cal, "date", "price_quotes.t"),
        (tables["basic_metrics"], "symbol", tables["company_profiles"], "symbol", "basic_metrics.symbol"),
    ]


def fk_audit(spark: SparkSession, base: str) -> DataFrame:
    """Orphan foreign-key values of the published facts.

    The current records are parsed once and checkpointed (reliably, into
    the shared checkpoint folder), and all six tables are derived from them.
    """
    tables = market_tables(spark, base, current(spark, base).checkpoint())
    return A.fk_audit(fk_checks(tables))


def _key_counts(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {"dim_company_info.symbol": A.key_counts(company_profiles(spark, base), "symbol"),
            "dim_date.date": A.key_counts(dim_date(spark, base), "date")}


def pk_audit(spark: SparkSession, base: str) -> DataFrame:
    """Soundness of the two declared primary keys: one row for each, faulty or not. ``pk_faults`` lists the faults."""
    companies, days = (A.key_summary(counts, key) for key, counts in _key_counts(spark, base).items())
    return companies.unionByName(days)


def pk_faults(spark: SparkSession, base: str) -> DataFrame:
    """Each NULL or repeated value of the two declared primary keys, with its number of rows."""
    companies, days = (A.key_faults(counts, key) for key, counts in _key_counts(spark, base).items())
    return companies.unionByName(days)


def metric_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per declared quarterly metric and period: symbols and symbols with a value."""
    metrics = metric_names(T.metric_catalog(spark, base), S.QUARTERLY)
    return AN.metric_coverage(quarterly_financials(spark, base), [f"{m}_v" for m in metrics])


def industry_eps_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """EPS count and approximate quartiles per industry and quarter."""
    return AN.industry_eps_quantiles(quarterly_financials(spark, base), company_profiles(spark, base))


def market_cap_top_per_industry(spark: SparkSession, base: str) -> DataFrame:
    """The five largest companies by market capitalisation in each industry."""
    return AN.market_cap_top_per_industry(company_profiles(spark, base))


def quarterly_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year growth of quarterly EPS and sales per share."""
    return AN.quarterly_yoy_growth(quarterly_financials(spark, base))


def comparable_companies(spark: SparkSession, base: str) -> DataFrame:
    """The five companies of its industry most like each company in valuation and profitability."""
    measured = basic_metrics(spark, base).select("symbol", *P.MEASURES).dropna()
    companies = company_profiles(spark, base).where("industry is not null").select("symbol", "industry").join(measured, "symbol").checkpoint()
    return P.nearest_peers(P.standardised(companies))


def quote_local_day(spark: SparkSession, base: str) -> DataFrame:
    """Each current quote's day in its exchange's time zone and in UTC."""
    records = current_watched(spark, base, "price")
    quotes = TB.price_quotes(records).select("symbol")
    seconds = TB.with_metrics_shape(records).select(
        "symbol", J.parse(F.col("metrics"), TB.QUOTE_FIELDS).getField("t").alias("t_seconds")
    )
    return Q.quote_local_day(
        quotes.join(seconds, "symbol"), company_profiles(spark, base), T.exchanges(spark, base)
    )


# Reference SQL (DuckDB) for the calendar dimension; tests compare it with dim_date.
DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date, year(d)::BIGINT AS year, month(d)::BIGINT AS month, day(d)::BIGINT AS day,
       (dayofweek(d) + 1)::BIGINT AS day_of_week, weekofyear(d)::BIGINT AS week_of_year, quarter(d)::BIGINT AS quarter
FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)
"""
