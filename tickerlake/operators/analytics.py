"""Star-schema joins and analytics over the published tables.

Dimension joins are left joins, so a fact row never disappears because its
dimension row is missing. The calendar and exchange list are bounded by
their parameters, so they are broadcast; company profiles grow with the
watchlist and are left to adaptive execution to size at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


CALENDAR_PARTS = ("year", "quarter", "week_of_year", "day_of_week")


def with_calendar(fact: DataFrame, day: str, calendar: DataFrame) -> DataFrame:
    """Fact rows with year, quarter, ISO week and weekday of the date in ``day``; NULL outside the calendar."""
    days = calendar.select(F.col("date").alias(day), *CALENDAR_PARTS)
    return fact.join(F.broadcast(days), day, "left").select(fact["*"], *CALENDAR_PARTS)


def star_metrics_company(snapshot: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each snapshot row with its company's name, industry, exchange and country."""
    dims = profiles.select("symbol", "name", "industry", "exchange", "country")
    return snapshot.select("symbol", "marketCapitalization", "peTTM", "beta", "52WeekHigh").join(
        dims, "symbol", "left"
    ).select("symbol", "name", "industry", "exchange", "country", "marketCapitalization", "peTTM", "beta", "52WeekHigh")


def metric_coverage(financials: DataFrame, metric_columns: Sequence[str]) -> DataFrame:
    """Per metric column and period: rows of the period and rows with a value.

    One aggregate per period produces every metric's count side by side;
    ``stack``-style unpivoting afterwards touches one row per period only.
    """
    per_period = financials.groupBy("period").agg(
        F.count("*").alias("symbols"),
        *[F.count(F.col(f"`{m}`")).alias(f"_n{i}") for i, m in enumerate(metric_columns)],
    )
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_n{i}").alias("with_value")) for i, m in enumerate(metric_columns)])
    return per_period.select("period", "symbols", F.inline(pairs)).select(
        "metric", "period", "symbols", "with_value"
    )


def industry_eps_quantiles(financials: DataFrame, profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count and approximate quartiles of quarterly EPS per industry and period."""
    joined = financials.select("symbol", "period", "eps_v").filter(F.col("eps_v").isNotNull()).join(
        profiles.select("symbol", "industry"), "symbol", "left"
    )
    q = F.percentile_approx("eps_v", [0.25, 0.5, 0.75], accuracy)
    return joined.groupBy("industry", "period").agg(F.count("*").alias("n"), q.alias("q")).select(
        "industry", "period", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def market_cap_top_per_industry(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` companies by market capitalisation per industry (ties by symbol).

    A per-industry window over profiles; an industry holds at most the
    companies of the watchlist, and ``row_number`` keeps no more than ``k``.
    """
    ranked = profiles.filter(F.col("industry").isNotNull() & F.col("marketCapitalization").isNotNull())
    w = Window.partitionBy("industry").orderBy(F.col("marketCapitalization").desc(), F.col("symbol").asc())
    return ranked.select(
        "industry", F.row_number().over(w).alias("rank"), "symbol", "name", "marketCapitalization"
    ).filter(F.col("rank") <= k)


def quarterly_yoy_growth(financials: DataFrame, metrics: Sequence[str] = ("eps", "salesPerShare")) -> DataFrame:
    """Year-over-year growth of metrics: each row against the same symbol's row one year earlier.

    An equi-join on (symbol, period - 1 year) instead of a window, so a
    missing quarter never shifts the comparison.
    """
    cols = ["symbol", "period", *[f"{m}_v" for m in metrics]]
    cur = financials.select(*cols)
    prev = financials.select(
        "symbol",
        F.add_months("period", 12).alias("period"),
        *[F.col(f"{m}_v").alias(f"prev_{m}") for m in metrics],
    )
    joined = cur.join(prev, ["symbol", "period"], "left")
    out = []
    for m in metrics:
        v, p = F.col(f"{m}_v"), F.col(f"prev_{m}")
        out += [v.alias(f"{m}_v"), p.alias(f"prev_{m}"), F.when(p != 0, (v - p) / F.abs(p)).alias(f"{m}_yoy")]
    return joined.select("symbol", "period", *out)


def star_quarter_report(quarterly: DataFrame, yearly: DataFrame, quotes: DataFrame, articles: DataFrame,
                        profiles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fundamentals, quotes and news side by side per company and calendar quarter.

    Each fact is first reduced to one row per company and quarter, so facts never multiply each other and every
    count adds up to its fact's rows. Rows with no day in the calendar share one with year and quarter NULL. Annual EPS
    is shown in each quarter of its year.
    """
    key = ("symbol", "year", "quarter")
    facts = {"n_quarterly": (quarterly, "period", "eps_v"), "n_yearly": (yearly, "period", "annual_eps_v"),
             "n_quotes": (quotes, "t", "c"), "n_articles": (articles, "datetime", None)}
    parts = []
    for count, (fact, day, value) in facts.items():
        values = [F.max("eps_v" if value == "annual_eps_v" else value).alias(value)] if value else []
        parts.append(with_calendar(fact, day, calendar).groupBy(*key).agg(F.count("*").alias(count), *values))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    rows = both.groupBy(*key).agg(*[F.max(c).alias(c) for c in ("eps_v", "annual_eps_v", "c")],
                                  *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in facts])
    dated = lambda value: F.when(F.col("year").isNotNull(), value)
    annual = F.max("annual_eps_v").over(Window.partitionBy("symbol", "year"))
    rows = rows.withColumns({"annual_eps_v": dated(annual), "eps_v": dated(F.col("eps_v"))})
    return rows.join(profiles.select("symbol", "name", "industry"), "symbol", "left").select(
        *key, "name", "industry", "eps_v", "annual_eps_v", "c", *facts)
