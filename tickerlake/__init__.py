"""tickerlake: a Spark-native engine for market-data feeds.

It turns recorded REST answers and packed topic messages into typed,
analysis-ready tables: company profiles, quotes, fundamentals aligned by
calendar quarter and year, news, exchange listings and a calendar dimension,
with key audits and reject tables instead of silent drops.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst can prune, push down and codegen the whole plan.
"""

DATASETS = ("stock_info", "company_info", "basic_financial", "price", "news")
"""The five datasets a fetch run collects, in the order a run requests them."""

PER_SYMBOL_DATASETS = ("company_info", "basic_financial", "price", "news")
"""Datasets fetched once per watchlist symbol (the listing is per exchange)."""

__all__ = ["DATASETS", "PER_SYMBOL_DATASETS"]
