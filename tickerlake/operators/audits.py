"""Key and coverage audits: the declared keys are not enforced, so they are checked.

Audits report offending values as rows (orphans, duplicates, unlisted or
missing symbols) instead of failing a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.functions import json as J

WHITE_SPACE = " \t\n\x0b\f\r"
LISTING_ITEM = "struct<symbol:string>"


def normalise_symbol(c):
    """Ticker text with surrounding white space trimmed and letters upper-cased."""
    return F.upper(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE)))


def listing_answers(api: DataFrame) -> DataFrame:
    """Listing answers (status 200, body a JSON array)."""
    answers = api.filter((F.col("dataset") == "stock_info") & (F.col("status") == 200))
    return answers.filter(J.is_json_array("body"))


def listed_symbols(answers: DataFrame) -> DataFrame:
    """``response_id, run_id, received_at, symbol`` for every element of listing answers."""
    items = J.elements("body", LISTING_ITEM)
    return answers.select(
        "response_id", "run_id", "received_at", F.explode(items).alias("e")
    ).select("response_id", "run_id", "received_at", F.col("e.symbol").alias("symbol"))


def listing_diff(api: DataFrame) -> DataFrame:
    """Securities added to or removed from the listing between consecutive runs.

    Each run's listing is its latest-received answer; runs are ordered by
    that time. Only the per-run winner table (one row per run) goes through
    an unpartitioned window; symbol sets are compared with anti joins on
    (run, symbol).
    """
    answers = listing_answers(api).select("run_id", "response_id", "received_at", "body")
    winners = answers.groupBy("run_id").agg(
        F.max_by("response_id", F.struct("received_at", "response_id")).alias("response_id"),
        F.max("received_at").alias("received_at"),
    )
    ordered = winners.withColumn(
        "prev_run", F.lag("run_id").over(Window.orderBy("received_at", "response_id"))
    )
    chosen = answers.join(winners.select("run_id", "response_id"), ["run_id", "response_id"], "left_semi")
    sets = listed_symbols(chosen).filter(F.col("symbol").isNotNull()).select("run_id", "symbol").distinct()
    pairs = ordered.filter(F.col("prev_run").isNotNull()).select("run_id", "prev_run")
    cur = sets.join(pairs, "run_id")
    prev = sets.withColumnRenamed("run_id", "prev_run").join(pairs, "prev_run")
    added = cur.join(
        sets.withColumnRenamed("run_id", "prev_run"), ["prev_run", "symbol"], "left_anti"
    ).select("run_id", "symbol", F.lit("added").alias("change"))
    removed = prev.join(sets, ["run_id", "symbol"], "left_anti").select(
        "run_id", "symbol", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def watchlist_unlisted(watchlist: DataFrame, api: DataFrame) -> DataFrame:
    """Watchlist rows whose normalised symbol is on no recorded listing."""
    listed = (
        listed_symbols(listing_answers(api))
        .select(normalise_symbol("symbol").alias("symbol_norm"))
        .filter(F.col("symbol_norm").isNotNull())
        .distinct()
    )
    entries = watchlist.select("position", "symbol", normalise_symbol("symbol").alias("symbol_norm"))
    return entries.join(listed, "symbol_norm", "left_anti").select("position", "symbol", "symbol_norm")


def watchlist_duplicates(watchlist: DataFrame) -> DataFrame:
    """Normalised tickers held by two or more watchlist rows, with spellings and positions."""
    entries = watchlist.select("position", "symbol", normalise_symbol("symbol").alias("symbol_norm"))
    return (
        entries.groupBy("symbol_norm")
        .agg(
            F.count("*").alias("n_entries"),
            F.array_sort(F.collect_set("symbol")).alias("spellings"),
            F.array_sort(F.collect_list("position")).alias("positions"),
        )
        .filter(F.col("n_entries") >= 2)
    )


def orphans(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, label: str) -> DataFrame:
    """Distinct non-null fact key values with no dimension row: ``fk, value, rows``."""
    keys = fact.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("rows"))
    missing = keys.join(dim.select(F.col(dim_key).alias("_k")).distinct(), "_k", "left_anti")
    value = F.date_format("_k", "yyyy-MM-dd") if dict(fact.dtypes).get(key) == "date" else F.col("_k").cast("string")
    return missing.select(F.lit(label).alias("fk"), value.alias("value"), "rows")


def fk_audit(checks: Sequence[tuple[DataFrame, str, DataFrame, str, str]]) -> DataFrame:
    """Union of orphan reports for ``(fact, key, dim, dim_key, label)`` checks."""
    reports = [orphans(*c) for c in checks]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def key_counts(table: DataFrame, key: str) -> DataFrame:
    """Rows of each value of a primary key, NULL included: ``value, rows``."""
    return table.groupBy(F.col(key).cast("string").alias("value")).agg(F.count("*").alias("rows"))


def key_summary(counts: DataFrame, label: str) -> DataFrame:
    """One row that sums up the ``key_counts`` of a key: rows, distinct values, NULLs and values held by several rows."""
    known, total = F.col("value").isNotNull(), lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return counts.agg(
        total("rows").alias("row_count"), F.count_if(known).alias("distinct_keys"),
        total(F.when(~known, F.col("rows"))).alias("null_rows"), F.count_if(known & (F.col("rows") > 1)).alias("duplicate_keys"),
    ).select(F.lit(label).alias("pk"), "*")


def key_faults(counts: DataFrame, label: str) -> DataFrame:
    """Values that break a primary key: NULL, and those held by several rows."""
    return counts.where("value is null or rows > 1").select(F.lit(label).alias("pk"), "value", "rows")
