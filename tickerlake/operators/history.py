"""Incremental tables kept from every recorded answer: company upserts, profile
versions, and quarterly financials with revisions.

Merges are aggregates over ``stored UNION batch`` keyed by the table key and
ordered by an arrival key kept in the stored table, so merging batches in
arrival order, or merging the same answers twice, yields the same table as
one full run. No per-key Python state and no driver loop is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.functions import json as J
from tickerlake.functions.dates import parse_iso_date
from tickerlake.operators.series import ANNUAL, QUARTERLY, series_by_metric
from tickerlake.operators.tables import PROFILE_FIELDS

COMPANY_TEXT = ("country", "currency", "estimateCurrency", "exchange", "industry", "logo", "name", "phone", "ticker", "weburl")
COMPANY_FIELDS = COMPANY_TEXT + ("ipo", "marketCapitalization", "shareOutstanding")
TRACKED = ("name", "exchange", "industry", "country", "currency", "ipo")


def profile_answers(api: DataFrame) -> DataFrame:
    """Profile answers whose body is a non-empty JSON object (status 200)."""
    answers = api.filter((F.col("dataset") == "company_info") & (F.col("status") == 200))
    return answers.filter(F.size(J.as_object_map("body")) > 0)


def merge_company_dim(answers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Upsert profile answers into the company dimension keyed by symbol.

    The body merged last (received_at, then response_id) supplies every
    field; ``last_response_id`` and ``last_received_at`` record it and order
    later merges.
    """
    p = J.parse(F.col("body"), PROFILE_FIELDS)
    parsed = {c: p.getField(c) for c in COMPANY_TEXT}
    parsed["industry"] = F.coalesce(p.getField("industry"), p.getField("finnhubIndustry"))
    parsed["ipo"] = parse_iso_date(p.getField("ipo"))
    parsed["marketCapitalization"] = p.getField("marketCapitalization")
    parsed["shareOutstanding"] = p.getField("shareOutstanding")
    incoming = answers.select(
        "symbol", F.struct(*[parsed[c].alias(c) for c in COMPANY_FIELDS]).alias("f"),
        F.struct(F.col("received_at").alias("r"), F.col("response_id").alias("i")).alias("k"),
    )
    if stored is not None:
        incoming = incoming.unionByName(
            stored.select(
                "symbol",
                F.struct(*[F.col(c) for c in COMPANY_FIELDS]).alias("f"),
                F.struct(F.col("last_received_at").alias("r"), F.col("last_response_id").alias("i")).alias("k"),
            )
        )
    merged = incoming.groupBy("symbol").agg(F.max_by("f", "k").alias("f"), F.max("k").alias("k"))
    return merged.select(
        "symbol",
        *[F.col(f"f.{c}").alias(c) for c in ("country", "currency", "estimateCurrency", "exchange", "industry")],
        F.col("f.ipo").alias("ipo"),
        *[F.col(f"f.{c}").alias(c) for c in ("logo", "name", "phone", "ticker", "weburl")],
        F.col("f.marketCapitalization").alias("marketCapitalization"),
        F.col("f.shareOutstanding").alias("shareOutstanding"),
        F.col("k.i").alias("last_response_id"),
        F.col("k.r").alias("last_received_at"),
    )


def profile_history(answers: DataFrame) -> DataFrame:
    """Slowly changing history of tracked profile fields: one row per version.

    A version starts at a symbol's first answer and at every answer whose
    tracked fields (raw text; missing equals null) differ from the previous
    answer's. The window runs per symbol over its answers, one per fetch run.
    """
    tracked = J.parse(F.col("body"), "struct<" + ",".join(f"{c}:string" for c in TRACKED) + ">")
    rows = answers.select(
        "symbol", "received_at", "response_id", *[tracked.getField(c).alias(c) for c in TRACKED]
    ).dropDuplicates(["response_id"])
    w = Window.partitionBy("symbol").orderBy("received_at", "response_id")
    sig = F.struct(*TRACKED)
    changed = rows.withColumn("_prev", F.lag(sig).over(w)).filter(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(sig)
    )
    wv = Window.partitionBy("symbol").orderBy("received_at", "response_id")
    return changed.select(
        "symbol",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(wv).alias("valid_to"),
        *TRACKED,
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "symbol", "valid_from", "valid_to", "is_current", *TRACKED
    )


def financial_observations(api: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Quarterly observations of declared metrics from every fundamentals answer.

    Columns: ``symbol, metric, period, v, received_at, response_id``; invalid
    periods are dropped and non-numbers are NULL. Copies of an answer yield
    identical rows, which the max-based merge ignores.
    """
    answers = api.filter((F.col("dataset") == "basic_financial") & (F.col("status") == 200)).filter(
        J.is_json_object("body")
    )
    per_metric = answers.select(
        "symbol", "received_at", "response_id",
        F.explode(series_by_metric(F.col("body"), QUARTERLY)).alias("metric", "obs"),
    ).filter(F.col("metric").isin(*metrics))
    return per_metric.select(
        "symbol", "metric", "received_at", "response_id", F.inline("obs")
    ).select(
        "symbol", "metric", parse_iso_date("period").alias("period"), "v", "received_at", "response_id"
    ).filter(F.col("period").isNotNull())


def merge_financial_cells(observations: DataFrame, stored_cells: DataFrame | None = None) -> DataFrame:
    """Best observation per (symbol, quarter, metric), merged into stored cells.

    A cell keeps the non-null observation with the latest period, ties the
    latest received_at, then the larger response_id, then the larger value. It
    is NULL when the quarter has only null observations of the metric.
    """
    cells = observations.select(
        "symbol",
        F.trunc("period", "quarter").alias("quarter"),
        "metric",
        F.when(F.col("v").isNotNull(), F.struct("period", "received_at", "response_id", "v")).alias("best"),
    )
    if stored_cells is not None:
        cells = cells.unionByName(stored_cells.select("symbol", "quarter", "metric", "best"))
    return cells.groupBy("symbol", "quarter", "metric").agg(F.max("best").alias("best"))


def financials_wide(cells: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per symbol and quarter of the merged cells, with one ``<m>_v`` column per metric."""
    return cells.groupBy("symbol", F.col("quarter").alias("period")).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("best.v"))).alias(f"{m}_v") for m in metrics]
    )


def financial_revisions(api: DataFrame) -> DataFrame:
    """Every reported figure that a later fundamentals answer changed, with its old and new value.

    A figure is one metric of a symbol in one quarterly or annual period. Answers are ordered by received_at, then
    response_id, and each is compared with the latest one before it that reports the figure. If an answer repeats a
    figure, its largest value counts. First reports and unchanged repeats give no rows, a return to an older value does.

    Reports are shuffled once, by symbol, metric and period, which spreads a symbol that is asked for often.
    """
    answers = api.where("dataset = 'basic_financial' and status = 200").where(J.is_json_object("body"))
    series = F.explode(F.map_from_arrays(F.array(F.lit(QUARTERLY), F.lit(ANNUAL)), F.array(
        series_by_metric(F.col("body"), QUARTERLY), series_by_metric(F.col("body"), ANNUAL)))).alias("freq", "metrics")
    metrics = answers.select("symbol", "received_at", "response_id", series).select(
        "symbol", "received_at", "response_id", "freq", F.explode("metrics").alias("metric", "reports"))
    figure = ("symbol", "freq", "metric", "period")
    reports = metrics.select("symbol", "received_at", "response_id", "freq", "metric", F.inline("reports")).withColumn(
        "period", parse_iso_date("period")).where("period is not null and v is not null").repartition(*figure)
    values = reports.groupBy(*figure, "received_at", "response_id").agg(F.max("v").alias("new_v"))
    earlier = F.lag("new_v").over(Window.partitionBy(*figure).orderBy("received_at", "response_id"))
    return values.withColumn("old_v", earlier).where("old_v <> new_v").select(
        *figure, "response_id", F.col("received_at").alias("revised_at"), "old_v", "new_v")
