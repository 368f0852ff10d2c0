"""Typed projections of current records into the published tables.

Each function takes current records ``(dataset, symbol, chunk_no, payload)``
already narrowed to one dataset and returns a typed table. Payloads are
parsed with explicit schemas (only the needed branch), so a number field
that holds text becomes NULL instead of failing the job, and the parse does
not depend on schema inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.catalog import (
    LISTING_COLUMNS,
    Metric,
    column_clashes,
)
from tickerlake.functions import json as J
from tickerlake.functions.dates import day_in_zone, parse_iso_date, utc_day_of_epoch

EMPTY_PAYLOAD = "empty_payload"
BAD_SHAPE = "bad_shape"

PROFILE_FIELDS = (
    "struct<country:string,currency:string,estimateCurrency:string,exchange:string,"
    "industry:string,finnhubIndustry:string,ipo:string,logo:string,marketCapitalization:double,"
    "name:string,phone:string,shareOutstanding:double,ticker:string,weburl:string>"
)
QUOTE_FIELDS = "struct<c:double,d:double,dp:double,h:double,l:double,o:double,pc:double,t:double>"
ARTICLE_FIELDS = (
    "struct<category:string,datetime:double,headline:string,id:bigint,image:string,"
    "related:string,source:string,summary:string,url:string>"
)
LISTING_FIELDS = "struct<" + ",".join(f"{n}:string" for n, _ in LISTING_COLUMNS if n != "symbol") + ">"


def metrics_text(payload="payload"):
    """The ``metrics`` member of a ``{symbol, metrics}`` payload as JSON text (NULL when absent)."""
    return J.member_text(payload, "metrics")


def with_metrics_shape(records: DataFrame) -> DataFrame:
    """Add ``metrics`` (JSON text), ``metrics_kind`` and ``metrics_size`` (entries of an object)."""
    return (
        records.withColumn("metrics", metrics_text())
        .withColumn("metrics_kind", J.json_kind(F.col("metrics")))
        .withColumn(
            "metrics_size",
            F.when(F.col("metrics_kind") == "object", F.size(J.as_object_map("metrics"))),
        )
    )


def company_profiles(records: DataFrame) -> DataFrame:
    """The company dimension: one typed row per record whose metrics is a non-empty object.

    Text fields pass verbatim; ``phone`` stays text (leading zeros and '+'
    kept); ``ipo`` is a strict ``yyyy-MM-dd`` date or NULL; the two amounts
    are doubles or NULL. ``symbol`` is the record key, not ``ticker``.
    """
    shaped = with_metrics_shape(records).filter(
        (F.col("metrics_kind") == "object") & (F.col("metrics_size") > 0)
    )
    p = J.parse(F.col("metrics"), PROFILE_FIELDS)
    return shaped.select(
        "symbol",
        p.getField("country").alias("country"),
        p.getField("currency").alias("currency"),
        p.getField("estimateCurrency").alias("estimateCurrency"),
        p.getField("exchange").alias("exchange"),
        F.coalesce(p.getField("industry"), p.getField("finnhubIndustry")).alias("industry"),
        parse_iso_date(p.getField("ipo")).alias("ipo"),
        p.getField("logo").alias("logo"),
        p.getField("marketCapitalization").alias("marketCapitalization"),
        p.getField("name").alias("name"),
        p.getField("phone").alias("phone"),
        p.getField("shareOutstanding").alias("shareOutstanding"),
        p.getField("ticker").alias("ticker"),
        p.getField("weburl").alias("weburl"),
    )


def price_quotes(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """The quote fact: one row per record whose metrics is a non-empty object.

    Prices are doubles (NULL when null or not numbers); rows of zeros are
    kept. ``t`` is the calendar day of the quote's epoch seconds in ``tz``
    (UTC by default), never the session zone.
    """
    shaped = with_metrics_shape(records).filter(
        (F.col("metrics_kind") == "object") & (F.col("metrics_size") > 0)
    )
    q = J.parse(F.col("metrics"), QUOTE_FIELDS)
    day = utc_day_of_epoch(q.getField("t")) if tz == "UTC" else day_in_zone(q.getField("t"), tz)
    return shaped.select(
        "symbol", *[q.getField(c).alias(c) for c in ("c", "d", "dp", "h", "l", "o", "pc")], day.alias("t")
    )


def articles(records: DataFrame) -> DataFrame:
    """``symbol`` and one ``a`` struct per element of a news record's metrics array; its fields are NULL if it is no object."""
    shaped = with_metrics_shape(records).filter(F.col("metrics_kind") == "array")
    return shaped.select("symbol", F.explode(J.elements("metrics", ARTICLE_FIELDS)).alias("a"))


def news_articles(records: DataFrame, replace_summary_commas: bool = True) -> DataFrame:
    """The news fact: one row per listed article, no de-duplication.

    Every ',' in ``summary`` becomes ';' (the headline keeps its commas)
    unless ``replace_summary_commas`` is off; ``datetime`` is the UTC day of
    the article's epoch seconds.
    """
    a = F.col("a")
    summary = F.translate(a.getField("summary"), ",", ";") if replace_summary_commas else a.getField("summary")
    return articles(records).select(
        a.getField("url").alias("url"),
        summary.alias("summary"),
        a.getField("id").alias("id"),
        a.getField("source").alias("source"),
        a.getField("headline").alias("headline"),
        a.getField("image").alias("image"),
        a.getField("category").alias("category"),
        a.getField("related").alias("related"),
        utc_day_of_epoch(a.getField("datetime")).alias("datetime"),
        "symbol",
    )


def stock_listing(records: DataFrame) -> DataFrame:
    """The exchange listing: one row per listing record whose payload is an object.

    Listed fields pass as text verbatim (padding kept, numbers as their JSON
    text); other fields are dropped; ``symbol`` is the record key.
    """
    objects = records.filter(J.is_json_object("payload"))
    s = J.parse(F.col("payload"), LISTING_FIELDS)
    return objects.select("symbol", *[s.getField(n).alias(n) for n, _ in LISTING_COLUMNS if n != "symbol"])


def stock_listing_top(listing: DataFrame, n: int = 51) -> DataFrame:
    """The first ``n`` listed securities by symbol in binary order (a top-k, not a sort)."""
    return listing.orderBy(F.col("symbol").asc()).limit(n)


def basic_metrics(records: DataFrame, snapshot_metrics: Sequence[Metric]) -> DataFrame:
    """The metric snapshot: one row per fundamentals record whose metrics is an object.

    One column per declared snapshot metric, named with '/' replaced by '_';
    numbers as doubles and dates as strict ``yyyy-MM-dd`` dates; undeclared
    keys dropped, absent keys NULL. Declared names that would share a column are an error.
    """
    if clashes := column_clashes(snapshot_metrics):
        raise ValueError(f"declared metrics share a column name: {clashes}")
    fields = ",".join(
        f"`{m.name}`:{'double' if m.value_type == 'double' else 'string'}" for m in snapshot_metrics
    )
    shaped = with_metrics_shape(records).filter(F.col("metrics_kind") == "object")
    snap = J.parse(F.col("metrics"), f"struct<metric:struct<{fields}>>").getField("metric")
    cols = []
    for m in snapshot_metrics:
        v = snap.getField(m.name)
        cols.append((v if m.value_type == "double" else parse_iso_date(v)).alias(m.column))
    return shaped.select("symbol", *cols)


def metric_name_collisions(records: DataFrame) -> DataFrame:
    """Snapshot keys of one symbol that become one column name after '/' -> '_', case-insensitively."""
    shaped = with_metrics_shape(records).filter(F.col("metrics_kind") == "object")
    keys = shaped.select(
        "symbol",
        F.explode(F.map_keys(J.parse(F.col("metrics"), "struct<metric:map<string,string>>").getField("metric"))).alias("key"),
    ).distinct()
    named = keys.withColumn("column_name", F.lower(F.translate("key", "/", "_")))
    return (
        named.groupBy("symbol", "column_name")
        .agg(F.array_sort(F.collect_set("key")).alias("raw_keys"))
        .withColumn("n_keys", F.size("raw_keys"))
        .filter(F.col("n_keys") >= 2)
    )


def record_rejects(records: DataFrame) -> DataFrame:
    """Current records that fit none of their table's shapes, with a reason.

    Listing payloads must be objects; profile and quote metrics must be
    non-empty objects; news metrics an array; fundamentals metrics an object.
    """
    shaped = with_metrics_shape(records)
    kind = F.col("metrics_kind")
    ds = F.col("dataset")
    reason = (
        F.when(ds == "stock_info", F.when(~J.is_json_object("payload"), F.lit(BAD_SHAPE)))
        .when(
            ds.isin("company_info", "price"),
            F.when(kind.isNull() | (kind == "null") | (F.col("metrics_size") == 0), F.lit(EMPTY_PAYLOAD))
            .when(kind != "object", F.lit(BAD_SHAPE)),
        )
        .when(ds == "news", F.when(kind.isNull() | (kind != "array"), F.lit(BAD_SHAPE)))
        .when(ds == "basic_financial", F.when(kind.isNull() | (kind != "object"), F.lit(BAD_SHAPE)))
    )
    return (
        shaped.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("dataset", "symbol", "reason", F.col("payload").alias("raw"))
    )


def dim_date(spark: SparkSession, start: str = "2020-01-01", end: str = "2025-12-31") -> DataFrame:
    """The calendar dimension: one row per day from ``start`` to ``end`` inclusive.

    ``day_of_week`` counts from Sunday = 1; ``week_of_year`` is the ISO week
    beside the calendar ``year``.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.weekofyear(d).cast("bigint").alias("week_of_year"),
        F.quarter(d).cast("bigint").alias("quarter"),
    )
