"""Fundamentals series: flatten ragged metric histories and align them by period.

A fundamentals record carries ``series.quarterly`` and ``series.annual``:
for each metric an array of ``{period, v}`` observations, newest first, of
different lengths. ``series_long`` turns them into long rows;
``align_periods`` folds long rows into one row per symbol and calendar
bucket with one column per declared metric, after a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.functions.dates import parse_iso_date
from tickerlake.operators.tables import metrics_text

QUARTERLY = "quarterly"
ANNUAL = "annual"
GRAINS = {QUARTERLY: "quarter", ANNUAL: "year"}

OBSERVATION = "struct<period:string,v:double>"


def _observations(text: Column) -> Column:
    """Observations of one metric's array; anything else but null gives one without a period, which is then reported."""
    malformed = F.when(text.isNotNull(), F.array(F.lit(None).cast(OBSERVATION)))
    return F.coalesce(J.elements(text, OBSERVATION), malformed)


def series_by_metric(text: Column, freq: str) -> Column:
    """The arrays of ``{period, v}`` of a fundamentals body's ``freq`` series, by metric.

    ``v`` is parsed as a double; a value that is not a JSON number is NULL
    while the rest of its array is kept. If any metric is malformed, each is
    parsed by itself, which leaves the others whole.
    """
    values = lambda kind: J.parse(text, f"struct<series:struct<{freq}:map<string,{kind}>>>").getField("series").getField(freq)
    one_by_one = F.transform_values(values("string"), lambda _, metric: _observations(metric))
    return F.coalesce(values(f"array<{OBSERVATION}>"), one_by_one)


def raw_observations(records: DataFrame) -> DataFrame:
    """Every series element: ``symbol, freq, metric, period_text, v`` (periods unparsed)."""
    per_freq = [
        records.select(
            "symbol", F.lit(freq).alias("freq"), F.explode(series_by_metric(metrics_text(), freq)).alias("metric", "obs")
        )
        for freq in (QUARTERLY, ANNUAL)
    ]
    exploded = per_freq[0].unionByName(per_freq[1])
    return exploded.select("symbol", "freq", "metric", F.inline("obs")).withColumnRenamed("period", "period_text")


def series_long(records: DataFrame) -> DataFrame:
    """Long rows ``symbol, freq, metric, period, v`` with valid periods only.

    Every metric present is kept, declared or not; empty arrays give no rows;
    repeated elements give repeated rows; a null ``v`` is kept as NULL.
    """
    obs = raw_observations(records)
    return obs.select(
        "symbol", "freq", "metric", parse_iso_date("period_text").alias("period"), "v"
    ).filter(F.col("period").isNotNull())


def period_parse_rejects(records: DataFrame) -> DataFrame:
    """Series elements whose period is missing, null or not a valid ``yyyy-MM-dd`` date."""
    obs = raw_observations(records)
    return obs.filter(parse_iso_date("period_text").isNull()).select(
        "symbol", "freq", "metric", "period_text", "v"
    )


def align_periods(
    long: DataFrame,
    metrics: Sequence[str],
    grain: str,
    fill_value: float | None = None,
) -> DataFrame:
    """One row per symbol and calendar bucket, one ``<metric>_v`` column per metric.

    ``long`` holds ``symbol, metric, period, v``. The bucket is the first day
    of the calendar ``grain`` ('quarter' or 'year') holding the period. A
    cell takes the value of the latest-dated non-null observation in its
    bucket, ties taking the larger value; NULL when the metric has no
    non-null observation there. With ``fill_value``, a metric with no
    observation at all in the bucket gets ``fill_value`` while reported nulls
    stay NULL. The result does not depend on input order or partitioning.

    Rows are shuffled once, by symbol. The metrics that a symbol reports for
    one day then share a row, so a task holds a row per day, not one per
    observation. Both steps keep plain numbers and dates, which Spark
    aggregates by hashing instead of sorting.
    """
    wanted = long.filter(F.col("metric").isin(*metrics)).select("symbol", "metric", "period", "v").repartition("symbol")
    of_day, of_bucket = [], []
    for i, m in enumerate(metrics):
        is_m, v = F.col("metric") == m, F.col(f"v{i}")
        of_day.append(F.max(F.when(is_m, F.col("v"))).alias(f"v{i}"))
        of_bucket.append(F.max_by(v, F.when(v.isNotNull(), F.col("period"))).alias(f"{m}_v"))
        if fill_value is not None:
            of_day.append(F.max(is_m).alias(f"seen{i}"))
            of_bucket.append(F.max(f"seen{i}").alias(f"_{m}_seen"))
    days = wanted.groupBy("symbol", "period").agg(*of_day)
    out = days.groupBy("symbol", F.trunc("period", grain).alias("period")).agg(*of_bucket)
    if fill_value is not None:
        out = out.select(
            "symbol",
            "period",
            *[
                F.when(F.col(f"_{m}_seen"), F.col(f"{m}_v")).otherwise(F.lit(float(fill_value))).alias(f"{m}_v")
                for m in metrics
            ],
        )
    return out


def series_zipped(records: DataFrame, metrics: Sequence[str], freq: str = QUARTERLY) -> DataFrame:
    """The zipped wide form: one row per symbol and array position.

    For every metric ``m`` the row holds ``<m>_period`` (a date, NULL when
    invalid or past the end of a shorter array) and ``<m>_v``. Arrays of
    different lengths pad with NULL.
    """
    maps = records.select("symbol", series_by_metric(metrics_text(), freq).alias(freq))
    arrays = [
        F.coalesce(F.element_at(F.col(freq), F.lit(m)), F.array().cast(f"array<{OBSERVATION}>")).alias(m)
        for m in metrics
    ]
    zipped = maps.select("symbol", F.arrays_zip(*arrays).alias("z"))
    rows = zipped.select("symbol", F.posexplode("z").alias("position", "e"))
    cols = []
    for m in metrics:
        cols.append(parse_iso_date(F.col("e").getField(m).getField("period")).alias(f"{m}_period"))
        cols.append(F.col("e").getField(m).getField("v").alias(f"{m}_v"))
    return rows.select("symbol", "position", *cols)


def unzip_series(zipped: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pair ``<m>_v`` and ``<m>_period`` columns by name back into long rows.

    Each pair with a non-null period becomes one observation ``(metric,
    period, v)``.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"{m}_period").alias("period"), F.col(f"{m}_v").alias("v"))
            for m in metrics
        ]
    )
    return zipped.select("symbol", F.inline(pairs)).filter(F.col("period").isNotNull())
