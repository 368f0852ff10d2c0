"""Recorded API answers: classification, keyed collapse, sizing and reliability.

The answer log is the largest input and holds exact copies of some rows.
Operators here project the few columns they need (small flags and sizes
computed from the body) before any shuffle, and use copy-insensitive
aggregates (``max_by``, distinct counts) or de-duplicate the small
projection, so bodies are never shuffled just to drop copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake import PER_SYMBOL_DATASETS
from tickerlake.functions import json as J
from tickerlake.functions.dates import millis_between, utc_day_of_timestamp

OK = "ok"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
MAX_MESSAGE_BYTES = 1_000_000


def with_outcome(api: DataFrame) -> DataFrame:
    """Add ``body_kind`` (JSON type or NULL), ``outcome`` and ``body_bytes`` to answers."""
    kind = J.json_kind("body")
    return (
        api.withColumn("_kind", kind)
        .withColumn(
            "outcome",
            F.when(F.col("status") != 200, F.lit(HTTP_ERROR))
            .when(F.col("_kind").isNull(), F.lit(BAD_BODY))
            .otherwise(F.lit(OK)),
        )
        .withColumn("body_kind", F.when(F.col("outcome") == OK, F.col("_kind")))
        .withColumn("body_bytes", F.octet_length("body").cast("bigint"))
        .drop("_kind")
    )


def classify_responses(api: DataFrame) -> DataFrame:
    """One row per distinct response_id: ok, http_error or bad_body, with body kind and size."""
    return (
        with_outcome(api)
        .select("response_id", "run_id", "dataset", "symbol", "status", "outcome", "body_kind", "body_bytes")
        .dropDuplicates(["response_id"])
    )


def ok_answers(api: DataFrame, *datasets: str) -> DataFrame:
    """Answers with status 200 and a valid JSON body, optionally of some datasets."""
    df = api.filter(F.col("status") == 200)
    if datasets:
        df = df.filter(F.col("dataset").isin(*datasets))
    return df.filter(J.json_kind("body").isNotNull())


def dedupe_last_wins(api: DataFrame) -> DataFrame:
    """One answer per (run_id, dataset, symbol): latest requested_at, ties larger response_id.

    ``n_answers`` counts distinct response_ids of the key; copies are
    harmless to both aggregates, so the log is not de-duplicated first.
    """
    ok = ok_answers(api, *PER_SYMBOL_DATASETS).select(
        "run_id", "dataset", "symbol", "response_id", "requested_at",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )
    order = F.struct("requested_at", "response_id")
    return ok.groupBy("run_id", "dataset", "symbol").agg(
        F.max_by(F.struct("response_id", "body_bytes"), order).alias("w"),
        F.count_distinct("response_id").alias("n_answers"),
    ).select("run_id", "dataset", "symbol", "w.response_id", "n_answers", "w.body_bytes")


def chunk_plan(api: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Per (run_id, dataset): records, bytes, and the chunks a count-balanced split needs."""
    kept = dedupe_last_wins(api)
    sized = kept.groupBy("run_id", "dataset").agg(
        F.count("*").alias("n_records"),
        F.sum("body_bytes").cast("bigint").alias("total_bytes"),
    )
    n_chunks = F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(max_bytes))).cast("bigint")
    return sized.withColumn("n_chunks", n_chunks).withColumn(
        "records_per_chunk", F.ceil(F.col("n_records") / F.col("n_chunks")).cast("bigint")
    )


def run_completeness(api: DataFrame) -> DataFrame:
    """Per run: symbols requested, symbols with an ok answer in all four per-symbol datasets,
    failed calls and whether the listing call succeeded."""
    calls = (
        with_outcome(api)
        .select("run_id", "dataset", "symbol", "response_id", (F.col("outcome") == OK).alias("ok"))
        .dropDuplicates(["response_id"])
    )
    per_symbol = (
        calls.filter(F.col("symbol").isNotNull())
        .groupBy("run_id", "symbol")
        .agg(
            *[
                F.max(F.col("ok") & (F.col("dataset") == ds)).alias(ds)
                for ds in PER_SYMBOL_DATASETS
            ]
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("symbols"),
            F.count(F.when(_all_true(PER_SYMBOL_DATASETS), 1)).alias("complete"),
        )
    )
    per_run = calls.groupBy("run_id").agg(
        F.count(F.when(~F.col("ok"), 1)).alias("failed_calls"),
        F.coalesce(F.max(F.col("ok") & (F.col("dataset") == "stock_info")), F.lit(False)).alias("listing_ok"),
    )
    return per_run.join(per_symbol, "run_id", "left").select(
        "run_id",
        F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
        F.coalesce("complete", F.lit(0)).cast("bigint").alias("complete"),
        F.col("failed_calls").cast("bigint").alias("failed_calls"),
        "listing_ok",
    )


def _all_true(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c), F.lit(False))
    return cond


def fetch_error_rates(api: DataFrame) -> DataFrame:
    """Calls and bad bodies per dataset, status and UTC day of request."""
    calls = (
        with_outcome(api)
        .select(
            "response_id", "dataset", "status",
            utc_day_of_timestamp("requested_at").alias("day"),
            (F.col("outcome") == BAD_BODY).alias("bad"),
        )
        .dropDuplicates(["response_id"])
    )
    return calls.groupBy("dataset", "status", "day").agg(
        F.count("*").alias("calls"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_bodies"),
    )


def response_latency_quantiles(api: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 and exact max latency (ms) of calls per dataset.

    ``percentile_approx`` merges mergeable sketches map-side, so a dataset
    holding most calls is not funnelled through one task; ``accuracy`` of
    10,000 bounds the rank error to 0.01% of the calls.
    """
    calls = api.select(
        "response_id", "dataset", millis_between("requested_at", "received_at").alias("latency_ms")
    ).dropDuplicates(["response_id"])
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return calls.groupBy("dataset").agg(
        F.count("*").alias("calls"),
        q.alias("q"),
        F.max("latency_ms").alias("max_ms"),
    ).select(
        "dataset", "calls",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
        "max_ms",
    )


def retry_plan(api: DataFrame) -> DataFrame:
    """Requests of each run that never got a usable answer, as they were sent last.

    A request is a run, dataset and symbol (NULL for the listing). Any usable answer of the run, early or late,
    settles it. ``params`` stay verbatim, so news is asked for with its first date range.
    """
    calls = with_outcome(api).select(
        "run_id", "dataset", "symbol", "response_id", "requested_at", "endpoint", "params", "status", (F.col("outcome") == OK).alias("usable"))
    last = F.max_by(F.struct("endpoint", "params", "status"), F.struct("requested_at", "response_id"))
    return calls.groupBy("run_id", "dataset", "symbol").agg(
        F.max("usable").alias("usable"), last.alias("last"), F.count_distinct("response_id").alias("attempts")
    ).where("not usable").select("run_id", "dataset", "symbol", "last.endpoint", "last.params", F.col("last.status").alias("last_status"), "attempts")
