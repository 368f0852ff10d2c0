"""Fetch from the market-data REST API on executors.

``fetch`` sends every planned request from inside ``mapInPandas``, so calls
run in parallel across tasks; each task paces itself to its share of the
rate limit. Failures (HTTP errors, timeouts, transport errors) become rows
with a status instead of aborting the run. ``fetch_with_retries`` sends
requests without a usable answer again. The token is read on the executor
from an environment variable and never enters a column.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.functions import json as J

RESPONSE_SCHEMA = (
    "dataset string, symbol string, endpoint string, params string, "
    "requested_at timestamp, received_at timestamp, status int, body string"
)
TRANSPORT_ERROR = -1


class HttpTransport:
    """GET ``base_url + endpoint`` with the request parameters plus the token parameter."""

    def __init__(self, base_url: str, token_env: str = "MARKET_API_TOKEN", timeout: float = 10.0):
        self.base_url = base_url.rstrip("/")
        self.token_env = token_env
        self.timeout = timeout

    def __call__(self, endpoint: str, params: dict, row: dict) -> tuple[int, str | None]:
        from urllib.error import HTTPError
        from urllib.parse import urlencode
        from urllib.request import urlopen

        query = dict(params)
        token = os.environ.get(self.token_env)
        if token:
            query["token"] = token
        url = f"{self.base_url}{endpoint}?{urlencode(query)}"
        try:
            with urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class ReplayTransport:
    """Answer each request from columns joined onto it (``replay_status``, ``replay_body``).

    Used to re-run a pipeline against recorded answers instead of the live API.
    """

    def __call__(self, endpoint: str, params: dict, row: dict) -> tuple[int, str | None]:
        status = row.get("replay_status")
        if status is None or pd.isna(status):
            return 404, None
        return int(status), row.get("replay_body")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def fetch(requests: DataFrame, transport, calls_per_second: float | None = None, partitions: int | None = None,
          carry: Sequence[str] = ()) -> DataFrame:
    """Call the API for every request row; one response row per request, with the ``carry`` columns of the request.

    ``requests`` holds ``dataset, symbol, endpoint, params`` (a string map)
    and, for replays, extra columns the transport reads. The rate limit is
    split evenly over ``partitions`` tasks.
    """
    reqs = requests.repartition(partitions) if partitions else requests
    n = partitions or reqs.rdd.getNumPartitions()
    per_task_interval = (n / calls_per_second) if calls_per_second else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                params = dict(row.get("params") or {})
                wait = last + per_task_interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                started = _now()
                try:
                    status, body = transport(row["endpoint"], params, row)
                except Exception as err:  # a failed call is recorded, not raised
                    status, body = TRANSPORT_ERROR, json.dumps({"error": type(err).__name__})
                out.append(
                    {
                        "dataset": row["dataset"], "symbol": row["symbol"], "endpoint": row["endpoint"],
                        "params": json.dumps(params, sort_keys=True), "requested_at": started,
                        "received_at": _now(), "status": status, "body": body,
                    }
                    | {c: row[c] for c in carry}
                )
            yield pd.DataFrame(out, columns=names)

    schema = StructType([*StructType.fromDDL(RESPONSE_SCHEMA), *requests.select(*carry).schema])
    names = schema.names
    return reqs.mapInPandas(run, schema)


def fetch_with_retries(
    requests: DataFrame, transport, folder: str, max_tries: int = 5, first_pause: float = 5.0, pause: Callable[[float], None] = time.sleep, **limits,
) -> DataFrame:
    """Call the API for every request, and again for those without a usable answer, up to ``max_tries`` times.

    A usable answer has status 200 and a JSON body. Before the second try there is a pause of ``first_pause``
    seconds, before each further one a pause twice as long. ``requests`` has a unique ``request_id``; ``limits`` are
    those of ``fetch`` and hold for retries too.

    Returns one row per call with ``request_id``, ``attempt`` (from 1) and ``usable``. Calls are stored in ``folder``, an
    unused path, as they are made, so a lost executor repeats the calls of its own tasks at most.
    """
    spark, open_ = requests.sparkSession, requests
    for attempt in range(1, max_tries + 1):
        calls = fetch(open_.withColumn("attempt", F.lit(attempt)), transport, carry=("request_id", "attempt"), **limits)
        usable = (F.col("status") == 200) & J.json_kind("body").isNotNull()
        calls = calls.withColumn("usable", F.coalesce(usable, F.lit(False)))
        calls.write.mode("append").parquet(folder)
        made = spark.read.schema(calls.schema).parquet(folder)
        open_ = requests.join(made.where("usable"), "request_id", "left_anti")
        if attempt == max_tries or open_.isEmpty():
            return made
        pause(first_pause * 2 ** (attempt - 1))


def request_outcomes(calls: DataFrame, first_pause: int = 5) -> DataFrame:
    """Per request of ``fetch_with_retries``: tries, status of the last one, whether it was answered, and seconds waited.

    Requests that were given up have ``answered`` false.
    """
    last = F.max_by(F.struct("status", "usable"), "attempt")
    return calls.groupBy("request_id").agg(F.max("attempt").alias("tries"), last.alias("last")).select(
        "request_id", "tries", F.col("last.usable").alias("answered"), "last.status",
        (first_pause * (F.pow(F.lit(2), F.col("tries") - 1) - 1)).cast("bigint").alias("waited_s"))
