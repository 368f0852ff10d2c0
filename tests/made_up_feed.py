"""Small feed tables for tests. All rows are made up for the tests."""

import json
from datetime import datetime

from tickerlake.sources.tables import API_RESPONSES, table_path

API = ("response_id long, run_id long, dataset string, symbol string, endpoint string, params map<string,string>, "
       "requested_at timestamp, received_at timestamp, status int, body string")


def answer(number, dataset, symbol, body, run=1):
    at = datetime(2024, 5, 1, 12, number)
    return number, run, dataset, symbol, "/x", {}, at, at, 200, body if isinstance(body, str) else json.dumps(body)


def feed(spark, folder, answers):
    spark.createDataFrame(answers, API).write.mode("append").parquet(table_path(folder, API_RESPONSES))
    return folder
