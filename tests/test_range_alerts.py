"""Range alerts over a topic that arrives in and out of order. All messages are made up for the test."""

import json
from datetime import datetime

import pytest

from tickerlake.plans.stream_jobs import stream_range_alerts
from tickerlake.sources.tables import TOPIC_LOG, TOPIC_SCHEMA, table_path

quote = lambda c, t=5: ("price_1", {"metrics": {"c": c, "t": t}})
reported = lambda **bounds: ("basic_financial_1", {"metrics": {"metric": {f"52Week{k}": v for k, v in bounds.items()}}})
MESSAGES = [quote(99), reported(High=10, Low=5), quote(11), quote(10), reported(High=12, Low="4"), quote(11), quote(4), quote(13, 0), reported(High=1),
            quote(2), quote("50"), reported(Low=60), quote(20)]
ALERTS = [(2, "high", 11, 10), (6, "low", 4, 5), (9, "high", 2, 1), (9, "low", 2, 5), (12, "high", 20, 1), (12, "low", 20, 60)]


@pytest.mark.parametrize("batches", [[range(13)], [range(0, 13, 2), range(1, 13, 2)]])
def test_alerts_do_not_depend_on_batches(spark, scratch, batches):
    for batch in [*batches, batches[0]]:
        rows = [("t", 0, i, datetime(2024, 5, 1, 12, 30 - i), json.dumps({"A": MESSAGES[i][1], "category": MESSAGES[i][0]})) for i in batch]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(table_path(scratch, TOPIC_LOG))
        alerts = sorted((r.offset, r.kind, r.c, r.bound) for r in stream_range_alerts(spark, scratch).collect())
    assert alerts == ALERTS
