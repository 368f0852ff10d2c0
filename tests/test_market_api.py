"""Calls to an API that fails at times. The API and all its answers are made up for the test."""

import pytest

from tickerlake.sources.market_api import TRANSPORT_ERROR, fetch, fetch_with_retries, request_outcomes


@pytest.fixture
def requests(spark):
    return spark.sql("select id as request_id, 'price' as dataset, concat('S', id) as symbol, '/quote' as endpoint, "
                     "map('symbol', concat('S', id)) as params from values (0), (3), (9) as t(id)")


def test_open_requests_are_sent_again_after_growing_pauses(requests, scratch):
    def flaky(endpoint, params, row):
        """Answers symbol S3 on the third try, and S0 on the first; S9 never."""
        if row["attempt"] == 2:
            raise TimeoutError
        return (200, "{}") if row["attempt"] > int(params["symbol"][1:]) - 1 else (200, "<html>") if row["attempt"] == 1 else (500, None)

    pauses = []
    calls = fetch_with_retries(requests, flaky, f"{scratch}/calls", max_tries=4, pause=pauses.append)
    assert pauses == [5, 10, 20]
    got = {(r.request_id, r.attempt, r.status, r.usable) for r in calls.collect()}
    assert got == {(0, 1, 200, True), (3, 1, 200, False), (3, 2, TRANSPORT_ERROR, False), (3, 3, 200, True),
                   (9, 1, 200, False), (9, 2, TRANSPORT_ERROR, False), (9, 3, 500, False), (9, 4, 500, False)}
    assert {tuple(r) for r in request_outcomes(calls).collect()} == {(0, 1, True, 200, 0), (3, 3, True, 200, 15), (9, 4, False, 500, 35)}


def test_calls_keep_to_the_rate(spark, requests):
    many = requests.crossJoin(spark.range(5))
    times = [r.requested_at for r in fetch(many, lambda *_: (200, "{}"), calls_per_second=20.0, partitions=1).collect()]
    assert len(times) == 15 and (max(times) - min(times)).total_seconds() >= 0.69
