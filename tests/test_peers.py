"""Nearest companies against a comparison of all pairs. All companies are made up for the test."""

import math
import random
from statistics import fmean, pstdev

import pytest

from tickerlake.operators import peers


@pytest.mark.parametrize("block", [7, 1000])
def test_peers_equal_a_comparison_of_all_pairs(spark, block):
    rng = random.Random(3)
    companies = [(f"S{i}", rng.choice(["Shops"] * 5 + ["Banks"]), *(float(rng.choice([1, 2, 3, rng.gauss(0, 9)])) for _ in range(4)), 7.0) for i in range(150)]
    companies += [("x", "Alone", 1.0, 1.0, 1.0, 1.0, 7.0), ("y", "Pair", 1.0, 1.0, 1.0, 1.0, 7.0), ("é", "Pair", 1.0, 1.0, 1.0, 1.0, 7.0)]
    columns = list(zip(*companies))[2:6]
    place = {c[0]: [(v - fmean(col)) / pstdev(col) for v, col in zip(c[2:6], columns)] for c in companies}
    expected = {}
    for symbol, industry, *_ in companies:
        others = [(round(math.dist(place[symbol], place[o[0]]), 9), o[0]) for o in companies if o[1] == industry and o[0] != symbol]
        expected |= {(symbol, rank): (peer, industry, distance) for rank, (distance, peer) in enumerate(sorted(others)[:5], 1)}
    table = spark.createDataFrame(companies, "symbol string, industry string, " + ", ".join(f"{m} double" for m in peers.MEASURES))
    found = peers.nearest_peers(peers.standardised(table), block=block).collect()
    assert len(found) == len(expected)
    assert {(r.symbol, r["rank"]): (r.industry, round(r.distance, 9)) for r in found} == {k: v[1:] for k, v in expected.items()}
    ties = {(r.symbol, round(r.distance, 9)) for r in found if expected[r.symbol, r["rank"]][0] != r.peer}
    assert len(ties) < 20 and {r.peer for r in found if r.symbol == "y"} == {"é"}


def test_no_companies(spark):
    empty = spark.createDataFrame([], "symbol string, industry string, " + ", ".join(f"{m} double" for m in peers.MEASURES))
    assert peers.nearest_peers(peers.standardised(empty)).collect() == []
