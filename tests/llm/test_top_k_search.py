"""Top-k search against sorting all inner products."""

import random

from tickerlake.llm.top_k_search import exact_top_k


def brute_force(rows, asked, k):
    rows = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    out = set()
    for q, vector in rows:
        if q in asked:
            scores = sorted((-sum(map(int.__mul__, vector, v)), i) for i, v in rows if i != q and len(v) == len(vector))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_equals_sorting(spark):
    rng = random.Random(6)
    rows = [(i, [rng.randrange(-300, 300) for _ in range(6)]) for i in range(700)]
    rows += [(1000 + i, [100, 100, 100, -5, 0, 0]) for i in range(300)] + [(2000, None), (2001, [1, None, 3, 4, 5, 6]), (None, [9] * 6)]
    rows += [(3000, [1, 2]), (3001, [5, 5]), (3002, []), (3003, [2**29] * 6), (3004, [-(2**29)] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "id long, vector array<bigint>, score int").repartition(5)
    asked = {i for i, _ in rows if i is not None and i % 50 == 0} | {3001, 3003}
    got = exact_top_k(df.where(df.id.isin(asked)), df, 5)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, asked, 5)


def test_few_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, vector array<bigint>")
    assert sorted(map(tuple, exact_top_k(df, df, 5).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert exact_top_k(df.limit(0), df, 5).collect() == exact_top_k(df, df.limit(0), 5).collect() == []
