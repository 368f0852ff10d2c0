"""The join to facts before and after against a search through all facts."""

import random

from tickerlake.operators.timeline import with_neighbours


def test_every_row_finds_its_neighbours(spark):
    rng = random.Random(6)
    symbol = lambda: rng.choice(["busy"] * 6 + ["a", "b", None])
    facts = [(symbol(), rng.choice([None, *range(0, 200, 3)]), i) for i in range(300)] + [("late", 150, 900)]
    rows = [(symbol(), rng.choice([None, *range(-5, 210)]), i) for i in range(300)] + [("late", 1, 900), ("none", 1, 901)] * 2

    def expected(s, t, i):
        own = sorted((f_t, n) for f_s, f_t, n in facts if None not in (f_s, f_t, s, t) and f_s == s)
        return s, t, i, max((f for f in own if f[0] <= t), default=None), min((f for f in own if f[0] > t), default=None)

    got = with_neighbours(spark.createDataFrame(rows, "symbol string, time int, i int").repartition(4),
                          spark.createDataFrame(facts, "symbol string, time int, n int"), 10).collect()
    plain = lambda r: (r.symbol, r.time, r.i, r.before and tuple(r.before), r.after and tuple(r.after))
    assert sorted(map(plain, got), key=repr) == sorted((expected(*r) for r in rows), key=repr)
