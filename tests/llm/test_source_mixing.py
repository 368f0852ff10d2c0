"""Budgets of sources against sharing step by step, and what a mix takes."""

import pytest

from tickerlake.llm.source_mixing import mix_sources, source_targets


def share(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, still_open, rest = {}, set(order), sum(sizes.values())
    while still_open:
        whole = sum(weight[s] for s in still_open)
        over = {s for s in still_open if rest * weight[s] / whole > 3 * sizes[s]}
        if not over:
            return target | {s: rest * weight[s] / whole for s in still_open}
        for s in over:
            target[s] = 3 * sizes[s]
            rest -= 3 * sizes[s]
        still_open -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 900, None: 30}, {"a": 1, "b": 1, "c": 10_000}, {"é": 7, "z": 7, "Z": 0}, {"a": 0}, {"a": 50},
    {str(i): i * i % 97 for i in range(40)}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(share(sizes))


def test_mix_meets_targets(spark):
    rows = [(i, ["web", "books", "news", None][i % 7 % 4], "w " * (i % 50) + "|" * (i % 3), i) for i in range(4000)]
    df = spark.createDataFrame([*rows, (5000, "web", None, 0), (None, "web", "a b", 0), (None, None, "", 0), (7, "news", "a", 1)], "doc_id long, source string, text string, size long")
    got = mix_sources(df).collect()
    assert len(got) == len(rows) + 4
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(df.repartition(3)).collect()))
    for source in ("web", "books", "news", None):
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(r.taken <= 3 * r.size for r in own) and max(r.copies for r in own) - min(r.copies for r in own) <= 1
    assert mix_sources(df.limit(0)).collect() == []
