"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from tickerlake.llm.components import connected_components
from tickerlake.llm.near_dedup import near_duplicates


def brute_force(rows, size, threshold):
    def shingles(text):
        words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * common >= threshold * (len(sets[a]) + len(sets[b]) - common):
                old, new = sorted((group[a], group[b]))[::-1]
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def made_up_rows():
    rng = random.Random(5)
    words = lambda n: [rng.choice("the of market share Ärger rose fell b c d e f".split()) + str(rng.randrange(40)) for _ in range(n)]
    rows, base = [], words(160)
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = words(1)[0]
        rows.append((i, " ".join(copy)))
    rows += [(200 + i, " ".join(words(rng.randrange(1, 80)))) for i in range(60)]
    rows += [(300, ""), (301, None), (302, " \n"), (303, "Two words"), (304, "two  WORDS"), (305, "one"), (306, rows[7][1].upper()), (307, "ÄÖ " * 30000)]
    return rows


@pytest.mark.parametrize(("size", "threshold"), [(3, 85), (5, 80)])
def test_equals_comparison_of_all_pairs(spark, size, threshold):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int").repartition(4)
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(df, size, threshold).collect()}
    assert got == brute_force(rows, size, threshold)


def test_nulls_repeats_and_empty_table(spark):
    df = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    got = [tuple(r) for r in near_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted([(2, 1, 2, True), (2, 1, 2, True), (None, 1, 2, False), (None, 0, None, False)], key=str)
    assert near_duplicates(df.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (7, None)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1100)}
