"""Periodic runs against a search that tries every period at every word."""

import random

from tickerlake.llm import periodic_runs
from tickerlake.llm.periodic_runs import collapse_runs


def brute_force(text):
    words = (text or "").encode().split()
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            stop = start
            while stop + p < len(words) and words[stop] == words[stop + p]:
                stop += 1
            if stop + p - start >= max(6, 4 * p):
                found.setdefault((start, stop + p - start), p)
            start = stop + 1
    runs = sorted((start, length, p) for (start, length), p in found.items())
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "ja", "ja " * 5, "ja " * 6, "ja " * 777 + "nein " + "ja " * 8, "a b " * 3, "a b " * 4 + "a",
             "a a a b " * 30, ("x y " * 4 + "z ") * 9, "ü b c\t" * 12, " ".join(map(str, range(3000)))]
    for letters in (2, 3, 9, 200):
        for _ in range(25):
            words = [str(rng.randrange(letters)) for _ in range(rng.randrange(90))]
            for _ in range(rng.randrange(4)):
                at, p = rng.randrange(len(words) + 1), rng.randrange(1, 9)
                words[at:at] = (words[at : at + p] or ["w"]) * rng.randrange(2, 9)
            texts.append(" ".join(words))
    return texts + texts[40:60]


def test_equals_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    for trials in (periodic_runs.MOST_TRIALS, 50):
        monkeypatch.setattr(periodic_runs, "MOST_TRIALS", trials)
        got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(rows).collect()}
        assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a b " * 5), (1, "a b " * 5), (None, "a b " * 5)], "doc_id long, text string")
    assert [r.collapsed for r in collapse_runs(rows).collect()] == ["a b"] * 3
    assert collapse_runs(rows.limit(0)).collect() == []
