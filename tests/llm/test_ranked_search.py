"""Ranked search against exact scores of all pairs in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from tickerlake.llm import ranked_search
from tickerlake.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, k):
    held = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n_docs, n_words = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in held:
            m = 75 + 25 * c.total() * n_docs // n_words
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            scored.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scored)[:k], 1) if s]
    return sorted(out)


@pytest.mark.parametrize("at_once", [(4096, 1 << 21), (3, 50)])
def test_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once[0])
    monkeypatch.setattr(ranked_search, "MOST_BOUNDS", at_once[1])
    rng = random.Random(4)
    word = lambda: rng.choice(["Über", "x1", "the", "THE", "É", "é", "k", "🙂"]) + str(int(rng.expovariate(0.05)))
    text = lambda n: rng.choice([" ", ", ", "\n-"]).join(word() for _ in range(n))
    documents = [(i, text(rng.randrange(60))) for i in range(300)] + [(300, text(4000)), (301, None), (302, ""), (303, "., !")]
    documents += [(400 + i, documents[i][1]) for i in range(40)]
    items = [(i, text(rng.randrange(12))) for i in range(8)] + [(8, None), (9, "the0 the0 the0"), (10, "nowhere"), (11, documents[5][1])]
    frame = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, score string").repartition(4)
    got = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert sorted(map(tuple, got)) == brute_force(documents, items, 7)


def test_empty_tables_and_null_ids(spark):
    rows = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in rank_documents(rows, items).orderBy("rank").collect()] == [(1, 2), (2, 2), (3, None)]
    assert rank_documents(rows.limit(0), items).collect() == []
    assert rank_documents(rows, items.limit(0)).collect() == []
