"""Accuracy of both classifiers on documents whose labels they haven't seen. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tickerlake.llm.quality_model import learn_quality, score_quality
from tickerlake.llm.toxicity import learn_toxicity, score_toxicity

PLAIN = "the market closed higher while analysts expect steady growth in most regions this year and investors wait for new figures".split()
HOSTILE = "idiot moron stupid loser pathetic".split()
OPERATORS = {"quality": (learn_quality, score_quality, "quality_score"), "toxic": (learn_toxicity, score_toxicity, "toxicity")}


def made_up_documents():
    rng = random.Random(3)
    words = lambda n: [rng.choice(PLAIN) for _ in range(n)]
    for i in range(900):
        toxic, good = int(i % 3 == 0), int(i % 2)
        text = words(rng.randrange(30, 90)) if good else words(4) * rng.randrange(8, 20) + ["$$$", "BUY!!!"] * rng.randrange(2, 9)
        for _ in range(toxic * 4):
            text.insert(rng.randrange(len(text)), f"you {rng.choice(HOSTILE)}")
        yield i, " ".join(text), toxic, good


@pytest.fixture(scope="module")
def tables(spark):
    rows = list(made_up_documents())
    odd = [(2000, None), (2001, ""), (2002, " \n"), (None, "the market"), (5, rows[5][1]), (2003, "Ä$ " * 200_000)]
    documents = spark.createDataFrame([(i, t, "x") for i, t, *_ in rows] + [(*r, None) for r in odd], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, x, g) for i, _, x, g in rows] + [(2000, None, None), (None, 1, 1)], "doc_id long, toxic int, quality int")
    return documents, labels


@pytest.mark.parametrize("label", OPERATORS)
def test_held_out_documents(tables, label):
    learn, score, column = OPERATORS[label]
    documents, labels = tables
    scored = score(documents, learn(documents, labels, F.col("doc_id") % 3 != 1)).select("doc_id", column).collect()
    assert len(scored) == documents.count() and all(0 <= r[1] <= 1 for r in scored)
    truth = {r.doc_id: r[label] for r in labels.where("doc_id % 3 = 1" if label == "quality" else "doc_id < 2000").collect()}
    right = [(r[1] >= 0.5) == bool(truth[r[0]]) for r in scored if r[0] in truth]
    assert sum(right) / len(right) >= 0.95
    assert len({r[1] for r in scored if r[0] in (2000, 2001)}) == 1


@pytest.mark.parametrize("label", OPERATORS)
def test_without_labels_and_without_documents(tables, label):
    learn, score, column = OPERATORS[label]
    documents, labels = tables
    model = learn(documents, labels.limit(0), F.lit(True))
    assert {r[0] for r in score(documents, model).select(column).collect()} == {0.5}
    assert score(documents.limit(0), model).collect() == []


@pytest.mark.parametrize("label", OPERATORS)
@pytest.mark.parametrize("count", [2, 4])
def test_with_very_few_labels(tables, label, count):
    learn, score, column = OPERATORS[label]
    documents, labels = tables
    few = labels.where(f"doc_id in ({', '.join(map(str, range(count)))})")
    scored = score(documents.limit(20), learn(documents, few, F.lit(True))).select(column).collect()
    assert len(scored) == 20 and all(0 <= r[0] <= 1 for r in scored)
