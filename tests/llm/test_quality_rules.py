"""Measurements of texts against plain Python, and policies against their definition."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tickerlake.llm.quality_rules import POLICIES, RULES, ablations, fails, rule_ledger


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def made_up_texts():
    rng = random.Random(2)
    parts = ["a", "b", "ü", "🙂", "AND", "#*", "|", "\n", "\n\n", "\t", " \r", " ", "x\n"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(300))) for _ in range(300)]
    return [*texts, None, "", " \n", "a", "a b", "a b c", "x y z " * 3000, "word " * 49, "  x\x1c"]


def test_measurements(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r[0]: tuple(r[1:6]) for r in rule_ledger(df).collect()}
    assert got == {i: measure(t) for i, t in enumerate(texts)}


def test_policies_and_ablations(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts())], "doc_id long, text string")
    ledger = rule_ledger(df).cache()
    names, rows = list(RULES), ledger.collect()
    own = lambda r: {n for n in POLICIES["v1"] if r.failures >> names.index(n) & 1}
    assert ledger.where(fails("v1")).count() == sum(bool(own(r)) for r in rows)
    for row in ablations(ledger, "v1").collect():
        assert row.failed == sum(row.rule in own(r) for r in rows)
        assert row.failed_by_it_alone == sum(own(r) == {row.rule} for r in rows)
    assert ledger.where(F.col("n_words") < 50).where(~fails("base")).count() == 0
    assert rule_ledger(df.limit(0)).collect() == []
