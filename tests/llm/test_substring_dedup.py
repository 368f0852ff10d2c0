"""Repeated passages against a brute-force search over all windows."""

import random

from tickerlake.llm import substring_dedup
from tickerlake.llm.substring_dedup import WINDOW, remove_repeats


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out[doc_id] = (len(words), len(gone), kept)
    return out


def made_up_rows():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "a", "of", "über", "x y", "market", "b1", "🙂", "fell", "rose"]) + str(rng.randrange(9))
    passage = " ".join(word() for _ in range(45))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(60))) + "\n" + passage[i:] + "\t" + " ".join(word() for _ in range(30))) for i in range(40)]
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, "ja " * 500), (103, "ja " * 70), (104, ""), (105, None), (106, " \n\t "), (107, "a b c")]
    rows += [(108, passage + " " + passage), (None, passage), (109, " ".join(str(i) for i in range(6000)) + " " + passage)]
    return rows


def test_equals_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, starts string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(df).collect()}
    assert got == brute_force(rows)


def test_windows_meet_across_slices_and_parts_of_buckets(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "MOST_WINDOWS", 300)
    test_equals_brute_force(spark)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(df).collect()) == [(1, 0), (1, 0), (2, 50)]
    assert remove_repeats(df.limit(0)).collect() == []
