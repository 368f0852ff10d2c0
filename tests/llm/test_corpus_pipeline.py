"""The corpus pipeline from a documents table to piece ids. Texts and the credential are made up for the test."""

import os
import random

import sentencepiece

import corpus_pipeline
from tickerlake.llm.queries import PIECE_MODEL

SECRET = "password = hunter2hunter2"


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("mar", "gro", "tra", "sto", "ban") for b in ("ket", "wth", "der", "ck", "king", "ly", "ing")]
    texts = {i: " ".join(rng.choice(words) for _ in range(80)) for i in range(60)}
    texts |= {60 + i: "BUY!!! $$$ " * 40 + str(i) for i in range(30)}
    texts |= {100: texts[3], 101: texts[4] + " " + SECRET, 102: texts[5] + " ending", None: texts[6][::-1]}
    texts[4] = texts[4].upper()
    rows = [(i, t, ("web", "books", None)[(i or 0) % 3], "en", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, source string, lang string, n_chars long")
    # Columns that carry the names of the stages' own must come through unchanged.
    docs = docs.selectExpr("*", "doc_id + 1 as copy", "doc_id + 2 as taken_copies", "doc_id + 3 as quality_score", "doc_id + 4 as others")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.spool(stage(spark, docs, scratch), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
            assert result.where("doc_id is not null and (copy, taken_copies, quality_score, others) <> (doc_id + 1, doc_id + 2, doc_id + 3, doc_id + 4)").count() == 0
        docs, kept[name] = result, result.collect()
    ids = lambda name: {r.doc_id for r in kept[name]}
    good = ids("quality classifier")
    assert good == set(texts) - set(range(60, 90))
    assert ids("near-duplicate removal") == good - {100, 101, 102}
    assert all(SECRET not in r.text for r in kept["secret redaction"]) and len(kept["secret redaction"]) == len(kept["near-duplicate removal"])
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    expected = sorted(pieces.encode(r.text, add_eos=True) for r in kept["source mixing"])
    assert sorted(list(r.ids) for r in kept["piece encoding"]) == expected
