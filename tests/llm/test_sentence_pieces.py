"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

from sentencepiece import SentencePieceProcessor

from tickerlake.llm.sentence_pieces import decode_ids, encode_texts

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def made_up_texts():
    rng = random.Random(1)
    parts = ["the", "The", " ", "  ", "\n", "\t", "über", "ñ", "🙂", "東京", "ing", "tion", "<s>", "</s>", "<0x41>", "▁", "\x00", "1234", "a", "b", "e", " ", "�", "..", "ﬁ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += [" " * k + tail for k in range(70) for tail in ("", "abc", "🙂", "\n", "\n x")]
    return [*texts, None, "", "the" * 4000, "a" * 5000, " " * 20001, "東京都" * 3000, "x y " * 9000, "abcdefghijklmnop" * 700]


def test_equals_library(spark):
    library, texts = SentencePieceProcessor(model_file=MODEL), made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    got = {r.doc_id: (r.ids, r.text) for r in decode_ids(encode_texts(df, MODEL), MODEL).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[i] == (ids, library.decode(ids)), repr(text)[:200]


def test_nulls_repeats_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.ids)) for r in encode_texts(df, MODEL).collect()) == [("1", 1), ("1", 1), ("None", 2)]
    assert decode_ids(encode_texts(df.limit(0), MODEL), MODEL).collect() == []
