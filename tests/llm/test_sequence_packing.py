"""Token pieces against the tokenizer itself, and packing against what must hold and the least number of sequences."""

import os
import random
import struct
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tickerlake.llm import sequence_packing
from tickerlake.llm.sequence_packing import best_fit, empty_sequences, pack_pieces, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    texts = [None, "", " \n ", "It's 12 o'clock, İSTANBUL ΣΑΣ é ́x 🙂🙂 a​b", "<|endoftext|>a <|endoftext|> b", "x" * 3000, "don 't\x1fgo\x85on " * 900, "Zürich\r\nfell"]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    got = defaultdict(list)
    for r in token_pieces(rows, PATH, 100).orderBy("doc_id", "piece").collect():
        assert (r.start, r.piece) == (len(got[r.doc_id]), len(got[r.doc_id]) // 100) and 0 < r.length <= 100
        got[r.doc_id] += struct.unpack(f"<{r.length}I", r.ids)
    tokenizer = Tokenizer.from_file(PATH)
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def check_sequences(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_few_sequences_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "BLOCK_ROWS", 100)
    rng = random.Random(1)
    lengths = [min(100, int(rng.expovariate(1 / 20)) + 1) for _ in range(1500)] + [100] * 7
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length int, offset string").repartition(3)
    packed = pack_pieces(rows, 100).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == list(enumerate(lengths))
    assert check_sequences(packed, 100) <= -(-sum(lengths) // 100) + 1
    assert pack_pieces(rows.limit(0), 100).collect() == []


def test_large_pieces_end_without_gain(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "BLOCK_ROWS", 10)
    rows = spark.createDataFrame([(60,)] * 45, "length int")
    assert check_sequences(pack_pieces(rows, 100).collect(), 100) == 45


def test_exchanges_empty_sequences_that_best_fit_leaves():
    rng, better = random.Random(2), 0
    for _ in range(100):
        lengths = np.array([rng.randrange(15, 60) for _ in range(30)])
        start = best_fit(lengths, 100)
        end = empty_sequences(start, lengths, 100)
        assert np.bincount(start, lengths).max() <= 100 and np.bincount(end, lengths).max() <= 100
        assert len(set(end)) <= len(set(start))
        better += len(set(end)) < len(set(start))
    assert better > 5
