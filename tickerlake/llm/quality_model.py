"""Classify text quality by a generalised additive model with pairwise interactions.

The score of a document is a sum of table entries: one table for each feature
and one for each chosen pair of features. The tables are learned by boosting
shallow trees on one feature at a time, in turns, and then on pairs. A table
shows how its feature moves the score, and scoring is a lookup for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.labelled_rows import sample_labelled
from tickerlake.llm.word_arrays import split_words, text_buffer, text_slices, window_hashes

FEATURES = ("words", "word_length", "word_length_spread", "capitals", "digits", "symbols", "punctuation", "exclamations",
            "line_feeds", "distinct_words", "repeats_in_a_row", "repeated_windows", "beyond_ascii")
MOST_LABELLED = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
TURNS = 150
RATE = 0.1


def _share_of_distinct(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Distinct values over all, for each segment; 1 for empty ones."""
    distinct = [len(np.unique(values[a : a + n])) if n > 1 else 1 for a, n in zip(first.tolist(), sizes.tolist(), strict=True)]
    return np.array(distinct) / np.maximum(sizes, 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null and empty texts have the same row."""
    words = split_words(texts)
    sizes, first, n = words.lengths(), words.first[:-1], len(texts)
    owner = np.repeat(np.arange(n), sizes)
    lengths = (words.ends - words.starts).astype(float)
    offsets = text_buffer(texts)[1]
    count = lambda found: (lambda total: total[offsets[1:]] - total[offsets[:-1]])(np.r_[0, np.cumsum(found, dtype=np.int64)])
    among = lambda chars: count(np.isin(np.arange(256), list(chars))[words.data])
    per_word, per_byte = np.maximum(sizes, 1), np.maximum(np.diff(offsets), 1)
    mean = np.bincount(owner, lengths, n) / per_word
    same = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])] if len(owner) else np.zeros(0)
    return np.column_stack([
        np.log1p(sizes), mean, np.sqrt(np.maximum(np.bincount(owner, lengths**2, n) / per_word - mean**2, 0)),
        count((words.data >= 65) & (words.data <= 90)) / per_byte, count((words.data >= 48) & (words.data <= 57)) / per_byte,
        among(b"#*$%&|<>{}=~^_") / per_byte, among(b".,;:?'\"()-") / per_word, among(b"!") / per_word, among(b"\n") / per_word,
        _share_of_distinct(words.hashes, first, sizes), np.bincount(owner, same, n) / per_word,
        _share_of_distinct(window_hashes(words.hashes, 3), first, np.maximum(sizes - 2, 0)), count(words.data >= 128) / per_byte])


@dataclass
class AdditiveModel:
    """``edges`` cut features into bins; ``tables`` and ``pairs`` hold what each bin, or pair of coarse bins, adds to the log-odds."""

    start: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)]) if self.edges else features[:, :0].astype(int)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Likelihood of label 1."""
        bins = self.bins(features)
        total = np.full(len(features), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = s**2 / (w + 1) + (slope.sum() - s) ** 2 / (weight.sum() - w + 1) - slope.sum() ** 2 / (weight.sum() + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step for each bin, from a tree of cuts."""
    gain, cut = _best_cut(slope, weight)
    if depth == 0 or gain <= 1e-9:
        return np.full(len(slope), slope.sum() / (weight.sum() + 1))
    return np.r_[_shallow_tree(slope[:cut], weight[:cut], depth - 1), _shallow_tree(slope[cut:], weight[cut:], depth - 1)]


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step of the better tree that cuts one feature, then the other on either side."""
    best = (-1.0, np.zeros_like(slope))
    for turned in (False, True):
        s, w = (slope.T, weight.T) if turned else (slope, weight)
        for cut in range(1, len(s)):
            parts = [(s[:cut].sum(0), w[:cut].sum(0)), (s[cut:].sum(0), w[cut:].sum(0))]
            gain = sum(_best_cut(*p)[0] + p[0].sum() ** 2 / (p[1].sum() + 1) for p in parts)
            if gain > best[0]:
                rows = [np.tile(_shallow_tree(*p, depth=1), (k, 1)) for p, k in zip(parts, (cut, len(s) - cut), strict=True)]
                best = (gain, np.vstack(rows).T if turned else np.vstack(rows))
    return best


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables. Labels of one kind, or none, give a model without tables."""
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(positive / (1 - positive))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges = [np.quantile(x, np.arange(1, BINS) / BINS) for x in features.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(features)
    total = np.full(len(labels), model.start)

    def gradients(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        likely = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - likely, size), np.bincount(place, likely * (1 - likely), size)

    for _ in range(TURNS):
        for i, table in enumerate(model.tables):
            step = RATE * _shallow_tree(*gradients(bins[:, i], BINS))
            table += step
            total += step[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS
    shape = (PAIR_BINS, PAIR_BINS)
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(len(FEATURES)), 2)}
    grid = lambda pair: (x.reshape(shape) for x in gradients(cells[pair], PAIR_BINS**2))
    chosen = sorted(cells, key=lambda pair: -_pair_tree(*grid(pair))[0])[:PAIRS]
    model.pairs = {pair: np.zeros(shape) for pair in chosen}
    for _ in range(TURNS // 5):
        for pair, table in model.pairs.items():
            step = RATE * _pair_tree(*grid(pair))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, usable: Column, label: str = "quality") -> AdditiveModel:
    """Fit on ``MOST_LABELLED`` labelled documents at most, of those whose doc_id meets ``usable``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                rows = pa.array(list(text_features(batch["text"][a:b])), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], batch[label][a:b], rows], ["doc_id", "label", "features"])

    sample = sample_labelled(documents, labels, label, usable, MOST_LABELLED)
    rows = sample.mapInArrow(measure, "doc_id bigint, label int, features array<double>").toPandas().sort_values("doc_id")
    features = np.array(rows["features"].tolist()).reshape(-1, len(FEATURES))
    return fit_additive_model(features, rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score``, the likelihood of good quality from 0 to 1, to documents with a column text; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                yield part.append_column("quality_score", pa.array(shared.value.score(text_features(part["text"]))))

    return documents.mapInArrow(score, documents.withColumn("quality_score", F.lit(None).cast("double")).schema)
