"""Classify toxic texts by gradient-boosted trees over dense features.

The lexicon is learned too: words, and beginnings of words, that labelled toxic
documents hold far more often than others. Features count how dense lexicon
words are, how near they stand to words that address the reader, capitals,
punctuation and obfuscated spellings. Scores of the trees are calibrated by
isotonic regression on labelled documents that the trees haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.labelled_rows import sample_labelled
from tickerlake.llm.storage import spool
from tickerlake.llm.word_arrays import split_words, text_buffer, text_slices, window_hashes

MOST_LABELLED = 20_000
MOST_TERMS = 5_000
LEAST_DOCUMENTS = 4
LEAST_LIFT = 4.0
NEAR = 5
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$*")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros").split()
FEATURES = ("words", "lexicon_words", "lexicon_density", "beginnings", "beginning_density", "lexicon_near_second_person",
            "second_person", "capitals", "exclamations", "questions", "obfuscated")


def _terms(texts: pa.Array) -> tuple:
    """Words of texts in lower case without punctuation, and the first four bytes of each longer word."""
    words = split_words(texts, fold_case=True, also_between=PUNCTUATION)
    data = np.r_[words.data, np.zeros(4, np.uint8)].astype(np.uint64)
    start = sum(data[words.starts + i] << np.uint64(8 * i) for i in range(4)) if len(words.starts) else words.hashes
    return words, np.where(words.ends - words.starts > 4, start, 0)


def _near(flags: np.ndarray, distance: int) -> np.ndarray:
    """Places at most ``distance`` from a flagged one."""
    total = np.r_[0, np.cumsum(flags)]
    at = np.arange(len(flags))
    return total[np.minimum(at + distance + 1, len(flags))] > total[np.maximum(at - distance, 0)]


def text_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text, null as empty."""
    words, beginnings = _terms(texts)
    sizes, n = words.lengths(), len(texts)
    owner = np.repeat(np.arange(n), sizes)
    person = window_hashes(split_words(pa.array(SECOND_PERSON)).hashes, 1)
    hit, begun, second = (np.isin(x, y) for x, y in ((words.hashes, lexicon), (beginnings, lexicon), (window_hashes(words.hashes, 1), person)))
    count = lambda found: np.bincount(owner[found], minlength=n)
    raw, bytes_before = text_buffer(texts)
    within = lambda found: (lambda total: total[bytes_before[1:]] - total[bytes_before[:-1]])(np.r_[0, np.cumsum(found, dtype=np.int64)])
    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122)
    masked = np.zeros(len(raw), bool)
    masked[1:-1] = letter[:-2] & letter[2:] & np.isin(raw[1:-1], list(b"@$*013457"))
    per_word, per_byte = np.maximum(sizes, 1), np.maximum(np.diff(bytes_before), 1)
    return np.column_stack([
        np.log1p(sizes), np.log1p(count(hit)), count(hit) / per_word, np.log1p(count(begun)), count(begun) / per_word,
        count((hit | begun) & _near(second, NEAR)) / per_word, count(second) / per_word, within((raw >= 65) & (raw <= 90)) / per_byte,
        within(raw == 33) / per_word, within(raw == 63) / per_word, within(masked) / per_word])


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms whose share of toxic documents is at least ``LEAST_LIFT`` times that of others.

    ``labelled`` has text and toxic. The ``MOST_TERMS`` strongest terms in ``LEAST_DOCUMENTS`` toxic documents or more count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"], 4 << 20):
                words, beginnings = _terms(batch["text"][a:b])
                toxic = batch["toxic"][a:b].to_numpy(zero_copy_only=False).astype(bool)
                owner = np.repeat(np.arange(b - a), words.lengths()).astype(np.uint64)
                both = np.unique(np.stack([np.r_[words.hashes, beginnings], np.r_[owner, owner]], 1), axis=0)
                term, place = np.unique(both[:, 0], return_inverse=True)
                counts = [np.bincount(place[toxic[both[:, 1].astype(int)] == k], minlength=len(term)) for k in (True, False)]
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), *map(pa.array, counts)], ["term", "toxic", "other"])

    toxic, others = (F.sum(x).alias(x) for x in ("toxic", "other"))
    terms = labelled.select("text", "toxic").mapInArrow(count, "term bigint, toxic bigint, other bigint").groupBy("term").agg(toxic, others)
    n = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    lift = ((F.col("toxic") + 0.5) / (n[0] + 1)) / ((F.col("other") + 0.5) / (n[1] + 1))
    strong = terms.where((F.col("toxic") >= LEAST_DOCUMENTS) & (lift >= LEAST_LIFT) & (F.col("term") != 0)).orderBy(-lift * F.log("toxic"), "term")
    return np.sort(strong.select("term").limit(MOST_TERMS).toPandas()["term"].to_numpy(np.int64).view(np.uint64))


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    trees: PipelineModel | None
    prior: float


def _with_features(documents: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Documents with ``features`` in place of text."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                rows = pa.array(list(text_features(part["text"], shared.value)), pa.list_(pa.float64()))
                yield part.drop_columns(["text"]).append_column("features", rows)

    return documents.mapInArrow(measure, documents.drop("text").withColumn("features", F.lit(None).cast("array<double>")).schema)


def learn_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic") -> ToxicityModel:
    """Fit on ``MOST_LABELLED`` labelled documents at most, of those whose doc_id meets ``usable``.

    Half of them teach the lexicon, and the trees learn from all but the fifth kept for calibration. Labels of one kind give a model that scores all texts alike.
    With so few documents that a part has none, the trees learn from all and their scores are not calibrated.
    """
    labelled = spool(sample_labelled(documents, labels, label, usable, MOST_LABELLED).withColumnRenamed(label, "toxic"), "labelled")
    count, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < count:
        return ToxicityModel(np.zeros(0, np.uint64), None, (toxic + 0.5) / (count + 1))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(10))
    lexicon = learn_lexicon(labelled.where(part < 5))
    rows = _with_features(labelled, lexicon).select(
        "doc_id", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"))
    rows = spool(rows.withColumn("part", part), "features")
    learner = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7)
    if not 0 < rows.where("part < 8").count() < count:
        return ToxicityModel(lexicon, PipelineModel([learner.fit(rows)]), toxic / count)
    trees = learner.fit(rows.where("part < 8"))
    scored = trees.transform(rows.where("part >= 8")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(scored)
    return ToxicityModel(lexicon, PipelineModel([trees, calibration]), toxic / count)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``toxicity``, from 0 to 1, of documents with doc_id and text; null counts as empty."""
    own = documents.select("doc_id", "text")
    if model.trees is None:
        return own.select("doc_id", F.lit(float(model.prior)).alias("toxicity"))
    trees, *calibration = model.trees.stages
    rows = _with_features(own, model.lexicon).select("doc_id", array_to_vector("features").alias("features"))
    scored = trees.transform(rows).select("doc_id", vector_to_array("probability")[1].alias("raw"))
    scored = calibration[0].transform(scored) if calibration else scored.withColumnRenamed("raw", "score")
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("toxicity"))
