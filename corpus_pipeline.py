"""Turn raw documents into token ids for training, in stages that can be restarted.

Each stage takes (spark, docs, base), with the documents that the stage before it kept, and returns
a DataFrame, which is stored before the next stage reads it. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.near_dedup import near_duplicates
from tickerlake.llm.quality_model import learn_quality, score_quality
from tickerlake.llm.queries import PIECE_MODEL
from tickerlake.llm.secret_scan import redact_secrets
from tickerlake.llm.sentence_pieces import encode_texts
from tickerlake.llm.source_mixing import mix_sources
from tickerlake.llm.storage import spool
from tickerlake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, base, "labels", "doc_id", "quality")
    model = learn_quality(docs, labels, F.lit(True))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    return score_quality(docs.select("text", others), model).where("quality_score >= 0.5").select("others.*", "text").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Rows that repeat a doc_id are one document and stay or go together; rows without one stay.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: up to three times, or not at all.

    Rows that share a doc_id, or have none, are taken as often as the one of them that the mix takes most.
    """
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select(F.explode(F.array_repeat("row", F.col("taken_copies").cast("int"))).alias("row")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """doc_id and piece ids of each document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", hide_secrets),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared folder."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, base), "stage")
    return docs
