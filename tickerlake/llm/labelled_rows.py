"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_labelled(documents: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """doc_id, text and ``label`` (0 or 1) of at most ``most`` labelled documents, drawn by a hash of doc_id.

    ``usable`` is a condition on doc_id. Null labels and ids are left out. Of repeated labels for one id the greatest counts.
    ``most`` bounds the drawn ids, so they are sent to the documents and texts stay where they are.
    """
    own = labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
    drawn = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
