"""News across every recorded answer: items, daily counts, unique articles, upserts.

Answers overlap in time, so the same article recurs across runs and under
several symbols. Items carry the answer's ``response_id`` and the element's
position, which identify an item across exact copies of an answer; all
aggregates here are either insensitive to copies or count ``(response_id,
position)`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.functions.dates import utc_day_of_epoch
from tickerlake.operators.tables import ARTICLE_FIELDS

ARTICLE_TEXT_FIELDS = ("headline", "summary", "url", "source", "category", "related", "image")


def news_items(api: DataFrame) -> DataFrame:
    """Elements with a numeric id of JSON-array news answers (status 200).

    Columns: ``response_id, symbol, received_at, pos`` and the article fields
    (``id`` bigint, ``datetime`` epoch seconds as double, text fields).
    """
    answers = api.filter((F.col("dataset") == "news") & (F.col("status") == 200))
    items = answers.select(
        "response_id", "symbol", "received_at", F.posexplode(J.elements("body", ARTICLE_FIELDS)).alias("pos", "a")
    )
    return items.select(
        "response_id", "symbol", "received_at", "pos",
        F.col("a.id").alias("id"), F.col("a.datetime").alias("datetime"),
        *[F.col(f"a.{c}").alias(c) for c in ARTICLE_TEXT_FIELDS],
    ).filter(F.col("id").isNotNull())


def news_daily_counts(items: DataFrame) -> DataFrame:
    """Distinct articles and listing answers per symbol and UTC day of the article."""
    dated = items.filter(F.col("datetime").isNotNull()).select(
        "symbol", utc_day_of_epoch("datetime").alias("day"), "id", "response_id"
    )
    return dated.groupBy("symbol", "day").agg(
        F.count_distinct("id").alias("articles"),
        F.count_distinct("response_id").alias("answers"),
    )


def news_unique_articles(items: DataFrame) -> DataFrame:
    """One row per article id with first sighting, reach, and text from the latest answer.

    Text comes from the answer with the latest received_at (ties larger
    response_id), and within it the first element carrying the id.
    """
    order = F.struct("received_at", "response_id", -F.col("pos"))
    return items.groupBy("id").agg(
        F.min("received_at").alias("first_seen"),
        F.count_distinct("response_id").alias("n_answers"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.max_by(F.struct("headline", "source", "url"), order).alias("t"),
    ).select("id", "first_seen", "n_answers", "n_symbols", "t.headline", "t.source", "t.url")


def approx_distinct_articles(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source: an HLL estimate of distinct article ids and the exact item count.

    Items are first reduced to one row per ``(response_id, pos)`` so copies
    of an answer count once; ``rsd`` 0.01 keeps the estimate well within 5%.
    """
    distinct_items = items.select("response_id", "pos", "source", "id").dropDuplicates(["response_id", "pos"])
    return distinct_items.groupBy("source").agg(
        F.approx_count_distinct("id", rsd).alias("approx_articles"),
        F.count("*").alias("items"),
    )


def merge_news(items: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge news items into the stored news table keyed by (symbol, id).

    The last item in (received_at, response_id, element position) order
    supplies the fields; first_seen and last_seen span every listing answer.
    The stored table keeps its ordering key (``last_received_at``,
    ``last_response_id``, ``last_pos``), so merging batches in arrival order,
    or re-merging the same answers, gives the same table as one full merge.
    """
    fields = F.struct(
        "headline",
        F.translate("summary", ",", ";").alias("summary"),
        "url", "source", "category", "related", "image",
        utc_day_of_epoch("datetime").alias("datetime"),
    )
    incoming = items.select(
        "symbol", "id", fields.alias("f"),
        F.col("received_at").alias("first_seen"), F.col("received_at").alias("last_seen"),
        F.struct(F.col("received_at").alias("r"), F.col("response_id").alias("i"), F.col("pos").alias("p")).alias("k"),
    )
    if stored is not None:
        incoming = incoming.unionByName(
            stored.select(
                "symbol", "id",
                F.struct("headline", "summary", "url", "source", "category", "related", "image", "datetime").alias("f"),
                "first_seen", "last_seen",
                F.struct(
                    F.col("last_received_at").alias("r"), F.col("last_response_id").alias("i"), F.col("last_pos").alias("p")
                ).alias("k"),
            )
        )
    merged = incoming.groupBy("symbol", "id").agg(
        F.max_by("f", "k").alias("f"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("k").alias("k"),
    )
    return merged.select(
        "symbol", "id",
        "f.headline", "f.summary", "f.url", "f.source", "f.category", "f.related", "f.image", "f.datetime",
        "first_seen", "last_seen",
        F.col("k.r").alias("last_received_at"), F.col("k.i").alias("last_response_id"), F.col("k.p").alias("last_pos"),
    )


NEWS_UPSERT_COLUMNS = (
    "symbol", "id", "headline", "summary", "url", "source", "category", "related", "image",
    "datetime", "first_seen", "last_seen",
)
