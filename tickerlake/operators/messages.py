"""Topic messages: landing rules, unpacking, latest message per label, current records.

A message is one JSON object with one key per symbol plus ``category``, the
label ``<dataset>_<n>`` that names its dataset and chunk number. These
operators decide which records can be landed, explode messages into
``(symbol, payload)`` entries, keep the latest message of every label and
resolve one current record per dataset and symbol.

Only ``max_by``/``min_by`` aggregates cross messages, so a label's or a
symbol's rows are reduced map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake import DATASETS
from tickerlake.functions import json as J
from tickerlake.functions.labels import LABEL_PATTERN

LANDED_COLUMNS = ("partition", "offset", "timestamp", "category", "dataset", "chunk_no", "value")
REJECT_NOT_JSON = "not_json"
REJECT_NO_CATEGORY = "no_category"
REJECT_BAD_LABEL = "bad_label"
REJECT_UNKNOWN_DATASET = "unknown_dataset"


def classify_topic_records(topic: DataFrame) -> DataFrame:
    """Add ``category``, ``dataset``, ``chunk_no`` and ``reason`` to topic records.

    ``reason`` is NULL for a landable record, else the first rule it breaks:
    not a JSON object, no string category, a category that is not a label,
    or a label of an unknown dataset. Payloads are checked and skipped, not
    materialised.

    The rules are generated from the parsed head of a message, so that filters
    and columns that use them never parse the message again.
    """
    head = J.parse_whole("value", "struct<value:struct<category:variant>,end:int>")
    return topic.select("*", F.inline(F.transform(F.array(head), _judge_head)))


def _judge_head(head: Column) -> Column:
    label = head.getField("value").getField("category")
    category = F.when(F.schema_of_variant(label) == "STRING", F.variant_get(label, "$", "string"))
    dataset = F.regexp_extract(category, LABEL_PATTERN, 1)
    chunk_no = F.regexp_extract(category, LABEL_PATTERN, 2).try_cast("int")
    reason = (
        F.when(head.getField("value").isNull() | head.getField("end").isNull(), F.lit(REJECT_NOT_JSON))
        .when(category.isNull(), F.lit(REJECT_NO_CATEGORY))
        .when(~category.rlike(LABEL_PATTERN) | chunk_no.isNull(), F.lit(REJECT_BAD_LABEL))
        .when(~dataset.isin(*DATASETS), F.lit(REJECT_UNKNOWN_DATASET))
    )
    landable = reason.isNull()
    return F.struct(
        reason.alias("reason"),
        F.when(landable, category).alias("category"),
        F.when(landable, dataset).alias("dataset"),
        F.when(landable, chunk_no).alias("chunk_no"),
    )


def landed_records(topic: DataFrame, dedupe: bool = True) -> DataFrame:
    """Landable topic records with their label parts, one row per (partition, offset).

    Redelivered copies share (partition, offset); ``dedupe`` keeps one. A
    stream that dedupes against its own sink passes ``dedupe=False``.
    """
    landed = classify_topic_records(topic).filter(F.col("reason").isNull()).select(*LANDED_COLUMNS)
    return landed.dropDuplicates(["partition", "offset"]) if dedupe else landed


def topic_rejects(topic: DataFrame) -> DataFrame:
    """Topic records that cannot be landed, one row per (partition, offset), with the reason."""
    return (
        classify_topic_records(topic)
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", "timestamp", "reason", "value")
        .dropDuplicates(["partition", "offset"])
    )


TEXT_LIKE_JSON = r'"\s*[\[{]'
"""What a message holds if one of its strings reads like an object or array."""


def _last_occurrence_entries(value: Column) -> Column:
    """Entries ``(key, payload)`` of a message object, keeping the last of repeated keys.

    Entries are tagged with their position, sorted by (key, position) and an
    entry survives when the next sorted entry has another key. This stays
    inside one row, so no shuffle is needed to resolve repeated keys.

    Payloads are objects as a rule, whose text is taken as it is. A message with
    other payloads, or with a string that may read like one, is parsed again with types.
    """
    entries = F.map_entries(J.as_object_map(value))
    plain = F.forall(entries, lambda e: (e["key"] == "category") | (J.first_char(e["value"]) == "{")) & ~value.rlike(TEXT_LIKE_JSON)
    texts = F.transform(entries, lambda e: e["value"])
    typed = F.transform(F.map_values(F.from_json(value, "map<string,variant>")), lambda v: F.nullif(F.to_json(v), F.lit("null")))
    payloads = F.when(plain, texts).otherwise(F.coalesce(typed, F.transform(texts, J.as_json_text)))
    tagged = F.transform(F.arrays_zip(F.transform(entries, lambda e: e["key"]).alias("key"), payloads.alias("payload")),
                         lambda e, i: F.struct(e["key"].alias("key"), i.alias("pos"), e["payload"].alias("payload")))
    return F.array_sort(tagged)


def _keep_last(sorted_entries: Column) -> Column:
    n = F.size(sorted_entries)
    return F.filter(
        sorted_entries,
        lambda e, i: (i == n - 1) | (F.element_at(sorted_entries, i + 2)["key"] != e["key"]),
    )


def unpack_entries(messages: DataFrame, *carry: str) -> DataFrame:
    """Explode messages into one row per symbol entry: ``carry`` columns, ``symbol``, ``payload``.

    ``symbol`` is the key verbatim; ``payload`` is its value as JSON text. The
    ``category`` key is not an entry. A repeated key keeps its last value.
    """
    sorted_entries = messages.select(*carry, _last_occurrence_entries(F.col("value")).alias("_entries"))
    kept = sorted_entries.select(*carry, F.explode(_keep_last(F.col("_entries"))).alias("_e"))
    return kept.filter(F.col("_e.key") != "category").select(
        *carry,
        F.col("_e.key").alias("symbol"),
        F.col("_e.payload").alias("payload"),
    )


def latest_message_per_label(landed: DataFrame) -> DataFrame:
    """The landed record with the greatest (timestamp, partition, offset) for every label."""
    order = F.struct("timestamp", "partition", "offset")
    record = F.struct("partition", "offset", "timestamp", "value")
    # All records of a label agree on these parts. Collecting them makes Spark hash the labels
    # of a task; by max_by alone it would sort all message bodies.
    parts = F.collect_set(F.struct("dataset", "chunk_no"))[0]
    return (
        landed.groupBy("category")
        .agg(parts.alias("p"), F.max_by(record, order).alias("r"))
        .select("category", "p.dataset", "p.chunk_no", "r.partition", "r.offset", "r.timestamp", "r.value")
    )


def current_records(latest_messages: DataFrame) -> DataFrame:
    """One current record per (dataset, symbol): the entry of the lowest chunk number.

    Two labels can name the same chunk number ("price_1", "price_01"); the
    later message (timestamp, partition, offset) then wins.
    """
    entries = unpack_entries(latest_messages, "dataset", "chunk_no", "timestamp", "partition", "offset")
    order = F.struct(
        F.col("chunk_no"),
        -F.unix_micros("timestamp"),
        -F.col("partition"),
        -F.col("offset"),
    )
    return (
        entries.groupBy("dataset", "symbol")
        .agg(F.min_by(F.struct("chunk_no", "payload"), order).alias("r"))
        .select("dataset", "symbol", "r.chunk_no", "r.payload")
    )


def restrict_to_watchlist(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Records whose symbol equals a watchlist symbol exactly (case and spaces kept).

    A semi join: the watchlist side is sized at run time by adaptive
    execution, which broadcasts it only when it is small.
    """
    return records.join(watchlist.select("symbol"), "symbol", "left_semi")


def chunk_gaps(latest_messages: DataFrame) -> DataFrame:
    """Chunk numbers missing between the lowest and highest chunk of each dataset.

    Works on the distinct chunk numbers (one row per label, not per record):
    each present chunk is paired with the previous present one and every
    number strictly between them is a gap.
    """
    chunks = latest_messages.select("dataset", "chunk_no").distinct()
    prev = F.lag("chunk_no").over(Window.partitionBy("dataset").orderBy("chunk_no"))
    gaps = chunks.withColumn("prev", prev).filter(F.col("chunk_no") - F.col("prev") > 1)
    return gaps.select(
        "dataset",
        F.explode(F.sequence(F.col("prev") + 1, F.col("chunk_no") - 1)).alias("missing_chunk_no"),
    )
