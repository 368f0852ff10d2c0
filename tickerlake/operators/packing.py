"""Pack a fetch run's answers into symbol-keyed, size-bounded topic messages.

A message is ``{"<key>":<record>,...,"category":"<dataset>_<n>"}`` and never
exceeds ``max_bytes``. Packing is lossless: every kept record lands in exactly
one message, and a record too large to fit even alone goes to rejects. Large
records take the first chunk numbers, the largest first, so the longest entry
gets the shortest label.

How it scales: records are keyed and collapsed (last answer wins), then
split into *large* entries (over half the budget, one message each) and
*small* ones. Small entries are spread over a few hash shards per
``(run, dataset)`` sized from the run's total bytes; within a shard a running
byte sum ordered by key assigns bins of width ``budget - largest entry``,
which keeps every bin within the budget without a global sort. Chunk numbers
1..k are derived from per-shard bin counts on a table of one row per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.functions import json as J
from tickerlake.functions.labels import make_label

MAX_MESSAGE_BYTES = 1_000_000
SHARD_TARGET_MESSAGES = 256
"""Each hash shard targets this many full messages, so a shard's window stays bounded."""
LABEL_DIGITS = 10
KEY_CATEGORY = "category"

REASON_TOO_LARGE = "too_large"
REASON_NO_KEY = "no_key"
REASON_RESERVED_KEY = "reserved_key"


def answer_records(api: DataFrame) -> DataFrame:
    """Records of usable answers: ``run_id, dataset, key, record, requested_at, response_id, pos``.

    Listing answers give one record per array element keyed by its
    ``symbol`` field; other answers give ``{"symbol":..,"metrics":<body>}``
    keyed by the requested symbol.
    """
    ok = api.filter(F.col("status") == 200).filter(J.json_kind("body").isNotNull())
    is_listing = F.col("dataset") == "stock_info"
    raws = ok.select(
        "run_id", "dataset", "symbol", "requested_at", "response_id",
        F.posexplode(F.when(is_listing, J.as_array("body")).otherwise(F.array("body"))).alias("pos", "raw"),
    )
    envelope = F.concat(F.lit('{"symbol":'), J.quote_json_string("symbol"), F.lit(',"metrics":'), F.trim("raw"), F.lit("}"))
    listed_symbol = F.when(J.first_char("raw") == "{", J.parse(F.col("raw"), "struct<symbol:string>").getField("symbol"))
    return raws.select(
        "run_id", "dataset", "requested_at", "response_id", "pos",
        F.when(is_listing, J.as_json_text("raw")).otherwise(envelope).alias("record"),
        F.when(is_listing, listed_symbol).otherwise(F.col("symbol")).alias("key"),
    )


def keyed_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse records to one per (run_id, dataset, key): latest requested_at, then larger response_id.

    Returns ``(kept, rejects)``; records without a usable key are rejects.
    """
    bad_key = F.col("key").isNull() | (F.col("key") == KEY_CATEGORY)
    rejects = records.filter(bad_key).select(
        "run_id", "dataset", "key",
        F.when(F.col("key").isNull(), F.lit(REASON_NO_KEY)).otherwise(F.lit(REASON_RESERVED_KEY)).alias("reason"),
        F.octet_length("record").cast("bigint").alias("bytes"),
    )
    order = F.struct("requested_at", "response_id", "pos")
    kept = (
        records.filter(~bad_key)
        .groupBy("run_id", "dataset", "key")
        .agg(F.max_by("record", order).alias("record"))
    )
    return kept, rejects


def _budget(dataset_col) -> F.Column:
    # bytes left for entries once "{", the commas before each entry's successor,
    # and ',"category":"<dataset>_<10 digits>"}' are paid for
    fixed = len("{") + len('"category":"') + len("_") + LABEL_DIGITS + len('"}')
    return F.lit(MAX_MESSAGE_BYTES) - F.lit(fixed) - F.octet_length(dataset_col)


def pack_messages(kept: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Pack kept records into messages; returns ``(messages, rejects)``.

    ``messages``: ``run_id, dataset, chunk_no, category, value, n_records, bytes``.
    """
    budget = _budget(F.col("dataset")) - F.lit(MAX_MESSAGE_BYTES - max_bytes)
    entries = kept.select(
        "run_id", "dataset", "key",
        F.concat(J.quote_json_string("key"), F.lit(":"), F.col("record")).alias("entry"),
    ).withColumn("cost", F.octet_length("entry").cast("bigint") + 1).withColumn("budget", budget.cast("bigint"))

    small = entries.filter(F.col("cost") * 2 <= F.col("budget"))
    large = entries.filter(F.col("cost") * 2 > F.col("budget"))
    by_size = Window.partitionBy("run_id", "dataset").orderBy(F.desc("cost"), "key")
    spare = F.col("budget") + LABEL_DIGITS - F.col("cost")
    numbered = large.select("run_id", "dataset", "key", "cost", (spare >= 1).alias("possible"), spare.alias("spare")).withColumn(
        "number", F.row_number().over(Window.partitionBy("run_id", "dataset", "possible").orderBy(F.desc("cost"), "key"))
    )
    alone = F.col("possible") & (F.length(F.col("number").cast("string")) <= F.col("spare"))
    rejects = numbered.filter(~alone).select(
        "run_id", "dataset", "key", F.lit(REASON_TOO_LARGE).alias("reason"), F.col("cost").alias("bytes")
    )

    totals = small.groupBy("run_id", "dataset").agg(F.sum("cost").alias("total"), F.max("budget").alias("b"))
    shards = totals.select(
        "run_id", "dataset",
        F.greatest(F.lit(1), F.ceil(F.col("total") / (F.col("b") * SHARD_TARGET_MESSAGES))).cast("int").alias("n_shards"),
    )
    sharded = small.join(shards, ["run_id", "dataset"]).withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.col("n_shards")).cast("int")
    )
    w = Window.partitionBy("run_id", "dataset", "shard")
    before = F.coalesce(F.sum("cost").over(w.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    width = F.col("budget") - F.max("cost").over(w)
    binned = sharded.withColumn("bin", F.floor(before / width).cast("int"))
    small_msgs = binned.groupBy("run_id", "dataset", "shard", "bin").agg(
        F.array_join(F.collect_list("entry"), ",").alias("body"),
        F.count("*").cast("int").alias("n_records"),
    )

    large_rank = numbered.filter(alone).select(
        "run_id", "dataset", "key", (F.row_number().over(by_size) - 1).cast("int").alias("bin")
    )
    large_msgs = large.join(large_rank, ["run_id", "dataset", "key"]).select(
        "run_id", "dataset", F.lit(-1).alias("shard"), "bin",
        F.col("entry").alias("body"), F.lit(1).alias("n_records"),
    )
    msgs = small_msgs.unionByName(large_msgs)

    per_shard = msgs.groupBy("run_id", "dataset", "shard").agg(F.count("*").alias("n_bins"))
    first_chunk = per_shard.withColumn(
        "first",
        F.coalesce(
            F.sum("n_bins").over(
                Window.partitionBy("run_id", "dataset").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ) + 1,
    ).select("run_id", "dataset", "shard", "first")
    chunks = msgs.join(first_chunk, ["run_id", "dataset", "shard"]).withColumn(
        "chunk_no", (F.col("first") + F.col("bin")).cast("int")
    )
    category = make_label("dataset", "chunk_no")
    value = F.concat(F.lit("{"), F.col("body"), F.lit(',"category":'), J.quote_json_string(category), F.lit("}"))
    messages = chunks.select(
        "run_id", "dataset", "chunk_no", category.alias("category"), value.alias("value"), "n_records",
    ).withColumn("bytes", F.octet_length("value").cast("int"))
    return messages, rejects


def unpacked_entries(messages: DataFrame) -> DataFrame:
    """``run_id, dataset, key, record`` from packed messages (the reader's side of the round trip)."""
    entries = messages.select(
        "run_id", "dataset", F.explode(J.as_object_map("value")).alias("key", "raw")
    ).filter(F.col("key") != KEY_CATEGORY)
    return entries.select("run_id", "dataset", "key", J.as_json_text("raw").alias("record"))


def roundtrip_check(kept: DataFrame, rejects: DataFrame, messages: DataFrame) -> DataFrame:
    """Per (run_id, dataset): records in, entries out, records lost or changed, messages, largest message."""
    packable = kept.join(rejects.select("run_id", "dataset", "key"), ["run_id", "dataset", "key"], "left_anti")
    src = packable.select("run_id", "dataset", "key", J.canonical_json("record").alias("a"))
    out = unpacked_entries(messages).select("run_id", "dataset", "key", J.canonical_json("record").alias("b"))
    n_in = src.groupBy("run_id", "dataset").agg(F.count("*").alias("n_in"))
    n_out = out.groupBy("run_id", "dataset").agg(F.count("*").alias("n_out"))
    lost = (
        src.join(out, ["run_id", "dataset", "key"], "left")
        .groupBy("run_id", "dataset")
        .agg(F.count(F.when(F.col("b").isNull() | (F.col("a") != F.col("b")), 1)).alias("n_lost"))
    )
    sizes = messages.groupBy("run_id", "dataset").agg(
        F.count("*").alias("n_messages"), F.max("bytes").cast("bigint").alias("max_message_bytes")
    )
    return (
        n_in.join(n_out, ["run_id", "dataset"], "full")
        .join(lost, ["run_id", "dataset"], "full")
        .join(sizes, ["run_id", "dataset"], "full")
        .select(
            "run_id", "dataset",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_in", "n_out", "n_lost", "n_messages")],
            "max_message_bytes",
        )
    )
