"""The topic as it stood at the end of each UTC day.

A day shows the last message that each label had by its end. These operators work out which record was current
for a symbol from which day on, from the keys of all entries and without their payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.functions.dates import utc_day_of_timestamp
from tickerlake.operators import messages as M


def entries_by_day(landed: DataFrame) -> DataFrame:
    """Entries of the last landed message of each label and day, with a digest of their payload.

    Each message also gives a row without symbol, so that one without entries still ends those of its forerunner.
    """
    dated = landed.withColumn("category", F.struct(utc_day_of_timestamp("timestamp").alias("day"), "category"))
    last = M.latest_message_per_label(dated).select("category.*", "dataset", "chunk_no", "partition", "offset", "timestamp", "value")
    entries = M.unpack_entries(last, *[c for c in last.columns if c != "value"])
    return entries.unionByName(last.drop("value"), allowMissingColumns=True).withColumn("digest", F.md5("payload"))


def record_versions(entries: DataFrame) -> DataFrame:
    """``dataset, symbol, day, origin``: the message that holds a symbol's current record from that day on.

    ``origin`` is the message's partition and offset, or NULL from the day on which the symbol has no record any more.
    A record sent again with the same payload starts no version. Entries may come from several runs of
    ``entries_by_day``; the latest message of a label and day counts.

    Each entry is repeated only for the days on which something about its symbol changes while it is valid.
    """
    keys = entries.drop("payload")
    message = F.struct("timestamp", "partition", "offset")
    shown = keys.where("symbol is null").groupBy("category", "day").agg(F.max(message).alias("last")).select(
        "category", "day", "last.partition", "last.offset", F.lead("day").over(Window.partitionBy("category").orderBy("day")).alias("until"))
    valid = keys.where("symbol is not null").join(shown, ["category", "day", "partition", "offset"])

    days = valid.groupBy("dataset", "symbol").agg(F.array_sort(F.array_union(F.collect_set("day"), F.collect_set("until"))).alias("days"))
    first, end = F.array_position("days", F.col("day")), F.coalesce(F.array_position("days", F.col("until")), F.size("days") + 1)
    order = F.struct("chunk_no", -F.unix_micros("timestamp"), -F.col("partition"), -F.col("offset"), F.struct("partition", "offset").alias("origin"), "digest")
    held = valid.join(days, ["dataset", "symbol"]).select(
        "dataset", "symbol", order.alias("record"), F.explode(F.slice("days", first.cast("int"), (end - first).cast("int"))).alias("day"))
    ended = valid.where("until is not null").select("dataset", "symbol", F.col("until").alias("day"))
    current = held.unionByName(ended, allowMissingColumns=True).groupBy("dataset", "symbol", "day").agg(F.min("record").alias("record"))

    before = F.lag("record.digest").over(Window.partitionBy("dataset", "symbol").orderBy("day"))
    return current.withColumn("before", before).where("not record.digest <=> before").select("dataset", "symbol", "day", "record.origin")


def row_digests(table: DataFrame, *keys: str) -> DataFrame:
    """Number of rows of each key, and a digest of their content that ignores their order."""
    row = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns if c not in keys])), 256)
    return table.groupBy(*keys).agg(F.count("*").alias("n_rows"), F.sha2(F.array_join(F.array_sort(F.collect_list(row)), ""), 256).alias("content"))


def table_changes(states: DataFrame) -> DataFrame:
    """What changed in each table from day to day.

    ``states`` has ``table_name, symbol, day, n_rows, content``, with NULL for the last two where a symbol has no rows.
    """
    by_day = Window.partitionBy("table_name", "symbol").orderBy("day")
    rows = F.coalesce("n_rows", F.lit(0))
    compared = states.select("day", "table_name", "symbol", "content", F.lag("content").over(by_day).alias("old_content"),
                             F.coalesce(F.lag(rows).over(by_day), F.lit(0)).alias("old_rows"), rows.alias("new_rows"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return compared.where("not content <=> old_content").select("day", "table_name", "symbol", change.alias("change"), "old_rows", "new_rows")
