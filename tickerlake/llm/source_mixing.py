"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs of the source come first.
What is left of the budget is filled by Efraimidis-Spirakis sampling: every
document draws an exponential key divided by its quality weight, and those with
the least keys are taken until the budget is reached.

Keys are ranges apart in buckets. Sums by bucket tell in which bucket a source's
budget ends; only documents of that bucket are sorted, so a large source is
never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import spool

SOURCE_WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
BUCKETS = 4096


def quality_weight(size: Column, text: Column) -> Column:
    """A document's weight in the fractional epoch: 1, and less the more of its text is symbols; 0.1 at least."""
    return F.greatest(F.lit(0.1), 1 - F.regexp_count(text, F.lit(r"[#*$%&|<>]+")) / F.greatest(size, F.lit(1)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Word budget of each source: ``sizes`` has a row (source, source_size) for each.

    Sources in code point order, null last, weigh 5, 2, 1, 5, ... and share the size of all. A
    budget stops at three times the source's size; what is over goes to the others by weight.
    """
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.get(weights, place % len(SOURCE_WEIGHTS)))
    # Sources fill up in this order as the budget for each unit of weight rises.
    full = MOST_EPOCHS * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", rest / open_weight).withColumn("fits", F.col("level") <= full / F.col("weight"))
    level = F.min(F.when(F.col("fits"), F.struct(full / F.col("weight"), F.col("level").alias("level")))).over(every)["level"]
    return levels.select("source", "source_size", F.least(full.cast("double"), F.coalesce(level * F.col("weight"), full.cast("double"))).alias("target"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """How often the mix takes each document (columns doc_id, source and text; others are ignored).

    Returns doc_id, source, size (words of the text), source_size, target (the source's budget), copies
    (0 to 3) and taken (copies times size). Null and empty texts have size 0. The draw depends on
    doc_id alone, so reruns agree and repeated rows are drawn alike.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) + 0.5) / float(1 << 53)
    drawn = documents.select(F.col("doc_id").cast("bigint"), "source", size.alias("size"), F.coalesce("text", F.lit("")).alias("text"))
    drawn = drawn.select("doc_id", "source", "size", (-F.log(uniform) / quality_weight(F.col("size"), F.col("text"))).alias("key"))
    drawn = spool(drawn.withColumn("bucket", F.floor(BUCKETS * (1 - F.exp(-F.col("key")))).cast("int")), "drawn")

    buckets = spool(drawn.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs.cast("int")).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    ends = buckets.withColumn("before", before).join(budgets.withColumnRenamed("source", "s"), F.expr("source <=> s"))
    ends = ends.where("before <= rest").groupBy("s", "source_size", "target", "epochs", "rest").agg(F.max(F.struct("bucket", "before")).alias("end"))

    own = drawn.join(spool(ends, "ends"), F.expr("source <=> s"))
    sums = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = own.where("bucket = end.bucket").withColumn("more", (F.col("end.before") + sums - F.col("size") / 2 <= F.col("rest")).cast("int"))
    others = own.where("bucket <> end.bucket").withColumn("more", F.expr("cast(bucket < end.bucket as int)"))
    copies = F.col("epochs") + F.when(F.col("epochs") < MOST_EPOCHS, F.col("more")).otherwise(0)
    return last.unionByName(others).withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"))
