"""Stored tables that are replaced as a whole.

Each write fills a new folder below ``versions/`` and then appends a pointer
to it, so a reader sees the table before or after a write, never in between,
and a write that fails part-way changes nothing. Older versions stay until
someone removes them.

``Parts`` does the same for tables that are replaced part by part, such as run
by run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A folder name that sorts after those made earlier."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root}/versions/{version}"


def make_current(spark: SparkSession, root: str, version: str) -> None:
    """Point readers to a version whose files are complete."""
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{root}/pointers")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest complete version, or None before the first one."""
    try:
        pointers = spark.read.schema("version string").parquet(f"{root}/pointers")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return pointers.agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored table, or None before the first write."""
    version = current_version(spark, root)
    return spark.read.parquet(version_path(root, version)) if version else None


def replace_stored(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``root`` and return the stored rows."""
    spark, version = df.sparkSession, new_version()
    df.write.parquet(version_path(root, version))
    make_current(spark, root, version)
    return spark.read.schema(df.schema).parquet(version_path(root, version))


@dataclass(frozen=True)
class Parts:
    """Tables below ``root`` whose rows belong to parts, told apart by the column ``part`` of type bigint.

    A write replaces the parts that it names in all tables at once, also those that have no rows any more, and
    leaves the files of other parts alone. The new rows become visible when ``publish`` has listed the parts with
    their version, so a write that fails before changes nothing.
    """

    root: str
    part: str

    def write(self, df: DataFrame, table: str, version: str) -> DataFrame:
        """Store rows of a version that nobody sees yet, and return them as stored."""
        path = f"{self.root}/{table}/version={version}"
        df.hint("rebalance", F.col(self.part)).write.partitionBy(self.part).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)

    def publish(self, parts: DataFrame, version: str) -> None:
        """Make ``version`` the current one of all ``parts`` (rows of the part column)."""
        parts.select(F.col(self.part).cast("bigint")).distinct().withColumn("version", F.lit(version)).write.mode("append").parquet(f"{self.root}/current")

    def read(self, spark: SparkSession, table: str, schema, parts: Sequence[int] | None = None) -> DataFrame:
        """The current rows of all parts, or of some. Only their files are read."""
        listed = self.versions(spark)
        if parts is not None:
            listed = {p: v for p, v in listed.items() if p in parts}
        if not listed:
            return spark.createDataFrame([], schema)
        by_version: dict[str, list[int]] = {}
        for part, version in listed.items():
            by_version.setdefault(version, []).append(part)
        current = reduce(Column.__or__, [(F.col("version") == v) & F.col(self.part).isin(p) for v, p in by_version.items()])
        stored = spark.createDataFrame([], schema).withColumn("version", F.lit("")).schema
        return spark.read.schema(stored).parquet(f"{self.root}/{table}").where(current).select(stored.names[:-1])

    def versions(self, spark: SparkSession) -> dict[int, str]:
        """The current version of each published part."""
        try:
            pointers = spark.read.schema(f"{self.part} bigint, version string").parquet(f"{self.root}/current")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r[0]: r[1] for r in pointers.groupBy(self.part).agg(F.max("version")).collect()}


BUCKET = "bucket"
BUCKETS = 32


def merge_into_buckets(batch: DataFrame, root: str, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the rows of a batch into the table at ``root``, whose rows are dealt to buckets by a hash of ``keys``.

    ``merge`` reduces the batch and stored rows of the same keys, both in the table's own columns, to the rows to
    keep. Only buckets that the batch touches are read and written again.
    """
    spark, table, version = batch.sparkSession, Parts(root, BUCKET), new_version()
    batch = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))).checkpoint()
    touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
    if touched:
        both = batch.unionByName(table.read(spark, "rows", batch.schema, touched))
        merged = merge(both.drop(BUCKET)).withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)))
        table.write(merged, "rows", version)
        table.publish(spark.createDataFrame([(b,) for b in touched], f"{BUCKET} bigint"), version)


def read_buckets(spark: SparkSession, root: str, schema) -> DataFrame:
    """The table that ``merge_into_buckets`` keeps; ``schema`` is that of its rows."""
    full = spark.createDataFrame([], schema).withColumn(BUCKET, F.lit(0).cast("bigint")).schema
    return Parts(root, BUCKET).read(spark, "rows", full).drop(BUCKET)
