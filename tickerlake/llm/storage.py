"""Intermediate tables in the cluster's shared folder.

A table that several steps read is written once and read back. This cuts its
lineage, so that a lost executor never repeats earlier stages, and lets
adaptive execution split skewed joins on it. The tables lie below
``spool/`` in the folder that ``spark.checkpoint.dir`` names and can go once
the results that read them are stored.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerlake.sources.workspace import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder path below the shared folder."""
    return f"{shared_root(spark)}/spool/{name}-{uuid4().hex}"


def spool(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the stored table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
