"""Locations for what jobs write: raw zone, checkpoints, published tables.

Everything lives below the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), never a
machine-local temporary folder, so any executor and a restarted driver see
the same files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder from the session; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source, so reruns share state."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/tickerlake/{job}/{digest}"
