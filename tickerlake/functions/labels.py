"""Message labels: ``<dataset>_<n>`` names that route a message and number its chunk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_PATTERN = r"^(.+)_([0-9]+)$"
"""A label is a dataset name, an underscore and a chunk number; dataset names hold '_'."""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_label(dataset, chunk_no) -> Column:
    """Build the label of a chunk: dataset, '_', chunk number."""
    return F.concat_ws("_", _col(dataset), _col(chunk_no).cast("string"))
