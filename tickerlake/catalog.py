"""Declared metric lists and the published tables' schemas.

Wide tables need their column list before planning. The lists come from the
metric catalog (metric name, frequency, declared position, value type), a
declaration table of a few hundred rows; reading it is bounded and checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DECLARED_METRICS = 10_000
"""Guard on the declaration table: a catalog beyond this is not a declaration."""


@dataclass(frozen=True)
class Metric:
    name: str
    value_type: str  # 'double' or 'date'

    @property
    def column(self) -> str:
        """Column name of a snapshot metric: '/' becomes '_'."""
        return self.name.replace("/", "_")


def declared_metrics(catalog: DataFrame, frequency: str) -> list[Metric]:
    """Declared metrics of one frequency in declared order (position, then name)."""
    rows = (
        catalog.filter(F.col("frequency") == frequency)
        .select("metric", "value_type", "position")
        .dropDuplicates(["metric"])
        .orderBy("position", "metric")
        .limit(MAX_DECLARED_METRICS + 1)
        .collect()
    )
    if len(rows) > MAX_DECLARED_METRICS:
        raise ValueError(f"metric catalog declares more than {MAX_DECLARED_METRICS} {frequency} metrics")
    return [Metric(r["metric"], r["value_type"]) for r in rows]


def metric_names(catalog: DataFrame, frequency: str) -> list[str]:
    return [m.name for m in declared_metrics(catalog, frequency)]


def column_clashes(metrics: list[Metric]) -> dict[str, list[str]]:
    """Declared names that map to one column once '/' is replaced, compared case-insensitively."""
    by_column: dict[str, list[str]] = {}
    for m in metrics:
        by_column.setdefault(m.column.lower(), []).append(m.name)
    return {k: sorted(v) for k, v in by_column.items() if len(v) > 1}


LISTING_COLUMNS = (
    ("symbol", "string"), ("currency", "string"), ("description", "string"), ("displaySymbol", "string"),
    ("figi", "string"), ("isin", "string"), ("mic", "string"), ("shareClassFIGI", "string"),
    ("symbol2", "string"), ("type", "string"),
)
