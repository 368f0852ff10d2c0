"""Exact top-k search by inner product.

Queries are taken in blocks of bounded size, each against all candidates. A
first pass scores everything and counts scores in a coarse histogram for each
query. The bin that holds the k-th score is split further, pass by pass, until
few candidates lie in or above it. The last pass keeps candidates from that bin
upwards and breaks ties by the smaller id. A task sends only what can still
matter: the top bins up to its own k-th score, and its own k best candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import spool

QUERY_BLOCK = 8192
CHUNK = 512
BINS = 256
FEW = 64
EXACT = 1 << 52


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, by vector length."""
    lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for a in range(0, len(rows), CHUNK):
            part = batch.take(pa.array(rows[a : a + CHUNK]))
            yield part["id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(len(part), length)


def _scores(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact inner products, in floating point where that is exact."""
    largest = int(np.abs(candidates).max(initial=0)) * int(np.abs(queries).max(initial=0)) * max(1, candidates.shape[1])
    if largest < EXACT:
        return (queries.astype(float) @ candidates.T.astype(float)).astype(np.int64)
    return queries @ candidates.T


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The k best of each query among rows of (query, id, score)."""
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    first = np.flatnonzero(np.r_[True, rows[0][1:] != rows[0][:-1]][: rows.shape[1]])
    rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.r_[first, rows.shape[1]]))
    return rows[:, rank < k]


def _search_block(queries: tuple[np.ndarray, np.ndarray], candidates: DataFrame, k: int, bound: int) -> DataFrame:
    """Best candidates of queries with vectors of one length."""
    ids, vectors = queries
    context = candidates.sparkSession.sparkContext
    shared = context.broadcast((ids, vectors))
    low = np.full(len(ids), -bound, np.int64)
    width = -(-(2 * bound + 1) // BINS)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        own, matrix = shared.value
        for batch in batches:
            for names, rows in _matrices(batch):
                if rows.shape[1] == matrix.shape[1]:
                    yield names, _scores(rows, matrix), own[:, None] != names[None, :]

    while True:
        edges = context.broadcast(low)

        def count(batches: Iterator[pa.RecordBatch], edges=edges, width=width) -> Iterator[pa.RecordBatch]:
            lows = edges.value
            counts = np.zeros((len(lows), BINS + 1), np.int64)
            for _, scores, others in scored(batches):
                query, place = np.nonzero((scores >= lows[:, None]) & others)
                bins = np.minimum((scores[query, place] - lows[query]) // width, BINS)
                counts += np.bincount(query * (BINS + 1) + bins, minlength=counts.size).reshape(counts.shape)
            above = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
            query, bins = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bins), pa.array(counts[query, bins])], ["query", "bin", "n"])

        down = Window.partitionBy("query").orderBy(F.col("bin").desc())
        totals = candidates.mapInArrow(count, "query bigint, bin bigint, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        reached = totals.withColumn("total", F.sum("n").over(down)).where(F.col("total") - F.col("n") < k)
        found = reached.groupBy("query").agg(F.min("bin").alias("bin"), F.max("total").alias("total")).toPandas()
        low[found["query"]] += np.minimum(found["bin"].to_numpy(), BINS - 1) * width
        if width == 1 or found["total"].max() <= max(FEW, 2 * k) or found.empty:
            break
        width = -(-width // BINS)
    least = context.broadcast(low)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = np.zeros((3, 0), np.int64), shared.value[0]
        for names, scores, others in scored(batches):
            query, place = np.nonzero((scores >= least.value[:, None]) & others)
            held = _best(np.c_[held, np.stack([own[query], names[place], scores[query, place]])], k)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["query_id", "id", "score"])

    return candidates.mapInArrow(select, "query_id bigint, id bigint, score bigint")


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for each query, ties to the smaller id.

    Both tables have ``id`` (bigint) and ``vector`` (array<bigint>). Returns query_id, rank from 1,
    id and score. A query isn't compared with rows of its own id, nor with vectors of another length.
    Rows with a null id, a null vector or null components take no part. Repeated queries count once.
    """
    usable = F.expr("id is not null and vector is not null and not exists(vector, x -> x is null)")
    queries, candidates = (x.select("id", "vector").where(usable) for x in (queries, candidates))
    candidates = spool(candidates, "vectors")
    size = F.size("vector").alias("size")
    largest = F.max(F.coalesce(F.array_max(F.transform("vector", F.abs)), F.lit(0)))
    bounds = {r["size"]: r[1] for r in candidates.groupBy(size).agg(largest).collect()}
    lengths = queries.groupBy(size).agg(F.count("*"), largest).collect()
    parts = []
    for length, count, most in lengths:
        if length not in bounds:
            continue
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            own = queries.where((F.size("vector") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).dropDuplicates(["id"])
            rows = own.orderBy("id").toPandas()
            if len(rows):
                matrix = np.array(rows["vector"].tolist(), np.int64).reshape(len(rows), length)
                parts.append(_search_block((rows["id"].to_numpy(np.int64), matrix), candidates, k, max(1, int(most) * int(bounds[length]) * length)))
    if not parts:
        return queries.limit(0).selectExpr("id query_id", "1 rank", "id", "id score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return reduce(DataFrame.union, parts).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
