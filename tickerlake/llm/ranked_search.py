"""Rank all documents for each of many queries by the terms that they share.

A term is a longest run of letters, digits and non-ASCII characters. What a
term adds to a document's score is its weight, which falls with the number of
documents that hold it, times its impact, which rises with its share of the
document.

Scoring every document for every query exactly would mean looking up each pair
of term and document. Instead, the impacts of a document are folded into a small
array: each cell holds the greatest impact of the terms hashed to it. Reading a
query's terms from that array gives a bound that no score exceeds. Documents are
then scored exactly by falling bound until the bounds are below the k-th best
score so far. The array grows with the document, so bounds stay close in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import spool
from tickerlake.llm.word_arrays import WordArrays, split_words, text_slices

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
QUERIES_AT_ONCE = 4096
MOST_BOUNDS = 1 << 21
"""Term bounds looked up at once, which bounds the arrays in memory."""
CELLS_A_TERM = 4
TASKS_MERGED = 64
NULL_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Terms of some queries: query i has ``terms[first[i]:first[i + 1]]``, which are places in ``vocabulary``."""

    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0


@dataclass
class Best:
    """The best documents so far, by query, falling score and rising id."""

    query: np.ndarray
    doc_id: np.ndarray
    score: np.ndarray


def _terms(texts: pa.Array) -> WordArrays:
    return split_words(texts, fold_case=True, also_between=SEPARATORS)


def parse_queries(texts: list[str | None]) -> Queries:
    """Terms of query texts, repeats included."""
    words = _terms(pa.array(texts, pa.string()))
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    return Queries(vocabulary, terms, words.first)


def _held_terms(words: WordArrays, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of text and query term in it, as one sorted number (text * size of vocabulary + term), and its count."""
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[place] == words.hashes
    text = np.repeat(np.arange(len(words.first) - 1), words.lengths())
    return np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)


def weigh_terms(documents: DataFrame, queries: Queries) -> None:
    """Count over all documents how many hold each query term, and set the weights."""
    shared = documents.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        # The last two counts are documents with a term, and all terms.
        counts = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                words = _terms(batch["text"][a:b])
                counts[:-2] += np.bincount(_held_terms(words, vocabulary)[0] % len(vocabulary), minlength=len(vocabulary))
                counts[-2:] += np.count_nonzero(words.lengths()), len(words.hashes)
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], ["term", "n"])

    counted = documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(queries.vocabulary) + 2, np.int64)
    counts[counted["term"]] = counted["n"]
    queries.documents, queries.words = int(counts[-2]), int(counts[-1])
    queries.weights = np.floor(1000 * np.log((2 * queries.documents + 2) / (2 * counts[:-2] + 1))).astype(np.int64)


def _impacts(count: np.ndarray, size: np.ndarray, queries: Queries) -> np.ndarray:
    """What a term adds that occurs ``count`` times in a document of ``size`` terms; below a million."""
    spread = 75 + 25 * size * queries.documents // max(1, queries.words)
    return 1_000_000_000 * count // (1000 * count + 12 * spread)


def _bounds(words: WordArrays, queries: Queries) -> Iterator[tuple[int, np.ndarray]]:
    """Upper bounds of the scores of some texts for each query, with the number of the first of these texts."""
    sizes = words.lengths()
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((words.hashes, text))
    new = np.flatnonzero(np.r_[True, (np.diff(text[order]) != 0) | (np.diff(words.hashes[order]) != 0)][: len(order)])
    text, term, count = text[order][new], words.hashes[order][new], np.diff(np.r_[new, len(order)])
    distinct = np.bincount(text, minlength=len(sizes))
    cells = np.int64(1) << np.ceil(np.log2(np.maximum(1, CELLS_A_TERM * distinct))).astype(np.int64)
    begin = np.cumsum(cells) - cells
    greatest = np.zeros(int(cells.sum()), np.int64)
    np.maximum.at(greatest, begin[text] + (term & (cells[text] - 1).astype(np.uint64)).astype(np.int64), _impacts(count, sizes[text], queries))
    wanted, weights = queries.vocabulary[queries.terms], queries.weights[queries.terms]
    held = np.flatnonzero(np.diff(queries.first))
    at_once = max(1, MOST_BOUNDS // len(wanted))
    for a in range(0, len(sizes), at_once):
        mask = (cells[a : a + at_once, None] - 1).astype(np.uint64)
        parts = greatest[begin[a : a + at_once, None] + (wanted & mask).astype(np.int64)] * weights
        out = np.zeros((len(parts), len(queries.first) - 1), np.int64)
        out[:, held] = np.add.reduceat(parts, queries.first[held], axis=1)
        yield a, out


def _scores(text: np.ndarray, query: np.ndarray, held: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, queries: Queries) -> np.ndarray:
    """Exact scores of pairs of text and query."""
    pairs, counts = held
    n = np.diff(queries.first)[query]
    begins = np.cumsum(n) - n
    terms = queries.terms[np.arange(n.sum()) + np.repeat(queries.first[query] - begins, n)]
    texts = np.repeat(text, n)
    wanted = texts * len(queries.vocabulary) + terms
    place = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
    count = np.where(pairs[place] == wanted, counts[place], 0)
    return np.add.reduceat(queries.weights[terms] * _impacts(count, sizes[texts], queries), begins)


def _keep_best(best: Best, query: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int, n_queries: int) -> tuple[Best, np.ndarray]:
    """The k best of old and new documents of each query, and the score that a further one must reach."""
    query, doc_id, score = np.r_[best.query, query], np.r_[best.doc_id, doc_id], np.r_[best.score, score]
    order = np.lexsort((doc_id, -score, query))
    order = order[score[order] > 0]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    order, rank = order[rank < k], rank[rank < k]
    best = Best(query[order], doc_id[order], score[order])
    least = np.ones(n_queries, np.int64)
    least[best.query[rank == k - 1]] = best.score[rank == k - 1]
    return best, least


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, k: int) -> Best:
    """The k best documents of a task for each query."""
    nothing = np.zeros(0, np.int64)
    n_queries = len(queries.first) - 1
    best, least = _keep_best(Best(nothing, nothing, nothing), nothing, nothing, nothing, k, n_queries)
    for batch in batches:
        ids = batch["doc_id"].fill_null(NULL_ID).to_numpy(zero_copy_only=False)
        for a, b in text_slices(batch["text"]):
            words = _terms(batch["text"][a:b])
            held, sizes = _held_terms(words, queries.vocabulary), words.lengths()
            if not len(held[0]):
                continue
            for start, bounds in _bounds(words, queries):
                text, query = np.nonzero(bounds >= least)
                bound = bounds[text, query]
                order = np.lexsort((-bound, query))
                text, query, bound = text[order] + start, query[order], bound[order]
                turn = np.arange(len(query)) - np.searchsorted(query, query)
                upto = k
                while len(query):
                    now = turn < upto
                    score = _scores(text[now], query[now], held, sizes, queries)
                    best, least = _keep_best(best, query[now], ids[a + text[now]], score, k, n_queries)
                    later = ~now & (bound >= least[query])
                    text, query, bound, turn, upto = text[later], query[later], bound[later], turn[later], 2 * upto
    return best


def _search_block(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    weigh_terms(documents, queries)
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _search(batches, shared.value, k)
        ids = pa.array(best.doc_id, mask=best.doc_id == NULL_ID)
        yield pa.RecordBatch.from_arrays([pa.array(best.query), ids, pa.array(best.score)], ["query", "doc_id", "score"])

    own = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    # Tasks are merged in groups first, so that one query's rows from very many tasks don't meet at once.
    group = F.floor(F.spark_partition_id() / TASKS_MERGED)
    order = (F.desc("score"), F.asc_nulls_last("doc_id"))
    few = own.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("query", "group").orderBy(*order))).where(F.col("rank") <= k)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (columns doc_id and text) for each row of ``queries`` (columns item_id and text).

    Returns item_id, rank (from 1), doc_id and score. Only scores above 0 count; equal ones are ranked by doc_id,
    null last. Texts without a term, null ones included, neither match nor count as documents. Repeated rows
    are ranked each by itself. Queries are taken in blocks of ``QUERIES_AT_ONCE``, each searched in one pass over all documents.
    """
    spark = documents.sparkSession
    items = spool(queries.select("item_id", "text"), "queries").select("item_id", "text", F.monotonically_increasing_id().alias("row"))
    found, last = None, -1
    while block := items.where(F.col("row") > last).orderBy("row").limit(QUERIES_AT_ONCE).collect():
        last = block[-1]["row"]
        parsed = parse_queries([r["text"] for r in block])
        if not len(parsed.terms):
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], items.select(F.col("row").alias("query"), "item_id").schema)
        best = _search_block(documents, parsed, k).join(F.broadcast(names), "query")
        best = spool(best.select("item_id", "rank", "doc_id", "score"), "ranked")
        found = best if found is None else found.unionAll(best)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    return found
