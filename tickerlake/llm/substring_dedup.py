"""Remove passages that already occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. Windows are dealt
out by their minimiser, the least hash among their short word runs.
Consecutive windows with the same minimiser travel as one packed string, so
each word is sent about three times instead of ``WINDOW`` times, and equal
windows always meet in the same bucket, where sorting finds all repeats.

Word runs that are frequent in the whole corpus are passed over as minimisers
while a window has another one, which spreads windows around a common passage
over all buckets. Equal strings within one slice of a task are merged before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import spool
from tickerlake.llm.word_arrays import split_words, text_slices, window_hashes, window_minima

WINDOW = 20
RUN = 4
PIECE_BYTES = 2 << 20
BATCH_BYTES = 1 << 19
MOST_WINDOWS = 1 << 19
FREQUENT_SHARE = 1 / 20_000
NULL_ID = np.iinfo(np.int64).max
NO_WINDOWS = np.zeros((4, 0), np.int64)
_SECOND_BASE = 0xD6E8FEB86659FD93

_BLOCK_SCHEMA = "bucket int, text binary, n_bytes int, doc_id array<bigint>, start array<int>, n_windows array<int>"
_RANGE_SCHEMA = "doc_id bigint, start int, stop int"


def _frequent_runs(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the word runs that make up over ``FREQUENT_SHARE`` of all runs: 20,000 at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"], PIECE_BYTES):
                runs = np.sort(window_hashes(split_words(batch["text"][a:b]).hashes, RUN))
                edges = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]]) if len(runs) else np.zeros(0, np.int64)
                counts = np.diff(np.r_[edges, len(runs)])
                often = counts > max(1, FREQUENT_SHARE * len(runs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[runs[edges[often]].view(np.int64), 0]), pa.array(np.r_[counts[often], 0]),
                     pa.array(np.r_[np.zeros(often.sum(), np.int64), len(runs)])], ["run", "n", "total"])

    counted = spool(texts.mapInArrow(count, "run bigint, n bigint, total bigint").groupBy("run").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")), "runs")
    total = counted.agg(F.sum("total")).first()[0] or 0
    rows = counted.where(F.col("n") > FREQUENT_SHARE * total).select("run").toPandas()
    return np.sort(rows["run"].to_numpy(np.int64).view(np.uint64))


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _pack(texts: pa.Array, ids: np.ndarray, frequent: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Blocks of packed strings of some texts, one for each bucket, and one with windows known to be repeats."""
    words = split_words(texts)
    if len(words.hashes) < WINDOW:
        return
    runs = window_hashes(words.hashes, RUN)
    ranks = (runs >> np.uint64(1)) | (_member(runs, frequent).astype(np.uint64) << np.uint64(63))
    least = window_minima(ranks, WINDOW - RUN + 1)
    text_of = np.repeat(np.arange(len(texts)), words.lengths())
    valid = text_of[: len(least)] == text_of[WINDOW - 1 :]
    same = np.r_[False, (least[1:] == least[:-1]) & valid[1:] & valid[:-1]]
    starts = np.flatnonzero(valid & ~same)
    if not len(starts):
        return
    stops = np.flatnonzero(valid & ~np.r_[same[1:], False]) + 1
    counts, docs = stops - starts, ids[text_of[starts]]
    at = starts - words.first[text_of[starts]]
    # Strings of up to 2 * WINDOW - 1 words are equal if their first and last windows are.
    windows = window_hashes(words.hashes, WINDOW)
    order = np.lexsort((at, docs, counts, windows[stops - 1], windows[starts]))
    key = np.stack([windows[starts], windows[stops - 1], counts.astype(np.uint64)])[:, order]
    again = np.r_[False, (key[:, 1:] == key[:, :-1]).all(0)] & (counts[order] <= WINDOW)
    repeats = order[again]
    if len(repeats):
        head = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
        earliest = order[head[again]]
        apart = (docs[repeats] != docs[earliest]) | (at[repeats] != at[earliest])
        repeats = repeats[apart]
        yield int(starts[0]) % buckets, None, 0, docs[repeats], at[repeats], counts[repeats]
    kept = order[~again]
    minimiser = least[starts[kept]]
    bucket = ((minimiser ^ (minimiser >> np.uint64(31))) % np.uint64(buckets)).astype(np.int64)
    kept = kept[np.lexsort((kept, bucket))]
    bucket = np.sort(bucket)
    data = words.data.tobytes()
    first_byte, last_byte = words.starts[starts[kept]].tolist(), words.ends[stops[kept] + WINDOW - 2].tolist()
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        text = b" ".join([data[i:j] for i, j in zip(first_byte[a:b], last_byte[a:b], strict=True)])
        mine = kept[a:b]
        yield int(bucket[a]), pa.compress(text, "zstd", asbytes=True), len(text), docs[mine], at[mine], counts[mine]


def _windows(blocks: list[dict]) -> np.ndarray:
    """All windows of some packed strings, as rows of two hashes, document and start."""
    text = b" ".join(pa.decompress(x["text"], x["n_bytes"], "zstd", asbytes=True) for x in blocks)
    hashes = split_words(pa.array([text], pa.large_binary()).view(pa.large_string())).hashes
    docs, at, counts = (np.concatenate([x[k] for x in blocks]).astype(np.int64) for k in ("doc_id", "start", "n_windows"))
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    where = np.repeat(np.cumsum(counts + WINDOW - 1) - (counts + WINDOW - 1), counts) + step
    one, two = (window_hashes(hashes, WINDOW, *base)[where].view(np.int64) for base in ((), (_SECOND_BASE,)))
    return np.stack([one, two, np.repeat(docs, counts), np.repeat(at, counts) + step])


def _repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each window, and document and start of all others."""
    one, two, docs, at = windows = windows[:, np.lexsort((windows[3], windows[2], windows[0]))]
    again = np.r_[False, (one[1:] == one[:-1]) & (two[1:] == two[:-1])]
    head = np.maximum.accumulate(np.where(again, 0, np.arange(len(one))))
    elsewhere = again & ((docs != docs[head]) | (at != at[head]))
    found = windows[2:, elsewhere]
    return windows[:, ~again], found[:, np.lexsort((found[1], found[0]))]


def _ranges(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, mask=docs == NULL_ID), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))],
        ["doc_id", "start", "stop"])


def _joined(docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Word ranges of windows, sorted by document and start; neighbours become one range."""
    new, last = np.ones(len(docs), bool), np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (at[1:] != at[:-1] + 1)
    last[:-1] = new[1:]
    return _ranges(docs[new], at[new], at[last] + WINDOW)


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Word ranges (doc_id, start, stop) of ``documents`` covered by windows that start earlier elsewhere.

    Earlier means a smaller doc_id, or a smaller start in the same document.
    Ranges of one document may touch or overlap. A null doc_id comes after all others.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    frequent = spark.sparkContext.broadcast(_frequent_runs(texts))
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(NULL_ID).to_numpy(zero_copy_only=False)
            for a, b in text_slices(batch["text"], PIECE_BYTES):
                blocks = list(_pack(batch["text"][a:b], ids[a:b], frequent.value, buckets))
                if blocks:
                    kinds = (pa.int32(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*blocks, strict=True), kinds, strict=True)],
                        ["bucket", "text", "n_bytes", "doc_id", "start", "n_windows"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A bucket is searched in parts. Only the first occurrence of each window is kept from part to part.
        held, n_bytes, windows, most = [], 0, NO_WINDOWS, MOST_WINDOWS
        for row in rows(batches):
            if row["text"] is None:
                yield _ranges(row["doc_id"], row["start"], row["start"] + row["n_windows"] + WINDOW - 1)
                continue
            ends = bool(held) and held[-1]["bucket"] != row["bucket"]
            if ends or n_bytes > BATCH_BYTES:
                windows, held, n_bytes = np.concatenate([windows, _windows(held)], axis=1), [], 0
                if ends or windows.shape[1] > most:
                    first, found = _repeats(windows)
                    yield _joined(*found)
                    windows, most = NO_WINDOWS if ends else first, max(MOST_WINDOWS, 2 * first.shape[1])
            held.append(row)
            n_bytes += row["n_bytes"]
        if held:
            yield _joined(*_repeats(np.concatenate([windows, _windows(held)], axis=1))[1])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(len(batch)):
                row = {k: batch[k][i].as_py() for k in ("bucket", "text", "n_bytes")}
                yield row | {k: batch[k][i].values.to_numpy() for k in ("doc_id", "start", "n_windows")}

    blocks = texts.mapInArrow(pack, _BLOCK_SCHEMA)
    return blocks.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(find, _RANGE_SCHEMA)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut repeated passages out of documents (columns doc_id and text; others are ignored).

    Returns doc_id, n_words, n_removed and kept_text: the words that stay,
    joined by one space. Null and empty texts, and texts shorter than a window,
    lose nothing. Rows that share a doc_id count as one document.
    """
    ranges = repeated_ranges(documents).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    own = documents.select(F.col("doc_id").cast("bigint"), "text").alias("d")
    joined = own.join(ranges.alias("r"), F.expr("d.doc_id <=> r.doc_id"), "left").select("d.doc_id", "d.text", "starts", "stops")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"], PIECE_BYTES):
                sizes, removed, texts = [], [], []
                for text, starts, stops in zip(*(batch[k][a:b] for k in ("text", "starts", "stops")), strict=True):
                    words = (text.as_py() or "").encode().split()
                    sizes.append(len(words))
                    if starts.is_valid:
                        keep = np.zeros(len(words) + 1, np.int64)
                        np.add.at(keep, np.minimum(starts.values.to_numpy(), len(words)), 1)
                        np.add.at(keep, np.minimum(stops.values.to_numpy(), len(words)), -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(keep[:-1]) == 0)]
                    removed.append(sizes[-1] - len(words))
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    return joined.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
