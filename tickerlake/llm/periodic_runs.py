"""Find stretches of a text that repeat the same words over and over, and cut them to one copy.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, for the smallest such period, and which no neighbouring word extends.
Runs of at least ``REPEATS`` periods and ``LEAST_WORDS`` words count.

Texts are compressed to a grammar first (Re-Pair): in each round, pairs of
neighbouring symbols that occur twice or more become new symbols, frequent
pairs before rare ones. What is left of a text is then paired up until one
symbol remains. A run inside a symbol either lies in one of its two parts or
crosses the boundary between them. So each symbol is searched once, around its
boundary, and what is found there holds wherever the symbol was derived. Of the
runs found with one period, those inside longer ones are dropped.

All of this takes place within slices of a task, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.word_arrays import WordArrays, mix, split_words, text_slices

REPEATS = 4
LEAST_WORDS = 6
MOST_TRIALS = 1 << 21
"""Periods that are tried at once, unless one symbol alone has more; this bounds the arrays in memory."""

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_BASE = 0x9FB21C651E98DF25


def _repeated_pairs(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs at ``places``, those that occur twice or more, and those of them to merge in this round.

    A pair is merged where it is more frequent than the pairs that overlap it. Frequencies count in powers of
    two, and hashes decide between equals. In a row of equal pairs every other one is merged.
    """
    _, kind, counts = np.unique(pairs[places], return_inverse=True, return_counts=True)
    repeated = counts[kind] > 1
    places, counts = places[repeated], counts[kind[repeated]]
    if not len(places):
        return places, places
    own = (np.frexp(counts.astype(float))[1].astype(np.uint64) << np.uint64(57)) | (pairs[places] >> np.uint64(7))
    rank = np.zeros(len(pairs) + 2, np.uint64)
    rank[places + 1] = own
    begins = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (own[1:] != own[:-1])])
    row = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(places)]))
    first, last = places[begins], places[np.r_[begins[1:], len(places)] - 1]
    top = (rank[first] < own[begins]) & (rank[last + 2] < own[begins])
    return places, places[top[row] & ((places - first[row]) % 2 == 0)]


def derive(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Compress each text to one symbol; ``words`` are hashes and ``text_of`` the numbers of their texts.

    Returns all derivations as columns of symbol, first word, first word of the second part, and end.
    """
    symbols, bounds, made = words, np.arange(len(words) + 1), []
    live, repeating = np.ones(len(words), bool), True
    while True:
        own_text = text_of[bounds[:-1]]
        joint = np.r_[own_text[1:] == own_text[:-1], False]
        if not joint.any():
            return np.concatenate(made, axis=1) if made else np.zeros((4, 0), np.int64)
        pairs = mix(symbols * np.uint64(_BASE) + np.roll(symbols, -1))
        if repeating:
            repeated, chosen = _repeated_pairs(pairs, np.flatnonzero(joint & live))
            repeating = len(chosen) > 0
        if not repeating:
            place = np.arange(len(symbols))
            chosen = np.flatnonzero(joint & ((place - np.searchsorted(own_text, own_text)) % 2 == 0))
        made.append(np.stack([pairs[chosen].view(np.int64), bounds[chosen], bounds[chosen + 1], bounds[chosen + 2]]))
        stay = np.ones(len(bounds), bool)
        stay[chosen + 1] = False
        if repeating:
            # Other pairs occur once, and can't recur before one of their symbols is replaced.
            live[:] = False
            live[repeated] = live[chosen] = live[np.maximum(chosen - 1, 0)] = True
            live = live[stay[:-1]]
        symbols = symbols.copy()
        symbols[chosen] = pairs[chosen]
        symbols, bounds = symbols[stay[:-1]], bounds[stay]


def _squares(words: np.ndarray, start: np.ndarray, middle: np.ndarray, stop: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Symbol number, period and place of each two equal stretches that end or begin at the middle of a symbol."""
    power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), _BASE, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(words * power[:-1])]
    most = (stop - start) // REPEATS
    total = np.r_[0, np.cumsum(most)]
    a = 0
    while a < len(most):
        b = max(a + 1, int(np.searchsorted(total, total[a] + MOST_TRIALS, "right")) - 1)
        symbol = np.repeat(np.arange(a, b), most[a:b])
        period = np.arange(1, len(symbol) + 1) - (total[symbol] - total[a])
        found = []
        for side in (0, 2):
            at = middle[symbol] - side * period
            fits = np.flatnonzero((at >= start[symbol]) & (at + 2 * period <= stop[symbol]))
            fits = fits[words[at[fits]] == words[at[fits] + period[fits]]]
            i, p = at[fits], period[fits]
            same = (sums[i + p] - sums[i]) * power[p] == sums[i + 2 * p] - sums[i + p]
            found.append(np.stack([symbol[fits], p, i])[:, same])
        found = np.concatenate(found, axis=1)
        yield from found[:, np.lexsort((found[1], found[0]))].T.tolist()
        a = b


def _runs_at_boundaries(words: np.ndarray, start: np.ndarray, middle: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Runs within each symbol that have two periods on one side of its middle, as columns of symbol number, start, stop and period.

    Every run that crosses the middle is among them, since it has four periods.
    """
    runs, symbol, own = [], -1, []
    for k, p, at in _squares(words, start, middle, stop):
        if k != symbol:
            symbol, own = k, []
        if any(a <= at and at + 2 * p <= b and p % q == 0 for a, b, q in own):
            continue
        low, high = int(start[k]), int(stop[k])
        differ = np.flatnonzero(words[low : high - p] != words[low + p : high]) + low
        place = int(np.searchsorted(differ, at))
        begin = int(differ[place - 1]) + 1 if place else low
        end = (int(differ[place]) if place < len(differ) else high - p) + p
        own.append((begin, end, p))
        if end - begin >= REPEATS * p:
            runs.append((k, begin, end, p))
    return np.array(runs, np.int64).reshape(-1, 4).T


def find_runs(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Runs of flat texts as columns of start, stop and period, by start and then period."""
    symbol, start, middle, stop = derive(words, text_of)
    long = np.flatnonzero(stop - start >= LEAST_WORDS)
    _, one, kind = np.unique(symbol[long], return_index=True, return_inverse=True)
    one = long[one]
    number, begin, end, period = _runs_at_boundaries(words, start[one], middle[one], stop[one])
    # Each derivation of a symbol has the runs of the symbol.
    first = np.searchsorted(number, np.arange(len(one) + 1))
    times = np.diff(first)[kind]
    run = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[kind], times)
    shift = np.repeat(start[long], times) - start[one][number[run]]
    begin, end, period = begin[run] + shift, end[run] + shift, period[run]
    order = np.lexsort((-end, begin, period))
    begin, end, period = begin[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.r_[True, reach[1:] > reach[:-1]][: len(end)] & (end - begin >= LEAST_WORDS)
    begin, end, period = begin[whole], end[whole], period[whole]
    return np.stack([begin, end, period])[:, np.lexsort((period, begin))]


def _collapse(texts: pa.Array, words: WordArrays, runs: np.ndarray) -> list[str]:
    """Each text without the repeats of its runs; words are joined by one space."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[0] + runs[2], 1)
    np.add.at(change, runs[1], -1)
    keep = np.cumsum(change)[:-1] == 0
    lost = np.r_[0, np.cumsum(~keep)][words.first]
    out = []
    for i, text in enumerate(texts):
        own = (text.as_py() or "").encode().split()
        if lost[i + 1] > lost[i]:
            own = [own[k] for k in np.flatnonzero(keep[words.first[i] : words.first[i + 1]])]
        out.append(b" ".join(own).decode())
    return out


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the runs of each document (column text) and keep only the first period of each.

    Other columns stay; ``runs`` (start, length and period, in words from 0, by start and then period) and
    ``collapsed`` (the words that no run repeats, joined by one space) are added, in place of columns of these
    names. Null and empty texts have no runs and an empty ``collapsed``.
    """
    documents = documents.drop("runs", "collapsed")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                words = split_words(part["text"])
                runs = find_runs(words.hashes, np.repeat(np.arange(len(part)), words.lengths()))
                cuts = np.searchsorted(runs[0], words.first)
                text = np.searchsorted(words.first, runs[0], "right") - 1
                rows = pa.StructArray.from_arrays(
                    [pa.array(runs[0] - words.first[text]), pa.array(runs[1] - runs[0]), pa.array(runs[2])], fields=list(RUN_TYPE))
                yield part.append_column("runs", pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows)).append_column(
                    "collapsed", pa.array(_collapse(part["text"], words, runs), pa.string()))

    runs = F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    schema = documents.withColumn("runs", runs).withColumn("collapsed", F.lit(None).cast("string")).schema
    return documents.mapInArrow(collapse, schema)
