"""Cut documents into token pieces and pack these into as few training sequences as possible.

Packing starts from best fit by falling length. A local search then moves and
exchanges pieces between sequences with free places, each time making a fuller
sequence fuller and an emptier one emptier, until sequences become empty. Each
such step raises the sum of squared fills, so the search ends.

Pieces are packed in blocks of about ``BLOCK_ROWS``. Sequences that a block could
not fill are broken up and packed again together with those of other blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.storage import spool
from tickerlake.llm.word_arrays import split_words, text_slices

SEQUENCE_TOKENS = 4096
END_ID = 1
BLOCK_ROWS = 8192
MOST_CACHED = 1 << 20
"""A task forgets the ids of words once it has met more than so many."""


class WordIds:
    """Token ids of words, for tokenizers that never join characters across white space.

    Such a tokenizer gives a text the ids of its words one after another, so each word is encoded once.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self._forget()

    def _forget(self) -> None:
        self.words, self.begins, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, spelled: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        words = np.r_[self.words, hashes]
        order = np.argsort(words, kind="stable")
        self.begins = np.r_[self.begins, len(self.ids) + np.cumsum(sizes) - sizes][order]
        self.words, self.sizes = words[order], np.r_[self.sizes, sizes][order]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.uint32)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the places where texts begin (and the last one ends)."""
        words = split_words(texts)
        hashes, one, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.words) > MOST_CACHED:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.words, assume_unique=True))
        if len(new):
            data = words.data.tobytes()
            places = zip(words.starts[one[new]].tolist(), words.ends[one[new]].tolist(), strict=True)
            self._learn(hashes[new], [data[a:b].decode() for a, b in places])
        known = np.searchsorted(self.words, hashes)[kind]
        sizes = self.sizes[known]
        stops = np.r_[0, np.cumsum(sizes)]
        place = np.arange(stops[-1]) + np.repeat(self.begins[known] - stops[:-1], sizes)
        return self.ids[place], stops[words.first]


@lru_cache(1)
def word_ids(tokenizer_path: str) -> WordIds:
    """The encoder of this worker, which later tasks find with the words that it knows."""
    return WordIds(tokenizer_path)


def token_pieces(documents: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of documents (columns doc_id and text; others are ignored) in pieces of at most ``most``.

    Returns doc_id, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). ``end_id`` follows each document. Null texts count as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_path)
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                ids, begins = encoder.encode(batch["text"][a:b])
                ids = np.insert(ids, begins[1:], end_id).astype("<u4").tobytes()
                begins = begins + np.arange(b - a + 1)
                count = -(-np.diff(begins) // most)
                document = np.repeat(np.arange(b - a), count)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * most
                length = np.minimum(np.diff(begins)[document] - start, most)
                at = (begins[document] + start).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b].take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array([ids[4 * i : 4 * (i + n)] for i, n in zip(at, length.tolist(), strict=True)], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    own = documents.select(F.col("doc_id").cast("bigint"), "text")
    return own.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Sequence number of each piece: by falling length, each goes where it leaves least room."""
    sequence, by_room, rooms, used = [0] * len(lengths), {}, 0, 0
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        # Bit r of rooms tells whether some sequence has r places left.
        enough = rooms >> sizes[i]
        if enough:
            room = sizes[i] + (enough & -enough).bit_length() - 1
            sequence[i] = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence[i], used = size, used, used + 1
        room -= sizes[i]
        by_room.setdefault(room, []).append(sequence[i])
        rooms |= 1 << room
    return np.array(sequence, np.int64)


def _best_exchange(sequence: np.ndarray, lengths: np.ndarray, fill: np.ndarray, size: int, source: int) -> tuple[np.ndarray, int, int] | None:
    """What to take out of ``source``, the sequence to put it into, and the piece that comes back for it (-1 for none).

    One or two pieces leave, for one or none. The exchange that raises the sum of squared fills most is chosen.
    """
    own = np.flatnonzero(sequence == source)
    a, b = np.triu_indices(len(own), 1)
    pairs = np.stack([np.r_[own, own[a]], np.r_[np.full(len(own), -1), own[b]]])
    offers = np.r_[lengths[own], lengths[own[a]] + lengths[own[b]]]
    order = np.argsort(offers, kind="stable")
    open_ = (fill >= fill[source]) & (fill < size)
    open_[source] = False
    back = np.r_[np.flatnonzero(open_[sequence]), np.full(open_.sum(), -1)]
    into = np.r_[sequence[back[: len(back) - open_.sum()]], np.flatnonzero(open_)]
    less = np.where(back >= 0, lengths[back], 0)
    place = np.searchsorted(offers[order], less + size - fill[into], "right") - 1
    gain = np.where(place >= 0, offers[order][place] - less, 0)
    rise = np.where(gain > 0, gain * (fill[into] - fill[source] + gain), 0)
    if not rise.any():
        return None
    best = int(rise.argmax())
    taken = pairs[:, order[place[best]]]
    return taken[taken >= 0], int(into[best]), int(back[best])


def empty_sequences(sequence: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Exchange pieces between sequences with free places, which empties some of them; returns the new sequence numbers.

    It ends with the least number of sequences that the sum of lengths allows, or when no exchange is left.
    """
    sequence, fill = sequence.copy(), np.bincount(sequence, lengths).astype(np.int64)
    least, moved = -(-int(fill.sum()) // size), True
    while moved and np.count_nonzero(fill) > least:
        moved = False
        for source in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[source] < size and (found := _best_exchange(sequence, lengths, fill, size, source)):
                taken, target, back = found
                sequence[taken] = target
                if back >= 0:
                    sequence[back] = source
                change = lengths[taken].sum() - (lengths[back] if back >= 0 else 0)
                fill[source] -= change
                fill[target] += change
                moved = True
    return sequence


def pack_block(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    sequence = empty_sequences(best_fit(lengths, size), lengths, size)
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    offset = np.zeros(len(lengths), np.int64)
    offset[order] = before - before[np.searchsorted(sequence[order], sequence[order])]
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a place in a sequence of at most ``size`` tokens: ``sequence_id`` and ``offset``.

    ``pieces`` has a column ``length`` of 1 to ``size``. Other columns stay, but for ones named like the two
    new ones. Pieces of a sequence follow each other without a gap.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    inner = [f"p{i}" for i in range(len(kept))]
    length = F.col("length").cast("bigint").alias("length")
    waiting = spool(pieces.select(F.monotonically_increasing_id().alias("row"), length, *[F.col(f"`{c}`").alias(i) for c, i in zip(kept, inner, strict=True)]), "pieces")
    done = [waiting.where(F.col("length") == size).select(*inner, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))]
    waiting = waiting.where(F.col("length") < size)
    schema = waiting.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("sequence_id", "offset", "filled")]).schema

    def pack(key: tuple, block: pa.Table) -> pa.Table:
        lengths = block["length"].to_numpy()
        sequence, offset = pack_block(lengths, size)
        filled = np.bincount(sequence, lengths)[sequence].astype(np.int64)
        new = {"sequence_id": sequence + (key[0].as_py() << 32), "offset": offset, "filled": filled}
        return pa.table(dict(zip(block.column_names, block.columns, strict=True)) | new)

    first, count = 0, waiting.count()
    while count:
        blocks = -(-count // BLOCK_ROWS)

        packed = spool(waiting.groupBy(F.pmod("row", F.lit(blocks)) + first).applyInArrow(pack, schema), "packed")
        open_ = packed.where(F.col("filled") < size)
        left = open_.count() if blocks > 1 else 0
        if 2 * left > count:
            left = 0
        done.append((packed.where(F.col("filled") == size) if left else packed).select(*inner, "sequence_id", "offset"))
        waiting, first, count = open_.select(waiting.columns), first + blocks, left
    out = done[0]
    for part in done[1:]:
        out = out.unionAll(part)
    return out.toDF(*kept, "sequence_id", "offset")
