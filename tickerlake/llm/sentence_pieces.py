"""SentencePiece BPE encoding and decoding with numpy.

Texts are cut into segments that no merge can cross: a word with the spaces
before it, or a line feed. All new segments of a slice of texts are merged
together in rounds on one flat symbol array. In each round every segment
finds its best-ranked pair, merges the occurrences of that pair from the left
and drops out once no pair remains. Results of frequent segments are kept for
later texts.

The rounds give the same ids as merging one pair at a time: a segment takes
further occurrences of its best pair in one round only while no merged symbol
could merge onwards at an equal or better rank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.word_arrays import text_slices

SPACE = "▁"
CACHED_SEGMENTS = 400_000
MERGED_TOGETHER = 4096
NO_RANK = np.iinfo(np.int64).max


class PieceModel:
    """Tables of a byte-fallback BPE model that adds a leading space and doesn't normalise text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.end_id = source.eos_id()
        texts = [source.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([source.piece_to_id(f"<0x{i:02X}>") for i in range(256)])
        plain = {texts[i]: i for i in range(size) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))}
        shown = [x.replace(SPACE, " ").encode() if x in plain else b"" for x in texts]
        shown[source.unk_id()] = " ⁇ ".encode()
        for value, i in enumerate(self.byte_ids.tolist()):
            shown[i] = bytes([value])
        self.leads_with_space = np.array([x in plain and x.startswith(SPACE) for x in texts])
        self.shown, self.shown_size = np.frombuffer(b"".join(shown), np.uint8), np.array([len(x) for x in shown])
        self.shown_start = np.cumsum(self.shown_size) - self.shown_size

        # Characters that occur in pieces but aren't pieces get symbols after all others; the rest are negative.
        symbols = dict(plain)
        for char in sorted(set("".join(plain)) - plain.keys()):
            symbols[char] = size + len(symbols) - len(plain)
        self.size, self.width = size, size + len(symbols)
        self.char_symbol = np.full(0x110000, -1, np.int64)
        chars = [x for x in symbols if len(x) == 1]
        self.char_symbol[[ord(x) for x in chars]] = [symbols[x] for x in chars]
        self.symbol_char = {symbols[x]: x for x in chars if symbols[x] >= size}
        ranks = {s: i for i, s in enumerate(sorted({source.get_score(i) for i in plain.values()}, reverse=True))}
        pairs = sorted((symbols[x[:k]] * self.width + symbols[x[k:]], i, ranks[source.get_score(i)])
                       for x, i in plain.items() for k in range(1, len(x)) if x[:k] in symbols and x[k:] in symbols)
        self._index_pairs(*(np.array(x, np.int64) for x in zip(*pairs, strict=True)))
        self._forget()

        # A long run of spaces starts with whole pieces of the greatest width, if the model merges runs from the left.
        line = "" if any("\n" in x for x in plain if len(x) > 1) else "\n"
        self.segments = re.compile(f" *[^ {line}]+| +|{line or '(?!)'}")
        widest = max((x for x in plain if not x.strip(SPACE)), key=len, default=SPACE)
        ids, counts = self._merge([" " * k for k in range(len(widest) + 1, 3 * len(widest))])
        if len(widest) > 1 and (ids[np.cumsum(counts) - counts] == plain[widest]).all():
            self.segments = re.compile(f" {{{len(widest)}}}(?= )|{self.segments.pattern}")

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids, self.known_start, self.known_size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _index_pairs(self, keys: np.ndarray, pieces: np.ndarray, ranks: np.ndarray) -> None:
        """Hash tables of the pairs; each takes the pairs that found their slot taken in those before it."""
        self.pair_piece, self.pair_rank, self.pair_key = np.r_[pieces, -1], np.r_[ranks, NO_RANK], np.r_[keys, -1]
        self.tables, left = [], np.arange(len(keys))
        while len(left):
            factor, bits = (0x9E3779B97F4A7C15 * (2 * len(self.tables) + 1)) % (1 << 64), max(8, int(8 * len(left)).bit_length())
            slots = ((keys[left].astype(np.uint64) * np.uint64(factor)) >> np.uint64(64 - bits)).astype(np.int64)
            table = np.full(1 << bits, len(keys), np.int32)
            table[slots] = left
            self.tables.append((np.uint64(factor), np.uint64(64 - bits), table))
            left = left[table[slots] != left]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged piece and rank of symbol pairs; ``NO_RANK`` where they don't merge."""
        key = np.where((left < 0) | (right < 0), -2, left * self.width + right)
        hashed, at = key.view(np.uint64), len(self.pair_key) - 1
        for factor, shift, table in self.tables:
            found = table[(hashed * factor) >> shift]
            at = np.where(self.pair_key[found] == key, found, at)
        return self.pair_piece[at], self.pair_rank[at]

    def _merge(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments in a row, and how many each has."""
        points = np.frombuffer("".join(segments).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.char_symbol[points]
        symbols = np.where(symbols < 0, -1 - points, symbols)
        owner = np.repeat(np.arange(len(segments)), [len(x) for x in segments])
        done_symbols, done_owner = [], []
        piece, rank = self._pairs(symbols, np.r_[symbols[1:], -1])
        rank[np.r_[owner[1:] != owner[:-1], True][: len(owner)]] = NO_RANK
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(owner)]))
            ended = best == NO_RANK
            done_symbols.append(symbols[ended])
            done_owner.append(owner[ended])
            symbols, owner, piece, rank, best = (x[~ended] for x in (symbols, owner, piece, rank, best))
            if not len(symbols):
                break
            here = rank == best
            run = np.arange(len(here)) - np.maximum.accumulate(np.where(here, 0, np.arange(1, len(here) + 1)))
            at = np.flatnonzero(here & (run % 2 == 0))
            merged, limit = piece[at], best[at]
            before, after = np.where(at > 0, symbols[at - 1], -1), symbols[np.minimum(at + 2, len(symbols) - 1)]
            onward = (self._pairs(before, merged)[1] <= limit) | (self._pairs(merged, after)[1] <= limit) | (self._pairs(merged, merged)[1] <= limit)
            group = np.flatnonzero(np.r_[True, owner[at][1:] != owner[at][:-1]])
            stops = np.cumsum(onward) - onward
            at = at[stops == np.repeat(stops[group], np.diff(np.r_[group, len(at)]))]
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner, piece, rank = symbols[keep], owner[keep], piece[keep], rank[keep]
            new = at - np.arange(len(at))
            new = np.r_[new, new[new > 0] - 1]
            piece[new], rank[new] = self._pairs(symbols[new], symbols[np.minimum(new + 1, len(symbols) - 1)])
            rank[new[(new + 1 == len(owner)) | (owner[np.minimum(new + 1, len(owner) - 1)] != owner[new])]] = NO_RANK
        if not done_symbols:
            return np.zeros(0, np.int64), np.zeros(len(segments), np.int64)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        symbols, owner = symbols[order], owner[order]
        lone = (symbols < 0) | (symbols >= self.size)
        if lone.any():
            spelled = [(chr(-1 - x) if x < 0 else self.symbol_char[x]).encode() for x in symbols[lone].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[lone] = [len(x) for x in spelled]
            symbols, owner, lone = np.repeat(symbols, times), np.repeat(owner, times), np.repeat(lone, times)
            symbols[lone] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols, np.bincount(owner, minlength=len(segments))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each with the end id, and how many each has. Null counts as empty."""
        if len(self.known) > CACHED_SEGMENTS:
            self._forget()
        found = [self.segments.findall(" " + x.replace(SPACE, " ")) if x else [] for x in texts]
        flat = [s for x in found for s in x]
        if new := list(dict.fromkeys(s for s in flat if s not in self.known)):
            ids, sizes = map(np.concatenate, zip(*(self._merge(new[a : a + MERGED_TOGETHER]) for a in range(0, len(new), MERGED_TOGETHER)), strict=True))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.known_start = np.r_[self.known_start, len(self.known_ids) + np.cumsum(sizes) - sizes]
            self.known_size, self.known_ids = np.r_[self.known_size, sizes], np.r_[self.known_ids, ids.astype(np.int32)]
        which = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        ids = self.known_ids[spans(self.known_start[which], self.known_size[which])]
        sizes = np.zeros(len(texts), np.int64)
        np.add.at(sizes, np.repeat(np.arange(len(texts)), [len(x) for x in found]), self.known_size[which])
        return np.insert(ids, np.cumsum(sizes), self.end_id), sizes + 1

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Texts of ids; bytes that form no character become U+FFFD."""
        data = self.shown[spans(self.shown_start[ids], self.shown_size[ids])].tobytes()
        length = np.r_[0, np.cumsum(self.shown_size[ids])]
        last = np.cumsum(sizes)
        visible = np.r_[np.flatnonzero(self.shown_size[ids]), len(ids)]
        first = visible[np.searchsorted(visible, last - sizes)]
        strip = (first < last) & self.leads_with_space[ids[np.minimum(first, len(ids) - 1)]] if len(ids) else np.zeros(len(sizes), bool)
        starts, stops = (length[last - sizes] + strip).tolist(), length[last].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(starts, stops, strict=True)]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of consecutive elements from each start, in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ``ids``, the piece ids of the whole text with the end id; null and empty texts have the end id alone."""
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model.value)
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                ids, sizes = pieces.encode(batch["text"][a:b].to_pylist())
                offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and ``text``, the decoded ids; null ids give an empty text."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model.value)
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                sizes = part["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = pieces.decode(part["ids"].flatten().to_numpy(zero_copy_only=False), sizes)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")
