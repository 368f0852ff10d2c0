"""Words of many texts as flat numpy arrays.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All six are single bytes in
UTF-8, so words are found on the raw Arrow buffer without decoding it. Each
word gets a 64-bit polynomial hash; equal words have equal hashes in every
task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class WordArrays:
    """``first[i]:first[i + 1]`` are the words of text i; ``starts`` and ``ends`` are byte offsets in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def lengths(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its texts; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes, at least one text each, which bound the arrays in memory."""
    _, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def split_words(texts: pa.Array, fold_case: bool = False, also_between: bytes = b"") -> WordArrays:
    """Words of ``texts``; ``fold_case`` turns A-Z into a-z first, and the ASCII characters ``also_between`` end words too."""
    data, offsets = text_buffer(texts)
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    in_word = ~np.isin(np.arange(256), list(WHITE_SPACE + also_between))[data]
    before = np.zeros(len(data), bool)
    after = np.zeros(len(data), bool)
    before[1:] = in_word[:-1]
    after[:-1] = in_word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(in_word & ~before)
    ends = np.flatnonzero(in_word & ~after) + 1
    if len(starts):
        powers, inverses = _power_tables(len(data))
        parts = (data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)]
        parts[~in_word] = 0
        hashes = mix(np.add.reduceat(parts, starts) * inverses[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return WordArrays(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def window_hashes(hashes: np.ndarray, size: int, base: int = _BASE) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, in order, over the whole flat array.

    Runs are built from runs of half the length, so the work grows with the logarithm of ``size``.
    """
    count = max(0, len(hashes) - size + 1)
    total, done, part, length = np.zeros(count, np.uint64), 0, hashes, 1
    while length <= size:
        if size & length:
            total = total * np.uint64(pow(base, length, 1 << 64)) + part[done : done + count]
            done += length
        if 2 * length <= size:
            part = part[:-length] * np.uint64(pow(base, length, 1 << 64)) + part[length:]
        length *= 2
    return mix(total)


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Least of each run of ``size`` consecutive values."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values
