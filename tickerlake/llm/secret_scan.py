"""Find secrets by fixed patterns and by the inferred grammar of credentials.

Pattern matches serve as labelled credentials. Their values, read as strings of
character classes, form a prefix tree, and states whose statistics agree are
merged into a probabilistic automaton (the ALERGIA method). Every other long
token is then scored by how likely the automaton finds its format. Tokens that
score as credentials do become ``likely`` spans.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "likely")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

LABELLED = 1500
CONFIDENCE = 0.05
SPARED_SHARE = 0.05
TEXTS_TOGETHER = 512

#: Character classes: digits, a-f, g-z, A-Z, the rest.
CLASSES = np.full(128, 4, np.int8)
CLASSES[48:58], CLASSES[97:103], CLASSES[103:123], CLASSES[65:91] = 0, 1, 2, 3
END = 5


def pattern_spans(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, kind, end and credential of each pattern match, kind by kind."""
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= 6:
                yield match.start(), 0, match.end(), match[2]
    if "AKIA" in text:
        for match in ACCESS.finditer(text):
            yield match.start(), 1, match.end(), match[0]
    for match in HEX.finditer(text):
        yield match.start(), 2, match.end(), match[0]


@dataclass
class Automaton:
    """``log_odds[state, symbol]`` scores a step, against symbols drawn evenly; ``follow`` has the next states."""

    log_odds: np.ndarray
    follow: np.ndarray
    least: float = 0.0

    def score(self, tokens: list[str]) -> np.ndarray:
        """Mean score of each token's steps, its end included."""
        sizes = np.array([len(x) for x in tokens], np.int64)
        order = np.argsort(-sizes, kind="stable")
        symbols = CLASSES[np.frombuffer("".join(tokens).encode(), np.uint8)]
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        state, total = np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
        for i in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(-sizes, -i, "left"))
            symbol = symbols[starts[:n] + i]
            total[:n] += self.log_odds[state[:n], symbol]
            state[:n] = self.follow[state[:n], symbol]
        scores = np.empty(len(tokens))
        scores[order] = (total + self.log_odds[state, END]) / (sizes + 1)
        return scores


def infer_automaton(credentials: list[str]) -> Automaton:
    """Merge compatible states of the credentials' prefix tree, in breadth-first order."""
    counts, children = [[0] * (END + 1)], [{}]
    for credential in credentials:
        state = 0
        for symbol in CLASSES[np.frombuffer(credential.encode(), np.uint8)].tolist():
            counts[state][symbol] += 1
            if symbol not in children[state]:
                children[state][symbol] = len(counts)
                counts.append([0] * (END + 1))
                children.append({})
            state = children[state][symbol]
        counts[state][END] += 1

    slack = math.sqrt(0.5 * math.log(2 / CONFIDENCE))

    def compatible(a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            m, n = sum(counts[a]), sum(counts[b])
            bound = slack * (m**-0.5 + n**-0.5)
            if any(abs(x / m - y / n) > bound for x, y in zip(counts[a], counts[b], strict=True)):
                return False
            waiting += [(children[a][s], child) for s, child in children[b].items() if s in children[a]]
        return True

    def fold(a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            counts[a] = [x + y for x, y in zip(counts[a], counts[b], strict=True)]
            for symbol, child in children[b].items():
                if symbol in children[a]:
                    waiting.append((children[a][symbol], child))
                else:
                    children[a][symbol] = child

    settled, at = [0], 0
    while at < len(settled):
        for symbol in sorted(children[settled[at]]):
            child = children[settled[at]][symbol]
            if child in settled:
                continue
            for state in settled:
                if compatible(state, child):
                    children[settled[at]][symbol] = state
                    fold(state, child)
                    break
            else:
                settled.append(child)
        at += 1

    # The last state stands for formats that no credential has.
    place = {state: i for i, state in enumerate(settled)}
    share = np.ones((len(settled) + 1, END + 1)) * 0.02
    follow = np.full((len(settled) + 1, END + 1), len(settled))
    for state, i in place.items():
        share[i] += counts[state]
        for symbol, child in children[state].items():
            follow[i, symbol] = place.get(child, len(settled))
    share[-1] = [0.001] * END + [1]
    log_odds = np.log(share / share.sum(1, keepdims=True) * (END + 1))
    automaton = Automaton(log_odds, follow)
    automaton.least = float(np.quantile(automaton.score(credentials), SPARED_SHARE))
    return automaton


def learn_format(documents: DataFrame) -> Automaton | None:
    """The automaton of the credentials that the patterns find: ``LABELLED`` distinct ones at most, drawn by hash. None without any."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {x[3] for text in batch["text"] for x in pattern_spans(text.as_py() or "") if len(x[3]) >= 16}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["credential"])

    labelled = documents.select("text").mapInArrow(label, "credential string").distinct()
    rows = labelled.orderBy(F.xxhash64("credential"), "credential").limit(LABELLED).collect()
    return infer_automaton([r.credential for r in rows]) if rows else None


def _scan(texts: list[str | None], automaton: Automaton | None) -> list[list[tuple[int, int, int, str]]]:
    """Sorted spans (start, kind, end, credential) of each text."""
    found = [sorted(pattern_spans(text or "")) for text in texts]
    if automaton:
        tokens = []
        for i, text in enumerate(texts):
            for match in CANDIDATE.finditer(text or ""):
                if all(match.end() <= a or match.start() >= b for a, _, b, _ in found[i]):
                    tokens.append((i, match.start(), match.end(), match[0]))
        scores = automaton.score([x[3] for x in tokens])
        for k in np.flatnonzero(scores >= automaton.least):
            i, start, stop, token = tokens[k]
            found[i].append((start, 3, stop, token))
    return [sorted(x) for x in found]


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``spans`` to documents: array of (kind, start, stop) in code points, by start, then kind as in ``KINDS``.

    Needs the column text; other columns stay, except one named spans, which is replaced. Null
    and empty texts have no spans. ``likely`` spans don't overlap others.
    """
    documents = documents.drop("spans")
    automaton = documents.sparkSession.sparkContext.broadcast(learn_format(documents))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.slice(a, TEXTS_TOGETHER)
                spans = [[{"kind": KINDS[kind], "start": start, "stop": stop} for start, kind, stop, _ in x]
                         for x in _scan(part["text"].to_pylist(), automaton.value)]
                yield part.append_column("spans", pa.array(spans, kind))

    schema = documents.withColumn("spans", F.lit(None).cast("array<struct<kind:string,start:int,stop:int>>")).schema
    return documents.mapInArrow(find, schema)


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of each secret in column text, overlapping ones as one. All other columns stay."""
    automaton = documents.sparkSession.sparkContext.broadcast(learn_format(documents))

    def redact(text: str | None, spans: list[tuple[int, int, int, str]]) -> str | None:
        parts, end = [], 0
        for start, _, stop, _ in spans:
            if start >= end:
                parts += [text[end:start], mark]
            end = max(end, stop)
        return "".join(parts) + text[end:] if spans else text

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.slice(a, TEXTS_TOGETHER)
                texts = part["text"].to_pylist()
                texts = [redact(*x) for x in zip(texts, _scan(texts, automaton.value), strict=True)]
                yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(replace, documents.schema)
