"""Near-duplicate documents by MinHash banding, confirmed on full shingle sets.

1. Every document gets the set of its word shingles, many universal hash
   minima of that set, and one key per band of minima. Documents with equal
   sets become one node.
2. Nodes that share a band key form a bucket. Each member is compared with the
   bucket's least node, its hub, so a bucket of n nodes makes n pairs.
3. Members that aren't linked to their hub can still be linked to each other
   or to the hub's other members. How each differs from the hub is known by
   then, and from two such differences follows the exact overlap of two
   members. This is checked block by block, and only links leave a task.
4. Links become components.

With 25 bands of 5 minima, a pair at the threshold of 0.85 shares no band with
a probability of less than one in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.storage import spool
from tickerlake.llm.word_arrays import split_words, text_slices, window_hashes

BANDS = 25
ROWS = 5
BLOCK = 128
SLACK = 5.0
MARKS = 1 << 25
"""Bits that mark documents with a candidate partner: at most 524,288 rows of 64 bits to broadcast, whatever the input."""


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``size`` lower-cased words.

    A shorter text has its whole word sequence as one shingle; one without words has none.
    """
    for a, b in text_slices(texts):
        words = split_words(texts[a:b], fold_case=True)
        shingles = window_hashes(words.hashes, size)
        for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if high - low >= size:
                yield np.unique(shingles[low : high - size + 1])
            else:
                yield window_hashes(words.hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def _minima_parameters() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    return (random.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32))


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """n_shingles, set_id, one key per band, and the low byte of each minimum, for each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor, offset = _minima_parameters()
        for batch in batches:
            rows = []
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], size), strict=True):
                if not len(shingles):
                    rows.append((doc_id, 0, b"none %d" % (doc_id or 0), [], b""))
                    continue
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                minima = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
                for a in range(0, len(short), 8192):
                    minima = np.minimum(minima, (factor * short[a : a + 8192] + offset).min(1))
                keys = window_hashes(np.r_[minima.astype(np.uint64), np.zeros(ROWS, np.uint64)], ROWS)[: BANDS * ROWS : ROWS]
                keys = (keys & ~np.uint64(31)) | np.arange(BANDS, dtype=np.uint64)
                set_id = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(shingles), set_id, keys.view(np.int64), (minima & np.uint32(255)).astype(np.uint8).tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "n_shingles", "set_id", "bands", "signature"])

    return documents.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, signature binary")


def _hub_pairs(nodes: DataFrame, threshold: int) -> DataFrame:
    """Each node beside the hub of each of its buckets.

    A pair whose signatures agree too rarely goes, unless the hub has other members that the node may be linked to.
    """
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    hubs = spool(keyed.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"), "hubs")
    pairs = spool(keyed.join(hubs, "band").where("node <> hub").select("hub", "node").distinct(), "pairs")
    sizes = spool(pairs.groupBy("hub").agg(F.count("*").alias("members")), "families")
    signatures = nodes.select("node", "signature")
    signed = pairs.join(signatures, "node").join(signatures.toDF("hub", "hub_signature"), "hub").join(sizes, "hub")
    share = threshold / 100
    least = share - SLACK * (share * (1 - share) / (BANDS * ROWS)) ** 0.5

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, two = (np.frombuffer(b"".join(batch[k].to_pylist()), np.uint8).reshape(len(batch), -1) for k in ("signature", "hub_signature"))
                keep = ((one == two).mean(1) >= least) | (batch["members"].to_numpy() > 1)
                yield batch.select(["hub", "node"]).filter(pa.array(keep))

    return spool(signed.select("hub", "node", "signature", "hub_signature", "members").mapInArrow(agree, "hub bigint, node bigint"), "pairs")


def _probably_in(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``documents`` without most of those whose doc_id isn't in ``wanted``; those in it all stay.

    Each wanted id sets one of ``MARKS`` bits, so that texts without a partner needn't be shuffled to be dropped.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    bit = F.pmod(place, F.lit(64)).cast("int")
    marks = wanted.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
    found = documents.join(F.broadcast(marks), F.floor(place / 64) == F.col("word"))
    return found.where(F.getbit("bits", bit) == 1).select(documents.columns)


def _compare_with_hubs(documents: DataFrame, pairs: DataFrame, size: int, threshold: int) -> DataFrame:
    """Each pair with its link and the shingles that only one of the two has."""
    wanted = spool(pairs.select("node").union(pairs.select("hub")).distinct().withColumnRenamed("node", "doc_id"), "wanted")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                sets = [x.view(np.int64) for x in shingle_sets(batch["text"][a:b], size)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    sets = spool(_probably_in(documents, wanted).join(wanted, "doc_id", "left_semi").mapInArrow(expand, "node bigint, shingles array<bigint>"), "sets")
    both = pairs.join(sets, "node").join(sets.toDF("hub", "hub_shingles"), "hub")
    apart = both.select("hub", "node", F.size("shingles").alias("n"), F.size("hub_shingles").alias("n_hub"),
                        F.array_except("shingles", "hub_shingles").alias("more"), F.array_except("hub_shingles", "shingles").alias("less"))
    shared = F.col("n") - F.size("more")
    return spool(apart.select("hub", "node", "n", F.concat("more", "less").alias("apart"),
                              (100 * shared >= threshold * (F.col("n") + F.col("n_hub") - shared)).alias("linked")), "compared")


def _forest(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the links that join nodes not joined before."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in links:
        if (x := root(a)) != (y := root(b)):
            parent[x] = y
            kept.append((a, b))
    return kept


def _links_within_families(compared: DataFrame, threshold: int) -> DataFrame:
    """Links between members of one hub of which at least one isn't linked to the hub."""
    sizes = compared.groupBy("hub").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("loose"))
    sizes = spool(sizes.where("members > 1 and loose > 0"), "families").select(
        "hub", F.ceil(F.col("members") / BLOCK).cast("int").alias("columns"), F.ceil(F.col("loose") / BLOCK).cast("int").alias("lines"))
    family = compared.join(sizes, "hub")
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    facts = ("hub", "node", "n", "apart")
    loose = family.where("not linked").select(*facts, F.lit(True).alias("loose"), own("lines").alias("line"), every("columns").alias("column"))
    members = family.select(*facts, F.lit(False).alias("loose"), every("lines").alias("line"), own("columns").alias("column"))

    def find(block: pd.DataFrame) -> pd.DataFrame:
        lines, columns = block[block.loose], block[~block.loose]
        if lines.empty or columns.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes_apart = [x["apart"].map(len).to_numpy(np.int64) for x in (lines, columns)]
        values, place = np.unique(np.concatenate([*lines["apart"], *columns["apart"]]), return_inverse=True)
        rows = np.repeat(np.arange(len(lines) + len(columns)), np.concatenate(sizes_apart))
        shared = np.zeros((len(lines), len(columns)))
        for a in range(0, len(values), 8192):
            here = (place >= a) & (place < a + 8192)
            held = np.zeros((len(lines) + len(columns), min(8192, len(values) - a)), np.float32)
            held[rows[here], place[here] - a] = 1
            shared += held[: len(lines)] @ held[len(lines) :].T
        total = lines["n"].to_numpy(np.int64)[:, None] + columns["n"].to_numpy(np.int64)[None, :]
        common = (total - (sizes_apart[0][:, None] + sizes_apart[1][None, :] - 2 * shared.astype(np.int64))) // 2
        one, two = np.nonzero(100 * common >= threshold * (total - common))
        links = zip(lines["node"].to_numpy()[one].tolist(), columns["node"].to_numpy()[two].tolist(), strict=True)
        return pd.DataFrame(_forest([x for x in links if x[0] != x[1]]), columns=["a", "b"], dtype="int64")

    return loose.union(members).groupBy("hub", "line", "column").applyInPandas(find, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, threshold: int = 80) -> DataFrame:
    """Group near-duplicate documents (columns doc_id and text; others are ignored).

    Two documents are linked if their shingle sets overlap by at least
    ``threshold`` percent of their union. Returns doc_id, n_shingles,
    component_id (the least doc_id that links lead to) and kept (doc_id is
    component_id). Documents without words are linked to none. Rows that repeat
    a doc_id each get that document's group; a null doc_id takes the group of
    equal documents, if any, and is never kept.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    signed = spool(_signatures(documents, shingle_words), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "bands", "signature")).alias("s"))
    nodes = spool(sets.select("set_id", F.col("s.doc_id").alias("node"), "s.bands", "s.signature"), "nodes")
    compared = _compare_with_hubs(documents, _hub_pairs(nodes, threshold), shingle_words, threshold)
    links = compared.where("linked").select("hub", "node").union(_links_within_families(compared, threshold))
    groups = spool(nodes.select("set_id", "node").join(connected_components(links), "node", "left")
                   .select("set_id", F.coalesce("component", "node").alias("component_id")), "groups")
    return signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"))
