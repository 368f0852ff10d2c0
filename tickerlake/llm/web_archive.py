"""Write web captures as WARC archives with a two-level index, and read them back.

Captures are sorted by their URL with the host reversed, so that pages of one
site lie together. Each task writes one archive of separately compressed
records and an index file beside it. The index file holds compressed blocks of
sorted entries; a directory table has one row for each block. A reader finds the
block by binary search, reads its byte range, and then the ranges of the records.

Of records with equal payloads of at least ``LEAST_SHARED`` bytes, the one with
the largest page_id is stored, and others refer to it as revisits.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import spool

LEAST_SHARED = 1000
BLOCK_ENTRIES = 256
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIRECTORY = "first_key string, last_key string, path string, start bigint, size bigint, entries int"
CAPTURE = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload string"


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host, then path and query, without scheme, port and fragment. Null gives an empty host."""
    url = F.coalesce(url, F.lit(""))
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/:?#]*)[^/?#]*([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the whole answer, or its headers alone if the payload is stored elsewhere."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + json.dumps(url, ensure_ascii=False)[1:-1])
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """The columns of ``CAPTURE`` from a WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    url = json.loads(f'"{fields["WARC-Target-URI"]}"') if "WARC-Target-URI" in fields else None
    size = int(answer.rpartition(b"Content-Length: ")[2])
    kept = payload.decode() if fields["WARC-Type"] == "response" else None
    return page("WARC-Record-ID"), url, fields["WARC-Type"], page("WARC-Refers-To"), fields["WARC-Payload-Digest"][5:], size, kept


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html; others are ignored) below ``folder`` and return the block directory.

    ``folder`` is a path or URI that all executors share. A repeated task writes new files, and the
    directory lists only those of the attempts that counted. Null html is an empty payload.
    """
    own = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"), url_key(F.col("url")).alias("key"))
    digests = spool(own.where(F.octet_length("html") >= LEAST_SHARED).select("key", "page_id", F.sha1("html").alias("digest")), "digests")
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    marks = digests.join(spool(stored, "stored"), "digest").where("stored is not null and not page_id <=> stored")
    # A mark sorts before the page it belongs to, so pages need no join.
    rows = own.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(
        marks.select("key", "page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), F.col("stored").alias("refers_to")))
    rows = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", F.col("refers_to").asc_nulls_last())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        path = f"{base}/{uuid4().hex}"
        entries, blocks, offset, start, place, refers = [], [], 0, 0, None, {}

        def close() -> None:
            nonlocal entries, start
            block = zlib.compress("\n".join(map(json.dumps, entries)).encode())
            index.write(block)
            blocks.append((entries[0][0], entries[-1][0], path, start, len(block), len(entries)))
            start, entries = start + len(block), []

        with files.open_output_stream(f"{path}.warc.gz", compression=None) as archive, files.open_output_stream(f"{path}.cdx", compression=None) as index:
            for batch in batches:
                for key, page_id, url, html, mark in zip(*(batch[k] for k in ("key", "page_id", "url", "html", "refers_to")), strict=True):
                    key, page_id, payload = key.as_py(), page_id.as_py(), html.as_py().encode()
                    if place != (key, page_id):
                        place, refers = (key, page_id), {}
                    if mark.is_valid:
                        refers[payload.decode()] = mark.as_py()
                        continue
                    digest = hashlib.sha1(payload).hexdigest()
                    data = gzip.compress(_record(page_id, url.as_py(), payload, digest, refers.get(digest)), 6, mtime=0)
                    archive.write(data)
                    entries.append((key, offset, len(data)))
                    offset += len(data)
                    if len(entries) == BLOCK_ENTRIES:
                        close()
            if entries:
                close()
        columns = zip(*blocks, strict=True) if blocks else [[]] * 6
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                                         ["first_key", "last_key", "path", "start", "size", "entries"])

    return spool(rows.mapInArrow(write, DIRECTORY), "directory")


def _read_range(files: FileSystem, path: str, start: int, size: int) -> bytes:
    with files.open_input_file(path) as file:
        file.seek(start)
        return file.read(size)


def _entries(files: FileSystem, path: str, start: int, size: int) -> list[list]:
    return [json.loads(x) for x in zlib.decompress(_read_range(files, f"{path}.cdx", start, size)).split(b"\n")]


def _records(files: FileSystem, path: str, entries: list[list]) -> Iterator[tuple]:
    """Parsed records of neighbouring index entries, from one range read."""
    if entries:
        first = entries[0][1]
        data = _read_range(files, f"{path}.warc.gz", first, entries[-1][1] + entries[-1][2] - first)
        for _, offset, size in entries:
            yield _parse(gzip.decompress(data[offset - first : offset - first + size]))


def _captures(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string())[: len(names)]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


CAPTURE_NAMES = [x.split()[0] for x in CAPTURE.split(", ")]


def read_archive(directory: DataFrame, folder: str) -> DataFrame:
    """All captures listed in ``directory``. Revisits have the digest and size of the full payload, but a null payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                entries = _entries(files, row["path"], row["start"], row["size"])
                yield _captures(list(_records(files, row["path"], entries)), CAPTURE_NAMES)

    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return directory.repartition(tasks).mapInArrow(read, CAPTURE)


def look_up(urls: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Captures of the distinct ``url`` values of ``urls``: their URL keys are equal; ``asked`` is the URL looked for.

    The driver holds only the key range of each archive file, one for each task that wrote.
    """
    ranges = directory.groupBy("path").agg(F.min("first_key").alias("low"), F.max("last_key").alias("high")).collect()
    ranges = sorted((r.low.encode(), r.high.encode(), r.path) for r in ranges)
    highs = [r[1] for r in ranges]
    asked = urls.select(F.col("url").alias("asked")).where("asked is not null").distinct().withColumn("key", url_key(F.col("asked")))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                key = row["key"].encode()
                at = bisect.bisect_left(highs, key)
                while at < len(ranges) and ranges[at][0] <= key:
                    rows.append((row["asked"], row["key"], ranges[at][2]))
                    at += 1
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)], ["asked", "key", "path"])

    blocks = directory.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("start", "size", "first_key", "last_key"))).alias("blocks"))
    routed = asked.mapInArrow(route, "asked string, key string, path string").join(blocks, "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                key, found = row["key"].encode(), []
                at = bisect.bisect_left(row["blocks"], key, key=lambda b: b["last_key"].encode())
                while at < len(row["blocks"]) and row["blocks"][at]["first_key"].encode() <= key:
                    entries = _entries(files, row["path"], row["blocks"][at]["start"], row["blocks"][at]["size"])
                    names = [e[0].encode() for e in entries]
                    found += _records(files, row["path"], entries[bisect.bisect_left(names, key) : bisect.bisect_right(names, key)])
                    at += 1
                yield _captures([(*x, row["asked"]) for x in found], [*CAPTURE_NAMES, "asked"])

    return routed.mapInArrow(read, f"{CAPTURE}, asked string")
