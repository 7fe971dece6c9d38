"""WARC archives with a two-level capture index.

Pages are sorted by their reversed-host key (``org,example,www)/path``) and
written to archives of independently compressed records.  Beside each archive
lies its index: captures in key order in compressed blocks, and a sparse
directory with the first key of each block.  A lookup searches the list of
files, then the directory, then one block, and reads only the records it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.text import filled
from lamina.session import Scratch
from lamina.sources.tables import read_table

BLOCK_CAPTURES = 512
_ARCHIVES = "first_key string, last_key string, archive string, index string, captures long"
_RECORDS = ("key string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def url_key(url: Column) -> Column:
    """The URL with its host reversed, so that the pages of a domain are neighbours."""
    rest = F.regexp_replace(filled(url), "^[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, "^[^/?#]*", ""))


def _record(row: dict, date: str) -> bytes:
    payload = (row["html"] or "").encode()
    size = row["payload_bytes"]
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {(row['url'] or '').translate({13: '%0D', 10: '%0A'})}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if row["refers_to"] is None:
        head.append("WARC-Type: response")
        block = http + payload
    else:
        head += ["WARC-Type: revisit", f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        block = http
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _parsed(member: bytes) -> dict:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page, refers = (int(x[10:-1]) if (x := fields.get(f)) and x != "<urn:page:None>" else None
                    for f in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"][5:]
    if fields["WARC-Type"] == "response":
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    return {"page_id": page, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": refers,
            "payload_bytes": size, "payload_digest": digest, "payload": payload if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) and return the lazy list
    of archives; reading it writes them, so store it before use.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest id holds the payload and the others are revisits of it.  A null
    ``html`` is an empty payload and a null URL an empty one.  Rows that repeat
    an id are written each; a payload that only they share stays with all.
    """
    body = filled(F.col("html"))
    rows = pages.select(url_key(F.col("url")).alias("key"), "page_id", F.sha1(body).alias("digest"), "url", "html",
                        F.octet_length(body).alias("payload_bytes"), F.lit(None).cast("long").alias("refers_to"))
    light = rows.select("key", "page_id", "digest", "payload_bytes").where(F.col("payload_bytes") >= min_bytes)
    firsts = (light.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first"))
    # A revisit is announced by a row without payload that is sorted in front of
    # its page, so pages need no join and are shuffled only once.
    empty = F.lit(None).cast("string")
    announced = light.join(firsts, "digest").where("first != page_id").select(
        "key", "page_id", "digest", empty.alias("url"), empty.alias("html"), "payload_bytes", F.col("first").alias("refers_to")).distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        out = index = None
        at = index_at = captures = 0
        first = last = None
        block: list[tuple] = []
        directory: list[tuple] = []
        revisits: dict[tuple, int] = {}

        def close_block() -> None:
            nonlocal index_at
            packed = zlib.compress(json.dumps(block).encode())
            index.write(packed)
            directory.append((block[0][0], index_at, len(packed)))
            index_at += len(packed)
            block.clear()

        for batch in batches:
            for row in (r for i in range(0, batch.num_rows, 256) for r in batch.slice(i, 256).to_pylist()):
                page = (row["key"], row["page_id"], row["digest"])
                if row["refers_to"] is not None:
                    revisits = {k: v for k, v in revisits.items() if k[:2] == page[:2]} | {page: row["refers_to"]}
                    continue
                row["refers_to"] = revisits.get(page)
                if out is None:
                    out = store.open_output_stream(f"{base}/{name}.warc.gz", compression=None)
                    index = store.open_output_stream(f"{base}/{name}.idx")
                    first = row["key"]
                member = _record(row, date)
                out.write(member)
                block.append((row["key"], at, len(member)))
                at, last, captures = at + len(member), row["key"], captures + 1
                if len(block) >= BLOCK_CAPTURES:
                    close_block()
        if out is not None:
            if block:
                close_block()
            packed = zlib.compress(json.dumps(directory).encode())
            index.write(packed + struct.pack("<Q", len(packed)))
            index.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"first_key": first, "last_key": last, "archive": f"{folder}/{name}.warc.gz",
                                               "index": f"{folder}/{name}.idx", "captures": captures}])

    ordered = rows.union(announced).repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", F.desc_nulls_last("refers_to"))
    return ordered.mapInArrow(write, _ARCHIVES)


class _Captures:
    """One archive with its index, opened for range reads."""

    def __init__(self, archive: str, index: str):
        store, name = fs.FileSystem.from_uri(index)
        self._index, self._archive = store.open_input_file(name), store.open_input_file(fs.FileSystem.from_uri(archive)[1])
        size = self._index.size()
        (length,) = struct.unpack("<Q", self._index.read_at(8, size - 8))
        self.directory = json.loads(zlib.decompress(self._index.read_at(length, size - 8 - length)))

    def block(self, i: int) -> list:
        _, at, length = self.directory[i]
        return json.loads(zlib.decompress(self._index.read_at(length, at)))

    def record(self, at: int, length: int) -> dict:
        return _parsed(self._archive.read_at(length, at))

    def records(self, i: int) -> Iterator[dict]:
        """All records of a block, which lie side by side, with one read."""
        block = self.block(i)
        start, end = block[0][1], block[-1][1] + block[-1][2]
        data = self._archive.read_at(end - start, start)
        for key, at, length in block:
            yield {"key": key, **_parsed(data[at - start:at - start + length])}

    def find(self, key: str) -> Iterator[dict]:
        first_keys = [entry[0] for entry in self.directory]
        # Equal keys can fill several blocks, and begin in the block before the first that starts with them.
        for i in range(max(0, bisect_left(first_keys, key) - 1), bisect_right(first_keys, key)):
            block = self.block(i)
            keys = [c[0] for c in block]
            for _, at, length in block[bisect_left(keys, key):bisect_right(keys, key)]:
                yield self.record(at, length)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
        ("key", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives, found through their indexes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            captures = _Captures(row["archive"], row["index"])
            for i in range(len(captures.directory)):
                yield _batch(list(captures.records(i)))

    # One task for each archive; the list itself is so small that Spark would read it in one.
    return archives.select("archive", "index").repartition(max(1, archives.count())).mapInArrow(read, _RECORDS)


def find_captures(archives: DataFrame, urls: DataFrame) -> DataFrame:
    """The records of the wanted ``url`` values; unknown ones have none."""
    wanted = urls.select(url_key(F.col("url")).alias("wanted")).distinct()
    # One row per archive; a key lies in the archives whose range holds it.
    places = wanted.join(archives, F.col("wanted").between(F.col("first_key"), F.col("last_key")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, captures = None, None
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["archive"] != name:
                name, captures = row["archive"], _Captures(row["archive"], row["index"])
            found = [{"key": row["wanted"], **record} for record in captures.find(row["wanted"])]
            if found:
                yield _batch(found)

    ordered = places.select("archive", "index", "wanted").repartition("archive").sortWithinPartitions("archive", "wanted")
    return ordered.mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write ``pages`` to archives, read them back, and list their records."""
    scratch = Scratch(spark, "web-archive")
    archives = scratch.save(write_archives(read_table(spark, root, "pages"), scratch.folder("archives")), "list")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
