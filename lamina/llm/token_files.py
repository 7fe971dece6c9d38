"""Token ids in compressed binary files.

Ids get canonical Huffman codes of limited length from their counts in the
whole corpus.  A file holds independent blocks; a block lists its documents,
the bit offset of every 256th id, and the coded ids.  The offsets let a reader
decode all stretches of a block side by side with one table lookup per id.

A file begins with the code lengths of all ids, one byte each, compressed, behind
their compressed size (32 bits), so that it can be read without anything else.
A block is: five little-endian unsigned 32-bit numbers (documents, ids,
offsets, bytes of code, longest code), document ids (64 bits), ids per document
(32 bits), bit offsets (32 bits), and the code, highest bit first.
"""

from __future__ import annotations

import math
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.llm.tokens import id_type, vocabulary_path, word_encoder
from lamina.session import Scratch
from lamina.sources.tables import read_table

STRETCH = 256
_NO_ID = -(1 << 63)


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by package-merge;
    0 for ids that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    levels, merged = [], leaves
    is_leaf = np.ones(len(leaves), dtype=bool)
    for _ in range(longest - 1):
        levels.append(is_leaf)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        merged, is_leaf = both[order], order < len(leaves)
    levels.append(is_leaf)
    take = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        single = int(is_leaf[:take].sum())
        lengths[used[:single]] += 1
        take = 2 * (take - single)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; the lengths alone define them."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    code = last = 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)):
        if lengths[i]:
            code <<= int(lengths[i]) - last
            codes[i], last = code, int(lengths[i])
            code += 1
    return codes


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded ids and the bit offset of every 256th."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    # A code touches two neighbouring 32-bit words at most.
    shifted = codes[ids] << (64 - (starts & 31) - size).astype(np.uint64)
    word = starts >> 5
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros((int(ends[-1]) >> 5) + 2 if len(ids) else 0, dtype=np.uint32)
    if len(ids):
        both = np.bitwise_or.reduceat(shifted, first)
        out[word[first]] = (both >> np.uint64(32)).astype(np.uint32)
        out[word[first] + 1] |= (both & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return out.astype(">u4").tobytes(), starts[::STRETCH].astype("<u4")


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Id and code length for every possible run of the next bits."""
    longest = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = 1 << (longest - lengths[order].astype(np.int64))
    ids = np.zeros(1 << longest, dtype=np.uint32)
    ids[:span.sum()] = np.repeat(order, span)
    return ids, lengths[ids].astype(np.int64), longest


def decode_ids(code: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The inverse of ``encode_ids``; all stretches advance together."""
    symbols, sizes, longest = table
    b = np.concatenate([np.frombuffer(code, dtype=np.uint8), np.zeros(8, dtype=np.uint8)]).astype(np.uint32)
    ahead = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
    out = np.empty((len(offsets), STRETCH), dtype=np.uint32)
    at, last = offsets.astype(np.int64), len(ahead) - 1
    for i in range(STRETCH):
        bits = (ahead[np.minimum(at >> 3, last)] >> (32 - longest - (at & 7)).astype(np.uint32)) & ((1 << longest) - 1)
        out[:, i] = symbols[bits]
        at = at + sizes[bits]
    return out.reshape(-1)[:n]


def tokenized(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
              ids_as: str = "<u4") -> DataFrame:
    """``id`` and ``token_ids`` (integers of type ``ids_as``, closed by ``end_id``) of
    each document; a null text counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(vocabulary), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [np.frombuffer(x + end, dtype="<u4").astype(ids_as).tobytes() for x in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["id", "token_ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "id long, token_ids binary")


def id_counts(tokens: DataFrame, ids_as: str = "<u4") -> np.ndarray:
    """How often each id occurs; one number per entry of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for x in batch.column(0):
                found = np.bincount(np.frombuffer(x.as_buffer(), dtype=ids_as), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    found = tokens.select("token_ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["token"]] = found["n"]
    return counts


def write_token_files(tokens: DataFrame, folder: str, counts: np.ndarray, block_ids: int = 1 << 20,
                      ids_as: str = "<u4") -> DataFrame:
    """Write one file per range of document ids, in ascending order of id.

    Returns the lazy list of files: ``part`` (in order), ``path`` and ``n_ids``.
    Reading the list writes the files, so store it before use.  A null id comes first.  A retried task
    writes a file of its own; only the listed one counts.
    """
    lengths = code_lengths(counts, max(16, math.ceil(math.log2(max(2, np.count_nonzero(counts)))) + 2))
    codes = canonical_codes(lengths)
    packed = zlib.compress(lengths.tobytes())
    width = np.dtype(ids_as).itemsize
    opening = struct.pack("<I", len(packed)) + packed

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tok"
        keys: list[int] = []
        texts: list[bytes] = []
        total = waiting = 0

        def block() -> bytes:
            code, offsets = encode_ids(np.frombuffer(b"".join(texts), dtype=ids_as), codes, lengths)
            sizes = np.array([len(x) // width for x in texts], dtype="<u4")
            head = np.array([len(keys), sizes.sum(), len(offsets), len(code), lengths.max()], dtype="<u4")
            return b"".join([head.tobytes(), np.array(keys, dtype="<i8").tobytes(), sizes.tobytes(), offsets.tobytes(), code])

        out = None
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if out is None:
                    out = store.open_output_stream(f"{base}/{name}")
                    out.write(opening)
                keys.append(_NO_ID if key is None else key)
                texts.append(ids.as_py())
                waiting += len(texts[-1]) // width
                if waiting >= block_ids:
                    out.write(block())
                    total, waiting = total + waiting, 0
                    keys.clear()
                    texts.clear()
        if out is not None:
            if keys:
                out.write(block())
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name}", "n_ids": total + waiting}])

    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id")
    return ordered.mapInArrow(write, "part long, path string, n_ids long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the files: ``id``, ``start`` (ids before it in all files)
    and ``token_ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, before in ((r["path"], r["before"]) for batch in batches for r in batch.to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name) as f:
                (size,) = struct.unpack("<I", f.read(4))
                table = decoding_table(np.frombuffer(zlib.decompress(f.read(size)), dtype=np.uint8))
                while head := f.read(20):
                    n_docs, n_ids, n_offsets, n_code, _ = np.frombuffer(head, dtype="<u4").tolist()
                    keys = np.frombuffer(f.read(8 * n_docs), dtype="<i8")
                    sizes = np.frombuffer(f.read(4 * n_docs), dtype="<u4").astype(np.int64)
                    offsets = np.frombuffer(f.read(4 * n_offsets), dtype="<u4")
                    ids = decode_ids(f.read(n_code), offsets, n_ids, table).astype("<u4").tobytes()
                    ends = np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys, mask=keys == _NO_ID), pa.array(before + ends - sizes),
                        pa.array([ids[4 * (e - s):4 * e] for e, s in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary()),
                    ], ["id", "start", "token_ids"])
                    before += n_ids

    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")  # one row per file
    # One task for each file; the list itself is so small that Spark would read it in one.
    spread = files.select("path", before.alias("before")).repartition(max(1, files.count()))
    return spread.mapInArrow(read, "id long, start long, token_ids binary")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of ``documents`` to token files, read them back, and say
    where each document lies."""
    scratch, vocabulary = Scratch(spark, "token-files"), vocabulary_path()
    ids_as = id_type(vocabulary)
    tokens = scratch.save(tokenized(read_table(spark, root, "documents"), vocabulary, end_id=2, ids_as=ids_as), "tokens")
    files = scratch.save(write_token_files(tokens, scratch.folder("files"), id_counts(tokens, ids_as), ids_as=ids_as), "list")
    scratch.drop("tokens")
    return read_token_files(files).select(F.col("id").alias("doc_id"), "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("token_ids").alias("ids_crc32"))
