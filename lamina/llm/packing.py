"""Packing documents into training sequences by multiway differencing.

A document first fills whole windows.  The rests of some thousand documents are
then spread over windows by the Karmarkar-Karp method: partial partitions with
opposing imbalances are merged until one near-equal partition is left.  If a
window exceeds its capacity, the rests are spread over more windows.

Each task packs the documents it reads, so nothing is shuffled and memory is
bounded by one group of rests.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.tokens import vocabulary_path, word_encoder
from lamina.sources.tables import read_table


def spread(sizes: list[int], bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Near-equal partition of ``sizes`` into ``bins``: the bin of each item and
    the load of each bin, by multiway differencing."""
    heap = []
    for i, size in enumerate(sizes):
        loads = np.zeros(bins, dtype=np.int64)
        loads[0] = size
        heap.append((-size, i, loads, i))
    heapq.heapify(heap)
    at = len(heap)
    while len(heap) > 1:
        _, _, a, a_node = heapq.heappop(heap)
        _, _, b, b_node = heapq.heappop(heap)
        merged = a + b[::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        heapq.heappush(heap, (int(merged[-1] - merged[0]), at, merged, (a_node, b_node, order)))
        at += 1
    _, _, loads, root = heap[0]
    where = np.empty(len(sizes), dtype=np.int64)
    stack = [(root, np.arange(bins))]
    while stack:
        node, labels = stack.pop()
        if isinstance(node, tuple):
            a_node, b_node, order = node
            a_labels = np.empty(bins, dtype=np.int64)
            a_labels[order] = labels
            stack += [(a_node, a_labels), (b_node, a_labels[::-1])]
        else:
            where[node] = labels[0]
    return where, loads


def fill_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each item so that no window exceeds ``capacity``."""
    bins = max(1, -(-sum(sizes) // capacity))
    while True:
        where, loads = spread(sizes, bins)
        over = int(np.maximum(loads - capacity, 0).sum())
        if not over:
            return where
        bins += max(1, over // capacity)


PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 2048, longest_rest: int = 512,
                   group: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id``, ``start`` (ids of the document before it),
    ``token_ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.

    Every document is followed by ``end_id``; a null or empty text consists of
    that id alone.  Rests longer than ``longest_rest`` are cut in equal parts,
    and ``group`` parts are spread at a time.  Rows that repeat an id are
    packed once each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        full: list[tuple] = []
        rests: list[tuple] = []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), PIECES, strict=True)], schema=PIECES)

        def spread_rests() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            where = fill_windows([len(r[2]) // 4 for r in rests], capacity)
            used, placed = {}, []
            for k in np.argsort(where, kind="stable"):
                offset = used.get(where[k], 0)
                placed.append((*rests[k], sequence + int(where[k]), offset))
                used[where[k]] = offset + len(rests[k][2]) // 4
            sequence += int(where.max()) + 1
            rests.clear()
            yield rows(placed)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    ids += end
                    n = len(ids) // 4
                    whole = n - n % capacity
                    for start in range(0, whole, capacity):
                        full.append((key, start, ids[4 * start:4 * (start + capacity)], n, sequence, 0))
                        sequence += 1
                    cuts = -(-(n - whole) // longest_rest)
                    for c in range(cuts):
                        start, stop = (whole + (n - whole) * j // cuts for j in (c, c + 1))
                        rests.append((key, start, ids[4 * start:4 * stop], n))
                    if len(full) >= 1024:
                        yield rows(full)
                        full.clear()
                    if len(rests) >= group:
                        yield from spread_rests()
        if full:
            yield rows(full)
        if rests:
            yield from spread_rests()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, "id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 2,048 tokens."""
    pieces = pack_documents(read_table(spark, root, "documents"), vocabulary_path())
    return pieces.select(F.col("id").alias("doc_id"), "start", (F.length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
