"""Compressed codes for vectors (product quantisation).

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  The codebooks are trained on all
vectors in whole numbers, so the result is the same on every cluster.

Most parts keep their entry from one round to the next, and bounds prove it
without looking at all entries again.  A bound is the distance that held in some
earlier round, stored with the number of that round.  The history of the codebooks
tells how far each entry has really moved since then.  This net move is never more
than the sum of its steps, so bounds stay useful for longer than bounds that are
worn down by every step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.session import Scratch
from lamina.sources.tables import read_table

#: Components are kept as whole numbers below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Relative room for rounding errors when bounds are compared.
_SLACK = 1e-9
_STATE = "vec_id long, label int, whole array<int>, codes binary, near binary, near_round binary, far binary, far_round binary"


def whole_vectors(vectors: DataFrame, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and the components as whole numbers, floor(scale * x).

    Vectors that are null, empty, or hold a null, a value that is not finite or
    one too large for exact distances (32,768 at this scale), are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False))) & (F.size(vector) > 0)
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("int"))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("int").alias("label"), whole.alias("whole"))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (row, part, position in the part)."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), parts, -1)


def _matrix(column: pa.Array, kind: str, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), parts)


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _squared(x: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Exact squared distances over the last axis."""
    gap = x - entry
    return (gap * gap).sum(axis=-1)


def nearest_entries(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry (the lower number on a tie), its distance, and that of the next nearest."""
    squared = _squared(x[:, None, :], book)
    code = squared.argmin(axis=1)
    near = np.sqrt(np.take_along_axis(squared, code[:, None], axis=1)[:, 0].astype(np.float64))
    if len(book) < 2:
        return code, near, np.full(len(x), np.inf)
    return code, near, np.sqrt(np.partition(squared, 1, axis=1)[:, 1].astype(np.float64))


def reassign(x: np.ndarray, history: list[np.ndarray], code: np.ndarray, near: np.ndarray, near_round: np.ndarray,
             far: np.ndarray, far_round: np.ndarray) -> int:
    """Bring the codes of one part position up to the newest codebook, in place.

    ``near`` is the distance to a part's own entry in round ``near_round``,
    ``far`` the least distance to any other entry in round ``far_round``.
    Returns how many parts were compared with all entries again.
    """
    now, book = len(history) - 1, history[-1]
    moved = np.sqrt(_squared(np.stack(history), book).astype(np.float64))
    # The largest move among all entries but one: the second largest counts for the entry that moved most.
    most = moved.argmax(axis=1)
    others = moved.copy()
    others[np.arange(len(history)), most] = 0
    second = others.max(axis=1)
    lower = far - np.where(most[far_round] == code, second[far_round], moved.max(axis=1)[far_round])
    proven = (near + moved[near_round, code]) * (1 + _SLACK) < lower * (1 - _SLACK)
    open_ = np.flatnonzero(~proven)
    near[open_] = np.sqrt(_squared(x[open_], book[code[open_]]).astype(np.float64))
    near_round[open_] = now
    open_ = open_[near[open_] * (1 + _SLACK) >= lower[open_] * (1 - _SLACK)]
    code[open_], near[open_], far[open_] = nearest_entries(x[open_], book)
    near_round[open_] = far_round[open_] = now
    return len(open_)


def first_codes(whole: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Every part with its nearest entry in the first codebooks, and its bounds."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _parts(batch.column("whole"), parts)
            found = [nearest_entries(x[:, p], books[p]) for p in range(parts)]
            code, near, far = (np.stack(column, axis=1) if len(x) else np.zeros((0, parts)) for column in zip(*found, strict=True))
            rounds = _binary(np.zeros((len(x), parts), dtype=np.uint8))
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(code.astype(np.uint8)), _binary(near), rounds, _binary(far), rounds],
                                             names=[c.split()[0] for c in _STATE.split(", ")])

    return whole.mapInArrow(assign, _STATE)


def next_codes(state: DataFrame, history: list[list[np.ndarray]]) -> DataFrame:
    """The state after the newest of the codebooks in ``history`` (round, part)."""
    parts = len(history[0])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _parts(batch.column("whole"), parts)
            code, near_round, far_round = (_matrix(batch.column(c), "u1", parts).copy() for c in ("codes", "near_round", "far_round"))
            near, far = (_matrix(batch.column(c), "f8", parts).copy() for c in ("near", "far"))
            for p in range(parts):
                reassign(x[:, p], [books[p] for books in history], code[:, p], near[:, p], near_round[:, p], far[:, p], far_round[:, p])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(_binary, (code, near, near_round, far, far_round))],
                                             names=batch.schema.names)

    return state.mapInArrow(assign, _STATE)


def moved_entries(state: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = len(books), len(books[0]), books[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            x, code = _parts(batch.column(0), parts), _matrix(batch.column(1), "u1", parts)
            for p in range(parts):
                np.add.at(total[p], code[:, p], np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(total[..., -1])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "total"])

    sums = state.select("whole", "codes").mapInArrow(add, "part long, entry long, total array<long>")
    summed = sums.groupBy("part", "entry").agg(F.array(*(F.sum(F.col("total")[i]) for i in range(width + 1))).alias("total"))
    new = [book.copy() for book in books]
    for part, entry, total in summed.collect():  # one row per entry of a codebook
        new[part][entry] = np.array(total[:-1]) // total[-1]
    return new


def trained_codes(whole: DataFrame, scratch: Scratch, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all ``whole_vectors`` and the final codebooks, one per part.

    A codebook starts as the parts of the vectors with the smallest ids (the
    smaller vector first where ids repeat, null ids last).  Vectors of another
    length than most have no code; neither have those that ``parts`` does not
    divide.  Without vectors the codebooks are empty.
    """
    size = F.size("whole")
    usual = whole.where(size % parts == 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = whole.where(size == (usual["size"] if usual else 0))
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "whole").select("whole").limit(entries).collect()
    if not first:
        return whole.sparkSession.createDataFrame([], _STATE), [np.zeros((0, 0), dtype=np.int64)] * parts
    start = np.array([r[0] for r in first], dtype=np.int64).reshape(len(first), parts, -1)
    history = [[start[:, p] for p in range(parts)]]
    state = scratch.save(first_codes(whole, history[0]), "codes-0")
    for i in range(1, rounds + 1):
        history.append(moved_entries(state, history[-1]))
        state = scratch.save(next_codes(state, history), f"codes-{i}")
        scratch.drop(f"codes-{i - 1}")
    return state, history[-1]


def coded_vectors(state: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``,
    the squared distance between the vector and what its code stands for."""
    parts = len(books)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, code = _parts(batch.column(2), parts), _matrix(batch.column(3), "u1", parts)
            error = sum(_squared(x[:, p], books[p][code[:, p]]) for p in range(parts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([row.tobytes().hex() for row in code], pa.string()),
                                              pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])

    return state.select("vec_id", "label", "whole", "codes").mapInArrow(measure, "vec_id long, label int, code string, error long")


def decoded(code: str, books: list[np.ndarray]) -> np.ndarray:
    """The whole-number vector that a code stands for."""
    return np.concatenate([book[i] for book, i in zip(books, bytes.fromhex(code), strict=True)])


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all ``embeddings``, with the errors summed over equal labels."""
    state, books = trained_codes(whole_vectors(read_table(spark, root, "embeddings")), Scratch(spark, "vector-codes"))
    coded = coded_vectors(state, books)
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
