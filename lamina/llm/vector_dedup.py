"""Near duplicates among vectors: pairs with a high cosine, and their groups.

Each vector is projected on many random directions and enters the sorted lists of
those it points along most.  Similar vectors meet in several lists, others hardly
ever.  In a list, a vector looks at the window of projections around its own; how
many windows two vectors share is counted, and only pairs with enough of them are
compared exactly.  The needed count, and the number of directions, come from
simulated pairs that are just similar enough, so that few of them are missed.

A vector carries the names of all its lists, so a pair is counted where it meets:
no row is written for a pair.  A list with many vectors is cut into blocks that meet
in separate tasks.  Tasks hand on only how many links each vector has and which
group it fell into.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.components import connected
from lamina.session import Scratch
from lamina.sources.tables import read_table

#: Lists that a vector enters, and vectors of a list that meet in one task at most from each block.
LISTS, BLOCK = 10, 2048
#: Directions: more make lists shorter; their number only saves time and grows no further than this.
MOST_DIRECTIONS = 1 << 16
_PAIRS_AT_ONCE = 1 << 15


@lru_cache(maxsize=4)
def directions(dims: int, count: int) -> np.ndarray:
    """Random unit vectors, the same on every machine."""
    x = np.random.default_rng(dims).standard_normal((count, dims)).astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def strongest(unit: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the directions it points along most, ascending, and its projections on them."""
    lists = np.empty((len(unit), min(LISTS, count)), dtype=np.int32)
    values = np.empty(lists.shape, dtype=np.float32)
    step = max(1, (1 << 22) // count)
    for at in range(0, len(unit), step):
        projected = unit[at:at + step].astype(np.float32) @ directions(unit.shape[1], count).T
        best = np.sort(np.argpartition(projected, -lists.shape[1], axis=1)[:, -lists.shape[1]:], axis=1)
        lists[at:at + step], values[at:at + step] = best, np.take_along_axis(projected, best, axis=1)
    return lists, values


def shared_windows(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], width: float) -> tuple[np.ndarray, np.ndarray]:
    """How many windows the vectors of each pair share, and the first list in which they do (-1: none)."""
    pair, i, j = np.nonzero(a[0][:, :, None] == b[0][:, None, :])
    near = np.abs(a[1][pair, i] - b[1][pair, j]) <= width
    pair, i = pair[near], i[near]
    first = np.full(len(a[0]), -1, dtype=np.int32)
    first[pair[::-1]] = a[0][pair, i][::-1]
    return np.bincount(pair, minlength=len(a[0])), first


def calibrated(dims: int, vectors: int, cosine: float, recall: float = 0.99) -> tuple[int, int, float]:
    """Number of directions, needed count and half width of a window.

    Takes the strictest setting that still finds the share ``recall`` of simulated
    pairs whose cosine is exactly ``cosine``; more similar pairs are found more often.
    """
    draw = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a = unit(draw.standard_normal((2000, dims)))
    aside = draw.standard_normal(a.shape)
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine ** 2) * (unit(aside) if dims > 1 else 0)
    width = float(np.sqrt(2 - 2 * cosine) * min(1, 4 / np.sqrt(dims)))
    count = min(MOST_DIRECTIONS, max(1024, 1 << (vectors // 8).bit_length()))
    while count > LISTS:
        shared, _ = shared_windows(strongest(a, count), strongest(b, count), width)
        enough = [n for n in range(1, LISTS + 1) if (shared >= n).mean() >= recall]
        if enough:
            return count, enough[-1], width
        count //= 2
    return 1, 1, 2.0


def distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``label``, ``vector``, ``id`` (the smallest that has them) and ``n`` (ids that have them).

    Leaves out rows without id or label and vectors that are null, zero or hold a
    null or a value that is not finite.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = finite & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
    rows = vectors.where(usable).select(F.col(label_col).alias("label"), vector.alias("vector"), F.col(id_col).cast("long").alias("id"))
    return rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count_distinct("id").alias("n"))


def _array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _listed(distinct: DataFrame, settings: dict[int, tuple[int, int, float]]) -> DataFrame:
    """The distinct vectors with the names of their lists and their projections."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in set(batch.column("dims").to_pylist()):
                part = batch.filter(pa.compute.equal(batch.column("dims"), dims))
                x = _array(part.column("vector")).astype(np.float64)
                lists, values = strongest(x / np.linalg.norm(x, axis=1, keepdims=True), settings[dims][0])
                made = [pa.array(list(c), pa.list_(t)) for c, t in ((lists, pa.int32()), (values, pa.float32()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, "lists", "projections"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(add, f"{schema}, lists array<int>, projections array<float>")


def _groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first row that links connect it with."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _links_in_list(rows: pa.Table, this: int, crossing: bool, setting: tuple[int, int, float], cosine: float) -> pa.RecordBatch | None:
    """Links between the vectors of one list, or of two of its blocks, that no earlier list has."""
    _, needed, width = setting
    value = rows.column("value").to_numpy()
    block, ids, weight = (rows.column(c).to_numpy() for c in ("block", "id", "n"))
    lists, values, x = (_array(rows.column(c).combine_chunks()) for c in ("lists", "projections", "vector"))
    x = x.astype(np.float64)
    length = np.linalg.norm(x, axis=1)
    # Rows are sorted by projection: the window of a row ends where the distance exceeds its width.
    partners = np.searchsorted(value, value + np.float32(width), side="right") - np.arange(len(value)) - 1
    ends = np.cumsum(partners)
    found = []
    for start in range(0, int(ends[-1]), _PAIRS_AT_ONCE):
        pair = np.arange(start, min(start + _PAIRS_AT_ONCE, int(ends[-1])))
        a = np.searchsorted(ends, pair, side="right")
        b = a + 1 + pair - (ends[a] - partners[a])
        if crossing:
            a, b = a[block[a] != block[b]], b[block[a] != block[b]]
        shared, first = shared_windows((lists[a], values[a]), (lists[b], values[b]), width)
        take = (shared >= needed) & (first == this)
        a, b = a[take], b[take]
        similar = np.einsum("ij,ij->i", x[a], x[b]) / (length[a] * length[b]) >= cosine
        found.append((a[similar], b[similar]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, dtype=int),) * 2
    if not len(a):
        return None
    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    root, linked = _groups(a, b, len(ids)), np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked].astype(np.int64))],
                                      ["id", "other", "links"])


def similar_vectors(distinct: DataFrame, cosine: float, scratch: Scratch) -> DataFrame:
    """``id``, ``other`` (a vector of the same group) and ``links``, for vectors of
    equal label and length with at least this cosine; links have to be added up by id."""
    distinct = scratch.save(distinct.withColumn("dims", F.size("vector")), "distinct")
    sizes = distinct.groupBy("dims").count().collect()  # one row per vector length
    settings = {r["dims"]: calibrated(r["dims"], r["count"], cosine) for r in sizes}
    listed = scratch.save(_listed(distinct, settings), "listed")
    scratch.drop("distinct")
    key = ["label", "dims", "list"]
    crowded = (listed.select("label", "dims", F.explode("lists").alias("list")).groupBy(*key).count()
               .where(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    crowded = scratch.save(crowded, "crowded")  # its size decides how it is joined
    rows = listed.select("*", F.posexplode("lists").alias("at", "list")).withColumn("value", F.col("projections")[F.col("at")])
    rows = rows.join(crowded, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = [*key, "low", "high"]
    rows = rows.select(*key, F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "value", "block", "id", "n",
                       "lists", "projections", "vector")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ready(table: pa.Table) -> pa.RecordBatch | None:
            this, dims, low, high = (table.column(c)[0].as_py() for c in ("list", "dims", "low", "high"))
            return _links_in_list(table, this, low != high, settings[dims], cosine) if len(table) > 1 else None

        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in tile), strict=True))
            starts = [i for i in range(len(keys)) if keys[i] != (keys[i - 1] if i else last)]
            for start, end in zip([0, *starts], [*starts, len(keys)], strict=True):
                if start in starts and waiting:
                    if (found := ready(pa.Table.from_batches(waiting))) is not None:
                        yield found
                    waiting = []
                if end > start:
                    waiting.append(batch.slice(start, end - start))
            last = keys[-1] if keys else last
        if waiting and (found := ready(pa.Table.from_batches(waiting))) is not None:
            yield found

    return rows.repartition(*tile).sortWithinPartitions(*tile, "value").mapInArrow(links, "id long, other long, links long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """One row per vector: ``id``, ``n_links`` (other vectors of its label with at
    least this cosine), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (it is that id).

    Vectors are compared when labels and lengths are equal.  Vectors that are null,
    zero or not finite, and rows without label or id, link with nothing.  An id
    counts once however often its row is repeated; rows that share an id share
    their links.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    distinct = scratch.save(distinct_vectors(vectors, id_col, vector_col, label_col), "copies")
    found = scratch.save(similar_vectors(distinct, cosine, scratch), "links")
    scratch.drop("listed")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("other").alias("b")), scratch, "groups")
    copies = distinct.where("n > 1").select("label", "vector", F.col("id").alias("first"), "n")
    rows = vectors.select(F.col(id_col).cast("long").alias("own"), F.col(label_col).alias("label"),
                          F.when(F.col(id_col).isNotNull(), F.col(vector_col)).alias("vector"))
    rows = rows.join(copies, ["label", "vector"], "left").select("own", F.coalesce("first", "own").alias("id"), F.coalesce("n", F.lit(1)).alias("n"))
    component = F.coalesce("root", "id")
    return rows.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("own").alias("id"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("own") == component, F.lit(False)).alias("kept"))


def grouped_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
