"""Near duplicates: an exact Jaccard join of word shingles.

Texts with equal shingle sets are one node.  Each node indexes its rarest
shingles only: two sets that are similar enough must share some of them.  A
node whose rare shingles are still frequent takes a longer prefix and then asks
for as many more shared shingles before a pair is compared (adaptive
multi-match prefixes).

Groups of near copies would still give a pair for any two members.  So each node
is first compared with one likely partner; afterwards only pairs between
different groups are generated, which is all that components need.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.components import connected
from lamina.llm.shingles import mixed, shingle_set
from lamina.llm.text import filled
from lamina.session import Scratch
from lamina.sources.tables import read_table

#: Counters for shingle frequencies; their number and so their size is fixed (4 MB).
COUNTERS, CHUNKS = 1 << 20, 64
#: Bits that mark the nodes whose sets are compared (1 MB).
MARKS = 1 << 23
#: Longest prefix extension, and what comparing a pair costs relative to one index entry.
LEVELS, COMPARE_COST = 4, 20


def _sets(batch: pa.RecordBatch, width: int, column: int = 0) -> Iterator[tuple[int, np.ndarray, int]]:
    """Row number, shingle set and node (a hash of the set) of each text with words."""
    for i, text in enumerate(batch.column(column)):
        found = shingle_set(text.as_buffer(), width) if text.is_valid else ()
        if len(found):
            node = mixed(np.array([mixed(found).sum() ^ np.uint64(len(found))], dtype=np.uint64))
            yield i, found, int(node.view(np.int64)[0])


def _required(n: int, similarity: Fraction) -> int:
    """Fewest shingles that a set of ``n`` shares with any similar set."""
    return -(-n * similarity.numerator // similarity.denominator)


def _nodes(docs: DataFrame, width: int, scratch: Scratch) -> tuple[DataFrame, np.ndarray]:
    """Node of each document, and how often shingles fall on each counter."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            size, node = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64)
            for i, found, key in _sets(batch, width, 1):
                size[i], node[i] = len(found), key
                np.add.at(seen, (found & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(node), none, pa.nulls(batch.num_rows, pa.binary())],
                                             ["id", "n", "node", "chunk", "counts"])
        if seen.any():
            parts = [x.astype("<i8").tobytes() for x in np.split(seen, CHUNKS)]
            none = pa.nulls(CHUNKS, pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(CHUNKS), pa.int64()), pa.array(parts, pa.binary())],
                                             ["id", "n", "node", "chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), dtype="<i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                         ["chunk", "counts"])

    both = scratch.save(docs.mapInArrow(read, "id long, n long, node long, chunk long, counts binary"), "nodes")
    total = np.zeros((CHUNKS, COUNTERS // CHUNKS), dtype=np.int64)
    counted = both.where("chunk is not null").select("chunk", "counts").repartition("chunk")
    for row in counted.mapInArrow(add, "chunk long, counts binary").collect():
        total[row["chunk"]] += np.frombuffer(row["counts"], dtype="<i8")
    return both.where("chunk is null").select("id", "n", "node"), total.reshape(-1)


def _prefixes(docs: DataFrame, width: int, similarity: Fraction, counts: np.ndarray) -> DataFrame:
    """``node``, ``n``, ``level`` (shared shingles the node asks for), ``common``
    (how frequent its rarest shingles are) and ``tokens`` (these shingles, as many
    as the longest prefix has)."""
    even = counts.sum() / COUNTERS  # what chance alone puts on a counter
    small = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, found, node in _sets(batch, width):
                frequency = small[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
                order = np.lexsort((found, frequency))
                need = _required(len(found), similarity)
                levels = min(LEVELS, need)
                base = len(found) - need
                partners = np.cumsum(np.maximum(frequency[order[:base + levels]] - even, 1))[base:]
                steps = np.arange(1, levels + 1)
                level = int(np.argmin(partners * (1 + COMPARE_COST / steps))) + 1
                common = float(frequency[order[:base + 1]].mean())
                rows.append((node, len(found), level, common, found[order[:base + levels]].view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "n", "level", "common", "tokens"])

    return docs.select("text").mapInArrow(read, "node long, n long, level long, common double, tokens array<long>").dropDuplicates(["node"])


def _similar(docs: DataFrame, pairs: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets are similar enough."""
    spot = F.pmod("node", F.lit(MARKS))
    marks = (pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
             .groupBy(F.floor(spot / 32768).alias("part")).agg(F.bitmap_construct_agg((spot % 32768)).alias("bits")).collect())
    bits = np.zeros((MARKS // 32768, 4096), dtype=np.uint8)
    for row in marks:
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    packed = bits.reshape(-1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(node, found.tobytes()) for _, found, node in _sets(batch, width)
                    if packed[node % MARKS >> 3] >> (node % MARKS & 7) & 1]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(shared * similarity.denominator >= similarity.numerator * (len(one) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sets = docs.select("text").mapInArrow(read, "node long, items binary").dropDuplicates(["node"])
    sets = Scratch(docs.sparkSession, "compared-sets").save(sets, "sets")
    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float | str = "0.8", id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``root`` of every document.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``similarity``; the component is named by its smallest
    id.  A text with fewer words is one shingle; a null text or one without
    words links with nothing.  Rows that repeat an id are compared each by
    their own text.  ``root`` names the component by its content, so it also
    holds where ids are null; it is null for texts without words.
    """
    least = Fraction(str(similarity))
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    nodes, counts = _nodes(texts, width, scratch)
    prefixes = scratch.save(_prefixes(texts, width, least, counts), "prefixes")
    base = F.col("n") - F.ceil(F.col("n") * F.lit(least.numerator) / F.lit(least.denominator)).cast("long")
    postings = prefixes.select("node", "n", "level", "common", base.alias("base"), F.posexplode("tokens").alias("at", "token")).select(
        "node", "n", "level", "common", "token", F.greatest(F.col("at") - F.col("base") + 1, F.lit(1)).alias("depth"))

    # First one likely partner for each node: the text that its copies were made
    # from.  An edited copy has rare shingles of its own, while those of the
    # original are shared by the whole group, so of the nodes of like size that
    # share a shingle it is the one with the most common prefix.
    band = F.floor(F.log("n") / F.lit(float(-np.log(float(least)))))
    first = postings.where("depth = 1").select("node", "common", "token", band.alias("band"))
    centres = first.groupBy("token", "band").agg(F.max_by("node", F.struct("common", "node")).alias("centre"), F.count("*").alias("k")).where("k > 1")
    likely = (first.join(centres, ["token", "band"]).where("node != centre").groupBy("node", "centre").agg(F.count("*").alias("k"))
              .groupBy("node").agg(F.max_by("centre", F.struct("k", "centre")).alias("centre"))
              .select(F.col("node").alias("a"), F.col("centre").alias("b")))
    likely = scratch.save(likely, "likely")
    groups = scratch.save(connected(_similar(texts, likely, width, least), scratch, "first"), "groups")
    scratch.drop("likely")

    # Then all pairs between groups that share enough of their prefixes.
    entries = postings.drop("common").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed_tokens = entries.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("token")
    entries = scratch.save(entries.join(mixed_tokens, "token", "left_semi"), "entries")
    probe = entries.where("depth <= level").select("token", F.col("node").alias("a"), F.col("n").alias("a_n"), "level", F.col("root").alias("a_root"))
    other = entries.select("token", F.col("node").alias("b"), F.col("n").alias("b_n"), "depth", F.col("root").alias("b_root"))
    rest = (probe.join(other, "token")
            .where((F.col("a_root") != F.col("b_root")) & (F.col("depth") <= F.col("level"))
                   & (F.struct("a_n", "a") > F.struct("b_n", "b"))
                   & (F.col("b_n") * least.denominator >= F.col("a_n") * least.numerator))
            .groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("level").alias("level")).where("shared >= level").select("a", "b"))
    rest = scratch.save(rest, "rest")
    scratch.drop("prefixes", "entries")
    more = _similar(texts, rest, width, least)
    links = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)
    final = scratch.save(connected(links, scratch, "final"), "components")

    # A group of equal or near texts may hold a third of all rows, so its
    # smallest id comes from a grouped minimum.
    smallest = nodes.where("n > 0").groupBy("node").agg(F.min("id").alias("low")).join(final, "node", "left")
    smallest = smallest.withColumn("root", F.coalesce("root", "node"))
    named = smallest.select("node", "root").join(smallest.groupBy("root").agg(F.min("low").alias("component_id")), "root")
    rows = nodes.join(named.select("node", "root", "component_id"), (nodes["node"] == named["node"]) & (nodes["n"] > 0), "left")
    return rows.select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), "root")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one row of each group of near duplicates, all columns
    as they were.

    The row with the smallest id stays, null ids last.  Rows are told apart by
    id and text, since an id may be null or repeated; of rows that share both,
    any one stays.  Texts without words all stay.
    """
    scratch = Scratch(docs.sparkSession, "near-kept")
    keyed = docs.select(F.col(id_col).cast("long").alias("__id"), F.sha2(filled(F.col(text_col)), 256).alias("__digest"), F.col(text_col).alias("text"))
    # A row's own key stands in for its id, so that its group leads back to it.
    keyed = keyed.select(F.xxhash64("__id", F.col("__id").isNull(), "__digest").alias("key"), "__id", "text")
    found = scratch.save(near_duplicates(keyed, id_col="key", text_col="text", **options).select("id", "root").where("root is not null"), "groups")
    several = found.groupBy("root").agg(F.count("*").alias("rows")).where("rows > 1").select("root")
    members = found.join(several, "root").distinct().join(keyed.select(F.col("key").alias("id"), "__id").distinct(), "id")
    kept = members.groupBy("root").agg(F.min(F.struct(F.col("__id").isNull(), "__id", "id")).alias("first"))
    marks = scratch.save(members.join(kept, "root").select(F.col("id").alias("__key"), (F.col("id") == F.col("first.id")).alias("__first")), "marks")
    own = F.col(id_col).cast("long")
    marked = docs.withColumn("__key_of_row", F.xxhash64(own, own.isNull(), F.sha2(filled(F.col(text_col)), 256)))
    rest = marked.join(marks, F.col("__key_of_row") == F.col("__key"), "left_anti")
    firsts = marked.join(marks.where("__first"), F.col("__key_of_row") == F.col("__key"), "left_semi").dropDuplicates(["__key_of_row"])
    return rest.unionByName(firsts).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every row of ``documents``: sets of
    three-word shingles that agree to 90 %."""
    found = near_duplicates(read_table(spark, root, "documents"), width=3, similarity="0.9")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
