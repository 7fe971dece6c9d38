"""Exact duplicates by progressive refinement.

Texts are compared after replacing each run of white space by one blank.
Candidates are narrowed by length, then by a hash of their first characters;
only texts that still share both with another one are hashed in full.  The
first two steps work on a table of a few bytes per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.text import one_blank
from lamina.session import Scratch
from lamina.sources.tables import read_table

HEAD_CHARS = 128
#: Bitmaps of contested heads; Spark's bitmaps hold 32,768 bits (4 KB) each.
BITMAPS = 32


def _bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """One row per document: ``id``, ``keep_id`` (smallest id among equal texts),
    ``group_size``, ``kept`` and ``digest`` (SHA-256 of the normalised text).

    A null text counts as empty.  The digest is null for texts that an earlier
    step already found to be unique, unless ``digest_all`` asks for every one.
    A null id never wins over another id.  Rows that repeat an id and its text
    count in the group and share its verdict.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), one_blank(F.col(text_col)).alias("body"))
    texts = texts.select("id", F.length("body").alias("size"),
                         F.xxhash64(F.length("body"), F.substring("body", 1, HEAD_CHARS)).alias("head"),
                         (F.sha2("body", 256) if digest_all else F.col("body")).alias("content"))

    # 1. length, 2. length and first characters; digests that are wanted anyway come with the first reading
    first = scratch.save(texts, "digests") if digest_all else texts
    heads = scratch.save(first.groupBy("size", "head").agg(F.count("*").alias("n")), "heads")
    lengths = heads.groupBy("size").agg(F.sum("n").alias("n")).where("n > 1").select("size")
    contested = heads.where("n > 1").join(lengths, "size", "left_semi")

    # A bitmap of the contested heads has a fixed size, so the texts need no
    # shuffle to find out whether to read them in full; a false hit only costs a hash.
    spot = F.pmod(F.col("head"), F.lit(BITMAPS * 32768))
    marks = (contested.select(F.floor(spot / 32768).alias("part"), (spot % 32768).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    marked = (first.withColumn("part", F.floor(spot / 32768))
              .join(F.broadcast(marks), "part", "left")
              .withColumn("open", F.coalesce(_bit_set(F.col("bitmap"), spot % 32768), F.lit(False))))

    # 3. the whole text
    digest = F.col("content") if digest_all else F.when(F.col("open"), F.sha2("content", 256))
    hashed = marked.select("id", "open", digest.alias("digest"))
    if not digest_all:
        hashed = scratch.save(hashed, "digests")
    groups = (hashed.where("open").groupBy("digest")
              .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    grouped = hashed.join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return grouped.select("id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                          F.col("id").eqNullSafe(keep).alias("kept"), "digest")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row kept for each text, all columns as they were.

    Rows are told apart by id and text, since an id may be null or repeated; of
    rows that share both, any one stays.
    """
    found = exact_duplicates(docs, id_col, text_col).where("group_size > 1")
    copies = found.groupBy(F.col("id").alias("__id"), F.col("digest").alias("__copied")).agg(
        F.first("kept").alias("__kept"), F.count("*").alias("__rows"))
    copies = Scratch(docs.sparkSession, "exact-copies").save(copies.where("not __kept or __rows > 1"), "copies")
    marked = docs.withColumn("__digest", F.sha2(one_blank(F.col(text_col)), 256))
    same = lambda other: marked[id_col].eqNullSafe(other["__id"]) & (marked["__digest"] == other["__copied"])
    rest = marked.join(copies, same(copies), "left_anti").select(*docs.columns)
    repeated = copies.where("__kept")
    if repeated.isEmpty():
        return rest
    one_each = marked.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, "__digest"])
    return rest.unionByName(one_each.select(*docs.columns))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for every text of ``documents``, with the digest of each."""
    found = exact_duplicates(read_table(spark, root, "documents"), digest_all=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))
