"""Mixing sources to target weights by Pareto order sampling.

Every source has a target in words.  A document first gets the whole copies
that are certain; the rest of the target is drawn by order sampling: documents
are ranked by their random odds divided by their inclusion odds, and the
lowest ranks are taken until the source's remaining words are filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.llm.text import SPACE, filled, word_count
from lamina.session import Scratch
from lamina.sources.tables import read_table

#: The rank is a whole number of so many bits, searched one digit at a time.
DIGITS, DIGIT_BITS = 4, 12
#: A source is full when it misses less than this part of its target.
CLOSE = 0.02
_RANGES = "array<struct<after:long,below:long,most:double>>"


def source_targets(sizes: DataFrame, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets per source for a mix of ``total_share`` times all words.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``.
    Sources share the total by weight; none gets more than ``most`` times its
    own size, and the excess goes to the others by weight until none is above.
    """
    # In ascending order of limit / weight, the sources at their limit come first.
    order = Window.orderBy((F.col("limit") / F.col("weight")), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    filled = (
        sizes.withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(rest))
        .withColumn("level", F.min_by("level", F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                                      F.col("limit") / F.col("weight"))).over(everything))
    )
    target = F.when(F.col("level").isNull(), F.col("limit")).otherwise(
        F.least(F.col("limit"), F.col("level") * F.col("weight")))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def _uniform(key: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the key and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def _filled(ranked: DataFrame, scratch: Scratch) -> DataFrame:
    """Which ranks each source takes: ``s`` and ``taken``, ranges of ranks
    (``after`` and ``below`` exclusive) with the largest size (``most``) taken there.

    The lowest ranks are taken until a document does not fit.  The search goes
    on behind it with the documents that still fit, until a source misses less
    than ``CLOSE`` of its target or nothing fits.  At last one document more is
    taken if that brings the source nearer to its target.
    """
    open_goals = ranked.groupBy(F.col("source").alias("s"), "target").agg(F.sum(F.col("whole") * F.col("size")).alias("certain")).select(
        "s", "target", F.lit(-1).cast("long").alias("after"), (F.col("target") - F.col("certain")).alias("left"))
    goals, turn, ranges = scratch.save(open_goals, "goals"), 0, None
    while True:
        # The rank at which a source is full, one digit at a time: each step adds
        # up the words by digit, so no source is ever sorted.
        start = goals.where(F.col("left") > CLOSE * F.col("target")).withColumn("most", F.col("left"))
        cut = start.withColumn("prefix", F.lit(0).cast("long"))
        for step in range(DIGITS):
            shift = (DIGITS - 1 - step) * DIGIT_BITS
            digits = (
                ranked.join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.col("rank") > F.col("after")) & (F.col("size") <= F.col("most"))
                            & (F.shiftright("rank", shift + DIGIT_BITS) == F.col("prefix")))
                .groupBy("s", "after", "most", "left", F.shiftright("rank", shift).alias("prefix")).agg(F.sum("size").alias("words"))
            )
            within = Window.partitionBy("s").orderBy("prefix")
            cut = (
                digits.withColumn("above", F.sum("words").over(within) - F.col("words"))
                .where(F.col("above") <= F.col("left"))
                .groupBy("s", "after", "most").agg(F.max_by(F.struct(
                    "prefix", (F.col("left") - F.col("above")).alias("left"), "words"), "prefix").alias("c"))
                .select("s", "after", "most", "c.*")
            )
            cut = scratch.save(cut, f"cut-{turn}-{step}")
        if cut.isEmpty():
            break
        fits = F.col("words") <= F.col("left")
        found = cut.select("s", "after", (F.col("prefix") + fits.cast("long")).alias("below"), "most")
        ranges = found if ranges is None else ranges.unionByName(found)
        rest = cut.select(F.col("s").alias("r"), "prefix", F.when(fits, F.col("left") - F.col("words")).otherwise(F.col("left")).alias("now"))
        goals = scratch.save(goals.join(rest, F.col("s").eqNullSafe(F.col("r")), "left").select(
            "s", "target", F.coalesce("prefix", "after").alias("after"), F.coalesce("now", "left").alias("left")), f"goals-{turn}")
        turn += 1
    if ranges is None:
        return goals.select("s", F.array().cast(_RANGES).alias("taken"))
    by_source = lambda df: df.groupBy("s").agg(F.collect_list(F.struct("after", "below", "most")).alias("taken"))
    taken = scratch.save(by_source(ranges), "taken")
    free = ranked.where("rank is not null and size > 0").join(taken, F.col("source").eqNullSafe(F.col("s")), "left").where(~_is_taken()).drop("s")
    nearest = (free.join(goals.select("s", "left"), F.col("source").eqNullSafe(F.col("s")) & (F.col("size") < 2 * F.col("left")))
               .groupBy("s").agg(F.min(F.struct(F.abs(F.col("left") - F.col("size")), "rank", "size")).alias("b"))
               .select("s", (F.col("b.rank") - 1).alias("after"), (F.col("b.rank") + 1).alias("below"), F.col("b.size").cast("double").alias("most")))
    return scratch.save(by_source(ranges.unionByName(nearest)), "all-taken")


def _is_taken() -> Column:
    return F.coalesce(F.exists("taken", lambda r: (F.col("rank") > r["after"]) & (F.col("rank") < r["below"]) & (F.col("size") <= r["most"])),
                      F.lit(False))


def draw_copies(expected: DataFrame, scratch: Scratch, seed: int = 7) -> DataFrame:
    """Pareto order sampling of documents with given expectations.

    ``expected`` has ``id``, ``source``, ``size``, ``source_size``, ``target``
    and ``expected``, the copies of a document that the mix should hold on
    average.  Its whole part is certain; the rest is its inclusion probability.
    The result has ``copies`` in place of ``expected``.
    """
    top = 1 << (DIGITS * DIGIT_BITS)
    u = _uniform(F.col("id"), seed)
    ranked = (
        expected.withColumn("whole", F.floor("expected"))
        .withColumn("chance", F.col("expected") - F.col("whole"))
        .withColumn("odds", F.when(F.col("chance") > 0, u / (1 - u) * (1 - F.col("chance")) / F.col("chance")))
        .withColumn("rank", F.when(F.col("chance") > 0, F.floor(F.least(F.col("odds") / (1 + F.col("odds")) * top, F.lit(float(top - 1))))))
        .select("id", "source", "size", "source_size", "target", "whole", "rank")
    )
    ranked = scratch.save(ranked, "ranked")
    return ranked.join(_filled(ranked, scratch), F.col("source").eqNullSafe(F.col("s")), "left").select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + _is_taken().cast("long")).alias("copies"))


def sample_copies(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                  text_col: str = "text", seed: int = 7, weight_col: str | None = None) -> DataFrame:
    """Copies of each document in the mix: ``id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``.

    ``targets`` has ``source``, ``source_size`` and ``target``.  Null sources
    form a source of their own, empty texts have size 0.  Rows that repeat an
    id are taken together.  The same seed gives the same mix.

    Within a source, a document is expected as often as ``weight_col`` says in
    proportion (null counts as 0); without it all are expected equally often.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("doc_source"),
                        word_count(F.col(text_col)).alias("size"),
                        (F.greatest(F.col(weight_col).cast("double"), F.lit(0.0)) if weight_col else F.lit(1.0)).alias("weight"))
    sized = sized.fillna(0.0, ["weight"])
    scales = targets.withColumn("mass", F.col("source_size"))
    if weight_col:
        masses = sized.groupBy(F.col("doc_source").alias("m")).agg(F.sum(F.col("size") * F.col("weight")).alias("mass"))
        scales = targets.join(masses, F.col("source").eqNullSafe(F.col("m")), "left")
    joined = sized.join(scales, F.col("doc_source").eqNullSafe(F.col("source")))
    expected = F.when(F.col("mass") > 0, F.col("weight") * F.col("target") / F.col("mass")).otherwise(F.lit(0.0))
    return draw_copies(joined.withColumn("expected", expected), Scratch(docs.sparkSession, "mix"), seed)


def prose_share(text: Column) -> Column:
    """How much of a text is prose, from 0.5 to 1: half of it is the share of
    letters among its characters other than white space."""
    solid = F.length(F.regexp_replace(filled(text), SPACE, ""))
    letters = F.length(F.regexp_replace(filled(text), r"[^\p{L}\p{M}]", ""))
    return F.when(solid > 0, 0.5 + 0.5 * letters / solid).otherwise(F.lit(0.5))


def preferred_copies(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5, most: float = 2.0,
                     id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 7) -> DataFrame:
    """Copies of each document (columns of ``sample_copies``) in a mix with
    ``alternating_targets``, in which prose is likelier than other texts.

    Every document has the whole copies that its source's share gives to all.
    For the rest, a document's probability leans towards its ``prose_share``,
    stays between 0 and 1, and keeps its source's average by words.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.save(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("doc_source"), word_count(F.col(text_col)).alias("size"),
                                     prose_share(F.col(text_col)).alias("prose")), "sizes")
    sizes = sized.groupBy(F.col("doc_source").alias("source")).agg(
        F.sum("size").alias("source_size"), (F.sum(F.col("size") * F.col("prose")) / F.greatest(F.sum("size"), F.lit(1))).alias("mean"))
    sizes = scratch.save(sizes, "source-sizes")
    targets = source_targets(_in_turn(sizes, weights), total_share, most)
    scales = targets.join(sizes.select(F.col("source").alias("m"), "mean"), F.col("source").eqNullSafe(F.col("m")))
    joined = sized.join(scratch.save(scales, "targets"), F.col("doc_source").eqNullSafe(F.col("source")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    part = ratio - F.floor(ratio)
    chance = F.when(part <= F.col("mean"), F.try_divide(part * F.col("prose"), F.col("mean"))).otherwise(
        1 - F.try_divide((1 - part) * (1 - F.col("prose")), 1 - F.col("mean")))
    chance = F.least(F.greatest(F.coalesce(chance, part), F.lit(0.0)), F.lit(1.0))
    return draw_copies(joined.withColumn("expected", F.floor(ratio) + chance), scratch, seed)


def _in_turn(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """The sources with ``weight``, in turn by name, a null source last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def alternating_targets(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5,
                        most: float = 2.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Targets for sources that take the weights in turn, in order of their
    names by code point, a null source last."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(word_count(F.col(text_col))).alias("source_size"))
    return source_targets(_in_turn(sizes, weights), total_share, most)


def mixed_corpus(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents of the mix, each repeated as often as it was taken, with
    all columns as they were."""
    copies = (preferred_copies(docs, id_col=id_col, source_col=source_col, text_col=text_col).where("copies > 0")
              .groupBy(F.col("id").alias("__id")).agg(F.max("copies").alias("__copies")))
    taken = docs.join(copies, docs[id_col].eqNullSafe(copies["__id"]))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes."""
    docs = read_table(spark, root, "documents")
    return preferred_copies(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
