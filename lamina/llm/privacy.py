"""Personal data in texts: fixed patterns, and terms that give a person away.

The patterns find e-mail addresses, IP addresses, card and phone numbers.
Words around them can reveal the same person: if nearly every occurrence of a
word in the whole corpus stands next to one protected value, the word discloses
it.  Such terms are found from co-occurrence counts.  The sanitised text names the
kind of a protected value in its place, cuts terms down to their initial, and
leaves out those that give nearly everything away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.text import filled
from lamina.session import Scratch
from lamina.sources.tables import read_table

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive loops and the guards in front keep the search linear on long runs:
#: a match can only start where a run starts or where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: What a text without any match of a pattern lacks, as a cheap first look.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{10}", "phone": r"\+[0-9]"}


_SPANS = "array<struct<start:int,end:int,hit:string>>"


def match_spans(body: Column, pattern: Column) -> Column:
    """All matches of a pattern, leftmost first and without overlap: an array of
    ``start``, ``end`` (characters, end exclusive) and ``hit``."""
    gaps, hits = F.split(body, pattern, -1), F.regexp_extract_all(body, pattern, F.lit(0))

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["hit"].alias("hit")))).alias("spans"))

    pairs = F.filter(F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))),
                     lambda pair: pair["hit"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), add, lambda acc: acc["spans"])


def _luhn(digits: Column) -> Column:
    """True if the digits pass the check sum of card numbers."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (
        F.when(i % 2 == 0, d.cast("int")).when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda acc, v: acc + F.coalesce(v, F.lit(0))) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.rlike(hit, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def ranked(spans: Column, kind: str) -> Column:
    """Matches with the rank of their kind: ``start``, ``rank``, ``end``, ``hit``."""
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                 x["end"].alias("end"), x["hit"].alias("hit")))


def pattern_spans(body: Column) -> Column:
    """Spans of all patterns in a text, sorted by start and kind: an array of
    ``start``, ``rank`` (place of the kind in ``KINDS``), ``end`` and ``hit``."""
    def of_kind(kind: str) -> Column:
        spans = F.filter(match_spans(body, F.lit(PATTERNS[kind])), lambda x: _valid(kind, x["hit"]))
        return F.when(F.rlike(body, F.lit(_HINTS[kind])), ranked(spans, kind)).otherwise(ranked(F.array().cast(_SPANS), kind))

    return F.sort_array(F.concat(*map(of_kind, PATTERNS)))


def _terms(text: Column) -> Column:
    """Runs of letters in lower case."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}]+")


def revealing_terms(found: DataFrame, texts: DataFrame, reach: int = 80, min_contexts: int = 3,
                    min_posterior: float = 0.5, min_bits: float = 6.0) -> DataFrame:
    """Texts with the terms in them that disclose a protected value: ``id``,
    ``key``, ``term`` and ``disclosed`` (the part of the term's occurrences that
    stand next to the value).

    ``found`` has ``body`` and ``base`` (spans of the patterns); ``texts`` has
    ``id``, ``key`` and ``body`` for the whole corpus.  A term is revealing if
    it stands within ``reach`` characters of one value in at least
    ``min_contexts`` different surroundings, if at least ``min_posterior`` of
    its occurrences in the corpus do, and if that tells ``min_bits`` bits more
    about the value than its frequency alone.
    """
    scratch = Scratch(texts.sparkSession, "revealing-terms")
    near = found.select("body", F.explode("base").alias("s")).select(
        F.lower("s.hit").alias("value"),
        F.concat(F.substring("body", F.greatest(F.col("s.start") - reach, F.lit(0)) + 1,
                             F.least(F.col("s.start"), F.lit(reach))), F.lit(" "),
                 F.substring("body", F.col("s.end") + 1, F.lit(reach))).alias("around"))
    near = scratch.save(near, "near")
    around = near.select("value", F.xxhash64("around").alias("context"), F.explode(_terms(F.col("around"))).alias("term"))
    around = around.where(F.length("term") > 1)
    pairs = (around.groupBy("value", "term", "context").agg(F.count("*").alias("n"))
             .groupBy("value", "term").agg(F.count("*").alias("contexts"), F.sum("n").alias("together"))
             .where(F.col("contexts") >= min_contexts))
    # Counted over the whole corpus: an occurrence near several values would
    # count several times in what stands around them.
    corpus = texts.select(F.explode(_terms(F.col("body"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    values = near.groupBy("value").agg(F.count("*").alias("value_uses"))
    posterior = F.col("together") / F.greatest("n", "together")
    bits = F.log2(posterior * F.lit(near.count()) / F.col("value_uses"))
    revealing = scratch.save(pairs.join(corpus, "term").join(values, "value")
                             .where((posterior >= min_posterior) & (bits >= min_bits))
                             .groupBy("term").agg(F.max(posterior).alias("disclosed")), "revealing")
    return (texts.select("id", "key", F.explode(F.array_distinct(_terms(F.col("body")))).alias("term"))
            .join(revealing, "term").distinct())


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", remove_from: float = 0.9) -> DataFrame:
    """Every document with its spans: ``id``, ``key`` (hash of the text),
    ``base`` (patterns), ``spans`` (patterns and revealing terms) and ``clean``
    (the sanitised text; null if there is nothing to hide).

    Terms of which at least ``remove_from`` of all occurrences stand next to one
    value are removed, the other revealing ones are generalised.

    Spans are sorted by start, then kind.  A null or empty text has none.  Rows
    that repeat an id are judged each by their own text.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("body")).select(
        "id", F.xxhash64("body").alias("key"), "body")
    # Only texts with a match are stored whole; they are what the counts need.
    found = scratch.save(texts.withColumn("base", pattern_spans(F.col("body"))).withColumn(
        "body", F.when(F.size("base") > 0, F.col("body"))), "found")
    terms = revealing_terms(found.where("body is not null"), texts)
    holders = scratch.save(terms.groupBy(F.col("id").alias("h"), F.col("key").alias("k"))
                           .agg(F.concat_ws("|", F.sort_array(F.collect_set("term"))).alias("any"),
                                F.collect_set(F.when(F.col("disclosed") >= remove_from, F.col("term"))).alias("removed")), "holders")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])(?:"), F.col("any"), F.lit(r")(?![\p{L}\p{M}])"))
    extra = (texts.join(holders, F.col("id").eqNullSafe(F.col("h")) & (F.col("key") == F.col("k")))
             .select("h", "k", "removed", F.col("body").alias("whole"), ranked(match_spans(F.col("body"), pattern), "term").alias("more"))
             .dropDuplicates(["h", "k"]))
    both = found.join(extra, F.col("id").eqNullSafe(F.col("h")) & (F.col("key") == F.col("k")), "left")
    both = both.withColumn("spans", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "more"))))
    clean = masked_text(F.coalesce("body", "whole"), F.col("spans"), F.coalesce("removed", F.array().cast("array<string>")))
    return both.select("id", "key", "base", "spans", F.when(F.size("spans") > 0, clean).alias("clean"))


def sanitised_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with sanitised texts, all other columns as they were."""
    found = personal_data(docs, id_col, text_col).where("clean is not null").select(
        F.col("id").alias("__id"), F.col("key").alias("__key"), F.col("clean").alias("__clean")).dropDuplicates(["__id", "__key"])
    same = docs[id_col].eqNullSafe(found["__id"]) & (F.xxhash64(filled(docs[text_col])) == found["__key"])
    return docs.join(found, same, "left").select(
        *[F.coalesce(found["__clean"], docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns])


def masked_text(body: Column, spans: Column, removed: Column) -> Column:
    """The text with each protected value replaced by the name of its kind in
    brackets, and each term by its initial, or by nothing if ``removed`` holds it;
    of overlapping spans the first one counts."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in PATTERNS])

    def instead(x: Column) -> Column:
        term = F.when(F.array_contains(removed, F.lower(x["hit"])), F.lit("")).otherwise(F.concat(F.substring(x["hit"], 1, 1), F.lit(".")))
        return F.coalesce(F.get(names, x["rank"]), term)

    def step(acc: Column, x: Column) -> Column:
        gap = F.substring(body, acc["at"] + 1, x["start"] - acc["at"])
        return F.when(x["start"] < acc["at"], acc).otherwise(F.struct(
            x["end"].alias("at"), F.concat(acc["parts"], F.array(gap, instead(x))).alias("parts")))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
                       lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(body, acc["at"] + 1, F.length(body))))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(kinds, x["rank"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def located_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``, and the
    digest of its sanitised text (null where nothing had to be hidden)."""
    found = personal_data(read_table(spark, root, "documents"))
    count = lambda rank: F.size(F.filter("base", lambda x: x["rank"] == rank)).cast("long")
    return found.select(F.col("id").alias("doc_id"), *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
                        F.sha2("clean", 256).alias("clean_sha256"))
