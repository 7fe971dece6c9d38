"""Quality rules learned as a decision list.

Rules are conjunctions of thresholds on text statistics.  Sequential covering
grows each rule on one part of the labelled documents and prunes it on the
other; the accepted rules become one ordered conditional expression.  Every
decision of the learner rests on counts that Spark gathers over all labelled
documents, so what reaches the driver has a fixed size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.text import SPACES, filled, words
from lamina.session import Scratch
from lamina.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _covered_words(ordered: str, width: int = WINDOW) -> Column:
    """Words that lie in a repeated window.  The column ``ordered`` holds the
    windows' keys and places, sorted, so that equal keys are neighbours."""
    key = lambda i: F.get(F.col(ordered), i)["key"]
    repeated = F.transform(F.col(ordered), lambda entry, i: F.when(
        F.coalesce(key(i + 1) == entry["key"], F.lit(False))
        | F.coalesce((i > 0) & (key(F.greatest(i - 1, F.lit(0))) == entry["key"]), F.lit(False)), entry["at"]))
    return F.aggregate(
        F.sort_array(F.array_compact(repeated)), F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(at - acc["last"], F.lit(width))).alias("n"), at.alias("last")),
        lambda acc: acc["n"])


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column ``statistics``, a struct of counts and of
    the features that rules test.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words inside
    8-word windows that occur at least twice in the text).  A null or empty
    text has all counts 0.
    """
    body = filled(F.col(text_col))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.trim(line, F.lit(SPACES)) != "")
    steps = docs.withColumn("__words", F.filter(words(body), lambda w: w != "")).withColumn("__lines", lines)
    # Each step is a column of its own, since later ones use it several times.
    # Keys of windows of 2, 4 and 8 words come from those of half the width.
    steps = steps.withColumn("__keys1", F.transform("__words", lambda w: F.xxhash64(w)))
    for half in (1, 2, 4):
        keys = F.col(f"__keys{half}")
        steps = steps.withColumn(f"__keys{2 * half}", F.zip_with(
            keys, F.slice(keys, half + 1, F.greatest(F.size(keys), F.lit(1))), lambda a, b: F.xxhash64(a, b)))
    steps = steps.withColumn("__keys", F.slice("__keys8", F.lit(1), F.greatest(F.size("__words") - (WINDOW - 1), F.lit(0))))
    steps = steps.withColumn("__ordered", F.when(
        F.size(F.array_distinct("__keys")) < F.size("__keys"),
        F.sort_array(F.transform("__keys", lambda key, at: F.struct(key.alias("key"), at.alias("at"))))))
    steps = steps.withColumn("__repeats", F.when(F.col("__ordered").isNull(), F.lit(0)).otherwise(_covered_words("__ordered")))
    counts = steps.withColumn("__counts", F.struct(
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.col("__repeats").cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")).alias("upper"),
        F.length(F.regexp_replace(body, r"[^!-/:-@\[-`{-~]+", "")).alias("marks"),
        F.size(F.array_distinct("__keys1")).alias("distinct_words")))
    c = F.col("__counts")
    share = lambda part, whole: F.when(c[whole] > 0, c[part] / c[whole]).otherwise(F.lit(0.0))
    return counts.withColumn("statistics", F.struct(
        c["n_words"], c["word_chars"], c["n_symbols"], c["n_dup_lines"], c["n_repeat_words"],
        share("n_symbols", "word_chars").alias("symbol_share"), share("marks", "word_chars").alias("mark_share"),
        share("upper", "word_chars").alias("upper_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("distinct_words", "n_words").alias("distinct_share"), share("word_chars", "n_words").alias("word_length"),
    )).drop("__words", "__lines", "__keys1", "__keys2", "__keys4", "__keys8", "__keys", "__ordered", "__repeats",
            "__counts")


FEATURES = ("symbol_share", "mark_share", "upper_share", "repeat_share", "distinct_share", "word_length")


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def column(self, statistics: Column) -> Column:
        x = statistics[self.feature]
        return x > self.value if self.above else x <= self.value


@dataclass(frozen=True)
class Rule:
    """Documents that meet all conditions are rejected; ``precision`` and
    ``support`` were measured on the labelled documents kept for pruning."""

    conditions: tuple[Threshold, ...]
    precision: float
    support: int


def _matches(conditions, statistics: Column) -> Column:
    met = F.lit(True)
    for c in conditions:
        met = met & c.column(statistics)
    return met


def _best_condition(counts: dict, cuts: dict[str, list[float]]) -> tuple[Threshold, float] | None:
    """The threshold with the largest gain in information about bad documents
    among all that meet it; ``counts[feature][bin] = (bad, good)``."""
    best = None
    for feature, bins in counts.items():
        bad, good = (sum(b[i] for b in bins.values()) for i in (0, 1))
        if not bad or not good:
            continue
        start, below = math.log2(bad / (bad + good)), [0, 0]
        for i, cut in enumerate(cuts[feature]):
            below = [below[j] + bins.get(i, (0, 0))[j] for j in (0, 1)]
            for above, (p, n) in ((False, below), (True, (bad - below[0], good - below[1]))):
                gain = p * (math.log2(p / (p + n)) - start) if p else 0.0
                if gain > 0 and (best is None or gain > best[1]):
                    best = Threshold(feature, above, cut), gain
    return best


def learn_rules(labelled: DataFrame, max_rules: int = 12, max_conditions: int = 4, bins: int = 64,
                min_precision: float = 0.9, min_support: int = 5) -> list[Rule]:
    """Decision list that rejects bad documents, learned by sequential covering.

    ``labelled`` has ``id``, ``statistics`` and ``bad`` (boolean).  Two thirds
    of the rows grow a rule, one third prunes it; a rule that is not precise
    enough there ends the list.  Rows with a null label are ignored; without
    bad or without good documents the list is empty.
    """
    s = F.col("statistics")
    rows = labelled.where("bad is not null").select("statistics", "bad", (F.pmod(F.xxhash64("id"), F.lit(3)) > 0).alias("grow"))
    scratch = Scratch(labelled.sparkSession, "quality-rules")
    rows = scratch.save(rows, "labelled")
    steps = [i / bins for i in range(1, bins)]
    quantiles = rows.agg(*[F.percentile_approx(s[f], steps, 10_000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted(set(quantiles[f] or [])) for f in FEATURES}
    if not any(cuts.values()):
        return []
    slot = lambda f: F.size(F.filter(F.array(*[F.lit(c).cast("double") for c in cuts[f]]), lambda c: c < s[f]))
    rows = scratch.save(rows.withColumn("bins", F.array(*[
        F.struct(F.lit(f).alias("feature"), slot(f).alias("bin")) for f in FEATURES])), "binned")

    def counted(left: DataFrame) -> tuple[dict, tuple[int, int]]:
        """Counts by feature and bin of the growing part; bad and good of the pruning part."""
        found = (left.select("grow", "bad", F.explode("bins").alias("b")).groupBy("grow", "b.feature", "b.bin")
                 .agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count("*").alias("n")).collect())
        grow: dict = {f: {} for f in FEATURES}
        prune = [0, 0]
        for r in found:
            if r["grow"]:
                grow[r["feature"]][r["bin"]] = (r["bad"], r["n"] - r["bad"])
            elif r["feature"] == FEATURES[0]:
                prune = [prune[0] + r["bad"], prune[1] + r["n"] - r["bad"]]
        return grow, tuple(prune)

    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        conditions: list[Threshold] = []
        versions = []
        while True:
            counts, (bad, good) = counted(left.where(_matches(conditions, s)))
            if conditions:
                versions.append((tuple(conditions), bad, good))
            best = _best_condition(counts, cuts) if len(conditions) < max_conditions else None
            if best is None:
                break
            conditions.append(best[0])
        # Pruning drops the last conditions that do not pay on other documents.
        versions = [v for v in versions if v[1] + v[2] > 0]
        if not versions:
            break
        kept, bad, good = max(versions, key=lambda v: ((v[1] - v[2]) / (v[1] + v[2]), v[1]))
        if bad < min_support or bad / (bad + good) < min_precision:
            break
        rules.append(Rule(kept, bad / (bad + good), bad))
        left = left.where(~_matches(kept, s))
    return rules


def verdict(rules: list[Rule], statistics: Column) -> Column:
    """The decision list as one conditional expression: false for a document
    that a rule rejects, true for all others."""
    if not rules:
        return F.lit(True)
    (first, *others) = rules
    decided = F.when(_matches(first.conditions, statistics), False)
    for rule in others:
        decided = decided.when(_matches(rule.conditions, statistics), False)
    return decided.otherwise(True)


def fails_base(statistics: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (statistics["n_words"] < min_words) | (100 * statistics["n_repeat_words"] > max_repeat_percent * statistics["n_words"])


def _labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    bad = labels.select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).alias("bad"))
    return measured.join(bad, F.col("id") == F.col("labelled_id")).select("id", "statistics", "bad")


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass the base limits and the learned rules, all
    columns as they were.  ``labels`` has ``doc_id`` and ``quality`` (0 is bad)."""
    measured = text_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).select("id", "statistics")
    rules = learn_rules(_labelled(measured, labels))
    plain = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    s = F.col("statistics")
    # A generator instead of a filter: Spark would push a filter below the
    # statistics and compute them anew for every use in it.
    kept = F.when(~fails_base(s) & verdict(rules, s), F.array("row"))
    return text_statistics(plain).select(F.inline(kept))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and verdict for every row of ``documents``."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    measured = Scratch(spark, "quality").save(text_statistics(docs).select("id", "statistics"), "measured")
    rules = learn_rules(_labelled(measured, read_table(spark, root, "labels")))
    s = F.col("statistics")
    return measured.select(
        F.col("id").alias("doc_id"), s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"),
        s["n_symbols"].alias("n_symbols"), s["n_dup_lines"].alias("n_dup_lines"),
        s["n_repeat_words"].alias("n_repeat_words"), fails_base(s).alias("base_failed"),
        (~fails_base(s) & verdict(rules, s)).alias("kept"))
