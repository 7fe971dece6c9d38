"""Seeded data splits: stratified hold-out, stratified and grouped k-fold,
random k-fold, 70/30 hold-out, per-device splits, and leakage checks.

Every split needs each item's position in a seeded order.  Positions come
from ``seeded_positions`` (hash buckets numbered in parallel plus an offset
table), so no split funnels the whole table through one task.  Stratum
quotas are computed on a table with one row per stratum.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lamina.operators.ranking import seeded_positions

HOLDOUT_SEED = 3103
KFOLD_SEED = 12345


def _folds(k: int):
    return F.sequence(F.lit(0), F.lit(k - 1))


def stratum_quotas(sizes: DataFrame, stratum: str, share: float) -> DataFrame:
    """Test count per stratum: largest-remainder shares of round(share * n),
    then at least one for every stratum of two or more items."""
    # one row per stratum: a single small partition
    w_all = Window.partitionBy(F.lit(1))
    exact = (sizes.withColumn("_total", F.sum("n").over(w_all))
             .withColumn("_x", F.col("n") * F.lit(float(share))))
    exact = (exact.withColumn("_fl", F.floor("_x").cast("bigint"))
             .withColumn("_target", F.floor(F.col("_total") * F.lit(float(share)) + 0.5).cast("bigint")))
    w_rank = Window.partitionBy(F.lit(1)).orderBy((F.col("_x") - F.col("_fl")).desc(), stratum)
    q = (exact.withColumn("_left", F.col("_target") - F.sum("_fl").over(w_all))
         .withColumn("_r", F.row_number().over(w_rank))
         .withColumn("quota", F.col("_fl") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0)))
    q = q.withColumn("quota", F.when((F.col("quota") == 0) & (F.col("n") >= 2), F.lit(1)).otherwise(F.col("quota")))
    return q.select(stratum, "n", F.least(F.col("quota"), F.col("n")).alias("quota"))


def stratified_holdout(items: DataFrame, key: str, stratum: str, share: float = 0.25,
                       seed: int = HOLDOUT_SEED) -> DataFrame:
    """(key, stratum, split) with split 'test' for a seeded share of each stratum."""
    base = items.select(key, stratum).distinct()
    pos = seeded_positions(base, [key], seed, [stratum])
    # the stratum table has one row per stratum: a handful of rows
    sizes = pos.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"))
    quotas = stratum_quotas(sizes, stratum, share).select(stratum, "quota")
    return (pos.join(F.broadcast(quotas), stratum)
            .select(key, stratum, F.when(F.col("pos") < F.col("quota"), F.lit("test"))
                    .otherwise(F.lit("train")).alias("split")))


def stratified_kfold(labelled: DataFrame, unlabelled: DataFrame, key: str, stratum: str, k: int = 5,
                     seed: int = HOLDOUT_SEED) -> DataFrame:
    """(fold, key, role): each labelled item validates one fold, balanced per
    stratum; unlabelled items are 'train' in every fold."""
    base = labelled.select(key, stratum).distinct()
    pos = seeded_positions(base, [key], seed, [stratum])
    sizes = pos.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    # strata start where the previous one ended, so whole folds stay balanced too
    w = Window.partitionBy(F.lit(1)).orderBy(stratum).rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(stratum, "_off")
    val_fold = pos.join(F.broadcast(offs), stratum).select(
        key, F.pmod(F.col("pos") + F.col("_off"), F.lit(k)).cast("int").alias("_vf"))
    lab = val_fold.select(key, "_vf", F.explode(_folds(k)).alias("fold")).select(
        F.col("fold").cast("int").alias("fold"), key,
        F.when(F.col("fold") == F.col("_vf"), F.lit("val")).otherwise(F.lit("train")).alias("role"))
    unl = (unlabelled.select(key).distinct().select(F.explode(_folds(k)).alias("fold"), key)
           .select(F.col("fold").cast("int").alias("fold"), key, F.lit("train").alias("role")))
    return lab.unionByName(unl)


def group_kfold(items: DataFrame, key: str, group: str, k: int = 5, seed: int = KFOLD_SEED) -> DataFrame:
    """(fold, key, role): groups in a seeded order, group at position p validates fold p mod k."""
    groups = items.select(group).distinct()
    gpos = seeded_positions(groups, [group], seed).select(group, F.pmod("pos", F.lit(k)).cast("int").alias("_vf"))
    pairs = items.select(key, group).distinct().join(gpos, group)
    return pairs.select(key, "_vf", F.explode(_folds(k)).alias("fold")).select(
        F.col("fold").cast("int").alias("fold"), key,
        F.when(F.col("fold") == F.col("_vf"), F.lit("val")).otherwise(F.lit("train")).alias("role")).distinct()


def kfold_random(items: DataFrame, key: str, k: int = 5, seed: int = KFOLD_SEED,
                 stored: DataFrame | None = None) -> DataFrame:
    """(fold, key, role) of a seeded k-fold split.  A stored split (same shape)
    is reused when its number of folds equals k."""
    if k < 2:
        raise ValueError("k-fold needs at least two folds")
    if stored is not None:
        n_folds = stored.select("fold").distinct().count()
        if n_folds == k:
            return stored.select(F.col("fold").cast("int"), key, "role")
    base = items.select(key).distinct()
    pos = seeded_positions(base, [key], seed).select(key, F.pmod("pos", F.lit(k)).cast("int").alias("_vf"))
    return pos.select(key, "_vf", F.explode(_folds(k)).alias("fold")).select(
        F.col("fold").cast("int").alias("fold"), key,
        F.when(F.col("fold") == F.col("_vf"), F.lit("val")).otherwise(F.lit("train")).alias("role"))


def holdout(items: DataFrame, key: str, train_share: float = 0.7, seed: int = KFOLD_SEED) -> DataFrame:
    """(key, split): exactly floor(train_share * n) seeded items are 'train', the rest 'val'."""
    base = items.select(key).distinct()
    pos = seeded_positions(base, [key], seed)
    return pos.select(key, F.when(F.col("pos") < F.floor(F.col("n") * F.lit(float(train_share))), F.lit("train"))
                      .otherwise(F.lit("val")).alias("split"))


def split_leakage(pred_pixels: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Per model: cases validated by two or more folds, or both validated and tested."""
    per_case = pred_pixels.groupBy("run_id", "split", "case_id").agg(F.count(F.lit(1)).alias("_n"))
    runs = model_runs.select("run_id", "trainer", "plans", "configuration", "fold")
    j = per_case.join(runs, "run_id")
    agg = j.groupBy("trainer", "plans", "configuration", "case_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("split") == "validation", F.col("fold")))))
        .alias("folds"),
        F.max((F.col("split") == "test").cast("int")).alias("_t"))
    return (agg.where((F.size("folds") >= 2) | ((F.size("folds") >= 1) & (F.col("_t") == 1)))
            .select("trainer", "plans", "configuration", "case_id", "folds", (F.col("_t") == 1).alias("also_test")))


def normalized_device(device: F.Column) -> F.Column:
    """Device name compared without case, blanks and punctuation; NULL stays NULL."""
    return F.nullif(F.regexp_replace(F.lower(device), r"[^a-z0-9]", ""), F.lit(""))


def cross_domain_splits(cases: DataFrame, seed: int = KFOLD_SEED) -> DataFrame:
    """Splits that show how a model does on another device, over (case_id, patient, device).

    For each known device d, ``holdout_<d>`` validates on the cases of d and trains
    on those of other devices; patients seen on d are left out of training.  ``mixed``
    validates on half the patients of every device, unknown devices included, and
    trains on the other half.  So no patient is on both sides of a split.  The halves
    differ, for each device, by the cases of one patient at most; a patient seen on
    several devices counts for the one with most of their cases.  A case without a
    patient stands for itself.
    """
    c = cases.groupBy("case_id").agg(F.min(normalized_device(F.col("device"))).alias("device"),
                                     F.min(F.nullif(F.upper(F.trim("patient")), F.lit(""))).alias("patient"))
    c = c.withColumn("patient", F.coalesce("patient", F.concat(F.lit("case "), F.col("case_id").cast("string"))))
    # One split for each device model, so the list is as long as the result has splits.
    held = F.array(*[F.lit(r["device"]) for r in c.where("device is not null").select("device").distinct().orderBy("device").collect()])
    seen = c.groupBy("patient").agg(F.collect_set("device").alias("devices"))
    side = F.when(F.col("device").eqNullSafe(F.col("held")), "val").when(~F.array_contains("devices", F.col("held")), "train")
    holdout = (c.join(seen, "patient").select("*", F.explode(held.cast("array<string>")).alias("held"))
               .select(F.concat(F.lit("holdout_"), F.col("held")).alias("split_name"), "case_id", side.alias("role")).where("role is not null"))

    per_device = c.groupBy("patient", F.coalesce("device", F.lit("unknown")).alias("home")).agg(F.count("*").alias("n_cases"))
    patients = per_device.groupBy("patient").agg(F.max_by("home", F.struct("n_cases", "home")).alias("home"), F.sum("n_cases").alias("n_cases"))
    # Patients of a device in order of size take turns, so the halves stay level.
    same_size = seeded_positions(patients, ["patient"], seed, ["home", "n_cases"])
    sizes = patients.groupBy("home", "n_cases").agg(F.count("*").alias("_k"))
    before = F.sum("_k").over(Window.partitionBy("home").orderBy("n_cases")) - F.col("_k")
    turns = same_size.join(sizes.select("home", "n_cases", before.alias("before")), ["home", "n_cases"])
    halves = turns.select("patient", F.when((F.col("before") + F.col("pos")) % 2 == 1, "val").otherwise("train").alias("role"))
    mixed = c.join(halves, "patient").select(F.lit("mixed").alias("split_name"), "case_id", "role")
    return holdout.unionByName(mixed)


def prefix_split(items: DataFrame, key: str, prefix_a: str, prefix_b: str) -> DataFrame:
    """Two folds by name prefix: fold 0 trains on ``prefix_a`` items and
    validates on ``prefix_b`` items, fold 1 the other way round."""
    base = items.select(key).distinct()
    side = (F.when(F.col(key).cast("string").startswith(prefix_a), F.lit("a"))
            .when(F.col(key).cast("string").startswith(prefix_b), F.lit("b")))
    b = base.withColumn("_side", side).where(F.col("_side").isNotNull())
    f0 = b.select(F.lit(0).alias("fold"), key, F.when(F.col("_side") == "a", "train").otherwise("val").alias("role"))
    f1 = b.select(F.lit(1).alias("fold"), key, F.when(F.col("_side") == "b", "train").otherwise("val").alias("role"))
    return f0.unionByName(f1)


def split_fallback(items: DataFrame, key: str, folds: Sequence[int | str], seed: int = KFOLD_SEED,
                   train_share: float = 0.8) -> DataFrame:
    """(fold, key, role) for each requested fold: 0 to 4 are those of the
    five-fold split, 'all' trains and validates on every item, and any other
    number is a hold-out with int(0.8 n) training items seeded by it."""
    base = items.select(key).distinct()
    names = [str(f) for f in folds]
    stored = [f for f in names if f in {"0", "1", "2", "3", "4"}]
    parts = [kfold_random(base, key, 5, seed).withColumn("fold", F.col("fold").cast("string")).where(F.col("fold").isin(*stored))]
    for fold in dict.fromkeys(names):
        if fold == "all":
            parts.append(base.select(F.lit(fold).alias("fold"), key, F.explode(F.array(F.lit("train"), F.lit("val"))).alias("role")))
        elif fold not in stored:
            parts.append(holdout(base, key, train_share, int(fold)).select(
                F.lit(fold).alias("fold"), key, F.when(F.col("split") == "train", "train").otherwise("val").alias("role")))
    return reduce(DataFrame.unionByName, parts)


def split_files_equal(pred_pixels: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Per pair of models of a dataset and fold: how many cases each validated,
    how many both did, and whether they are the same."""
    model = F.concat_ws("__", "trainer", "plans", "configuration").alias("model")
    runs = model_runs.select("run_id", "dataset", model, "fold").distinct()
    cases = (pred_pixels.where("split = 'validation'").select("run_id", "case_id").distinct().join(runs, "run_id")
             .select("dataset", "model", "fold", "case_id").distinct())
    sizes = cases.groupBy("dataset", "model", "fold").agg(F.count("*").alias("n"))
    first = (runs.groupBy("dataset", "model").agg(F.min("run_id").alias("first"))
             .join(sizes.select("dataset", "model").distinct(), ["dataset", "model"]))
    side = lambda s: first.select("dataset", F.col("model").alias(f"model_{s}"), F.col("first").alias(f"first_{s}"))
    pairs = side("a").join(side("b"), "dataset").where("first_a < first_b").select("dataset", "model_a", "model_b")
    none = F.lit(0)
    of = lambda s, a, b: pairs.join(sizes.withColumnRenamed("model", f"model_{s}"), ["dataset", f"model_{s}"]).select(
        "dataset", "model_a", "model_b", "fold", a.alias("a"), b.alias("b"), none.alias("both"))
    shared = (cases.withColumnRenamed("model", "model_a").join(pairs, ["dataset", "model_a"])
              .join(cases.withColumnRenamed("model", "model_b"), ["dataset", "model_b", "fold", "case_id"])
              .groupBy("dataset", "model_a", "model_b", "fold").agg(none.alias("a"), none.alias("b"), F.count("*").alias("both")))
    counts = (of("a", F.col("n"), none).unionByName(of("b", none, F.col("n"))).unionByName(shared)
              .groupBy("dataset", "model_a", "model_b", "fold")
              .agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum("both").alias("n_common")))
    return counts.withColumn("equal", (F.col("n_a") == F.col("n_common")) & (F.col("n_b") == F.col("n_common")))


# Reference SQL (DuckDB dialect) of the leakage check over all models.
SPLIT_LEAKAGE_SQL = """
WITH c AS (SELECT DISTINCT p.run_id, p.split, p.case_id FROM pred_pixels p),
     j AS (SELECT r.trainer, r.plans, r.configuration, r.fold, c.split, c.case_id FROM c JOIN model_runs r USING (run_id)),
     a AS (SELECT trainer, plans, configuration, case_id,
                  COALESCE(list_sort(list(DISTINCT fold) FILTER (WHERE split = 'validation')), []) AS folds,
                  bool_or(split = 'test') AS also_test
           FROM j GROUP BY trainer, plans, configuration, case_id)
SELECT * FROM a WHERE len(folds) >= 2 OR (len(folds) >= 1 AND also_test)
"""
