"""Evaluation of predicted label maps against reference masks.

Everything starts from one contingency table: predictions are joined to the
reference on the pixel key (case_id, z, y, x) - an even key, so a giant case
cannot skew the join - and counted per (..., case, ref, pred).  Partial
aggregation shrinks each task's output to at most L x L rows per case before
the only other shuffle.  Per-label and per-region TP/FP/FN/TN, Dice, IoU,
pooled and averaged scores are then derived from that small table instead of
rescanning pixels per class.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamina.functions.columns import int_array, mask_label, safe_div
from lamina.functions.joins import join_facts, join_pixels
from lamina.operators.metadata import canonical_region, strip_blanks

PIXEL_KEY = ["case_id", "z", "y", "x"]


def reference_labels(mask_pixels: DataFrame) -> DataFrame:
    """(case_id, z, y, x, ref) from the RGB reference masks."""
    return mask_pixels.select(*PIXEL_KEY, mask_label().alias("ref"))


def pixel_contingency(pred: DataFrame, ref: DataFrame, keys: Sequence[str],
                      ignore: int | None = None, label_col: str = "label") -> DataFrame:
    """Counts per (keys..., case_id, ref, pred) over the pixels present in both.

    ``pred`` holds ``keys`` + pixel key + ``label_col``; ``ref`` holds the pixel key + ``ref``.
    Pixels whose reference equals ``ignore`` are dropped.
    """
    keys = [k for k in keys if k != "case_id"]
    joined = join_pixels(pred.select(*keys, *PIXEL_KEY, F.col(label_col).alias("pred")), ref, PIXEL_KEY)
    if ignore is not None:
        joined = joined.where(F.col("ref") != F.lit(ignore))
    return joined.groupBy(*keys, "case_id", "ref", "pred").agg(F.count(F.lit(1)).alias("n"))


def label_counts(cont: DataFrame, keys: Sequence[str], classes: Sequence[tuple[int, Sequence[int]]]) -> DataFrame:
    """TP, FP, FN, TN per (keys..., label) from a contingency table.

    ``classes``: (label id, member labels); a plain label l is (l, [l]), a region
    lists its members, so overlapping regions come from the same counts.
    """
    keys = list(keys)
    entries = F.array(*[F.struct(F.lit(int(lab)).alias("label"), int_array(m).alias("members"))
                        for lab, m in classes])
    e = cont.select(*keys, "ref", "pred", "n", F.explode(entries).alias("_c"))
    in_ref = F.array_contains(F.col("_c.members"), F.col("ref"))
    in_pred = F.array_contains(F.col("_c.members"), F.col("pred"))
    n = F.col("n")
    agg = e.groupBy(*keys, F.col("_c.label").alias("label")).agg(
        F.sum(F.when(in_ref & in_pred, n).otherwise(0)).alias("tp"),
        F.sum(F.when(~in_ref & in_pred, n).otherwise(0)).alias("fp"),
        F.sum(F.when(in_ref & ~in_pred, n).otherwise(0)).alias("fn"),
        F.sum(F.when(~in_ref & ~in_pred, n).otherwise(0)).alias("tn"),
    )
    return agg.select(*keys, F.col("label").cast("int").alias("label"),
                      *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")])


def with_metrics(counts: DataFrame) -> DataFrame:
    """Framework metrics: Dice and IoU are NULL iff TP + FP + FN = 0, so a
    label predicted where the reference has none scores 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (counts
            .withColumn("n_ref", (tp + fn).cast("bigint"))
            .withColumn("n_pred", (tp + fp).cast("bigint"))
            .withColumn("dice", safe_div(2 * tp, 2 * tp + fp + fn))
            .withColumn("iou", safe_div(tp, tp + fp + fn)))


def plain_classes(labels: Sequence[int]) -> list[tuple[int, list[int]]]:
    return [(int(l), [int(l)]) for l in labels]


def confusion_counts(pred_pixels: DataFrame, mask_pixels: DataFrame,
                     labels: Sequence[int] = (0, 1, 2, 3), ignore: int | None = 4) -> DataFrame:
    """TP/FP/FN/TN per (run_id, case_id, label), ignore-masked by the reference."""
    cont = pixel_contingency(pred_pixels, reference_labels(mask_pixels), ["run_id"], ignore)
    return label_counts(cont, ["run_id", "case_id"], plain_classes(labels))


class Evaluation(NamedTuple):
    per_case: DataFrame
    class_means: DataFrame
    foreground_mean: DataFrame
    missing_reference: DataFrame


def case_metrics(pred: DataFrame, mask_pixels: DataFrame, keys: Sequence[str],
                 classes: Sequence[tuple[int, Sequence[int]]], ignore: int | None) -> DataFrame:
    """Per (keys..., case_id, label): counts, n_ref, n_pred, Dice, IoU."""
    cont = pixel_contingency(pred, reference_labels(mask_pixels), keys, ignore)
    return with_metrics(label_counts(cont, [*[k for k in keys if k != "case_id"], "case_id"], classes))


def class_means(per_case: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean over cases of every metric per (keys..., label); NULLs skipped."""
    metrics = ["dice", "iou", "tp", "fp", "fn", "tn", "n_ref", "n_pred"]
    return per_case.groupBy(*keys, "label").agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in metrics])


def strict_mean(c: str | Column) -> Column:
    """Mean that is NULL as soon as one input is NULL (NaN-propagating mean)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(F.lit(1)) == F.count(c), F.avg(c))


def foreground_mean(means: DataFrame, keys: Sequence[str], metrics: Sequence[str] = ("dice", "iou")) -> DataFrame:
    """Plain mean over foreground labels (label > 0) of the class means."""
    return (means.where(F.col("label") > 0).groupBy(*keys)
            .agg(*[strict_mean(m).alias(m) for m in metrics]))


def missing_reference(pred: DataFrame, mask_pixels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Predicted cases that have no reference mask at all."""
    keys = [k for k in keys if k != "case_id"]
    pred_cases = pred.groupBy(*keys, "case_id").agg(F.count(F.lit(1)).alias("n_pixels"))
    ref_cases = mask_pixels.groupBy("case_id").agg(F.count(F.lit(1)).alias("_m")).select("case_id")
    return pred_cases.join(ref_cases, "case_id", "left_anti")


def evaluate(pred: DataFrame, mask_pixels: DataFrame, labels: Sequence[int], ignore: int | None,
             keys: Sequence[str] = (), lenient: bool = True) -> Evaluation:
    """Framework evaluation of a set of predictions (one run and split, or a
    pool of them).  Without ``lenient`` a predicted case lacking a reference
    is an error."""
    keys = [k for k in keys if k != "case_id"]
    missing = missing_reference(pred, mask_pixels, keys)
    if not lenient:
        first = missing.limit(5).collect()
        if first:
            raise ValueError(f"predicted cases without reference: {[r['case_id'] for r in first]}")
    per_case = case_metrics(pred, mask_pixels, keys, plain_classes(labels), ignore)
    means = class_means(per_case, keys)
    fg = foreground_mean(means, keys)
    return Evaluation(per_case, means, fg, missing)


def pseudo_dice(pred: DataFrame, mask_pixels: DataFrame, labels: Sequence[int] = (1, 2, 3),
                ignore: int | None = 4) -> DataFrame:
    """Pooled Dice per (run_id, label) over all given pixels, plus label -1 =
    mean of the defined label Dice values."""
    cont = pixel_contingency(pred, reference_labels(mask_pixels), ["run_id"], ignore)
    pooled = cont.groupBy("run_id", "ref", "pred").agg(F.sum("n").alias("n"))
    counts = label_counts(pooled, ["run_id"], plain_classes(labels))
    per_label = counts.select("run_id", "label",
                              safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("dice"))
    mean_row = per_label.groupBy("run_id").agg(F.lit(-1).alias("label"), F.avg("dice").alias("dice"))
    return per_label.unionByName(mean_row)


def _prob_joined(pred_pixels: DataFrame, mask_pixels: DataFrame, ignore: int | None) -> DataFrame:
    p = pred_pixels.where(F.col("probs").isNotNull()).select("run_id", *PIXEL_KEY, "probs")
    j = join_pixels(p, reference_labels(mask_pixels), PIXEL_KEY)
    if ignore is not None:
        j = j.where(F.col("ref") != F.lit(ignore))
    return j


def soft_dice(pred_pixels: DataFrame, mask_pixels: DataFrame, labels: Sequence[int] = (1, 2, 3),
              smooth: float = 1e-5, batch_dice: bool = False, ignore: int | None = 4) -> DataFrame:
    """Soft Dice of saved probabilities per (run_id, label): mean of per-case
    values, or one value pooled over cases with ``batch_dice``."""
    j = _prob_joined(pred_pixels, mask_pixels, ignore)
    aggs = []
    for l in labels:
        p = F.element_at("probs", int(l) + 1).cast("double")
        y = (F.col("ref") == l).cast("double")
        aggs += [F.sum(p * y).alias(f"i{l}"), F.sum(p).alias(f"p{l}"), F.sum(y).alias(f"y{l}")]
    per_case = j.groupBy("run_id", "case_id").agg(*aggs)
    if batch_dice:
        per_case = per_case.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in per_case.columns
                                                    if c not in ("run_id", "case_id")])
    entries = []
    for l in labels:
        soft = (2 * F.col(f"i{l}") + smooth) / F.greatest(F.col(f"p{l}") + F.col(f"y{l}") + smooth, F.lit(1e-8))
        entries.append(F.struct(F.lit(int(l)).alias("label"), soft.alias("soft")))
    long = per_case.select("run_id", F.explode(F.array(*entries)).alias("e")).select("run_id", "e.*")
    return long.groupBy("run_id", "label").agg(F.avg("soft").alias("soft_dice"))


def pixel_losses(pred_pixels: DataFrame, mask_pixels: DataFrame, ignore: int | None = 4,
                 floor: float = 1e-8) -> DataFrame:
    """Per-pixel cross-entropy -ln(p[ref]) with p floored, for rows with probs."""
    j = _prob_joined(pred_pixels, mask_pixels, ignore)
    p = F.element_at("probs", F.col("ref") + 1).cast("double")
    return j.select("run_id", *PIXEL_KEY, (-F.log(F.greatest(p, F.lit(floor)))).alias("loss"))


def cross_entropy_mean(pred_pixels: DataFrame, mask_pixels: DataFrame, ignore: int | None = 4) -> DataFrame:
    """Mean cross-entropy per run_id (0 when a run has no pixel with probs)."""
    runs = pred_pixels.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows")).select("run_id")
    stats = (pixel_losses(pred_pixels, mask_pixels, ignore)
             .groupBy("run_id").agg(F.avg("loss").alias("ce"), F.count(F.lit(1)).alias("n")))
    return (runs.join(stats, "run_id", "left")
            .select("run_id", F.coalesce("ce", F.lit(0.0)).alias("ce"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def topk_hard_mean(pred_pixels: DataFrame, mask_pixels: DataFrame, k: float = 10.0,
                   ignore: int | None = 4) -> DataFrame:
    """Mean of the n = int(N*k/100) largest pixel losses per run (exact, without a global sort).

    Pixels are joined to the reference once; sizes, cuts and sums come from the
    counts of equal losses that the rank search stores."""
    from lamina.operators.quantiles import count_values, order_statistics

    losses = pixel_losses(pred_pixels, mask_pixels, ignore).select("run_id", "loss")
    counted = count_values(losses, ["run_id"], "loss")
    runs = pred_pixels.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows")).select("run_id")
    total = F.sum("_c")
    n = F.floor(total * F.lit(float(k)) / 100).cast("bigint")
    sizes = counted.groupBy("run_id").agg(total.alias("_total"), n.alias("n"))
    wanted = sizes.where(F.col("n") > 0).select("run_id", (F.col("_total") - F.col("n")).alias("rank"))
    cut = order_statistics(losses, ["run_id"], "loss", wanted, counted).select("run_id", F.col("value_at").alias("t"))
    above = F.col("_v") > F.col("t")
    res = (join_facts(counted, cut, "run_id", "left").groupBy("run_id", "t")
           .agg(n.alias("n"), F.sum(F.when(above, F.col("_v") * F.col("_c"))).alias("s_above"), F.sum(F.when(above, F.col("_c"))).alias("c_above"))
           .select("run_id", "n",
                   F.when(F.col("n") > 0,
                          (F.coalesce("s_above", F.lit(0.0))
                           + (F.col("n") - F.coalesce("c_above", F.lit(0))) * F.col("t")) / F.col("n"))
                   .alias("topk_ce")))
    return (runs.join(res, "run_id", "left")
            .select("run_id", "topk_ce", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


# Reference SQL (DuckDB dialect) of the evaluation jobs with their defaults
# (ignore label 4 of the skin descriptor).
_JOINED_SQL = """
SELECT p.run_id, p.split, p.case_id, p.label AS pred,
       CASE WHEN m.b > 0 THEN 3 WHEN m.g > 0 THEN 2 WHEN m.r > 0 THEN 1 ELSE 0 END AS ref
FROM pred_pixels p JOIN mask_pixels m ON m.case_id = p.case_id AND m.z = p.z AND m.y = p.y AND m.x = p.x
"""

CONFUSION_COUNTS_SQL = f"""
WITH j AS (SELECT * FROM ({_JOINED_SQL}) WHERE ref <> 4)
SELECT run_id, case_id, CAST(l.label AS INT) AS label,
       SUM(CASE WHEN ref = l.label AND pred = l.label THEN 1 ELSE 0 END) AS tp,
       SUM(CASE WHEN ref <> l.label AND pred = l.label THEN 1 ELSE 0 END) AS fp,
       SUM(CASE WHEN ref = l.label AND pred <> l.label THEN 1 ELSE 0 END) AS fn,
       SUM(CASE WHEN ref <> l.label AND pred <> l.label THEN 1 ELSE 0 END) AS tn
FROM j, (VALUES (0), (1), (2), (3)) l(label)
GROUP BY run_id, case_id, l.label
"""

ALL_RUNS_CASE_METRICS_SQL = f"""
WITH j AS (SELECT * FROM ({_JOINED_SQL}) WHERE ref <> 4),
     c AS (SELECT run_id, case_id, CAST(l.label AS INT) AS label,
                  SUM(CASE WHEN ref = l.label AND pred = l.label THEN 1 ELSE 0 END) AS tp,
                  SUM(CASE WHEN ref <> l.label AND pred = l.label THEN 1 ELSE 0 END) AS fp,
                  SUM(CASE WHEN ref = l.label AND pred <> l.label THEN 1 ELSE 0 END) AS fn,
                  SUM(CASE WHEN ref <> l.label AND pred <> l.label THEN 1 ELSE 0 END) AS tn
           FROM j, (VALUES (1), (2), (3)) l(label) GROUP BY run_id, case_id, l.label)
SELECT *, tp + fn AS n_ref, tp + fp AS n_pred,
       2.0 * tp / NULLIF(2 * tp + fp + fn, 0) AS dice, 1.0 * tp / NULLIF(tp + fp + fn, 0) AS iou
FROM c
"""

FIRST_RUN_EVALUATION_SQL = f"""
WITH j AS (SELECT * FROM ({_JOINED_SQL})
           WHERE ref <> 4 AND split = 'validation'
             AND run_id = (SELECT MIN(run_id) FROM model_runs WHERE dataset = 'Dataset801_Skin')),
     c AS (SELECT case_id, CAST(l.label AS INT) AS label,
                  SUM(CASE WHEN ref = l.label AND pred = l.label THEN 1 ELSE 0 END) AS tp,
                  SUM(CASE WHEN ref <> l.label AND pred = l.label THEN 1 ELSE 0 END) AS fp,
                  SUM(CASE WHEN ref = l.label AND pred <> l.label THEN 1 ELSE 0 END) AS fn,
                  SUM(CASE WHEN ref <> l.label AND pred <> l.label THEN 1 ELSE 0 END) AS tn
           FROM j, (VALUES (1), (2), (3)) l(label) GROUP BY case_id, l.label)
SELECT *, tp + fn AS n_ref, tp + fp AS n_pred,
       2.0 * tp / NULLIF(2 * tp + fp + fn, 0) AS dice, 1.0 * tp / NULLIF(tp + fp + fn, 0) AS iou
FROM c
"""

CLASS_MEANS_SQL = f"""
SELECT run_id, label, AVG(dice) AS dice, AVG(iou) AS iou, AVG(tp) AS tp, AVG(fp) AS fp, AVG(fn) AS fn,
       AVG(tn) AS tn, AVG(n_ref) AS n_ref, AVG(n_pred) AS n_pred
FROM ({ALL_RUNS_CASE_METRICS_SQL}) GROUP BY run_id, label
"""

FOREGROUND_MEAN_SQL = f"""
SELECT run_id,
       CASE WHEN COUNT(dice) = COUNT(*) THEN AVG(dice) END AS dice,
       CASE WHEN COUNT(iou) = COUNT(*) THEN AVG(iou) END AS iou
FROM ({CLASS_MEANS_SQL}) WHERE label > 0 GROUP BY run_id
"""

_LOSSES_SQL = """
SELECT p.run_id, -ln(GREATEST(CAST(p.probs[ref + 1] AS DOUBLE), 1e-8)) AS loss
FROM (SELECT p.*, CASE WHEN m.b > 0 THEN 3 WHEN m.g > 0 THEN 2 WHEN m.r > 0 THEN 1 ELSE 0 END AS ref
      FROM pred_pixels p JOIN mask_pixels m ON m.case_id = p.case_id AND m.z = p.z AND m.y = p.y AND m.x = p.x
      WHERE p.probs IS NOT NULL) p
WHERE ref <> 4
"""

CROSS_ENTROPY_MEAN_SQL = f"""
WITH j AS ({_LOSSES_SQL}), r AS (SELECT DISTINCT run_id FROM pred_pixels)
SELECT r.run_id, COALESCE(AVG(j.loss), 0.0) AS ce, COUNT(j.loss) AS n FROM r LEFT JOIN j USING (run_id)
GROUP BY r.run_id
"""

TOPK_HARD_MEAN_SQL = f"""
WITH j AS ({_LOSSES_SQL}),
     s AS (SELECT run_id, CAST(floor(COUNT(*) * 10.0 / 100) AS BIGINT) AS n FROM j GROUP BY run_id),
     rk AS (SELECT run_id, loss, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY loss DESC) AS rn FROM j),
     t AS (SELECT rk.run_id, AVG(loss) AS topk_ce FROM rk JOIN s USING (run_id) WHERE rn <= s.n GROUP BY rk.run_id),
     r AS (SELECT DISTINCT run_id FROM pred_pixels)
SELECT r.run_id, t.topk_ce, COALESCE(s.n, 0) AS n FROM r LEFT JOIN s USING (run_id) LEFT JOIN t USING (run_id)
"""

PSEUDO_DICE_SQL = f"""
WITH j AS (SELECT * FROM ({_JOINED_SQL}) WHERE ref <> 4 AND split = 'validation'),
     c AS (SELECT run_id, CAST(l.label AS INT) AS label,
                  SUM(CASE WHEN ref = l.label AND pred = l.label THEN 1 ELSE 0 END) AS tp,
                  SUM(CASE WHEN ref <> l.label AND pred = l.label THEN 1 ELSE 0 END) AS fp,
                  SUM(CASE WHEN ref = l.label AND pred <> l.label THEN 1 ELSE 0 END) AS fn
           FROM j, (VALUES (1), (2), (3)) l(label) GROUP BY run_id, l.label),
     d AS (SELECT run_id, label, 2.0 * tp / NULLIF(2 * tp + fp + fn, 0) AS dice FROM c)
SELECT * FROM d UNION ALL SELECT run_id, -1, AVG(dice) FROM d GROUP BY run_id
"""

SOFT_DICE_SQL = """
WITH j AS (SELECT p.run_id, p.case_id, p.probs,
                  CASE WHEN m.b > 0 THEN 3 WHEN m.g > 0 THEN 2 WHEN m.r > 0 THEN 1 ELSE 0 END AS ref
           FROM pred_pixels p JOIN mask_pixels m ON m.case_id = p.case_id AND m.z = p.z AND m.y = p.y AND m.x = p.x
           WHERE p.probs IS NOT NULL),
     c AS (SELECT run_id, case_id, CAST(l.label AS INT) AS label,
                  SUM(CAST(probs[l.label + 1] AS DOUBLE) * CAST(ref = l.label AS DOUBLE)) AS i,
                  SUM(CAST(probs[l.label + 1] AS DOUBLE)) AS p, SUM(CAST(ref = l.label AS DOUBLE)) AS y
           FROM j, (VALUES (1), (2), (3)) l(label) WHERE ref <> 4 GROUP BY run_id, case_id, l.label)
SELECT run_id, label, AVG((2 * i + 1e-5) / GREATEST(p + y + 1e-5, 1e-8)) AS soft_dice FROM c GROUP BY run_id, label
"""


def scores_by_region(pred_pixels: DataFrame, mask_pixels: DataFrame, image_meta: DataFrame, labels: Sequence[int],
                     ignore: int | None) -> DataFrame:
    """Mean Dice per canonical body region and label over the predictions of one
    model's folds.  Cases that two folds validated are left out."""
    folds = pred_pixels.select("run_id", "case_id").distinct().groupBy("case_id").agg(F.count("*").alias("folds"))
    scores = (case_metrics(pred_pixels, mask_pixels, ["run_id"], plain_classes(labels), ignore)
              .join(folds.where("folds = 1"), "case_id", "left_semi"))
    patient = F.lower(strip_blanks(F.col("patient")))
    sheet = (image_meta.where(F.col("case_id").isNotNull()).groupBy("case_id")
             .agg(F.min(F.struct(F.col("img_name").isNull(), "img_name", "region", patient.alias("patient"))).alias("image")).select("case_id", "image.region", "image.patient"))
    scored = F.col("dice").isNotNull()
    return (scores.join(sheet, "case_id", "left")
            .groupBy(canonical_region(F.col("region")).alias("region_canonical"), "label")
            .agg(F.count("dice").alias("n_cases"), F.count_distinct(F.when(scored, F.col("patient"))).alias("n_patients"),
                 F.avg("dice").alias("mean_dice")))
