"""Evaluation jobs: scorecards, framework metrics, losses, model selection.

Functions taking ``(spark, root)`` read the tables below ``root`` and return
the job's main result with default parameters; ``run_*`` functions also
write the job's outputs (reports, rejects, summaries) to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.jobs.defaults import SKIN_DATASET, Model, first_model, first_run, probability_runs
from lamina.operators import evaluate as ev
from lamina.operators import scorecard as sc
from lamina.operators import selection as sel
from lamina.operators.labels import load_descriptor
from lamina.sources.tables import Tables, by_case


def _scorecard(t: Tables, model: Model | None = None) -> sc.Scorecard:
    model = model or first_model(t.model_runs)
    return sc.validation_scorecard(t.pred_pixels, t.mask_pixels, t.model_runs,
                                   model.trainer, model.plans, model.configuration, model.dataset)


def validation_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per-case and fold-macro Dice scorecard of the first skin model."""
    return _scorecard(Tables(spark, root)).scorecard


def run_scorecard(spark: SparkSession, root: str, out_dir: str, model: Model | None = None) -> sc.Scorecard:
    """Write the scorecard CSV (header, sorted) and the rejected cases."""
    card = _scorecard(Tables(spark, root), model)
    sc.write_scorecard(card.scorecard, f"{out_dir}/scorecard")
    card.rejects.coalesce(1).write.option("header", True).csv(f"{out_dir}/rejects")
    return card


def score_format(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard values as report text (percent, one decimal, N/A)."""
    return sc.score_format(validation_scorecard(spark, root))


def scorecard_gap(spark: SparkSession, root: str) -> DataFrame:
    """Test minus validation macro Dice per fold and class."""
    return sc.scorecard_gap(validation_scorecard(spark, root))


def _skin_descriptor(t: Tables):
    return load_descriptor(t.label_dict, SKIN_DATASET)


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """TP/FP/FN/TN per run, case and label 0..3, ignore-masked."""
    t = Tables(spark, root)
    d = _skin_descriptor(t)
    return ev.confusion_counts(t.pred_pixels, t.mask_pixels, d.plain_labels, d.ignore)


def _evaluation(t: Tables, run_id: int | None = None, split: str | None = "validation",
                lenient: bool = True) -> ev.Evaluation:
    d = _skin_descriptor(t)
    run_id = first_run(t.model_runs) if run_id is None else run_id
    pred = t.pred_pixels.where(F.col("run_id") == run_id)
    if split is not None:
        pred = pred.where(F.col("split") == split)
    return ev.evaluate(pred, t.mask_pixels, d.foreground, d.ignore, lenient=lenient)


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Framework evaluation of the first run's validation predictions, per case and label."""
    res = _evaluation(Tables(spark, root))
    return res.per_case.select("case_id", "label", "tp", "fp", "fn", "tn", "n_ref", "n_pred", "dice", "iou")


def run_evaluate_predictions(spark: SparkSession, root: str, out_dir: str, run_id: int | None = None,
                             split: str = "validation", lenient: bool = False) -> ev.Evaluation:
    """Evaluate one run and write the summary: per-case rows, per-label means,
    foreground mean.  Without ``lenient`` a predicted case lacking a reference fails the job."""
    res = _evaluation(Tables(spark, root), run_id, split, lenient)
    res.per_case.write.json(f"{out_dir}/metric_per_case")
    res.class_means.coalesce(1).write.json(f"{out_dir}/mean")
    res.foreground_mean.coalesce(1).write.json(f"{out_dir}/foreground_mean")
    return res


def _all_runs_per_case(t: Tables) -> DataFrame:
    d = _skin_descriptor(t)
    return ev.case_metrics(t.pred_pixels, t.mask_pixels, ["run_id"], ev.plain_classes(d.foreground), d.ignore)


def class_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every per-case metric per run and foreground label."""
    t = Tables(spark, root)
    return ev.class_means(_all_runs_per_case(t), ["run_id"])


def foreground_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean over foreground labels of the class means per run (NULL-propagating)."""
    return ev.foreground_mean(class_means(spark, root), ["run_id"])


def pseudo_dice(spark: SparkSession, root: str) -> DataFrame:
    """Pooled validation Dice per run and label, as training reports it."""
    t = Tables(spark, root)
    d = _skin_descriptor(t)
    val = t.pred_pixels.where(F.col("split") == "validation")
    return ev.pseudo_dice(val, t.mask_pixels, d.foreground, d.ignore)


def soft_dice(spark: SparkSession, root: str) -> DataFrame:
    """Soft Dice of saved probabilities per run and label (mean of case values)."""
    t = Tables(spark, root)
    d = _skin_descriptor(t)
    return ev.soft_dice(t.pred_pixels, t.mask_pixels, d.foreground, ignore=d.ignore)


def cross_entropy_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy of saved probabilities per run."""
    t = Tables(spark, root)
    return ev.cross_entropy_mean(t.pred_pixels, t.mask_pixels, _skin_descriptor(t).ignore)


def topk_hard_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the hardest 10 % pixel losses per run."""
    t = Tables(spark, root)
    return ev.topk_hard_mean(t.pred_pixels, t.mask_pixels, 10.0, _skin_descriptor(t).ignore)


def _cv(t: Tables, model: Model | None = None) -> sel.CrossValidation:
    model = model or first_model(t.model_runs)
    d = _skin_descriptor(t)
    return sel.accumulate_cv_results(t.pred_pixels, t.mask_pixels, t.model_runs, model.trainer, model.plans,
                                     model.configuration, d.foreground, d.ignore, dataset=model.dataset)


def accumulate_cv_results(spark: SparkSession, root: str) -> DataFrame:
    """Pooled five-fold validation scores of the first skin model."""
    return _cv(Tables(spark, root)).summary


def run_accumulate_cv_results(spark: SparkSession, root: str, out_dir: str,
                              model: Model | None = None) -> sel.CrossValidation:
    res = _cv(Tables(spark, root), model)
    res.summary.coalesce(1).write.json(f"{out_dir}/summary")
    res.rejects.coalesce(1).write.json(f"{out_dir}/rejects")
    return res


def find_best_configuration(spark: SparkSession, root: str) -> DataFrame:
    """Ranking of skin models and pair ensembles by cross-validated foreground Dice."""
    t = Tables(spark, root)
    d = _skin_descriptor(t)
    return sel.find_best_configuration(t.pred_pixels, t.mask_pixels, t.model_runs, d.foreground, d.ignore).ranking


def model_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble candidates: unordered pairs of complete models per dataset."""
    return sel.model_pairs(Tables(spark, root).model_runs)


def ensemble_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Mean probabilities and label over the validation predictions of the
    first fold of every skin model that saved probabilities: the members
    predicted the same held-out cases, so every pixel has all members."""
    t = Tables(spark, root)
    runs = probability_runs(t.model_runs)
    first_fold = (t.model_runs.where(F.col("run_id").isin(runs)).agg(F.min("fold").alias("f")).first()["f"])
    runs = [int(r["run_id"]) for r in t.model_runs.where(F.col("run_id").isin(runs) & (F.col("fold") == first_fold))
            .select("run_id").collect()]
    n_heads = len(_skin_descriptor(t).plain_labels)
    return sel.ensemble_predictions(t.pred_pixels, runs, "validation", n_heads).result


def run_ensemble_predictions(spark: SparkSession, root: str, out_dir: str, run_ids: list[int], split: str,
                             write_probabilities: bool = False) -> sel.Ensemble:
    """Write one label map per case (partitioned by case) and the missing members."""
    t = Tables(spark, root)
    n_heads = len(_skin_descriptor(t).plain_labels)
    res = sel.ensemble_predictions(t.pred_pixels, run_ids, split, n_heads)
    cols = ["case_id", "z", "y", "x", "label"] + (["probs"] if write_probabilities else [])
    by_case(res.result.select(*cols)).write.parquet(f"{out_dir}/labels")
    res.missing_members.write.json(f"{out_dir}/missing_members")
    return res


def scores_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Validation Dice of the first skin model per body region and label."""
    t = Tables(spark, root)
    m, d = first_model(t.model_runs), _skin_descriptor(t)
    runs = t.model_runs.where((F.col("dataset") == m.dataset) & (F.col("trainer") == m.trainer) & (F.col("plans") == m.plans)
                              & (F.col("configuration") == m.configuration) & F.col("fold").isin(*"01234"))
    pred = t.pred_pixels.where("split = 'validation'").join(runs.select("run_id").distinct(), "run_id", "left_semi")
    return ev.scores_by_region(pred, t.mask_pixels, t.image_meta, d.foreground, d.ignore)
