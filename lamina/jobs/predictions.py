"""Jobs on raw network outputs and on grid orientation.

Functions taking ``(spark, root)`` return the main result; ``run_*`` functions
write it with its reports to new folders below ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lamina.operators import logits as lg
from lamina.operators import orientation as ori
from lamina.sources.tables import Tables, by_case


def activation(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of every saved output, compared with those saved at prediction time."""
    t = Tables(spark, root)
    return lg.activation(t.logit_pixels, t.pred_pixels)


def run_activation(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the probabilities and the cases whose outputs are of another checkpoint."""
    activation(spark, root).write.parquet(f"{out_dir}/probabilities")
    rows = spark.read.parquet(f"{out_dir}/probabilities")
    lg.checkpoint_mismatches(rows).write.json(f"{out_dir}/other_checkpoint")
    return rows


def fold_logit_mean(spark: SparkSession, root: str) -> DataFrame:
    """One test prediction per model: the mean output of its folds."""
    t = Tables(spark, root)
    return lg.fold_logit_mean(t.logit_pixels, t.model_runs).merged


def run_fold_logit_mean(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the merged predictions and the cases that a member run lacks."""
    t = Tables(spark, root)
    found = lg.fold_logit_mean(t.logit_pixels, t.model_runs)
    found.merged.write.parquet(f"{out_dir}/merged")
    found.missing.write.json(f"{out_dir}/missing_members")


def merge_window_logits(spark: SparkSession, root: str) -> DataFrame:
    """One label map per image from the outputs of all windows, mirrored passes and folds."""
    return lg.merge_window_logits(Tables(spark, root).window_logits).pixels


def run_merge_window_logits(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the label maps, the pixels of a case side by side, and the rejected cases."""
    found = lg.merge_window_logits(Tables(spark, root).window_logits)
    maps = found.pixels.select("case_id", "z", "y", "x", "label")
    by_case(maps).write.parquet(f"{out_dir}/label_maps")
    found.rejected.write.json(f"{out_dir}/rejected")


def next_stage_labels(spark: SparkSession, root: str) -> DataFrame:
    """Validation outputs of the coarse stage as labels on the grid of the next stage."""
    return lg.labels_at_double_size(Tables(spark, root).logit_pixels.where("split = 'validation'"))


def run_next_stage_labels(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the label maps that the next stage reads with its images."""
    by_case(next_stage_labels(spark, root)).write.parquet(f"{out_dir}/next_stage_labels")


def reorient_grid(spark: SparkSession, root: str) -> DataFrame:
    """Images and masks with their axes along x, y and z of the scanner."""
    t = Tables(spark, root)
    pixels = ori.grid_files(t.image_pixels, t.mask_pixels)
    return ori.turn_grid(pixels, ori.turns(pixels, t.scan_orientation))


def run_reorient_grid(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the turned grids, their spacing, the turns (for the way back) and
    the files left as they are."""
    t = Tables(spark, root)
    pixels = ori.grid_files(t.image_pixels, t.mask_pixels)
    ori.turns(pixels, t.scan_orientation).write.parquet(f"{out_dir}/turns")
    turned = spark.read.parquet(f"{out_dir}/turns")
    ori.turn_grid(pixels, turned).write.parquet(f"{out_dir}/grids")
    ori.turned_spacing(t.case_geometry, turned).write.parquet(f"{out_dir}/spacing")
    turned.where("source is null").select(*ori.FILE).write.json(f"{out_dir}/left_as_they_are")
