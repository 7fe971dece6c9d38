"""Choosing files for conversion and finding saved predictions in the file listing."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamina.functions.columns import int_map


class Conversion(NamedTuple):
    chosen: DataFrame          # case, split, image_source, image_target, label_target
    masks_alone: DataFrame     # path of masks without a source image


def source_filter_convert(case_files: DataFrame, dataset: str, ranges: Sequence[tuple[int, int]] | None = None,
                          skip: Collection[str] = ()) -> Conversion:
    """Source images to convert and the names they get.

    An image is chosen if its number lies in one of the inclusive ``ranges``
    (all without any given) and its name is not in ``skip``.  Images with a mask
    are for training, the others for testing.
    """
    name = r"(lcoct_[0-9]{12})\.png\z"
    image, mask = (F.regexp_extract("path", rf"\Asource/{folder}/{name}", 1) for folder in ("imgs", "masks"))
    files = (case_files.select(F.greatest(image, mask).alias("case"), (image != "").alias("image"), (mask != "").alias("mask"))
             .where("case != ''").groupBy("case").agg(F.max("image").alias("image"), F.max("mask").alias("mask")))
    wanted = F.lit(True)
    if ranges is not None:
        number = F.substring("case", 7, 12).cast("long")
        wanted = F.lit(False)
        for low, high in ranges:
            wanted = wanted | number.between(low, high)
    chosen = files.where(F.col("image") & wanted & ~F.col("case").isin(*skip))
    target = lambda folder, ending: F.concat(F.lit(f"raw/{dataset}/{folder}/"), "case", F.lit(ending))
    rows = chosen.select(
        "case", F.when(F.col("mask"), "train").otherwise("test").alias("split"),
        F.concat(F.lit("source/imgs/"), "case", F.lit(".png")).alias("image_source"),
        F.when(F.col("mask"), target("imagesTr", "_0000.nii.gz")).otherwise(target("imagesTs", "_0000.nii.gz")).alias("image_target"),
        F.when(F.col("mask"), target("labelsTr", ".nii.gz")).alias("label_target"))
    alone = files.where(~F.col("image")).select(F.concat(F.lit("source/masks/"), "case", F.lit(".png")).alias("path"))
    return Conversion(rows, alone)


class FoldFiles(NamedTuple):
    files: DataFrame      # case, model, fold, path; fold and path NULL where the model lacks the case
    rejected: DataFrame   # case, model, folds: cases in several folds of a model


def fold_file_mapping(case_files: DataFrame, dataset: str) -> FoldFiles:
    """The fold of each model that holds the saved probabilities of a case."""
    pattern = rf"\Aresults/{dataset}/([^/]+)/fold_([0-4])/validation/([^/]+)\.npz\z"
    part = lambda i: F.regexp_extract("path", pattern, i)
    saved = (case_files.select("path", part(1).alias("model"), part(2).alias("fold"), part(3).alias("case")).where("model != ''")
             .groupBy("case", "model").agg(F.sort_array(F.collect_set(F.col("fold").cast("int"))).alias("folds"), F.min("path").alias("path")))
    # The list of models is as short as the list of trained configurations.
    models = saved.select(F.sort_array(F.collect_set("model"))).scalar()
    grid = saved.select("case").distinct().select("case", F.explode(models).alias("model"))
    found = grid.join(saved, ["case", "model"], "left")
    files = found.where(F.col("folds").isNull() | (F.size("folds") == 1)).select("case", "model", F.get("folds", F.lit(0)).alias("fold"), "path")
    return FoldFiles(files, saved.where(F.size("folds") > 1).select("case", "model", "folds"))


def label_dict_project(label_dict: DataFrame, mapping: Mapping[int, int]) -> DataFrame:
    """Descriptors after their label images were renumbered by ``mapping``: every
    dataset has a background, unmapped labels and regions are gone."""
    background = label_dict.select("dataset", F.lit("background").alias("name"), F.lit(0).alias("label"))
    kept = (label_dict.where(F.col("members").isNull() & (F.col("name") != "background"))
            .select("dataset", "name", F.try_element_at(int_map(mapping), F.col("label")).alias("label")).where("label is not null"))
    return background.union(kept).distinct()
