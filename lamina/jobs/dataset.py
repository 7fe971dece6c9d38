"""Dataset preparation jobs: patient metadata, canonical regions and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.operators import metadata as md
from lamina.operators import splits as sp
from lamina.sources.tables import Tables


def region_canonical(spark: SparkSession, root: str) -> DataFrame:
    return md.region_canonical(Tables(spark, root).image_meta)


def patient_metadata(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return md.patient_metadata(t.image_meta, t.mask_pixels)


def metadata_left_join(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return md.metadata_left_join(t.image_meta, md.patient_metadata(t.image_meta, t.mask_pixels))


def _holdout(patients: DataFrame) -> DataFrame:
    return sp.stratified_holdout(patients.where(F.col("label_all")), "patient_id", "region_canonical",
                                 0.25, sp.HOLDOUT_SEED)


def stratified_holdout(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the fully labelled patient-regions held out, stratified by body area."""
    return _holdout(patient_metadata(spark, root))


def stratified_kfold(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five stratified folds over labelled training patient-regions; unlabelled ones always train."""
    patients = patient_metadata(spark, root)
    hold = _holdout(patients)
    train = hold.where(F.col("split") == "train").select("patient_id", "region_canonical")
    unlabelled = patients.where(~F.col("label_all")).select("patient_id")
    return sp.stratified_kfold(train, unlabelled, "patient_id", "region_canonical", k, sp.HOLDOUT_SEED)


def group_kfold(spark: SparkSession, root: str) -> DataFrame:
    """Five folds over cases, all images of a patient in one fold."""
    return sp.group_kfold(Tables(spark, root).image_meta, "case_id", "patient", 5, sp.KFOLD_SEED)


def kfold_random(spark: SparkSession, root: str) -> DataFrame:
    return sp.kfold_random(Tables(spark, root).mask_pixels, "case_id", 5, sp.KFOLD_SEED)


def holdout_70_30(spark: SparkSession, root: str) -> DataFrame:
    return sp.holdout(Tables(spark, root).mask_pixels, "case_id", 0.7, sp.KFOLD_SEED)


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sp.split_leakage(t.pred_pixels, t.model_runs)


def cross_domain_splits(spark: SparkSession, root: str) -> DataFrame:
    """Per-device hold-out splits and one mixed split over the imaged cases."""
    t = Tables(spark, root)
    imaged = t.image_pixels.select("case_id").distinct()
    cases = t.image_meta.select("case_id", "patient", "device").join(imaged, "case_id", "left_semi")
    return sp.cross_domain_splits(cases)


def prepare_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Case table of the converted dataset: every imaged case with its patient
    metadata and its split ('test' for held-out patient-regions, else 'train'),
    and whether it has a reference mask."""
    t = Tables(spark, root)
    patients = md.patient_metadata(t.image_meta, t.mask_pixels)
    test_ids = _holdout(patients).where(F.col("split") == "test").select("patient_id")
    sheet = md.metadata_left_join(t.image_meta.dropDuplicates(["img_name"]), patients)
    imaged = t.image_pixels.select("case_id").distinct()
    masked = t.mask_pixels.select("case_id").distinct().withColumn("has_mask", F.lit(True))
    cases = sheet.join(imaged, "case_id", "left_semi").join(masked, "case_id", "left")
    split = F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    return (cases.join(test_ids.withColumn("_test", F.lit(True)), "patient_id", "left")
            .select("case_id", "img_name", "patient_id", "region_canonical", "label_all",
                    split.alias("split"), F.coalesce("has_mask", F.lit(False)).alias("has_mask"))
            .withColumn("split", F.coalesce("split", F.lit("train"))))


def split_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation cases of folds 0 to 5 and of 'all'."""
    return sp.split_fallback(Tables(spark, root).mask_pixels, "case_id", [*range(6), "all"])


def split_files_equal(spark: SparkSession, root: str) -> DataFrame:
    """Whether pairs of models were validated on the same cases, fold by fold."""
    t = Tables(spark, root)
    return sp.split_files_equal(t.pred_pixels, t.model_runs)
