"""File-listing and run-metadata jobs: case catalogue, pending predictions,
model directories and result summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lamina.jobs.defaults import SKIN_DATASET, first_model
from lamina.operators import conversion as cv
from lamina.operators import results as rs
from lamina.sources import catalog as cat
from lamina.session import scratch_path
from lamina.sources.tables import Tables, stream_table
from lamina.streaming import new_cases


def case_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.case_catalog(Tables(spark, root).case_files)


def image_label_join(spark: SparkSession, root: str) -> DataFrame:
    return cat.image_label_join(Tables(spark, root).case_files)


def predict_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """Test cases the first skin model's fold 0 has not predicted yet."""
    t = Tables(spark, root)
    return cat.predict_new_cases(t.case_files, first_model(t.model_runs).directory, 0)


def model_path_parse(spark: SparkSession, root: str) -> DataFrame:
    return cat.model_path_parse(Tables(spark, root).model_runs)


def collect_results(spark: SparkSession, root: str) -> DataFrame:
    return rs.collect_results(Tables(spark, root).model_runs)


def summarize_results(spark: SparkSession, root: str) -> DataFrame:
    return rs.summarize_results(Tables(spark, root).model_runs)


def run_summarize_results(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the wide summary (one column per dataset and configuration) as CSV."""
    wide = rs.summarize_results_wide(summarize_results(spark, root))
    wide.coalesce(1).write.option("header", True).csv(out_dir)
    return wide


def benchmark_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fastest epoch per GPU for the software setup with the most records."""
    bench = Tables(spark, root).bench_records
    return rs.benchmark_summary(bench, *rs.most_common_setup(bench))


def run_benchmark_summary(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the GPU-by-column report with 'MISSING' filler as CSV."""
    report = rs.benchmark_report(benchmark_summary(spark, root))
    report.coalesce(1).write.option("header", True).csv(out_dir)
    return report


def stream_new_cases(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Test cases the first skin model's fold 0 has not predicted yet, kept by
    a stream over the file listing (state in ``folder``, new unless given)."""
    t = Tables(spark, root)
    folder = folder or scratch_path(spark, "new-cases")
    return new_cases.stream_new_cases(spark, stream_table(spark, root, "case_files"),
                                      first_model(t.model_runs).directory, 0, folder)


def source_filter_convert(spark: SparkSession, root: str) -> DataFrame:
    """All source images with the names they get in the converted dataset."""
    return cv.source_filter_convert(Tables(spark, root).case_files, SKIN_DATASET).chosen


def run_source_filter_convert(spark: SparkSession, root: str, out_dir: str, **choice) -> None:
    """Write the list of files to convert and the masks without a source image."""
    found = cv.source_filter_convert(Tables(spark, root).case_files, SKIN_DATASET, **choice)
    found.chosen.write.json(f"{out_dir}/to_convert")
    found.masks_alone.write.json(f"{out_dir}/masks_without_image")


def fold_file_mapping(spark: SparkSession, root: str) -> DataFrame:
    """The fold and file of each model's saved probabilities per case."""
    return cv.fold_file_mapping(Tables(spark, root).case_files, SKIN_DATASET).files


def run_fold_file_mapping(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the mapping, the cases in several folds and those missing from a model."""
    found = cv.fold_file_mapping(Tables(spark, root).case_files, SKIN_DATASET)
    found.files.write.parquet(f"{out_dir}/fold_files")
    found.rejected.write.json(f"{out_dir}/in_several_folds")
    spark.read.parquet(f"{out_dir}/fold_files").where("fold is null").select("case", "model").write.json(f"{out_dir}/missing")
