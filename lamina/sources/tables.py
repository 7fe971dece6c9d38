"""Reading the project tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "image_meta", "case_files", "case_geometry", "image_pixels", "mask_pixels",
    "pred_pixels", "model_runs", "epoch_log", "bench_records", "label_dict",
    "plan_configs", "scan_orientation", "logit_pixels", "window_logits",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy reader of one table below ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables below one folder: ``Tables(spark, root).pred_pixels``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def by_case(pixels: DataFrame) -> DataFrame:
    """Pixels in the order to store them: those of a case lie in few files, side
    by side, and a huge case is spread over several."""
    return pixels.repartitionByRange("case_id", "z", "y").sortWithinPartitions("case_id", "z", "y", "x")


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming reader of one table.  A table stored as a folder is watched as
    a folder; a table stored as one file is watched through its parent folder
    with a file-name filter, so files written later under that name are read too."""
    path = table_path(root, name)
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, base = path.rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(parent or ".")


METADATA_CSV_SCHEMA = "img_name STRING, patient STRING, region STRING"


def read_metadata_csv(spark: SparkSession, path: str, schema: str = METADATA_CSV_SCHEMA) -> DataFrame:
    """Per-image metadata sheet exported as CSV with a header, read with an
    explicit schema (no inference pass over the files)."""
    return spark.read.schema(schema).option("header", True).csv(path)


def read_summary_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Evaluation summaries written as JSON lines (per-case rows, label means)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)
