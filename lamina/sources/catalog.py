"""Parsing file listings and model directories into case and run tables.

The listing (``case_files``: path, size, time) is scanned once; everything is
``regexp_extract`` plus grouping per case, so a listing of millions of files
is an ordinary distributed aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_NAMES = {"Tr": "train", "Ts": "test"}


def _image_regex(dataset: str) -> str:
    return rf"^raw/{re.escape(dataset)}/images(Tr|Ts)/([^/]+)_(\d{{4}})\.nii\.gz$"


def _label_regex(dataset: str) -> str:
    return rf"^raw/{re.escape(dataset)}/labels(Tr|Ts)/([^/]+)\.nii\.gz$"


def _split_name(s: F.Column) -> F.Column:
    return F.when(s == "Tr", F.lit("train")).when(s == "Ts", F.lit("test"))


def image_files(case_files: DataFrame, dataset: str = "Dataset801_Skin") -> DataFrame:
    """(S, case, channel, path) for converted image channel files; shadow files left out."""
    rx = _image_regex(dataset)
    return (case_files.where(F.col("path").rlike(rx))
            .select(F.regexp_extract("path", rx, 1).alias("S"), F.regexp_extract("path", rx, 2).alias("case"),
                    F.regexp_extract("path", rx, 3).cast("int").alias("channel"), "path")
            .where(~F.col("case").startswith("._")))


def label_files(case_files: DataFrame, dataset: str = "Dataset801_Skin") -> DataFrame:
    """(S, case, path) for converted label files; shadow files left out."""
    rx = _label_regex(dataset)
    return (case_files.where(F.col("path").rlike(rx))
            .select(F.regexp_extract("path", rx, 1).alias("S"), F.regexp_extract("path", rx, 2).alias("case"), "path")
            .where(~F.col("case").startswith("._")))


def case_catalog(case_files: DataFrame, dataset: str = "Dataset801_Skin") -> DataFrame:
    """One row per converted case: split, channel numbers, image files, label file."""
    imgs = (image_files(case_files, dataset).groupBy("S", "case")
            .agg(F.array_sort(F.array_distinct(F.collect_list("channel"))).alias("channels"),
                 F.array_sort(F.collect_list("path")).alias("image_files")))
    labels = label_files(case_files, dataset).select("S", "case", F.col("path").alias("label_file"))
    return (imgs.join(labels, ["S", "case"], "left")
            .select(_split_name(F.col("S")).alias("split"), "case", "channels", "image_files", "label_file"))


def image_label_join(case_files: DataFrame, dataset: str = "Dataset801_Skin") -> DataFrame:
    """Cases whose image (channel 0000) or label file is missing on the other side."""
    imgs = image_files(case_files, dataset).where(F.col("channel") == 0).select("S", "case").distinct()
    labels = label_files(case_files, dataset).select("S", "case").distinct()
    both = imgs.withColumn("img", F.lit(True)).join(labels.withColumn("lab", F.lit(True)), ["S", "case"], "full")
    return (both.where(F.col("img").isNull() | F.col("lab").isNull())
            .select(_split_name(F.col("S")).alias("split"), "case",
                    F.when(F.col("lab").isNull(), F.lit("missing_label")).otherwise(F.lit("missing_image"))
                    .alias("problem")))


def prediction_status(case_files: DataFrame, model_dir: str, fold: int | str,
                      dataset: str = "Dataset801_Skin") -> DataFrame:
    """(case, is_input, is_output) for listed test inputs and exported
    predictions of one model fold; works on a static or a streaming listing."""
    rx = rf"^raw/{re.escape(dataset)}/imagesTs/(lcoct_\d{{12}})_0000\.nii\.gz$"
    prefix = f"{model_dir.rstrip('/')}/fold_{fold}/predictionsTs/"
    out_rx = rf"^{re.escape(prefix)}([^/]+)\.nii\.gz$"
    is_in = F.col("path").rlike(rx)
    is_out = F.col("path").rlike(out_rx)
    return (case_files.where(is_in | is_out)
            .select(F.when(is_in, F.regexp_extract("path", rx, 1)).otherwise(F.regexp_extract("path", out_rx, 1))
                    .alias("case"), is_in.alias("is_input"), is_out.alias("is_output")))


def pending_cases(status: DataFrame) -> DataFrame:
    """Cases listed as input and not yet as output."""
    per = status.groupBy("case").agg(F.max(F.col("is_input").cast("int")).alias("has_input"),
                                     F.max(F.col("is_output").cast("int")).alias("has_output"))
    return per.where((F.col("has_input") == 1) & (F.col("has_output") == 0)).select("case")


def predict_new_cases(case_files: DataFrame, model_dir: str, fold: int | str,
                      dataset: str = "Dataset801_Skin") -> DataFrame:
    """Test cases of a dataset without an exported prediction of the model's fold."""
    return pending_cases(prediction_status(case_files, model_dir, fold, dataset))


def model_path_parse(model_runs: DataFrame) -> DataFrame:
    """Split model directories into dataset, trainer, plans, configuration and fold."""
    parts = F.split(F.col("model_dir"), "/")
    ident = F.split(F.try_element_at(parts, F.lit(3)), "__")
    ok = F.coalesce(F.size(ident) == 3, F.lit(False)) & (F.size(parts) >= 3)
    fold_part = F.try_element_at(parts, F.lit(4))
    fold = F.when(fold_part.startswith("fold_"), F.expr("substring(try_element_at(split(model_dir, '/'), 4), 6)"))
    return model_runs.select(
        "run_id",
        F.try_element_at(parts, F.lit(2)).alias("dataset"),
        F.when(ok, F.try_element_at(ident, F.lit(1))).alias("trainer"),
        F.when(ok, F.try_element_at(ident, F.lit(2))).alias("plans"),
        F.when(ok, F.try_element_at(ident, F.lit(3))).alias("configuration"),
        fold.alias("fold"),
        ok.alias("ok"),
    )


def case_id_from_name(name: F.Column) -> F.Column:
    """'lcoct_<12 digits>' (optionally with _XXXX and an ending) -> BIGINT id."""
    return F.regexp_extract(name, r"lcoct_(\d{12})", 1).cast("bigint")


# Reference SQL (DuckDB dialect) of the listing jobs for Dataset801_Skin.
_IMG_RX = r"^raw/Dataset801_Skin/images(Tr|Ts)/([^/]+)_(\d{4})\.nii\.gz$"
_LAB_RX = r"^raw/Dataset801_Skin/labels(Tr|Ts)/([^/]+)\.nii\.gz$"

SKIN_CASE_CATALOG_SQL = f"""
WITH i AS (SELECT regexp_extract(path, '{_IMG_RX}', 1) AS s, regexp_extract(path, '{_IMG_RX}', 2) AS "case",
                  CAST(regexp_extract(path, '{_IMG_RX}', 3) AS INT) AS channel, path
           FROM case_files WHERE regexp_matches(path, '{_IMG_RX}')),
     l AS (SELECT regexp_extract(path, '{_LAB_RX}', 1) AS s, regexp_extract(path, '{_LAB_RX}', 2) AS "case", path
           FROM case_files WHERE regexp_matches(path, '{_LAB_RX}')),
     g AS (SELECT s, "case", list_sort(list(DISTINCT channel)) AS channels, list_sort(list(path)) AS image_files
           FROM i WHERE NOT starts_with("case", '._') GROUP BY s, "case")
SELECT CASE g.s WHEN 'Tr' THEN 'train' ELSE 'test' END AS split, g."case", channels, image_files,
       l.path AS label_file
FROM g LEFT JOIN l ON l.s = g.s AND l."case" = g."case"
"""

SKIN_IMAGE_LABEL_JOIN_SQL = f"""
WITH i AS (SELECT DISTINCT regexp_extract(path, '{_IMG_RX}', 1) AS s, regexp_extract(path, '{_IMG_RX}', 2) AS "case"
           FROM case_files WHERE regexp_matches(path, '{_IMG_RX}') AND regexp_extract(path, '{_IMG_RX}', 3) = '0000'),
     l AS (SELECT DISTINCT regexp_extract(path, '{_LAB_RX}', 1) AS s, regexp_extract(path, '{_LAB_RX}', 2) AS "case"
           FROM case_files WHERE regexp_matches(path, '{_LAB_RX}')),
     i2 AS (SELECT * FROM i WHERE NOT starts_with("case", '._')),
     l2 AS (SELECT * FROM l WHERE NOT starts_with("case", '._'))
SELECT CASE s WHEN 'Tr' THEN 'train' ELSE 'test' END AS split, "case", 'missing_label' AS problem
FROM (SELECT * FROM i2 EXCEPT SELECT * FROM l2)
UNION ALL
SELECT CASE s WHEN 'Tr' THEN 'train' ELSE 'test' END, "case", 'missing_image'
FROM (SELECT * FROM l2 EXCEPT SELECT * FROM i2)
"""

MODEL_PATH_PARSE_SQL = """
WITH p AS (SELECT run_id, string_split(model_dir, '/') AS parts,
                  string_split(string_split(model_dir, '/')[3], '__') AS ident FROM model_runs),
     q AS (SELECT *, COALESCE(len(ident) = 3, false) AND len(parts) >= 3 AS ok FROM p)
SELECT run_id, parts[2] AS dataset,
       CASE WHEN ok THEN ident[1] END AS trainer, CASE WHEN ok THEN ident[2] END AS plans,
       CASE WHEN ok THEN ident[3] END AS configuration,
       CASE WHEN starts_with(parts[4], 'fold_') THEN substr(parts[4], 6) END AS fold, ok
FROM q
"""

_TEST_IMG_RX = r"^raw/Dataset801_Skin/imagesTs/(lcoct_\d{12})_0000\.nii\.gz$"

# cases the first skin model's fold 0 has not predicted yet
FIRST_MODEL_PENDING_SQL = f"""
WITH m AS (SELECT 'results/Dataset801_Skin/' || trainer || '__' || plans || '__' || configuration AS d
           FROM model_runs WHERE dataset = 'Dataset801_Skin' ORDER BY run_id LIMIT 1),
     i AS (SELECT DISTINCT regexp_extract(path, '{_TEST_IMG_RX}', 1) AS "case"
           FROM case_files WHERE regexp_matches(path, '{_TEST_IMG_RX}'))
SELECT "case" FROM i
WHERE NOT EXISTS (SELECT 1 FROM case_files, m WHERE path = m.d || '/fold_0/predictionsTs/' || i."case" || '.nii.gz')
"""
