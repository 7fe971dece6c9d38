"""Label-map jobs: RGB conversion, remapping, encodings, descriptor checks.

Each function takes ``(spark, root)``, reads the tables below ``root`` and
returns the job's result with its default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.jobs.defaults import REGION_DATASET, SKIN_DATASET, first_run
from lamina.operators import conversion as cv
from lamina.operators import labels as lb
from lamina.sources.tables import Tables

# Default label maps of the remapping jobs (old label -> new label).
SWAP_MAP = {0: 0, 1: 2, 2: 1}
STRICT_MAP = {0: 0, 1: 2, 2: 1, 3: 3}
IDENTITY_MAP = {1: 2, 2: 1}

PIXEL_COLS = ["case_id", "z", "y", "x", "label"]


def _run_pixels(t: Tables, run_id: int | None = None) -> DataFrame:
    run_id = first_run(t.model_runs) if run_id is None else run_id
    return t.pred_pixels.where(F.col("run_id") == run_id).select(*PIXEL_COLS)


def rgb_to_label(spark: SparkSession, root: str) -> DataFrame:
    """Integer label maps of all reference masks."""
    return lb.rgb_to_label(Tables(spark, root).mask_pixels)


def label_remap(spark: SparkSession, root: str) -> DataFrame:
    """First run's label maps through the swap map; unlisted labels become background."""
    return lb.label_remap(_run_pixels(Tables(spark, root)), SWAP_MAP)


def label_remap_strict(spark: SparkSession, root: str) -> DataFrame:
    """First run's label maps through a closed map; cases with unknown labels rejected."""
    return lb.label_remap_strict(_run_pixels(Tables(spark, root)), STRICT_MAP).result


def label_remap_identity(spark: SparkSession, root: str) -> DataFrame:
    """First run's label maps with only the listed labels rewritten."""
    return lb.label_remap_identity(_run_pixels(Tables(spark, root)), IDENTITY_MAP)


def split_binary_masks(spark: SparkSession, root: str) -> DataFrame:
    """One binary mask per foreground class of the first run's label maps."""
    t = Tables(spark, root)
    return lb.split_binary_masks(_run_pixels(t), lb.load_descriptor(t.label_dict, SKIN_DATASET))


def run_split_binary_masks(spark: SparkSession, root: str, out_dir: str, run_id: int | None = None) -> DataFrame:
    """Write one mask set per class name (partitioned by class and case)."""
    t = Tables(spark, root)
    masks = lb.split_binary_masks(_run_pixels(t, run_id), lb.load_descriptor(t.label_dict, SKIN_DATASET))
    masks.write.partitionBy("class_name").parquet(out_dir)
    return masks


def label_dict_check(spark: SparkSession, root: str) -> DataFrame:
    return lb.label_dict_check(Tables(spark, root).label_dict)


def label_sets(spark: SparkSession, root: str) -> DataFrame:
    return lb.label_sets(Tables(spark, root).label_dict)


def region_expand(spark: SparkSession, root: str) -> DataFrame:
    """Region memberships of every reference pixel under the region descriptor."""
    t = Tables(spark, root)
    return lb.region_expand(lb.rgb_to_label(t.mask_pixels), lb.load_descriptor(t.label_dict, REGION_DATASET))


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lb.one_hot(lb.rgb_to_label(t.mask_pixels), lb.load_descriptor(t.label_dict, SKIN_DATASET))


def argmax_label(spark: SparkSession, root: str) -> DataFrame:
    return lb.argmax_label(Tables(spark, root).pred_pixels)


def region_threshold_label(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lb.region_threshold_label(t.pred_pixels, lb.load_descriptor(t.label_dict, REGION_DATASET))


def label_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lb.label_inventory(lb.rgb_to_label(t.mask_pixels), lb.load_descriptor(t.label_dict, SKIN_DATASET))


def merge_binary_masks(spark: SparkSession, root: str) -> DataFrame:
    """Label maps rebuilt from one binary mask per class: the first run's
    maps split by class name and merged back (class ids by sorted name)."""
    t = Tables(spark, root)
    masks = lb.split_binary_masks(_run_pixels(t), lb.load_descriptor(t.label_dict, SKIN_DATASET))
    return lb.merge_binary_masks(masks)


# Reference SQL (DuckDB dialect) of the remapping jobs with the maps above,
# applied to the first run of the skin dataset.
_FIRST_RUN_SQL = """
SELECT case_id, z, y, x, label FROM pred_pixels
WHERE run_id = (SELECT MIN(run_id) FROM model_runs WHERE dataset = 'Dataset801_Skin')
"""

LABEL_REMAP_SWAP_SQL = f"""
SELECT case_id, z, y, x, CASE label WHEN 0 THEN 0 WHEN 1 THEN 2 WHEN 2 THEN 1 ELSE 0 END AS label
FROM ({_FIRST_RUN_SQL})
"""

LABEL_REMAP_STRICT_SQL = f"""
WITH p AS ({_FIRST_RUN_SQL})
SELECT case_id, z, y, x, CASE label WHEN 0 THEN 0 WHEN 1 THEN 2 WHEN 2 THEN 1 WHEN 3 THEN 3 END AS label
FROM p WHERE case_id NOT IN (SELECT case_id FROM p WHERE label NOT IN (0, 1, 2, 3))
"""

LABEL_REMAP_IDENTITY_SQL = f"""
SELECT case_id, z, y, x, CASE label WHEN 1 THEN 2 WHEN 2 THEN 1 ELSE label END AS label FROM ({_FIRST_RUN_SQL})
"""

# split by class then merged: class ids follow the sorted class names
MERGE_BINARY_MASKS_SQL = f"""
WITH n AS (SELECT label, CAST(ROW_NUMBER() OVER (ORDER BY name) AS INT) AS class_id FROM label_dict
           WHERE dataset = 'Dataset801_Skin' AND label IS NOT NULL AND label <> 0 AND name NOT IN ('background', 'ignore'))
SELECT p.case_id, p.z, p.y, p.x, COALESCE(n.class_id, 0) AS label
FROM ({_FIRST_RUN_SQL}) p LEFT JOIN n ON n.label = p.label
"""

REGION_EXPAND_SQL = """
WITH d AS (SELECT name AS region, COALESCE(members, [label]) AS members FROM label_dict
           WHERE dataset = 'Dataset802_SkinRegions' AND name NOT IN ('background', 'ignore')),
     l AS (SELECT case_id, z, y, x, CASE WHEN b > 0 THEN 3 WHEN g > 0 THEN 2 WHEN r > 0 THEN 1 ELSE 0 END AS label
           FROM mask_pixels)
SELECT case_id, z, y, x, region, list_contains(members, label) AS in_region FROM l, d
"""

SPLIT_BINARY_MASKS_SQL = f"""
WITH n AS (SELECT name, label FROM label_dict
           WHERE dataset = 'Dataset801_Skin' AND label IS NOT NULL AND label <> 0 AND name NOT IN ('background', 'ignore'))
SELECT p.case_id, p.z, p.y, p.x, n.name AS class_name, CAST(p.label = n.label AS INT) AS value
FROM ({_FIRST_RUN_SQL}) p, n
"""


def label_dict_project(spark: SparkSession, root: str) -> DataFrame:
    """Label descriptors after junction pixels were dropped and label 3 became 2."""
    return cv.label_dict_project(Tables(spark, root).label_dict, {1: 1, 3: 2})
