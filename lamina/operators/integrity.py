"""Dataset integrity: the defects that make a converted case unusable for
planning, one verdict per case, and a dataset verdict with the first failing
cases per rule.

All checks are per-case aggregates (channels, NaN, extents, distinct labels)
over the pixel tables plus per-case geometry rows; they are combined by joins
on ``case_id`` with one row per case on every side.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamina.functions.columns import mask_label
from lamina.operators.quantiles import smallest_k

RULES = ("has_label", "n_channels", "nan_image", "shape_match", "spacing_ok", "bad_labels")
RTOL = 1e-5
ATOL = 1e-8


def _close(a: Column, b: Column, rtol: float = RTOL, atol: float = ATOL) -> Column:
    """Element-wise |a - b| <= atol + rtol * |b| over two arrays of equal size."""
    return (F.size(a) == F.size(b)) & F.forall(
        F.arrays_zip(a.alias("a"), b.alias("b")),
        lambda p: F.abs(p["a"] - p["b"]) <= F.lit(atol) + F.lit(rtol) * F.abs(p["b"]))


class Verdict(NamedTuple):
    cases: DataFrame     # one row per case
    summary: DataFrame   # one row per rule: failures, first failing cases
    ok: DataFrame        # one row: dataset_ok


def verify_dataset_integrity(image_pixels: DataFrame, mask_pixels: DataFrame, case_geometry: DataFrame,
                             allowed_labels: Sequence[int], first_failures: int = 5) -> Verdict:
    img = image_pixels.groupBy("case_id").agg(
        F.count_distinct("channel").cast("int").alias("n_channels"),
        F.max(F.isnan("value").cast("int")).cast("boolean").alias("nan_image"),
        F.count_distinct("z").alias("i_nz"), (F.max("y") + 1).alias("i_ny"), (F.max("x") + 1).alias("i_nx"))
    allowed = F.array(*[F.lit(int(v)) for v in sorted(set(allowed_labels))])
    msk = (mask_pixels.select("case_id", "z", "y", "x", mask_label().alias("label"))
           .groupBy("case_id").agg(
               F.count_distinct("z").alias("m_nz"), (F.max("y") + 1).alias("m_ny"), (F.max("x") + 1).alias("m_nx"),
               F.collect_set("label").alias("labels")))
    geo = case_geometry.dropDuplicates(["case_id", "file_role"])
    gi = geo.where(F.col("file_role") == "image").select(
        "case_id", F.col("spacing").alias("i_sp"), F.col("direction").alias("i_dir"))
    gl = geo.where(F.col("file_role") == "label").select(
        "case_id", F.col("spacing").alias("l_sp"), F.col("direction").alias("l_dir"), F.lit(True).alias("has_l"))
    j = img.join(msk, "case_id", "left").join(gi, "case_id", "left").join(gl, "case_id", "left")
    has_label = F.col("m_nz").isNotNull()
    shape_match = F.coalesce(has_label & (F.col("m_nz") == F.col("i_nz")) & (F.col("m_ny") == F.col("i_ny"))
                             & (F.col("m_nx") == F.col("i_nx")), F.lit(False))
    spacing_ok = F.coalesce(
        F.col("i_sp").isNotNull() & F.col("l_sp").isNotNull() & (F.size("i_sp") == 3) & (F.size("l_sp") == 3)
        & _close(F.col("i_sp"), F.col("l_sp")), F.lit(False))
    direction_ok = F.when(F.col("has_l").isNull(), F.lit(True)).otherwise(
        F.coalesce(_close(F.col("i_dir"), F.col("l_dir"), 0.0, 1e-5), F.lit(False)))
    bad = F.coalesce(F.array_sort(F.array_except(F.col("labels"), allowed)), F.array().cast("array<int>"))
    cases = j.select(
        "case_id", has_label.alias("has_label"), "n_channels", "nan_image", shape_match.alias("shape_match"),
        spacing_ok.alias("spacing_ok"), direction_ok.alias("direction_ok"), bad.alias("bad_labels"))
    cases = cases.withColumn("ok", F.col("has_label") & (F.col("n_channels") == 1) & ~F.col("nan_image")
                             & F.col("shape_match") & F.col("spacing_ok") & (F.size("bad_labels") == 0))
    fails = F.array(
        F.struct(F.lit("has_label").alias("rule"), (~F.col("has_label")).alias("failed")),
        F.struct(F.lit("n_channels").alias("rule"), (F.col("n_channels") != 1).alias("failed")),
        F.struct(F.lit("nan_image").alias("rule"), F.col("nan_image").alias("failed")),
        F.struct(F.lit("shape_match").alias("rule"), (~F.col("shape_match")).alias("failed")),
        F.struct(F.lit("spacing_ok").alias("rule"), (~F.col("spacing_ok")).alias("failed")),
        F.struct(F.lit("direction_ok").alias("rule"), (~F.col("direction_ok")).alias("failed")),
        F.struct(F.lit("bad_labels").alias("rule"), (F.size("bad_labels") > 0).alias("failed")))
    long = cases.select("case_id", F.explode(fails).alias("f")).select("case_id", "f.*").where("failed")
    counts = long.groupBy("rule").agg(F.count(F.lit(1)).alias("failures"))
    first = (smallest_k(long.withColumn("_quota", F.lit(first_failures).cast("bigint")), ["rule"], "case_id", "_quota",
                        ["case_id"])
             .groupBy("rule").agg(F.sort_array(F.collect_list("case_id")).alias("first_cases")))
    summary = counts.join(first, "rule")
    ok = cases.agg(F.coalesce(F.min(F.col("ok").cast("int")), F.lit(1)).cast("boolean").alias("dataset_ok"))
    return Verdict(cases, summary, ok)


# Reference SQL (DuckDB dialect) of the per-case verdict of the skin dataset.
VERIFY_SKIN_SQL = """
WITH img AS (SELECT case_id, CAST(COUNT(DISTINCT channel) AS INT) AS n_channels, bool_or(lower(CAST(value AS VARCHAR)) LIKE '%nan') AS nan_image,
                    COUNT(DISTINCT z) AS i_nz, MAX(y) + 1 AS i_ny, MAX(x) + 1 AS i_nx
             FROM image_pixels GROUP BY case_id),
     msk AS (SELECT case_id, COUNT(DISTINCT z) AS m_nz, MAX(y) + 1 AS m_ny, MAX(x) + 1 AS m_nx,
                    list_distinct(list(CASE WHEN b > 0 THEN 3 WHEN g > 0 THEN 2 WHEN r > 0 THEN 1 ELSE 0 END)) AS labels
             FROM mask_pixels GROUP BY case_id),
     gi AS (SELECT DISTINCT case_id, spacing AS i_sp, direction AS i_dir FROM case_geometry WHERE file_role = 'image'),
     gl AS (SELECT DISTINCT case_id, spacing AS l_sp, direction AS l_dir FROM case_geometry WHERE file_role = 'label'),
     allowed AS (SELECT list(DISTINCT v) AS al FROM (
                   SELECT label AS v FROM label_dict WHERE dataset = 'Dataset801_Skin' AND label IS NOT NULL
                   UNION ALL SELECT unnest(members) FROM label_dict WHERE dataset = 'Dataset801_Skin')),
     j AS (
       SELECT img.case_id, msk.case_id IS NOT NULL AS has_label, n_channels, nan_image,
              COALESCE(msk.m_nz = i_nz AND m_ny = i_ny AND m_nx = i_nx, false) AS shape_match,
              COALESCE(len(i_sp) = 3 AND len(l_sp) = 3
                       AND list_bool_and(list_transform(range(3),
                             lambda k: abs(i_sp[k + 1] - l_sp[k + 1]) <= 1e-8 + 1e-5 * abs(l_sp[k + 1]))), false) AS spacing_ok,
              CASE WHEN gl.case_id IS NULL THEN true
                   ELSE COALESCE(len(i_dir) = len(l_dir)
                                 AND list_bool_and(list_transform(range(len(i_dir)),
                                       lambda k: abs(i_dir[k + 1] - l_dir[k + 1]) <= 1e-5)), false) END AS direction_ok,
              COALESCE(list_sort(list_filter(msk.labels, lambda l: NOT list_contains(allowed.al, l))), []) AS bad_labels
       FROM img LEFT JOIN msk USING (case_id) LEFT JOIN gi USING (case_id) LEFT JOIN gl USING (case_id), allowed)
SELECT *, has_label AND n_channels = 1 AND NOT nan_image AND shape_match AND spacing_ok
          AND len(bad_labels) = 0 AS ok
FROM j
"""
