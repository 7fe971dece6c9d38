"""Result tables over training runs and benchmark records.

These read run metadata (one row per run or benchmark record), so they are
plain aggregations; pivots use value lists read from the same metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamina.functions.columns import nan_to_null
from lamina.operators.evaluate import strict_mean



def collect_results(model_runs: DataFrame, folds: Sequence[int] = (0, 1, 2, 3, 4)) -> DataFrame:
    """One row per (dataset, trainer, plans, configuration): stored validation
    score per fold, their mean (missing folds skipped) and how many there are."""
    keys = ["dataset", "trainer", "plans", "configuration"]
    score = nan_to_null("val_fg_dice")
    per_fold = [F.max(F.when(F.col("fold") == str(f), score)).alias(f"fold_{f}") for f in folds]
    wide = model_runs.groupBy(*keys).agg(*per_fold)
    fold_cols = [F.col(f"fold_{f}") for f in folds]
    present = F.array(*fold_cols)
    n = F.size(F.filter(present, lambda v: v.isNotNull()))
    total = F.aggregate(F.filter(present, lambda v: v.isNotNull()), F.lit(0.0), lambda acc, v: acc + v)
    return wide.select(*keys, *[f"fold_{f}" for f in folds],
                       F.when(n > 0, total / n).alias("mean_score"), n.cast("int").alias("n_folds"))


def summarize_results(model_runs: DataFrame, folds: Sequence[int] = (0, 1, 2, 3, 4)) -> DataFrame:
    """Long form of the wide summary: one value per (trainer, plans, column),
    column = '<3-digit dataset id>_<configuration>', strict about missing folds,
    plus column 'mean' per row (NULL if any cell is NULL)."""
    wanted = [str(f) for f in folds]
    runs = model_runs.where(F.col("fold") != "all").select(
        "trainer", "plans", "fold", nan_to_null("val_fg_dice").alias("v"),
        F.concat(F.regexp_extract("dataset", r"Dataset(\d{3})", 1), F.lit("_"), F.col("configuration")).alias("column"))
    cells = runs.groupBy("trainer", "plans", "column").agg(
        *[F.max(F.when(F.col("fold") == f, F.col("v"))).alias(f"f{f}") for f in wanted])
    vals = F.array(*[F.col(f"f{f}") for f in wanted])
    cells = cells.select("trainer", "plans", "column",
                         F.when(F.size(F.filter(vals, lambda v: v.isNull())) == 0,
                                F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / len(wanted)).alias("value"))
    # full grid: every (trainer, plans) row gets every column, missing cells NULL
    columns = [r["column"] for r in runs.select("column").distinct().orderBy("column").collect()]
    wide = cells.groupBy("trainer", "plans").pivot("column", columns).agg(F.first("value"))
    if not columns:
        return cells.select("trainer", "plans", "column", "value")
    long = wide.unpivot(["trainer", "plans"], columns, "column", "value")
    means = long.groupBy("trainer", "plans").agg(F.lit("mean").alias("column"), strict_mean("value").alias("value"))
    return long.unionByName(means)


def summarize_results_wide(summary_long: DataFrame) -> DataFrame:
    """Wide table for the report: one column per dataset and configuration plus 'mean'."""
    columns = [r["column"] for r in summary_long.select("column").distinct().orderBy("column").collect()]
    return summary_long.groupBy("trainer", "plans").pivot("column", columns).agg(F.first("value"))


def benchmark_summary(bench_records: DataFrame, num_gpus: int, cudnn_version: int, torch_version: str) -> DataFrame:
    """Fastest epoch per (dataset, trainer, plans, configuration, gpu_name) for one
    software setup, rounded half-to-even to 2 decimals."""
    keys = ["dataset", "trainer", "plans", "configuration"]
    rows = bench_records.where((F.col("num_gpus") == num_gpus) & (F.col("cudnn_version") == cudnn_version)
                               & (F.col("torch_version") == torch_version))
    fastest = (rows.groupBy(*keys, "gpu_name")
               .agg(F.bround(F.min(nan_to_null("fastest_epoch")), 2).alias("fastest")))
    alive = fastest.groupBy(*keys).agg(F.count("fastest").alias("_n")).where(F.col("_n") > 0).drop("_n")
    return fastest.join(alive, keys, "left_semi")


def benchmark_report(summary: DataFrame) -> DataFrame:
    """GPU names as columns, 'MISSING' where a GPU has no result."""
    keys = ["dataset", "trainer", "plans", "configuration"]
    gpus = [r["gpu_name"] for r in summary.select("gpu_name").distinct().orderBy("gpu_name").collect()]
    wide = summary.groupBy(*keys).pivot("gpu_name", gpus).agg(F.first("fastest"))
    return wide.select(*keys, *[F.coalesce(F.col(f"`{g}`").cast("string"), F.lit("MISSING")).alias(g) for g in gpus])


def most_common_setup(bench_records: DataFrame) -> tuple[int, int, str]:
    """(num_gpus, cudnn_version, torch_version) with the most records (ties: smallest values)."""
    row = (bench_records.groupBy("num_gpus", "cudnn_version", "torch_version").count()
           .orderBy(F.col("count").desc(), "num_gpus", "cudnn_version", "torch_version").first())
    return int(row["num_gpus"]), int(row["cudnn_version"]), str(row["torch_version"])


def trainer_config_cross(trainers: DataFrame, plans: DataFrame, configurations: DataFrame) -> DataFrame:
    """Every (trainer, plans, configuration) combination to collect results
    for.  The three inputs are short lists of names (a handful of rows each),
    so the cross product is tiny."""
    return trainers.crossJoin(plans).crossJoin(configurations)


# Reference SQL (DuckDB dialect): stored scores per model and fold.
COLLECT_RESULTS_SQL = """
WITH f AS (SELECT dataset, trainer, plans, configuration, fold,
                  CASE WHEN lower(CAST(val_fg_dice AS VARCHAR)) LIKE '%nan' THEN NULL ELSE val_fg_dice END AS v
           FROM model_runs),
     w AS (SELECT dataset, trainer, plans, configuration,
                  MAX(CASE WHEN fold = '0' THEN v END) AS fold_0, MAX(CASE WHEN fold = '1' THEN v END) AS fold_1,
                  MAX(CASE WHEN fold = '2' THEN v END) AS fold_2, MAX(CASE WHEN fold = '3' THEN v END) AS fold_3,
                  MAX(CASE WHEN fold = '4' THEN v END) AS fold_4
           FROM f GROUP BY dataset, trainer, plans, configuration)
SELECT *, (COALESCE(fold_0, 0) + COALESCE(fold_1, 0) + COALESCE(fold_2, 0) + COALESCE(fold_3, 0) + COALESCE(fold_4, 0))
          / NULLIF(CAST(fold_0 IS NOT NULL AS INT) + CAST(fold_1 IS NOT NULL AS INT) + CAST(fold_2 IS NOT NULL AS INT)
                   + CAST(fold_3 IS NOT NULL AS INT) + CAST(fold_4 IS NOT NULL AS INT), 0) AS mean_score,
       CAST(CAST(fold_0 IS NOT NULL AS INT) + CAST(fold_1 IS NOT NULL AS INT) + CAST(fold_2 IS NOT NULL AS INT)
            + CAST(fold_3 IS NOT NULL AS INT) + CAST(fold_4 IS NOT NULL AS INT) AS INT) AS n_folds
FROM w
"""

SUMMARIZE_RESULTS_SQL = r"""
WITH r AS (SELECT trainer, plans, fold,
                  CASE WHEN lower(CAST(val_fg_dice AS VARCHAR)) LIKE '%nan' THEN NULL ELSE val_fg_dice END AS v,
                  regexp_extract(dataset, 'Dataset(\d{3})', 1) || '_' || configuration AS "column"
           FROM model_runs WHERE fold <> 'all'),
     tp AS (SELECT DISTINCT trainer, plans FROM r),
     cols AS (SELECT DISTINCT "column" FROM r),
     cells AS (SELECT trainer, plans, "column",
                      MAX(CASE WHEN fold = '0' THEN v END) AS f0, MAX(CASE WHEN fold = '1' THEN v END) AS f1,
                      MAX(CASE WHEN fold = '2' THEN v END) AS f2, MAX(CASE WHEN fold = '3' THEN v END) AS f3,
                      MAX(CASE WHEN fold = '4' THEN v END) AS f4
               FROM r GROUP BY trainer, plans, "column"),
     g AS (SELECT tp.trainer, tp.plans, cols."column", (f0 + f1 + f2 + f3 + f4) / 5 AS value
           FROM tp CROSS JOIN cols LEFT JOIN cells ON cells.trainer = tp.trainer AND cells.plans = tp.plans
                AND cells."column" = cols."column")
SELECT * FROM g
UNION ALL
SELECT trainer, plans, 'mean', CASE WHEN COUNT(value) = COUNT(*) THEN AVG(value) END FROM g GROUP BY trainer, plans
"""

BENCHMARK_SUMMARY_SQL = """
WITH s AS (SELECT num_gpus, cudnn_version, torch_version FROM bench_records
           GROUP BY num_gpus, cudnn_version, torch_version
           ORDER BY COUNT(*) DESC, num_gpus, cudnn_version, torch_version LIMIT 1),
     r AS (SELECT b.* FROM bench_records b JOIN s USING (num_gpus, cudnn_version, torch_version)),
     f AS (SELECT dataset, trainer, plans, configuration, gpu_name,
                  round_even(MIN(CASE WHEN lower(CAST(fastest_epoch AS VARCHAR)) LIKE '%nan' THEN NULL
                                      ELSE fastest_epoch END), 2) AS fastest
           FROM r GROUP BY dataset, trainer, plans, configuration, gpu_name)
SELECT * FROM f WHERE (dataset, trainer, plans, configuration) IN
    (SELECT dataset, trainer, plans, configuration FROM f GROUP BY ALL HAVING COUNT(fastest) > 0)
"""
