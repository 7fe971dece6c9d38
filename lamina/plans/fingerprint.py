"""Dataset fingerprint and the planning decisions derived from it: foreground
intensity statistics, crop ratio, target spacing, resampled shapes, the
separate-axis decision and the axis order.

Per-case facts (shape, spacing, box) are small tables with one row per case.
Exact percentiles go through ``quantiles.percentiles`` (ranks found digit by digit), never
through a single-task sort, so a channel holding all pixels of a large dataset
is still split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lamina.functions.columns import mask_label
from lamina.functions.joins import deal_pixels, grouped_in_tasks_for, join_facts, join_pixels
from lamina.operators.grid import nonzero_bbox
from lamina.operators.quantiles import count_values, counted_percentiles, percentiles

ANISO = 3.0
STAT_PROBS = (0.5, 0.005, 0.995)
STAT_NAMES = ("median", "p00_5", "p99_5")
HIST_BINS = 16384


def foreground_values(image_pixels: DataFrame, mask_pixels: DataFrame, with_position: bool = False) -> DataFrame:
    """Image values at pixels whose reference label is > 0; NaN values dropped."""
    place, rows = ["case_id", "z", "y", "x"], image_pixels.count()
    fg = mask_pixels.where(mask_label() > 0).select(*place)
    pos = ["z", "y", "x"] if with_position else []
    return (join_pixels(deal_pixels(image_pixels, rows, place), deal_pixels(fg, rows, place), place, "left_semi")
            .where(~F.isnan("value"))
            .select("case_id", "channel", *pos, F.col("value").cast("double").alias("value")))


def _with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_all", F.lit(0))


def _counted_foreground(image_pixels: DataFrame, mask_pixels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Foreground values with their counts.  Counting takes -0.0 for 0.0, so
    ``as_stored`` keeps the value with its sign."""
    with grouped_in_tasks_for(image_pixels.sparkSession, image_pixels.count()):
        return count_values(foreground_values(image_pixels, mask_pixels), keys, "value", F.min("value").alias("as_stored"))


def _counted_moments(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number, mean, min and max of counted values, so that the pixels are joined only once."""
    known = F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")))
    return counted.groupBy(*keys).agg(F.sum("_c").alias("n"), (F.sum(F.col("_v") * F.col("_c")) / known).alias("mean"),
                                      F.min("as_stored").alias("min"), F.max("as_stored").alias("max"))


def fg_stats_case(image_pixels: DataFrame, mask_pixels: DataFrame) -> DataFrame:
    """n_fg, mean, median, min, max and the 0.5 / 99.5 percentiles of the
    foreground values of each case and channel (NULL statistics when n_fg = 0)."""
    keys = ["case_id", "channel"]
    counted = _counted_foreground(image_pixels, mask_pixels, keys)
    basic = _counted_moments(counted, keys).withColumnRenamed("n", "n_fg")
    pct = counted_percentiles(counted, keys, STAT_PROBS, STAT_NAMES)
    all_keys = image_pixels.select(*keys).distinct()
    return (all_keys.join(basic, keys, "left").join(pct, keys, "left")
            .select(*keys, F.coalesce("n_fg", F.lit(0)).cast("bigint").alias("n_fg"), "mean", "median",
                    "min", "max", "p00_5", "p99_5"))


def foreground_intensity_stats(image_pixels: DataFrame, mask_pixels: DataFrame) -> DataFrame:
    """Pooled foreground statistics per channel over all cases."""
    counted = _counted_foreground(image_pixels, mask_pixels, ["channel"])
    basic = _counted_moments(counted, ["channel"])
    spread = (join_facts(counted, basic.select("channel", "mean"), "channel").where("_v is not null").groupBy("channel")
              .agg(F.sqrt(F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("mean"), F.lit(2))) / F.sum("_c")).alias("std")))
    basic = basic.join(spread, "channel", "left")
    pct = counted_percentiles(counted, ["channel"], STAT_PROBS, STAT_NAMES)
    return basic.join(pct, "channel").select("channel", "n", "mean", "std", "median", "min", "max",
                                             "p00_5", "p99_5")


def channel_fingerprint(image_pixels: DataFrame, mask_pixels: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Statistics of the mixture in which every case with foreground weighs the same.

    Mean and std are exact mixture moments (mean of case means; mean of case
    second moments minus the squared mean).  Min and max are exact.
    Percentiles come from a weighted histogram with ``bins`` equal-width bins
    per channel (each value weighs 1 / (cases * case count)), linearly
    interpolated inside the bin, so the error is below one bin width."""
    vals = foreground_values(image_pixels, mask_pixels)
    per_case = vals.groupBy("case_id", "channel").agg(
        F.count(F.lit(1)).alias("n_c"), F.avg("value").alias("m_c"), F.avg(F.col("value") * F.col("value")).alias("q_c"))
    moments = per_case.groupBy("channel").agg(
        F.count(F.lit(1)).alias("k"), F.avg("m_c").alias("mean"), F.avg("q_c").alias("_q"))
    rng = vals.groupBy("channel").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    width = F.greatest(F.col("max") - F.col("min"), F.lit(1e-300))
    b = F.least(F.floor((F.col("value") - F.col("min")) / width * F.lit(bins)), F.lit(bins - 1)).cast("int")
    hist = (join_facts(join_facts(vals, per_case.select("case_id", "channel", "n_c"), ["case_id", "channel"]),
                       rng.join(moments.select("channel", "k"), "channel"), "channel")
            .groupBy("channel", b.alias("bin"))
            .agg(F.sum(F.lit(1.0) / (F.col("n_c") * F.col("k"))).alias("w")))
    w = Window.partitionBy("channel").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("w").over(w)).withColumn("before", F.col("cum") - F.col("w"))
    picks = []
    for p, name in zip(STAT_PROBS, STAT_NAMES):
        q = F.lit(float(p))
        frac = F.least(F.greatest((q - F.col("before")) / F.col("w"), F.lit(0.0)), F.lit(1.0))
        picks.append(
            cum.where((F.col("cum") >= q - F.lit(1e-12)))
            .withColumn("_r", F.row_number().over(Window.partitionBy("channel").orderBy("bin")))
            .where(F.col("_r") == 1)
            .select("channel", F.lit(name).alias("stat"), (F.col("bin") + frac).alias("pos")))
    pos = picks[0]
    for p in picks[1:]:
        pos = pos.unionByName(p)
    located = (pos.join(rng, "channel")
               .select("channel", "stat",
                       (F.col("min") + F.col("pos") / F.lit(bins) * (F.col("max") - F.col("min"))).alias("v"))
               .groupBy("channel").pivot("stat", list(STAT_NAMES)).agg(F.first("v")))
    return (moments.join(rng, "channel").join(located, "channel")
            .select("channel", "mean",
                    F.sqrt(F.greatest(F.col("_q") - F.col("mean") * F.col("mean"), F.lit(0.0))).alias("std"),
                    F.least(F.greatest("median", "min"), "max").alias("median"), "min", "max",
                    F.least(F.greatest("p00_5", "min"), "max").alias("p00_5"),
                    F.least(F.greatest("p99_5", "min"), "max").alias("p99_5")))


def case_shapes(image_pixels: DataFrame) -> DataFrame:
    """Grid shape per case: (distinct z, max y + 1, max x + 1)."""
    return image_pixels.groupBy("case_id").agg(
        F.array(F.count_distinct("z").cast("int"), (F.max("y") + 1).cast("int"),
                (F.max("x") + 1).cast("int")).alias("shape"))


def image_spacing(case_geometry: DataFrame) -> DataFrame:
    """(case_id, spacing) of image rows whose spacing has exactly 3 entries."""
    return (case_geometry.where((F.col("file_role") == "image") & (F.size("spacing") == 3))
            .select("case_id", "spacing").dropDuplicates(["case_id"]))


def crop_ratio_median(image_pixels: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Median share of the grid kept by the non-zero box, and whether that
    share is small enough to normalize inside the mask only."""
    box = nonzero_bbox(image_pixels)
    shape = case_shapes(image_pixels)
    kept = F.coalesce((F.col("z1") - F.col("z0")) * (F.col("y1") - F.col("y0")) * (F.col("x1") - F.col("x0")),
                      F.lit(0))
    ratios = box.join(shape, "case_id").select(
        (kept.cast("double") / (F.col("shape")[0] * F.col("shape")[1] * F.col("shape")[2])).alias("ratio"))
    med = percentiles(_with_constant_key(ratios), ["_all"], "ratio", [0.5], ["median_ratio"])
    n = _with_constant_key(ratios).groupBy("_all").agg(F.count(F.lit(1)).alias("n_cases"))
    return (n.join(med, "_all", "left")
            .select("median_ratio", "n_cases", (F.col("median_ratio") < F.lit(threshold)).alias("use_mask_for_norm")))


def _axis_medians(df: DataFrame, arr: str, prefix: str, probs: Sequence[float] = (0.5,)) -> DataFrame:
    """Linear percentiles of each entry of an array column (3 axes)."""
    long = df.select(F.lit(0).alias("_all"), F.posexplode(arr).alias("axis", "v")).withColumn(
        "v", F.col("v").cast("double"))
    names = [f"{prefix}{int(p * 100)}" for p in probs]
    return percentiles(long, ["_all", "axis"], "v", probs, names)


def spacing_target(case_geometry: DataFrame, image_pixels: DataFrame) -> DataFrame:
    """Target spacing: the median spacing per axis; if one axis is much
    coarser than the others (spacing > 3x and shape < 1/3 of the others) it
    gets the 10th percentile of its spacings, at least the largest other
    median + 1e-5."""
    sp = image_spacing(case_geometry)
    shapes = case_shapes(image_pixels).join(sp.select("case_id"), "case_id", "left_semi")
    sp_stats = _axis_medians(sp, "spacing", "s", (0.5, 0.1))
    sh_stats = _axis_medians(shapes, "shape", "h", (0.5,)).select("axis", F.col("h50").alias("shape_med"))
    t = (sp_stats.join(sh_stats, "axis", "left")
         .select(F.lit(0).alias("_all"),
                 F.struct("axis", F.col("s50").alias("sp"), F.col("s10").alias("p10"), "shape_med").alias("a"))
         .groupBy("_all").agg(F.sort_array(F.collect_list("a")).alias("ax")))
    # three axes in one row: decide with array expressions
    sp_med = F.transform("ax", lambda a: a["sp"])
    worst = F.array_position(sp_med, F.array_max(sp_med)) - 1
    others = F.filter(F.col("ax"), lambda a: a["axis"] != worst)
    other_sp = F.transform(others, lambda a: a["sp"])
    other_sh = F.transform(others, lambda a: a["shape_med"])
    w = F.col("ax")[worst.cast("int")]
    special = (w["sp"] > F.lit(ANISO) * F.array_min(other_sp)) & (w["shape_med"] * F.lit(ANISO) < F.array_min(other_sh))
    new_w = F.greatest(w["p10"], F.array_max(other_sp) + F.lit(1e-5))
    target = F.transform("ax", lambda a: F.when(special & (a["axis"] == worst), new_w).otherwise(a["sp"]))
    return t.select(target.alias("target"))


def new_shape(case_geometry: DataFrame, image_pixels: DataFrame, target: Sequence[float]) -> DataFrame:
    """Shape of each case after resampling to ``target`` spacing:
    round-half-even(old spacing / target * old shape) per axis."""
    tgt = [float(t) for t in target]
    sp = image_spacing(case_geometry)
    shapes = case_shapes(image_pixels)
    new = F.array(*[F.bround(F.col("spacing")[i] / F.lit(tgt[i]) * F.col("shape")[i], 0).cast("int")
                    for i in range(3)])
    return shapes.join(sp, "case_id").select("case_id", F.col("shape").alias("old_shape"), new.alias("new_shape"))


def shape_median(shapes: DataFrame) -> DataFrame:
    """Median new shape per axis and the voxel estimate (product of the
    medians times the number of cases)."""
    med = _axis_medians(shapes, "new_shape", "m", (0.5,))
    n = shapes.select(F.lit(0).alias("_all")).groupBy("_all").agg(F.count(F.lit(1)).alias("n"))
    arr = (med.select("_all", F.struct("axis", "m50").alias("a")).groupBy("_all")
           .agg(F.sort_array(F.collect_list("a")).alias("ax")))
    ms = F.transform("ax", lambda a: a["m50"])
    return arr.join(n, "_all").select(
        ms.alias("median_shape"),
        (F.aggregate(ms, F.lit(1.0), lambda acc, v: acc * v) * F.col("n")).alias("voxels"))


def _largest_axis_unique(arr: Column) -> Column:
    """Index of the largest entry, NULL when the largest value occurs twice."""
    mx = F.array_max(arr)
    n_max = F.size(F.filter(arr, lambda v: v == mx))
    return F.when(n_max == 1, (F.array_position(arr, mx) - 1).cast("int"))


def _anisotropic(arr: Column) -> Column:
    return F.array_max(arr) / F.array_min(arr) > F.lit(ANISO)


def separate_axis_decision(case_geometry: DataFrame, target: Sequence[float]) -> DataFrame:
    """Per case: must one coarse axis be resampled separately, and which."""
    t = F.array(*[F.lit(float(v)) for v in target])
    sp = image_spacing(case_geometry)
    axis = (F.when(_anisotropic(F.col("spacing")), _largest_axis_unique(F.col("spacing")))
            .when(_anisotropic(t), _largest_axis_unique(t)))
    return sp.select("case_id", axis.alias("axis")).select(
        "case_id", F.col("axis").isNotNull().alias("separate"), "axis")


def axis_order(case_geometry: DataFrame) -> DataFrame:
    """Permutation that puts the coarsest axis first (first on ties), the
    other axes ascending, and its inverse."""
    sp = image_spacing(case_geometry)
    worst = (F.array_position(F.col("spacing"), F.array_max("spacing")) - 1).cast("int")
    order = F.concat(F.array(worst), F.filter(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda i: i != worst))
    inverse = F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)),
                          lambda i: (F.array_position(F.col("order"), i) - 1).cast("int"))
    return sp.select("case_id", order.alias("order")).select("case_id", "order", inverse.alias("inverse"))


def slice_most_foreground(mask_pixels: DataFrame) -> DataFrame:
    """The z slice with most reference foreground per case (smallest z on
    ties), its foreground count, and the slice that best covers every present
    class by share (mean over present classes of slice count / case count)."""
    lab = mask_pixels.select("case_id", "z", mask_label().alias("label"))
    per_z = lab.groupBy("case_id", "z").agg(
        F.sum((F.col("label") > 0).cast("long")).alias("fg"),
        *[F.sum((F.col("label") == c).cast("long")).alias(f"n{c}") for c in (1, 2, 3)])
    tot = per_z.groupBy("case_id").agg(*[F.sum(f"n{c}").alias(f"t{c}") for c in (1, 2, 3)])
    j = per_z.join(tot, "case_id")
    shares = F.array(*[F.when(F.col(f"t{c}") > 0, F.col(f"n{c}") / F.col(f"t{c}")) for c in (1, 2, 3)])
    present = F.filter(shares, lambda s: s.isNotNull())
    score = F.when(F.size(present) > 0,
                   F.aggregate(present, F.lit(0.0), lambda a, s: a + s) / F.size(present))
    j = j.withColumn("score", score)
    best = (j.withColumn("_r", F.row_number().over(Window.partitionBy("case_id").orderBy(F.col("fg").desc(), "z")))
            .where(F.col("_r") == 1).select("case_id", "z", "fg"))
    bal = (j.withColumn("_r", F.row_number().over(
        Window.partitionBy("case_id").orderBy(F.col("score").desc_nulls_last(), "z")))
        .where(F.col("_r") == 1).select("case_id", F.col("z").alias("z_balanced")))
    return best.join(bal, "case_id").select("case_id", "z", "fg", "z_balanced")


# Reference SQL (DuckDB dialect) of the fingerprint jobs.

FOREGROUND_VALUES_SQL = """
SELECT i.case_id, i.channel, CAST(i.value AS DOUBLE) AS v
FROM image_pixels i
JOIN mask_pixels m ON m.case_id = i.case_id AND m.z = i.z AND m.y = i.y AND m.x = i.x
WHERE (m.r > 0 OR m.g > 0 OR m.b > 0) AND NOT lower(CAST(i.value AS VARCHAR)) LIKE '%nan'
"""

FG_STATS_CASE_SQL = f"""
WITH fg AS ({FOREGROUND_VALUES_SQL}),
     k AS (SELECT DISTINCT case_id, channel FROM image_pixels),
     s AS (SELECT case_id, channel, COUNT(*) AS n_fg, AVG(v) AS mean, quantile_cont(v, 0.5) AS median,
                  MIN(v) AS min, MAX(v) AS max, quantile_cont(v, 0.005) AS p00_5,
                  quantile_cont(v, 0.995) AS p99_5
           FROM fg GROUP BY case_id, channel)
SELECT k.case_id, k.channel, COALESCE(s.n_fg, 0) AS n_fg, s.mean, s.median, s.min, s.max, s.p00_5, s.p99_5
FROM k LEFT JOIN s USING (case_id, channel)
"""

FOREGROUND_INTENSITY_STATS_SQL = f"""
WITH fg AS ({FOREGROUND_VALUES_SQL})
SELECT channel, COUNT(*) AS n, AVG(v) AS mean, STDDEV_POP(v) AS std, quantile_cont(v, 0.5) AS median,
       MIN(v) AS min, MAX(v) AS max, quantile_cont(v, 0.005) AS p00_5, quantile_cont(v, 0.995) AS p99_5
FROM fg GROUP BY channel
"""

CROP_RATIO_MEDIAN_SQL = """
WITH nz AS (SELECT * FROM image_pixels WHERE value <> 0 AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan'),
     b AS (SELECT case_id, (MAX(z) - MIN(z) + 1) * (MAX(y) - MIN(y) + 1) * (MAX(x) - MIN(x) + 1) AS kept
           FROM nz GROUP BY case_id),
     sh AS (SELECT case_id, COUNT(DISTINCT z) * (MAX(y) + 1) * (MAX(x) + 1) AS total
            FROM image_pixels GROUP BY case_id),
     r AS (SELECT CAST(COALESCE(b.kept, 0) AS DOUBLE) / sh.total AS ratio FROM sh LEFT JOIN b USING (case_id))
SELECT quantile_cont(ratio, 0.5) AS median_ratio, COUNT(*) AS n_cases,
       quantile_cont(ratio, 0.5) < 0.75 AS use_mask_for_norm
FROM r
"""

AXIS_ORDER_SQL = """
WITH s AS (SELECT DISTINCT case_id, spacing FROM case_geometry
           WHERE file_role = 'image' AND len(spacing) = 3),
     w AS (SELECT case_id, list_position(spacing, list_max(spacing)) - 1 AS worst FROM s),
     o AS (SELECT case_id, list_concat([worst], list_filter([0, 1, 2], lambda i: i <> worst)) AS ord FROM w)
SELECT case_id, CAST(ord AS INT[]) AS "order",
       CAST(list_transform([0, 1, 2], lambda i: list_position(ord, i) - 1) AS INT[]) AS inverse
FROM o
"""

SLICE_MOST_FOREGROUND_SQL = """
WITH l AS (SELECT case_id, z, CASE WHEN b > 0 THEN 3 WHEN g > 0 THEN 2 WHEN r > 0 THEN 1 ELSE 0 END AS label
           FROM mask_pixels),
     pz AS (SELECT case_id, z, SUM(CAST(label > 0 AS BIGINT)) AS fg, SUM(CAST(label = 1 AS BIGINT)) AS n1,
                   SUM(CAST(label = 2 AS BIGINT)) AS n2, SUM(CAST(label = 3 AS BIGINT)) AS n3
            FROM l GROUP BY case_id, z),
     t AS (SELECT case_id, SUM(n1) AS t1, SUM(n2) AS t2, SUM(n3) AS t3 FROM pz GROUP BY case_id),
     sc AS (SELECT pz.*, (COALESCE(n1 / NULLIF(t1, 0), 0) + COALESCE(n2 / NULLIF(t2, 0), 0)
                          + COALESCE(n3 / NULLIF(t3, 0), 0))
                         / NULLIF(CAST(t1 > 0 AS INT) + CAST(t2 > 0 AS INT) + CAST(t3 > 0 AS INT), 0) AS score
            FROM pz JOIN t USING (case_id)),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY case_id ORDER BY fg DESC, z) AS r1,
                  ROW_NUMBER() OVER (PARTITION BY case_id ORDER BY score DESC NULLS LAST, z) AS r2
           FROM sc)
SELECT a.case_id, a.z, a.fg, b.z AS z_balanced
FROM r a JOIN r b ON a.case_id = b.case_id AND a.r1 = 1 AND b.r2 = 1
"""

_SPACING_SQL = """
SELECT DISTINCT case_id, spacing FROM case_geometry WHERE file_role = 'image' AND len(spacing) = 3
"""

SPACING_TARGET_SQL = f"""
WITH s AS ({_SPACING_SQL}),
     sh AS (SELECT case_id, [COUNT(DISTINCT z), MAX(y) + 1, MAX(x) + 1] AS shape FROM image_pixels
            WHERE case_id IN (SELECT case_id FROM s) GROUP BY case_id),
     ax AS (SELECT a AS axis, quantile_cont(spacing[a + 1], 0.5) AS sp, quantile_cont(spacing[a + 1], 0.1) AS p10
            FROM s, range(3) t(a) GROUP BY a),
     shm AS (SELECT a AS axis, quantile_cont(shape[a + 1], 0.5) AS shape_med FROM sh, range(3) t(a) GROUP BY a),
     j AS (SELECT ax.*, shm.shape_med FROM ax LEFT JOIN shm USING (axis)),
     w AS (SELECT axis AS worst FROM j ORDER BY sp DESC, axis LIMIT 1),
     o AS (SELECT MIN(sp) AS min_sp, MAX(sp) AS max_sp, MIN(shape_med) AS min_sh FROM j, w WHERE axis <> worst),
     d AS (SELECT j.*, w.worst, o.*,
                  (SELECT sp FROM j j2 WHERE j2.axis = w.worst) AS w_sp,
                  (SELECT shape_med FROM j j2 WHERE j2.axis = w.worst) AS w_sh
           FROM j, w, o)
SELECT list(CASE WHEN axis = worst AND w_sp > 3 * min_sp AND w_sh * 3 < min_sh
                 THEN GREATEST(p10, max_sp + 1e-5) ELSE sp END ORDER BY axis) AS target
FROM d
"""

NEW_SHAPE_AT_TARGET_SQL = f"""
WITH t AS ({SPACING_TARGET_SQL}),
     s AS ({_SPACING_SQL}),
     sh AS (SELECT case_id, [CAST(COUNT(DISTINCT z) AS INT), CAST(MAX(y) + 1 AS INT), CAST(MAX(x) + 1 AS INT)] AS old_shape
            FROM image_pixels GROUP BY case_id)
SELECT sh.case_id, old_shape,
       list_transform(range(3), lambda a: CAST(round_even(s.spacing[a + 1] / t.target[a + 1] * old_shape[a + 1], 0) AS INT))
         AS new_shape
FROM sh JOIN s USING (case_id), t
"""

SHAPE_MEDIAN_SQL = f"""
WITH n AS ({NEW_SHAPE_AT_TARGET_SQL}),
     m AS (SELECT a, quantile_cont(new_shape[a + 1], 0.5) AS med FROM n, range(3) t(a) GROUP BY a)
SELECT list(med ORDER BY a) AS median_shape,
       (SELECT COUNT(*) FROM n) * product(med) AS voxels
FROM m
"""

SEPARATE_AXIS_AT_TARGET_SQL = f"""
WITH t AS ({SPACING_TARGET_SQL}),
     s AS ({_SPACING_SQL}),
     d AS (SELECT case_id, spacing, t.target,
                  list_max(spacing) / list_min(spacing) > 3 AS case_aniso,
                  list_max(t.target) / list_min(t.target) > 3 AS target_aniso FROM s, t),
     a AS (SELECT case_id,
                  CASE WHEN case_aniso THEN
                         CASE WHEN len(list_filter(spacing, lambda v: v = list_max(spacing))) = 1
                              THEN list_position(spacing, list_max(spacing)) - 1 END
                       WHEN target_aniso THEN
                         CASE WHEN len(list_filter(target, lambda v: v = list_max(target))) = 1
                              THEN list_position(target, list_max(target)) - 1 END
                  END AS axis FROM d)
SELECT case_id, axis IS NOT NULL AS separate, CAST(axis AS INT) AS axis FROM a
"""
