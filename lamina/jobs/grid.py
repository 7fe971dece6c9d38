"""Grid jobs: cropping, normalization, mirroring, transposing, resampling,
tiling and blending, with their default parameters.

Window shapes and target spacings come from the stored plans (configuration
``2d`` of ``DefaultPlans``); cases are every case of the tables.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.functions.columns import argmax_index, softmax
from lamina.functions.joins import join_facts
from lamina.jobs.defaults import SKIN_DATASET, probability_runs
from lamina.operators.labels import load_descriptor
from lamina.operators import export, grid, logits, normalize, resample
from lamina.plans import configs, fingerprint
from lamina.session import checkpointed
from lamina.sources.tables import Tables, by_case

DEFAULT_PLANS = "DefaultPlans"
DEFAULT_CONFIGURATION = "2d"
DEFAULT_CHANNELS = {0: "lc_oct"}
#: Size (z, y, x) of the windows whose outputs are stored.
OUTPUT_WINDOW = (1, 32, 48)


def plan_props(t: Tables, plans: str = DEFAULT_PLANS, configuration: str = DEFAULT_CONFIGURATION) -> dict[str, str]:
    """Resolved properties of one configuration (a few rows)."""
    rows = (configs.config_inherit(t.plan_configs).props
            .where((F.col("plans") == plans) & (F.col("name") == configuration))
            .select("prop", "value").collect())
    if not rows:
        raise ValueError(f"no configuration {plans}/{configuration}")
    return {r["prop"]: r["value"] for r in rows}


def patch_3d(props: dict[str, str]) -> list[int]:
    """Window shape (z, y, x); a 2-D window is one slice deep."""
    p = [int(v) for v in json.loads(props["patch_size"])]
    return [1, *p] if len(p) == 2 else p


def spacing_3d(props: dict[str, str]) -> list[float | None]:
    """Target spacing (z, y, x); a 2-D configuration keeps each case's z."""
    s = [float(v) for v in json.loads(props["spacing"])]
    return [None, *s] if len(s) == 2 else s


def nonzero_bbox(spark: SparkSession, root: str) -> DataFrame:
    return grid.nonzero_bbox(Tables(spark, root).image_pixels)


def crop(spark: SparkSession, root: str) -> grid.Crop:
    t = Tables(spark, root)
    return grid.crop_nonzero(t.image_pixels, t.mask_pixels)


def crop_nonzero(spark: SparkSession, root: str) -> DataFrame:
    """Cropped reference labels of every case with a mask (-1 outside the filled mask)."""
    return crop(spark, root).labels


def run_crop_nonzero(spark: SparkSession, root: str, out_dir: str) -> grid.Crop:
    """Write cropped labels, cropped images and the boxes with original shapes."""
    res = crop(spark, root)
    by_case(res.labels).write.parquet(f"{out_dir}/labels")
    by_case(res.image).write.parquet(f"{out_dir}/images")
    res.boxes.write.parquet(f"{out_dir}/boxes")
    return res


def common_shape_crop(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grid.common_shape_crop(t.image_pixels, t.mask_pixels)


def norm_zscore(spark: SparkSession, root: str) -> DataFrame:
    return normalize.zscore(Tables(spark, root).image_pixels)


def norm_zscore_masked(spark: SparkSession, root: str) -> DataFrame:
    c = crop(spark, root)
    return normalize.zscore_masked(c.image, c.labels)


def norm_ct(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stats = fingerprint.foreground_intensity_stats(t.image_pixels, t.mask_pixels)
    return normalize.ct(t.image_pixels, stats)


def norm_rescale01(spark: SparkSession, root: str) -> DataFrame:
    return normalize.rescale01(Tables(spark, root).image_pixels)


def norm_rgb01(spark: SparkSession, root: str) -> DataFrame:
    return normalize.rgb01(Tables(spark, root).image_pixels).pixels


def norm_dispatch(spark: SparkSession, root: str, channel_names: dict[int, str] | None = None) -> DataFrame:
    """Normalize each channel by its name; the masked z-score applies when the
    plan says so."""
    t = Tables(spark, root)
    names = channel_names or DEFAULT_CHANNELS
    props = plan_props(t)
    use_mask = str(props.get("use_mask_for_norm", "false")).strip().lower() == "true"
    schemes = {normalize.scheme_of(n, use_mask) for n in names.values()} | {normalize.scheme_of("", use_mask)}
    stats = fingerprint.foreground_intensity_stats(t.image_pixels, t.mask_pixels) if "ct" in schemes else None
    c = grid.crop_nonzero(t.image_pixels, t.mask_pixels) if "zscore_masked" in schemes else None
    return normalize.dispatch(t.image_pixels, names, use_mask, stats,
                              c.labels if c else None, c.image if c else None)


def mirror_grid(spark: SparkSession, root: str, axes=("y", "x")) -> DataFrame:
    return grid.mirror_grid(Tables(spark, root).image_pixels, axes)


def transpose_grid(spark: SparkSession, root: str, perm=(0, 2, 1)) -> DataFrame:
    t = Tables(spark, root)
    return grid.transpose_grid(t.image_pixels, t.case_geometry, perm).pixels


def _plan_shapes(t: Tables, pixels: DataFrame) -> DataFrame:
    """New shape of every case at the configuration's spacing (z kept for 2-D);
    a case without a spacing of 3 entries keeps its shape."""
    target = spacing_3d(plan_props(t))
    sp = fingerprint.image_spacing(t.case_geometry)
    shapes = fingerprint.case_shapes(pixels)
    old = [F.col("shape")[i] for i in range(3)]
    new = F.array(*[old[i] if target[i] is None else
                    F.coalesce(F.bround(F.col("spacing")[i] / F.lit(target[i]) * old[i], 0).cast("int"), old[i])
                    for i in range(3)])
    return shapes.join(sp, "case_id", "left").select("case_id", new.alias("new_shape"))


def resample_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Every image resampled to the plan spacing by nearest neighbour."""
    t = Tables(spark, root)
    px = t.image_pixels
    shapes = resample.grid_shapes(px, _plan_shapes(t, px))
    return resample.resample_nearest(px.withColumn("value", F.col("value").cast("double")), shapes, ["value"]).select(
        "case_id", "channel", "z", "y", "x", "value")


def resample_linear(spark: SparkSession, root: str) -> DataFrame:
    """Every image resampled to the plan spacing by linear interpolation."""
    t = Tables(spark, root)
    px = t.image_pixels
    shapes = resample.grid_shapes(px, _plan_shapes(t, px))
    return resample.resample_linear(px, shapes)


def resample_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every reference label map resampled to the plan spacing, label by label."""
    t = Tables(spark, root)
    labels = resample.mask_labels(t.mask_pixels)
    shapes = resample.grid_shapes(labels, _plan_shapes(t, labels))
    return resample.resample_labels(labels, shapes)


def tile_steps(spark: SparkSession, root: str) -> DataFrame:
    """Window starts of every case for the plan's window with half overlap."""
    t = Tables(spark, root)
    return grid.tile_steps(t.image_pixels, patch_3d(plan_props(t)), 0.5)


def gaussian_weights(spark: SparkSession, root: str) -> DataFrame:
    """Importance weights of the window of every configuration with a patch size."""
    t = Tables(spark, root)
    resolved = configs.config_inherit(t.plan_configs).props.where(F.col("prop") == "patch_size")
    parsed = F.from_json("value", "array<int>")
    patches = resolved.select("plans", "name", F.when(F.size(parsed) == 2, F.concat(F.array(F.lit(1)), parsed))
                              .otherwise(parsed).alias("patch"))
    return grid.gaussian_weights(patches)


def _n_heads(t: Tables) -> int:
    """Output heads of the skin descriptor (one per plain label)."""
    return len(load_descriptor(t.label_dict, SKIN_DATASET).plain_labels)


def _window_logits(t: Tables) -> DataFrame:
    """Outputs of every window and mirrored pass as the network returned them,
    without the cases that have an output that is not finite."""
    windows = t.window_logits
    rejected = windows.groupBy("case_id").agg(F.max(logits.not_finite("logits")).alias("faulty")).where("faulty")
    return windows.join(rejected, "case_id", "left_anti").withColumn("logits", logits.doubles("logits"))


def blend_windows(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian-weighted blend of the outputs of all windows, passes and runs at
    every pixel, and the label the blended outputs decide."""
    t = Tables(spark, root)
    _, height, width = OUTPUT_WINDOW
    turned = (_window_logits(t)
              .withColumn("oy", F.when(F.col("flip_y"), height - 1 - F.col("y")).otherwise(F.col("y")))
              .withColumn("ox", F.when(F.col("flip_x"), width - 1 - F.col("x")).otherwise(F.col("x"))))
    placed = turned.select("case_id", "z", (F.col("window_y") + F.col("oy")).alias("y"), (F.col("window_x") + F.col("ox")).alias("x"),
                           F.lit(0).alias("oz"), "oy", "ox", "logits")
    blended = grid.blend_windows(placed, OUTPUT_WINDOW, _n_heads(t))
    return blended.select("case_id", "z", "y", "x", "logits", argmax_index("logits").alias("label"))


def tta_merge(spark: SparkSession, root: str) -> DataFrame:
    """Mean probabilities of the mirrored passes of every window, turned back:
    one row per run, window and pixel of the window."""
    t = Tables(spark, root)
    window = ["run_id", "case_id", "window_y", "window_x"]
    axes = F.array(*[F.when(F.col(f"flip_{a}"), F.lit(a)) for a in ("y", "x")])
    passes = _window_logits(t).select(*window, F.array_compact(axes).alias("mirror"), "z", "y", "x", softmax("logits").alias("probs"))
    merged = grid.tta_merge(passes, _n_heads(t), window)
    return merged.select(*window, "z", "y", "x", "probs", "n", argmax_index("probs").alias("label"))


def _export_inputs(t: Tables):
    """Predictions of the first run that saved probabilities, brought to the
    preprocessed grid the way the network saw the case: permuted so the
    coarsest axis comes first, cropped to the non-zero box of the image, and
    resampled to the plan spacing.  Returns the pieces the export needs."""
    run = probability_runs(t.model_runs)[0]
    pred = (t.pred_pixels.where((F.col("run_id") == run) & (F.col("split") == "validation")
                                & F.col("probs").isNotNull())
            .select("case_id", "z", "y", "x", "probs"))
    # Cases without a spacing for three axes keep their axes and their shape.
    known, straight = fingerprint.axis_order(t.case_geometry), F.array(*map(F.lit, range(3)))
    orders = (pred.select("case_id").distinct().join(known, "case_id", "left")
              .select("case_id", F.coalesce("order", straight).alias("order"), F.coalesce("inverse", straight).alias("inverse")))
    img = export.permute_axes(t.image_pixels.select("case_id", "channel", "z", "y", "x", "value"), orders)
    box = grid.nonzero_bbox(img).where(F.col("z0").isNotNull())
    permuted = checkpointed(export.permute_axes(pred, orders), "export-permuted")
    in_box = ((F.col("z") >= F.col("z0")) & (F.col("z") < F.col("z1")) & (F.col("y") >= F.col("y0"))
              & (F.col("y") < F.col("y1")) & (F.col("x") >= F.col("x0")) & (F.col("x") < F.col("x1")))
    cropped = (join_facts(permuted, box).where(in_box)
               .select("case_id", (F.col("z") - F.col("z0")).alias("z"), (F.col("y") - F.col("y0")).alias("y"),
                       (F.col("x") - F.col("x0")).alias("x"), "probs"))
    values = export.head_values(cropped)
    crop_shape = fingerprint.case_shapes(cropped).select("case_id", F.col("shape").alias("new_shape"))
    target = spacing_3d(plan_props(t))
    sp = (fingerprint.image_spacing(t.case_geometry).join(orders, "case_id")
          .select("case_id", F.transform("order", lambda i: F.col("spacing")[i]).alias("spacing")))
    pre_shape = crop_shape.join(sp, "case_id", "left").select("case_id", F.array(*[
        (F.col("new_shape")[i] if target[i] is None else
         F.coalesce(F.bround(F.col("spacing")[i] / F.lit(target[i]) * F.col("new_shape")[i], 0), F.col("new_shape")[i])).cast("int")
        for i in range(3)]).alias("new_shape"))
    # the preprocessed grid is stored, as the network reads it from storage
    pre = checkpointed(resample.resample_linear(values, resample.grid_shapes(values, pre_shape), keys=("head",)),
                       "export-preprocessed")
    full_grid = permuted.select("case_id", "z", "y", "x")
    inverse = orders.select("case_id", F.col("inverse").alias("order"))
    return pre, crop_shape, box, full_grid, inverse


def export_chain(spark: SparkSession, root: str) -> DataFrame:
    """Label maps in the original geometry from probabilities on the
    preprocessed grid: resample back, decide, uncrop, undo the permutation."""
    pre, crop_shape, box, full_grid, inverse = _export_inputs(Tables(spark, root))
    return export.export_chain(pre, crop_shape, box, full_grid, inverse)


def label_pyramid(spark: SparkSession, root: str, scales=(1.0, 0.5, 0.25)) -> DataFrame:
    """Reference label maps at the deep-supervision scales of a 2-D plan."""
    return resample.label_pyramid(resample.mask_labels(Tables(spark, root).mask_pixels), list(scales))


def resample_separate_axis(spark: SparkSession, root: str) -> DataFrame:
    """Every image resampled to the plan spacing, with the coarse axis of an
    anisotropic case resampled by nearest neighbour."""
    t = Tables(spark, root)
    px = t.image_pixels
    shapes = resample.grid_shapes(px, _plan_shapes(t, px))
    target = [v if v is not None else 1.0 for v in spacing_3d(plan_props(t))]
    decisions = fingerprint.separate_axis_decision(t.case_geometry, target)
    return resample.resample_separate_axis(px, shapes, decisions)


def pad_to_patch(spark: SparkSession, root: str) -> DataFrame:
    """Images smaller than the plan's window padded with 0 to the window size."""
    t = Tables(spark, root)
    return grid.pad_to_patch(t.image_pixels, patch_3d(plan_props(t)), 0.0)


def tile_store(spark: SparkSession, root: str) -> DataFrame:
    """Image pixels in the store layout: one row per window-sized tile of a
    case and channel with its values as an array."""
    t = Tables(spark, root)
    return grid.to_tiles(t.image_pixels.withColumn("value", F.col("value").cast("double")),
                         patch_3d(plan_props(t)))


# Reference SQL (DuckDB dialect) of the Gaussian weights of every resolved
# configuration with a patch size.
GAUSSIAN_WEIGHTS_SQL = f"""
WITH ci AS ({configs.CONFIG_INHERIT_SQL}),
     p AS (SELECT plans, name, CAST(value AS INT[]) AS ps FROM ci WHERE prop = 'patch_size'),
     p3 AS (SELECT plans, name, CASE WHEN len(ps) = 2 THEN list_concat([1], ps) ELSE ps END AS patch FROM p),
     ax AS (SELECT plans, name, a, patch[a + 1] AS t, patch[a + 1] / 8.0 AS sigma, patch[a + 1] // 2 AS c,
                   CAST(floor(4 * patch[a + 1] / 8.0 + 0.5) AS INT) AS r
            FROM p3, LATERAL (SELECT unnest(range(3)) AS a)),
     lim AS (SELECT plans, name, 10 * product(exp(-(LEAST(r, GREATEST(c, t - 1 - c)) ^ 2) / (2 * sigma * sigma)))
                    AS floor_w FROM ax GROUP BY plans, name),
     az AS (SELECT * FROM ax WHERE a = 0), ay AS (SELECT * FROM ax WHERE a = 1), axx AS (SELECT * FROM ax WHERE a = 2),
     g AS (SELECT az.plans, az.name, oz, oy, ox, az.c AS cz, ay.c AS cy, axx.c AS cx, az.sigma AS sz, ay.sigma AS sy,
                  axx.sigma AS sx, az.r AS rz, ay.r AS ry, axx.r AS rx
           FROM az JOIN ay USING (plans, name) JOIN axx USING (plans, name),
                LATERAL (SELECT unnest(range(az.t)) AS oz), LATERAL (SELECT unnest(range(ay.t)) AS oy),
                LATERAL (SELECT unnest(range(axx.t)) AS ox))
SELECT g.plans, g.name, CAST(oz AS INT) AS oz, CAST(oy AS INT) AS oy, CAST(ox AS INT) AS ox,
       CASE WHEN abs(oz - cz) <= rz AND abs(oy - cy) <= ry AND abs(ox - cx) <= rx
            THEN 10 * exp(-((oz - cz) ^ 2 / (2 * sz * sz) + (oy - cy) ^ 2 / (2 * sy * sy) + (ox - cx) ^ 2 / (2 * sx * sx)))
            ELSE lim.floor_w END AS weight
FROM g JOIN lim USING (plans, name)
"""
