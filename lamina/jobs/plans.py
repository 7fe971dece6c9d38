"""Planning jobs: fingerprint, target spacing and shapes, configuration
inheritance and upserts, dataset integrity, and the whole plan-and-preprocess
run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.functions.joins import join_pixels
from lamina.jobs import grid as jgrid
from lamina.jobs.defaults import SKIN_DATASET
from lamina.operators import grid, integrity, normalize, resample
from lamina.operators.labels import load_descriptor
from lamina.plans import configs, fingerprint
from lamina.sources.tables import Tables, by_case


def fg_stats_case(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fingerprint.fg_stats_case(t.image_pixels, t.mask_pixels)


def foreground_intensity_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fingerprint.foreground_intensity_stats(t.image_pixels, t.mask_pixels)


def channel_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fingerprint.channel_fingerprint(t.image_pixels, t.mask_pixels)


def crop_ratio_median(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.crop_ratio_median(Tables(spark, root).image_pixels)


def spacing_target(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fingerprint.spacing_target(t.case_geometry, t.image_pixels)


def target_of(t: Tables) -> list[float]:
    """The dataset's target spacing as three numbers (one row)."""
    row = fingerprint.spacing_target(t.case_geometry, t.image_pixels).first()
    if row is None or row["target"] is None:
        raise ValueError("no case with a 3-entry image spacing")
    return [float(v) for v in row["target"]]


def new_shape(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fingerprint.new_shape(t.case_geometry, t.image_pixels, target_of(t))


def shape_median(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.shape_median(new_shape(spark, root))


def separate_axis_decision(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fingerprint.separate_axis_decision(t.case_geometry, target_of(t))


def axis_order(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.axis_order(Tables(spark, root).case_geometry)


def slice_most_foreground(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.slice_most_foreground(Tables(spark, root).mask_pixels)


def config_inherit(spark: SparkSession, root: str) -> DataFrame:
    return configs.config_inherit(Tables(spark, root).plan_configs).props


def run_config_inherit(spark: SparkSession, root: str, out_dir: str) -> configs.Resolved:
    res = configs.config_inherit(Tables(spark, root).plan_configs)
    res.props.write.parquet(f"{out_dir}/resolved")
    res.rejects.write.parquet(f"{out_dir}/rejects")
    return res


def replanned(plan_configs: DataFrame) -> DataFrame:
    """A new planning round derived from the stored plans: every root
    configuration (no parent) is planned again with twice its batch size, and
    each such plans file gains one ``<name>_replanned`` child of it."""
    roots = plan_configs.where(F.col("inherits_from").isNull())
    batch = F.coalesce(F.col("props")["batch_size"].cast("int"), F.lit(1))
    kept = F.map_filter("props", lambda k, v: k != "batch_size")
    again = roots.select("plans", "name", "inherits_from",
                         F.map_concat(kept, F.create_map(F.lit("batch_size"), (batch * 2).cast("string")))
                         .alias("props"))
    child = roots.select("plans", F.concat("name", F.lit("_replanned")).alias("name"),
                         F.col("name").alias("inherits_from"),
                         F.create_map(F.lit("planned_by"), F.lit("replan")).alias("props"))
    return again.unionByName(child)


# the replanning round above, applied to the stored plans, in DuckDB
PLANS_UPSERT_SQL = """
WITH roots AS (SELECT * FROM plan_configs WHERE inherits_from IS NULL),
     fresh AS (SELECT plans, name, inherits_from,
                      map_from_entries(list_append(
                        list_filter(map_entries(props), lambda e: e.key <> 'batch_size'),
                        {'key': 'batch_size',
                         'value': CAST(COALESCE(TRY_CAST(props['batch_size'] AS INT), 1) * 2 AS VARCHAR)})) AS props
               FROM roots
               UNION ALL
               SELECT plans, name || '_replanned', name, MAP {'planned_by': 'replan'} FROM roots)
SELECT plans, name, inherits_from, props FROM fresh
UNION ALL
SELECT plans, name, inherits_from, props FROM plan_configs p
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.plans = p.plans AND f.name = p.name)
"""


def plans_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stored plans merged with a new planning round of their root configurations."""
    pc = Tables(spark, root).plan_configs
    return configs.plans_upsert(pc, replanned(pc))


def run_plans_upsert(spark: SparkSession, table_dir: str, new: DataFrame, out_dir: str) -> DataFrame:
    """Merge ``new`` into the plans table stored at ``table_dir`` and write
    the merged table to ``out_dir`` (a new version; the stored one is kept)."""
    merged = configs.plans_upsert(spark.read.parquet(table_dir), new)
    merged.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _verdict(t: Tables) -> integrity.Verdict:
    d = load_descriptor(t.label_dict, SKIN_DATASET)
    return integrity.verify_dataset_integrity(t.image_pixels, t.mask_pixels, t.case_geometry, d.allowed)


def verify_dataset_integrity(spark: SparkSession, root: str) -> DataFrame:
    return _verdict(Tables(spark, root)).cases


def run_verify_dataset_integrity(spark: SparkSession, root: str, out_dir: str) -> integrity.Verdict:
    v = _verdict(Tables(spark, root))
    v.cases.write.parquet(f"{out_dir}/cases")
    v.summary.coalesce(1).write.json(f"{out_dir}/summary")
    v.ok.coalesce(1).write.json(f"{out_dir}/verdict")
    return v


def preprocess_case_tables(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Crop -> normalize -> resample every case for the plan's 2-D
    configuration: (image pixels, label pixels) on the target grid."""
    props = jgrid.plan_props(t)
    use_mask = str(props.get("use_mask_for_norm", "false")).strip().lower() == "true"
    c = grid.crop_nonzero(t.image_pixels, t.mask_pixels)
    norm = (normalize.zscore_masked(c.image, c.labels) if use_mask else normalize.zscore(c.image))
    img_shapes = resample.grid_shapes(norm, jgrid._plan_shapes(t, norm))
    image = resample.resample_linear(norm, img_shapes)
    lab_shapes = resample.grid_shapes(c.labels, jgrid._plan_shapes(t, c.labels))
    labels = resample.resample_labels(c.labels, lab_shapes, classes=[1, 2, 3])
    # pixels outside the filled mask stay -1 after resampling when their share wins
    outside = resample.resample_labels(
        c.labels.withColumn("label", F.when(F.col("label") == -1, F.lit(9)).otherwise(F.lit(0))), lab_shapes, [9])
    labels = (join_pixels(labels, outside.withColumnRenamed("label", "_o"), ["case_id", "z", "y", "x"])
              .select("case_id", "z", "y", "x",
                      F.when((F.col("label") == 0) & (F.col("_o") == 9), F.lit(-1)).otherwise(F.col("label")).alias("label")))
    return image, labels


def plan_and_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, plan and preprocess: one row per case with its fingerprint
    facts, the planned target shape and the preprocessed pixel counts."""
    t = Tables(spark, root)
    image, labels = preprocess_case_tables(t)
    img_n = image.groupBy("case_id").agg(F.count(F.lit(1)).alias("image_pixels"),
                                         F.avg("value").alias("image_mean"))
    lab_n = labels.groupBy("case_id").agg(F.count(F.lit(1)).alias("label_pixels"),
                                          F.sum((F.col("label") > 0).cast("long")).alias("fg_pixels"))
    box = grid.nonzero_bbox(t.image_pixels)
    return (box.join(img_n, "case_id", "left").join(lab_n, "case_id", "left")
            .select("case_id", F.array("z0", "z1", "y0", "y1", "x0", "x1").alias("box"),
                    "image_pixels", "image_mean", "label_pixels", "fg_pixels"))


def run_plan_and_preprocess(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the fingerprint, the resolved plans and the preprocessed cases."""
    t = Tables(spark, root)
    fingerprint.foreground_intensity_stats(t.image_pixels, t.mask_pixels).write.parquet(
        f"{out_dir}/fingerprint/channels")
    fingerprint.spacing_target(t.case_geometry, t.image_pixels).write.parquet(
        f"{out_dir}/fingerprint/target_spacing")
    configs.config_inherit(t.plan_configs).props.write.parquet(f"{out_dir}/plans")
    image, labels = preprocess_case_tables(t)
    by_case(image).write.parquet(f"{out_dir}/preprocessed/images")
    by_case(labels).write.parquet(f"{out_dir}/preprocessed/labels")
