"""Export of predictions made on the preprocessed grid back to the geometry of
the original image: resample the probabilities back to the cropped shape,
decide the labels, put the crop back into the full grid, and undo the axis
permutation.  Each step is a projection, a per-pixel aggregate or a join on
the pixel key; per-case facts (box, permutation, shapes) are one row per case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamina.functions.joins import join_facts, join_pixels
from lamina.operators import resample
from lamina.session import checkpointed

AXES = ("z", "y", "x")


def permute_axes(pixels: DataFrame, orders: DataFrame, order_col: str = "order") -> DataFrame:
    """Per-case axis permutation: new axis i takes old axis ``order[i]``.
    ``orders`` has one row per case (case_id, order ARRAY<INT>)."""
    coords = F.array(*[F.col(a) for a in AXES])
    cols = [c for c in pixels.columns if c not in AXES]
    j = join_facts(pixels, orders.select("case_id", F.col(order_col).alias("_perm")))
    return j.select(*cols, *[coords[F.col("_perm")[i]].alias(a) for i, a in enumerate(AXES)])


def head_values(pixels: DataFrame, probs: str = "probs") -> DataFrame:
    """Array-valued probabilities -> one row per (pixel, head)."""
    keep = [c for c in pixels.columns if c != probs]
    return pixels.select(*keep, F.posexplode(probs).alias("head", "value")).withColumn(
        "value", F.col("value").cast("double"))


def decide_labels(values: DataFrame, keys=("case_id",)) -> DataFrame:
    """Label = head with the largest value per pixel, the lowest head on ties."""
    best = F.max(F.struct(F.col("value"), (-F.col("head")).alias("neg_head")))
    return (values.groupBy(*keys, *AXES).agg(best.alias("_b"))
            .select(*keys, *AXES, (-F.col("_b.neg_head")).cast("int").alias("label")))


def uncrop(labels: DataFrame, boxes: DataFrame, full_grid: DataFrame, background: int = 0) -> DataFrame:
    """Shift cropped labels by their box start and fill the rest of the full
    grid (``full_grid``: case_id, z, y, x) with ``background``."""
    shifted = (join_facts(labels, boxes.select("case_id", "z0", "y0", "x0"))
               .select("case_id", (F.col("z") + F.col("z0")).alias("z"), (F.col("y") + F.col("y0")).alias("y"),
                       (F.col("x") + F.col("x0")).alias("x"), "label"))
    return (join_pixels(full_grid.select("case_id", *AXES), shifted, ["case_id", *AXES], "left")
            .select("case_id", *AXES, F.coalesce("label", F.lit(background)).alias("label")))


def export_chain(pre_values: DataFrame, crop_shapes: DataFrame, boxes: DataFrame, full_grid: DataFrame,
                 inverse_orders: DataFrame) -> DataFrame:
    """Label maps in the original geometry.

    ``pre_values``: (case_id, head, z, y, x, value) on the preprocessed grid;
    ``crop_shapes``: (case_id, new_shape) = shape of the cropped grid;
    ``boxes``: crop box starts in the permuted frame; ``full_grid``: every
    pixel of the permuted, uncropped grid; ``inverse_orders``: (case_id,
    order) undoing the permutation."""
    shapes = resample.grid_shapes(pre_values, crop_shapes)
    back = resample.resample_linear(pre_values, shapes, keys=("head",))
    labels = checkpointed(decide_labels(back), "export-labels")
    full = uncrop(labels, boxes, full_grid)
    return permute_axes(full, inverse_orders).select("case_id", *AXES, "label")
