"""Grid operators on long pixel tables: non-zero box, hole filling, cropping,
mirroring, transposing, and sliding-window tiling and blending.

Per-case quantities (extent, box, window starts) are computed with a partial
aggregate per case and joined back to the pixels on ``case_id``.  That side
has one row per case, so adaptive execution broadcasts it when it is small and
falls back to a shuffle join when the number of cases is large; pixels are
never gathered per case.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamina.functions.columns import mask_label
from lamina.functions.joins import join_facts, join_pixels
from lamina.operators.components import component_runs
from lamina.session import checkpointed

AXES = ("z", "y", "x")
#: Pixels inside the box of their case.
IN_BOX = "z >= z0 and z < z1 and y >= y0 and y < y1 and x >= x0 and x < x1"


def is_nonzero(value: str | Column = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return (v != 0) & ~F.isnan(v)


def case_extent(pixels: DataFrame, keys: Sequence[str] = ("case_id",)) -> DataFrame:
    """Grid extent per case: z range, number of slices, max y + 1, max x + 1."""
    return (pixels.groupBy(*keys)
            .agg(F.min("z").alias("zmin"), F.max("z").alias("zmax"),
                 (F.max("y") + 1).alias("ny"), (F.max("x") + 1).alias("nx"))
            .withColumn("nz", F.col("zmax") - F.col("zmin") + 1))


def nonzero_bbox(image_pixels: DataFrame) -> DataFrame:
    """Half-open box of the pixels that are non-zero in any channel.

    Filling holes never changes a box, so the box is a plain conditional
    min/max per case (one partial aggregate, no per-pixel shuffle)."""
    nz = is_nonzero("value")

    def lo(c):
        return F.min(F.when(nz, F.col(c))).alias(f"{c}0")

    def hi(c):
        return (F.max(F.when(nz, F.col(c))) + 1).alias(f"{c}1")

    return (image_pixels.groupBy("case_id")
            .agg(lo("z"), hi("z"), lo("y"), hi("y"), lo("x"), hi("x"))
            .select("case_id", "z0", "z1", "y0", "y1", "x0", "x1"))


def nonzero_pixels(image_pixels: DataFrame) -> DataFrame:
    """One row per pixel of each case: ``nz`` = non-zero in any channel."""
    return (image_pixels.groupBy("case_id", "z", "y", "x")
            .agg(F.max(is_nonzero("value").cast("int")).cast("boolean").alias("nz")))


def filled_box_mask(image_pixels: DataFrame) -> DataFrame:
    """Non-zero mask with holes filled: one row per pixel of the non-zero box with
    ``inside``.

    A zero pixel is a hole when no face-connected path of zero pixels leads from
    it to the border of the case grid (4 neighbours per slice, 6 in stacks; the
    first and last slice count as border only in stacks).  Everything around the
    box is zero, so a path that reaches a side of the box reaches the border: only
    runs of zero pixels inside the box are followed."""
    px = join_facts(nonzero_pixels(image_pixels), nonzero_bbox(image_pixels)).where(IN_BOX)
    stacks = case_extent(image_pixels).where("nz > 1").select("case_id", F.lit(True).alias("stack"))
    px = checkpointed(join_facts(px, stacks, how="left"), "nonzero-box")
    runs = component_runs(px.where(~F.col("nz")).select("case_id", "z", "y", "x"), ["case_id"], connectivity="face")
    sides = px.select("case_id", "z0", "z1", "y0", "y1", F.col("x0").alias("left"), F.col("x1").alias("right"), "stack").distinct()
    on_side = ((F.col("y") == F.col("y0")) | (F.col("y") == F.col("y1") - 1) | (F.col("x0") == F.col("left")) | (F.col("x1") == F.col("right") - 1)
               | (F.coalesce("stack", F.lit(False)) & ((F.col("z") == F.col("z0")) | (F.col("z") == F.col("z1") - 1))))
    closed = (join_facts(runs.runs, sides).groupBy("case_id", "comp").agg(F.max(on_side).alias("open")).where(~F.col("open")))
    holes = join_pixels(runs.pixels, join_pixels(runs.runs, closed, ["case_id", "comp"]).select("case_id", "z", "y", "run_g"), ["case_id", "z", "y", "run_g"])
    return (join_pixels(px, holes.select("case_id", "z", "y", "x", F.lit(True).alias("hole")), ["case_id", "z", "y", "x"], "left")
            .select("case_id", "z", "y", "x", (F.col("nz") | F.coalesce("hole", F.lit(False))).alias("inside")))


def filled_nonzero_mask(image_pixels: DataFrame) -> DataFrame:
    """The filled mask for every pixel; around the box it is False."""
    around = join_facts(nonzero_pixels(image_pixels), nonzero_bbox(image_pixels)).where(~F.coalesce(F.expr(IN_BOX), F.lit(False)))
    return filled_box_mask(image_pixels).unionByName(around.select("case_id", "z", "y", "x", F.lit(False).alias("inside")))


class Crop(NamedTuple):
    labels: DataFrame   # case_id, z, y, x, label (cropped, -1 outside the filled mask)
    image: DataFrame    # case_id, channel, z, y, x, value (cropped)
    boxes: DataFrame    # case_id, box, original shape


def crop_nonzero(image_pixels: DataFrame, mask_pixels: DataFrame | None) -> Crop:
    """Crop images and reference labels to the non-zero box.

    Label pixels outside the filled non-zero mask that are background become
    -1.  Without a reference the label is 0 inside and -1 outside the mask."""
    box = nonzero_bbox(image_pixels).where(F.col("z0").isNotNull())
    ext = case_extent(image_pixels)
    boxes = box.join(ext.select("case_id", F.array("nz", "ny", "nx").alias("shape_before")), "case_id")
    shifted = [(F.col("z") - F.col("z0")).alias("z"), (F.col("y") - F.col("y0")).alias("y"),
               (F.col("x") - F.col("x0")).alias("x")]
    image = (join_facts(image_pixels, box).where(IN_BOX)
             .select("case_id", "channel", *shifted, F.col("value").cast("double").alias("value")))
    inside = filled_box_mask(image_pixels)
    if mask_pixels is None:
        src = inside.select("case_id", "z", "y", "x", F.lit(0).alias("label"))
    else:
        src = mask_pixels.select("case_id", "z", "y", "x", mask_label().alias("label"))
    labels = (join_pixels(join_facts(src, box).where(IN_BOX), inside, ["case_id", "z", "y", "x"], "left")
              .select("case_id", *shifted,
                      F.when((F.col("label") == 0) & ~F.coalesce("inside", F.lit(False)), F.lit(-1))
                      .otherwise(F.col("label")).alias("label")))
    return Crop(labels, image, boxes)


def common_shape_crop(image_pixels: DataFrame, mask_pixels: DataFrame) -> DataFrame:
    """Crop each image and its mask to the rows and columns both have; one row
    per image pixel that has a mask pixel at the same place."""
    ie = image_pixels.groupBy("case_id").agg(F.max("y").alias("iy"), F.max("x").alias("ix"))
    me = mask_pixels.groupBy("case_id").agg(F.max("y").alias("my"), F.max("x").alias("mx"))
    common = ie.join(me, "case_id").select(
        "case_id", (F.least("iy", "my") + 1).alias("h"), (F.least("ix", "mx") + 1).alias("w"))
    img = (join_facts(image_pixels, common)
           .where((F.col("y") < F.col("h")) & (F.col("x") < F.col("w")))
           .select("case_id", "channel", "z", "y", "x", F.col("value").cast("double").alias("value")))
    lab = mask_pixels.select("case_id", "z", "y", "x", mask_label().alias("label"))
    return join_pixels(img, lab, ["case_id", "z", "y", "x"]).select(
        "case_id", "channel", "z", "y", "x", "value", "label")


def mirror_grid(pixels: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Mirror along the given axes within each case's own extent; mirroring
    twice gives the input back."""
    axes = set(axes)
    if not axes:
        return pixels
    ext = pixels.groupBy("case_id").agg(
        F.min("z").alias("_zmin"), F.max("z").alias("_zmax"), F.max("y").alias("_ymax"), F.max("x").alias("_xmax"))
    flips = {
        "z": F.col("_zmin") + F.col("_zmax") - F.col("z"),
        "y": F.col("_ymax") - F.col("y"),
        "x": F.col("_xmax") - F.col("x"),
    }
    out = join_facts(pixels, ext)
    for a in AXES:
        if a in axes:
            out = out.withColumn(a, flips[a].cast("int"))
    return out.select(*pixels.columns)


def inverse_permutation(perm: Sequence[int]) -> list[int]:
    inv = [0] * len(perm)
    for i, p in enumerate(perm):
        inv[p] = i
    return inv


class Transposed(NamedTuple):
    pixels: DataFrame
    spacing: DataFrame


def transpose_grid(pixels: DataFrame, geometry: DataFrame | None, perm: Sequence[int]) -> Transposed:
    """Permute the axes: new axis i is old axis ``perm[i]``; the image spacing
    is permuted the same way."""
    perm = [int(p) for p in perm]
    if sorted(perm) != [0, 1, 2]:
        raise ValueError(f"not a permutation of the three axes: {perm}")
    old = [F.col(a) for a in AXES]
    out = pixels.select(*[old[perm[AXES.index(c)]].alias(c) if c in AXES else F.col(c)
                          for c in pixels.columns])
    spacing = None
    if geometry is not None:
        spacing = (geometry.where((F.col("file_role") == "image") & (F.size("spacing") == 3))
                   .select("case_id", F.array(*[F.col("spacing")[perm[i]] for i in range(3)]).alias("spacing")))
    return Transposed(out, spacing)


def tile_steps(pixels: DataFrame, patch: Sequence[int], step: float = 0.5) -> DataFrame:
    """Window starts per case and axis: n evenly spaced starts from 0 to
    I - T, rounded half to even; one row per (case_id, axis, k)."""
    if len(patch) != 3:
        raise ValueError("patch size needs three entries (z, y, x)")
    ext = case_extent(pixels)
    sizes = F.array(*[F.struct(F.lit(i).alias("axis"), F.col(c).alias("size"), F.lit(int(t)).alias("patch"))
                      for i, (c, t) in enumerate(zip(("nz", "ny", "nx"), patch))])
    per_axis = ext.select("case_id", F.inline(sizes))
    i = F.greatest("size", "patch")
    cnt = (F.ceil((i - F.col("patch")).cast("double") / (F.col("patch") * F.lit(step))) + 1).cast("int")
    with_n = per_axis.withColumn("n", cnt).withColumn("span", i - F.col("patch"))
    start = F.when(F.col("n") == 1, F.lit(0)).otherwise(
        F.bround(F.col("k").cast("double") * F.col("span") / (F.col("n") - 1), 0)).cast("int")
    return (with_n.select("case_id", "axis", "n", "span", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
            .select("case_id", "axis", "k", start.alias("start")))


def gaussian_axis_factor(patch: int, sigma_scale: float = 1.0 / 8) -> tuple[float, int, int]:
    """(sigma, centre, radius) of one axis of the importance map; the kernel
    is cut at four sigma like a truncated Gaussian filter."""
    sigma = patch * sigma_scale
    return sigma, patch // 2, int(4.0 * sigma + 0.5)


def gaussian_min_nonzero(patch: Sequence[int], sigma_scale: float = 1.0 / 8, peak: float = 10.0) -> float:
    """Smallest non-zero weight of the window (what zero weights are raised to)."""
    w = peak
    for t in patch:
        sigma, c, r = gaussian_axis_factor(int(t), sigma_scale)
        far = max(abs(d - c) for d in range(int(t)) if abs(d - c) <= r)
        w *= math.exp(-(far * far) / (2 * sigma * sigma))
    return w


def gaussian_weight(offsets: Sequence[Column], patch: Sequence[int], sigma_scale: float = 1.0 / 8,
                    peak: float = 10.0) -> Column:
    """Importance weight at an offset inside the window: a separable Gaussian
    with sigma = T/8 around T//2, scaled so the centre is ``peak``; weights
    cut to zero by the kernel radius take the smallest non-zero weight."""
    expo = F.lit(0.0)
    inside = F.lit(True)
    for o, t in zip(offsets, patch):
        sigma, c, r = gaussian_axis_factor(int(t), sigma_scale)
        d = o - F.lit(c)
        expo = expo + d * d / F.lit(2 * sigma * sigma)
        inside = inside & (F.abs(d) <= F.lit(r))
    floor = gaussian_min_nonzero(patch, sigma_scale, peak)
    return F.when(inside, F.lit(peak) * F.exp(-expo)).otherwise(F.lit(floor))


def gaussian_weights(patches: DataFrame, sigma_scale: float = 1.0 / 8, peak: float = 10.0) -> DataFrame:
    """Weight table of every window: ``patches`` (keys..., patch ARRAY<INT> of
    3) -> one row per (keys, oz, oy, ox, weight).  The offsets are generated
    with ``sequence`` + ``explode`` per window, the weights in closed form."""
    keys = [c for c in patches.columns if c != "patch"]
    rows = patches.select(*keys, "patch").collect()
    if len(rows) > 1000:
        raise ValueError("too many window shapes for one weight table")
    out = None
    for r in rows:
        patch = [int(v) for v in r["patch"]]
        part = (patches.where(F.struct(*keys) == F.struct(*[F.lit(r[k]).alias(k) for k in keys]))
                .select(*keys, F.explode(F.sequence(F.lit(0), F.lit(patch[0] - 1))).alias("oz"))
                .select(*keys, "oz", F.explode(F.sequence(F.lit(0), F.lit(patch[1] - 1))).alias("oy"))
                .select(*keys, "oz", "oy", F.explode(F.sequence(F.lit(0), F.lit(patch[2] - 1))).alias("ox")))
        part = part.withColumn("weight", gaussian_weight([F.col("oz"), F.col("oy"), F.col("ox")], patch,
                                                         sigma_scale, peak))
        out = part if out is None else out.unionByName(part)
    return out


def window_maps(steps: DataFrame, patch: Sequence[int]) -> DataFrame:
    """Per case and axis, every (position, window start, offset in window)
    triple: the windows covering each position.  Built from the window starts
    alone, so it has about overlap x extent rows per case and axis."""
    sizes = F.create_map(*[e for i, t in enumerate(patch) for e in (F.lit(i), F.lit(int(t)))])
    return (steps.select("case_id", "axis", "start", sizes[F.col("axis")].alias("_t"))
            .select("case_id", "axis", "start", F.explode(F.sequence(F.lit(0), F.col("_t") - 1)).alias("offset"))
            .select("case_id", "axis", (F.col("start") + F.col("offset")).alias("pos"), "start", "offset"))


def covering_windows(pixels: DataFrame, steps: DataFrame, patch: Sequence[int]) -> DataFrame:
    """Every (pixel, window) pair where the window covers the pixel, with the
    pixel's offset inside the window (columns w*, o*).

    One equi-join per axis on (case_id, position) with the small window map;
    the fan-out is the overlap of the windows, not their count."""
    maps = window_maps(steps, patch)
    zmin = pixels.groupBy("case_id").agg(F.min("z").alias("_z0"))
    out = join_facts(pixels, zmin).withColumn("_pz", F.col("z") - F.col("_z0"))
    local = {"z": "_pz", "y": "y", "x": "x"}
    for i, a in enumerate(AXES):
        m = maps.where(F.col("axis") == i).select("case_id", F.col("pos").alias(local[a]),
                                                  F.col("start").alias(f"w{a}"), F.col("offset").alias(f"o{a}"))
        out = out.join(m, ["case_id", local[a]])
    return out.drop("_z0", "_pz")


def blend_windows(window_logits: DataFrame, patch: Sequence[int], n_heads: int, keys: Sequence[str] = ("case_id",),
                  sigma_scale: float = 1.0 / 8) -> DataFrame:
    """Blend overlapping window logits: sum of weight * logits over all
    windows covering a pixel, divided by the sum of the weights.

    ``window_logits`` has keys, z, y, x, oz, oy, ox (offset inside the window)
    and ``logits`` ARRAY<DOUBLE> of ``n_heads``; each head is one plain sum in
    the aggregation (map-side partial sums, generated code)."""
    w = gaussian_weight([F.col("oz"), F.col("oy"), F.col("ox")], patch, sigma_scale)
    weighted = window_logits.select(*keys, "z", "y", "x", w.alias("w"), "logits")
    sums = [F.sum(F.col("w") * F.col("logits")[h]).alias(f"_s{h}") for h in range(n_heads)]
    agg = weighted.groupBy(*keys, "z", "y", "x").agg(F.sum("w").alias("_wsum"), *sums)
    return agg.select(*keys, "z", "y", "x",
                      F.array(*[F.col(f"_s{h}") / F.col("_wsum") for h in range(n_heads)]).alias("logits"))


def mirror_subsets(axes: Sequence[str]) -> list[tuple[str, ...]]:
    """The identity and every non-empty subset of the mirror axes."""
    axes = list(axes)
    out: list[tuple[str, ...]] = []
    for m in range(1 << len(axes)):
        out.append(tuple(a for i, a in enumerate(axes) if m >> i & 1))
    return out


def tta_merge(mirrored: DataFrame, n_heads: int, keys: Sequence[str] = ("case_id",)) -> DataFrame:
    """Mean over mirrors of predictions made on mirrored inputs.

    ``mirrored`` holds keys, ``mirror`` (ARRAY<STRING> of flipped axes), z, y,
    x in the mirrored frame and ``probs``.  Each prediction is flipped back
    along its own axes, then the probabilities are averaged per pixel."""
    ext = mirrored.groupBy(*keys).agg(F.min("z").alias("_zmin"), F.max("z").alias("_zmax"),
                                      F.max("y").alias("_ymax"), F.max("x").alias("_xmax"))
    back = join_facts(mirrored, ext, list(keys)).select(
        *keys, "mirror", "probs",
        F.when(F.array_contains("mirror", "z"), F.col("_zmin") + F.col("_zmax") - F.col("z")).otherwise(F.col("z")).alias("z"),
        F.when(F.array_contains("mirror", "y"), F.col("_ymax") - F.col("y")).otherwise(F.col("y")).alias("y"),
        F.when(F.array_contains("mirror", "x"), F.col("_xmax") - F.col("x")).otherwise(F.col("x")).alias("x"))
    sums = [F.sum(F.col("probs")[h].cast("double")).alias(f"_s{h}") for h in range(n_heads)]
    agg = back.groupBy(*keys, "z", "y", "x").agg(F.count(F.lit(1)).alias("n"), *sums)
    return agg.select(*keys, "z", "y", "x",
                      F.array(*[F.col(f"_s{h}") / F.col("n") for h in range(n_heads)]).alias("probs"), "n")


# Reference SQL (DuckDB dialect, tables as views under their names) of the
# jobs with their default parameters, used by the tests to check the jobs.

NONZERO_BBOX_SQL = """
SELECT case_id,
       MIN(CASE WHEN value <> 0 AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN z END) AS z0,
       MAX(CASE WHEN value <> 0 AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN z END) + 1 AS z1,
       MIN(CASE WHEN value <> 0 AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN y END) AS y0,
       MAX(CASE WHEN value <> 0 AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN y END) + 1 AS y1,
       MIN(CASE WHEN value <> 0 AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN x END) AS x0,
       MAX(CASE WHEN value <> 0 AND NOT lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN x END) + 1 AS x1
FROM image_pixels GROUP BY case_id
"""

COMMON_SHAPE_CROP_SQL = """
WITH ie AS (SELECT case_id, MAX(y) AS iy, MAX(x) AS ix FROM image_pixels GROUP BY case_id),
     me AS (SELECT case_id, MAX(y) AS my, MAX(x) AS mx FROM mask_pixels GROUP BY case_id),
     c AS (SELECT case_id, LEAST(iy, my) + 1 AS h, LEAST(ix, mx) + 1 AS w FROM ie JOIN me USING (case_id))
SELECT i.case_id, i.channel, i.z, i.y, i.x, CAST(i.value AS DOUBLE) AS value,
       CASE WHEN m.b > 0 THEN 3 WHEN m.g > 0 THEN 2 WHEN m.r > 0 THEN 1 ELSE 0 END AS label
FROM image_pixels i JOIN c ON c.case_id = i.case_id
JOIN mask_pixels m ON m.case_id = i.case_id AND m.z = i.z AND m.y = i.y AND m.x = i.x
WHERE i.y < c.h AND i.x < c.w
"""

# mirror_grid with its default axes (y, x)
MIRROR_YX_SQL = """
WITH e AS (SELECT case_id, MAX(y) AS ym, MAX(x) AS xm FROM image_pixels GROUP BY case_id)
SELECT i.case_id, i.channel, i.z, CAST(e.ym - i.y AS INT) AS y, CAST(e.xm - i.x AS INT) AS x, i.value
FROM image_pixels i JOIN e USING (case_id)
"""

# transpose_grid with its default permutation (0, 2, 1)
TRANSPOSE_YX_SQL = """
SELECT case_id, channel, z, x AS y, y AS x, value FROM image_pixels
"""

# tile_steps with the 2-D window (1, 64, 96) and half overlap
TILE_STEPS_2D_SQL = """
WITH e AS (SELECT case_id, MAX(z) - MIN(z) + 1 AS nz, MAX(y) + 1 AS ny, MAX(x) + 1 AS nx
           FROM image_pixels GROUP BY case_id),
     a AS (SELECT case_id, 0 AS axis, nz AS size, 1 AS patch FROM e
           UNION ALL SELECT case_id, 1, ny, 64 FROM e
           UNION ALL SELECT case_id, 2, nx, 96 FROM e),
     n AS (SELECT case_id, axis, GREATEST(size, patch) - patch AS span,
                  CAST(ceil((GREATEST(size, patch) - patch) / (patch * 0.5)) AS INT) + 1 AS n FROM a),
     k AS (SELECT case_id, axis, span, n, unnest(range(n)) AS k FROM n)
SELECT case_id, axis, CAST(k AS INT) AS k,
       CASE WHEN n = 1 THEN 0 ELSE CAST(round_even(k * span / (n - 1), 0) AS INT) END AS start
FROM k
"""


def mask_outside(image: DataFrame, crop_labels: DataFrame, channels: Sequence[int], fill: float = 0.0) -> DataFrame:
    """Set the chosen channels to ``fill`` where the cropped label is negative
    (outside the non-zero mask); other pixels and channels keep their value."""
    lab = crop_labels.select("case_id", "z", "y", "x", (F.col("label") < 0).alias("_out"))
    j = join_pixels(image, lab, ["case_id", "z", "y", "x"], "left")
    hit = F.coalesce("_out", F.lit(False)) & F.col("channel").isin([int(c) for c in channels])
    return j.withColumn("value", F.when(hit, F.lit(float(fill))).otherwise(F.col("value"))).select(*image.columns)


def outside_to_background(crop_labels: DataFrame) -> DataFrame:
    """Label -1 (outside the non-zero mask) becomes background 0."""
    return crop_labels.withColumn("label", F.when(F.col("label") == -1, F.lit(0)).otherwise(F.col("label")))


def pad_to_patch(pixels: DataFrame, patch: Sequence[int], fill: float, value: str = "value",
                 keys: Sequence[str] = ("case_id",)) -> DataFrame:
    """Cases smaller than the window along an axis are padded with ``fill``
    to the window size, the image centred (the extra pixel, if any, after
    it); other cases pass through.  Padded grids are bounded by the window,
    so generating them never grows with the data."""
    ext = case_extent(pixels, keys)
    pad = [F.greatest(F.lit(int(t)) - F.col(n), F.lit(0)) for t, n in zip(patch, ("nz", "ny", "nx"))]
    shifts = ext.select(*keys, "zmin", *[(p / 2).cast("int").alias(f"_b{a}") for p, a in zip(pad, AXES)],
                        *[F.greatest(F.col(n), F.lit(int(t))).alias(f"_m{a}")
                          for t, n, a in zip(patch, ("nz", "ny", "nx"), AXES)],
                        F.coalesce(pad[0] + pad[1] + pad[2] > 0, F.lit(False)).alias("_padded"))
    moved = (join_facts(pixels, shifts, list(keys))
             .withColumn("z", F.col("z") - F.col("zmin") + F.col("_bz"))
             .withColumn("y", F.col("y") + F.col("_by")).withColumn("x", F.col("x") + F.col("_bx")))
    extra = [c for c in pixels.columns if c not in (*keys, "z", "y", "x", value)]
    grid_rows = (shifts.where("_padded")
                 .select(*keys, F.explode(F.sequence(F.lit(0), F.col("_mz") - 1)).alias("z"), "_my", "_mx")
                 .select(*keys, "z", F.explode(F.sequence(F.lit(0), F.col("_my") - 1)).alias("y"), "_mx")
                 .select(*keys, "z", "y", F.explode(F.sequence(F.lit(0), F.col("_mx") - 1)).alias("x")))
    inner = moved.where("_padded")
    others = moved.where("not _padded").select(*pixels.columns)
    if extra:
        combos = inner.select(*keys, *extra).distinct()
        grid_rows = join_facts(grid_rows, combos, list(keys))
    filled = (join_pixels(grid_rows, inner.select(*keys, *extra, "z", "y", "x", value), [*keys, *extra, "z", "y", "x"], "left")
              .withColumn(value, F.coalesce(F.col(value), F.lit(fill).cast(pixels.schema[value].dataType))))
    return others.unionByName(filled.select(*pixels.columns))


def to_tiles(pixels: DataFrame, tile: Sequence[int], value: str = "value",
             keys: Sequence[str] = ("case_id", "channel")) -> DataFrame:
    """Store layout: one row per (keys, tile) with the tile origin, its extent
    and the values in (z, y, x) order as an array (NULL where a pixel is
    missing).  A row holds at most one tile, never a whole case."""
    tz, ty, tx = (int(t) for t in tile)
    t = (pixels.withColumn("tz", F.floor(F.col("z") / tz).cast("int")).withColumn("ty", F.floor(F.col("y") / ty).cast("int"))
         .withColumn("tx", F.floor(F.col("x") / tx).cast("int"))
         .withColumn("pos", ((F.col("z") - F.col("tz") * tz) * (ty * tx) + (F.col("y") - F.col("ty") * ty) * tx
                             + (F.col("x") - F.col("tx") * tx)).cast("int")))
    entries = F.map_from_entries(F.collect_list(F.struct("pos", value)))
    agg = t.groupBy(*keys, "tz", "ty", "tx").agg(entries.alias("_m"))
    return agg.select(*keys, "tz", "ty", "tx", F.array(*[F.lit(v) for v in (tz, ty, tx)]).alias("tile"),
                      F.transform(F.sequence(F.lit(0), F.lit(tz * ty * tx - 1)), lambda i: F.col("_m")[i]).alias("values"))


def from_tiles(tiles: DataFrame, value: str = "value", keys: Sequence[str] = ("case_id", "channel")) -> DataFrame:
    """Inverse of ``to_tiles``: one row per stored pixel."""
    e = tiles.select(*keys, "tz", "ty", "tx", "tile", F.posexplode("values").alias("pos", value)).where(
        F.col(value).isNotNull())
    tz, ty, tx = F.col("tile")[0], F.col("tile")[1], F.col("tile")[2]
    return e.select(*keys, (F.col("tz") * tz + (F.col("pos") / (ty * tx)).cast("int")).alias("z"),
                    (F.col("ty") * ty + (F.pmod(F.col("pos"), ty * tx) / tx).cast("int")).alias("y"),
                    (F.col("tx") * tx + F.pmod(F.col("pos"), tx)).alias("x"), value)

# pad_to_patch with the 2-D window (1, 64, 96) and fill 0
PAD_TO_PATCH_2D_SQL = """
WITH e AS (SELECT case_id, MIN(z) AS zmin, MAX(z) - MIN(z) + 1 AS nz, MAX(y) + 1 AS ny, MAX(x) + 1 AS nx
           FROM image_pixels GROUP BY case_id),
     s AS (SELECT case_id, zmin, GREATEST(1 - nz, 0) // 2 AS b_z, GREATEST(64 - ny, 0) // 2 AS b_y,
                  GREATEST(96 - nx, 0) // 2 AS b_x, GREATEST(nz, 1) AS m_z, GREATEST(ny, 64) AS m_y,
                  GREATEST(nx, 96) AS m_x,
                  GREATEST(1 - nz, 0) + GREATEST(64 - ny, 0) + GREATEST(96 - nx, 0) > 0 AS padded FROM e),
     m AS (SELECT p.case_id, p.channel, p.z - s.zmin + s.b_z AS z, p.y + s.b_y AS y, p.x + s.b_x AS x, p.value,
                  s.padded FROM image_pixels p JOIN s USING (case_id)),
     ch AS (SELECT DISTINCT case_id, channel FROM m WHERE padded),
     g AS (SELECT ch.case_id, ch.channel, oz AS z, oy AS y, ox AS x
           FROM ch JOIN s USING (case_id), LATERAL (SELECT unnest(range(s.m_z)) AS oz),
                LATERAL (SELECT unnest(range(s.m_y)) AS oy), LATERAL (SELECT unnest(range(s.m_x)) AS ox))
SELECT case_id, channel, CAST(z AS INT) AS z, CAST(y AS INT) AS y, CAST(x AS INT) AS x, value FROM m WHERE NOT padded
UNION ALL
SELECT g.case_id, g.channel, CAST(g.z AS INT), CAST(g.y AS INT), CAST(g.x AS INT), COALESCE(m.value, CAST(0.0 AS FLOAT))
FROM g LEFT JOIN m ON m.case_id = g.case_id AND m.channel = g.channel AND m.z = g.z AND m.y = g.y AND m.x = g.x
"""
