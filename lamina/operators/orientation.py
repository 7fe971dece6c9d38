"""Bringing grids to one axis orientation and back.

The scanner records for every file which world axis each grid axis follows.  A
turn says, for each axis of the result in the order x, y, z, from which axis of
the input it comes (``source``), whether it runs backwards (``reverse``) and the
sum of that axis's smallest and largest coordinate (``ends``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamina.functions.columns import mask_label

FILE = ["file_role", "case_id"]


def grid_files(image_pixels: DataFrame, mask_pixels: DataFrame) -> DataFrame:
    """Pixels of images and of masks (channel 0, value = label) in one layout."""
    images = image_pixels.select(F.lit("image").alias("file_role"), "case_id", "channel", "z", "y", "x", F.col("value").cast("double").alias("value"))
    masks = mask_pixels.select(F.lit("label").alias("file_role"), "case_id", F.lit(0).alias("channel"), "z", "y", "x",
                               mask_label().cast("double").alias("value"))
    return images.unionByName(masks)


def turns(pixels: DataFrame, scan_orientation: DataFrame) -> DataFrame:
    """One row per file; ``source`` is NULL where the direction is missing, not
    finite, tied or names a world axis twice."""
    extents = pixels.groupBy(*FILE).agg(F.array(*[(F.min(a) + F.max(a)).cast("int") for a in "xyz"]).alias("ends"))
    d = F.col("direction")
    finite = (F.size(d) == 9) & F.forall(d, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    known = scan_orientation.groupBy(*FILE).agg(F.max("direction").alias("direction")).where(finite)
    for j, axis in enumerate("xyz"):
        column = F.array(*[d[3 * i + j] for i in range(3)])
        size = F.transform(column, F.abs)
        world = F.when(F.size(F.filter(size, lambda v: v == F.array_max(size))) == 1, F.array_position(size, F.array_max(size)).cast("int") - 1)
        known = known.withColumn(f"world_{axis}", world).withColumn(f"back_{axis}", F.get(column, F.col(f"world_{axis}")) < 0)
    worlds, backs = F.array(*[f"world_{a}" for a in "xyz"]), F.array(*[f"back_{a}" for a in "xyz"])
    known = known.select(*FILE, worlds.alias("worlds"), backs.alias("backs")).where(F.sort_array("worlds") == F.array(*map(F.lit, range(3))))
    source = F.array(*[F.array_position("worlds", F.lit(i)).cast("int") - 1 for i in range(3)])
    pick = lambda values: F.transform("source", lambda j: F.get(F.col(values), j))
    return (extents.join(known, FILE, "left").withColumn("source", F.when(F.col("worlds").isNotNull(), source))
            .select(*FILE, "source", pick("backs").alias("reverse"), pick("ends").alias("ends")))


def reverse_turns(turned: DataFrame) -> DataFrame:
    """The turns that lead back to the grid as it was scanned."""
    back = F.array(*[F.array_position("source", F.lit(i)).cast("int") - 1 for i in range(3)])
    pick = lambda values: F.transform("back", lambda j: F.get(F.col(values), j))
    return (turned.withColumn("back", F.when(F.col("source").isNotNull(), back))
            .select(*FILE, F.col("back").alias("source"), pick("reverse").alias("reverse"), pick("ends").alias("ends")))


def turn_grid(pixels: DataFrame, turned: DataFrame) -> DataFrame:
    """Every pixel at its new place; files without a known turn stay as they are."""
    at = F.array("x", "y", "z")
    rows = pixels.join(turned, FILE, "left")
    moved = []
    for i, axis in enumerate("xyz"):
        old = F.get(at, F.col("source")[i])
        new = F.when(F.col("reverse")[i], F.col("ends")[i] - old).otherwise(old)
        moved.append(F.when(F.col("source").isNull(), F.col(axis)).otherwise(new).cast("int").alias(axis))
    return rows.select(*FILE, "channel", *reversed(moved), "value")


def turned_spacing(case_geometry: DataFrame, turned: DataFrame) -> DataFrame:
    """Spacing (z, y, x) of each file in its new axis order."""
    moved = F.array(*[F.get("spacing", 2 - F.col("source")[i]) for i in (2, 1, 0)])
    return case_geometry.join(turned, FILE, "left").select(
        *FILE, F.when(F.col("source").isNull() | (F.size("spacing") != 3), F.col("spacing")).otherwise(moved).alias("spacing"))
