"""A store of training images from which patches are read without whole images.

Images and labels lie in tiles, one row per tile, sorted by case, slice and place.
Parquet keeps the smallest and largest key of every few rows, so a filter on these
keys skips the tiles that a patch does not touch, inside files too.  A small table
beside the tiles lists the cases with their sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

TILE = (32, 48)
KEYS = ["case_id", "z", "tile_y", "tile_x"]
#: Tiles between two entries of the page index.
_PAGE_TILES = "16"


def write_tile_store(pixels: DataFrame, folder: str, tile: tuple[int, int] = TILE) -> None:
    """Write ``pixels`` (case_id, z, y, x, value, label) as a new store below ``folder``.

    A tile holds the pixels that exist, each with its place, so images of any size
    and with missing pixels come back as they were.
    """
    placed = pixels.select("case_id", "z", F.floor(F.col("y") / tile[0]).cast("int").alias("tile_y"), F.floor(F.col("x") / tile[1]).cast("int").alias("tile_x"),
                           F.struct("y", "x", "value", "label").alias("pixel"))
    tiles = placed.groupBy(*KEYS).agg(F.sort_array(F.collect_list("pixel")).alias("pixels"))
    foreground = F.exists("pixels", lambda p: p["label"] > 0)
    (tiles.select(*KEYS, foreground.alias("foreground"), "pixels").repartitionByRange(*KEYS).sortWithinPartitions(*KEYS)
     .write.option("parquet.page.row.count.limit", _PAGE_TILES).parquet(f"{folder}/tiles"))
    sizes = pixels.groupBy("case_id").agg(F.sort_array(F.collect_set("z")).alias("slices"), (F.max("y") + 1).alias("size_y"), (F.max("x") + 1).alias("size_x"))
    sizes.select("*", F.lit(tile[0]).alias("tile_height"), F.lit(tile[1]).alias("tile_width")).write.parquet(f"{folder}/cases")


def stored_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The cases of a store: ``slices``, ``size_y``, ``size_x`` and the size of its tiles."""
    return spark.read.parquet(f"{folder}/cases")


def stored_pixels(spark: SparkSession, folder: str, wanted: Column) -> DataFrame:
    """Pixels of the tiles for which ``wanted`` holds; a condition on the keys or on
    ``foreground`` is pushed into the scan."""
    return spark.read.parquet(f"{folder}/tiles").where(wanted).select("case_id", "z", F.inline("pixels"))


def touching(patches: Sequence[Row], size: tuple[int, int], tile: tuple[int, int]) -> Column:
    """True for tiles that one of the patches touches (``case_id``, ``z``, ``corner_y``
    and ``corner_x``).  The condition names every patch: use it for one batch."""
    one = lambda p: (F.col("case_id") == p["case_id"]) & (F.col("z") == p["z"]) & reduce(Column.__and__, (
        F.col(f"tile_{a}").between(p[f"corner_{a}"] // t, (p[f"corner_{a}"] + n - 1) // t) for a, n, t in zip("yx", size, tile, strict=True)))
    return reduce(Column.__or__, map(one, patches), F.lit(False))
