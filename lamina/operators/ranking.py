"""Seeded orderings with a global position, computed without a single-partition window.

A seeded split needs every key's 0-based position in a pseudo-random order
(fold = position mod k, train = position < 0.7 n, ...).  A plain
``row_number()`` over the whole table runs in one task.  Here keys are spread
over hash buckets; each bucket is numbered on its own (in parallel), and a
bucket's offset is the running total of the bucket sizes before it, computed
on a table of at most ``buckets`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lamina.functions.columns import seeded_hash
from lamina.functions.joins import join_pixels

DEFAULT_BUCKETS = 1024


def seeded_positions(df: DataFrame, key_cols: Sequence[str], seed: int | str,
                     group_cols: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``pos`` (0-based position in a seeded order within ``group_cols``) and
    ``n`` (size of the group).  Rows should be distinct on group + key columns."""
    key_cols, group_cols = list(key_cols), list(group_cols)
    h = seeded_hash(seed, *key_cols)
    d = (df.withColumn("_h", h)
         .withColumn("_bk", F.pmod(F.col("_h"), F.lit(buckets)).cast("int")))
    w = Window.partitionBy(*group_cols, "_bk").orderBy("_h", *key_cols)
    d = d.withColumn("_rn", F.row_number().over(w) - 1)
    sizes = d.groupBy(*group_cols, "_bk").agg(F.count(F.lit(1)).alias("_c"))
    wo = Window.partitionBy(*group_cols).orderBy("_bk")
    offsets = (sizes
               .withColumn("_off", F.coalesce(F.sum("_c").over(wo.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("n", F.sum("_c").over(Window.partitionBy(*group_cols)))
               .drop("_c"))
    return (join_pixels(d, offsets, group_cols + ["_bk"])
            .withColumn("pos", (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_h", "_bk", "_rn", "_off"))
