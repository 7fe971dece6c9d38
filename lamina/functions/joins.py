"""Joins of pixel tables, and how many tasks share one.

Spark takes a table for small if its files are.  A label map needs a few bits a
pixel in Parquet, so Spark would take millions of pixels for a small table and
send them through the driver to every task.  These joins name the small side.
For the same reason a task planned by file size may get tens of millions of pixels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pixels for one task; sorted or summed up they need one or two hundred MB.
ROWS_PER_TASK = 500_000


def join_pixels(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables with a row for each pixel or run of pixels: both are
    dealt by ``keys`` and sorted, and neither has to fit into memory."""
    return left.join(right.hint("merge"), list(keys), how)


def join_facts(pixels: DataFrame, facts: DataFrame, keys: str | Sequence[str] = "case_id", how: str = "inner") -> DataFrame:
    """Join pixels to a few numbers for each case (its shape, box or statistics).
    Every task gets the facts, about 100 bytes a case; the pixels stay where they are."""
    return pixels.join(F.broadcast(facts), keys, how)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """So many tasks that what one of them holds of ``rows`` pixels does not grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def deal_pixels(pixels: DataFrame, rows: int, keys: Sequence[str]) -> DataFrame:
    """Deal about ``rows`` pixels by ``keys`` over ``tasks_for`` them."""
    return pixels.repartition(tasks_for(pixels.sparkSession, rows), *keys)


@contextmanager
def grouped_in_tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs inside groups about ``rows`` pixels in ``tasks_for`` them, or in as
    many tasks as the session asks for if these are more."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(before), tasks_for(spark, rows))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
