"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamina.session import Scratch


def connected(pairs: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every
    node of ``pairs`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger ones, then to its smaller ones.  Every step is a
    grouped minimum and a join, so no neighbourhood has to fit into a task.
    """
    edges = scratch.save(pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, step = state(edges), 0
    while before[0]:
        step += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = scratch.save(larger, f"{name}-{step}-large")
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = scratch.save(smaller.union(lowest.select("a", F.col("m").alias("b"))).distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step}-large", f"{name}-{step - 1}")
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
