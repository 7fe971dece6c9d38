"""The hardest pixel losses of a run, compared with a plain sort."""

import math

import pytest
from pyspark.sql import functions as F

from lamina.operators import evaluate

PIXEL = "case_id BIGINT, z INT, y INT, x INT"


def reference(spark, n):
    """Made-up masks: every pixel has label 1."""
    return spark.range(n).select(F.lit(1).cast("bigint").alias("case_id"), F.lit(0).alias("z"), F.lit(0).alias("y"), F.col("id").cast("int").alias("x"),
                                 F.lit(255).alias("r"), F.lit(0).alias("g"), F.lit(0).alias("b"))


def saved(spark, runs):
    """Made-up predictions: the probability of label 1 at x = 0, 1, ... of each run."""
    rows = [(run, 1, 0, 0, x, None if p is None else [0.0, p]) for run, values in runs.items() for x, p in enumerate(values)]
    return spark.createDataFrame(rows, f"run_id BIGINT, {PIXEL}, probs ARRAY<DOUBLE>")


def test_hardest_losses_equal_a_sort(spark):
    spread = [(i * 7 % 40 + 1) / 41 for i in range(40)]
    runs = {1: spread, 2: [0.5] * 25 + [0.0] * 2, 3: [1.0] * 30, 4: [0.1] * 9, 5: [None] * 20, 6: [0.5] * 10 + [None] * 5}
    twice = saved(spark, {1: spread[:1]})  # a repeated row counts again
    beyond = saved(spark, {7: [0.5] * 50}).where("x >= 40")  # no reference there
    found = {r["run_id"]: r for r in evaluate.topk_hard_mean(saved(spark, runs).union(twice).union(beyond), reference(spark, 40)).collect()}
    assert found.keys() == {*range(1, 8)}
    runs |= {1: spread + spread[:1], 7: []}
    for run, values in runs.items():
        losses = sorted((-math.log(max(p, 1e-8)) for p in values if p is not None), reverse=True)
        n = len(losses) // 10
        assert found[run]["n"] == n
        assert found[run]["topk_ce"] == (pytest.approx(sum(losses[:n]) / n, rel=1e-12) if n else None)


def test_a_probability_that_is_not_a_number_leaves_its_run_without_a_mean(spark):
    found = evaluate.topk_hard_mean(saved(spark, {1: [float("nan")] * 20, 2: [0.5] * 20}), reference(spark, 20)).collect()
    assert {r["run_id"]: (r["topk_ce"], r["n"]) for r in found} == {1: (None, 2), 2: (pytest.approx(math.log(2)), 2)}


def test_losses_are_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(r):
        read.add(1)
        return r

    masks = reference(spark, 40).withColumn("r", F.udf(seen, "int")("r"))
    assert evaluate.topk_hard_mean(saved(spark, {1: [0.5] * 40}), masks).first()["n"] == 4
    assert read.value == 40
