"""The number of tasks follows the number of pixels, not the size of their files."""

import pytest
from pyspark.sql import functions as F

from lamina.functions import joins
from lamina.plans import fingerprint


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)


def grid(spark, height, width):
    return spark.createDataFrame([(1, 0, y, x) for y in range(height) for x in range(width)], "case_id bigint, z int, y int, x int")


def test_foreground_values_are_spread(spark, small_tasks):
    image = grid(spark, 32, 48).select("*", F.lit(0).alias("channel"), F.col("x").cast("double").alias("value"))
    mask = grid(spark, 32, 48).select("*", F.when(F.col("x") < 2, 255).otherwise(0).alias("r"), F.lit(0).alias("g"), F.lit(0).alias("b"))
    values = fingerprint.foreground_values(image, mask)
    assert values.rdd.getNumPartitions() == 16 and values.count() == 64
    stats = fingerprint.foreground_intensity_stats(image, mask).first()
    assert (stats["n"], stats["mean"], stats["median"], stats["max"]) == (64, 0.5, 0.5, 1.0)


def test_grouping_gets_more_tasks_only_inside(spark, small_tasks):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with joins.grouped_in_tasks_for(spark, 1600):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def steps_before_dealing(spark, df):
    """What the tasks of a plan do before they deal their rows to others."""
    def below(plan):
        for i in range(plan.children().size()):
            child = plan.children().apply(i)
            yield child.nodeName()
            yield from below(child)

    def walk(plan):
        if plan.nodeName() == "Exchange":
            yield from below(plan)
        for i in range(plan.children().size()):
            yield from walk(plan.children().apply(i))

    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else exchanges are planned while the query runs
    try:
        return set(walk(df._jdf.queryExecution().executedPlan()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
