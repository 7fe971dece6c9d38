"""Plans tables: inheritance between named configurations, and merging a
newly planned set of configurations into a stored plans table.

Inheritance is resolved by iterated joins of the ancestor table with the
parent table until no chain grows; a chain that reaches its own start is a
cycle and a chain that names an absent parent is broken.  Both are rejected
with the reason.  The loop runs at most once per configuration of the
largest plans file, and each round is a join on (plans, name).
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lamina.session import checkpointed


CUT_EVERY = 8


class Resolved(NamedTuple):
    props: DataFrame     # plans, name, prop, value, source
    rejects: DataFrame   # plans, name, reason


def ancestors(plan_configs: DataFrame) -> DataFrame:
    """(plans, name, ancestor, depth, status) - every configuration with each
    configuration of its chain (itself at depth 0); status of the chain:
    'ok', 'cycle' or 'missing_parent'."""
    cfg = plan_configs.select("plans", "name", "inherits_from").dropDuplicates(["plans", "name"])
    parents = cfg.select("plans", F.col("name").alias("ancestor"), F.col("inherits_from").alias("next"))
    chain = cfg.select("plans", "name", F.col("name").alias("ancestor"), F.lit(0).alias("depth"),
                       F.col("inherits_from").alias("next"), F.lit(False).alias("done"), F.lit(None).cast("string").alias("status"))
    frontier = chain
    seen = chain
    # ends by itself: a chain stops at its root, at a missing parent or where it repeats
    for depth in count():
        open_ = frontier.where(~F.col("done") & F.col("next").isNotNull())
        if open_.limit(1).count() == 0:
            break
        step = (open_.select("plans", "name", F.col("next").alias("ancestor"), (F.col("depth") + 1).alias("depth"))
                .join(parents, ["plans", "ancestor"], "left")
                .join(cfg.select("plans", F.col("name").alias("ancestor"), F.lit(True).alias("exists")),
                      ["plans", "ancestor"], "left"))
        repeat = seen.select("plans", "name", "ancestor", F.lit(True).alias("again")).distinct()
        step = step.join(repeat, ["plans", "name", "ancestor"], "left")
        step = step.select(
            "plans", "name", "ancestor", "depth", "next",
            (F.col("again").isNotNull() | F.col("exists").isNull()).alias("done"),
            F.when(F.col("exists").isNull(), F.lit("missing_parent"))
            .when(F.col("again").isNotNull(), F.lit("cycle")).alias("status"))
        seen = seen.unionByName(step)
        frontier = step
        if (depth + 1) % CUT_EVERY == 0:
            # chains are a few levels deep; cut the lineage only for long ones
            frontier = checkpointed(frontier, "plans-chain")
            seen = checkpointed(seen, "plans-chain")
    bad = (seen.where(F.col("status").isNotNull()).groupBy("plans", "name")
           .agg(F.min("status").alias("chain_status")))
    return (seen.where(F.col("status").isNull()).drop("status")
            .join(bad, ["plans", "name"], "left")
            .select("plans", "name", "ancestor", "depth", F.coalesce("chain_status", F.lit("ok")).alias("status")))


def config_inherit(plan_configs: DataFrame) -> Resolved:
    """Full property set of every configuration: its parent's resolved props
    overridden by its own, recursively; ``source`` names the configuration
    that set the value."""
    anc = ancestors(plan_configs)
    ok = anc.where(F.col("status") == "ok")
    props = (plan_configs.select("plans", F.col("name").alias("ancestor"), F.explode("props").alias("prop", "value"))
             .dropDuplicates(["plans", "ancestor", "prop"]))
    w = Window.partitionBy("plans", "name", "prop").orderBy("depth")
    resolved = (ok.join(props, ["plans", "ancestor"])
                .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                .select("plans", "name", "prop", "value", F.col("ancestor").alias("source")))
    rejects = (anc.where(F.col("status") != "ok").select("plans", "name", F.col("status").alias("reason"))
               .distinct())
    return Resolved(resolved, rejects)


def plans_upsert(existing: DataFrame, new: DataFrame) -> DataFrame:
    """One row per (plans, name): the new row where the new set has one, the
    stored row otherwise.  Running it again with the same new set changes
    nothing."""
    cols = ["plans", "name", "inherits_from", "props"]
    fresh = new.select(*cols).dropDuplicates(["plans", "name"])
    kept = existing.select(*cols).join(fresh.select("plans", "name"), ["plans", "name"], "left_anti")
    return kept.unionByName(fresh).dropDuplicates(["plans", "name"])


# Reference SQL (DuckDB dialect): inheritance resolved with a recursive query.
CONFIG_INHERIT_SQL = """
WITH RECURSIVE cfg AS (SELECT DISTINCT plans, name, inherits_from FROM plan_configs),
chain(plans, name, ancestor, depth, nxt, path, status) AS (
    SELECT plans, name, name, 0, inherits_from, [name], CAST(NULL AS VARCHAR) FROM cfg
    UNION ALL
    SELECT c.plans, c.name, c.nxt, c.depth + 1, p.inherits_from, list_append(c.path, c.nxt),
           CASE WHEN p.name IS NULL THEN 'missing_parent' WHEN list_contains(c.path, c.nxt) THEN 'cycle' END
    FROM chain c LEFT JOIN cfg p ON p.plans = c.plans AND p.name = c.nxt
    WHERE c.nxt IS NOT NULL AND c.status IS NULL),
bad AS (SELECT DISTINCT plans, name FROM chain WHERE status IS NOT NULL),
props AS (SELECT DISTINCT plans, name AS ancestor, unnest(map_keys(props)) AS prop,
                 unnest(map_values(props)) AS value FROM plan_configs),
ranked AS (SELECT c.plans, c.name, pr.prop, pr.value, c.ancestor AS source,
                  ROW_NUMBER() OVER (PARTITION BY c.plans, c.name, pr.prop ORDER BY c.depth) AS rn
           FROM chain c JOIN props pr ON pr.plans = c.plans AND pr.ancestor = c.ancestor
           WHERE c.status IS NULL
             AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.plans = c.plans AND b.name = c.name))
SELECT plans, name, prop, value, source FROM ranked WHERE rn = 1
"""
