"""Training-log operators: current values, moving averages, checkpoints,
epoch durations, alignment, gaps and per-class series.

The logger writes one row per (run, key, epoch) and sometimes rewrites an
epoch after a restart, so every operator starts from ``current_log``: the
latest write per (run, key, epoch), found with one aggregation (no sort).

Sequential quantities (moving average, best-so-far) are computed as running
sums over windows partitioned by (run, epoch block), never by run alone, so
a run with an extremely long log is still spread over many tasks.  Block
offsets and carries come from a per-block table that is ``BLOCK`` times
smaller than the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Epochs per window partition of the sequential operators.
BLOCK = 1024
EMA_DECAY = 0.9

LOG_KEY = ["run_id", "key", "epoch"]


def current_log(epoch_log: DataFrame) -> DataFrame:
    """Latest write per (run_id, key, epoch) with first write time and write count.

    Writes with the same time should be copies; when they are not, the one
    holding a value wins, then the larger value, then one holding a list, then the
    larger list, so the choice is repeatable."""
    order = F.struct("logged_at", F.col("value").isNotNull(), "value", F.col("values").isNotNull(), "values")
    latest = F.max_by(F.struct("value", "values"), order)
    return (epoch_log.groupBy(*LOG_KEY)
            .agg(latest.alias("_w"), F.max("logged_at").alias("logged_at"),
                 F.min("logged_at").alias("first_logged_at"), F.count(F.lit(1)).alias("n_writes"))
            .select(*LOG_KEY, F.col("_w.value").alias("value"), F.col("_w.values").alias("values"),
                    F.col("logged_at").cast("timestamp").alias("logged_at"),
                    F.col("first_logged_at").cast("timestamp").alias("first_logged_at"),
                    F.col("n_writes").cast("bigint").alias("n_writes")))


def key_series(log: DataFrame, key: str) -> DataFrame:
    """(run_id, epoch, v) of one key of the current log."""
    return log.where(F.col("key") == key).select("run_id", "epoch", F.col("value").alias("v"))


def _blocked(series: DataFrame) -> DataFrame:
    """Add blk, lpos (0-based position inside the block) and gpos (position in the run's series)."""
    s = series.withColumn("blk", F.floor(F.col("epoch") / BLOCK).cast("int"))
    w = Window.partitionBy("run_id", "blk").orderBy("epoch")
    s = s.withColumn("lpos", (F.row_number().over(w) - 1).cast("bigint"))
    sizes = s.groupBy("run_id", "blk").agg(F.count(F.lit(1)).alias("_c"))
    wo = Window.partitionBy("run_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("boff", F.coalesce(F.sum("_c").over(wo), F.lit(0)).cast("bigint")).drop("_c")
    return s.join(offsets, ["run_id", "blk"]).withColumn("gpos", F.col("boff") + F.col("lpos"))


def ema(series: DataFrame, decay: float = EMA_DECAY) -> DataFrame:
    """Moving average over (run_id, epoch, v) in epoch order: the first value,
    then decay * previous + (1 - decay) * v.  A NaN makes the rest NaN, a
    missing value (NULL) makes the rest NULL.

    Closed form: ema_t = sum_k c_k decay^(t-k) v_k with c_0 = 1, else 1 - decay.
    Inside a block the weights are scaled to the block start (no overflow);
    earlier blocks enter through their block-end values.
    """
    d = float(decay)
    b = _blocked(series)
    c = F.when(F.col("gpos") == 0, F.lit(1.0)).otherwise(F.lit(1.0 - d))
    w = (Window.partitionBy("run_id", "blk").orderBy("lpos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nan_free = F.when(F.isnan("v"), F.lit(0.0)).otherwise(F.col("v").cast("double"))
    b = b.withColumn("_s", F.sum(c * F.pow(F.lit(d), -F.col("lpos").cast("double")) * nan_free).over(w))
    b = b.withColumn("local", F.pow(F.lit(d), F.col("lpos").cast("double")) * F.col("_s"))
    # The average at the end of each block, carried over all earlier blocks of the run.
    ends = (b.groupBy("run_id", "blk")
            .agg(F.max_by("local", "lpos").alias("end_local"), F.count(F.lit(1)).alias("n")))
    start = F.struct(F.lit(0.0).alias("last"), F.array().cast("array<struct<blk:int,carry:double>>").alias("blocks"))
    carried = F.aggregate(
        F.array_sort(F.collect_list(F.struct("blk", "end_local", "n"))), start,
        lambda acc, x: F.struct(
            (x["end_local"] + F.pow(F.lit(d), x["n"].cast("double")) * acc["last"]).alias("last"),
            F.concat(acc["blocks"], F.array(F.struct(x["blk"].alias("blk"), (F.lit(d) * acc["last"]).alias("carry"))))
            .alias("blocks")),
        lambda acc: acc["blocks"])
    carry = ends.groupBy("run_id").agg(carried.alias("_blocks")).select("run_id", F.inline("_blocks"))
    first_bad = (b.groupBy("run_id")
                 .agg(F.min(F.when(F.isnan("v"), F.col("gpos"))).alias("nan_pos"),
                      F.min(F.when(F.col("v").isNull(), F.col("gpos"))).alias("null_pos")))
    out = (b.join(carry, ["run_id", "blk"], "left")
           .join(first_bad, "run_id", "left"))
    value = F.col("local") + F.pow(F.lit(d), F.col("lpos").cast("double")) * F.coalesce("carry", F.lit(0.0))
    # a missing value leaves the average unknown from then on, a NaN makes it NaN
    value = (F.when(F.col("null_pos").isNotNull() & (F.col("gpos") >= F.col("null_pos")), F.lit(None).cast("double"))
             .when(F.col("nan_pos").isNotNull() & (F.col("gpos") >= F.col("nan_pos")), F.lit(float("nan")))
             .otherwise(value))
    return out.select("run_id", "epoch", value.alias("ema"))


def ema_metric(epoch_log: DataFrame, key: str = "mean_fg_dice") -> DataFrame:
    return ema(key_series(current_log(epoch_log), key))


def best_checkpoint(ema_rows: DataFrame) -> DataFrame:
    """Rows whose ema beats every earlier non-NaN ema of the run; the first epoch always counts."""
    s = ema_rows.select("run_id", "epoch", F.col("ema").alias("v"))
    b = _blocked(s)
    valid = F.when(~F.isnan("v"), F.col("v"))
    w_prev = (Window.partitionBy("run_id", "blk").orderBy("lpos")
              .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_prev_in_blk", F.max(valid).over(w_prev))
    bmax = b.groupBy("run_id", "blk").agg(F.max(valid).alias("_bmax"))
    wb = Window.partitionBy("run_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    bmax = bmax.withColumn("_prev_blocks", F.max("_bmax").over(wb)).drop("_bmax")
    j = b.join(bmax, ["run_id", "blk"])
    prev = F.greatest("_prev_in_blk", "_prev_blocks")
    keep = (F.col("gpos") == 0) | (F.col("v").isNotNull() & ~F.isnan("v") & (prev.isNull() | (F.col("v") > prev)))
    return j.where(keep).select("run_id", "epoch", F.col("v").alias("ema"))


def epoch_durations(log: DataFrame) -> DataFrame:
    """Seconds per (run_id, epoch) having both a start and an end entry (NULL
    seconds when one of them holds no value)."""
    t = log.where(F.col("key").isin("epoch_start_timestamps", "epoch_end_timestamps"))
    per = t.groupBy("run_id", "epoch").agg(
        F.max(F.when(F.col("key") == "epoch_start_timestamps", F.col("value"))).alias("start"),
        F.max(F.when(F.col("key") == "epoch_end_timestamps", F.col("value"))).alias("end"),
        F.count(F.when(F.col("key") == "epoch_start_timestamps", F.lit(1))).alias("_ns"),
        F.count(F.when(F.col("key") == "epoch_end_timestamps", F.lit(1))).alias("_ne"))
    return (per.where((F.col("_ns") > 0) & (F.col("_ne") > 0))
            .select("run_id", "epoch", (F.col("end") - F.col("start")).alias("seconds"), "end"))


def fastest_epoch(durations: DataFrame) -> DataFrame:
    return durations.groupBy("run_id").agg(
        F.min("seconds").alias("fastest"), F.sum("seconds").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("epochs"))


def log_align(log: DataFrame) -> DataFrame:
    """Rows with epoch below the shortest key's epoch count of the run."""
    per_key = log.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("_n"))
    n = per_key.groupBy("run_id").agg(F.min("_n").alias("n"))
    return (log.join(n, "run_id").where(F.col("epoch") < F.col("n"))
            .select("run_id", "key", "epoch", "value", "values"))


def log_gaps(log: DataFrame) -> DataFrame:
    """(run_id, key, epoch) missing below the largest logged epoch of that run and key."""
    top = log.groupBy("run_id", "key").agg(F.max("epoch").alias("_m"))
    expected = top.where(F.col("_m") > 0).select(
        "run_id", "key", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)).alias("epoch"))
    return expected.join(log.select("run_id", "key", "epoch"), ["run_id", "key", "epoch"], "left_anti")


def log_explode(log: DataFrame, key: str = "dice_per_class_or_region") -> DataFrame:
    """One row per (run_id, epoch, class i >= 1) of a list-valued key."""
    return (log.where((F.col("key") == key) & F.col("values").isNotNull())
            .select("run_id", "epoch", F.posexplode("values").alias("_i", "value"))
            .select("run_id", "epoch",
                    F.concat(F.lit(f"{key}/class_"), (F.col("_i") + 1).cast("string")).alias("key"),
                    "value"))


def hourly_epochs(durations: DataFrame) -> DataFrame:
    """Count and mean duration of epochs per hour of their end time."""
    end_ts = F.timestamp_seconds(F.col("end"))
    return (durations.groupBy(F.window(end_ts, "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("epochs"), F.avg("seconds").alias("mean_seconds"))
            .select(F.col("w.start").alias("window_start"), F.col("epochs").cast("bigint"), "mean_seconds"))


# DuckDB statements of what the log operators return, over the tables as views.
CURRENT_LOG_SQL = """
SELECT run_id, key, epoch, w.value AS value, w."values" AS "values", logged_at, first_logged_at, n_writes
FROM (SELECT run_id, key, epoch, arg_max({'value': value, 'values': "values"},
                     {'t': logged_at, 'a': value IS NOT NULL, 'v': value, 'b': "values" IS NOT NULL, 'w': "values"}) AS w,
             max(logged_at) AS logged_at, min(logged_at) AS first_logged_at, count(*) AS n_writes
      FROM epoch_log GROUP BY run_id, key, epoch)
"""

EMA_SQL = f"""
WITH RECURSIVE cur AS ({CURRENT_LOG_SQL}),
s AS (SELECT run_id, epoch, value AS v, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos
      FROM cur WHERE key = 'mean_fg_dice'),
r AS (SELECT run_id, epoch, pos, v AS ema FROM s WHERE pos = 1
      UNION ALL
      SELECT s.run_id, s.epoch, s.pos, 0.9 * r.ema + 0.1 * s.v FROM r JOIN s ON s.run_id = r.run_id AND s.pos = r.pos + 1)
SELECT run_id, epoch, ema FROM r
"""

BEST_CHECKPOINT_SQL = f"""
WITH e AS ({EMA_SQL}),
o AS (SELECT run_id, epoch, ema,
             row_number() OVER w AS pos,
             max(CASE WHEN NOT isnan(ema) THEN ema END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM e WINDOW w AS (PARTITION BY run_id ORDER BY epoch))
SELECT run_id, epoch, ema FROM o
WHERE pos = 1 OR (NOT isnan(ema) AND (prev IS NULL OR ema > prev))
"""

EPOCH_DURATIONS_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL})
SELECT a.run_id, a.epoch, b.value - a.value AS seconds
FROM cur a JOIN cur b ON a.run_id = b.run_id AND a.epoch = b.epoch
WHERE a.key = 'epoch_start_timestamps' AND b.key = 'epoch_end_timestamps'
"""

FASTEST_EPOCH_SQL = f"""
SELECT run_id, min(seconds) AS fastest, sum(seconds) AS total, count(*) AS epochs
FROM ({EPOCH_DURATIONS_SQL}) GROUP BY run_id
"""

LOG_ALIGN_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL}),
n AS (SELECT run_id, min(c) AS n FROM (SELECT run_id, key, count(*) AS c FROM cur GROUP BY 1, 2) GROUP BY 1)
SELECT cur.run_id, key, epoch, value, "values" FROM cur JOIN n USING (run_id) WHERE epoch < n.n
"""

LOG_GAPS_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL}),
m AS (SELECT run_id, key, max(epoch) AS m FROM cur GROUP BY 1, 2),
e AS (SELECT run_id, key, unnest(range(0, m)) AS epoch FROM m)
SELECT e.run_id, e.key, CAST(e.epoch AS INTEGER) AS epoch FROM e
ANTI JOIN cur ON cur.run_id = e.run_id AND cur.key = e.key AND cur.epoch = e.epoch
"""

LOG_EXPLODE_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL})
SELECT run_id, epoch, 'dice_per_class_or_region/class_' || CAST(i AS VARCHAR) AS key, "values"[i] AS value
FROM cur, range(1, CAST(len("values") AS BIGINT) + 1) t(i)
WHERE key = 'dice_per_class_or_region' AND "values" IS NOT NULL
"""

STREAM_EPOCH_WINDOWS_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL}),
d AS (SELECT a.value AS start_s, b.value AS end_s FROM cur a JOIN cur b ON a.run_id = b.run_id AND a.epoch = b.epoch
      WHERE a.key = 'epoch_start_timestamps' AND b.key = 'epoch_end_timestamps' AND b.value IS NOT NULL)
SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(CAST(end_s * 1000000 AS BIGINT))) AS window_start,
       count(*) AS epochs, avg(end_s - start_s) AS mean_seconds
FROM d GROUP BY 1
"""
