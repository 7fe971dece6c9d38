"""The epoch log as a stream: a restartable upsert of the current value per
(run, key, epoch).

The only state is the per-(run, key, epoch) aggregate (latest write, first
write time, write count).  It lives in the streaming state store, is
checkpointed, and is mirrored to an upsert table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.operators import logs
from lamina.streaming.upsert import read_current, start_upsert


class IngestPaths(NamedTuple):
    table: str
    checkpoint: str


def paths_under(folder: str) -> IngestPaths:
    folder = folder.rstrip("/")
    return IngestPaths(f"{folder}/current_log", f"{folder}/checkpoint")


def ingest_epoch_log(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Run the ingest stream until it has read what the source holds
    (resuming from the checkpoint in ``folder`` if one exists) and return the
    current log."""
    p = paths_under(folder)
    q = start_upsert(logs.current_log(stream), p.table, p.checkpoint, "epoch_log_ingest")
    q.awaitTermination()
    empty = logs.current_log(spark.createDataFrame([], stream.schema))
    return read_current(spark, p.table, logs.LOG_KEY, empty)


def ingest_report(current: DataFrame) -> DataFrame:
    """Epochs missing before the last epoch per run and key."""
    return logs.log_gaps(current)


def current_only(current: DataFrame) -> DataFrame:
    return current.select("run_id", "key", "epoch", "value", "values", "logged_at", "first_logged_at",
                          F.col("n_writes").cast("bigint"))
