"""Training-log jobs (batch and streaming) with their default parameters."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lamina.operators import logs
from lamina.session import scratch_path
from lamina.sources.tables import Tables, stream_table
from lamina.streaming import epoch_log as stream
from lamina.streaming import run_state


def _current(spark: SparkSession, root: str) -> DataFrame:
    return logs.current_log(Tables(spark, root).epoch_log)


def ema_metric(spark: SparkSession, root: str) -> DataFrame:
    return logs.ema_metric(Tables(spark, root).epoch_log)


def best_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    return logs.best_checkpoint(ema_metric(spark, root))


def epoch_durations(spark: SparkSession, root: str) -> DataFrame:
    return logs.epoch_durations(_current(spark, root)).drop("end")


def fastest_epoch(spark: SparkSession, root: str) -> DataFrame:
    return logs.fastest_epoch(logs.epoch_durations(_current(spark, root)))


def log_align(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_align(_current(spark, root))


def log_gaps(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_gaps(_current(spark, root))


def log_explode(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_explode(_current(spark, root))


def _ingested(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Current log after streaming the whole epoch log (new state folder unless given)."""
    folder = folder or scratch_path(spark, "epoch-log-ingest")
    return stream.ingest_epoch_log(spark, stream_table(spark, root, "epoch_log"), folder)


def training_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the epoch log into the keyed current-value table and return it."""
    return stream.current_only(_ingested(spark, root))


def run_training_log_ingest(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Bring the current-value table below ``folder`` up to date with the log and
    write which epochs are missing, as a new table ``gaps/<time>``."""
    current = _ingested(spark, root, folder)
    gaps = f"{folder.rstrip('/')}/gaps/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    stream.ingest_report(current).write.parquet(gaps)
    return stream.current_only(current)


def stream_ema(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Moving-average Dice of every run, kept up to date while the log streams in."""
    folder = folder or scratch_path(spark, "running-average")
    return run_state.stream_ema(spark, stream_table(spark, root, "epoch_log"), folder)


def stream_epoch_windows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Finished epochs of each hour and their mean duration, from the streaming log."""
    folder = folder or scratch_path(spark, "epoch-windows")
    return run_state.stream_epoch_windows(spark, stream_table(spark, root, "epoch_log"), folder)


def training_sessions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """When each run was training, and how many epochs it finished each time."""
    folder = folder or scratch_path(spark, "training-sessions")
    return run_state.training_sessions(spark, stream_table(spark, root, "epoch_log"), folder)
