"""State per training run, kept while the log streams in.

The logger may write an epoch again after a restart, and rows may arrive late, so
nothing that was computed from an epoch is ever final.  Each run therefore keeps the
current write of every epoch in the state store, in blocks of ``BLOCK`` epochs.  A
batch reads and writes only the blocks it changes; results that depend on them are
sent out again and replace the earlier ones in an upsert table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from lamina.operators.logs import EMA_DECAY
from lamina.streaming.upsert import BATCH_COL, read_batches, read_current, start_upsert

BLOCK = 256
HOUR = 3_600_000_000
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _rank(write: tuple[int, float | None]) -> tuple:
    """Order of two writes of an epoch: the later one, then one with a value, then
    the larger value, where NaN is the largest."""
    time, value = write
    return (time, value is not None, value is not None and value != value, 0.0 if value is None or value != value else value)


def _latest(writes: Iterator[tuple], known: dict) -> dict:
    """The writes that replace what is ``known``, one for each key."""
    new: dict = {}
    for key, write in writes:
        if key not in new or _rank(write) > _rank(new[key]):
            new[key] = write
    return {key: write for key, write in new.items() if key not in known or _rank(write) > _rank(known[key])}


class RunningAverage(StatefulProcessor):
    """The moving average of one run, from the first epoch that changed onwards."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._blocks = handle.getMapState("blocks", "block int", "epochs array<int>, times array<bigint>, values array<double>, averages array<double>")

    def _block(self, block: int) -> dict[int, tuple]:
        """Epoch -> (time, value, average)."""
        if not self._blocks.containsKey((block,)):
            return {}
        epochs, *columns = self._blocks.getValue((block,))
        return dict(zip(epochs, zip(*columns, strict=True), strict=True))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        by_block: dict[int, list] = {}
        for r in rows:
            by_block.setdefault(r.epoch // BLOCK, []).append((r.epoch, (r.time, r.value)))
        changed: dict[int, dict[int, tuple]] = {}
        for block, writes in by_block.items():
            stored = self._block(block)
            new = _latest(iter(writes), {e: s[:2] for e, s in stored.items()})
            if new:
                changed[block] = stored | {e: (*w, None) for e, w in new.items()}
        if not changed:
            return
        numbers = sorted({k[0] for k in self._blocks.keys()} | changed.keys())
        before = [n for n in numbers if n < min(changed)]
        last = None
        if before:
            stored = self._block(before[-1])
            last = stored[max(stored)][2:]
        for n in (n for n in numbers if n >= min(changed)):
            old = self._block(n)
            entries = changed.get(n, old)
            out = {}
            for epoch in sorted(entries):
                time, value, _ = entries[epoch]
                if last is not None:
                    value_now = None if last[0] is None or value is None else EMA_DECAY * last[0] + (1 - EMA_DECAY) * value
                else:
                    value_now = value
                out[epoch] = (time, value, value_now)
                last = (value_now,)
                if epoch not in old or repr(old[epoch][2]) != repr(value_now):
                    yield Row(run_id=key[0], epoch=epoch, ema=value_now)
            self._blocks.updateValue((n,), (list(out), *(list(c) for c in zip(*out.values(), strict=True))))

    def close(self) -> None:
        pass


class FinishedEpochs(StatefulProcessor):
    """Finished epochs of one run by the hour in which they ended."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._blocks = handle.getMapState("blocks", "block int", "keys array<int>, times array<bigint>, values array<double>")
        self._hours = handle.getMapState("hours", "hour bigint", "epochs array<int>, seconds array<double>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        by_block: dict[int, list] = {}
        for r in rows:
            by_block.setdefault(r.epoch // BLOCK, []).append((2 * r.epoch + r.is_end, (r.time, r.value)))
        hours: dict[int, dict[int, float | None]] = {}

        def hour(end: float) -> dict[int, float | None]:
            h = int(end * 1_000_000 // HOUR) * HOUR
            if h not in hours:
                hours[h] = dict(zip(*self._hours.getValue((h,)), strict=True)) if self._hours.containsKey((h,)) else {}
            return hours[h]

        usable = lambda write: write is not None and write[1] is not None and write[1] == write[1]
        for block, writes in by_block.items():
            stored: dict[int, tuple] = {}
            if self._blocks.containsKey((block,)):
                keys, *columns = self._blocks.getValue((block,))
                stored = dict(zip(keys, zip(*columns, strict=True), strict=True))
            new = _latest(iter(writes), stored)
            now = stored | new
            for epoch in {k // 2 for k in new}:
                start, end = 2 * epoch, 2 * epoch + 1
                if start in stored and usable(stored.get(end)):
                    hour(stored[end][1]).pop(epoch, None)
                if start in now and usable(now.get(end)):
                    begun, ended = now[start][1], now[end][1]
                    hour(ended)[epoch] = None if begun is None else ended - begun
            if new:
                self._blocks.updateValue((block,), (list(now), *(list(c) for c in zip(*now.values(), strict=True))))
        for h, epochs in hours.items():
            self._hours.updateValue((h,), (list(epochs), list(epochs.values())))
            known = [s for s in epochs.values() if s is not None]
            yield Row(run_id=key[0], hour=h, epochs=len(epochs), timed=len(known), seconds=float(sum(known)))

    def close(self) -> None:
        pass


@contextmanager
def _rocks_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which these processors need."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def _run(spark: SparkSession, rows: DataFrame, processor: StatefulProcessor, schema: str, keys: list[str], folder: str) -> DataFrame:
    """Read what the stream holds, going on from the state in ``folder``; return the current results."""
    folder = folder.rstrip("/")
    updates = rows.groupBy("run_id").transformWithState(processor, schema, "Update", "None")
    with _rocks_state(spark):
        query = start_upsert(updates, f"{folder}/table", f"{folder}/checkpoint", type(processor).__name__)
    query.awaitTermination()
    return read_current(spark, f"{folder}/table", keys, spark.createDataFrame([], schema))


def stream_ema(spark: SparkSession, log: DataFrame, folder: str, key: str = "mean_fg_dice") -> DataFrame:
    """``run_id``, ``epoch`` and ``ema`` after everything that the streamed ``log``
    holds by now, equal to the batch operator over the whole log."""
    rows = log.where(F.col("key") == key).select("run_id", "epoch", F.unix_micros(F.col("logged_at").cast("timestamp")).alias("time"), "value")
    return _run(spark, rows, RunningAverage(), "run_id bigint, epoch int, ema double", ["run_id", "epoch"], folder)


def stream_epoch_windows(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Epochs that ended in each hour, over all runs, and their mean duration.

    An epoch counts once its start and its end have been logged, in the hour of its
    current end; it moves when a later write changes that.  Epochs without a start
    value count, but not in the mean.  An end that is null or NaN belongs to no hour."""
    is_end = F.col("key") == "epoch_end_timestamps"
    rows = log.where(F.col("key").isin("epoch_start_timestamps", "epoch_end_timestamps")).select(
        "run_id", "epoch", is_end.cast("int").alias("is_end"), F.unix_micros(F.col("logged_at").cast("timestamp")).alias("time"), "value")
    by_run = _run(spark, rows, FinishedEpochs(), "run_id bigint, hour bigint, epochs int, timed int, seconds double", ["run_id", "hour"], folder)
    return (by_run.where("epochs > 0").groupBy(F.timestamp_micros("hour").alias("window_start"))
            .agg(F.sum("epochs").alias("epochs"), F.try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_seconds")))


def training_sessions(spark: SparkSession, log: DataFrame, folder: str, pause: str = "1 hour") -> DataFrame:
    """When each run was training: a session ends where no epoch ended for ``pause``.

    Rows of one session give its first and last end of an epoch and how many
    different epochs ended in it; epochs trained again after a restart count in both
    sessions.  Late rows extend a session or join two."""
    ended = log.where((F.col("key") == "epoch_end_timestamps") & F.col("value").isNotNull() & ~F.isnan("value")).select(
        "run_id", "epoch", F.timestamp_seconds("value").alias("ended"))
    sessions = ended.groupBy("run_id", F.session_window("ended", pause)).agg(
        F.min("ended").alias("first_end"), F.max("ended").alias("last_end"), F.size(F.collect_set("epoch")).cast("long").alias("epochs")
    ).drop("session_window")
    folder = folder.rstrip("/")
    # Late rows can join sessions, so every batch writes all of them, and the newest counts.
    start_upsert(sessions, f"{folder}/table", f"{folder}/checkpoint", "training_sessions", mode="complete").awaitTermination()
    written = read_batches(spark, f"{folder}/table")
    if written is None:
        return spark.createDataFrame([], sessions.schema)
    newest = written.agg(F.max(BATCH_COL)).first()[0]
    return written.where(F.col(BATCH_COL) == newest).select(*sessions.columns).distinct()
