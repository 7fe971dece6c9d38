"""Streams over the training log with late and repeated rows between restarts,
compared with the batch operators and with values written by hand."""

import datetime as dt
import math

import pytest

from lamina.jobs import logs as jobs
from lamina.operators import logs

SCHEMA = "run_id long, key string, epoch int, value double, values array<double>, logged_at timestamp"
T0 = dt.datetime(2026, 3, 1)
START, END, DICE = "epoch_start_timestamps", "epoch_end_timestamps", "mean_fg_dice"


def write(spark, root, rows):
    """Append one file of invented log rows (run, key, epoch, value, minute of writing)."""
    table = [(run, key, epoch, value, None, T0 + dt.timedelta(minutes=minute)) for run, key, epoch, value, minute in rows]
    spark.createDataFrame(table, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/epoch_log.parquet")


def averages(df):
    return {(r["run_id"], r["epoch"]): None if r["ema"] is None else "nan" if math.isnan(r["ema"]) else round(r["ema"], 12) for r in df.collect()}


def test_average_follows_late_and_repeated_epochs(spark, tmp_path):
    root, state = str(tmp_path), str(tmp_path / "state")
    batches = [
        [(1, DICE, e, e / 1000, e) for e in range(600) if e not in (3, 300)] + [(2, DICE, 0, None, 0), (2, DICE, 1, 0.5, 1)],
        # A late epoch, one logged again later, one logged again with an older time, and two new runs.
        [(1, DICE, 300, 0.9, 300), (1, DICE, 599, 0.1, 9000), (1, DICE, 10, 5.0, 1), (3, DICE, 5, 0.5, 1), (4, DICE, 0, float("nan"), 1), (4, DICE, 1, 1.0, 2)],
        [(1, DICE, 3, 0.7, 3), (3, DICE, 4, 0.25, 1), (2, DICE, 0, 0.5, 0), (4, DICE, 2, None, 3), (4, DICE, 3, 1.0, 4), (1, "lrs", 0, 9.0, 9999)],
    ]
    for rows in batches:
        write(spark, root, rows)
        found = averages(jobs.stream_ema(spark, root, state))
        assert found == averages(logs.ema_metric(spark.read.schema(SCHEMA).parquet(f"{root}/epoch_log.parquet")))
    assert found[3, 4] == 0.25 and found[3, 5] == round(0.9 * 0.25 + 0.1 * 0.5, 12)
    assert found[4, 1] == "nan" and found[4, 3] is None and found[2, 1] == 0.5
    assert averages(jobs.stream_ema(spark, root, state)) == found  # nothing new


def test_hours_follow_late_and_repeated_epochs(spark, tmp_path):
    root, state = str(tmp_path), str(tmp_path / "state")
    base = T0.replace(tzinfo=dt.UTC).timestamp()
    pair = lambda run, epoch, start, end, minute: [(run, START, epoch, base + 60 * start, minute), (run, END, epoch, base + 60 * end, minute)]
    hours = lambda: {(r["window_start"] - T0).total_seconds() / 3600: (r["epochs"], r["mean_seconds"]) for r in jobs.stream_epoch_windows(spark, root, state).collect()}
    write(spark, root, pair(1, 0, 0, 10, 10) + pair(1, 1, 10, 30, 30) + pair(2, 0, 50, 70, 70) + [(2, END, 1, base + 60 * 80, 80)])
    assert hours() == {0: (2, 900), 1: (1, 1200)}
    # Epoch 1 of run 1 is trained again two hours later; the missing start of run 2 arrives late.
    write(spark, root, pair(1, 1, 130, 140, 140) + [(2, START, 1, base + 60 * 70, 71)])
    assert hours() == {0: (1, 600), 1: (2, 900), 2: (1, 600)}
    write(spark, root, pair(1, 0, 0, 5, 5))  # older than what is known
    assert hours() == {0: (1, 600), 1: (2, 900), 2: (1, 600)}


def test_sessions_are_joined_by_late_rows(spark, tmp_path):
    root, state = str(tmp_path), str(tmp_path / "state")
    base = T0.replace(tzinfo=dt.UTC).timestamp()
    end = lambda run, epoch, minute: (run, END, epoch, base + 60 * minute, minute)
    sessions = lambda: sorted((r["run_id"], (r["first_end"] - T0).seconds // 60, (r["last_end"] - T0).seconds // 60, r["epochs"])
                              for r in jobs.training_sessions(spark, root, state).collect())
    write(spark, root, [end(1, 0, 0), end(1, 1, 30), end(1, 2, 120), end(2, 0, 30)])
    assert sessions() == [(1, 0, 30, 2), (1, 120, 120, 1), (2, 30, 30, 1)]
    write(spark, root, [end(1, 3, 75), end(1, 2, 121)])
    assert sessions() == [(1, 0, 121, 4), (2, 30, 30, 1)]


@pytest.mark.parametrize("other", [(None, [0.9]), (0.4, [9.0]), (0.5, None), (0.5, [0.1, 5.0])])
def test_larger_value_wins_before_lists_count(spark, other):
    rows = [(1, "k", 0, 0.5, [0.2], T0), (1, "k", 0, *other, T0)]
    assert logs.current_log(spark.createDataFrame(rows, SCHEMA)).first()["values"] == [0.2]


def test_unknown_average_saves_no_checkpoint(spark):
    rows = [(1, 0, None), (1, 1, None), (2, 0, 0.5), (2, 1, 0.4), (2, 2, 0.6), (2, 3, float("nan"))]
    found = logs.best_checkpoint(spark.createDataFrame(rows, "run_id long, epoch int, ema double")).collect()
    assert sorted((r["run_id"], r["epoch"]) for r in found) == [(1, 0), (2, 0), (2, 2)]


def test_ingest_reports_missing_epochs(spark, tmp_path):
    write(spark, str(tmp_path), [(1, "lrs", e, 0.1, e) for e in (0, 1, 4)])
    assert jobs.run_training_log_ingest(spark, str(tmp_path), str(tmp_path / "state")).count() == 3
    gaps = spark.read.parquet(str(tmp_path / "state" / "gaps" / "*"))
    assert sorted(r["epoch"] for r in gaps.collect()) == [2, 3]
