"""Export chain round trip, and streams whose final state equals the batch jobs."""

import os


from lamina.jobs import catalog as jc
from lamina.operators import export
from lamina.session import scratch_path


def test_export_identity_geometry_is_argmax_with_uncrop(spark):
    probs = [(1, 0, y, x, [0.2, 0.5, 0.3] if (y + x) % 2 else [0.4, 0.4, 0.2]) for y in range(2) for x in range(3)]
    pre = export.head_values(spark.createDataFrame(probs, "case_id BIGINT, z INT, y INT, x INT, probs ARRAY<DOUBLE>"))
    shapes = spark.createDataFrame([(1, [1, 2, 3])], "case_id BIGINT, new_shape ARRAY<INT>")
    boxes = spark.createDataFrame([(1, 0, 1, 2)], "case_id BIGINT, z0 INT, y0 INT, x0 INT")
    grid = spark.createDataFrame([(1, 0, y, x) for y in range(4) for x in range(6)], "case_id BIGINT, z INT, y INT, x INT")
    # swap y and x on the way back
    inv = spark.createDataFrame([(1, [0, 2, 1])], "case_id BIGINT, order ARRAY<INT>")
    out = {(r["y"], r["x"]): r["label"] for r in export.export_chain(pre, shapes, boxes, grid, inv).collect()}
    assert len(out) == 24
    for y in range(4):
        for x in range(6):
            inside = 1 <= y < 3 and 2 <= x < 5
            # ties between heads 0 and 1 go to the lower head
            want = (1 if ((y - 1) + (x - 2)) % 2 else 0) if inside else 0
            assert out[(x, y)] == want


def test_stream_new_cases_equals_batch_and_restarts(spark, smoke_dir):
    folder = scratch_path(spark, "test-new-cases")
    batch = sorted(r["case"] for r in jc.predict_new_cases(spark, smoke_dir).collect())
    assert sorted(r["case"] for r in jc.stream_new_cases(spark, smoke_dir, folder).collect()) == batch
    assert sorted(r["case"] for r in jc.stream_new_cases(spark, smoke_dir, folder).collect()) == batch


def test_epoch_log_stream_equals_batch_and_restarts(spark, smoke_dir):
    from lamina.jobs import logs as jg
    from lamina.operators import logs
    folder = scratch_path(spark, "test-epoch-log")
    cols = ["run_id", "key", "epoch", "value", "n_writes"]

    def value(v):
        return None if v is None else ("nan" if v != v else round(v, 9))

    def rows(df):
        return sorted(((r["run_id"], r["key"], r["epoch"], value(r["value"]), r["n_writes"])
                       for r in df.select(*cols).collect()), key=repr)
    batch = rows(logs.current_log(spark.read.parquet(f"{smoke_dir}/epoch_log.parquet")))
    first = rows(jg._ingested(spark, smoke_dir, folder))
    again = rows(jg._ingested(spark, smoke_dir, folder))
    assert first == batch and again == batch
