"""Network outputs and grid orientation against plain numpy."""

import numpy as np
import pytest

from lamina.jobs import grid as jobs
from lamina.operators import orientation as ori

PIXEL = "case_id BIGINT, z INT, y INT, x INT"


def rows_of(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_stored_windows_are_turned_back_and_weighted(spark, smoke_dir, tmp_path):
    h, w, heads = 32, 48, 4
    rng = np.random.default_rng(5)
    rows, total, weights, passes = [], np.zeros((h + 16, w, heads)), np.zeros((h + 16, w, 1)), {}
    y, x = np.mgrid[:h, :w]
    weight = np.exp(-(y - 16) ** 2 / 32 - (x - 24) ** 2 / 72)[..., None]
    for top in (0, 16):
        for fy, fx in ((False, False), (True, False), (False, True), (True, True)):
            values = rng.integers(-4, 5, size=(h, w, heads)).astype(float)
            stored = values[::-1 if fy else 1, ::-1 if fx else 1]
            rows += [(1, 1, 0, top, 0, fy, fx, i, j, stored[i, j].tolist()) for i in range(h) for j in range(w)]
            total[top:top + h] += weight * values
            weights[top:top + h] += weight
            passes.setdefault(top, []).append(np.exp(values) / np.exp(values).sum(-1, keepdims=True))
    rows.append((1, 2, 0, 0, 0, False, False, 0, 0, [float("inf"), 0.0, 0.0, 0.0]))
    spark.createDataFrame(rows, "run_id BIGINT, case_id BIGINT, z INT, window_y INT, window_x INT, flip_y BOOLEAN, flip_x BOOLEAN, "
                                "y INT, x INT, logits ARRAY<FLOAT>").write.parquet(f"{tmp_path}/window_logits.parquet")
    spark.read.parquet(f"{smoke_dir}/label_dict.parquet").write.parquet(f"{tmp_path}/label_dict.parquet")
    blended = rows_of(jobs.blend_windows(spark, str(tmp_path)), "case_id", "y", "x")
    assert len(blended) == (h + 16) * w
    assert all(np.allclose(r["logits"], (total / weights)[k[1:]]) for k, r in blended.items())
    merged = rows_of(jobs.tta_merge(spark, str(tmp_path)), "window_y", "y", "x")
    assert len(merged) == 2 * h * w
    assert all(r["n"] == 4 and np.allclose(r["probs"], np.mean(passes[k[0]], axis=0)[k[1:]]) for k, r in merged.items())


def test_grids_turn_and_return(spark):
    grid = np.arange(24).reshape(2, 3, 4)  # z, y, x
    pixels = spark.createDataFrame([("image", case, 0, z, y, x, float(v)) for case in (1, 2, 3) for (z, y, x), v in np.ndenumerate(grid)],
                                   "file_role STRING, case_id BIGINT, channel INT, z INT, y INT, x INT, value DOUBLE")
    # Grid x runs along world y backwards, grid y along world z, grid z along world x.
    turned = [0.1, 0.0, 1.0, -0.9, 0.1, 0.0, 0.0, 0.8, 0.0]
    directions = spark.createDataFrame([("image", 1, turned), ("image", 2, [1.0] * 9)], "file_role STRING, case_id BIGINT, direction ARRAY<DOUBLE>")
    turns = ori.turns(pixels, directions).cache()
    moved = ori.turn_grid(pixels, turns)
    want = grid[:, :, ::-1].transpose(1, 2, 0)
    rows = rows_of(moved, "case_id", "z", "y", "x")
    assert {k[1:]: r["value"] for k, r in rows.items() if k[0] == 1} == dict(np.ndenumerate(want))
    for case in (2, 3):  # tied and unknown directions
        assert {k[1:]: r["value"] for k, r in rows.items() if k[0] == case} == dict(np.ndenumerate(grid))
    back = ori.turn_grid(moved, ori.reverse_turns(turns))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pixels.collect()))
    geometry = spark.createDataFrame([("image", 1, [3.0, 2.0, 1.0]), ("image", 3, [3.0, 2.0, 1.0])], "file_role STRING, case_id BIGINT, spacing ARRAY<DOUBLE>")
    spacing = {r["case_id"]: r["spacing"] for r in ori.turned_spacing(geometry, turns).collect()}
    assert spacing == {1: [2.0, 1.0, 3.0], 3: [3.0, 2.0, 1.0]}
