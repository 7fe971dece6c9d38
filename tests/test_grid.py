"""Grid operators on small hand-built images."""

import math

import numpy as np
from pyspark.sql import functions as F

from lamina.jobs import grid as jobs
from lamina.jobs import plans
from lamina.operators import grid

IMG = "case_id BIGINT, channel INT, z INT, y INT, x INT, value FLOAT"
MASK = "case_id BIGINT, z INT, y INT, x INT, r SMALLINT, g SMALLINT, b SMALLINT"


def image_rows(case, arr, channel=0):
    arr = np.asarray(arr, dtype=float)
    if arr.ndim == 2:
        arr = arr[None]
    return [(case, channel, z, y, x, float(arr[z, y, x]))
            for z in range(arr.shape[0]) for y in range(arr.shape[1]) for x in range(arr.shape[2])]


RING = [[0, 0, 0, 0, 0, 0],
        [0, 5, 5, 5, 0, 0],
        [0, 5, 0, 5, 0, 0],
        [0, 5, 5, 5, 0, 0],
        [0, 0, 0, 0, 0, 0]]


def test_nonzero_bbox_half_open_and_nan(spark):
    arr = np.array(RING, dtype=float)
    arr[4, 5] = np.nan  # NaN counts as zero
    rows = image_rows(1, arr) + image_rows(2, np.zeros((2, 2)))
    df = spark.createDataFrame(rows, IMG)
    got = {r["case_id"]: tuple(r)[1:] for r in grid.nonzero_bbox(df).collect()}
    assert got[1] == (0, 1, 1, 4, 1, 4)
    assert got[2] == (None,) * 6


def test_filled_mask_and_crop_labels(spark):
    img = spark.createDataFrame(image_rows(1, RING), IMG)
    mask_rows = [(1, 0, y, x, 0, 0, 0) for y in range(5) for x in range(6)]
    mask_rows = [(c, z, y, x, 200 if (y, x) == (1, 1) else r, g, b) for c, z, y, x, r, g, b in mask_rows]
    mask = spark.createDataFrame(mask_rows, MASK)
    inside = {(r["y"], r["x"]): r["inside"] for r in grid.filled_nonzero_mask(img).collect()}
    assert inside[(2, 2)] is True          # the hole is filled
    assert inside[(0, 0)] is False and inside[(4, 5)] is False
    crop = grid.crop_nonzero(img, mask)
    labels = {(r["y"], r["x"]): r["label"] for r in crop.labels.collect()}
    assert len(labels) == 9                # the 3 x 3 box
    assert labels[(0, 0)] == 1 and labels[(1, 1)] == 0
    assert all(v >= 0 for v in labels.values())
    box = crop.boxes.collect()[0]
    assert list(box["shape_before"]) == [1, 5, 6]


def test_crop_marks_outside_background(spark):
    arr = [[1, 0, 0], [0, 0, 0], [0, 0, 1]]
    img = spark.createDataFrame(image_rows(1, arr), IMG)
    mask = spark.createDataFrame([(1, 0, y, x, 0, 0, 0) for y in range(3) for x in range(3)], MASK)
    labels = {(r["y"], r["x"]): r["label"] for r in grid.crop_nonzero(img, mask).labels.collect()}
    assert labels[(0, 0)] == 0 and labels[(2, 2)] == 0 and labels[(1, 1)] == -1


def test_mirror_twice_and_transpose_inverse(spark):
    rows = image_rows(1, np.arange(12).reshape(3, 4)) + image_rows(2, np.arange(8).reshape(2, 2, 2))
    df = spark.createDataFrame(rows, IMG)
    twice = grid.mirror_grid(grid.mirror_grid(df, ["z", "y", "x"]), ["z", "y", "x"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, df.collect()))
    once = {(r["case_id"], r["y"], r["x"]): r["value"] for r in grid.mirror_grid(df, ["x"]).collect()}
    assert once[(1, 0, 0)] == 3.0
    perm = [2, 0, 1]
    t = grid.transpose_grid(df, None, perm).pixels
    back = grid.transpose_grid(t, None, grid.inverse_permutation(perm)).pixels
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def expected_steps(size, patch, step):
    size = max(size, patch)
    n = math.ceil((size - patch) / (patch * step)) + 1
    if n == 1:
        return [0]
    return [int(round(k * (size - patch) / (n - 1))) for k in range(n)]  # Python rounds half to even


def test_tile_steps_formula(spark):
    rows = image_rows(1, np.zeros((1, 70, 130))) + image_rows(2, np.zeros((3, 20, 96)))
    df = spark.createDataFrame(rows, IMG)
    got = {}
    for r in grid.tile_steps(df, [1, 64, 96], 0.5).collect():
        got.setdefault((r["case_id"], r["axis"]), []).append((r["k"], r["start"]))
    for (case, axis), ks in got.items():
        size = {1: (1, 70, 130), 2: (3, 20, 96)}[case][axis]
        assert [s for _, s in sorted(ks)] == expected_steps(size, [1, 64, 96][axis], 0.5)


def test_gaussian_weights_peak_and_floor(spark):
    patches = spark.createDataFrame([("p", [1, 16, 24])], "name STRING, patch ARRAY<INT>")
    w = grid.gaussian_weights(patches).toPandas()
    assert len(w) == 16 * 24
    assert math.isclose(w["weight"].max(), 10.0)
    top = w.loc[w["weight"].idxmax()]
    assert (top["oy"], top["ox"]) == (8, 12)
    assert w["weight"].min() > 0


def test_blend_of_equal_windows_is_identity(spark):
    patch = [1, 4, 4]
    rows = [(1, 0, y, x, [float(y), float(x)]) for y in range(7) for x in range(6)]
    px = spark.createDataFrame(rows, "case_id BIGINT, z INT, y INT, x INT, logits ARRAY<DOUBLE>")
    steps = grid.tile_steps(px, patch, 0.5)
    cov = grid.covering_windows(px, steps, patch)
    assert cov.groupBy("y", "x").count().where("count < 1").count() == 0
    out = {(r["y"], r["x"]): list(r["logits"]) for r in grid.blend_windows(cov, patch, 2).collect()}
    assert len(out) == 42
    for (y, x), v in out.items():
        assert np.allclose(v, [y, x])


def test_tta_merge_flips_back(spark):
    base = [(1, 0, y, x, [float(y * 3 + x), 1.0]) for y in range(2) for x in range(3)]
    df = spark.createDataFrame(base, "case_id BIGINT, z INT, y INT, x INT, probs ARRAY<FLOAT>")
    parts = []
    for s in grid.mirror_subsets(["y", "x"]):
        m = grid.mirror_grid(df, s).withColumn("mirror", F.array(*[F.lit(a) for a in s]).cast("array<string>"))
        parts.append(m)
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    out = {(r["y"], r["x"]): (list(r["probs"]), r["n"]) for r in grid.tta_merge(allm, 2).collect()}
    for y in range(2):
        for x in range(3):
            assert out[(y, x)] == ([float(y * 3 + x), 1.0], 4)


def brute_linear(arr, new):
    """Multilinear resampling by the stated rule, axis by axis."""
    out = np.asarray(arr, dtype=float)
    for ax, m in enumerate(new):
        n = out.shape[ax]
        res = []
        for i in range(m):
            p = min(max((i + 0.5) * n / m - 0.5, 0.0), n - 1)
            f = int(math.floor(p))
            frac = p - f
            a = np.take(out, f, axis=ax)
            if frac > 0:
                b = np.take(out, min(f + 1, n - 1), axis=ax)
                a = a * (1 - frac) + b * frac
            res.append(a)
        out = np.stack(res, axis=ax)
    return out


def brute_nearest(arr, new):
    out = np.asarray(arr, dtype=float)
    for ax, m in enumerate(new):
        n = out.shape[ax]
        idx = [min(max(int(np.round((i + 0.5) * n / m - 0.5)), 0), n - 1) for i in range(m)]
        out = np.take(out, idx, axis=ax)
    return out


def test_cases_without_spacing_keep_their_shape(spark, smoke_dir, tmp_path):
    arr = np.arange(1, 25).reshape(4, 6)
    spacing = {1: [1.0, 2.3, 2.3], 2: None, 3: [2.3, 2.3], 4: "no row"}
    geometry = [("image", case, s) for case, s in spacing.items() if s != "no row"]
    tables = {
        "image_pixels": spark.createDataFrame([row for case in spacing for row in image_rows(case, arr)], IMG),
        "mask_pixels": spark.createDataFrame([(case, 0, y, x, 255, 0, 0) for case in spacing for y in range(4) for x in range(6)], MASK),
        "case_geometry": spark.createDataFrame(geometry, "file_role STRING, case_id BIGINT, spacing ARRAY<DOUBLE>"),
        "plan_configs": spark.read.parquet(f"{smoke_dir}/plan_configs.parquet"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.resample_nearest, jobs.resample_linear, jobs.resample_separate_axis, jobs.resample_labels):
        found = job(spark, str(tmp_path)).toPandas()
        assert found.groupby("case_id").size().to_dict() == {1: 96, 2: 24, 3: 24, 4: 24}, job.__name__
        if "value" in found:
            same = found[found.case_id > 1]
            assert (same.value == arr[same.y, same.x]).all()
    prepared = {r["case_id"]: (r["image_pixels"], r["label_pixels"]) for r in plans.plan_and_preprocess(spark, str(tmp_path)).collect()}
    assert prepared == {1: (96, 96), 2: (24, 24), 3: (24, 24), 4: (24, 24)}


def test_softmax_sigmoid_and_outside_mask(spark):
    from lamina.functions.columns import sigmoid, softmax
    df = spark.createDataFrame([([1000.0, 1000.0, 998.0],), ([0.0, math.log(3.0), -50.0],)], "l ARRAY<DOUBLE>")
    rows = [list(r[0]) for r in df.select(softmax("l")).collect()]
    e = math.exp(-2.0)
    assert np.allclose(rows[0], [1 / (2 + e), 1 / (2 + e), e / (2 + e)])
    assert np.allclose(rows[1][:2], [0.25, 0.75], atol=1e-12)
    sig = [list(r[0]) for r in df.select(sigmoid("l")).collect()]
    assert np.allclose(sig[1][:2], [0.5, 0.75])
    img = spark.createDataFrame(image_rows(1, [[5, 6]]) + image_rows(1, [[7, 8]], channel=1), IMG)
    lab = spark.createDataFrame([(1, 0, 0, 0, -1), (1, 0, 0, 1, 2)], "case_id BIGINT, z INT, y INT, x INT, label INT")
    out = {(r["channel"], r["x"]): r["value"] for r in grid.mask_outside(img, lab, [0]).collect()}
    assert out == {(0, 0): 0.0, (0, 1): 6.0, (1, 0): 7.0, (1, 1): 8.0}
    assert sorted(r["label"] for r in grid.outside_to_background(lab).collect()) == [0, 2]


def test_crop_job_matches_brute_force_on_smallest_tables(spark, smoke_dir):
    from collections import deque

    from lamina.jobs import grid as jgr
    img = spark.read.parquet(f"{smoke_dir}/image_pixels.parquet").collect()
    mask = spark.read.parquet(f"{smoke_dir}/mask_pixels.parquet").collect()
    nz, pixels = {}, {}
    for r in img:
        k = (r["case_id"], r["z"], r["y"], r["x"])
        pixels.setdefault(k, False)
        if r["value"] != 0 and not math.isnan(r["value"]):
            pixels[k] = True
    want = {}
    for case in {k[0] for k in pixels}:
        pts = {k[1:]: v for k, v in pixels.items() if k[0] == case}
        on = [p for p, v in pts.items() if v]
        if not on:
            continue
        zs, ys, xs = zip(*on)
        box = (min(zs), max(zs) + 1, min(ys), max(ys) + 1, min(xs), max(xs) + 1)
        zmin, zmax = min(p[0] for p in pts), max(p[0] for p in pts)
        ymax, xmax = max(p[1] for p in pts), max(p[2] for p in pts)
        stack = zmax > zmin
        seen = set()
        q = deque(p for p, v in pts.items() if not v and (p[1] in (0, ymax) or p[2] in (0, xmax)
                                                           or (stack and p[0] in (zmin, zmax))))
        seen.update(q)
        while q:
            z, y, x = q.popleft()
            for d in ((1, 0, 0), (-1, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)):
                n = (z + d[0], y + d[1], x + d[2])
                if n in pts and not pts[n] and n not in seen:
                    seen.add(n)
                    q.append(n)
        for r in mask:
            if r["case_id"] != case:
                continue
            z, y, x = r["z"], r["y"], r["x"]
            if not (box[0] <= z < box[1] and box[2] <= y < box[3] and box[4] <= x < box[5]):
                continue
            lab = 3 if r["b"] > 0 else 2 if r["g"] > 0 else 1 if r["r"] > 0 else 0
            inside = (z, y, x) in pts and (z, y, x) not in seen
            want[(case, z - box[0], y - box[2], x - box[4])] = -1 if lab == 0 and not inside else lab
    got = {(r["case_id"], r["z"], r["y"], r["x"]): r["label"] for r in jgr.crop_nonzero(spark, smoke_dir).collect()}
    assert got == want
