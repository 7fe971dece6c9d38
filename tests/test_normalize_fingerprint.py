"""Normalization schemes and fingerprint statistics against numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from lamina.plans import fingerprint

IMG = "case_id BIGINT, channel INT, z INT, y INT, x INT, value FLOAT"
MASK = "case_id BIGINT, z INT, y INT, x INT, r SMALLINT, g SMALLINT, b SMALLINT"
GEO = "case_id BIGINT, file_role STRING, spacing ARRAY<DOUBLE>"


def rows_of(case, arr, channel=0):
    arr = np.asarray(arr, dtype=float)
    return [(case, channel, 0, y, x, float(arr[y, x])) for y in range(arr.shape[0]) for x in range(arr.shape[1])]


def fg_fixture(spark):
    rng = np.random.default_rng(3)
    img, mask = [], []
    for case, (n, mu) in enumerate([(200, 10.0), (30, 50.0), (400, -5.0)]):
        vals = rng.normal(mu, 3.0, size=(n,))
        for i, v in enumerate(vals):
            img.append((case, 0, 0, 0, i, float(v)))
            mask.append((case, 0, 0, i, 0, 9 if i % 4 else 0, 0))
    # a case without foreground and a NaN foreground pixel
    img.append((9, 0, 0, 0, 0, 1.0))
    mask.append((9, 0, 0, 0, 0, 0, 0))
    img.append((0, 0, 0, 0, 999, float("nan")))
    mask.append((0, 0, 0, 999, 1, 0, 0))
    return spark.createDataFrame(img, IMG), spark.createDataFrame(mask, MASK)


def _fg(img, mask):
    m = {(c, x) for c, z, y, x, r, g, b in mask.collect() if r or g or b}
    vals = {}
    for c, ch, z, y, x, v in img.collect():
        if (c, x) in m and not math.isnan(v):
            vals.setdefault(c, []).append(v)
    return {c: np.array(v) for c, v in vals.items()}


@pytest.mark.parametrize("statistics", [fingerprint.fg_stats_case, fingerprint.foreground_intensity_stats])
def test_foreground_pixels_are_joined_once(spark, statistics):
    at = spark.range(60).select(F.lit(1).cast("long").alias("case_id"), F.lit(0).alias("z"), F.lit(0).alias("y"), F.col("id").cast("int").alias("x"))
    img = at.select("case_id", F.lit(0).alias("channel"), "z", "y", "x", (F.col("x") % 7).cast("float").alias("value"))
    mask = at.select("case_id", "z", "y", "x", F.lit(255).alias("r"), F.lit(0).alias("g"), F.lit(0).alias("b"))
    img = img.withColumn("value", F.when(F.col("value") == 0, F.lit(-0.0)).otherwise(F.col("value")))
    df = statistics(img, mask)
    assert df.first()["max"] == 6.0 and math.copysign(1, df.first()["min"]) == -1
    assert "LeftSemi" not in df._jdf.queryExecution().optimizedPlan().toString()  # done before, its counts are stored


def test_fg_stats_and_pooled_stats_exact(spark):
    img, mask = fg_fixture(spark)
    per = _fg(img, mask)
    rows = {r["case_id"]: r for r in fingerprint.fg_stats_case(img, mask).collect()}
    assert rows[9]["n_fg"] == 0 and rows[9]["median"] is None
    for c, v in per.items():
        assert rows[c]["n_fg"] == len(v)
        assert math.isclose(rows[c]["median"], np.percentile(v, 50), rel_tol=1e-12)
        assert math.isclose(rows[c]["p00_5"], np.percentile(v, 0.5), rel_tol=1e-12)
        assert math.isclose(rows[c]["p99_5"], np.percentile(v, 99.5), rel_tol=1e-12)
    pooled = np.concatenate(list(per.values()))
    r = fingerprint.foreground_intensity_stats(img, mask).collect()[0]
    assert r["n"] == len(pooled)
    assert math.isclose(r["std"], pooled.std(), rel_tol=1e-9)
    assert math.isclose(r["p99_5"], np.percentile(pooled, 99.5), rel_tol=1e-12)


def test_channel_fingerprint_equal_weight(spark):
    img, mask = fg_fixture(spark)
    per = _fg(img, mask)
    r = fingerprint.channel_fingerprint(img, mask).collect()[0]
    lo, hi = min(v.min() for v in per.values()), max(v.max() for v in per.values())
    tol = 0.01 * (hi - lo)
    # exact equal-weight mixture: every case's values weigh 1 / (cases * n_case)
    vals = np.concatenate(list(per.values()))
    w = np.concatenate([np.full(len(v), 1.0 / (len(per) * len(v))) for v in per.values()])
    order = np.argsort(vals)
    cdf = np.cumsum(w[order])
    mean = float(np.sum(w * vals))
    assert r["min"] == lo and r["max"] == hi
    assert abs(r["mean"] - mean) < tol
    assert abs(r["std"] - math.sqrt(np.sum(w * (vals - mean) ** 2))) < tol
    for q, name in [(0.5, "median"), (0.005, "p00_5"), (0.995, "p99_5")]:
        exact = vals[order][np.searchsorted(cdf, q)]
        assert abs(r[name] - exact) < tol


@pytest.mark.parametrize("spacings,shapes,expected", [
    ([[999.0, 1.0, 1.0]] * 3, [(1, 50, 60)] * 3, None),
    ([[1.0, 1.0, 1.0], [1.2, 1.0, 1.0], [1.1, 0.9, 1.0]], [(40, 40, 40)] * 3, [1.1, 1.0, 1.0]),
])
def test_spacing_target(spark, spacings, shapes, expected):
    geo = spark.createDataFrame([(i, "image", s) for i, s in enumerate(spacings)] + [(7, "image", [1.0, 2.0])], GEO)
    img = spark.createDataFrame([(i, 0, z, sh[1] - 1, sh[2] - 1, 1.0) for i, sh in enumerate(shapes)
                                 for z in range(sh[0])], IMG)
    got = list(fingerprint.spacing_target(geo, img).collect()[0]["target"])
    if expected is None:
        # the coarse axis gets its 10th percentile, at least the largest other median + 1e-5
        assert got[1:] == [1.0, 1.0] and math.isclose(got[0], 999.0)
    else:
        assert np.allclose(got, expected)


def test_axis_order_and_separate_axis(spark):
    geo = spark.createDataFrame([(1, "image", [1.0, 5.0, 1.0]), (2, "image", [2.0, 2.0, 2.0]),
                                 (3, "image", [4.0, 4.0, 1.0])], GEO)
    order = {r["case_id"]: (list(r["order"]), list(r["inverse"])) for r in fingerprint.axis_order(geo).collect()}
    assert order[1] == ([1, 0, 2], [1, 0, 2])
    assert order[3] == ([0, 1, 2], [0, 1, 2])
    sep = {r["case_id"]: (r["separate"], r["axis"])
           for r in fingerprint.separate_axis_decision(geo, [1.0, 1.0, 1.0]).collect()}
    assert sep == {1: (True, 1), 2: (False, None), 3: (False, None)}
    sep2 = {r["case_id"]: r["axis"] for r in fingerprint.separate_axis_decision(geo, [6.0, 1.0, 1.0]).collect()}
    assert sep2[2] == 0


def test_new_shape_rounds_half_even(spark):
    geo = spark.createDataFrame([(1, "image", [1.0, 1.25, 0.5])], GEO)
    img = spark.createDataFrame([(1, 0, 0, 9, 4, 1.0)], IMG)
    r = fingerprint.new_shape(geo, img, [1.0, 1.0, 1.0]).collect()[0]
    assert list(r["old_shape"]) == [1, 10, 5]
    assert list(r["new_shape"]) == [1, 12, 2]   # 12.5 -> 12, 2.5 -> 2
