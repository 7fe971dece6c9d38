"""Training-loader style operators: padding, patch sampling and extraction,
tile storage, extra splits, codecs and readers."""

import numpy as np

from lamina.functions.columns import region_key, region_members
from lamina.operators import grid, results, splits
from lamina.sources.tables import read_metadata_csv

IMG = "case_id BIGINT, channel INT, z INT, y INT, x INT, value FLOAT"


def img_rows(case, arr, channel=0):
    arr = np.asarray(arr, dtype=float)
    return [(case, channel, 0, y, x, float(arr[y, x])) for y in range(arr.shape[0]) for x in range(arr.shape[1])]


def test_pad_to_patch_centres_small_cases(spark):
    rows = img_rows(1, np.arange(6).reshape(2, 3) + 1) + img_rows(2, np.ones((5, 5)))
    df = spark.createDataFrame(rows, IMG)
    out = grid.pad_to_patch(df, [1, 4, 4], 0.0).toPandas()
    one = out[out.case_id == 1]
    assert len(one) == 16
    got = np.zeros((4, 4))
    got[one.y, one.x] = one.value
    want = np.zeros((4, 4))
    want[1:3, 0:3] = np.arange(6).reshape(2, 3) + 1
    assert (got == want).all()
    assert len(out[out.case_id == 2]) == 25     # not smaller than the window: unchanged


def test_tiles_round_trip(spark):
    rng = np.random.default_rng(2)
    rows = img_rows(1, rng.integers(0, 9, (5, 7))) + img_rows(1, rng.integers(0, 9, (5, 7)), channel=1)
    rows = rows[:-3]   # an incomplete grid: missing pixels stay missing
    df = spark.createDataFrame(rows, IMG)
    tiles = grid.to_tiles(df, [1, 2, 3])
    assert tiles.where("channel = 0").count() == 3 * 3
    back = grid.from_tiles(tiles).select("case_id", "channel", "z", "y", "x", "value")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_prefix_split(spark):
    items = spark.createDataFrame([("A_1",), ("A_2",), ("B_1",), ("C_9",)], "case STRING")
    out = {(r["fold"], r["case"]): r["role"] for r in splits.prefix_split(items, "case", "A", "B").collect()}
    assert out == {(0, "A_1"): "train", (0, "A_2"): "train", (0, "B_1"): "val",
                   (1, "A_1"): "val", (1, "A_2"): "val", (1, "B_1"): "train"}


def test_codecs_and_cross(spark, tmp_path):
    df = spark.createDataFrame([([1, 2],), ([3],)], "m ARRAY<INT>")
    keys = [r[0] for r in df.select(region_key("m")).collect()]
    assert keys == ["(1, 2)", "3"]
    back = [list(r[0]) for r in spark.createDataFrame([(k,) for k in keys], "k STRING").select(region_members("k")).collect()]
    assert back == [[1, 2], [3]]
    t = spark.createDataFrame([("T1",), ("T2",)], "trainer STRING")
    p = spark.createDataFrame([("P",)], "plans STRING")
    c = spark.createDataFrame([("2d",), ("3d",)], "configuration STRING")
    assert results.trainer_config_cross(t, p, c).count() == 4
    # made-up metadata sheet rows for the reader
    f = tmp_path / "labels.csv"
    f.write_text("img_name,patient,region\nlcoct_000000000001.png,P1,Arm\nlcoct_000000000002.png,p1 ,\n")
    meta = read_metadata_csv(spark, str(f)).collect()
    assert [r["patient"] for r in meta] == ["P1", "p1 "] and meta[1]["region"] is None
