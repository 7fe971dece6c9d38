"""File choice, fold lookup, descriptors, model comparison and patches on small built tables."""

from lamina.operators import conversion as cv
from lamina.operators import evaluate, splits

A, B, C = (f"lcoct_{i:012}" for i in (1, 2, 3))


def test_source_images_get_their_targets(spark):
    paths = [f"source/imgs/{A}.png", f"source/imgs/{A}.png", f"source/masks/{A}.png", f"source/imgs/{B}.png", f"source/masks/{C}.png",
             f"source/imgs/{C} (copy 1).png", f"x/source/imgs/{C}.png", None]
    files = spark.createDataFrame([(p,) for p in paths], "path STRING")
    found = cv.source_filter_convert(files, "D")
    assert sorted(map(tuple, found.chosen.collect())) == [
        (A, "train", f"source/imgs/{A}.png", f"raw/D/imagesTr/{A}_0000.nii.gz", f"raw/D/labelsTr/{A}.nii.gz"),
        (B, "test", f"source/imgs/{B}.png", f"raw/D/imagesTs/{B}_0000.nii.gz", None)]
    assert [r["path"] for r in found.masks_alone.collect()] == [f"source/masks/{C}.png"]
    cases = lambda **choice: [r["case"] for r in cv.source_filter_convert(files, "D", **choice).chosen.collect()]
    assert cases(ranges=[(2, 9), (0, 0), (2, 2)]) == [B] and cases(skip=[B]) == [A] and cases(ranges=[]) == []


def test_fold_files_reject_cases_in_two_folds(spark):
    path = lambda model, fold, case: f"results/D/{model}/fold_{fold}/validation/{case}.npz"
    paths = [path("m", 0, "a"), path("m", 1, "b"), path("n", 3, "a"), path("n", 4, "a"), path("m", 7, "c"), path("m", 1, "b/c")]
    found = cv.fold_file_mapping(spark.createDataFrame([(p,) for p in paths], "path STRING"), "D")
    assert {tuple(r) for r in found.files.collect()} == {("a", "m", 0, paths[0]), ("b", "m", 1, paths[1]), ("b", "n", None, None)}
    assert [tuple(r) for r in found.rejected.collect()] == [("a", "n", [3, 4])]


def test_descriptor_follows_the_label_map(spark):
    rows = [("d", "background", 0, None), ("d", "one", 1, None), ("d", "two", 2, None), ("d", "ignore", 3, None), ("e", "all", None, [1, 3])]
    table = spark.createDataFrame(rows, "dataset STRING, name STRING, label INT, members ARRAY<INT>")
    found = {tuple(r) for r in cv.label_dict_project(table, {1: 1, 3: 2}).collect()}
    assert found == {("d", "background", 0), ("d", "one", 1), ("d", "ignore", 2), ("e", "background", 0)}


def test_requested_folds(spark):
    items = spark.createDataFrame([(i,) for i in range(11)], "case_id BIGINT")
    found = splits.split_fallback(items, "case_id", [0, 1, 2, 3, 4, 7, "all"]).collect()
    val = lambda fold: [r["case_id"] for r in found if r["fold"] == fold and r["role"] == "val"]
    assert sorted(sum((val(str(k)) for k in range(5)), [])) == list(range(11))
    assert len(val("7")) == 3 and len(val("all")) == 11
    assert sum(r["fold"] == "all" for r in found) == 22 and sum(r["fold"] == "7" for r in found) == 11


def test_models_compared_fold_by_fold(spark):
    runs = spark.createDataFrame([(1, "D", "A", "0"), (2, "D", "A", "1"), (3, "D", "B", "0"), (4, "D", "C", "0"), (5, "E", "A", "0")],
                                 "run_id BIGINT, dataset STRING, trainer STRING, fold STRING").selectExpr("*", "'P' AS plans", "'2d' AS configuration")
    pred = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 3), (3, 2), (3, 4), (5, 1)], "run_id BIGINT, case_id BIGINT").selectExpr("*", "'validation' AS split")
    found = {tuple(r) for r in splits.split_files_equal(pred, runs).collect()}
    assert found == {("D", "A__P__2d", "B__P__2d", "0", 2, 2, 1, False), ("D", "A__P__2d", "B__P__2d", "1", 1, 0, 0, False)}


def test_scores_by_region_skip_cases_of_two_folds(spark):
    pred = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 3, 0), (1, 4, 1), (2, 4, 1)], "run_id BIGINT, case_id BIGINT, label INT").selectExpr("*", "0 AS z", "0 AS y", "0 AS x")
    mask = spark.createDataFrame([(1, 9), (2, 0), (3, 0), (4, 9)], "case_id BIGINT, r INT").selectExpr("*", "0 AS g", "0 AS b", "0 AS z", "0 AS y", "0 AS x")
    meta = spark.createDataFrame([("a", " P1", None, 1), ("b", "p1 ", None, 2), ("c", "p1", None, 2), ("d", "p2", None, 3)],
                                 "img_name STRING, patient STRING, region STRING, case_id BIGINT")
    (row,) = evaluate.scores_by_region(pred, mask, meta, [1], None).collect()
    assert tuple(row) == ("Unknown", 1, 2, 1, 0.5)  # case 3 has no Dice, case 4 has two folds
