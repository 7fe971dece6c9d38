"""Series and chains that are longer than one block or far apart."""

import pytest

from lamina.operators import labels
from lamina.operators.logs import ema


def test_average_remembers_rows_that_lie_many_epochs_apart(spark):
    series = spark.createDataFrame([(1, 1024 * i, 1.0 if i == 0 else 0.0) for i in range(20)], "run_id long, epoch int, v double")
    found = {r["epoch"] // 1024: r["ema"] for r in ema(series).collect()}
    assert found == {i: pytest.approx(0.9 ** i) for i in range(20)}


def test_background_is_known_by_its_label(spark):
    rows = [("d", "empty", 0, None, None), ("d", "a", None, [1, 2], 1), ("d", "b", None, [2], 2), ("d", "ignore", 3, None, None)]
    table = spark.createDataFrame(rows, "dataset string, name string, label int, members array<int>, class_order int")
    assert labels.label_sets(table).first()["n_heads"] == 2
    assert labels.label_dict_check(table).first()["regions_ordered"]
