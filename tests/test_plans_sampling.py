"""Configuration inheritance, plans upserts, integrity verdicts and seeded samples."""

import math

from lamina.operators import integrity
from lamina.plans import configs

PC = "plans STRING, name STRING, inherits_from STRING, props MAP<STRING, STRING>"
MASK = "case_id BIGINT, z INT, y INT, x INT, r SMALLINT, g SMALLINT, b SMALLINT"
IMG = "case_id BIGINT, channel INT, z INT, y INT, x INT, value FLOAT"
GEO = "case_id BIGINT, file_role STRING, spacing ARRAY<DOUBLE>, origin ARRAY<DOUBLE>, direction ARRAY<DOUBLE>"


def plan_rows():
    return [
        ("P", "base", None, {"a": "1", "b": "2"}),
        ("P", "mid", "base", {"b": "3"}),
        ("P", "leaf", "mid", {"c": "4"}),
        ("P", "x", "y", {"k": "1"}),
        ("P", "y", "x", {}),
        ("P", "orphan", "nowhere", {"k": "2"}),
        ("Q", "base", None, {"a": "9"}),   # same name in another plans file
    ]


def test_config_inherit_resolves_and_rejects(spark):
    res = configs.config_inherit(spark.createDataFrame(plan_rows(), PC))
    got = {(r["plans"], r["name"], r["prop"]): (r["value"], r["source"]) for r in res.props.collect()}
    assert got[("P", "leaf", "a")] == ("1", "base")
    assert got[("P", "leaf", "b")] == ("3", "mid")
    assert got[("P", "leaf", "c")] == ("4", "leaf")
    assert got[("Q", "base", "a")] == ("9", "base")
    assert not any(k[1] in ("x", "y", "orphan") for k in got)
    rejects = {(r["name"], r["reason"]) for r in res.rejects.collect()}
    assert rejects == {("x", "cycle"), ("y", "cycle"), ("orphan", "missing_parent")}


def test_plans_upsert_is_idempotent(spark):
    old = spark.createDataFrame(plan_rows(), PC)
    new = spark.createDataFrame([("P", "mid", "base", {"b": "7"}), ("P", "fresh", None, {"z": "0"})], PC)
    once = configs.plans_upsert(old, new)
    twice = configs.plans_upsert(once, new)

    def rows(df):
        return sorted((r["plans"], r["name"], r["inherits_from"], tuple(sorted(r["props"].items())))
                      for r in df.collect())
    assert rows(once) == rows(twice)
    d = {(p, n): props for p, n, _, props in rows(once)}
    assert d[("P", "mid")] == (("b", "7"),) and ("P", "fresh") in d and ("P", "leaf") in d
    assert len(d) == 8


def test_integrity_finds_seeded_defects(spark):
    img = []
    for case in (1, 2, 3, 4, 5):
        for y in range(3):
            for x in range(4):
                v = float("nan") if (case == 3 and (y, x) == (0, 0)) else 1.0
                img.append((case, 0, 0, y, x, v))
    img += [(5, 1, 0, y, x, 1.0) for y in range(3) for x in range(4)]   # two channels
    mask = [(c, 0, y, x, 9, 0, 0) for c in (1, 3, 4, 5) for y in range(3) for x in range(4 if c != 4 else 5)]
    eye = [1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0]
    geo = []
    for c in (1, 2, 3, 4, 5):
        geo.append((c, "image", [999.0, 1.0, 1.0], [0.0, 0.0, 0.0], eye))
        if c != 2:
            sp = [999.0, 1.0, 1.001] if c == 1 else [999.0, 1.0, 1.0]
            geo.append((c, "label", sp, [0.0, 0.0, 0.0], eye))
    v = integrity.verify_dataset_integrity(spark.createDataFrame(img, IMG), spark.createDataFrame(mask, MASK),
                                           spark.createDataFrame(geo, GEO), [0, 1, 2, 3, 4])
    cases = {r["case_id"]: r for r in v.cases.collect()}
    assert cases[1]["spacing_ok"] is False and cases[1]["shape_match"] is True
    assert cases[2]["has_label"] is False and cases[2]["spacing_ok"] is False
    assert cases[3]["nan_image"] is True
    assert cases[4]["shape_match"] is False
    assert cases[5]["n_channels"] == 2
    assert not any(r["ok"] for r in cases.values())
    summary = {r["rule"]: (r["failures"], list(r["first_cases"])) for r in v.summary.collect()}
    assert summary["nan_image"] == (1, [3]) and summary["has_label"] == (1, [2])
    assert v.ok.collect()[0]["dataset_ok"] is False
