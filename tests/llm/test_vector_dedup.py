"""Near-duplicate vectors, compared with all pairs."""

import numpy as np
import pytest

from lamina.llm import vector_dedup as vd

SCHEMA = "vec_id long, embedding array<float>, label int, lists string, n int"


def all_pairs(rows, cosine=0.93):
    """Links and groups by comparing every two ids of a label."""
    seen, ids = {}, {}
    for i, v, label, *_ in rows:
        usable = i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
        ids[i] = 0
        if usable:
            seen[i] = (np.array(v, dtype=np.float32).astype(np.float64), label)
    root = {i: i for i in ids}
    names = sorted(seen)
    edges = []
    for k, a in enumerate(names):
        for b in names[k + 1:]:
            (x, la), (y, lb) = seen[a], seen[b]
            if la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                edges.append((a, b))
                ids[a], ids[b] = ids[a] + 1, ids[b] + 1
    for _ in edges:
        before = dict(root)
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {i: (ids[i], root[i], i is not None and i == root[i]) for i in ids}


def found(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vd.near_duplicate_vectors(table).collect()}


@pytest.mark.parametrize("block", [2048, 20])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    """A crowded group of near copies, chains at the limit, and unrelated vectors."""
    monkeypatch.setattr(vd, "BLOCK", block)
    draw = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x)
    base = unit(draw.standard_normal(64))
    rows = [(i, unit(base + 0.2 * unit(draw.standard_normal(64))).tolist(), i % 2) for i in range(120)]
    for i in range(120, 320):
        rows.append((i, (3.5 * unit(draw.standard_normal(64))).tolist(), i % 2))
    for i in range(320, 420):  # each close to the one before
        rows.append((i, unit(np.array(rows[-1][1]) + 0.3 * unit(draw.standard_normal(64))).tolist(), 1))
    assert found(spark, rows) == all_pairs(rows)


def test_copies_and_odd_rows(spark):
    a, b = [1.0] + [0.0] * 15, [0.0] * 15 + [2.0]
    rows = [(5, a, 1), (3, a, 1), (9, [2 * x for x in a], 1), (4, a, 2), (6, a, None), (7, None, 1), (8, [0.0] * 16, 1), (10, [None] + a[1:], 1),
            (11, [float("nan")] + a[1:], 1), (12, [float("inf")] + a[1:], 1), (13, [], 1), (14, [1.0, 0.0], 1), (15, b, 1), (15, b, 1), (16, b, 1), (None, a, 1)]
    result = found(spark, rows)
    assert result == all_pairs(rows)
    assert result[9] == (2, 3, False) and result[15] == (1, 15, True)


def test_no_vectors(spark):
    assert found(spark, []) == {}


@pytest.mark.parametrize("dims", [1, 2, 8, 64, 300])
def test_recall_just_at_the_limit(dims):
    count, needed, width = vd.calibrated(dims, 100_000, 0.93)
    draw = np.random.default_rng(99)
    a = draw.standard_normal((3000, dims))
    b = a / np.linalg.norm(a, axis=1, keepdims=True) + 0.39 * (u := draw.standard_normal((3000, dims))) / np.linalg.norm(u, axis=1, keepdims=True)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    similar = (a * b).sum(axis=1) >= 0.93
    shared, _ = vd.shared_windows(vd.strongest(a, count), vd.strongest(b, count), width)
    assert similar.any() and (shared[similar] >= needed).mean() > 0.98
