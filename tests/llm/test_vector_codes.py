"""Vector codes, compared with the same training written out in plain Python."""

import math
import random

import numpy as np
import pytest

from lamina.llm import vector_codes as vc
from lamina.session import Scratch


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing everything with everything."""
    whole = {i: [math.floor(4096 * float(x)) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda: {i: [min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)] for i, v in cut.items()}
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [cut[i][p] for i in cut if codes[i][p] == e]
                if mine:
                    books[p][e] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    codes = nearest()
    return {i: ("".join(f"{c:02x}" for c in codes[i]), sum(distance(cut[i][p], books[p][codes[i][p]]) for p in range(parts))) for i in cut}, books


@pytest.mark.parametrize("kind", ["spread", "ties", "clusters", "few"])
def test_codes_equal_plain_training(spark, kind):
    draw = random.Random(3)
    rows = {"spread": lambda i: [draw.gauss(0, 0.2) for _ in range(16)],
            # Few distinct values: many parts are equally far from several entries.
            "ties": lambda i: [draw.choice([-1, 0, 1]) / 4096 for _ in range(16)],
            "clusters": lambda i: [(i % 5) + draw.gauss(0, 0.01) for _ in range(16)],
            "few": lambda i: [draw.gauss(0, 1) for _ in range(16)]}[kind]
    vectors = {i * 3: [float(np.float32(x)) for x in rows(i)] for i in range(9 if kind == "few" else 300)}
    table = spark.createDataFrame([(i, v, i % 3) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int").repartition(4)
    state, books = vc.trained_codes(vc.whole_vectors(table), Scratch(spark, "codes"))
    wanted, wanted_books = plain_codes(vectors)
    assert [b.tolist() for b in books] == wanted_books
    assert {r["vec_id"]: (r["code"], r["error"]) for r in vc.coded_vectors(state, books).collect()} == wanted


def test_bounds_save_most_comparisons():
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(c * 4000, 300, (500, 4)) for c in range(4)]).astype(np.int64)
    history = [x[[0, 500, 1000, 1500]]]
    code, near, far = vc.nearest_entries(x, history[0])
    rounds = [np.zeros(len(x), dtype=np.uint8) for _ in range(2)]
    for _ in range(4):
        history.append(np.array([x[code == e].mean(axis=0).astype(np.int64) for e in range(4)]))
        assert vc.reassign(x, history, code, near, rounds[0], far, rounds[1]) < len(x) / 10
        assert (code == vc.nearest_entries(x, history[-1])[0]).all()


def test_odd_vectors_are_left_out(spark):
    good = [0.5, -0.25, 0.1, 0.0] * 4
    rows = [(1, good), (1, good), (None, good), (2, None), (3, []), (4, [None] + good[1:]), (5, [float("nan")] + good[1:]),
            (6, [float("inf")] + good[1:]), (7, [1e30] + good[1:]), (8, good[:8]), (9, [0.0] * 16)]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows], "vec_id long, embedding array<double>, label int, codes string")
    state, books = vc.trained_codes(vc.whole_vectors(table), Scratch(spark, "codes"))
    found = vc.coded_vectors(state, books).collect()
    assert sorted((r["vec_id"] for r in found), key=str) == [1, 1, 9, None] and all(r["error"] == 0 for r in found)
    assert vc.decoded(found[0]["code"], books).shape == (16,)
    state, books = vc.trained_codes(vc.whole_vectors(table.limit(0)), Scratch(spark, "codes"))
    assert vc.coded_vectors(state, books).count() == 0
