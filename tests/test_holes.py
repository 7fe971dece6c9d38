"""Filled masks and crops, compared with a flood fill from the border."""

import numpy as np
from lamina.operators import grid


def filled(image):
    """Non-zero pixels and the zero pixels that no path of zero pixels joins to the border."""
    zero = image == 0
    shape = image.shape
    on_border = lambda p: any(v in (0, n - 1) for v, n in list(zip(p, shape, strict=True))[0 if shape[0] > 1 else 1:])
    todo = [p for p in np.ndindex(shape) if zero[p] and on_border(p)]
    seen = set(todo)
    while todo:
        p = todo.pop()
        for axis in range(3):
            for step in (-1, 1):
                q = tuple(v + step * (axis == k) for k, v in enumerate(p))
                if all(0 <= v < n for v, n in zip(q, shape, strict=True)) and zero[q] and q not in seen:
                    seen.add(q)
                    todo.append(q)
    return {p: p not in seen for p in np.ndindex(shape)}


def test_holes_equal_a_flood_fill(spark):
    draw = np.random.default_rng(4)
    images = {1: (draw.random((1, 12, 15)) < 0.6), 2: (draw.random((5, 7, 8)) < 0.75), 3: np.pad(draw.random((1, 6, 6)) < 0.7, ((0, 0), (3, 2), (4, 1))),
              4: np.pad(draw.random((3, 6, 6)) < 0.8, ((2, 1), (1, 1), (2, 2))), 5: np.zeros((1, 3, 3), dtype=bool), 6: np.ones((2, 3, 3), dtype=bool)}
    rows = [(c, 0, *map(int, p), float(image[p])) for c, image in images.items() for p in np.ndindex(image.shape)]
    pixels = spark.createDataFrame(rows, "case_id long, channel int, z int, y int, x int, value double")
    found = {}
    for r in grid.filled_nonzero_mask(pixels).collect():
        found.setdefault(r["case_id"], {})[r["z"], r["y"], r["x"]] = r["inside"]
    assert found == {c: filled(image) for c, image in images.items()}
