"""Connected components against a plain breadth-first search on small grids."""

import random
from collections import deque

import pytest
from lamina.operators import labels as lb


def bfs_components(pixels, connectivity="full", per_label=True):
    """pixels: dict (case, z, y, x) -> label.  Returns dict pixel -> (comp id, size)."""
    if connectivity == "full":
        offs = [(dz, dy, dx) for dz in (-1, 0, 1) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dz, dy, dx) != (0, 0, 0)]
    else:
        offs = [(1, 0, 0), (-1, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)]
    seen, out = set(), {}
    for p in sorted(pixels):
        if p in seen:
            continue
        comp, q = [p], deque([p])
        seen.add(p)
        while q:
            c, z, y, x = q.popleft()
            for dz, dy, dx in offs:
                n = (c, z + dz, y + dy, x + dx)
                if n in pixels and n not in seen and (not per_label or pixels[n] == pixels[p]):
                    seen.add(n)
                    comp.append(n)
                    q.append(n)
        first = min(comp)
        cid = (first[1] << 40) + (first[2] << 20) + first[3]
        for m in comp:
            out[m] = (cid, len(comp))
    return out


def random_labels(seed, cases=3, nz=1, ny=9, nx=11, p_fg=0.45):
    rnd = random.Random(seed)
    rows = []
    for c in range(cases):
        for z in range(nz):
            for y in range(ny):
                for x in range(nx):
                    lab = rnd.choice([1, 2, 3]) if rnd.random() < p_fg else 0
                    rows.append((100 + c, z, y, x, lab))
    return rows


def test_merge_binary_masks_round_trip(spark):
    rows = random_labels(11, cases=2, ny=5, nx=6)
    df = spark.createDataFrame(rows, "case_id BIGINT, z INT, y INT, x INT, label INT")
    descriptor = lb.LabelDescriptor("d", {"background": 0, "a_first": 1, "b_second": 2, "c_third": 3})
    merged = lb.merge_binary_masks(lb.split_binary_masks(df, descriptor))
    assert sorted(map(tuple, merged.select("case_id", "z", "y", "x", "label").collect())) == sorted(rows)


def _keep_largest_bfs(labels, chosen, per_label):
    """labels: dict pixel -> label.  Keep the largest component (ties: smallest
    first pixel) of the chosen labels per case (per label too if asked)."""
    out = dict(labels)
    groups = {}
    for p, lab in labels.items():
        if lab in chosen:
            groups.setdefault((p[0], lab if per_label else None), {})[p] = lab
    for pix in groups.values():
        comps = bfs_components(pix, per_label=per_label)
        best = min(set(comps.values()), key=lambda c: (-c[1], c[0]))
        for p, c in comps.items():
            if c != best:
                out[p] = 0
    return out
