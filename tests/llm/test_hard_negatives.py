"""Mined negatives against a comparison of all rows. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbiter.llm import hard_negatives as module
from arbiter.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, key string, shelf string"


def _expected(rows, step, positives=5, negatives=3):
    usable = []
    for vec_id, v, label in rows:
        if vec_id is None or v is None or label is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        usable.append((vec_id, [int(np.floor(256 * float(np.float32(x)))) for x in v], label))
    out = []
    for a, (anchor, va, la) in enumerate(usable):
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), vec_id, label) for i, (vec_id, v, label) in enumerate(usable) if i != a)
        for p, positive, _ in [s for s in scored if s[2] == la][:positives]:
            window = [s for s in scored if s[2] != la and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(anchor, positive, rank + 1, n, -p, -s) for rank, (s, n, _) in enumerate(window)]
    return sorted(out)


def _mined(spark, rows, step):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % step == 0).collect())


@pytest.mark.parametrize("shelf, queries", [(8192, 4096), (40, 7)])
def test_equals_a_comparison_of_all_rows(spark, monkeypatch, shelf, queries):
    monkeypatch.setattr(module, "SHELF", shelf)
    monkeypatch.setattr(module, "QUERIES", queries)
    monkeypatch.setattr(module, "SAMPLE", 100)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(500):
        v = centres[i % 6] + rng.normal(size=8) * 0.3
        rows.append((i, (v / np.linalg.norm(v)).astype(np.float32).tolist(), int(rng.integers(4))))
    copies = [(i, rows[7][1], i % 3) for i in range(500, 620)]  # ties everywhere
    odd = [(620, None, 1), (630, [None] * 8, 1), (640, [float("nan")] * 8, 1), (650, [float("inf")] * 8, 2), (660, [0.0] * 8, 2),
           (670, rows[0][1], None), (680, rows[0][1][:3], 1), (690, [], 1), (None, rows[0][1], 1)]
    rows += copies + odd
    got = _mined(spark, rows, 10)
    assert got == _expected(rows, 10) and len(got) > 500


def test_few_cells_are_visited_where_rows_form_clusters():
    rng = np.random.default_rng(2)
    centres = np.eye(16) * 256
    x = np.floor(centres[rng.integers(16, size=2000)] + rng.normal(size=(2000, 16)))
    codes = tuple(module.fit_codes(h) for h in module._halves(x))
    (a, ra), (b, rb) = map(module._nearest, module._halves(x), codes)
    cell = a * module.CODES + b
    radii, shelves = np.full((module.CODES**2, 2), -1.0), np.zeros((module.CODES**2, 2), np.int64)
    for c in np.unique(cell):
        radii[c], shelves[c] = (ra[cell == c].max() + 1e-6, rb[cell == c].max() + 1e-6), (c, 1)
    index = module.Index(codes, radii, shelves, ())
    for q in x[:50]:
        scores = x @ q
        floor = np.sort(scores)[-5]
        visited = module.visited_shelves(index, q, floor, np.inf)
        assert set(cell[scores >= floor].tolist()) <= visited and 2 * len(visited) < len(np.unique(cell))


def test_empty_and_repeated_rows(spark):
    assert _mined(spark, [], 1) == [] and _mined(spark, [(0, [1.0], None)], 1) == []
    twice = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (2, [0.9, 0.1], 2)]
    assert _mined(spark, twice, 1) == [(0, 0, 1, 2, 65536, 58880)] * 2
