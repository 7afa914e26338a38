import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, anchor, positives=5, negatives=5, low=80, high=100, scale=256):
    rows = {i: (np.array([math.floor(scale * float(x)) for x in v], dtype=np.int64), label) for i, v, label in rows}
    out = set()
    for a in filter(anchor, rows):
        own, label = rows[a]
        scores = sorted((-int(own @ v), i, other == label) for i, (v, other) in rows.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:positives]:
            inside = [(n, i) for n, i, same in scores if not same and low * -p <= 100 * -n <= high * -p][:negatives]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)}
    return out


def made(n, width=10, clusters=6, spread=0.3, seed=0):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((clusters, width))
    own = random.integers(0, clusters, n)
    points = np.float32(centres[own] + spread * random.standard_normal((n, width)))
    return [(i, [float(x) for x in p], int(c) % 4) for i, (p, c) in enumerate(zip(points, own))]


@pytest.mark.parametrize("settings", [{}, {"low": 30, "high": 55, "negatives": 3}])
def test_negatives_equal_brute_force(spark, settings):
    rows = made(1500)
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = hn.hard_negatives(table, F.col("vec_id") % 50 == 0, codewords=8, sample_rows=200, block_rows=100, **settings).collect()
    want = brute_force(rows, lambda i: i % 50 == 0, **settings)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_ties_copies_and_odd_rows(spark):
    rows = made(80, 4, seed=3) + [(i, [1.0, 0.5, 1.0, 1.0], i % 3) for i in range(100, 400)]
    odd = [(500, None, 1), (501, [1.0] * 4, None), (502, [1.0, None, 1.0, 1.0], 1), (503, [float("nan")] * 4, 1), (504, [float("inf")] * 4, 1),
           (505, [1.0, 2.0], 1), (506, [], 1), (None, [1.0] * 4, 1), rows[90], rows[0]]
    table = spark.createDataFrame([(*r, 0.5, "x") for r in rows + odd], SCHEMA + ", score double, first string").repartition(5)
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0, codewords=3, sample_rows=30, block_rows=9).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    for few in (table.limit(0), table.filter("vec_id = 10"), table.filter("vec_id is null")):
        assert hn.hard_negatives(few, F.col("vec_id") == 10).collect() == []


def test_cells_are_visited_by_falling_bounds_until_certified():
    random = np.random.default_rng(2)
    points = np.floor(20 * random.standard_normal((400, 6)))
    codes = [hn.codebook(points[:, :3], 5), hn.codebook(points[:, 3:], 7)]
    own = [hn.nearest_code(points[:, :3], codes[0]), hn.nearest_code(points[:, 3:], codes[1])]
    cells, radii = np.zeros((5, 7), dtype=int), [np.zeros(5), np.zeros(7)]
    np.add.at(cells, tuple(own), 1)
    for half in (0, 1):
        np.maximum.at(radii[half], own[half], np.linalg.norm(points[:, 3 * half:3 * half + 3] - codes[half][own[half]], axis=1))
    index = hn.MultiIndex(codes, radii, cells, (None, None, None), 100)
    query = points[0]
    seen = list(index.visited(query, -np.inf))
    assert sorted(seen) == sorted(zip(*map(list, np.nonzero(cells))))
    bounds = [sum(float(query[3 * h:3 * h + 3] @ codes[h][c[h]] + np.linalg.norm(query[3 * h:3 * h + 3]) * radii[h][c[h]]) for h in (0, 1)) for c in seen]
    assert bounds == sorted(bounds, reverse=True)
    tenth = np.sort(points @ query)[-10]
    early = set(index.visited(query, tenth))
    assert len(early) < len(seen) and {(a, b) for a, b, s in zip(*own, points @ query) if s >= tenth} <= early
