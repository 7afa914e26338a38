import numpy as np

from tessera.llm import nearest


def brute_force(rows, queries, k):
    out = {}
    for q, v in queries:
        scores = sorted((-float(nearest.inner_products(np.array([v]), np.array([w]))[0]), i) for i, w in rows if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def made(n, width=12, seed=0):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((8, width))
    points = centres[random.integers(0, 8, n)] + 0.5 * random.standard_normal((n, width))
    return [(i, [float(x) for x in np.float32(p)]) for i, p in enumerate(points)]


SCHEMA = "vec_id long, embedding array<float>"


def test_recall_against_brute_force(spark):
    rows = made(3000)
    table = spark.createDataFrame(rows, SCHEMA)
    queries = table.filter("vec_id % 20 = 0")
    got = {}
    for r in nearest.nearest_vectors(table, queries, k=10, sample_rows=1500, block_rows=100).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute_force(rows, rows[::20], 10)
    assert set(got) == set(want) and all(len(v) == 10 for v in got.values())
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.9 * 10 * len(want)


def test_all_partitions_give_exact_results_with_ties_and_odd_vectors(spark):
    rows = [*made(90, 4, 3), *((i, [1.0, 1.0, 1.0, 1.0]) for i in range(100, 160))]
    odd = [(200, None), (201, []), (202, [0.0] * 4), (203, [1.0, None, 1.0, 1.0]), (204, [float("nan")] * 4), (205, [float("inf")] * 4),
           (206, [1.0, 2.0]), (100, [1.0, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + odd], SCHEMA + ", score double").repartition(5)
    got = nearest.nearest_vectors(table, table, k=5, parts=4, recall=1.0, block_rows=7).collect()
    want = brute_force(rows, rows, 5)
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == {
        (q, n, i, s) for q, own in want.items() for n, (i, s) in enumerate(own, 1)}
    few = nearest.nearest_vectors(table.filter("vec_id < 3"), table.filter("vec_id = 1"), k=5).collect()
    assert sorted(r["vec_id"] for r in few) == [0, 2]
    assert nearest.nearest_vectors(table.limit(0), table).collect() == []
    assert nearest.nearest_vectors(table, table.limit(0)).collect() == []


def test_partitions_are_balanced():
    vectors = np.array([v for _, v in made(512)])
    labels = nearest.balanced_partitions(nearest.neighbour_graph(vectors, 8), 8)
    assert np.bincount(labels).tolist() == [64] * 8
