import random
import time
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import clustering, logs


def brute_nearest(point, centers):
    best = None
    for c in centers:
        d2 = sum((a - b) * (a - b) for a, b in zip(point, c["xy"]))
        if best is None or (d2, c["id"]) < best:
            best = (d2, c["id"])
    return best


def test_nearest_center_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    centers = [{"id": i, "xy": [float(rng.randint(0, 4)), float(rng.randint(0, 4))]} for i in range(1, 12)]
    rng.shuffle(centers)
    points = [(i, [rng.randint(0, 8) / 2.0, rng.randint(0, 8) / 2.0]) for i in range(300)]
    df = spark.createDataFrame(points + [(999, None)], "pid int, xy array<double>")
    batched = {r.pid: (r.d2, r.cluster) for r in
               clustering.assign_nearest_center(df, "xy", centers).collect()}
    assert 999 not in batched
    for pid, xy in points:
        assert batched[pid] == brute_nearest(xy, centers)


def brute_lloyd(points, seeds, max_iter, tol):
    centers = [dict(c) for c in seeds]
    for _ in range(max_iter):
        groups = {}
        for p in points:
            groups.setdefault(brute_nearest(p, centers)[1], []).append(p)
        moved, new = 0.0, []
        for c in centers:
            ps = groups.get(c["id"])
            xy = [sum(v) / len(ps) for v in zip(*ps)] if ps else c["xy"]
            moved = max(moved, sum((a - b) ** 2 for a, b in zip(xy, c["xy"])) ** 0.5)
            new.append({"id": c["id"], "xy": xy})
        centers = new
        if moved <= tol:
            break
    return centers


def test_lloyd_matches_brute_force_and_cost_never_rises(spark):
    rng = random.Random(5)
    points = [[rng.gauss(mx, 0.5), rng.gauss(my, 0.5)] for mx, my in ((0, 0), (5, 5), (0, 6))
              for _ in range(60)]
    seeds = [{"id": 7, "xy": [1.0, 1.0]}, {"id": 2, "xy": [4.0, 4.0]}, {"id": 9, "xy": [20.0, 20.0]}]
    df = spark.createDataFrame([(p,) for p in points], "xy array<double>")
    centers, costs = clustering.lloyd_kmeans(df, "xy", seeds, max_iter=50, tol=1e-4)
    expected = {c["id"]: c["xy"] for c in brute_lloyd(points, seeds, 50, 1e-4)}
    got = {c["id"]: c["xy"] for c in centers}
    assert got.keys() == expected.keys()
    for cid, xy in got.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(xy, expected[cid]))
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    assert got[9] == [20.0, 20.0]


def test_cluster_label_agreement_overall_is_sum(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (1, 0)], "label int, cluster int")
    rows = {r.label: (r.n, r.n_agree) for r in clustering.cluster_label_agreement(df, "label", "cluster").collect()}
    assert rows[0] == (2, 1) and rows[1] == (3, 2) and rows[None] == (5, 3)


def log_rows():
    # Made-up keyed log: repeats, deletes, a hot key and late timestamps.
    base = datetime(2024, 1, 1)
    rows = []
    for off in range(40):
        key = b"hot" if off % 3 == 0 else f"k{off % 5}".encode()
        value = None if off in (20, 39) else f'{{"N{off}":"{1000 + off}"}}'.encode()
        ts = base + timedelta(minutes=off - (30 if off % 11 == 0 and off else 0))
        rows.append((key, value, "pay", off % 2, off, ts, 0))
    rows += rows[:5]
    return rows


SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def brute_latest(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[4] > latest[r[0]][4]:
            latest[r[0]] = r
    return {k: (r[1], r[4]) for k, r in latest.items() if r[1] is not None}


def test_compact_by_key_honours_deletes_and_ignores_order(spark):
    rows = log_rows()
    expected = brute_latest(rows)
    for shuffled in (rows, list(reversed(rows))):
        df = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
        got = {bytes(r.key): (bytes(r.value), r.offset) for r in logs.compact_by_key(df).collect()}
        assert got == {k: (v, o) for k, (v, o) in expected.items()}


def brute_late(rows):
    seen = {}
    for r in sorted(set(rows), key=lambda r: (r[2], r[3], r[4])):
        seen.setdefault((r[2], r[3]), []).append(r)
    late = {}
    for part, rs in seen.items():
        top, n = None, 0
        for r in rs:
            if top is not None and r[5] < top:
                n += 1
            top = r[5] if top is None else max(top, r[5])
        late[part] = n
    return late


def test_late_flags_two_level_scan_matches_brute_force(spark):
    rows = log_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for block in (4, 7, 1 << 20):
        report = logs.partition_offset_report(df, block=block).collect()
        assert {(r.topic, r.partition): r.n_late for r in report} == brute_late(rows)
    row = [r for r in logs.partition_offset_report(df).collect() if r.partition == 0][0]
    # Partition 0 holds the even offsets 0..38: 20 records, 19 gaps.
    assert row.n_records == 20 and row.n_missing == 19


def test_delivery_report_and_replay(spark):
    rows = log_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    report = logs.delivery_report(df).first()
    assert (report.n_rows, report.n_records, report.n_repeats, report.n_null_values) == (45, 40, 5, 2)
    replayed = logs.replay_from_offsets(df, {0: logs.EARLIEST, 1: 31}).collect()
    assert sorted(r.offset for r in replayed) == sorted(
        [o for o in range(40) if o % 2 == 0] + [o for o in range(31, 40) if o % 2 == 1])
    assert logs.replay_from_offsets(df, {}).count() == 0


def test_tree_search_equals_comparing_all_centres():
    made = np.random.default_rng(1)
    scattered = made.standard_normal((10_000, 2))
    lattice = np.stack(np.meshgrid(np.arange(40.0), np.arange(30.0)), axis=-1).reshape(-1, 2)
    many_equal = np.concatenate([np.zeros((300, 3)), made.integers(0, 3, (200, 3)).astype(float)])
    for centres, points in ((scattered, made.standard_normal((4_000, 2))),
                            (lattice[made.permutation(len(lattice))], np.concatenate([lattice + 0.5, lattice, lattice * 3 - 20])),
                            (many_equal, made.integers(-1, 4, (500, 3)).astype(float)), (scattered[:1], scattered[:5])):
        best, d2 = clustering._nearest(points, centres, clustering.centre_tree(centres))
        for start in range(0, len(points), 500):
            own = points[start:start + 500]
            plain = np.zeros((len(own), len(centres)))
            for j in range(centres.shape[1]):
                plain += (own[:, j, None] - centres[None, :, j]) ** 2
            assert (best[start:start + 500] == plain.argmin(axis=1)).all() and (d2[start:start + 500] == plain.min(axis=1)).all()


def test_tree_search_is_faster_over_many_centres():
    made = np.random.default_rng(2)
    centres, points = made.random((10_000, 2)), made.random((20_000, 2))

    def seconds(leaf):
        before, clustering.LEAF_CENTRES = clustering.LEAF_CENTRES, leaf
        try:
            began = time.perf_counter()
            found = clustering._nearest(points, centres, clustering.centre_tree(centres))
            return time.perf_counter() - began, found
        finally:
            clustering.LEAF_CENTRES = before

    (fast, own), (slow, plain) = seconds(clustering.LEAF_CENTRES), seconds(len(centres))
    assert (own[0] == plain[0]).all() and fast < slow / 3
